"""Default sentence patterns and licence rules for `licenses.scan_licenses`."""

from typing import NamedTuple

# From least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """A rule matching the consecutive labels in `sentences`. A ``?`` suffix makes one optional."""

    name: str
    category: str
    sentences: str


# Prefilter: every known sentence contains one of these lowercase keywords, so others are skipped.
LICENSE_KEYWORDS = (
    "licen",
    "right",
    "permission",
    "distribut",
    "released",
    "published",
    "available",
    "provided",
    "shared",
    "terms",
    "domain",
    "advertising",
    "endorse",
    "copied",
    "cc0",
    "subject",
    "©",
)

_GRANTED = "(?:licensed|released|distributed|published|available|provided|shared)"
_LICENSED_UNDER = (
    f"(?:{_GRANTED}|spdx license identifier)(?: under)?(?: the terms of)?(?: the| an?)?"
)
_NEGATION_PREFIX = "(?:not|never|neither|nor|isn t|no longer|previously|with other [a-z]+ (?:that|which) is)"
# In "not licensed under one licence or released under another", the negation covers both grants.
_NEGATION_CONTINUATION = (
    f"(?:(?: (?!(?:but|under|is|are) )[^ ]++){{0,12}}? or (?:be )?{_GRANTED} under)*"
)
_GPL = "(?:gnu )?(?:general public license|gpl)"
_LGPL = "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"
_AGPL = "(?:gnu )?(?:affero general public license|agpl)"
_GFDL = "(?:gnu )?(?:free documentation license|g?fdl)"
_GNU_GRANT = f"(?:{_LICENSED_UNDER}|modify (?:it|this document) under the terms of the)"
_MPL_GRANT = f"(?:{_LICENSED_UNDER}|subject to(?: the terms of)? the) (?:mozilla public license|mpl)"
_VERSION = "(?: as published by the free software foundation)?(?: either)?(?: version | ?v ?| )"
_CC_BY = f"{_LICENSED_UNDER} (?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv[a-z]*)"

# Maps sentence labels to regexes over normalised text. If several patterns match at the same
# position, the first takes precedence.
SENTENCE_PATTERNS = {
    "denial": f"{_NEGATION_PREFIX} (?:be )?{_GRANTED} under{_NEGATION_CONTINUATION}",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": "the above copyright notice and this permission notice shall be included",
    "isc_permission": "permission to use copy modify and(?: or)? distribute this software for any",
    "bsd_permission": "redistribution and use in source and binary forms with or without",
    "bsd_source": "redistributions of source code must retain the above copyright",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_names": "to endorse or promote products derived from this software without",
    "boost_permission": "permission is hereby granted free of charge to any person or organization",
    "zlib_permission": "permission is granted to anyone to use this software for any purpose",
    "artistic_preamble": "to state the conditions under which a package may be copied",
    "cc0_purpose": "the person associating cc0 with a work",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "apache_2_title": "apache license version 2 0 january 2004",
    "agpl_3_title": "gnu affero general public license version 3 19 november 2007",
    "lgpl_3_title": "gnu lesser general public license version 3 29 june 2007",
    "lgpl_2_1_title": "gnu lesser general public license version 2 1 february 1999",
    "lgpl_2_title": "gnu library general public license version 2 june 1991",
    "gpl_3_title": "gnu general public license version 3 29 june 2007",
    "gpl_2_title": "gnu general public license version 2 june 1991",
    "gpl_1_title": f"(?:{_GNU_GRANT} )?gnu general public license version 1 february 1989",
    "gfdl_title": "gnu free documentation license version 1 (?:1 march|2 november|3 3 november)",
    "mit": f"{_LICENSED_UNDER} mit",
    "apache_2": f"{_LICENSED_UNDER} apache(?: software)?(?: license)?{_VERSION}2",
    "bsd_3": f"{_LICENSED_UNDER} (?:bsd 3 clause|3 clause bsd|new bsd)",
    "bsd_2": f"{_LICENSED_UNDER} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "isc": f"{_LICENSED_UNDER} isc",
    "boost": f"{_LICENSED_UNDER} (?:boost software license|bsl 1 0)",
    "zlib": f"{_LICENSED_UNDER} zlib license|spdx license identifier zlib",
    "psf": f"{_LICENSED_UNDER} (?:python software foundation license|psf license|psf 2 0)",
    "mpl_2": f"{_MPL_GRANT}{_VERSION}2",
    "mpl_1_1": f"{_MPL_GRANT}{_VERSION}1 1",
    "epl_2": f"{_LICENSED_UNDER} (?:eclipse public license|epl){_VERSION}2",
    "epl_1": f"{_LICENSED_UNDER} (?:eclipse public license|epl){_VERSION}1",
    "eupl": f"{_LICENSED_UNDER} (?:european union public license|eupl)",
    "artistic": f"{_GNU_GRANT} artistic (?:license|[12] 0)",
    "odbl": f"{_LICENSED_UNDER} (?:(?:open data commons )?open database license|odbl)",
    "gfdl": f"{_GNU_GRANT} {_GFDL}",
    "agpl_3": f"{_GNU_GRANT} {_AGPL}{_VERSION}3",
    "agpl": f"{_GNU_GRANT} {_AGPL}",
    "lgpl_3": f"{_GNU_GRANT} {_LGPL}{_VERSION}3",
    "lgpl_2_1": f"{_GNU_GRANT} {_LGPL}{_VERSION}2 1",
    "lgpl_2": f"{_GNU_GRANT} {_LGPL}{_VERSION}2",
    "lgpl": f"{_GNU_GRANT} {_LGPL}",
    "gpl_3": f"{_GNU_GRANT} {_GPL}{_VERSION}3",
    "gpl_2": f"{_GNU_GRANT} {_GPL}{_VERSION}2",
    "gpl": f"{_GNU_GRANT} {_GPL}",
    "cc_by_nc_sa": f"{_CC_BY} {_NC} {_SA}",
    "cc_by_nc_nd": f"{_CC_BY} {_NC} {_ND}",
    "cc_by_nc": f"{_CC_BY} {_NC}",
    "cc_by_sa": f"{_CC_BY} {_SA}",
    "cc_by_nd": f"{_CC_BY} {_ND}",
    "cc_by": _CC_BY,
    "cc0": f"{_LICENSED_UNDER} (?:cc0|creative commons (?:zero|cc0))",
    "public_domain": "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "rights_reserved": "all rights reserved",
    "copyright": "copyright(?: c)? [0-9]{4}",
}

# Rules are applied in order and consume the sentences they match, so longer rules come first.
# A copyright holder such as "Example Inc." ends a sentence early, leaving an unknown one mid-clause.
_OPEN_LICENSES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_advertising",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary other? bsd_names",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_permission bsd_source bsd_binary"),
    LicenseRule("MIT", "permissive", "mit? mit_permission mit_condition"),
    LicenseRule("MIT-0", "permissive", "mit_permission"),
    LicenseRule("ISC", "permissive", "isc? isc_permission"),
    LicenseRule("BSL-1.0", "permissive", "boost_permission"),
    LicenseRule("Zlib", "permissive", "zlib_permission"),
    LicenseRule("Artistic", "weak_copyleft", "artistic_preamble"),
    LicenseRule("CC0", "public_domain", "cc0_purpose"),
    LicenseRule("Apache-2.0", "permissive", "apache_2_title"),
    LicenseRule("AGPL-3.0", "copyleft", "agpl_3_title"),
    LicenseRule("LGPL-3.0", "weak_copyleft", "lgpl_3_title"),
    LicenseRule("LGPL-2.1", "weak_copyleft", "lgpl_2_1_title"),
    LicenseRule("LGPL-2.0", "weak_copyleft", "lgpl_2_title"),
    LicenseRule("GPL-3.0", "copyleft", "gpl_3_title"),
    LicenseRule("GPL-2.0", "copyleft", "gpl_2_title"),
    LicenseRule("GPL-1.0", "copyleft", "gpl_1_title"),
    LicenseRule("GFDL", "copyleft", "gfdl_title"),
    LicenseRule("BSD-3-Clause", "permissive", "bsd_3"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_2"),
    LicenseRule("MIT", "permissive", "mit"),
    LicenseRule("ISC", "permissive", "isc"),
    LicenseRule("Apache-2.0", "permissive", "apache_2"),
    LicenseRule("BSL-1.0", "permissive", "boost"),
    LicenseRule("Zlib", "permissive", "zlib"),
    LicenseRule("PSF-2.0", "permissive", "psf"),
    LicenseRule("MPL-2.0", "weak_copyleft", "mpl_2"),
    LicenseRule("MPL-1.1", "weak_copyleft", "mpl_1_1"),
    LicenseRule("EPL-2.0", "weak_copyleft", "epl_2"),
    LicenseRule("EPL-1.0", "weak_copyleft", "epl_1"),
    LicenseRule("Artistic", "weak_copyleft", "artistic"),
    LicenseRule("LGPL-3.0", "weak_copyleft", "lgpl_3"),
    LicenseRule("LGPL-2.1", "weak_copyleft", "lgpl_2_1"),
    LicenseRule("LGPL-2.0", "weak_copyleft", "lgpl_2"),
    LicenseRule("LGPL", "weak_copyleft", "lgpl"),
    LicenseRule("AGPL-3.0", "copyleft", "agpl_3"),
    LicenseRule("AGPL", "copyleft", "agpl"),
    LicenseRule("GPL-3.0", "copyleft", "gpl_3"),
    LicenseRule("GPL-2.0", "copyleft", "gpl_2"),
    LicenseRule("GPL", "copyleft", "gpl"),
    LicenseRule("GFDL", "copyleft", "gfdl"),
    LicenseRule("EUPL", "copyleft", "eupl"),
    LicenseRule("ODbL", "copyleft", "odbl"),
    LicenseRule("CC-BY-NC-SA", "non_commercial", "cc_by_nc_sa"),
    LicenseRule("CC-BY-NC-ND", "non_commercial", "cc_by_nc_nd"),
    LicenseRule("CC-BY-NC", "non_commercial", "cc_by_nc"),
    LicenseRule("CC-BY-SA", "copyleft", "cc_by_sa"),
    LicenseRule("CC-BY-ND", "no_derivatives", "cc_by_nd"),
    LicenseRule("CC-BY", "permissive", "cc_by"),
    LicenseRule("CC0", "public_domain", "cc0"),
    LicenseRule("Unlicense", "public_domain", "unlicense"),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
)
# An open licence often follows an "all rights reserved" copyright notice and overrides it.
_NOTICE = "rights_reserved? copyright?"
RULES = (
    *(
        rule._replace(sentences=f"{_NOTICE} {rule.sentences}")
        for rule in _OPEN_LICENSES
    ),
    LicenseRule("All-Rights-Reserved", "proprietary", "rights_reserved"),
)
