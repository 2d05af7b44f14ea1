"""License detection tests. The notices quote public licenses, with fictitious holders and years."""

import re

from pyspark.sql.functions import lit

from hexdemand.llm.license_rules import (
    LICENSE_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from hexdemand.llm.licenses import UNKNOWN_SENTENCE, scan_licenses
from tests.llm.support import DOCS_SCHEMA, assert_no_python_udfs, generate_prose
from tests.support import create_dataframe, get_physical_plan, collect_sorted_rows

BSD = """/*
 * Copyright (c) 2001 Example Org. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above
 *    copyright notice in the documentation.
"""
ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example nor the names of its contributors may be used
 *    to endorse or promote products derived from this software
 *    without specific prior written permission.
"""
ADVERTISING_CLAUSE = (
    " * 3. All advertising materials mentioning features or use of this software.\n"
)
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any\nperson obtaining a copy. "
)
MIT_CONDITION = (
    "The above copyright notice and this permission notice shall be included in all."
)
GNU = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License."""

CASES = [
    (None, [], None),
    ("", [], None),
    (generate_prose(1), [], None),
    (
        "She got her driving licence at MIT. The right answer is under the mitten.",
        [],
        None,
    ),
    ("This is not licensed under the MIT License.", [], None),
    (
        f"{generate_prose(2)}\nReleased under the MIT License.\n{generate_prose(3)}",
        ["MIT"],
        "permissive",
    ),
    (
        f"{generate_prose(4, 200_000)} junk | LICENCED UNDER  the\r\nMIT licence",
        ["MIT"],
        "permissive",
    ),
    (
        'Licensed under the Apache License, Version 2.0 ("License");',
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "It is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (GNU.format("", 2), ["GPL-2.0"], "copyleft"),
    (GNU.format("Lesser ", 2.1), ["LGPL-2.1"], "weak_copyleft"),
    (GNU.format("Affero ", 3), ["AGPL-3.0"], "copyleft"),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC"], "non_commercial"),
    (
        "Available under Creative Commons Attribution-ShareAlike.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    ("Shared under CC BY 4.0", ["CC-BY"], "permissive"),
    ("© 2020 Example, all rights reserved", ["All-Rights-Reserved"], "proprietary"),
    (
        "Copyright 2020 Example. All rights reserved.\nLicensed under MIT.",
        ["MIT"],
        "permissive",
    ),
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (
        BSD + ENDORSEMENT_CLAUSE.replace("Example", "Example Inc."),
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD.replace("2001", ""), ["BSD-2-Clause"], "permissive"),
    ("  Apache License\n  Version 2.0, January 2004", ["Apache-2.0"], "permissive"),
    (ENDORSEMENT_CLAUSE + BSD, ["BSD-2-Clause"], "permissive"),
    (MIT_GRANT + MIT_CONDITION, ["MIT"], "permissive"),
    (MIT_GRANT + "Something else. " + MIT_CONDITION, ["MIT-0"], "permissive"),
    (
        "All rights reserved; may not be distributed.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    (
        "You may combine it with other software that is released under the GPL.",
        [],
        None,
    ),
    ("Some material was previously distributed under the GPL.", [], None),
    ("We provided artistic advice and shared zlib buffers.", [], None),
    (BSD + ADVERTISING_CLAUSE + ENDORSEMENT_CLAUSE, ["BSD-4-Clause"], "permissive"),
    (GNU.format("Library ", 2), ["LGPL-2.0"], "weak_copyleft"),
    ("Released under the LGPL.", ["LGPL"], "weak_copyleft"),
    (
        "GNU Free Documentation License\n Version 1.3, 3 November 2008",
        ["GFDL"],
        "copyleft",
    ),
    (
        "It is subject to the Mozilla Public License Version 1.1",
        ["MPL-1.1"],
        "weak_copyleft",
    ),
    (
        "Available under the terms of the Eclipse Public License v1.0",
        ["EPL-1.0"],
        "weak_copyleft",
    ),
    (
        "Distributed under the Boost Software License, Version 1.0.",
        ["BSL-1.0"],
        "permissive",
    ),
    (
        "The map is made available under the Open Database License.",
        ["ODbL"],
        "copyleft",
    ),
    (
        "This and GPL-3.0\nSPDX-License-Identifier: Zlib\nThat or GPL-2.0",
        ["Zlib"],
        "permissive",
    ),
    (
        "/* SPDX-License-Identifier: (MIT OR Apache-2.0 WITH LLVM-exception) AND GPL-3.0-only */",
        ["MIT", "Apache-2.0", "GPL-3.0"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: GPL-2.0\n// Released under CC0.\nReleased under CC0.",
        ["GPL-2.0", "CC0"],
        "copyleft",
    ),
    (
        "Code is licensed under the MIT License and the data is licensed under CC BY-NC 4.0.",
        ["MIT", "CC-BY-NC"],
        "non_commercial",
    ),
    ("Shared under CC BY-SA, released under MIT", ["CC-BY-SA", "MIT"], "copyleft"),
    (
        "It is not licensed under the GPL but released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("It is not licensed under the GPL or released under the MIT License.", [], None),
    (
        "It is neither licensed under the GPL nor released under the MIT License.",
        [],
        None,
    ),
    (
        "All rights reserved. Copyright 2019 One, copyright 2020 Two, licensed under MIT.",
        ["MIT"],
        "permissive",
    ),
    (
        "Shared under GNU General Public License version 1, February 1989",
        ["GPL-1.0"],
        "copyleft",
    ),
    (
        BSD + ENDORSEMENT_CLAUSE.replace("permission", "consent"),
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        "To state the conditions under which a Package may be copied",
        ["Artistic"],
        "weak_copyleft",
    ),
    ("The person associating CC0 with a Work", ["CC0"], "public_domain"),
    ("Subject to the MPL 2.0", ["MPL-2.0"], "weak_copyleft"),
]


def test_detects_licenses_and_categories(spark):
    docs = create_dataframe(
        spark, [(doc_id, case[0]) for doc_id, case in enumerate(CASES)], DOCS_SCHEMA
    )
    actual = collect_sorted_rows(
        scan_licenses(docs), "doc_id", "licenses", "license_category"
    )
    assert actual == [(doc_id, *case[1:]) for doc_id, case in enumerate(CASES)]


def test_rules_reference_exactly_the_known_sentence_patterns():
    referenced_names = {
        token.rstrip("?") for rule in RULES for token in rule.sentences.split()
    }
    assert referenced_names == {*SENTENCE_PATTERNS, UNKNOWN_SENTENCE} - {"denial"}


def test_every_pattern_alternative_requires_a_license_keyword():
    def requires_keyword(alternation: str) -> bool:
        return all(
            any(keyword in branch for keyword in LICENSE_KEYWORDS)
            for branch in alternation.split("|")
        )

    def collapse_group(match: re.Match) -> str:
        alternation, optional = match.groups()
        return (
            f" {LICENSE_KEYWORDS[0]} "
            if requires_keyword(alternation) and not optional
            else " "
        )

    for name, pattern in SENTENCE_PATTERNS.items():
        while "(" in pattern:
            pattern = re.sub(r"\(([^()]*)\)([?*]|\{0)?", collapse_group, pattern)
        assert requires_keyword(pattern), name


def test_custom_rules_apply_in_order_and_preserve_other_columns(spark):
    docs = spark.range(2).select(
        lit("Staff only. Staff must not share. Staff only!").alias("body"),
        *[lit(1).alias(name) for name in ("names", "Lowered", "matched", "licenses")],
    )
    scanned_df = scan_licenses(
        docs,
        text="body",
        sentences={"staff": "staff only", "secret": "must not share"},
        rules=[
            LicenseRule("Secret", "proprietary", "staff secret"),
            LicenseRule("Staff", "copyleft", "staff"),
        ],
        cues=["staff"],
    )
    assert_no_python_udfs(scanned_df)
    assert "Exchange" not in get_physical_plan(scanned_df)
    expected = (
        1,
        1,
        1,
        ["Secret", "Staff"],
        ["staff", "secret", "staff"],
        "proprietary",
    )
    assert collect_sorted_rows(scanned_df.drop("body")) == [expected] * 2
