"""Sentence-based licence detection, using only Spark expressions and no shuffle.

Text is split into sentences. Each is normalised and labelled with every licence pattern it matches,
or ``other`` if there are none. Ordered rules then match sequences of labels, so a licence is
identified by its consecutive clauses regardless of line wrapping, comment markers or punctuation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    concat,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from hexdemand.llm.columns import text_or_empty, unique_column_name
from hexdemand.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN_SENTENCE = "other"

# A single line break is not a sentence boundary unless the next line starts a notice.
_SENTENCE_END = "|".join(
    [
        r"[.!?:](?=\s)(?<!\bv\.|identifier:)",
        r"\n[ \t\r/*#;-]*+\n",
        r"\n(?=[ \t/*#;-]*+(?:spdx|copyright [(©\d]|all rights|(?:licen[sc]|releas)ed under))",
    ]
)
_SPDX_TAG = "spdx-license-identifier:"
# Matches an SPDX licence operand and its trailing operator, after the tag or the previous match.
_SPDX_OPERAND = (
    rf"((?:{_SPDX_TAG}|\G(?!\A))[ (]*+[\w.+-]++(?: with [\w.+-]++)?[ )]++)(?:and|or)\b"
)


def scan_licenses(
    docs: DataFrame,
    *,
    text: str = "text",
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Detect the licences in each row of `docs`, adding or replacing three columns.

    * ``license_sentences``: the labels of all recognised sentences, in order.
    * ``licenses``: the names of the rules that matched, in order of first appearance.
    * ``license_category``: the most restrictive of their `CATEGORIES`; null if there are none.

    Every licence in an SPDX expression counts, whether it is joined by ``AND`` or by ``OR``.
    Null and empty texts have no sentences and no licences. Rows are processed independently.
    """
    lower_col, labels_col, matches_col = (
        unique_column_name(docs, name) for name in ("lowered", "names", "matched")
    )

    def has_keyword(column: Column) -> Column:
        return reduce(or_, map(column.contains, cues))

    def label_sentence(sentence: Column) -> Column:
        # Bind the normalised sentence via a single-element array so it is evaluated only once.
        matches = transform(
            array(_normalise_sentence(sentence)),
            lambda s: _match_sentence_patterns(s, sentences),
        )
        labels = get(F.filter(matches, lambda x: size(x) > 0), 0)
        return coalesce(
            when(has_keyword(sentence), labels), array(lit(UNKNOWN_SENTENCE))
        )

    # Drop fragments without letters, such as list numbers, so they don't break up a sequence.
    text_sentences = F.filter(
        _split_sentences(col(lower_col)), lambda sentence: sentence.rlike(r"\p{L}")
    )
    all_labels = flatten(transform(text_sentences, label_sentence))
    empty_array = array().cast("array<string>")
    return (
        docs.withColumn(lower_col, lower(text_or_empty(text)))
        .withColumn(
            labels_col,
            when(has_keyword(col(lower_col)), all_labels).otherwise(empty_array),
        )
        .withColumn("license_sentences", array_remove(labels_col, UNKNOWN_SENTENCE))
        .withColumn(
            matches_col,
            when(
                size("license_sentences") > 0,
                _match_license_rules(col(labels_col), rules),
            ),
        )
        .withColumn("licenses", array_distinct(coalesce(matches_col, empty_array)))
        .withColumn("license_category", _strictest_category(col(matches_col), rules))
        .drop(lower_col, labels_col, matches_col)
    )


def _split_sentences(text: Column) -> Column:
    """Split lowercase text into sentences, first giving each SPDX operand its own line and tag."""
    tagged = regexp_replace(text, _SPDX_OPERAND, f"$1\n{_SPDX_TAG}")
    return split(when(text.contains(_SPDX_TAG), tagged).otherwise(text), _SENTENCE_END)


def _normalise_sentence(sentence: Column) -> Column:
    """Normalise to space-padded alphanumeric tokens, using the American spelling "license"."""
    normalised = replace(sentence, lit("licenc"), lit("licens"))
    normalised = replace(normalised, lit("©"), lit(" copyright "))
    return regexp_replace(
        concat(lit(" "), normalised, lit(" ")), r"[^\p{L}\p{N}]+", " "
    )


def _match_sentence_patterns(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the distinct labels of all non-overlapping matches, from left to right.

    Each match is replaced by ``<`` and a comma-separated list of all capture groups. Only one group
    is non-empty, so the number of leading commas is the index of the matching pattern.
    """
    groups = {
        f"sentence{index}": pattern for index, pattern in enumerate(patterns.values())
    }
    combined_pattern = "|".join(
        f"(?<{group}>{pattern})" for group, pattern in groups.items()
    )
    backreferences = ",".join(f"${{{group}}}" for group in groups)
    marked = regexp_replace(
        sentence, f" (?:{combined_pattern})(?= )", f"<{backreferences}"
    )
    leading_commas = regexp_extract_all(marked, lit("<(,*)"))
    labels = lit(list(patterns))
    return array_distinct(transform(leading_commas, lambda x: get(labels, length(x))))


def _match_license_rules(labels: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the names of the rules that match the sentence labels.

    Rules are applied in order, each replacing its matching ``<label>`` sequences with ``[name]``.
    """

    def build_pattern(rule: LicenseRule) -> str:
        tokens = rule.sentences.split()
        return "".join(
            f"(?:<{s[:-1]}>)?" if s.endswith("?") else f"<{s}>" for s in tokens
        )

    sequence = concat(lit("<"), array_join(labels, "><"), lit(">"))
    for rule in rules:
        sequence = regexp_replace(sequence, build_pattern(rule), f"[{rule.name}]")
    return regexp_extract_all(sequence, lit(r"\[([^\]]+)\]"))


def _strictest_category(licenses: Column, rules: Sequence[LicenseRule]) -> Column:
    cases = []
    for category in reversed(CATEGORIES):
        if names := sorted({rule.name for rule in rules if rule.category == category}):
            cases.append(when(arrays_overlap(licenses, lit(names)), category))
    return coalesce(*cases)
