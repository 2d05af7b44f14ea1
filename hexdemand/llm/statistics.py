"""Surface-level text statistics used by the quality rules and the quality classifier."""

import string
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, greatest, lit

from hexdemand.llm.columns import to_utf8_bytes
from hexdemand.sources.scratch import stage

_WHITE_SPACE = string.whitespace.encode()
_CONTINUATION_BYTES = range(0x80, 0xC0)

# Statistics that count bytes by class. Each UTF-8 code point has exactly one non-continuation byte.
_BYTE_CLASSES = {
    "word_chars": bytes(set(range(256)) - {*_WHITE_SPACE, *_CONTINUATION_BYTES}),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!",
    "n_stops": b".,;:?",
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [int(b in byte_class) for byte_class in _BYTE_CLASSES.values()]
        for b in range(256)
    ]
)
_WORD_COUNTS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)
STATISTICS = (*_WORD_COUNTS, *_BYTE_CLASSES)


def text_statistics(text: str | Column) -> Column:
    """Return a struct of the `STATISTICS` counts for the whole text. All are 0 for null text.

    Words are split on ASCII whitespace. ``n_repeat_words`` counts the words covered by trigrams
    that occur more than once. Lines are split on ``\\n`` and blank lines are ignored;
    ``n_dup_lines`` counts the lines that duplicate an earlier one.
    """

    @arrow_udf(", ".join(f"{name} long" for name in STATISTICS))
    def compute_statistics(texts: pa.Array) -> pa.Array:
        counts = np.array(
            [_compute_text_counts(data.as_py()) for data in texts], np.int64
        )
        return pa.StructArray.from_arrays(
            list(counts.reshape(-1, len(STATISTICS)).T), STATISTICS
        )

    # Marked nondeterministic only to stop the optimizer from duplicating the call per field access.
    return compute_statistics.asNondeterministic()(to_utf8_bytes(text))


def compute_document_statistics(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return a staged table of ``doc_id`` and ``statistics``, with one row per row of `docs`."""
    columns = col(id_column).alias("doc_id"), text_statistics(text_column).alias(
        "statistics"
    )
    return stage(docs.select(*columns), "statistics")


def with_labels(doc_stats: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join `doc_stats` to `labels`, adding a ``quality`` of 0 or 1 as ``label``.

    Null ids and other quality values are ignored. Multiple labels for a document are averaged.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1))
    return doc_stats.join(
        valid_labels.groupBy("doc_id").agg(avg("quality").alias("label")), "doc_id"
    )


def safe_ratio(statistics: Column, numerator: str, denominator: str) -> Column:
    """Divide one count by another, clamping the denominator to at least 1 so that 0/0 is 0."""
    return statistics[numerator] / greatest(statistics[denominator], lit(1))


def _compute_text_counts(text: bytes) -> list[int]:
    words, first_seen = text.split(), {}
    word_ids = np.fromiter(
        map(first_seen.setdefault, words, count()), np.int64, len(words)
    )
    lines = list(filter(bytes.strip, text.split(b"\n")))
    class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_CLASS_MATRIX
    )
    word_counts = [len(words), len(first_seen), _count_repeated_words(word_ids)]
    return [
        *word_counts,
        len(lines),
        len(lines) - len(set(lines)),
        *class_counts.tolist(),
    ]


def _count_repeated_words(word_ids: np.ndarray) -> int:
    """Count words in repeated trigrams. Ids must be below the word count to avoid key collisions."""
    base = len(word_ids)
    bigram_keys = word_ids[:-2] * base + word_ids[1:-1]
    if base**3 > np.iinfo(np.int64).max:
        bigram_keys = np.unique(bigram_keys, return_inverse=True)[1]
    trigram_keys = bigram_keys * base + word_ids[2:]
    order = trigram_keys.argsort()
    sorted_keys = trigram_keys[order]
    duplicate_indices = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    repeated = np.zeros(base + 2, bool)
    repeated[order[duplicate_indices] + 2] = repeated[
        order[duplicate_indices + 1] + 2
    ] = True
    return np.count_nonzero(repeated[2:] | repeated[1:-1] | repeated[:-2])
