"""Synthetic documents and brute-force reference implementations of the corpus operators."""

import random
import re
import time
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark import TaskContext

from hexdemand.llm.tables import SCHEMAS
from tests.support import create_arrow_table, get_physical_plan

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "an er in th on re st ou le ar é ü".split()


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate deterministic synthetic sentences from a seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences)


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting synthetic prose in one of three ways."""
    words = generate_prose(seed).split()
    return [" | ".join(words), "### ".join(words), "!! ".join(words).upper()][seed % 3]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash_of(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    shingles = Counter(" ".join(words[i : i + shingle_size]).encode() for i in starts)
    hashes = [
        (xxhash.xxh64_intdigest(shingle, 42), n) for shingle, n in shingles.items()
    ]
    bit_counts = [
        sum(n for value, n in hashes if value >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(starts))


def reference_connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def write_tables(folder: Path, **tables) -> str:
    """Write all corpus tables as Parquet, leaving unspecified tables empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def table_rows(folder: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_no_python_udfs(df) -> None:
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it yields all rows."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            time.sleep(1)
            raise OSError("This task is lost on purpose")

    return df.mapInArrow(inject_failure, df.schema)
