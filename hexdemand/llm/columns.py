"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, regexp_count

# Words are delimited by ASCII whitespace, matching `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: str | Column) -> Column:
    return coalesce(text, lit(""))


def to_utf8_bytes(text: str | Column) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def word_count(text: str | Column) -> Column:
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
