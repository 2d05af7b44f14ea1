"""Pipeline stages that turn raw documents into training tokens, with production settings.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
but the last return rows from their input unchanged, preserving its schema.

The quality models are trained on the directory's ``documents`` and ``labels`` tables, because the
output of an upstream filter would contain too few negative examples.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from hexdemand.llm import bpe
from hexdemand.llm.columns import word_count
from hexdemand.llm.mixing import MixPlan, round_robin_weights, plan_mix, prose_weight
from hexdemand.llm.quality_classifier import fit_classifier
from hexdemand.llm.quality_rules import fit_rules
from hexdemand.llm.simhash import drop_near_duplicates
from hexdemand.llm.statistics import compute_document_statistics
from hexdemand.llm.tables import read_table, read_vocabulary

MIN_QUALITY_SCORE = 0.7
NEAR_DUPLICATES = {"shingle_words": 3, "max_distance": 3}
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or outliers relative to good examples."""
    stats_df = compute_document_statistics(read_table(spark, sf_dir, "documents"))
    return fit_rules(stats_df, read_table(spark, sf_dir, "labels")).apply(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents scoring below `MIN_QUALITY_SCORE`. Null text is treated as empty."""
    stats_df = compute_document_statistics(read_table(spark, sf_dir, "documents"))
    return fit_classifier(stats_df, read_training_labels(spark, sf_dir)).apply(
        docs, MIN_QUALITY_SCORE
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, plus all rows with a null id."""
    return drop_near_duplicates(docs, **NEAR_DUPLICATES)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix. Null is treated as a separate source."""
    return plan_source_mix(docs, word_count("text"), prose_weight("text")).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids with digests of the ids and decoded text. Null text is treated as empty."""
    return bpe.encode_and_verify(docs, read_vocabulary()).select(
        "doc_id",
        "n_tokens",
        sha2("token_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_bytes",
    )


def plan_source_mix(docs: DataFrame, size: Column, quality: Column) -> MixPlan:
    weights = round_robin_weights(SOURCE_WEIGHTS)
    return plan_mix(docs, weights, size, quality=quality, max_epochs=MAX_EPOCHS)


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set excluded from classifier training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "labels").filter(~held_out())
