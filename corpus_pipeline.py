"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents for training."""

from pyspark.sql import DataFrame, SparkSession

from hexdemand.llm import stages
from hexdemand.llm.tables import read_table
from hexdemand.sources.scratch import stage

STAGES = [
    ("quality_rules", stages.apply_quality_rules),
    ("quality_classifier", stages.apply_quality_classifier),
    ("simhash_near_dedup", stages.remove_near_duplicates),
    ("mix_sources", stages.mix_sources),
    ("bpe_round_trip", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return one row per sampled document copy.

    Each stage's output is checkpointed as Parquet in the shared directory and read by the next
    stage, so losing an executor never recomputes a completed stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
