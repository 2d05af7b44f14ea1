"""Queries that run each corpus operator on its full input table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2

from hexdemand.llm import stages
from hexdemand.llm.columns import word_count
from hexdemand.llm.embeddings import cluster_by_embedding
from hexdemand.llm.groups import skew_join_groups
from hexdemand.llm.licenses import scan_licenses
from hexdemand.llm.mixing import prose_weight
from hexdemand.llm.packing import PackingConfig, PackedDataset
from hexdemand.llm.quality_classifier import fit_classifier
from hexdemand.llm.quality_rules import base_failed, fit_rules
from hexdemand.llm.simhash import cluster_by_simhash
from hexdemand.llm.statistics import compute_document_statistics
from hexdemand.llm.tables import read_table, read_vocabulary
from hexdemand.llm.warc import WarcDataset
from hexdemand.sources.scratch import new_scratch_path, stage

MIN_COSINE = 0.93
SEQUENCE_LENGTH = 2048
END_OF_TEXT = b"<|endoftext|>"


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return each record's type and payload size.

    Revisit records have no payload, so they report the size of the response with the same digest.
    """
    archive = WarcDataset(spark, new_scratch_path(spark, "warc"))
    archive.write(read_table(spark, sf_dir, "pages"))
    records_df = archive.read(archive.index()).withColumn(
        "payload", length("payload").cast("long")
    )
    records_df = stage(records_df, "warc-records")
    payloads_df = records_df.groupBy("payload_digest").agg(
        F.max("payload").alias("payload_bytes"), count("*").alias("n_pages")
    )
    payloads_df = stage(payloads_df, "payloads")
    return skew_join_groups(
        records_df, payloads_df, ["payload_digest"], "n_pages"
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    metrics = {"size": word_count("text"), "quality": prose_weight("text")}
    docs = read_table(spark, sf_dir, "documents").withColumns(metrics)
    metrics_df = stage(docs.select("doc_id", "source", *metrics), "sizes")
    plan = stages.plan_source_mix(metrics_df, col("size"), col("quality"))
    sampled_words = (col("size") * col("mix.copies")).alias("taken")
    return plan.assign(metrics_df).select(
        "doc_id",
        "size",
        "mix.source_size",
        "mix.target",
        sampled_words,
        "source",
        "mix.copies",
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's declared licenses and their most restrictive category."""
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "licenses", "license_category", "license_sentences"
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's cluster and its number of near duplicates with the same label."""
    return cluster_by_embedding(read_table(spark, sf_dir, "embeddings"), MIN_COSINE)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents into shards, then read back and summarize each sequence."""
    vocabulary = read_vocabulary()
    config = PackingConfig(
        SEQUENCE_LENGTH, vocabulary.special[END_OF_TEXT], len(vocabulary.tokens)
    )
    dataset = PackedDataset(spark, new_scratch_path(spark, "packed"))
    dataset.write(read_table(spark, sf_dir, "documents"), config, vocabulary)
    sequences_df = dataset.read(dataset.index())
    return sequences_df.withColumn("ids_sha256", sha2("token_bytes", 256)).drop(
        "token_bytes"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being good, training without the held-out labels."""
    stats_df = compute_document_statistics(read_table(spark, sf_dir, "documents"))
    classifier = fit_classifier(stats_df, stages.read_training_labels(spark, sf_dir))
    return stats_df.select(
        "doc_id",
        stages.held_out().alias("held_out"),
        classifier.score(col("statistics")).alias("score"),
    ).withColumn("predicted", (col("score") >= stages.MIN_QUALITY_SCORE).cast("int"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, sf_dir, "documents")
    return stages.tokenize(spark, docs, sf_dir).drop("token_bytes")


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return cluster_by_simhash(
        read_table(spark, sf_dir, "documents"), **stages.NEAR_DUPLICATES
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the quality rules."""
    stats_df = compute_document_statistics(read_table(spark, sf_dir, "documents"))
    rules = fit_rules(stats_df, read_table(spark, sf_dir, "labels"))
    statistics = col("statistics")
    output_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return stats_df.withColumn("anomaly", rules.anomaly(statistics)).select(
        "doc_id",
        *[statistics[name].alias(name) for name in output_fields],
        base_failed(statistics).alias("base_failed"),
        rules.keeps(statistics, col("anomaly")).alias("kept"),
        "anomaly",
    )
