"""Training corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage consumes the full output of the previous one. Results are materialized as Parquet in the
shared directory, so losing an executor requires recomputing at most part of one stage.

All stages except the last preserve their input columns. Nulls and duplicates are handled as in the
underlying :mod:`airtally.llm` operators, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from airtally.llm import queries
from airtally.llm.jaccard import drop_near_duplicates
from airtally.llm.lines import drop_repeated_lines
from airtally.llm.mixing import plan_mix
from airtally.llm.steps import store
from airtally.sources.storage import temporary_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Documents with null or empty text are kept. Duplicate rows get the same classification.
    """
    return queries.toxicity_model(spark, sf_dir).reject(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated lines, drop documents with no remaining lines, and recompute ``n_chars``.

    Documents with null or blank text are kept. Rows with the same ID and text get the same result.
    """
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row of each near-duplicate group. Documents with no words are kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights, preserving its ID.

    Null is treated as a separate source. Documents with no words are excluded.
    """
    return plan_mix(docs, queries.rotating_weights).sample(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute token IDs and digests for every row, including duplicates. Null text has no tokens."""
    return queries.tokenize(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, keeping only the final output on disk."""
    docs = queries.read_table(spark, sf_dir, "documents")
    with temporary_scratch(spark) as scope:
        for name, stage in STAGES:
            docs = store(stage(spark, docs, sf_dir), name)
        scope.keep_latest()
    return docs
