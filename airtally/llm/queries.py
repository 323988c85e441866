"""Queries that run the corpus operators with production settings on a data directory's tables.

``documents`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id`` and ``toxic``;
``pages`` has ``page_id`` and ``url``; ``embeddings`` has ``vec_id`` and ``embedding``. Where an
operator returns full text, its query returns the SHA-256 digest instead.
"""

import os
from collections.abc import Sequence
from itertools import cycle
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airtally.functions.sql import aliased_columns
from airtally.llm import bpe
from airtally.llm.documents import in_fold
from airtally.llm.jaccard import near_duplicate_groups
from airtally.llm.language_model import fit_language_model
from airtally.llm.lines import find_repeated_lines
from airtally.llm.mixing import Source, plan_mix
from airtally.llm.neighbours import VectorIndex
from airtally.llm.quality import evaluate_quality
from airtally.llm.substrings import remove_repeated_passages
from airtally.llm.toxicity import ToxicityModel, fit_toxicity
from airtally.llm.urls import UrlFilter

TOKENIZER_FILE = "word_bpe_49k.json"
TOXICITY_HELD_OUT_FOLD = 0
LANGUAGE_MODEL_HELD_OUT_FOLD = 1
URL_RULES = (
    {"host": "net", "path": "/", "verdict": "block"},
    {"host": "example.net", "path": "/en/", "verdict": "allow"},
    {"host": "example.com", "path": "/de/", "verdict": "block"},
    {"host": "org", "path": "/fr/", "verdict": "allow"},
)
QUERY_ID_STRIDE = 20
NUM_NEIGHBOURS = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out fold."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity(docs, labels.where(~in_fold(TOXICITY_HELD_OUT_FOLD)))


def rotating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's token ``ids``, token count, and digests of the ids and decoded text.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    return bpe.encode(docs, bpe.load_tokenizer(str(path)), decoded=True).select(
        "doc_id",
        *aliased_columns(
            n_tokens="bigint(size(ids))",
            ids_sha256="sha2(concat_ws(' ', CAST(ids AS array<string>)), 256)",
            decoded_sha256="sha2(decoded, 256)",
        ),
        "ids",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into BPE tokens and decode it again."""
    return tokenize(read_table(spark, data_dir, "documents")).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels from training."""
    return (
        toxicity_model(spark, data_dir)
        .score(read_table(spark, data_dir, "documents"))
        .select("doc_id", in_fold(TOXICITY_HELD_OUT_FOLD).alias("held_out"), "score")
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines within an edit distance of 3%, or two edits, of an earlier line."""
    return find_repeated_lines(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first occurrence."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256", "spans"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(pa.Table.from_pylist(URL_RULES))
    return UrlFilter.build(rules).judge(read_table(spark, data_dir, "pages"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the quality rules, using its source as the host."""
    return evaluate_quality(read_table(spark, data_dir, "documents"), "source")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation for a data mix the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, rotating_weights).allocate(docs)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class-bigram model trained on four fifths of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(LANGUAGE_MODEL_HELD_OUT_FOLD)
    scores = fit_language_model(docs.where(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % QUERY_ID_STRIDE == 0)
    return VectorIndex.build(embeddings).search(queries, NUM_NEIGHBOURS)
