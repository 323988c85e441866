"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "variant",
        "row",
        "digest",
        "node",
        "root",
        "block",
        "score",
        "size",
        "copies",
    ),
    *(
        "line",
        "lines",
        "exact",
        "near",
        "kept",
        "first",
        "host",
        "rank",
        "odd.name",
        "_salt",
    ),
)

_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
_COLUMNS = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 50_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}é" for _ in range(num_words))


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows and add CONFLICTING_COLUMNS."""
    table = pa.Table.from_pylist(
        [dict(zip(_COLUMNS, row)) for row in rows], pa.schema(_COLUMNS)
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def preserves_other_columns(result_df: DataFrame, docs_df: DataFrame) -> bool:
    extra_values = {
        row[name] for row in result_df.collect() for name in CONFLICTING_COLUMNS
    }
    return result_df.dtypes == docs_df.dtypes and extra_values <= {"extra"}
