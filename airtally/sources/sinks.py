"""Write job output so that a rerun replaces the previous output only on success."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from airtally.errors import ForeignOutputError
from airtally.sources import storage

MARKER = "_AIRTALLY_OUTPUT"


def claim_output(spark: SparkSession, path: str) -> bool:
    """Mark a new or empty folder as job output and return whether it was already marked.

    Unmarked, non-empty folders are rejected so a mistyped path cannot overwrite feeds or tables.
    """
    if storage.exists(spark, f"{path}/{MARKER}"):
        return True
    if child_names := storage.list_child_names(spark, path):
        raise ForeignOutputError(
            f"{path} holds {min(child_names)}, which is not a job's output"
        )
    storage.write_note(spark, f"{path}/{MARKER}")
    return False


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a folder to append output to. The output is at ``path`` once the block succeeds.

    Previous output stays in place until then. Rather than being deleted, it is renamed to a
    hidden sibling, ``.<name>.replaced-...``, and left to the storage retention policy.
    """
    if not claim_output(spark, path):
        yield path
        return
    parent, _, name = storage.qualify_path(spark, path).rpartition("/")
    with storage.temporary_scratch(spark):
        staging_dir = storage.new_scratch_dir(spark, f".{name}.new", parent)
        claim_output(spark, staging_dir)
        yield staging_dir
        storage.rename(spark, path, f"{parent}/.{name}.replaced-{uuid.uuid4().hex}")
        storage.rename(spark, staging_dir, path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a Parquet table and return a DataFrame that reads it back."""
    with replacing(df.sparkSession, path) as output_dir:
        df.write.parquet(output_dir, "append", partitionBy=list(partition_by) or None)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.selectExpr(*df.columns) if partition_by else stored_df
