"""File system utilities for any Spark-accessible storage, and shared scratch directories."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any, NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession

from airtally.errors import AirtallyError
from airtally.functions.sql import literal, aliased_columns
from airtally.session import changed_settings

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_NOT_IN_A_PATH = "/../"
_temporary_dirs: ContextVar[list[str]] = ContextVar("temporary_dirs")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM: fetching them through Py4J costs a millisecond per entry.
    children = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined = spark._jvm.scala.Predef.genericWrapArray(children).mkString(_NOT_IN_A_PATH)
    return [child.rpartition("/")[2] for child in joined.split(_NOT_IN_A_PATH) if child]


def list_child_names_df(spark: SparkSession, path: str) -> DataFrame:
    """List a directory's direct children as a ``file_name`` column, without leaving the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    jvm = spark._jvm
    wrap_array = spark._jvm.scala.Predef.genericWrapArray
    children = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
    joined = wrap_array(children).addString(
        jvm.scala.collection.mutable.StringBuilder(), _NOT_IN_A_PATH
    )
    paths = jvm.java.util.regex.Pattern.compile(re.escape(_NOT_IN_A_PATH)).split(joined)
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    paths_jdf = spark._jsparkSession.createDataset(
        wrap_array(paths).toSeq(), string_encoder
    ).toDF()
    return DataFrame(paths_jdf, spark).selectExpr(
        "substring_index(value, '/', -1) AS file_name"
    )


def load_files_by_name(
    reader: DataFrameReader, directory: str, names_df: DataFrame
) -> DataFrame:
    """Read only the files named in the ``file_name`` column, without listing their directory.

    The paths are passed directly to Spark's file index, which holds all paths of a scan anyway.
    """
    spark = names_df.sparkSession
    paths_df = names_df.selectExpr(
        f"concat({literal(qualify_path(spark, directory) + '/')}, file_name)"
    )
    jvm_paths = getattr(paths_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).collect()
    with changed_settings(spark, listing_parallelism_settings(spark)):
        return DataFrame(
            reader.option("__globPaths__", False)._jreader.load(jvm_paths), spark
        )


def listing_parallelism_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap file listing parallelism, avoiding one task per input file."""
    num_tasks = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the qualified, URL-encoded path in the format used by ``_metadata.file_path``."""
    _, hadoop_path = _get_fs_and_path(spark, qualify_path(spark, path))
    return hadoop_path.toUri().toString().rstrip("/")


class FileMetadata(NamedTuple):
    """A file's size in bytes and modification time in Unix epoch seconds."""

    size: int
    modified_seconds: int


def get_file_metadata(spark: SparkSession, path: str) -> FileMetadata | None:
    """Return a file's metadata, or None if the path is missing or is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isFile(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    return FileMetadata(status.getLen(), status.getModificationTime() // 1000)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory within its file system. The destination must not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, new_path)[1]
    ):
        raise OSError(f"could not rename {path} to {new_path}")


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a marker file, optionally containing a short text."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the contents of a marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="airtally-")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured directory for intermediate data. Only local mode has a fallback."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise AirtallyError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_dir()


def new_scratch_dir(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Return a unique scratch path, under the shared directory by default.

    The path is cleaned up only if it was created inside :func:`temporary_scratch`.
    """
    path = (
        f"{parent or f'{get_shared_dir(spark)}/airtally'}/{purpose}-{uuid.uuid4().hex}"
    )
    _temporary_dirs.get([]).append(path)
    return path


class ScratchScope(NamedTuple):
    """The scratch directories of the current scope and of its enclosing scope."""

    made: list[str]
    outer: list[str]

    def keep_latest(self) -> None:
        """Transfer the latest directory to the enclosing scope so that it outlives this one."""
        self.outer.append(self.made.pop())


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[ScratchScope]:
    """On exit, delete only the scratch directories created inside the block.

    DataFrames built in the block may read from those directories, so do not use them afterwards.
    """
    scope = ScratchScope([], _temporary_dirs.get([]))
    token = _temporary_dirs.set(scope.made)
    try:
        yield scope
    finally:
        _temporary_dirs.reset(token)
        for path in scope.made:
            fs, hadoop_path = _get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage with an eager, reliable checkpoint that survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that Spark has accurate size statistics."""
    path = new_scratch_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, purpose: str, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute SQL aggregates over all rows in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *aliased_columns(**metrics)), purpose
    )
    return materialized_df, observation.get
