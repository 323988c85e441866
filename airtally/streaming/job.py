"""Shared streaming utilities: file sources, query lifecycle and idempotent sinks."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from airtally.session import changed_settings
from airtally.sources import storage
from airtally.sources.sinks import write_table
from airtally.sources.tables import SCHEMAS

SMALL_STATE_PARTITIONS = 8

_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader with effectively no file age limit.

    By default, Spark ignores files that are a week older than the newest one.
    """
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def airings_stream(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the airings Parquet table as a stream; ``path`` is a directory or a single file."""
    # A file stream accepts only a directory or a glob, so wrap the name in braces to make a glob.
    parent, _, name = storage.qualify_path(spark, path).rpartition("/")
    return file_stream(spark, SCHEMAS["airings"], files_per_batch).parquet(
        f"{parent}/{{{name}}}"
    )


def large_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for unbounded state, defaulting to RocksDB to keep it off the heap."""
    return {_STATE_STORE: spark.conf.get(_STATE_STORE, None) or _ROCKSDB}


def small_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for state bounded by the number of lookup keys and dates.

    Shuffle partitions are capped because each one adds a state store commit.
    """
    return {
        _PARTITIONS: str(min(int(spark.conf.get(_PARTITIONS)), SMALL_STATE_PARTITIONS))
    }


def checkpoint_path(path: str) -> str:
    """Return the checkpoint location of the stream that writes under ``path``."""
    return f"{path}/_checkpoint"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes under ``path``; ``read`` returns its output table.

    ``settings`` apply to the session only during startup; the query keeps its own copy.
    """

    spark: SparkSession
    path: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        with changed_settings(self.spark, self.settings):
            return self.writer.trigger(**trigger).start(
                checkpointLocation=checkpoint_path(self.path)
            )

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger at the given interval."""
        return self._start(processingTime=every)

    def catch_up(self) -> DataFrame:
        """Process all input added since the last run, then stop and return the output table."""
        self._start(availableNow=True).awaitTermination()
        return self.read()


@dataclass(frozen=True)
class BatchTable:
    """An append-only Parquet table partitioned by batch ID. A replay overwrites its partition."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write one micro-batch and return the written rows."""
        return write_table(batch_df, f"{self.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        if not storage.exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path).drop("batch")


@dataclass(frozen=True)
class WeeklyTable:
    """Aggregates partitioned by ``week_start``; a micro-batch rewrites only the affected weeks.

    Each batch directory contains those weeks and a manifest that maps every week to the batch with
    its latest data. Writing the manifest commits the batch. A replay starts from the manifest that
    precedes its own.
    """

    spark: SparkSession
    path: str
    schema: str

    def _note(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}/_WEEKS"

    def _holders(self, before: float = inf) -> dict[str, int]:
        names = storage.list_child_names(self.spark, self.path)
        batch_ids = (
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )
        for batch_id in sorted(batch_ids, reverse=True):
            if batch_id < before and storage.exists(self.spark, self._note(batch_id)):
                return json.loads(storage.read_marker(self.spark, self._note(batch_id)))
        return {}

    def _read_weeks(self, manifest: Mapping[str, int]) -> DataFrame:
        if not manifest:
            return self.spark.createDataFrame([], self.schema).limit(0)
        paths = (
            f"{self.path}/batch={batch_id}/week={week}"
            for week, batch_id in manifest.items()
        )
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """Read the latest committed aggregates."""
        return self._read_weeks(self._holders())

    def revise(
        self,
        batch_id: int,
        weeks: Sequence[str],
        update_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite ``weeks`` by applying ``update_fn`` to their rows from before this batch."""
        manifest = self._holders(before=batch_id)
        existing_df = self._read_weeks(
            {week: manifest[week] for week in weeks if week in manifest}
        )
        updated_df = update_fn(existing_df).selectExpr(
            "*", "string(week_start) AS week"
        )
        write_table(updated_df, f"{self.path}/batch={batch_id}", ["week"])
        manifest_path = self._note(batch_id)
        storage.write_note(
            self.spark,
            f"{manifest_path}.new",
            json.dumps(manifest | dict.fromkeys(weeks, batch_id)),
        )
        storage.rename(self.spark, f"{manifest_path}.new", manifest_path)
