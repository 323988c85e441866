"""Count and look up hashed tokens across a corpus without creating one Spark row per token.

Texts are hash-partitioned into *blocks* and the 64-bit key space is range-partitioned into
*shards*. Both grow in number with the corpus, so their size stays bounded. A block sends each
shard its distinct keys for that shard as one packed binary request, and receives one packed
response. A token that appears in every document therefore reaches its shard once per block.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from airtally.llm.arrays import pack_binary, run_starts, sum_by_key, unpack_binary
from airtally.llm.words import chunk_batches

BLOCK_BYTES = 3 << 20
SHARD_BYTES = 8 << 20
_MAX_BUFFERED_KEYS = 2 << 20

COUNTS_SCHEMA = "shard int, keys binary, counts binary"


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def estimate_partition_count(
    spark: SparkSession, total_bytes: int, target_bytes: int
) -> int:
    """Return the partition count for a target size, at least ``spark.sql.shuffle.partitions``."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        ceil(total_bytes / target_bytes),
    )


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard id of each key. Shards are equal ranges of the key space."""
    return ((keys >> 32) * np.uint64(shards) >> 32).astype(np.int32)


def partition_by_shard(
    sorted_keys: np.ndarray, shards: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per non-empty shard, with its slice of each array packed as binary."""
    shard_ids = assign_shards(sorted_keys, shards)
    shard_starts = np.flatnonzero(run_starts(shard_ids))
    offsets = np.append(shard_starts, len(shard_ids))
    packed = {name: pack_binary(values, offsets) for name, values in columns.items()}
    return pa.record_batch({"shard": shard_ids[shard_starts]} | packed)


def count_keys(
    texts: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray], shards: int
) -> DataFrame:
    """Return one row per ``shard`` with its sorted ``keys`` and 64-bit corpus-wide ``counts``."""

    def count_buffered_keys(buffer: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(buffer), return_counts=True)
        return partition_by_shard(
            keys, shards, keys=keys, counts=counts.astype(np.uint32)
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in chunk_batches(batches):
            buffer.append(extract_keys(chunk["text"]))
            if sum(map(len, buffer)) >= _MAX_BUFFERED_KEYS:
                yield count_buffered_keys(buffer)
                buffer = []
        if buffer:
            yield count_buffered_keys(buffer)

    return merge_partial_counts(
        texts.select("text").mapInArrow(count_partition, COUNTS_SCHEMA)
    )


def merge_partial_counts(partial_counts: DataFrame) -> DataFrame:
    """Merge 32-bit partial counts into one row per ``shard`` with 64-bit ``counts``."""

    def merge_shard(shard_rows: pa.Table) -> pa.Table:
        keys, counts = sum_by_key(
            unpack_binary(shard_rows["keys"], np.uint64)[0],
            unpack_binary(shard_rows["counts"], np.uint32)[0],
        )
        packed = {"keys": [keys.tobytes()], "counts": [counts.tobytes()]}
        return pa.table({"shard": shard_rows["shard"][:1]} | packed)

    return partial_counts.groupBy("shard").applyInArrow(merge_shard, COUNTS_SCHEMA)


def build_lookup_response(
    requests: pa.Table, offsets: np.ndarray, results: np.ndarray
) -> pa.Table:
    """Pack a shard's lookup results into one response row per request row."""
    return requests.select(["shard", "block"]).append_column(
        "answers", pack_binary(results, offsets)
    )


LOOKUP_RESPONSE_SCHEMA = "shard int, block long, answers binary"


@dataclass(frozen=True)
class Blocks:
    """Rows with a ``text`` column, hash-partitioned into blocks of about :data:`BLOCK_BYTES`."""

    rows: DataFrame

    @classmethod
    def deal(cls, df: DataFrame, total_bytes: int) -> "Blocks":
        """Assign rows to blocks by hash, given the total size of their text in bytes."""
        num_blocks = estimate_partition_count(df.sparkSession, total_bytes, BLOCK_BYTES)
        return cls(df.withColumn("block", pmod(xxhash64(*df.columns), lit(num_blocks))))

    def ask(
        self, build_requests: Callable[[pa.Table], pa.RecordBatch], *columns: str
    ) -> DataFrame:
        """Build lookup requests: :func:`partition_by_shard` rows with ``columns`` and ``block``."""

        def build_block_requests(block: pa.Table) -> pa.Table:
            requests = pa.table(build_requests(block))
            return requests.append_column(
                "block", pa.repeat(block["block"][0], len(requests))
            )

        schema = ", ".join(
            ["shard int", *(f"{column} binary" for column in columns), "block long"]
        )
        return self.rows.groupBy("block").applyInArrow(build_block_requests, schema)

    def hear(
        self,
        responses: DataFrame,
        dtype: type,
        process_block: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``process_block`` to each block and its lookup results, in ascending key order."""

        def apply_responses(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            return process_block(
                block,
                unpack_binary(block_responses.sort_by("shard")["answers"], dtype)[0],
            )

        cogrouped = self.rows.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(apply_responses, schema)
