"""Distributed word clustering on bigram counts, using the exchange algorithm.

Based on Uszkoreit and Brants, "Distributed Word Clustering for Large Scale Class-Based Language
Modeling" (2008). The bigram counts stay on the executors, partitioned by word. In each pass, every
task reassigns some of its words to the class that most increases the likelihood of a class-bigram
model; only the class-bigram counts and the reassignments are collected to the driver.

The clustered items are *units*, with IDs starting at 0. Unit 0 marks the end of a text and is the
only member of class 0. As in the paper, every task receives the current class assignment of all
units, which takes one byte per unit for up to 256 classes.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from airtally.llm.arrays import mix64, pack_binary, run_starts, unpack_binary
from airtally.llm.shards import partition_by_shard, assign_shards
from airtally.llm.steps import store

UNITS_PER_PARTITION = 2048
PARTITIONS_PER_SHARD = 2

# "sides" encodes 2 * the unit's index within its partition, plus 1 if it is second in the bigram.
_LINK_TYPES = {"sides": np.uint16, "others": np.uint32, "counts": np.int64}


def count_unit_bigrams(units: np.ndarray, shards: int) -> pa.RecordBatch:
    """Count (previous unit, unit) bigrams in texts that are each terminated by unit 0.

    Each 64-bit key packs the two unit IDs. Keys are sharded by hash to distribute them evenly.
    """
    units = units.astype(np.uint64)
    keys, counts = np.unique(np.roll(units, 1) << 32 | units, return_counts=True)
    order = np.argsort(assign_shards(mix64(keys), shards), kind="stable")
    keys = keys[order]
    counts = counts[order].astype(np.uint32)
    return partition_by_shard(mix64(keys), shards, keys=keys, counts=counts)


class _NeighbourCounts(NamedTuple):
    """Bigram counts by neighbour class, and self-bigram counts, for each unit in a partition."""

    units: np.ndarray
    after: np.ndarray
    before: np.ndarray
    doubled: np.ndarray


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[row : row + 1] for batch in batches for row in range(len(batch)))


def _partition_by_unit(
    batches: Iterable[pa.RecordBatch], parts: int
) -> Iterator[pa.RecordBatch]:
    """Route each bigram to the partitions of both its units. Units are partitioned round-robin."""
    for shard in _rows(batches):
        keys = unpack_binary(shard["keys"], np.uint64)[0]
        counts = unpack_binary(shard["counts"], np.int64)[0]
        unit_ids = (keys >> 32).astype(np.uint32), keys.astype(np.uint32)
        for is_second in (0, 1):
            local_ids, partition_ids = divmod(unit_ids[is_second], parts)
            order = np.lexsort((local_ids, partition_ids))
            offsets = np.append(
                np.flatnonzero(run_starts(partition_ids[order])), len(order)
            )
            links = 2 * local_ids + is_second, unit_ids[1 - is_second], counts
            packed_columns = {
                name: pack_binary(values[order].astype(dtype), offsets)
                for (name, dtype), values in zip(_LINK_TYPES.items(), links)
            }
            yield pa.record_batch(
                {"part": partition_ids[order[offsets[:-1]]].astype(np.int64)}
                | packed_columns
            )


def _pack_partition(pieces: pa.Table) -> pa.Table:
    """Compress a partition's links into one blob, since every pass moves them through the JVM."""
    links = pa.table(
        {
            name: unpack_binary(pieces[name], dtype)[0]
            for name, dtype in _LINK_TYPES.items()
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, links.schema, options=options) as writer:
        writer.write_table(links)
    return pa.table(
        {"part": pieces["part"][:1], "links": [sink.getvalue().to_pybytes()]}
    )


def _iter_neighbour_counts(
    batches: Iterable[pa.RecordBatch], class_of: np.ndarray, classes: int
) -> Iterator[_NeighbourCounts]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for partition in _rows(batches):
        links = pa.ipc.open_stream(
            partition["links"][0].as_py(), options=options
        ).read_all()
        sides, neighbours, counts = (
            links[name].to_numpy().astype(np.int64) for name in _LINK_TYPES
        )
        units = np.arange(
            partition["part"][0].as_py(), len(class_of), partition["parts"][0].as_py()
        )
        class_bins = np.where(
            neighbours == units[sides >> 1], np.int64(classes), class_of[neighbours]
        )
        histogram = np.bincount(
            sides * (classes + 1) + class_bins, counts, len(units) * 2 * (classes + 1)
        )
        histogram = histogram.reshape(len(units), 2, classes + 1)
        yield _NeighbourCounts(
            units, histogram[:, 0, :-1], histogram[:, 1, :-1], histogram[:, 0, -1]
        )


def _count_class_bigrams(
    batches: Iterable[pa.RecordBatch], class_of: np.ndarray, classes: int
) -> Iterator[pa.RecordBatch]:
    bigrams = np.zeros((classes, classes))
    for units, outgoing, _, self_counts in _iter_neighbour_counts(
        batches, class_of, classes
    ):
        np.add.at(bigrams, class_of[units], outgoing)
        np.add.at(bigrams, (class_of[units], class_of[units]), self_counts)
    yield pa.record_batch({"bigrams": [bigrams.tobytes()]})


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(bigrams: np.ndarray) -> float:
    """Return the class-dependent term of the training text's log-likelihood."""
    return _xlogx(bigrams).sum() - 2 * _xlogx(bigrams.sum(axis=1)).sum()


def class_gains(
    bigrams: np.ndarray,
    current_class: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the log-likelihood gain from moving a unit from ``current_class`` to each class."""
    remaining = bigrams.copy()
    class_totals = bigrams.sum(axis=1)
    unit_total = outgoing.sum() + self_count
    class_totals[current_class] -= unit_total
    remaining[current_class] -= outgoing
    remaining[:, current_class] -= incoming
    remaining[current_class, current_class] -= self_count
    baseline = _xlogx(remaining)
    diagonal = remaining.diagonal()
    gains = (_xlogx(remaining + outgoing) - baseline).sum(axis=1) + (
        _xlogx(remaining.T + incoming) - baseline.T
    ).sum(axis=1)
    gains += _xlogx(diagonal + outgoing + incoming + self_count) + _xlogx(diagonal)
    gains -= _xlogx(diagonal + outgoing) + _xlogx(diagonal + incoming)
    gains -= 2 * (_xlogx(class_totals + unit_total) - _xlogx(class_totals))
    return gains - gains[current_class]


def _propose_class_moves(
    batches: Iterable[pa.RecordBatch],
    class_of: np.ndarray,
    bigrams: np.ndarray,
    free: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for neighbour_counts in _iter_neighbour_counts(batches, class_of, len(bigrams)):
        moves = []
        for unit, *counts in zip(*neighbour_counts):
            if free[unit]:
                gains = class_gains(bigrams, class_of[unit], *counts)[1:]
                if gains.max() > 0:
                    moves.append((unit, 1 + gains.argmax()))
        yield pa.record_batch(
            list(np.array(moves, np.int64).reshape(-1, 2).T), ["unit", "target"]
        )


def cluster_units(
    bigram_counts: DataFrame,
    shards: int,
    unit_counts: np.ndarray,
    classes: int,
    passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's class and the class-bigram counts, given summed :func:`count_unit_bigrams` output.

    Classes are initialized round-robin in descending unit frequency. Only a random half of the
    units may move in each pass, since moving all at once would oscillate. The assignment with the
    highest log-likelihood is returned.
    """
    num_partitions = max(
        PARTITIONS_PER_SHARD * shards, ceil(len(unit_counts) / UNITS_PER_PARTITION)
    )
    schema = "part long, sides binary, others binary, counts binary"
    links_df = bigram_counts.mapInArrow(
        partial(_partition_by_unit, parts=num_partitions), schema
    )
    partitions_df = links_df.groupBy("part").applyInArrow(
        _pack_partition, "part long, links binary"
    )
    partitions_df = store(
        partitions_df.withColumn("parts", lit(num_partitions)), "neighbours"
    )

    def collect_class_bigrams(class_of: np.ndarray) -> np.ndarray:
        task = partial(_count_class_bigrams, class_of=class_of, classes=classes)
        partial_counts = partitions_df.mapInArrow(task, "bigrams binary").toArrow()[
            "bigrams"
        ]
        return (
            unpack_binary(partial_counts, np.float64)[0]
            .reshape(-1, classes, classes)
            .sum(axis=0)
        )

    class_of = np.zeros(len(unit_counts), np.min_scalar_type(classes - 1))
    units_by_frequency = 1 + np.argsort(-unit_counts[1:], kind="stable")
    class_of[units_by_frequency] = 1 + np.arange(len(units_by_frequency)) % (
        classes - 1
    )
    candidates = [(class_of, collect_class_bigrams(class_of))]
    rng = np.random.default_rng(0)
    for iteration in range(passes):
        class_of, bigrams = candidates[-1]
        sample_mask = (
            rng.random(len(class_of)) < 0.5 if iteration % 2 == 0 else ~sample_mask
        )
        is_movable = sample_mask & (unit_counts > 0) & (class_of > 0)
        task = partial(
            _propose_class_moves, class_of=class_of, bigrams=bigrams, free=is_movable
        )
        moves = partitions_df.mapInArrow(task, "unit long, target long").toArrow()
        if len(moves):
            class_of = class_of.copy()
            class_of[moves["unit"].to_numpy()] = moves["target"].to_numpy()
            candidates.append((class_of, collect_class_bigrams(class_of)))
    return max(candidates, key=lambda candidate: log_likelihood(candidate[1]))
