"""Approximate nearest neighbour search by inner product, using an IVF index and an adaptive scan.

Each vector is assigned to the inverted list of its nearest centroid, and lists are split into cells
of bounded size. Query blocks are routed to the cells of the lists they probe. The search runs in
rounds over a growing number of lists. Each round uses the previous round's scores as thresholds,
so that :mod:`~airtally.llm.dimension_scan` prunes most candidates early.

The number of lists to probe depends on how clustered the vectors are, so it is calibrated with a
brute-force search on sampled queries: half set the number of lists and half validate the recall.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from airtally.functions.sql import exprs, aliased_columns
from airtally.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    unpack_binary,
)
from airtally.llm.dimension_scan import (
    DimensionScan,
    Pairs,
    top_k_per_query,
    inner_products,
)
from airtally.llm.steps import store, materialize_with_metrics
from airtally.sources.storage import temporary_scratch

CELL_VECTORS = 2048
FIRST_ROUND_LISTS = 4
ROUND_GROWTH = 16

_QUERY_BATCH_SIZE = 128
_ROW_BATCH_SIZE = 1024
_PAIRS_PER_TASK = 4_000_000
_SAMPLE_PER_LIST = 16
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double, list int"


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    typed = rows.select(
        *aliased_columns(id="bigint(vec_id)", vector="CAST(embedding AS array<double>)")
    )
    return typed.where(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``dimensions``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    columns = concat_ranges(np.zeros_like(lengths), lengths)
    matrix[lengths_to_segment_ids(lengths), columns] = pc.list_flatten(
        vectors
    ).to_numpy()
    return np.ascontiguousarray(matrix[:, :dimensions])


def _slice_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[i : i + rows] for batch in batches for i in range(0, len(batch), rows)
    )


def _sample(vectors: DataFrame, total: int, rows: int) -> pa.Table:
    """Return a deterministic, hash-based sample of at most ``rows`` rows."""
    row_hash = pmod(xxhash64("id", "vector"), lit(2**40))
    oversampled = vectors.where(row_hash < 2**40 * (1.2 * rows + 20) / max(total, 1))
    return oversampled.orderBy(row_hash).limit(rows).toArrow()


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(
        np.linalg.norm(rows, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _nearest_lists(centroids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    chunks = np.array_split(vectors, len(vectors) // _ROW_BATCH_SIZE + 1)
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def _probe_order(centroids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return np.argsort(-(queries @ centroids.T), axis=1, kind="stable")


def _fit_centroids(
    sample: np.ndarray, lists: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit centroids with spherical k-means on the sample's distinct unit vectors."""
    unit_vectors = rng.permutation(np.unique(_l2_normalize(sample), axis=0))
    centroids = (
        unit_vectors[:lists] if len(unit_vectors) else np.ones((1, sample.shape[1]))
    )
    for _ in range(10):
        sums = centroids * 1e-6
        np.add.at(sums, _nearest_lists(centroids, unit_vectors), unit_vectors)
        centroids = _l2_normalize(sums)
    return centroids


def _read_block(row: pa.RecordBatch, prefix: str = "") -> tuple[np.ndarray, np.ndarray]:
    ids = unpack_binary(row[f"{prefix}ids"], np.int64)[0]
    return ids, unpack_binary(row[f"{prefix}vectors"], np.float64)[0].reshape(
        len(ids), -1
    )


def _top_k_in_cell(
    cell: pa.RecordBatch,
    query_ids: np.ndarray,
    queries: np.ndarray,
    pairs: Pairs,
    k: int,
) -> pa.RecordBatch:
    """Return the top ``k`` candidate pairs per query, scored on the original vectors."""
    ids, vectors = _read_block(cell)
    pairs = pairs.where(query_ids[pairs.query] != ids[pairs.vector])
    scores = inner_products(queries, vectors, pairs)
    best = top_k_per_query(pairs.query, scores, ids[pairs.vector], k)
    return pa.record_batch(
        {
            "query_id": query_ids[pairs.query[best]],
            "vec_id": ids[pairs.vector[best]],
            "score": scores[best],
            "list": pa.repeat(cell["list"][0], len(best)),
        }
    )


def _scan_tiles(
    batches: Iterable[pa.RecordBatch], scan: DimensionScan, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` per tile, a row that pairs a cell with a block of queries."""
    for tile in _slice_batches(batches, 1):
        query_ids, queries = _read_block(tile, "query_")
        thresholds, norms = (
            unpack_binary(tile[name], np.float64)[0] for name in ("floors", "norms")
        )
        rotated, offsets = unpack_binary(tile["blocks"].flatten(), np.float64)
        blocks = [
            block.reshape(len(norms), -1) for block in np.split(rotated, offsets[1:-1])
        ]
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_slice = slice(start, start + _QUERY_BATCH_SIZE)
            pairs = scan.survivors(
                queries[query_slice], thresholds[query_slice], blocks, norms
            )
            yield _top_k_in_cell(
                tile, query_ids[query_slice], queries[query_slice], pairs, k
            )


def _brute_force_search(
    batches: Iterable[pa.RecordBatch],
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    for cell in _slice_batches(batches, 1):
        ids, vectors = _read_block(cell)
        scores = np.where(query_ids[:, None] == ids, -np.inf, queries @ vectors.T)
        kth_index = max(len(ids) - k, 0)
        thresholds = np.partition(scores, kth_index, axis=1)[:, [kth_index]]
        pairs = Pairs(*np.nonzero(scores >= thresholds - np.abs(thresholds) * 1e-9))
        yield _top_k_in_cell(cell, query_ids, queries, pairs, k)


def _route_queries(
    batches: Iterable[pa.RecordBatch],
    centroids: np.ndarray,
    first_cells: np.ndarray,
    probes: slice,
) -> Iterator[pa.RecordBatch]:
    """Yield, per batch and cell, the queries whose ``probes`` range includes the cell's list."""
    for batch in _slice_batches(batches, _ROW_BATCH_SIZE):
        queries = _to_matrix(batch["vector"], centroids.shape[1])
        columns = {
            "query_ids": batch["id"].to_numpy(),
            "query_vectors": queries,
            "floors": batch["floor"].fill_null(-np.inf).to_numpy(),
        }
        probed = np.zeros((len(queries), len(centroids)), bool)
        np.put_along_axis(
            probed, _probe_order(centroids, queries)[:, probes], True, axis=1
        )
        for list_id in np.flatnonzero(probed.any(axis=0)):
            block = {
                name: [values[probed[:, list_id]].tobytes()]
                for name, values in columns.items()
            }
            for cell in range(first_cells[list_id], first_cells[list_id + 1]):
                yield pa.record_batch({"cell": [cell]} | block)


def _limit_partitions(rows: DataFrame, num_tasks: float) -> DataFrame:
    """Coalesce to the tasks needed, since small blocks make matrix multiplication inefficient."""
    return rows.coalesce(min(max(ceil(num_tasks), 1), 2**31 - 1))


def _top_k(found: DataFrame, k: int) -> DataFrame:
    rank = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    return found.withColumns(exprs(rank=rank)).where(col("rank") <= k)


def _get_score_thresholds(best: DataFrame, k: int) -> DataFrame:
    """Return the k-th best score for each query that already has ``k`` neighbours."""
    return best.where(col("rank") == k).selectExpr("query_id AS id", "score AS floor")


@dataclass(frozen=True)
class VectorIndex:
    """Materialized vector cells and the metadata to route queries to them; see :meth:`build`."""

    cells: DataFrame
    size: int
    centroids: np.ndarray
    first_cells: np.ndarray
    scan: DimensionScan

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        *,
        sample_rows: int = 20_000,
        block_dimensions: int = 16,
        significance: float = 0.005,
        seed: int = 0,
    ) -> "VectorIndex":
        """Index every row's ``embedding``, with centroids fitted on at most ``sample_rows`` rows.

        A row is skipped if its ``vec_id`` is null, or its vector is null, all zeros, or contains a
        null or non-finite value. Shorter vectors are zero-padded. Duplicate rows are all
        indexed.
        """
        rng = np.random.default_rng(seed)
        with temporary_scratch(embeddings.sparkSession) as scratch:
            vectors, metrics = materialize_with_metrics(
                _filter_valid_vectors(embeddings),
                "vectors",
                total="count(*)",
                longest="max(size(vector))",
            )
            total = metrics["total"]
            dimensions = metrics["longest"] or 1
            sample = _to_matrix(
                _sample(vectors, total, sample_rows)["vector"], dimensions
            )
            num_lists = ceil(min(sqrt(total) / 2, sample_rows / _SAMPLE_PER_LIST))
            centroids = _fit_centroids(sample, num_lists, rng)
            scan = DimensionScan.draw(dimensions, block_dimensions, significance, rng)

            @arrow_udf("int")
            def assign_list(column: pa.Array) -> pa.Array:
                return pa.array(
                    _nearest_lists(centroids, _to_matrix(column, dimensions)),
                    pa.int32(),
                )

            assigned = vectors.withColumn("list", assign_list("vector"))
            cell_counts = np.zeros(len(centroids), np.int64)
            for list_id, size in assigned.groupBy("list").count().collect():
                cell_counts[list_id] = ceil(size / CELL_VECTORS)
            first_cells = lengths_to_offsets(np.maximum(cell_counts, 1))
            cells = _pack_cells(assigned, first_cells, scan)
            cells = store(_limit_partitions(cells, total / CELL_VECTORS), "cells")
            scratch.keep_latest()
        return cls(cells, total, centroids, first_cells, scan)

    def _calibrate(
        self, queries: pa.Table, k: int, recall: float
    ) -> tuple[int, pa.Table]:
        """Calibrate the number of lists to probe with a brute-force search on sampled queries.

        Returns the probe count estimated from half of the queries, with a margin for recall lost
        to pruning, and the ground-truth pairs for the other half.
        """
        queries = queries.sort_by("id")
        ids = queries["id"].to_numpy()
        vectors = _to_matrix(queries["vector"], self.centroids.shape[1])
        exact_search = partial(_brute_force_search, query_ids=ids, queries=vectors, k=k)
        ground_truth = _top_k(
            self.cells.drop("blocks").mapInArrow(exact_search, _NEIGHBOURS_SCHEMA), k
        ).toArrow()
        query_idx = np.searchsorted(ids, ground_truth["query_id"].to_numpy())
        list_ranks = np.argsort(_probe_order(self.centroids, vectors), axis=1)
        probe_depths = list_ranks[query_idx, ground_truth["list"].to_numpy()][
            query_idx % 2 == 0
        ]
        num_probes = (
            1 + ceil(np.quantile(probe_depths, (1 + recall) / 2))
            if len(probe_depths)
            else 1
        )
        return num_probes, ground_truth.filter(query_idx % 2 == 1).select(
            ["query_id", "vec_id"]
        )

    def _probe(
        self, queries: DataFrame, count: int, best: DataFrame, probes: slice, k: int
    ) -> DataFrame:
        """Probe more lists for ``count`` queries and merge the results into ``best``."""
        route = partial(
            _route_queries,
            centroids=self.centroids,
            first_cells=self.first_cells,
            probes=probes,
        )
        with_thresholds = _limit_partitions(
            queries.join(_get_score_thresholds(best, k), "id", "left"),
            count / _ROW_BATCH_SIZE,
        )
        blocks = with_thresholds.mapInArrow(
            route, "cell long, query_ids binary, query_vectors binary, floors binary"
        )
        num_pairs = (
            count * self.size * (probes.stop - probes.start) / len(self.centroids)
        )
        tiles = _limit_partitions(
            blocks.join(self.cells.hint("merge"), "cell"), num_pairs / _PAIRS_PER_TASK
        )
        candidates = tiles.mapInArrow(
            partial(_scan_tiles, scan=self.scan, k=k), _NEIGHBOURS_SCHEMA
        )
        return _limit_partitions(
            _top_k(candidates.union(best.drop("rank")), k), count / _ROW_BATCH_SIZE
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        recall: float = 0.95,
        exact_queries: int = 256,
    ) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours per query, by largest inner product.

        Each row has ``query_id``, a 1-based ``rank``, ``vec_id``, the exact ``score``, the overall
        ``measured_recall`` and the fraction of lists probed (``probed_share``). Ties go to the
        smaller id. Probing continues until the validation queries reach ``recall`` or the lists
        are exhausted. Queries still short of ``k`` neighbours then probe all remaining lists.

        Queries use the same schema and validity rules as the indexed table. Rows with the query's
        own id are excluded. Queries are deduplicated by id, keeping the greatest vector.
        """
        spark = queries.sparkSession
        num_lists = len(self.centroids)
        with temporary_scratch(spark) as scratch:
            deduplicated = (
                _filter_valid_vectors(queries)
                .groupBy("id")
                .agg(*aliased_columns(vector="max(vector)"))
            )
            queries, metrics = materialize_with_metrics(
                deduplicated, "queries", count="count(*)"
            )
            count = metrics["count"]
            target_probes, ground_truth = self._calibrate(
                _sample(queries, count, exact_queries), k, recall
            )

            best, num_probed = (
                spark.createDataFrame([], f"{_NEIGHBOURS_SCHEMA}, rank int").limit(0),
                0,
            )
            while num_probed < target_probes:
                round_end = max(FIRST_ROUND_LISTS, num_probed * ROUND_GROWTH)
                probes = slice(
                    num_probed,
                    target_probes if 2 * round_end >= target_probes else round_end,
                )
                best = self._probe(queries, count, best, probes, k)
                best, metrics = materialize_with_metrics(
                    best, "best", full=f"count_if(rank = {k})"
                )
                num_probed = probes.stop
                if (
                    num_probed == target_probes
                    and (measured_recall := _recall(best, ground_truth)) < recall
                ):
                    target_probes = min(ceil(1.25 * target_probes), num_lists)
            if num_probed < num_lists and (num_incomplete := count - metrics["full"]):
                incomplete = queries.join(_get_score_thresholds(best, k), "id", "anti")
                best = store(
                    self._probe(
                        incomplete,
                        num_incomplete,
                        best,
                        slice(num_probed, num_lists),
                        k,
                    ),
                    "best",
                )
            scratch.keep_latest()
        search_stats = {
            "measured_recall": measured_recall,
            "probed_share": num_probed / num_lists,
        }
        return best.select("query_id", "rank", "vec_id", "score").withColumns(
            {name: lit(value) for name, value in search_stats.items()}
        )


def _pack_cells(
    assigned: DataFrame, first_cells: np.ndarray, scan: DimensionScan
) -> DataFrame:
    """Return one row per cell, holding its original vectors and their rotated column blocks."""

    @arrow_udf("long")
    def assign_cell(lists: pa.Array, ids: pa.Array) -> pa.Array:
        hashes = (mix64(ids.to_numpy().view(np.uint64)) >> 1).view(np.int64)
        return pa.array(first_cells[lists] + hashes % np.diff(first_cells)[lists])

    def pack_cell(rows: pa.Table) -> pa.Table:
        vectors = _to_matrix(rows["vector"], len(scan.rotation))
        return pa.table(
            {
                "cell": rows["cell"][:1],
                "list": rows["list"][:1],
                "ids": [rows["id"].to_numpy().tobytes()],
                "vectors": [vectors.tobytes()],
                "norms": [np.square(vectors).sum(axis=1).tobytes()],
                "blocks": [[block.tobytes() for block in scan.column_blocks(vectors)]],
            }
        )

    schema = "cell long, list int, ids binary, vectors binary, norms binary, blocks array<binary>"
    with_cells = assigned.withColumn("cell", assign_cell("list", "id"))
    return with_cells.groupBy("cell").applyInArrow(pack_cell, schema)


def _recall(found: DataFrame, ground_truth: pa.Table) -> float:
    """Return the fraction of ground-truth pairs found, or 1 if the ground truth is empty."""
    expected = set(zip(*ground_truth.to_pydict().values()))
    retrieved = found.where(
        col("query_id").isin({query_id for query_id, _ in expected})
    )
    hits = expected & set(retrieved.select("query_id", "vec_id").collect())
    return len(hits) / len(expected) if expected else 1.0
