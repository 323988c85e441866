"""K-means clustering of stations by their hourly distribution of promos.

K-means only finds a local optimum, so it is run from many initializations. They share each
iteration: one aggregation over all stations updates the centroids of every initialization, and
only per-cluster results are collected to the driver.
"""

from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row

from airtally.errors import ConvergenceError
from airtally.functions.sql import exprs, aliased_columns
from airtally.operators.filters import filter_valid_times
from airtally.operators.joins import coalesce_if_small
from airtally.operators.roster import on_roster
from airtally.operators.spots import aggregate_per_spot
from airtally.sources.storage import materialize

HOURS = range(24)
NUM_INITIALIZATIONS = 32
# After this many iterations, only the initialization with the lowest total distance continues.
TRIAL_ITERATIONS = 5
MAX_PASSES = 300

type Centres = list[list[float]]


class _ClusteringResult(NamedTuple):
    """The result of one k-means iteration for one initialization."""

    total_distance: float
    centres: Centres
    first_stations: list[str]
    converged: bool


def build_hourly_profiles(
    dated_airings: DataFrame, roster: DataFrame, min_spots: int = 5
) -> DataFrame:
    """Return each roster station's ``spots`` with a valid time and its ``profile`` of 24 hourly shares."""
    hourly_shares = ", ".join(
        f"sum(IF(hour = {hour}, n, 0)) / sum(n)" for hour in HOURS
    )
    return (
        filter_valid_times(aggregate_per_spot(on_roster(dated_airings, roster)))
        .groupBy("station", *aliased_columns(hour="air_second DIV 3600"))
        .agg(*aliased_columns(n="count(*)"))
        .groupBy("station")
        .agg(*aliased_columns(spots="sum(n)", profile=f"array({hourly_shares})"))
        .where(f"spots >= {min_spots}")
    )


def _assign_clusters(profiles: DataFrame, starts: list[Centres]) -> DataFrame:
    """Return the nearest ``cluster`` and its squared ``distance`` per station and initialization."""
    squared_diffs = "zip_with(profile, centre, (a, b) -> (a - b) * (a - b))"
    distances = f"transform(centres, centre -> aggregate({squared_diffs}, 0D, (total, x) -> total + x))"
    exploded_starts = (
        f"posexplode(from_json('{starts}', 'array<array<array<double>>>'))"
    )
    nearest_cluster = "int(array_position(away, array_min(away))) - 1"
    return (
        profiles.selectExpr("*", f"{exploded_starts} AS (start, centres)")
        .withColumns(exprs(away=distances))
        .withColumns(exprs(distance="array_min(away)", cluster=nearest_cluster))
    )


def _seed(profiles: DataFrame, num_clusters: int) -> list[Centres]:
    """Initialize centroids with k-means++, sampling stations in proportion to squared distance.

    Weighted sampling picks the station that minimizes an exponential variate divided by its
    squared distance to the nearest centroid.
    """
    starts: list[Centres] = [[] for _ in range(NUM_INITIALIZATIONS)]
    for centroid_index in range(num_clusters):
        uniform = f"(shiftrightunsigned(xxhash64(station, start, {centroid_index}), 12) + 0.5D) / {2**52}"
        sample_expr = (
            f"min_by(profile, try_divide(-ln({uniform}), coalesce(distance, 1)))"
        )
        for row in (
            _assign_clusters(profiles, starts)
            .groupBy("start")
            .agg(*aliased_columns(drawn=sample_expr))
            .collect()
        ):
            if row.drawn is not None:
                starts[row.start].append(row.drawn)
    return starts


def _update_centroids(
    centroids: Centres, cluster_stats: list[Row]
) -> _ClusteringResult:
    """Set centroids to their cluster means, reseeding empty clusters with the farthest profile."""
    means = [cluster.mean for cluster in cluster_stats]
    farthest_profile = max(cluster.farthest for cluster in cluster_stats).profile
    return _ClusteringResult(
        sum(cluster.total for cluster in cluster_stats),
        means + [farthest_profile] * (len(centroids) - len(means)),
        [cluster.first for cluster in cluster_stats],
        len(means) == len(centroids)
        and np.allclose(means, centroids, rtol=0, atol=1e-12),
    )


def _run_kmeans_iteration(
    profiles: DataFrame, starts: list[Centres]
) -> list[_ClusteringResult]:
    agg_exprs = aliased_columns(
        mean=f"array({', '.join(f'avg(profile[{hour}])' for hour in HOURS)})",
        total="sum(distance)",
        farthest="max(struct(distance, profile))",
        first="min(station)",
    )
    rows = sorted(
        _assign_clusters(profiles, starts)
        .groupBy("start", "cluster")
        .agg(*agg_exprs)
        .collect()
    )
    rows_by_start = groupby(rows, lambda row: row.start)
    return [
        _update_centroids(starts[start], list(cluster_stats))
        for start, cluster_stats in rows_by_start
    ]


def _find_best_clustering(
    profiles: DataFrame, starts: list[Centres]
) -> _ClusteringResult:
    for iteration in range(1, MAX_PASSES + 1):
        results = _run_kmeans_iteration(profiles, starts)
        if iteration >= TRIAL_ITERATIONS or all(result.converged for result in results):
            results = [
                min(results, default=_ClusteringResult(0, [], [""], converged=True))
            ]
            if results[0].converged:
                return results[0]
        starts = [result.centres for result in results]
    raise ConvergenceError(
        f"stations still change their cluster after {MAX_PASSES} passes"
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each station's ``cluster_no`` and its squared ``distance`` to the cluster centroid.

    Clusters are numbered in the sort order of their first station and are never empty. There are
    fewer than ``num_clusters`` only if there are fewer distinct profiles. Raises
    ``ConvergenceError`` if k-means does not converge.
    """
    profiles = coalesce_if_small(materialize(profiles, "profiles"))
    _, centroids, first_stations, _ = _find_best_clustering(
        profiles, _seed(profiles, num_clusters)
    )
    cluster_numbers = ", ".join(
        str(sorted(first_stations).index(station)) for station in first_stations
    )
    return _assign_clusters(profiles, [centroids]).selectExpr(
        "station",
        "spots",
        f"array({cluster_numbers})[cluster] AS cluster_no",
        "distance",
    )
