"""The dashboard's grids: a line per station, and spots, minutes and rating points per label.

The label is the show or the creative's designation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import count
from math import ceil

from pyspark.sql import DataFrame

from airtally.dashboard.selection import View, build_view_predicate
from airtally.errors import LayoutError
from airtally.functions.labels import grid_label
from airtally.functions.sql import array_literal, exprs, aliased_columns
from airtally.operators.joins import coalesce_if_small
from airtally.operators.roster import on_roster, count_roster_groups
from airtally.operators.spots import SPOT_KEY, compute_spot_totals
from airtally.session import changed_settings, scaled_parallelism_settings
from airtally.sources.storage import materialize

GRID_ROW_KEYS = ("roster_rank", "roster_market", "station", "affiliation")
MEASURES = ("aired", "length_min", "trp")
LABEL_COLUMN_BY_TAB = {"show": "show_name", "designation": "designation"}
# A task uses over 128 bytes per spot plus 16 per subview, so this many subviews at most double
# its memory usage.
_SUBVIEWS_TO_DOUBLE = 8


def aggregate_report_cells(report: DataFrame, label_col: str) -> DataFrame:
    """Aggregate the report into non-empty grid cells, skipping rows for stations with no airings."""
    aired_df = report.where("product IS NOT NULL")
    return compute_spot_totals(
        aired_df.withColumns(exprs(**{label_col: grid_label(label_col)})),
        [*GRID_ROW_KEYS, label_col],
    )


def find_changed_cells(
    previous: DataFrame, current: DataFrame, label_col: str, tolerance: float = 1e-6
) -> DataFrame:
    """Return previous and current measures for each station and label whose totals changed."""
    columns = (
        *SPOT_KEY,
        f"{grid_label(label_col)} AS {label_col}",
        "duration_cml",
        "act_ratings",
    )
    promos = previous.selectExpr(*columns, "'previous' AS run").unionByName(
        current.selectExpr(*columns, "'current' AS run")
    )
    agg_exprs = {
        f"{run}_{measure}": f"sum(IF(run = '{run}', {measure}, 0))"
        for measure in MEASURES
        for run in ("previous", "current")
    }
    exceeds_tolerance = " OR ".join(
        f"abs(current_{m} - previous_{m}) > {tolerance} * greatest(abs(previous_{m}), 1)"
        for m in ("length_min", "trp")
    )
    return (
        compute_spot_totals(promos, ["station", label_col, "run"])
        .groupBy("station", label_col)
        .agg(*aliased_columns(**agg_exprs))
        .where(f"current_aired <> previous_aired OR {exceeds_tolerance}")
    )


def disambiguate_headings(labels: Sequence[str]) -> list[str]:
    """Add numeric suffixes to labels that would collide as case-insensitive column names."""
    seen: dict[str, str] = {}
    for label in labels:
        candidates = (label if n == 1 else f"{label} ({n})" for n in count(1))
        heading = next(name for name in candidates if name.casefold() not in seen)
        seen[heading.casefold()] = heading
    return list(seen.values())


@dataclass(frozen=True)
class Grid:
    """A dense grid in which ``cells`` has one row per combination of ``lines`` and ``labels``."""

    lines: DataFrame
    cells: DataFrame
    by: str
    labels: Sequence[str]
    subviews: Mapping[str, Grid] = field(default_factory=dict)

    def wide(self) -> DataFrame:
        """Pivot to wide format, with a ``<label> <measure>`` column for each label and measure."""
        if not self.labels:
            return self.lines
        # Labels are free text, so pivot on their indexes and rename the columns afterwards.
        label_index = f"array_position({array_literal(self.labels)}, {self.by}) - 1"
        pivoted = (
            self.cells.withColumns(exprs(slot=label_index))
            .groupBy(*GRID_ROW_KEYS)
            .pivot("slot", list(range(len(self.labels))))
            .agg(
                *aliased_columns(**{measure: f"sum({measure})" for measure in MEASURES})
            )
        )
        headings = disambiguate_headings(self.labels)
        return pivoted.toDF(
            *GRID_ROW_KEYS,
            *(f"{heading} {m}" for heading in headings for m in MEASURES),
        )


def _collect_labels(totals: DataFrame, label_col: str) -> list[str]:
    limit = int(totals.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    labels = [
        row[0]
        for row in totals.select(label_col)
        .dropna()
        .distinct()
        .limit(limit + 1)
        .collect()
    ]
    if len(labels) > limit:
        raise LayoutError(
            f"a grid by {label_col} has more columns than spark.sql.pivotMaxValues allows"
        )
    return sorted(labels)


def _explode_labels(
    grid_rows: DataFrame, label_col: str, labels: Sequence[str]
) -> DataFrame:
    return grid_rows.selectExpr(
        "*", f"explode(CAST({array_literal(labels)} AS array<string>)) AS {label_col}"
    )


def build_station_grid(promos: DataFrame, roster: DataFrame, label_col: str) -> Grid:
    """Build a grid of promos by ``label_col``, zero-filling empty cells and inactive stations.

    Spots are aggregated per station before the roster join. As in the report, duplicate roster
    entries multiply a station's rating points, but not its spots or minutes.
    """
    labeled_df = on_roster(promos, roster).withColumns(
        exprs(**{label_col: grid_label(label_col)})
    )
    totals = materialize(
        compute_spot_totals(labeled_df, ["station", label_col]), "grid"
    )
    labels = _collect_labels(totals, label_col)
    grid_rows = count_roster_groups(roster, GRID_ROW_KEYS)
    cells = (
        _explode_labels(grid_rows, label_col, labels)
        .join(totals, ["station", label_col], "left")
        .fillna(0, list(MEASURES))
        .selectExpr(
            *GRID_ROW_KEYS, label_col, "aired", "length_min", "trp * roster_rows AS trp"
        )
    )
    return Grid(grid_rows.select(*GRID_ROW_KEYS), cells, label_col, labels)


def _build_grid_from_totals(totals: DataFrame) -> Grid:
    labels = _collect_labels(totals, "label")
    entry = f"IF(label IS NULL, NULL, struct(label, struct({', '.join(MEASURES)})))"
    grid_rows = totals.groupBy(*GRID_ROW_KEYS).agg(
        *aliased_columns(cell=f"map_from_entries(collect_list({entry}))")
    )
    cells = _explode_labels(grid_rows, "label", labels).selectExpr(
        *GRID_ROW_KEYS,
        "label",
        *(f"coalesce(cell[label].{m}, 0) AS {m}" for m in MEASURES),
    )
    return Grid(grid_rows.select(*GRID_ROW_KEYS), cells, "label", labels)


def build_report_grid(
    report: DataFrame, tab: str, subviews: Mapping[str, View] | None = None
) -> Grid:
    """Build the grid for the ``show`` or ``designation`` tab from a full or filtered report.

    The placeholder row for a station with no airings produces a row of zeros but no label.
    ``subviews`` maps names to additional filters. Their grids share the same scan and shuffle and
    are returned in the result's ``subviews``. Session parallelism is raised during that pass so
    that each task has enough memory for the extra measures.
    """
    if tab not in LABEL_COLUMN_BY_TAB:
        raise ValueError(f"no such tab: {tab}; there are {list(LABEL_COLUMN_BY_TAB)}")
    subviews = subviews or {}
    predicates = [build_view_predicate(**view) for view in subviews.values()]
    label_expr = f"IF(product IS NULL, NULL, {grid_label(LABEL_COLUMN_BY_TAB[tab])})"
    cell_keys = [*GRID_ROW_KEYS, "label"]
    totals = compute_spot_totals(
        report.withColumns(exprs(label=label_expr)), cell_keys, predicates
    )
    spark = report.sparkSession
    scale_factor = 1 + ceil(len(subviews) / _SUBVIEWS_TO_DOUBLE)
    with changed_settings(spark, scaled_parallelism_settings(spark, scale_factor)):
        totals = coalesce_if_small(materialize(totals, "grid"))
    grids = {}
    for i, name in enumerate(subviews):
        measures = (f"{measure}_{i} AS {measure}" for measure in MEASURES)
        grids[name] = _build_grid_from_totals(
            totals.selectExpr(*cell_keys, *measures).where("aired > 0")
        )
    return replace(_build_grid_from_totals(totals), subviews=grids)
