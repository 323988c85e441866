"""Process station change notices, which may be out of order, share timestamps or be duplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airtally.functions.sql import exprs
from airtally.operators.graphs import resolve_chains
from airtally.operators.joins import mark_listed

IS_USABLE = "coalesce(station IS NOT NULL AND change_kind IN ('put', 'drop'), false)"


def get_latest_notices(notices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest notice for each key, breaking ties by highest ``change_id``."""
    window_spec = (
        f"PARTITION BY {', '.join(keys)} ORDER BY changed_at DESC, change_id DESC"
    )
    ranked = notices.withColumns(exprs(_age=f"row_number() OVER ({window_spec})"))
    return ranked.where("_age = 1").drop("_age")


def resolve_call_signs(notices: DataFrame) -> DataFrame:
    """Resolve each ``former_station`` to its ``current_station``, counting renames in ``hops``.

    ``current_station`` and ``hops`` are null if the rename chain enters a cycle.
    """
    renames = get_latest_notices(
        notices.where("change_kind = 'put' AND former_station <> station"),
        ["former_station"],
    )
    chains = resolve_chains(
        renames.selectExpr("former_station AS source", "station AS target")
    )
    return chains.selectExpr(
        "source AS former_station", "target AS current_station", "int(hops) AS hops"
    )


def mark_recoverable(call_signs: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``recoverable``, true if the roster has the current call sign but not the former one."""
    stations = roster.select("station")
    return (
        call_signs.transform(mark_listed, "former_station", stations, "former_listed")
        .transform(mark_listed, "current_station", stations, "current_listed")
        .withColumns(exprs(recoverable="current_listed AND NOT former_listed"))
        .drop("former_listed", "current_listed")
    )
