"""Streaming aggregations over promos, updated when late data arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from airtally.functions.labels import IS_HOUSEHOLD, grid_label
from airtally.functions.sql import exprs, aliased_columns
from airtally.operators.columns import with_week_start, zero_fill
from airtally.operators.lookups import join_translation
from airtally.operators.roster import on_roster
from airtally.sources.storage import materialize, temporary_scratch
from airtally.sources.versions import VersionedTable
from airtally.streaming.job import (
    StreamJob,
    WeeklyTable,
    large_state_settings,
    small_state_settings,
)

SUMMARY_KEY = ("week_start", "station", "show_name")
SUMMARY_SCHEMA = "week_start date, station string, show_name string, aired bigint, length_min double, trp double"
ROLLING_SCHEMA = (
    "product string, first_date date, last_date date, feed_rows bigint, "
    "hh_trp double, hh_timp double, avg_day double"
)
SILENCE_SCHEMA = "station string, silent_from date, silent_to date, silent_days int"


def _compute_summary_deltas(df: DataFrame) -> DataFrame:
    """Compute per-batch ``aired`` and ``length_min`` deltas and the new ``trp`` by summary key.

    A single stateful aggregation holds one entry per spot, with the durations seen in each batch,
    and one per summary key, with its rating points. Batches are identified by their timestamp,
    which is stable across replays.
    """
    stack_expr = """stack(2,
        struct(air_date, air_time, product), duration_cml, NULL,
        NULL, NULL, act_ratings) AS (spot, seconds, rating)"""
    batch_duration = (
        "IF(spot IS NULL, NULL, struct(current_timestamp() AS batch, seconds))"
    )
    prev_max_seconds = "array_max(filter(lengths, length -> length.batch <> current_timestamp()).seconds)"
    return (
        df.selectExpr(*SUMMARY_KEY, stack_expr)
        .withColumns(exprs(brought=batch_duration))
        .groupBy(*SUMMARY_KEY, "spot")
        .agg(*aliased_columns(lengths="collect_set(brought)", trp="sum(rating)"))
        .select(
            *SUMMARY_KEY,
            *aliased_columns(
                aired=f"IF(spot IS NOT NULL AND {prev_max_seconds} IS NULL, 1L, 0L)",
                length_min=f"(array_max(lengths.seconds) - coalesce({prev_max_seconds}, 0)) / 60",
                new_trp="trp",
            ),
        )
    )


def weekly_summary_job(
    promos: DataFrame,
    roster: DataFrame,
    product_translations: DataFrame | None,
    path: str,
) -> StreamJob:
    """Keep spots, minutes and rating points per week, roster station and show current.

    A spot's rows may span batches, so keyed state tells what each batch adds. That is applied to
    the totals of the touched weeks, once per batch id. A batch's work follows its own rows and
    those totals, not the airings that came before.
    """
    spark = promos.sparkSession
    totals_table = WeeklyTable(spark, f"{path}/totals", SUMMARY_SCHEMA)
    sums = aliased_columns(aired="sum(aired)", length_min="sum(length_min)")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(spark):
            deltas_df = batch_df.groupBy(*SUMMARY_KEY).agg(
                *sums, *aliased_columns(new_trp="max(new_trp)")
            )
            deltas_df = materialize(deltas_df, "summary-changes")
            weeks = deltas_df.selectExpr("string(week_start)").distinct().collect()

            def apply_deltas(existing_df: DataFrame) -> DataFrame:
                grouped = existing_df.unionByName(
                    deltas_df, allowMissingColumns=True
                ).groupBy(*SUMMARY_KEY)
                return grouped.agg(
                    *sums, *aliased_columns(trp="coalesce(max(new_trp), max(trp))")
                )

            totals_table.revise(batch_id, [week for (week,) in weeks], apply_deltas)

    input_df = (
        on_roster(promos, roster)
        .transform(join_translation, product_translations)
        .withColumns(exprs(show_name=grid_label("show_name")))
        .transform(with_week_start)
        .transform(zero_fill, ["duration_cml", "act_ratings"])
        .select(
            *SUMMARY_KEY,
            "air_date",
            "air_time",
            "product",
            "duration_cml",
            "act_ratings",
        )
    )
    writer = (
        _compute_summary_deltas(input_df)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return StreamJob(
        spark, path, writer, totals_table.read, large_state_settings(spark)
    )


def rolling_delivery_job(
    promos: DataFrame, path: str, window_days: int = 7
) -> StreamJob:
    """Build a job that aggregates household delivery by product over sliding air date windows.

    The state holds one row per product and window, regardless of the number of airings.
    """
    spark = promos.sparkSession
    totals_table = VersionedTable(spark, f"{path}/totals", ROLLING_SCHEMA)
    window = F.window(
        expr("CAST(air_date AS timestamp_ntz)"), f"{window_days} days", "1 day"
    )
    metrics = {
        "feed_rows": "count(*)",
        "hh_trp": "sum(act_ratings)",
        "hh_timp": "sum(act_impression)",
        "avg_day": f"sum(air_count) / {window_days}",
    }
    windowed_df = (
        zero_fill(
            promos.where(IS_HOUSEHOLD), ["act_ratings", "act_impression", "air_count"]
        )
        .groupBy("product", window)
        .agg(*aliased_columns(**metrics))
        .select(
            "product",
            *aliased_columns(
                first_date="date(window.start)", last_date="date(window.end) - 1"
            ),
            *metrics,
        )
    )
    writer = windowed_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: totals_table.upsert(batch_df, ["product", "first_date"])
    )
    return StreamJob(
        spark, path, writer, totals_table.read, small_state_settings(spark)
    )


def find_silent_periods(active_days_df: DataFrame, min_days: int) -> DataFrame:
    """Find gaps of at least ``min_days`` days between a station's distinct active dates."""
    next_active_date = "lead(air_date) OVER (PARTITION BY station ORDER BY air_date)"
    return active_days_df.selectExpr(
        "station",
        "air_date + 1 AS silent_from",
        f"{next_active_date} - 1 AS silent_to",
        f"datediff({next_active_date}, air_date) - 1 AS silent_days",
    ).where(f"silent_days >= {min_days}")


def station_silence_job(
    promos: DataFrame, roster: DataFrame, path: str, min_days: int = 3
) -> StreamJob:
    """Build a job that tracks the periods in which a roster station aired no promos.

    The state holds one row per roster station and active date. The output is recomputed from it
    after each batch, so no stale rows remain when late airings shorten, split or fill a gap.
    """
    spark = promos.sparkSession
    silence_table = VersionedTable(spark, f"{path}/stretches", SILENCE_SCHEMA)
    active_days_df = on_roster(promos, roster).groupBy("station", "air_date").count()
    writer = active_days_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: silence_table.publish(
            find_silent_periods(batch_df, min_days)
        )
    )
    return StreamJob(
        spark, path, writer, silence_table.read, small_state_settings(spark)
    )
