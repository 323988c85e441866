"""Entry points for running the streaming jobs on a data directory.

Each reads the airings table as a stream, processes all available input and returns its output
table. Rerunning with the same ``output`` resumes from the checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.filters import filter_reportable
from airtally.sources.storage import new_scratch_dir
from airtally.sources.tables import Tables
from airtally.streaming.job import airings_stream
from airtally.streaming.promos import distinct_spots_job, enriched_promos_job
from airtally.streaming.totals import (
    rolling_delivery_job,
    station_silence_job,
    weekly_summary_job,
)


def _read_promos_stream(tables: Tables) -> DataFrame:
    airings = airings_stream(tables.spark, tables.location("airings"))
    return filter_reportable(airings, tables.tracked_products)


def stream_enriched_promos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Filter and enrich airings as they arrive, so that they are ready before the week closes."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_dir(spark, "enriched-promos")
    return enriched_promos_job(_read_promos_stream(tables), tables, output).catch_up()


def stream_distinct_spots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate spots, which arrive once per demographic and again in later deliveries."""
    output = output or new_scratch_dir(spark, "distinct-spots")
    return distinct_spots_job(
        _read_promos_stream(Tables(spark, data_dir)), output
    ).catch_up()


def stream_summary_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the dashboard's weekly totals by station and show."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_dir(spark, "weekly-summary")
    promos = _read_promos_stream(tables)
    return weekly_summary_job(
        promos, tables.roster, tables.product_translations, output
    ).catch_up()


def stream_rolling_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate each product's household delivery over a sliding seven-day window of air dates."""
    output = output or new_scratch_dir(spark, "rolling-delivery")
    return rolling_delivery_job(
        _read_promos_stream(Tables(spark, data_dir)), output
    ).catch_up()


def stream_station_silence(
    spark: SparkSession, data_dir: str, min_days: int = 3, output: str | None = None
) -> DataFrame:
    """Maintain a table of the periods in which a roster station aired no promos."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_dir(spark, "station-silence")
    return station_silence_job(
        _read_promos_stream(tables), tables.roster, output, min_days
    ).catch_up()
