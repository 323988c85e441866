"""Row-level streaming jobs on promos (see :func:`~airtally.operators.filters.filter_reportable`)."""

from pyspark.sql import DataFrame

from airtally.functions.sql import exprs
from airtally.operators.spots import SPOT_KEY, aggregate_per_spot
from airtally.plans.report import enrich
from airtally.sources.lookups import Lookups
from airtally.streaming.job import BatchTable, StreamJob, large_state_settings

ENRICHED_COLUMNS = (
    *("row_id", "station", "product", "demo", "air_date", "air_time"),
    *(
        "duration_cml",
        "act_ratings",
        "time_zone",
        "weekbreak",
        "owner_label",
        "daypart",
    ),
    "designation",
)
SPOT_SCHEMA = "station string, air_date date, air_time string, product string"


def enriched_promos_job(promos: DataFrame, lookups: Lookups, path: str) -> StreamJob:
    """Build a stateless job that enriches promos from the lookup tables and appends them."""
    spark = promos.sparkSession
    enriched_df = enrich(promos, lookups).select(*ENRICHED_COLUMNS)
    table_path = f"{path}/promos"
    writer = enriched_df.writeStream.format("parquet").option("path", table_path)
    return StreamJob(
        spark,
        path,
        writer,
        lambda: spark.read.schema(enriched_df.schema).parquet(table_path),
    )


def distinct_spots_job(promos: DataFrame, path: str) -> StreamJob:
    """Build a job that deduplicates spots, appending each in the batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a spot to one task. An aggregation combines
    duplicates before the shuffle and also detects new spots, whose rows share one batch timestamp.
    """
    spark = promos.sparkSession
    spots_table = BatchTable(spark, f"{path}/spots", SPOT_SCHEMA)
    timestamped_df = promos.withColumns(exprs(batch_time="current_timestamp()"))
    new_spots_df = aggregate_per_spot(
        timestamped_df, is_new="min(batch_time) = max(batch_time)"
    ).where("is_new")
    writer = (
        new_spots_df.select(*SPOT_KEY)
        .writeStream.outputMode("update")
        .foreachBatch(spots_table.append)
    )
    return StreamJob(spark, path, writer, spots_table.read, large_state_settings(spark))
