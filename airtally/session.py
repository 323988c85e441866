"""Helpers for configuring Spark sessions and running jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Default Spark settings for the jobs. Results do not depend on them.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "airtally", **settings: str) -> SparkSession:
    """Get or create a Spark session. The master is set by ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | settings)
        .getOrCreate()
    )


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def scaled_parallelism_settings(spark: SparkSession, factor: int) -> dict[str, str]:
    """Return settings that multiply the current scan and shuffle parallelism by ``factor``."""
    if factor == 1:
        return {}
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    )
    default_parallelism = str(spark.sparkContext.defaultParallelism)
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    default_partition_counts = {
        "spark.sql.files.minPartitionNum": default_parallelism,
        "spark.sql.shuffle.partitions": shuffle_partitions,
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": default_parallelism,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": shuffle_partitions,
    }
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        key: str(ceil(parse_bytes(spark.conf.get(key)) / factor)) for key in size_keys
    }
    for key, default in default_partition_counts.items():
        settings[key] = str(int(spark.conf.get(key, default)) * factor)
    return settings


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a new session with this session's configuration, overridden by ``settings``."""
    new_session = spark.newSession()
    inherited_settings = new_session.conf.getAll
    for key, value in (spark.conf.getAll | dict(settings)).items():
        if inherited_settings.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item concurrently, for jobs too small to saturate the cluster alone."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
