"""Check query plans for scalability problems that small inputs would not reveal."""

import re

import pytest
from pyspark.sql import DataFrame

from airtally import Tables
from airtally.catalog import QUERIES
from airtally.operators.copies import deduplicate_airings
from airtally.operators.filters import filter_reportable
from airtally.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    estimate_decoded_bytes,
    fits_broadcast,
    lookup_join,
    size_aware_join,
)
from airtally.plans import refresh
from airtally.plans.archive import FeedArchive
from airtally.sources.feed_folder import FeedFolder
from airtally.sources.ingest import files_read
from airtally.sources.storage import materialize
from tests.builders import WEEK, make_airing, make_feed_text, write_feed


@pytest.fixture
def plan_of(set_conf, capsys):
    set_conf("spark.sql.maxMetadataStringLength", "10000")
    set_conf("spark.sql.debug.maxToStringFields", "100")

    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def get_shuffle_inputs(plan: str) -> list[str]:
    """Return the child operator name of each shuffle exchange in a physical plan."""
    return re.findall(r"- Exchange .*\n[ :]*\+- (\w+)", plan)


@pytest.mark.parametrize(
    "name", ["station_report", "enriched_promos", "all_airings", "daypart_assignment"]
)
def test_enrichment_does_not_shuffle_airings(
    spark, set_conf, plan_of, sample_dir, name
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    non_aggregate_inputs = [
        node for node in get_shuffle_inputs(plan) if not node.endswith("Aggregate")
    ]
    assert len(non_aggregate_inputs) == len(
        re.findall(r"- Exchange .*\n.*FileScan .*roster\.parquet", plan)
    )


@pytest.mark.parametrize("name", ["double_detections", "spot_separation"])
def test_windows_are_partitioned_by_station_product_and_date(
    spark, plan_of, sample_dir, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert re.search(
        r"Exchange hashpartitioning\(station#\d+, product#\d+, air_date", plan
    )
    assert "SinglePartition" not in plan


def test_deduplication_does_not_broadcast(spark, plan_of, sample_dir):
    assert "Broadcast" not in plan_of(
        deduplicate_airings(Tables(spark, sample_dir).airings)
    )


def test_deduplication_hashes_each_row_once_per_scan(spark, plan_of, sample_dir):
    plan = plan_of(
        deduplicate_airings(Tables(spark, sample_dir).airings, whole_rows=True)
    )
    assert max(line.count("xxhash64(agency") for line in plan.splitlines()) == 1


def test_top_programs_applies_group_limit_before_shuffle(spark, plan_of, sample_dir):
    plan = plan_of(QUERIES["top_programs"](spark, sample_dir))
    assert "WindowGroupLimit" in get_shuffle_inputs(plan)


def test_scan_prunes_columns_and_parses_each_date_once(spark, plan_of, sample_dir):
    promos = filter_reportable(Tables(spark, sample_dir).airings, ["DUX", "KEL"], WEEK)
    plan = plan_of(promos.select("station", "air_date"))
    assert (
        "struct<product:string,station:string,air_date:string,air_time:string>" in plan
    )
    assert (
        "In(product, [DUX,KEL])" in plan and "StringContains(air_date,6/1/2026)" in plan
    )
    assert plan.count("regexp_replace(air_date") == 1


def test_typed_table_report_prunes_week_partitions(spark, plan_of, sample_dir):
    plan = plan_of(
        filter_reportable(
            QUERIES["typed_airings_table"](spark, sample_dir), ["DUX"], WEEK
        )
    )
    assert re.search(r"PartitionFilters: \[[^]]*week_start#\d+ >= 2026-06-01", plan)
    assert "regexp_replace" not in plan


def test_large_archive_is_filtered_by_week_before_shuffle(
    spark, set_conf, plan_of, sample_dir, tmp_path
):
    tables = Tables(spark, sample_dir)
    archive = FeedArchive.adopt(
        tables.location("airings"), tables.held_files, str(tmp_path)
    )
    set_conf(BROADCAST_LIMIT_SETTING, "0")
    plan = plan_of(filter_reportable(archive.rows(), ["DUX"], WEEK))
    assert "_salt" in plan and "StringContains(air_date,6/1/2026)" in plan


def test_refresh_filters_out_unselected_files_before_shuffle(
    spark, set_conf, plan_of, monkeypatch, sample_dir, tmp_path
):
    set_conf(BROADCAST_LIMIT_SETTING, "0")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = []
    monkeypatch.setattr(
        refresh,
        "files_read",
        lambda lines: plans.append(plan_of(lines)) or files_read(lines),
    )
    QUERIES["feed_folder_refresh"](spark, sample_dir, str(tmp_path))
    downstream_plan, scan = plans[0].split("FileScan", 1)
    assert re.match(r".*body.*PushedFilters.*GreaterThanOrEqual\(modified_at", scan)
    assert downstream_plan.rindex("Exchange") < downstream_plan.rindex("_bits")


def test_archive_prunes_other_weeks_and_superseded_deliveries(spark, plan_of, tmp_path):
    archive = FeedArchive(spark, str(tmp_path / "archive"))
    two_week_airings = [make_airing(), make_airing(air_date="5/4/2026")]
    for num_copies in (2, 3):
        write_feed(
            tmp_path / "vendor", "1", make_feed_text(two_week_airings * num_copies)
        )
        archive.merge(FeedFolder(spark, str(tmp_path / "vendor")))
    assert archive.rows().count() == 6 and archive.rows(WEEK).count() == 3
    assert not any("delivery=1" in path for path in archive.rows().inputFiles())
    assert re.search(
        r"PartitionFilters: \[[^]]*week_start", plan_of(archive.rows(WEEK))
    )


def test_only_tables_of_known_small_size_are_broadcast(spark, set_conf, sample_dir):
    roster = Tables(spark, sample_dir).roster
    assert fits_broadcast(roster)
    assert not fits_broadcast(spark.createDataFrame(roster.rdd, roster.schema))
    set_conf(BROADCAST_LIMIT_SETTING, "100")
    assert not fits_broadcast(roster)


@pytest.mark.parametrize("width, broadcast", [(1, True), (5000, False)])
def test_small_file_with_large_decoded_size_is_not_broadcast(
    spark, set_conf, plan_of, width, broadcast
):
    set_conf(BROADCAST_LIMIT_SETTING, "100000")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    keys = spark.range(1000, numPartitions=1)
    lookup = materialize(
        keys.selectExpr("id", f"repeat('x', {width}) AS value"), "lookup"
    )
    joined = size_aware_join(keys, lookup, "id", "inner")
    assert fits_broadcast(lookup)
    assert ("Broadcast" in plan_of(joined)) == broadcast and joined.count() == 1000


@pytest.mark.parametrize(
    "value, size",
    [
        *(("1", 8), ("'é'", 10), ("string(NULL)", 8), ("array('a', NULL)", 25)),
        *(("named_struct('a.b', 'xy', 'c', 1)", 26), ("map('a', 1)", 41)),
    ],
)
def test_estimates_decoded_bytes_per_data_type(spark, value, size):
    df = spark.range(3).selectExpr(f"{value} AS `odd.name`")
    assert estimate_decoded_bytes(df) == 3 * (8 + size)
    assert estimate_decoded_bytes(df.limit(0)) == 0


def test_skewed_key_is_salted_when_lookup_is_too_large_to_broadcast(spark, set_conf):
    set_conf(BROADCAST_LIMIT_SETTING, "0")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(0, 16_000, numPartitions=16).selectExpr("0L AS key")
    joined = lookup_join(
        skewed_df, spark.range(5).selectExpr("id AS key", "id + 1 AS value"), "key"
    )
    by_partition = joined.selectExpr("spark_partition_id() AS task", "value").groupBy(
        "task"
    )
    partition_sizes = [total for _, total in by_partition.sum("value").collect()]
    assert sum(partition_sizes) == 16_000 and max(partition_sizes) <= 16_000 / 3
