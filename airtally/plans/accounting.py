"""Row count reconciliation for report runs: counts per stage, drop reasons and run comparisons."""

from pyspark.sql import DataFrame

from airtally.functions.calendar import in_period, is_overnight
from airtally.functions.labels import household_total
from airtally.functions.sql import exprs, aliased_columns
from airtally.functions.text import normalize_code
from airtally.operators.columns import parse_air_date, zero_fill
from airtally.operators.filters import AllowList, mark_tracked
from airtally.operators.joins import lookup_join, mark_listed
from airtally.operators.roster import count_roster_groups
from airtally.periods import DateRange

STAGES = ("union", "tracked", "in_range", "weekly", "enriched", "report")


def mark_stages(
    airings: DataFrame, allow_list: AllowList, period: DateRange
) -> DataFrame:
    """Parse ``air_date`` and add the cumulative flags ``tracked``, ``in_range`` and ``kept``."""
    in_range = f"tracked AND coalesce({in_period('air_date', period)}, false)"
    return (
        parse_air_date(mark_tracked(airings, allow_list))
        .withColumns(exprs(in_range=in_range))
        .withColumns(exprs(kept=f"in_range AND NOT {is_overnight('air_time')}"))
    )


def _compute_stage_totals(flagged_counts: DataFrame, roster: DataFrame) -> DataFrame:
    station_counts = (
        flagged_counts.groupBy("station")
        .agg(
            *aliased_columns(
                feed_rows="sum(lines)",
                tracked_rows="sum(IF(tracked, lines, 0))",
                rows_in_range="sum(IF(in_range, lines, 0))",
                promo_rows="sum(IF(kept, lines, 0))",
            )
        )
        .join(count_roster_groups(roster, ["station"]), "station", "full")
    )
    # Lookups preserve the row count, and a roster row with no promos still yields one report row.
    count_exprs = (
        *("feed_rows", "tracked_rows", "rows_in_range", "promo_rows", "promo_rows"),
        "roster_rows * greatest(promo_rows, 1)",
    )
    totals = ", ".join(
        f"'{s}', coalesce(sum({expr}), 0)" for s, expr in zip(STAGES, count_exprs)
    )
    return station_counts.agg(*aliased_columns(totals=f"map({totals})")).selectExpr(
        "explode(totals) AS (stage, row_count)"
    )


def count_stages(flagged_counts: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute :func:`stage_counts` from :func:`mark_stages` flags and a ``lines`` row count."""
    file_counts = flagged_counts.groupBy("file_name").agg(
        *aliased_columns(row_count="sum(lines)")
    )
    return file_counts.selectExpr(
        "'file' AS stage", "file_name", "row_count"
    ).unionByName(
        _compute_stage_totals(flagged_counts, roster), allowMissingColumns=True
    )


def stage_counts(
    airings: DataFrame, allow_list: AllowList, roster: DataFrame, period: DateRange
) -> DataFrame:
    """Return the ``row_count`` of each file (stage ``file``) and after each of the ``STAGES``."""
    flagged = mark_stages(airings, allow_list, period)
    return count_stages(flagged.withColumns(exprs(lines="1L")), roster)


def reconcile(
    airings: DataFrame,
    tracked_products: DataFrame,
    roster: DataFrame,
    period: DateRange,
) -> DataFrame:
    """Summarize feed rows by outcome: ``fate`` is ``reported`` or the first rule that dropped them.

    ``feed_rows`` sums to the input row count. A product or station is classed as misspelled if it
    matches only after normalizing case and whitespace; those outcomes indicate recoverable rating
    points.
    """
    products = tracked_products.select("product")
    stations = roster.select("station")
    timing_reason = f"""
        CASE
            WHEN air_date IS NULL THEN 'undated'
            WHEN NOT {in_period("air_date", period)} THEN 'other_dates'
            WHEN {is_overnight("air_time")} THEN 'overnight'
        END"""
    outcome = """
        CASE
            WHEN timing IS NOT NULL THEN timing
            WHEN NOT tracked THEN IF(nearly_tracked, 'misspelled_product', 'untracked')
            WHEN NOT listed THEN IF(nearly_listed, 'misspelled_station', 'off_roster')
            ELSE 'reported'
        END"""
    return (
        zero_fill(parse_air_date(airings), ["act_ratings"])
        .groupBy("station", "product", *aliased_columns(timing=timing_reason))
        .agg(
            *aliased_columns(
                feed_rows="count(*)", hh_trp=household_total("act_ratings")
            )
        )
        .transform(mark_listed, "product", products, "tracked")
        .transform(mark_listed, normalize_code("product"), products, "nearly_tracked")
        .transform(mark_listed, "station", stations, "listed")
        .transform(mark_listed, normalize_code("station"), stations, "nearly_listed")
        .groupBy(*aliased_columns(fate=outcome))
        .agg(
            *aliased_columns(
                feed_rows="sum(feed_rows)",
                stations="count(DISTINCT station)",
                hh_trp="sum(hh_trp)",
            )
        )
    )


def compare_runs(promos: DataFrame, roster: DataFrame) -> DataFrame:
    """Compare report row counts per product between two runs, without building either report.

    The ``in_previous`` and ``in_current`` flags mark which runs include each promo. Roster stations
    with no promos are counted under a null product. ``verdict`` is new, gone, same or changed.
    """
    roster_counts = count_roster_groups(roster, ["station"])
    promo_counts = promos.groupBy("station", "product").agg(
        *aliased_columns(
            previous="count_if(in_previous)", current="count_if(in_current)"
        )
    )
    station_counts = promo_counts.groupBy("station").agg(
        *aliased_columns(previous="sum(previous)", current="sum(current)")
    )
    unmatched_counts = roster_counts.join(
        station_counts, "station", "left"
    ).withColumns(
        exprs(previous="IF(previous > 0, 0L, 1L)", current="IF(current > 0, 0L, 1L)")
    )
    change_type = """
        CASE
            WHEN previous_rows = 0 THEN 'new'
            WHEN current_rows = 0 THEN 'gone'
            WHEN previous_rows = current_rows THEN 'same'
            ELSE 'changed'
        END"""
    return (
        lookup_join(promo_counts, roster_counts, "station", "inner")
        .unionByName(unmatched_counts, allowMissingColumns=True)
        .groupBy("product")
        .agg(
            *aliased_columns(
                previous_rows="sum(previous * roster_rows)",
                current_rows="sum(current * roster_rows)",
            )
        )
        .where("previous_rows + current_rows > 0")
        .withColumns(
            exprs(row_change="current_rows - previous_rows", verdict=change_type)
        )
    )


def product_count_diff(
    previous: DataFrame, current: DataFrame, roster: DataFrame
) -> DataFrame:
    """Apply :func:`compare_runs` to the promos of two separate runs."""
    before = previous.selectExpr(
        "station", "product", "true AS in_previous", "false AS in_current"
    )
    after = current.selectExpr(
        "station", "product", "false AS in_previous", "true AS in_current"
    )
    return compare_runs(before.unionByName(after), roster)
