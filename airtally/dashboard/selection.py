"""Dashboard filters: a date range and nine column selectors."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame

from airtally.functions.sql import is_in, literal, aliased_columns

SELECTORS = (
    "affiliation",
    "demo",
    "sta_type",
    "roster_owner",
    "daypart",
    "air_isci",
    "roster_market",
    "product",
    "station",
)

Choice = str | Collection[str] | None
View = Mapping[str, date | Choice]


def build_view_predicate(
    start: date | None = None, end: date | None = None, **choices: Choice
) -> str:
    """Build the SQL predicate that :func:`filter_report` applies."""
    if unknown := sorted(set(choices) - set(SELECTORS)):
        raise ValueError(f"no such selector: {unknown}; there are {list(SELECTORS)}")
    predicates = []
    if start is not None:
        predicates.append(f"air_date >= {literal(start)}")
    if end is not None:
        predicates.append(f"air_date <= {literal(end)}")
    for selector, choice in choices.items():
        if choice is not None:
            values = [choice] if isinstance(choice, str) else choice
            predicates.append(is_in(selector, values))
    return " AND ".join(predicates) or "true"


def filter_report(
    report: DataFrame,
    start: date | None = None,
    end: date | None = None,
    **choices: Choice,
) -> DataFrame:
    """Filter the report by an inclusive date range and every selector that is set.

    Each of the ``SELECTORS`` takes one or more values, matched exactly. Unset selectors are
    ignored. Nulls never match, so filtering by date or show drops stations with no airings.
    """
    return report.where(build_view_predicate(start, end, **choices))


def filter_choices(report: DataFrame) -> DataFrame:
    """Return each selector's distinct non-null values, with row counts and first and last dates."""
    return (
        report.unpivot("air_date", list(SELECTORS), "selector", "choice")
        .where("choice IS NOT NULL")
        .groupBy("selector", "choice")
        .agg(
            *aliased_columns(
                report_rows="count(*)",
                first_date="min(air_date)",
                last_date="max(air_date)",
            )
        )
    )
