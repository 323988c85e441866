"""The command line: ``python -m airtally``, or ``spark-submit airtally/__main__.py``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from airtally.catalog import QUERIES
from airtally.dashboard.grids import (
    LABEL_COLUMN_BY_TAB,
    aggregate_report_cells,
    build_report_grid,
)
from airtally.dashboard.selection import SELECTORS, filter_report
from airtally.dashboard.snapshot import ReportSnapshot
from airtally.errors import AirtallyError
from airtally.periods import DateRange
from airtally.plans.weekly import run_refresh_and_report, run_weekly_report
from airtally.quality.preflight import run_feed_checks, run_lookup_checks
from airtally.session import build_session
from airtally.settings import Settings
from airtally.sources.csv import write_csv
from airtally.sources.ingest import open_feeds
from airtally.sources.reports import CsvStyle, write_report_csv
from airtally.sources.sinks import write_table
from airtally.sources.storage import temporary_scratch
from airtally.streaming.ingest import FeedIngest

log = logging.getLogger("airtally")


def _report(args: argparse.Namespace, settings: Settings) -> None:
    """Write the station report as CSV."""
    if args.refresh and not (args.vendor and args.archive):
        raise AirtallyError("--refresh needs --vendor and --archive")
    spark = build_session()
    lists = settings.lookup_folder(spark, args.lists)
    job = {
        "lookups": lists.lookups(),
        "allow_list": settings.allow_list(lists),
        "output": args.output,
        "style": CsvStyle(args.parts, settings.report_headers),
        "rules": settings.feeds,
    }
    if args.feeds:
        run_weekly_report(spark, args.start, args.end, args.feeds, **job)
    else:
        run_refresh_and_report(
            spark,
            args.start,
            args.end,
            args.vendor,
            args.archive,
            refresh=args.refresh,
            **job,
        )


def _check(args: argparse.Namespace, settings: Settings) -> None:
    """Show what is wrong with list files and feed files."""
    spark = build_session()
    with temporary_scratch(spark):
        findings = run_lookup_checks(settings.lookup_folder(spark, args.lists))
        if args.feeds:
            findings |= run_feed_checks(open_feeds(spark, args.feeds, settings.feeds))
        for name, rows in findings.items():
            stored = write_table(rows, f"{args.save}/{name}") if args.save else rows
            print(name)
            stored.show()


def _ingest(args: argparse.Namespace, settings: Settings) -> None:
    """Load feed files as they land."""
    spark = build_session()
    allow_list = settings.allow_list(settings.lookup_folder(spark, args.lists))
    job = FeedIngest(spark, args.feeds, args.table, allow_list, settings.feeds).job()
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()


def _upload(args: argparse.Namespace, settings: Settings) -> None:
    """Make a report CSV the dashboard's data set."""
    snapshot = ReportSnapshot(build_session(), args.table, args.backup)
    if not snapshot.upload(args.csv, CsvStyle(headers=settings.report_headers)):
        raise AirtallyError("the upload was refused; the current data set is unchanged")


def _restore(args: argparse.Namespace, _: Settings) -> None:
    """Rebuild the dashboard's data set from its backup."""
    ReportSnapshot(build_session(), args.table, args.backup).restore()


def _export(args: argparse.Namespace, settings: Settings) -> None:
    """Filter the dashboard's data set and write its rows, grid cells or wide grid as CSV."""
    report = ReportSnapshot(build_session(), args.table, args.backup).current()
    choices = {selector: getattr(args, selector) for selector in SELECTORS}
    view = filter_report(report, args.start, args.end, **choices)
    if args.grid:
        write_csv(aggregate_report_cells(view, args.grid), args.output)
    elif args.tab:
        write_csv(build_report_grid(view, args.tab).wide(), args.output)
    else:
        write_report_csv(view, args.output, CsvStyle(headers=settings.report_headers))


def _parse_query_options(args: argparse.Namespace) -> dict[str, object]:
    parameters = inspect.signature(QUERIES[args.name]).parameters
    given = {"period": args.period and DateRange(*args.period), "output": args.output}
    options = {name: value for name, value in given.items() if value}
    if unknown := (options.keys() | dict(args.set)) - parameters.keys():
        raise AirtallyError(f"{args.name} takes no {min(unknown)}")
    readers = {int: int, float: float, date: date.fromisoformat}
    for name, text in args.set:
        try:
            options[name] = readers[parameters[name].annotation](text)
        except (KeyError, ValueError) as error:
            raise AirtallyError(f"cannot set {name} to {text}") from error
    return options


def _query(args: argparse.Namespace, _: Settings) -> None:
    """Run a ready-made query on a folder of tables."""
    options = _parse_query_options(args)
    spark = build_session()
    with temporary_scratch(spark):
        result = QUERIES[args.name](spark, args.data, **options)
        if args.save:
            write_table(result, args.save)
        else:
            result.show()


def _list(_args: argparse.Namespace, _settings: Settings) -> None:
    """List the ready-made queries with their parameters."""
    for name, query in QUERIES.items():
        parameters = list(inspect.signature(query).parameters)[2:]
        print(
            f"{name}({', '.join(parameters)}): {inspect.getdoc(query).splitlines()[0]}"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "airtally", description="Reports on TV promo airings."
    )
    parser.add_argument(
        "--settings", help="a TOML file with product codes, file and header names"
    )
    parser.add_argument(
        "--quiet", action="store_true", help="log warnings only; skips row counts"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[argparse.Namespace, Settings], None],
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        added.set_defaults(run=run)
        return added

    report, check, ingest = map(command, (_report, _check, _ingest))
    upload, restore, export = map(command, (_upload, _restore, _export))
    query, _ = map(command, (_query, _list))

    for uses_lists in (report, check, ingest):
        uses_lists.add_argument(
            "--lists", required=True, help="the folder of list CSVs"
        )
    for uses_snapshot in (upload, restore, export):
        uses_snapshot.add_argument(
            "--table", required=True, help="where the data set is kept"
        )
        uses_snapshot.add_argument(
            "--backup", required=True, help="where uploads are kept"
        )
    for bound in ("--start", "--end"):
        report.add_argument(
            bound, type=date.fromisoformat, required=True, help="YYYY-MM-DD"
        )
        export.add_argument(bound, type=date.fromisoformat, help="YYYY-MM-DD")

    source = report.add_mutually_exclusive_group(required=True)
    source.add_argument("--feeds", help="report on a folder of feed files")
    source.add_argument("--archive", help="report on an archive of held feeds")
    report.add_argument(
        "--refresh", action="store_true", help="first update the archive"
    )
    report.add_argument("--vendor", help="the vendor's folder to refresh from")
    report.add_argument(
        "--output", help="where to write; by default named after the dates"
    )
    report.add_argument("--parts", type=int, help="write this many sorted files")

    check.add_argument("--feeds", help="a folder of feed files to check as well")
    check.add_argument(
        "--save", help="store all findings as Parquet tables in this folder"
    )

    ingest.add_argument("--feeds", required=True, help="the folder to watch")
    ingest.add_argument("--table", required=True, help="where the rows are kept")
    ingest.add_argument(
        "--every", help="keep running and look this often, such as '5 minutes'"
    )

    upload.add_argument("csv")

    export.add_argument("--output", required=True, help="where to write")
    layout = export.add_mutually_exclusive_group()
    layout.add_argument(
        "--grid", choices=LABEL_COLUMN_BY_TAB.values(), help="a row per non-empty cell"
    )
    layout.add_argument(
        "--tab", choices=LABEL_COLUMN_BY_TAB, help="a wide grid, with a row per station"
    )
    for selector in SELECTORS:
        export.add_argument(
            f"--{selector.replace('_', '-')}", nargs="+", metavar="VALUE"
        )

    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--data", required=True, help="the folder of Parquet tables")
    query.add_argument(
        "--period", nargs=2, type=date.fromisoformat, metavar=("START", "END")
    )
    query.add_argument(
        "--set", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    query.add_argument("--output", help="where a query that writes keeps its files")
    query.add_argument(
        "--save", help="store the result as Parquet instead of showing its start"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.WARNING if args.quiet else logging.INFO)
    try:
        args.run(args, Settings.load(args.settings))
    except AirtallyError as error:
        log.error("%s", error)
        return 1
    return 0
