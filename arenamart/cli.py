"""Command-line interface for scheduled jobs and interactive use."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from arenamart.analytics import queries as analytics
from arenamart.facts import metrics
from arenamart.functions.times import utc
from arenamart.models import queries as models
from arenamart.opponents import queries as opponents
from arenamart.plans import rebuild, schedule
from arenamart.plans.lookback import estimate_lookback_hours
from arenamart.plans.room_history import ROOM_HISTORY, extend_room_history
from arenamart.plans.warehouse import TABLE_NAMES, Warehouse
from arenamart.quality import queries as quality
from arenamart.quality.checks import report_checks
from arenamart.session import get_session
from arenamart.sketches import queries as sketches
from arenamart.sources.inputs import filter_arrived_by, scan_events, stream_events
from arenamart.sources.tables import NAMESPACE, KeyedTable
from arenamart.sources.uploads import UploadLoader
from arenamart.sources.window import (
    LOOKBACK_DAYS,
    LOOKBACK_HOURS,
    Lookback,
    RefreshWindow,
)
from arenamart.streaming.activity import (
    SessionsStream,
    UnfinishedGamesStream,
    WindowActivityStream,
)
from arenamart.streaming.facts import (
    DailyPlayerStream,
    GamesStream,
    HourlyFactsStream,
    RoomsStream,
    WarehouseRoomsStream,
)
from arenamart.streaming.landing import DistinctEventsStream
from arenamart.streaming.streaks import CurrentStreaksStream

logger = logging.getLogger(__name__)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (analytics, metrics, models, opponents, quality, sketches)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Warehouse streams update the warehouse tables; the other streams each write to a standalone table.
_WAREHOUSE_STREAMS = {
    "daily_player": lambda warehouse, stream_dir: DailyPlayerStream(
        warehouse.daily_player, stream_dir
    ),
    "games": lambda warehouse, stream_dir: GamesStream(warehouse.games, stream_dir),
    "rooms": lambda warehouse, stream_dir: WarehouseRoomsStream(
        warehouse.rooms, stream_dir
    ),
    "hourly": HourlyFactsStream,
}
_OTHER_STREAMS = {
    "live_rooms": RoomsStream,
    "distinct_events": DistinctEventsStream,
    "window_activity": WindowActivityStream,
    "sessions": SessionsStream,
    "unfinished_games": UnfinishedGamesStream,
    "current_streaks": CurrentStreaksStream,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("arenamart").setLevel(logging.INFO)
    return args.run(SparkSession.getActiveSession() or get_session(), args) or 0


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV uploads, build the fact tables and report data quality check results."""
    rebuild.build_warehouse(spark, args.uploads, args.warehouse, args.namespace)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add new CSV uploads to the warehouse's event table."""
    UploadLoader.of_warehouse(spark, args.warehouse).load(args.uploads)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the hourly or the daily tables."""
    events = _load_events(spark, args)
    lookback_hours = args.lookback_hours
    if args.cover:
        lookback_hours = estimate_lookback_hours(
            filter_arrived_by(events, args.clock), args.cover
        )
    lookback = Lookback(lookback_hours, args.lookback_days)
    schedule.run_selection(
        events, _open_warehouse(spark, args), args.selector, args.clock, lookback
    )


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extend the room history table with end-of-day versions of each room."""
    table = KeyedTable(spark, ROOM_HISTORY, args.warehouse, args.namespace)
    extend_room_history(_load_events(spark, args), table, args.through)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the fact tables for a date range, or rebuild them in full if no range is given."""
    rebuild.backfill(
        _load_events(spark, args),
        _open_warehouse(spark, args),
        _parse_backfill_window(args),
        args.tables,
    )


def _reprocess(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rerun an earlier refresh to include late-arriving events, and list the corrected rows."""
    _write_or_show(
        rebuild.reprocess_late_events(
            _load_events(spark, args), _open_warehouse(spark, args), args.clock
        ),
        args.output,
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the data quality checks. Exit with status 1 if a check fails or a table is missing."""
    tables = _open_warehouse(spark, args).read()
    if missing_tables := [name for name in TABLE_NAMES if name not in tables]:
        logger.error("Not built: %s", ", ".join(missing_tables))
    results = (
        report_checks(tables, args.clock and RefreshWindow.at(args.clock))
        if tables
        else []
    )
    return int(bool(missing_tables) or not all(result.passed for result in results))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream Parquet event files from an input directory to keep a table up to date."""
    stream_dir = f"{args.warehouse}/streams/{args.name}"
    if args.name in _WAREHOUSE_STREAMS:
        job = _WAREHOUSE_STREAMS[args.name](_open_warehouse(spark, args), stream_dir)
        if args.seed:
            job.seed(_load_events(spark, args))
    elif args.seed:
        raise SystemExit(
            f"{args.name} keeps a table of its own, and takes all its events from --inbox"
        )
    else:
        job = _OTHER_STREAMS[args.name](spark, stream_dir)
    events = stream_events(spark, args.inbox, args.files_per_batch)
    job.start(events, args.every, args.state_partitions).awaitTermination()


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, audit or model against a data directory."""
    report = REPORTS[args.name]
    _write_or_show(
        report(spark, args.data, *_resolve_report_date_args(report, args.as_of)),
        args.output,
    )


def _resolve_report_date_args(
    report: Callable[..., DataFrame], as_of: datetime | None
) -> list[date | datetime]:
    """Convert `as_of` to the date or datetime argument, if any, that the report takes after `spark` and `data_dir`.

    Report defaults are only valid for the sample data, so the CLI never falls back to them.
    """
    _, _, *date_params = inspect.signature(report).parameters.values()
    if bool(date_params) != bool(as_of):
        raise SystemExit(
            f"{report.__name__} {'needs' if date_params else 'takes no'} --as-of"
        )
    return [
        as_of if parameter.annotation is datetime else as_of.date()
        for parameter in date_params[:1]
    ]


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse.at(spark, args.warehouse, args.namespace)


def _load_events(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        scan_events(spark, args.events)
        if args.events
        else UploadLoader.of_warehouse(spark, args.warehouse).events()
    )


def _parse_backfill_window(args: argparse.Namespace) -> RefreshWindow | None:
    if not args.dates:
        if args.times:
            raise SystemExit("--times needs --dates")
        return None
    start_date, end_date = args.dates
    time_range = args.times or (
        datetime.combine(start_date, time.min),
        datetime.combine(end_date, time.max),
    )
    return RefreshWindow(start_date, end_date, *time_range)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="arenamart", description="Dates and times are ISO 8601, in UTC by default."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    warehouse, events, uploads, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    warehouse.add_argument(
        "--namespace",
        default=NAMESPACE,
        help="in the catalog; '' for none (default: %(default)s)",
    )
    events.add_argument(
        "--events", help="Parquet path or catalog table (default: the loaded uploads)"
    )
    uploads.add_argument("--uploads", required=True, help="folder of CSV files")
    output.add_argument(
        "--output",
        help="new folder for the whole result as Parquet (default: show the first rows)",
    )

    add_command("build", _build, uploads, warehouse)
    add_command("load", _load, uploads, warehouse)

    run = add_command("run", _run, events, warehouse)
    run.add_argument("selector", choices=schedule.SELECTORS)
    run.add_argument(
        "--clock",
        type=utc,
        default=datetime.now(UTC),
        help="the run's time (default: now)",
    )
    lookback_group = run.add_mutually_exclusive_group()
    lookback_group.add_argument(
        "--lookback-hours",
        type=int,
        default=LOOKBACK_HOURS,
        help="default: %(default)s",
    )
    lookback_group.add_argument(
        "--cover",
        type=float,
        metavar="SHARE",
        help="look back as long as this share of events is late",
    )
    run.add_argument(
        "--lookback-days",
        type=int,
        default=LOOKBACK_DAYS,
        help="of booking dates (default: %(default)s)",
    )

    history = add_command("history", _history, events, warehouse)
    yesterday = datetime.now(UTC).date() - timedelta(days=1)
    history.add_argument(
        "--through",
        type=date.fromisoformat,
        default=yesterday,
        help="last day (default: yesterday)",
    )

    backfill = add_command("backfill", _backfill, events, warehouse)
    backfill.add_argument(
        "--dates", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    backfill.add_argument(
        "--times",
        nargs=2,
        type=utc,
        metavar=("FIRST", "LAST"),
        help="default: the whole dates",
    )
    backfill.add_argument(
        "--tables",
        nargs="+",
        choices=TABLE_NAMES,
        default=TABLE_NAMES,
        help="default: all",
    )

    reprocess = add_command("reprocess", _reprocess, events, warehouse, output)
    reprocess.add_argument(
        "--clock", type=utc, required=True, help="the time of the run to repeat"
    )

    check = add_command("check", _check, warehouse)
    check.add_argument(
        "--clock",
        type=utc,
        help="check day keys only for this time's day and the one before",
    )

    stream = add_command("stream", _stream, events, warehouse)
    stream.add_argument("name", choices=[*_WAREHOUSE_STREAMS, *_OTHER_STREAMS])
    stream.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    stream.add_argument(
        "--seed",
        action="store_true",
        help="begin with the events that the tables were built from",
    )
    stream.add_argument(
        "--every",
        help="interval such as '5 minutes' (default: stop once the inbox is drained)",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )
    stream.add_argument(
        "--state-partitions",
        type=int,
        help="fixed at the first start (default: shuffle partitions)",
    )

    report = add_command("report", _report, output)
    report.formatter_class = argparse.RawDescriptionHelpFormatter
    report.epilog = "reports:\n" + "\n".join(
        f"  {name:30}{function.__doc__}" for name, function in REPORTS.items()
    )
    report.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help="one of the reports below"
    )
    report.add_argument(
        "--data", required=True, help="folder that holds game_events.parquet"
    )
    report.add_argument(
        "--as-of",
        type=utc,
        help="the cutoff or clock; required by a report that has one",
    )
    return parser
