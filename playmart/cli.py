"""Load a music app's logs and catalogue into a star schema, and report on it."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import (
    bulk,
    erasure,
    export,
    maintenance,
    plays,
    recovery,
    report_tallies,
    song_merging,
    staging,
    star,
)
from playmart.quality import comparison, constraints
from playmart.registry import JOBS
from playmart.schemas import Table
from playmart.session import build_session
from playmart.sources.delimited import write_delimited
from playmart.sources.lines import build_folder_manifest, read_lines
from playmart.storage.warehouse import Warehouse
from playmart.streaming import live, loads, raw_files, runner

_STREAMS = {stream.name: stream for stream in (*loads.STREAMS, *live.STREAMS)}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show its result if it has one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    if args.conf:
        build_session(settings=dict(args.conf))
    try:
        result = args.action(args)
    except staging.DeliveryError as error:
        raise SystemExit(str(error)) from error
    if result is not None:
        result.show(args.rows, truncate=60)


def _reset(args: argparse.Namespace) -> None:
    """Drop the warehouse and create its seven tables, all empty."""
    star.reset(_warehouse(args))


def _bulk_load(args: argparse.Namespace) -> None:
    """Load song and log files through staging, keeping the events of every page."""
    options = bulk.BulkOptions(args.match_in, args.zone, args.on_violation)
    bulk.load_folders(_warehouse(args), args.songs, args.logs, options)


def _finish_load(args: argparse.Namespace) -> None:
    """Finish a stopped bulk load from the staging tables."""
    bulk.load_star_schema(_warehouse(args))


def _plays_load(args: argparse.Namespace) -> None:
    """Load the song and log files that are new or have changed, keeping only the plays."""
    options = plays.PlaysOptions(args.files_per_commit, on_violation=args.on_violation)
    plays.load_folders(_warehouse(args), args.songs, args.logs, options)


def _stage_delimited(args: argparse.Namespace) -> DataFrame:
    """Replace the staged events with those of pipe-separated files."""
    lines = read_lines(_get_or_create_session(), args.folder)
    staged = staging.stage_delimited(
        _warehouse(args), lines, args.columns, args.escaped
    )
    return staged.groupBy("reason").count()


def _delimited_load(args: argparse.Namespace) -> None:
    """Load the events of pipe-separated files through staging into the star schema."""
    lines = read_lines(_get_or_create_session(), args.folder)
    bulk.load_delimited(
        _warehouse(args), lines, args.columns, args.escaped, args.on_violation
    )


def _quarantine(args: argparse.Namespace) -> DataFrame:
    """Count the quarantined records by reason."""
    return staging.summarize_quarantine(_warehouse(args)).orderBy("source", "reason")


def _reload(args: argparse.Namespace) -> DataFrame:
    """Bulk-load quarantined records, corrected or without over-long text; count those left."""
    if args.corrections:
        corrections = _get_or_create_session().read.parquet(args.corrections)
        recovery.reload_corrected(_warehouse(args), corrections, args.zone)
    else:
        recovery.reload_without_long_text(_warehouse(args), args.zone)
    return _quarantine(args)


def _compare(args: argparse.Namespace) -> DataFrame:
    """Count the keys and values in which the star tables differ from a second warehouse's."""
    second = Warehouse(_get_or_create_session(), args.second)
    found = comparison.diff_warehouses(_warehouse(args), second)
    return found.orderBy("table_name", "column_name")


def _check(args: argparse.Namespace) -> DataFrame:
    """Audit the star schema's primary and foreign keys, and fail if one is broken."""
    warehouse = _warehouse(args)
    audit = constraints.audit(warehouse, args.dates)
    results = warehouse.publish("audit", audit).orderBy("table_name", "rule")
    if broken := results.filter("violations > 0").collect():
        found = (
            f"{table} breaks '{rule}' in {count} rows" for table, rule, count in broken
        )
        raise SystemExit("\n".join(found))
    return results


def _compact(args: argparse.Namespace) -> DataFrame:
    """Rewrite the fact by date, with one row per key."""
    return maintenance.compact(_warehouse(args), args.dates).orderBy("event_date")


def _merge_files(args: argparse.Namespace) -> None:
    """Rewrite the parts of a table that many small appends have scattered."""
    maintenance.merge_files(_warehouse(args), _get_table(args))


def _export(args: argparse.Namespace) -> None:
    """Write a table to a new folder as pipe-separated text for a database's bulk loader."""
    write_delimited(_warehouse(args).read(_get_table(args), args.dates), args.folder)


def _export_star(args: argparse.Namespace) -> None:
    """Write the five star tables as plain Parquet folders, and list earlier ones set aside."""
    for folder in export.export_star(_warehouse(args), args.folder):
        print(folder)


def _erase(args: argparse.Namespace) -> None:
    """Erase users from every table, and list the superseded folders that may still hold them."""
    user_ids = _get_or_create_session().read.csv(
        args.users, "user_id bigint", mode="FAILFAST"
    )
    for folder in erasure.erase(_warehouse(args), user_ids):
        print(folder)


def _merge_songs(args: argparse.Namespace) -> DataFrame:
    """Merge the songs that are one recording, and move their plays to the id that stays."""
    return song_merging.merge_songs(_warehouse(args)).orderBy("song_id")


def _unused(args: argparse.Namespace) -> None:
    """List the warehouse's folders that no table uses any more."""
    for folder in _warehouse(args).unused_folders():
        print(folder)


def _report(args: argparse.Namespace) -> DataFrame:
    """Show the five standard reports, and publish them unless they cover only some dates."""
    warehouse = _warehouse(args)
    reports = report_tallies.get_current_reports(warehouse, args.dates)
    if args.dates is None:
        reports = warehouse.publish("reports", reports)
    return reports.orderBy("report", "position")


def _sql(args: argparse.Namespace) -> DataFrame:
    """Answer a SQL question about the warehouse's tables."""
    return _warehouse(args).sql(args.text, dict(args.bind))


def _stream(args: argparse.Namespace) -> None:
    """Run a stream on the files that arrive in a landing folder."""
    stream = _STREAMS[args.name]
    if args.json:
        try:
            stream = raw_files.with_json_source(stream)
        except ValueError as error:
            raise SystemExit(f"--json doesn't apply: {error}") from error
    query = runner.start(
        stream, _warehouse(args), args.landing, args.every, args.files_per_batch
    )
    query.awaitTermination()


def _manifest(args: argparse.Namespace) -> DataFrame:
    """Publish and show the list of JSON files that a load would read."""
    manifest = build_folder_manifest(
        _get_or_create_session(), songs=args.songs, logs=args.logs
    )
    return (
        _warehouse(args).publish("input_files", manifest).orderBy("source", "file_no")
    )


def _jobs(args: argparse.Namespace) -> None:
    """List the jobs that `run` knows."""
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> DataFrame:
    """Run a job on a dataset folder. With a warehouse, its tables and result are kept there."""
    job = JOBS[args.job]
    writes = "location" in inspect.signature(job).parameters
    result = job(
        _get_or_create_session(),
        args.data,
        **({"location": args.warehouse} if writes else {}),
    )
    return (
        _warehouse(args).publish(f"{args.job}_result", result)
        if args.warehouse
        else result
    )


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_or_create_session(), args.warehouse)


def _get_table(args: argparse.Namespace) -> Table:
    tables = _warehouse(args).tables()
    if args.table not in tables:
        raise SystemExit(
            f"No table {args.table}; the warehouse has: {', '.join(tables)}"
        )
    return tables[args.table]


def _binding(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _date_range(text: str) -> list[date]:
    start, _, end = text.partition("..")
    first = date.fromisoformat(start)
    last = date.fromisoformat(end or start)
    if last < first:
        raise argparse.ArgumentTypeError("the last date lies before the first")
    return [first + timedelta(days) for days in range((last - first).days + 1)]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playmart", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=100, help="how many result rows to show"
    )
    pairs = {
        "type": _binding,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser.add_argument(
        "--conf", help="a Spark setting, which overrides playmart's own", **pairs
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        text = action.__doc__
        added = commands.add_parser(name, parents=parents, help=text, description=text)
        added.set_defaults(action=action)
        return added

    shared_options = (argparse.ArgumentParser(add_help=False) for _ in range(7))
    target, folders, delimited, strict, matching, clock, period = shared_options
    target.add_argument("--warehouse", required=True, help="the warehouse's folder")
    folders.add_argument("--songs", required=True, help="the folder tree of song files")
    folders.add_argument("--logs", required=True, help="the folder tree of log files")
    delimited.add_argument("folder", help="the folder tree of pipe-separated files")
    delimited.add_argument(
        "--columns", nargs="+", help="the fields' columns, if not all in order"
    )
    delimited.add_argument(
        "--escaped", action="store_true", help="undo the escapes of `export`"
    )
    strict.add_argument(
        "--on-violation", choices=["quarantine", "raise"], default="quarantine"
    )
    matching.add_argument(
        "--match-in", choices=["delivery", "dimensions"], default="delivery"
    )
    clock.add_argument(
        "--zone", default="UTC", help="the clock on which times are stored"
    )
    period.add_argument(
        "--dates", type=_date_range, metavar="FIRST..LAST", help="only these dates"
    )

    command(_reset, target)
    command(_bulk_load, target, folders, strict, matching, clock)
    command(_finish_load, target)
    command(_plays_load, target, folders, strict).add_argument(
        "--files-per-commit", type=int
    )
    command(_stage_delimited, target, delimited)
    command(_delimited_load, target, delimited, strict)
    command(_manifest, target, folders)
    command(_quarantine, target)
    command(_reload, target, clock).add_argument(
        "--corrections", help="a Parquet table of them"
    )
    command(_compare, target).add_argument(
        "second", help="the other warehouse's folder"
    )
    command(_check, target, period)
    command(_compact, target, period)
    command(_merge_files, target).add_argument("table")
    command(_merge_songs, target)
    command(_erase, target).add_argument(
        "users", help="a text file with one user id per line"
    )
    as_text = command(_export, target, period)
    as_text.add_argument("table")
    as_text.add_argument("folder")
    command(_export_star, target).add_argument("folder")
    command(_unused, target)
    command(_report, target, period)
    sql = command(_sql, target)
    sql.add_argument("text", help="SQL, with :NAME for each bound value")
    sql.add_argument("--bind", help="the value for one :NAME", **pairs)
    stream = command(_stream, target)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--landing", required=True, help="the folder in which files arrive"
    )
    stream.add_argument(
        "--every", help="keep running and poll this often, such as '1 minute'"
    )
    stream.add_argument(
        "--json", action="store_true", help="read raw JSON, not Parquet records"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="work a backlog off in steps"
    )
    command(_jobs)
    run = command(_run)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("--data", required=True, help="the dataset's folder")
    run.add_argument("--warehouse", help="where to keep what the job writes")
    return parser
