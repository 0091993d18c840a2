"""Command-line interface with one subcommand per job, plus ``query`` for the predefined queries."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from curbline.jobs.backfill import backfill_report
from curbline.jobs.correct import merge_corrections
from curbline.jobs.exports import export_by_vendor, extract_trips
from curbline.jobs.history import reports_as_of, write_history
from curbline.jobs.ingest import ingest
from curbline.jobs.layout import store_by_pickup_date
from curbline.jobs.refresh import StoredReport
from curbline.jobs.rule_reports import run_rule_reports
from curbline.jobs.settle import settle_feed
from curbline.jobs.text_reports import REJECTS, run_report, run_reports
from curbline.operators.decode import Leniency, MalformedLineError
from curbline.operators.rules import STANDARD_RULES
from curbline.plans.catalog import discover_queries
from curbline.session import build_session
from curbline.sources.files import finish_replacements
from curbline.sources.tables import as_trips, read_table_stream, write_table
from curbline.sources.text import read_lines_stream
from curbline.streaming.activity import SessionStream, SilenceStream
from curbline.streaming.base import StreamJob, await_all
from curbline.streaming.heavy_routes import HeavyRouteStream
from curbline.streaming.ordered import EarlyAlertStream, OnTimeStream
from curbline.streaming.revisions import CorrectedReportStream, DeduplicatedReportStream
from curbline.streaming.text import IngestStream, TextReportStream
from curbline.streaming.windows import DeadlineStream, LiveReportStream

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], object]

RULES = {rule.name: rule for rule in STANDARD_RULES}

TEXT_JOBS = {
    "airport": "Hourly passenger totals per vendor for airport-rate trips with two or more passengers.",
    "long": "Three-hour windows in which a vendor has five or more trips of 20 minutes or more.",
    "both": "Both reports from one scan, as airport.csv and long.csv in the output folder.",
    "ingest": "Load text files into the tables trips and quarantine in the output folder.",
}

STREAMS: dict[str, Callable[..., StreamJob]] = {
    "alerts": EarlyAlertStream,
    "closed": DeadlineStream,
    "corrected": CorrectedReportStream,
    "dedup": DeduplicatedReportStream,
    "heavy-routes": HeavyRouteStream,
    "live": LiveReportStream,
    "on-time": OnTimeStream,
    "sessions": SessionStream,
    "silences": SilenceStream,
}


def _read_trips(spark: SparkSession, options: Options) -> DataFrame:
    return as_trips(spark.read.parquet(options.input))


def _run_until_terminated(
    job: StreamJob, options: Options, *sources: DataFrame
) -> None:
    await_all(
        job.start(
            *sources,
            every=None if options.every is None else timedelta(seconds=options.every),
        )
    )


def _run_text_job(spark: SparkSession, options: Options) -> None:
    leniency = Leniency(options.strict, options.repair_times)
    output = options.output
    rules = [RULES[options.command]] if options.command in RULES else STANDARD_RULES
    if options.stream:
        is_ingest = options.command == "ingest"
        job = (
            IngestStream(spark, output, leniency)
            if is_ingest
            else TextReportStream(spark, output, rules, leniency)
        )
        _run_until_terminated(
            job,
            options,
            read_lines_stream(spark, options.input, options.files_per_batch),
        )
        return
    if options.command == "ingest":
        rejects_path = f"{output}/quarantine"
        ingest(spark, options.input, f"{output}/trips", rejects_path, leniency)
    elif options.command == "both":
        rejects_path = f"{output}/{REJECTS}"
        run_reports(spark, options.input, output, rules, leniency)
    else:
        rejects_path = f"{output}.{REJECTS}"
        run_report(spark, rules[0], options.input, output, rejects_path, leniency)
    if count := spark.read.parquet(rejects_path).count():
        print(
            f"curbline: malformed lines were set aside; {rejects_path} has {count} rows",
            file=sys.stderr,
        )


def _refresh(spark: SparkSession, options: Options) -> None:
    """Merge a delivery of trips into a stored report, without rereading older trips."""
    report = StoredReport(spark, options.output, RULES[options.report])
    trips = as_trips(spark.read.parquet(options.input), load=len(report.deliveries()))
    if not report.merge(trips, options.delivery):
        print(f"{options.delivery} is already in the report")


def _partition(spark: SparkSession, options: Options) -> None:
    """Store the trips with one folder per pickup date, so that a backfill reads only its dates."""
    store_by_pickup_date(_read_trips(spark, options), options.output)


def _backfill(spark: SparkSession, options: Options) -> None:
    """Rebuild a range of UTC dates in a report table that is partitioned by date."""
    backfill_report(
        _read_trips(spark, options),
        options.output,
        options.first,
        options.last,
        RULES[options.report],
    )


def _correct(spark: SparkSession, options: Options) -> None:
    """Merge vendors' corrections into the trips, as the tables trips and ignored in the output folder."""
    corrections = spark.read.parquet(options.corrections)
    merge_corrections(
        _read_trips(spark, options),
        corrections,
        f"{options.output}/trips",
        f"{options.output}/ignored",
    )


def _settle(spark: SparkSession, options: Options) -> None:
    """Merge resent trips and correct them; write the tables trips and ledger, airport.csv and long.csv."""
    settle_feed(
        _read_trips(spark, options),
        spark.read.parquet(options.corrections),
        options.output,
    )


def _history(spark: SparkSession, options: Options) -> None:
    """Write every version of each trip with the period in which it held."""
    write_history(
        _read_trips(spark, options),
        spark.read.parquet(options.corrections),
        options.output,
    )


def _rebuild_as_of(spark: SparkSession, options: Options) -> None:
    """Rebuild both reports as they read at an earlier moment, as the tables airport and long in the output folder."""
    for name, report in reports_as_of(
        spark.read.parquet(options.input), options.moment
    ).items():
        write_table(report, f"{options.output}/{name}")


def _run_rules(spark: SparkSession, options: Options) -> None:
    """Run one window report for each row of a rules table."""
    run_rule_reports(
        _read_trips(spark, options), spark.read.parquet(options.rules), options.output
    )


def _extract(spark: SparkSession, options: Options) -> None:
    """Write the single trips behind a report as CSV."""
    extract_trips(_read_trips(spark, options), options.output, RULES[options.report])


def _export(spark: SparkSession, options: Options) -> None:
    """Write each vendor's share of the airport report to a folder of its own, with a manifest."""
    export_by_vendor(
        _read_trips(spark, options), spark.read.parquet(options.vendors), options.output
    )


def _run_stream(spark: SparkSession, options: Options) -> None:
    """Run a stream over a growing folder of typed trips, resuming where it last stopped."""
    sources = [
        as_trips(read_table_stream(spark, options.input, options.files_per_batch))
    ]
    if options.corrections:
        sources.append(
            read_table_stream(spark, options.corrections, options.files_per_batch)
        )
    job_kwargs = {"rule": RULES[options.report]} if options.report else {}
    job = STREAMS[options.kind](spark, options.output, **job_kwargs)
    _run_until_terminated(job, options, *sources)
    if options.finish:
        job.finish()


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query over a folder of Parquet tables, and write its result as a table."""
    write_table(discover_queries()[options.name](spark, options.input), options.output)


def _parse_path(text: str) -> str:
    if not text:
        raise argparse.ArgumentTypeError("a path must not be empty")
    return text


def _parse_utc_timestamp(text: str) -> datetime:
    ts = datetime.fromisoformat(text)
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _format_choices(descriptions: dict[str, str]) -> str:
    return "\n".join(
        f"  {name}\n      {description.splitlines()[0]}"
        for name, description in descriptions.items()
    )


def _add_trigger_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep watching for input at this pace",
    )
    command.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="take at most N new files at once",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="curbline", description="Taxi trip reports on Apache Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Command, input_help: str = "a Parquet table of trips"
    ) -> argparse.ArgumentParser:
        description = TEXT_JOBS.get(name, run.__doc__)
        formatter = argparse.RawDescriptionHelpFormatter
        command = commands.add_parser(
            name, help=description, description=description, formatter_class=formatter
        )
        command.add_argument(
            "--input", type=_parse_path, required=True, help=input_help
        )
        command.add_argument(
            "--output", type=_parse_path, required=True, help="where the results go"
        )
        command.set_defaults(run=run)
        return command

    for name in TEXT_JOBS:
        command = add_command(
            name, _run_text_job, "a trip text file, a folder of them, or a glob"
        )
        command.add_argument(
            "--strict",
            action="store_true",
            help="fail on a malformed line; do not set it aside",
        )
        command.add_argument(
            "--repair-times",
            action="store_true",
            help="read November 31 and 24:00:00 as times",
        )
        command.add_argument(
            "--stream",
            action="store_true",
            help="add the files that are new since the last run",
        )
        _add_trigger_options(command)

    refresh = add_command("refresh", _refresh)
    backfill = add_command("backfill", _backfill)
    extract = add_command("extract", _extract)
    for command in (refresh, backfill, extract):
        command.add_argument("--report", choices=RULES, default="airport")
    refresh.add_argument(
        "--delivery",
        required=True,
        help="a name for these trips; a name is merged only once",
    )
    for flag in ("--first", "--last"):
        backfill.add_argument(
            flag, type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
        )
    add_command("partition", _partition)
    for command in (
        add_command("correct", _correct),
        add_command("settle", _settle),
        add_command("history", _history),
    ):
        command.add_argument(
            "--corrections", type=_parse_path, required=True, help="a Parquet table"
        )
    as_of = add_command(
        "as-of", _rebuild_as_of, "a table that the command history wrote"
    )
    as_of.add_argument(
        "--moment",
        type=_parse_utc_timestamp,
        required=True,
        help="in ISO format; UTC unless it names a zone",
    )
    add_command("rules", _run_rules).add_argument(
        "--rules", type=_parse_path, required=True, help="a Parquet table"
    )
    add_command("export", _export).add_argument(
        "--vendors", type=_parse_path, required=True, help="a Parquet table"
    )

    follow = add_command(
        "follow", _run_stream, "a folder that receives Parquet files of trips"
    )
    follow.add_argument("kind", choices=STREAMS, metavar="KIND")
    follow.add_argument(
        "--report",
        choices=RULES,
        help="the report to follow, if not the usual one of that kind",
    )
    follow.add_argument(
        "--corrections",
        type=_parse_path,
        help="for the kind corrected, the folder of its second feed",
    )
    follow.add_argument(
        "--finish",
        action="store_true",
        help="the input ends here; on-time writes its open windows",
    )
    follow.epilog = "kinds:\n" + _format_choices(
        {name: job.__doc__ for name, job in STREAMS.items()}
    )
    _add_trigger_options(follow)

    query = add_command(
        "query",
        _run_query,
        "the folder that holds trip_records.parquet and the other tables",
    )
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.epilog = "queries:\n" + _format_choices(
        {name: run.__doc__ for name, run in discover_queries().items()}
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.run is _run_text_job
        and not options.stream
        and (options.every, options.files_per_batch) != (None, None)
    ):
        parser.error("--every and --files-per-batch need --stream")
    if options.run is _run_stream and (options.kind == "corrected") != bool(
        options.corrections
    ):
        parser.error("--corrections goes with the kind corrected, and only with that")
    if options.run is _run_stream and options.kind == "silences" and options.report:
        parser.error("silences follow all trips, not those of one --report")
    try:
        spark = build_session(f"curbline {options.command}")
        finish_replacements(spark, options.output)
        options.run(spark, options)
    except (MalformedLineError, FileExistsError, IsADirectoryError) as error:
        print(f"curbline: {error}", file=sys.stderr)
        return 1
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        print(
            f"curbline: {error.getMessageParameters()['path']} does not exist",
            file=sys.stderr,
        )
        return 1
    return 0
