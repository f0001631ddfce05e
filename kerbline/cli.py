"""Command-line interface. See `python -m kerbline --help`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans.batch import run_batch
from kerbline.plans.catalog import JOBS
from kerbline.plans.records import ingest_folder
from kerbline.plans.run import ScoredDataDir
from kerbline.session import SINGLE_MACHINE, start_session
from kerbline.settings import DEFAULT_SETTINGS, Settings
from kerbline.sources.csv_files import read_export_lines
from kerbline.sources.outputs import Outputs
from kerbline.sources.tables import read_road_map, with_weight_tables
from kerbline.streaming import alerts, exports, scoring, totals
from kerbline.streaming.batches import BATCH_BYTES, arrival_reader, read_arrivals

MAX_DISPLAY_ROWS = 20

# Tables that can be maintained incrementally from a Parquet file stream of violation records.
LIVE_TABLES = {
    scoring.SCORED_RECORDS: scoring.append_scored_records,
    totals.DAILY_TREND: totals.maintain_daily_trend,
    totals.ZONE_HOURS: totals.maintain_zone_hours,
    totals.ZONE_RANKING: totals.maintain_zone_ranking,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "batch" and bool(args.road_nodes) != bool(args.road_edges):
        parser.error("give both --road-nodes and --road-edges, or neither")
    if (
        args.command == "watch"
        and not args.landing
        and args.table != alerts.CHRONIC_ALERTS
    ):
        parser.error("give the --landing folder")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or _create_session(args)
    result = args.run(spark, args)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=40)


def _create_session(args: argparse.Namespace) -> SparkSession:
    if args.local:
        return start_session("local[*]", SINGLE_MACHINE | dict(args.conf))
    return start_session(args.master, dict(args.conf))


def _load_settings(spark: SparkSession, args: argparse.Namespace) -> Settings:
    settings = (
        DEFAULT_SETTINGS.changed(json.loads(args.settings.read_text("utf-8")))
        if args.settings
        else DEFAULT_SETTINGS
    )
    if args.time_zone:
        settings = replace(settings, time_zone=args.time_zone)
    return (
        with_weight_tables(spark, args.weights, settings) if args.weights else settings
    )


def _cmd_batch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    road_map = (
        read_road_map(spark, args.road_nodes, args.road_edges)
        if args.road_nodes
        else None
    )
    return run_batch(
        spark,
        args.violations,
        args.out,
        road_map,
        _load_settings(spark, args),
        args.multiline,
    )


def _cmd_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return ingest_folder(spark, args.exports, args.out)


def _cmd_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = JOBS[args.name]
    data_dir = ScoredDataDir(args.data, args.scored) if args.scored else args.data
    if "out_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, args.out)
    result = job(spark, data_dir)
    return (
        Outputs(spark, args.out).write_table(args.name, result) if args.out else result
    )


def _cmd_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    outputs = Outputs(spark, args.out)
    if args.table == alerts.CHRONIC_ALERTS:
        query = alerts.raise_chronic_alerts(outputs, args.every)
    elif args.table == exports.LOADED_RECORDS:
        lines = read_export_lines(arrival_reader(spark, args.batch_bytes), args.landing)
        query = exports.load_exports(lines, outputs, args.every)
    else:
        records = read_arrivals(spark, args.landing, "violations", args.batch_bytes)
        query = LIVE_TABLES[args.table](
            records, outputs, _load_settings(spark, args), args.every
        )
    query.awaitTermination()


def _cmd_files(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        *sorted(Outputs(spark, args.out).table(args.name).read().inputFiles()), sep="\n"
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "kerbline", description="Turn parking violations into enforcement priorities."
    )
    master_group = parser.add_mutually_exclusive_group()
    master_group.add_argument(
        "--local",
        action="store_true",
        help="run on this machine, tuned for a few million records",
    )
    master_group.add_argument(
        "--master", help="Spark master, if the environment does not name one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    batch = commands.add_parser(
        "batch",
        help="publish zones, reports, risk model and routes from a violations CSV",
    )
    batch.add_argument("violations", help="a headed CSV file, or a folder of them")
    batch.add_argument("--out", required=True, help="folder to publish into")
    batch.add_argument("--road-nodes", help="Parquet table of node_id, lat, lon")
    batch.add_argument("--road-edges", help="Parquet table of src, dst, length_m")
    batch.add_argument(
        "--multiline",
        action=argparse.BooleanOptionalAction,
        help="whether values span lines (default: find out)",
    )
    batch.set_defaults(run=_cmd_batch)

    ingest = commands.add_parser(
        "ingest", help="load raw CSV exports and quarantine malformed lines"
    )
    ingest.add_argument("exports", help="folder of export files")
    ingest.add_argument("--out", required=True, help="folder to write the tables into")
    ingest.set_defaults(run=_cmd_ingest)

    job = commands.add_parser("run", help="run one job on a folder of Parquet tables")
    job.add_argument(
        "name", choices=JOBS, metavar="name", help="as listed by the command 'jobs'"
    )
    job.add_argument("--data", required=True, help="folder of input tables")
    job.add_argument(
        "--scored",
        help="a table that score_violations stored, to start from in place of raw records",
    )
    job.add_argument("--out", help="folder to keep the job's outputs in")
    job.set_defaults(run=_cmd_job)

    watch = commands.add_parser(
        "watch", help="keep a table current as files land in a folder"
    )
    watch.add_argument(
        "table", choices=[*LIVE_TABLES, exports.LOADED_RECORDS, alerts.CHRONIC_ALERTS]
    )
    watch.add_argument(
        "--landing",
        help=f"folder that the files arrive in; the alerts follow {scoring.SCORED_RECORDS}",
    )
    watch.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="how much of a backlog one batch takes",
    )
    watch.add_argument(
        "--out", required=True, help="folder for the table and the stream's progress"
    )
    watch.add_argument(
        "--every",
        help="such as '1 minute'; without it, process what has arrived and stop",
    )
    watch.set_defaults(run=_cmd_watch)

    for subparser in (batch, watch):
        subparser.add_argument(
            "--settings",
            type=Path,
            help="JSON file of changes to the standard settings",
        )
        subparser.add_argument(
            "--weights",
            help="folder with the tables offence_severities and vehicle_weights",
        )
        subparser.add_argument(
            "--time-zone", help="clock for hours and dates (default: UTC)"
        )

    commands.add_parser("jobs", help="list the jobs")

    files = commands.add_parser(
        "files",
        help="print the files that currently make up a table that is kept current",
    )
    files.add_argument("name", help="the table, such as live_zone_hours")
    files.add_argument("--out", required=True, help="folder that it was published into")
    files.set_defaults(run=_cmd_files)
    return parser
