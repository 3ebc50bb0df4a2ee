"""CLI, run with ``python -m meterwatch <job> ...`` or ``spark-submit`` on ``__main__.py``."""

import argparse
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from meterwatch.plans.detection import Loader, run_detection
from meterwatch.plans.fault_trial import run_fault_trial
from meterwatch.plans.models import UnusableModelsError
from meterwatch.plans.publishing import read_building_summary, write_assessment
from meterwatch.plans.refitting import refit_monthly, run_monthly_scoring
from meterwatch.plans.scoring import run_scoring, train_models
from meterwatch.runtime import build_session, release_checkpoints
from meterwatch.schema import READINGS_SCHEMA, MissingColumnError
from meterwatch.settings import Settings
from meterwatch.sources.csv_export import RowIdError, load_keyed_export
from meterwatch.sources.drop_folder import load_delivered_columns, validate_drop_folder
from meterwatch.sources.extra_columns import load_with_extra_columns
from meterwatch.sources.files import read_text
from meterwatch.sources.meter_files import load_meter_files
from meterwatch.streaming.batches import process_available, read_feed
from meterwatch.streaming.ingest import ingest_drop_folder
from meterwatch.streaming.live_series import score_feed


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, exiting with a one-line error message on missing or invalid input."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(build_session(f"meterwatch {args.job}"), args)
    except (
        FileNotFoundError,
        MissingColumnError,
        RowIdError,
        UnusableModelsError,
    ) as error:
        raise SystemExit(f"meterwatch: {error}") from None


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check every file of a drop folder and write a report."""
    report = validate_drop_folder(spark, args.input, args.output)
    report.groupBy("status").count().orderBy("status").show()


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files into a typed readings table."""
    _build_loader(args)(spark, args.input, args.output)


def load_extras(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV exports, also casting and imputing their extra numeric columns."""
    load_with_extra_columns(spark, args.input, args.output, args.time_formats)


def detect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find anomalies in CSV readings; write predictions, reports and models."""
    results_dir = f"{args.output}/results"
    run = run_detection(
        spark, args.input, args.output, _build_settings(args), _build_loader(args)
    )
    for name in ("anomaly_totals", "excess_cost", "anomaly_type_breakdown"):
        spark.read.parquet(f"{results_dir}/{name}").show(truncate=False)
    if "building_id" in run.labelled.columns:
        summary = read_building_summary(spark, results_dir)
        summary.orderBy(summary.anomaly_rate.desc(), "building_id").show(truncate=40)
    spark.read.parquet(f"{results_dir}/recommendations").orderBy("action_no").show(
        truncate=False
    )


def assess(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a fitness assessment and a diagnosis of often-flagged buildings to a run's results."""
    results_dir = f"{args.output}/results"
    labelled = spark.read.parquet(f"{results_dir}/labelled")
    settings = Settings.from_json(
        read_text(spark, f"{args.output}/models/settings.json")
    )
    fitness, diagnosis = write_assessment(labelled, results_dir, settings)
    fitness.drop("measure").show(truncate=False)
    diagnosis.show(truncate=40)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit models on a Parquet readings table and save them."""
    train_models(spark.read.parquet(args.input), args.models, _build_settings(args))


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a Parquet readings table with saved models."""
    run_scoring(spark.read.parquet(args.input), args.models, args.output)


def refit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and save a forest per month of a Parquet readings table."""
    readings = spark.read.parquet(args.input)
    release_checkpoints(
        refit_monthly(readings, args.models, _build_settings(args), args.months)
    )


def score_monthly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a Parquet readings table with saved monthly forests."""
    run_monthly_scoring(spark.read.parquet(args.input), args.models, args.output)


def trial(spark: SparkSession, args: argparse.Namespace) -> None:
    """Inject faults into a copy of a Parquet readings table and report how many are detected."""
    readings = spark.read.parquet(args.input)
    run_fault_trial(readings, args.output, _build_settings(args)).show()


def watch_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load each CSV export that arrives in a drop folder."""
    writer = ingest_drop_folder(spark, args.input, args.output, args.time_formats)
    _run_stream(writer, args)


def watch_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the Parquet readings that arrive in a folder, and write alerts."""
    feed = read_feed(spark, args.input, READINGS_SCHEMA)
    _run_stream(score_feed(feed, args.models, args.output), args)


def _run_stream(writer: DataStreamWriter, args: argparse.Namespace) -> None:
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        process_available(writer)


def _build_loader(args: argparse.Namespace) -> Loader:
    loader = {
        "exports": load_delivered_columns,
        "keyed": load_keyed_export,
        "meter-files": load_meter_files,
    }[args.layout]
    return partial(loader, time_formats=args.time_formats)


def _build_settings(args: argparse.Namespace) -> Settings:
    settings = Settings.from_json(args.settings.read_text() if args.settings else "{}")
    if args.all_buildings:
        settings = replace(settings, top_buildings=None, pooled=False)
    if args.buildings:
        settings = replace(settings, buildings=tuple(args.buildings))
    return replace(settings, drop_bad_times=True) if args.drop_bad_times else settings


def _build_parser() -> argparse.ArgumentParser:
    csv_parser, time_parser, analysis_parser, months_parser, trigger_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    csv_parser.add_argument(
        "--layout",
        choices=["exports", "keyed", "meter-files"],
        default="exports",
        help="a header per file (default); one header with a row_id; or a wide file per meter",
    )
    time_parser.add_argument(
        "--time-format",
        dest="time_formats",
        action="append",
        default=[],
        help="also read times that are 'fractional', 'month_first' or of a Spark datetime pattern",
    )
    months_parser.add_argument(
        "--months",
        nargs="+",
        type=lambda month: date.fromisoformat(f"{month}-01"),
        help="only these, such as 2025-03",
    )
    analysis_parser.add_argument(
        "--settings", type=Path, help="JSON file with analysis settings"
    )
    analysis_parser.add_argument(
        "--buildings", nargs="+", help="these instead of the five best covered"
    )
    analysis_parser.add_argument(
        "--all-buildings",
        action="store_true",
        help="every building, each as its own series",
    )
    analysis_parser.add_argument(
        "--drop-bad-times",
        action="store_true",
        help="set aside readings with unreadable times",
    )
    trigger_parser.add_argument(
        "--every", help="keep running, with a batch every, say, '5 minutes'"
    )

    parser = argparse.ArgumentParser(
        prog="meterwatch", description="Meter anomaly detection."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for handler, path_args, parents in [
        (validate, "input output", []),
        (load, "input output", [csv_parser, time_parser]),
        (load_extras, "input output", [time_parser]),
        (detect, "input output", [csv_parser, time_parser, analysis_parser]),
        (assess, "output", []),
        (train, "input models", [analysis_parser]),
        (score, "input models output", []),
        (refit, "input models", [analysis_parser, months_parser]),
        (score_monthly, "input models output", []),
        (trial, "input output", [analysis_parser]),
        (watch_folder, "input output", [time_parser, trigger_parser]),
        (watch_feed, "input models output", [trigger_parser]),
    ]:
        name = handler.__name__.replace("_", "-")
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        job_parser.set_defaults(run=handler)
        for path_arg in path_args.split():
            job_parser.add_argument(path_arg)
    return parser
