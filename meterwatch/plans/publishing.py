"""Write the prediction and summary CSV exports and the report tables."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterwatch.reports.advice import action_list
from meterwatch.reports.agreement import flag_correlations, vote_counts
from meterwatch.reports.anomalies import anomaly_type, is_alert, type_counts
from meterwatch.reports.buildings import building_summary, buildings_to_inspect
from meterwatch.reports.costs import normal_baseline, priced_anomalies, total_cost
from meterwatch.reports.diagnosis import diagnose_buildings
from meterwatch.reports.fitness import assess_run
from meterwatch.reports.patterns import (
    anomalies_by_month,
    top_anomaly_hours,
    hourly_rates,
    monthly_rates,
    timeline,
)
from meterwatch.reports.tally import build_tally
from meterwatch.runtime import run_concurrently
from meterwatch.schema import ID_COLUMNS, VOTES, get_existing_columns
from meterwatch.settings import DEFAULTS, Settings
from meterwatch.sources.csv_export import read_csv, write_csv
from meterwatch.sources.tables import write_table

_VERDICT_COLUMNS = ("is_anomaly", "anomaly_votes", "anomaly_score")
_SUMMARY_SCHEMA = (
    "building_id string, total_records bigint, anomaly_count bigint, avg_electricity double, "
    "anomaly_rate double"
)

# The column summed to compute each report's control total.
CONTROL_COLUMNS = {
    "model_agreement": "correlation",
    "vote_distribution": "records",
    "anomaly_rate_by_hour": "anomaly_rate",
    "anomaly_rate_by_month": "anomaly_rate",
    "anomaly_timeline": "electricity",
    "excess_cost": "cost",
    "peak_months": "anomaly_count",
    "peak_hours": "anomaly_count",
    "anomaly_type_breakdown": "anomaly_count",
    "recommendations": "amount",
}


def write_predictions(labelled: DataFrame, output_dir: str) -> DataFrame:
    """Export ``anomaly_predictions`` as CSV sorted by timestamp, and read it back.

    For a single series without building ids, the three vote columns are also omitted.
    """
    vote_columns = VOTES if "building_id" in labelled.columns else ()
    reading_columns = ("ts", "building_id", "electricity", "temperature")
    columns = get_existing_columns(
        labelled, [*reading_columns, *_VERDICT_COLUMNS, *vote_columns]
    )
    sorted_df = labelled.orderBy(labelled.ts.asc_nulls_last(), "row_id")
    return write_csv(sorted_df.select(columns), f"{output_dir}/anomaly_predictions")


def write_building_summary(labelled: DataFrame, output_dir: str) -> DataFrame:
    """Export ``building_summary`` as CSV, most anomalous buildings first, and read it back."""
    return write_csv(building_summary(labelled), f"{output_dir}/building_summary")


def read_building_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the building summary exported by a previous run."""
    return read_csv(spark, f"{output_dir}/building_summary", _SUMMARY_SCHEMA)


def write_reports(
    labelled: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Write each chart and business table to ``<output_dir>/<name>`` and return them by name."""
    counts = build_tally(labelled, settings)
    builders = {
        "model_agreement": lambda: flag_correlations(counts),
        "vote_distribution": lambda: vote_counts(counts),
        "anomaly_rate_by_hour": lambda: hourly_rates(counts),
        "anomaly_rate_by_month": lambda: monthly_rates(counts),
        "anomaly_timeline": lambda: timeline(labelled, settings),
        "excess_cost": lambda: total_cost(labelled, normal_baseline(counts), settings),
        "peak_months": lambda: anomalies_by_month(counts),
        "peak_hours": lambda: top_anomaly_hours(counts, settings),
        "anomaly_type_breakdown": lambda: type_counts(labelled, settings),
        "recommendations": lambda: action_list(labelled, counts, settings),
    }

    def write(name: str) -> DataFrame:
        return write_table(builders[name](), f"{output_dir}/{name}")

    written = run_concurrently(
        labelled.sparkSession, *(partial(write, name) for name in builders)
    )
    return dict(zip(builders, written))


def write_findings(
    labelled: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> None:
    """Write the ``inspection_list``, ``alerts`` and ``anomalies`` (with type and cost) tables."""
    columns = [
        *get_existing_columns(labelled, ID_COLUMNS),
        "electricity",
        "electricity_dev",
        "isolation_score",
    ]
    alerts = labelled.filter(is_alert(settings)).select(*columns, "is_anomaly")

    def write_anomalies() -> None:
        anomalies = priced_anomalies(
            labelled, normal_baseline(labelled), settings, columns
        )
        type_expr = anomaly_type(col("electricity_dev"), settings)
        write_table(
            anomalies.withColumn("anomaly_type", type_expr), f"{output_dir}/anomalies"
        )

    run_concurrently(
        labelled.sparkSession,
        write_anomalies,
        lambda: write_table(alerts, f"{output_dir}/alerts"),
        lambda: write_table(
            buildings_to_inspect(labelled, settings), f"{output_dir}/inspection_list"
        ),
    )


def write_assessment(
    labelled: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Write and return ``fitness`` and ``diagnosis``; the latter is empty without building ids."""
    fitness = assess_run(labelled, build_tally(labelled, settings), settings)
    if "building_id" not in labelled.columns:
        labelled = labelled.withColumn("building_id", lit(None).cast("string"))
    diagnosis = write_table(diagnose_buildings(labelled), f"{output_dir}/diagnosis")
    return write_table(fitness, f"{output_dir}/fitness"), diagnosis


def compute_control_totals(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Compute a row count and control total per report, for reconciling copies of the results."""
    totals = [
        report.coalesce(1).selectExpr(
            f"'{name}' AS report",
            "count(*) AS row_count",
            f"coalesce(double(sum({CONTROL_COLUMNS[name]})), 0d) AS control_total",
        )
        for name, report in reports.items()
    ]
    return reduce(DataFrame.unionByName, totals)
