"""Select the buildings to analyse based on electricity data coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc

from meterwatch.functions.numbers import finite_or_null
from meterwatch.operators.series import POOLED, Series
from meterwatch.runtime import materialize
from meterwatch.settings import DEFAULTS, Settings


def coverage_by_building(readings_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count total rows and finite electricity readings per building.

    Also computes any ``extra_aggs``. Supports both batch and streaming DataFrames.
    """
    return (
        readings_df.filter("building_id IS NOT NULL")
        .groupBy("building_id")
        .agg(
            count("*").alias("total_records"),
            count(finite_or_null("electricity")).alias("coverage"),
            *extra_aggs,
        )
    )


def rank_by_coverage(readings_df: DataFrame) -> DataFrame:
    """Rank all buildings by descending coverage, starting at 1 and breaking ties by id."""
    coverage_df = materialize(
        coverage_by_building(readings_df).selectExpr("*", "-coverage AS _negated")
    )
    series = Series.plan(coverage_df, POOLED, order=["_negated", "building_id"])
    return series.number(coverage_df, "coverage_rank", start=1).drop("_negated")


def top_buildings_by_coverage(readings_df: DataFrame, top_n: int) -> dict[str, int]:
    """Return row counts for the ``top_n`` buildings by coverage, breaking ties by ascending id."""
    top_df = (
        coverage_by_building(readings_df)
        .orderBy(desc("coverage"), "building_id")
        .limit(top_n)
    )
    return {row.building_id: row.total_records for row in top_df.collect()}


def select_buildings(
    readings_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter readings to the buildings selected by ``settings``.

    Returns all readings if there is no ``building_id`` column. Uses a filter rather than a join so
    that the predicate is pushed down to the scan in every later pass.
    """
    return select_and_count(readings_df, settings)[0]


def select_and_count(
    readings_df: DataFrame, settings: Settings
) -> tuple[DataFrame, int | None]:
    """Return the :func:`select_buildings` result and its row count (None if not computed)."""
    if "building_id" not in readings_df.columns:
        return readings_df, None
    if settings.buildings is not None:
        return (
            readings_df.filter(col("building_id").isin(list(settings.buildings))),
            None,
        )
    if settings.top_buildings is None:
        return readings_df, None
    counts_by_building = top_buildings_by_coverage(readings_df, settings.top_buildings)
    return readings_df.filter(col("building_id").isin(list(counts_by_building))), sum(
        counts_by_building.values()
    )
