"""Load wide-format exports: one file per meter, one line per hour and one column per building."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_extract, split, substring_index

from meterwatch.functions.numbers import parse_number
from meterwatch.runtime import release_checkpoints
from meterwatch.schema import METERS
from meterwatch.sources.files import folder_prefix
from meterwatch.sources.intake import with_times, write_intake
from meterwatch.sources.listing import list_files
from meterwatch.sources.text_lines import numbered_lines
from meterwatch.sources.workspace import Workspace

METER_FROM_FILE_NAME = r"([^/]+)\.csv\z"


def read_meter_lines(
    spark: SparkSession,
    folder: str,
    meter_pattern: str = METER_FROM_FILE_NAME,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Recursively read the six meters' data lines, adding timestamps and ``buildings``.

    The first capture group of ``meter_pattern`` extracts the meter from a file's relative path.
    """
    meter = regexp_extract("file_path", meter_pattern, 1)
    files_df = list_files(spark, folder).filter(meter.isin(*METERS))

    def add_file_metadata(headers_df: DataFrame) -> DataFrame:
        return headers_df.withColumns(
            {"meter": meter, "buildings": split("header", ",")}
        )

    lines_df = numbered_lines(
        files_df, folder_prefix(spark, folder), add_file_metadata
    ).filter("NOT is_header")
    return with_times(lines_df, substring_index("line", ",", 1), time_formats)


def load_meter_files(
    spark: SparkSession,
    folder: str,
    output_folder: str,
    meter_pattern: str = METER_FROM_FILE_NAME,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Write and return ``readings``: one row per building and timestamp, one column per meter.

    Duplicates resolve to the last value, ordered by file path, then line, then column.
    Lines with an unparseable timestamp go to ``quarantine``.
    """
    lines_df = read_meter_lines(spark, folder, meter_pattern, time_formats)
    with Workspace(spark, "meter-files") as workspace:
        parsed_df = workspace.table(_pivot_with_diagnostics(lines_df))
        release_checkpoints(lines_df)
        readings_df = parsed_df.filter("time_format IS NULL").select(
            "building_id", "ts", *METERS
        )
        return write_intake(parsed_df, readings_df, output_folder)


def _pivot_with_diagnostics(lines_df: DataFrame) -> DataFrame:
    """Pivot readings by meter and emit a diagnostic row per nonstandard timestamp, in one pass."""
    diagnostic_sql = (
        "struct(file_path, line_no, line, time_text, time_format, "
        "if(ts IS NULL, 'unreadable_time', NULL) AS problem)"
    )
    cells_df = (
        lines_df.selectExpr("*", "posexplode(split(line, ',')) AS (place, cell)")
        .filter(
            "if(place = 0, time_format IS NOT NULL, ts IS NOT NULL AND place < size(buildings))"
        )
        .select(
            "ts",
            "meter",
            expr("buildings[place] AS building_id"),
            expr("struct(file_path, line_no, place) AS delivered"),
            expr(f"if(place = 0, {diagnostic_sql}, NULL) AS note"),
            parse_number(col("cell")).alias("value"),
        )
        .filter("note IS NOT NULL OR value IS NOT NULL")
    )
    latest_values = [
        expr(f"max_by(value, delivered) FILTER (WHERE meter = '{meter}') AS {meter}")
        for meter in METERS
    ]
    pivoted_df = cells_df.groupBy("ts", "building_id", "note").agg(*latest_values)
    return pivoted_df.select("building_id", "ts", *METERS, "note.*")
