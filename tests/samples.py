"""Small synthetic test datasets that include edge cases."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from meterwatch.detectors.vectors import Vectors
from meterwatch.runtime import create_local_df
from meterwatch.schema import MEASURES, PREDICTIONS_SCHEMA, READINGS_SCHEMA

# IDs that differ only in case, trailing whitespace or Unicode form, and IDs that need CSV quoting.
BUILDINGS = ["hall", "Hall", "hall ", "café", "cafe\u0301", 'a,"b"', "", None]
# The evening before DST starts in the test time zone, so the next 02:00 falls in the DST gap.
START = datetime(2024, 3, 9, 20)


def make_reading_rows(count: int, seed: int = 0, first_id: int = 2**40) -> list[tuple]:
    """Generate readings with building and timestamp skew, null keys, missing values, outages and spikes."""
    rng = np.random.default_rng(seed)
    values = rng.normal(50, 10, (count, len(MEASURES))).round(2)
    values[rng.random(values.shape) < 0.01] *= 1000
    values[count // 3 : count // 3 + 15, :6] = 0
    values[:, 3] = 0.1
    cells = values.astype(object)
    for missing_value in (None, np.nan, np.inf):
        cells[rng.random(values.shape) < 0.04] = missing_value
    cells[: count * 2 // 3, 2] = None
    rows = []
    for i in range(count):
        draw = rng.random()
        hours = 6 if draw < 0.3 else i // 3 - (40 if draw > 0.95 else 0)
        ts = None if 0.3 < draw < 0.38 else START + timedelta(hours=hours)
        building = (
            "hall" if rng.random() < 0.5 else BUILDINGS[rng.integers(len(BUILDINGS))]
        )
        rows.append((first_id + 3 * i, ts, building, *cells[i]))
    return rows


def make_prediction_rows(count: int, seed: int = 0) -> list[tuple]:
    """Generate historical predictions spanning several months, with tied scores."""
    rng = np.random.default_rng(seed)
    rows = []
    for row_id, ts, building, *_ in make_reading_rows(count, seed):
        anomaly_level = rng.random()
        predictions = [
            -1 if anomaly_level + rng.normal(0, 0.1) > 0.85 else 1 for _ in range(3)
        ]
        ts = ts and ts + timedelta(days=int(rng.integers(100)))
        electricity = round(rng.normal(50, 10), 3)
        score = round(0.3 + 0.4 * anomaly_level, 2)
        rows.append((row_id, ts, building, electricity, None, *predictions, score, 0.6))
    return rows


def make_readings_df(spark: SparkSession, count: int, seed: int = 0) -> DataFrame:
    """Return the rows from :func:`make_reading_rows` as a multi-partition DataFrame."""
    return create_local_df(
        spark, make_reading_rows(count, seed), READINGS_SCHEMA
    ).repartition(3)


def write_edge_case_tables(spark: SparkSession, output_dir: Path) -> str:
    """Write the Parquet input tables for the predefined queries and return their directory."""
    new_rows = make_reading_rows(150, seed=1, first_id=7)
    raw_timestamps = [
        "03-02-2024 05:00",
        " 2024-03-10T02:30:00 ",
        "04/27/2024",
        "junk",
        "",
        None,
    ]
    plant_rows = [
        (i, text, *new_rows[i][3:-1]) for i, text in enumerate(raw_timestamps)
    ]
    measures_ddl = ", ".join(f"{name} double" for name in MEASURES[:-1])
    for name, rows, schema in [
        ("meter_readings", make_reading_rows(900), READINGS_SCHEMA),
        ("new_readings", new_rows + new_rows[::7], READINGS_SCHEMA),
        (
            "plant_readings",
            plant_rows,
            f"row_id bigint, time_text string, {measures_ddl}",
        ),
        ("scored_history", make_prediction_rows(700), PREDICTIONS_SCHEMA),
    ]:
        create_local_df(spark, rows, schema).repartition(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def vectors(
    spark: SparkSession, matrix: np.ndarray, num_partitions: int = 3
) -> Vectors:
    """Convert ``matrix`` to detector input, using the row index as ``row_id``."""
    df = create_local_df(
        spark, enumerate(matrix.tolist()), "row_id bigint, features array<double>"
    )
    return Vectors(df.repartition(num_partitions), len(matrix))


def make_clusters_with_outliers(
    count: int, dimensions: int = 5, seed: int = 0
) -> np.ndarray:
    """Generate a dense and a sparse cluster; the last ten rows are outliers far from both."""
    rng = np.random.default_rng(seed)
    dense = rng.normal(0, 0.2, (count // 2, dimensions))
    sparse = rng.normal(2, 1, (count - count // 2 - 10, dimensions))
    outliers = rng.choice([-1, 1], (10, dimensions)) * rng.uniform(
        8, 15, (10, dimensions)
    )
    return np.vstack([dense, sparse, outliers])


def write_files(output_dir: Path, text_by_path: dict[str, str]) -> str:
    """Write each text to its relative path under ``output_dir``."""
    for relative_path, text in text_by_path.items():
        (output_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / relative_path).write_bytes(text.encode())
    return str(output_dir)
