"""Column names and schemas for the readings table and its derived tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

METERS = ("electricity", "chilled_water", "steam", "hot_water", "gas", "water")
WEATHER = ("temperature", "humidity")
MEASURES = METERS + WEATHER
CALENDAR = ("hour", "day_of_week", "month", "is_weekend", "is_business_hour")
VOTES = ("vote_iso", "vote_lof", "vote_robust")

# Columns that identify a reading. They are never imputed, capped or used as features.
ID_COLUMNS = ("row_id", "file_path", "line_no", "ts", "building_id")

# A reading needs a non-null key to be assigned to a series or corrected later.
HAS_KEY = "building_id IS NOT NULL AND ts IS NOT NULL"

READINGS_SCHEMA = "row_id bigint, ts timestamp_ntz, building_id string, " + ", ".join(
    f"{name} double" for name in MEASURES
)
PREDICTIONS_SCHEMA = (
    "row_id bigint, ts timestamp_ntz, building_id string, electricity double, temperature double, "
    "pred_iso int, pred_lof int, pred_robust int, forest_score double, forest_cutoff double"
)


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise :class:`MissingColumnError` naming ``source`` if any ``required`` column is missing."""
    available = list(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnError(
            f"Required columns are missing from {source}: {', '.join(missing)}. "
            f"Found: {', '.join(available) or 'none'}."
        )


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that exist as columns in ``df``, preserving their order."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
