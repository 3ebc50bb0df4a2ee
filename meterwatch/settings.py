"""Configuration for an analysis run."""

import json
from dataclasses import asdict, dataclass, fields


@dataclass(frozen=True)
class Settings:
    """Analysis parameters. Derive a variant with ``dataclasses.replace(DEFAULTS, ...)``."""

    # Buildings to analyse: the explicit list, else the top N by coverage, or all if both are None.
    buildings: tuple[str, ...] | None = None
    top_buildings: int | None = 5
    # Pool the selected buildings into one time series instead of one series per building.
    pooled: bool = True
    # Exclude readings with invalid timestamps instead of mapping them to hour 0 and month 0.
    drop_bad_times: bool = False

    # Cleaning and features. Windows and lags are measured in rows; 168 hourly rows are one week.
    cap_fractions: tuple[float, float] = (0.01, 0.99)
    window_rows: int = 168
    lags: tuple[int, ...] = (1, 24, 168)
    deviation_epsilon: float = 1e-5
    weekend_days: tuple[int, ...] = (5, 6)
    business_hours: tuple[int, int] = (8, 18)

    # Detectors. ``contamination`` is the fraction of training rows that each detector flags.
    contamination: float = 0.05
    seed: int = 42
    trees: int = 200
    tree_rows: int = 256
    neighbours: int = 20
    exact_neighbours: bool = False
    covariance_rows: int = 50_000
    votes_needed: int = 2

    # Reports.
    tariff_per_kwh: float = 0.12
    recoverable_share: float = 0.4
    spike_deviation: float = 1.5
    inspection_percent: float = 10
    alert_score: float = 0.6
    top_features: int = 15
    top_hours: int = 5
    timeline_rows: int = 2_000

    def __post_init__(self) -> None:
        lower, upper = self.cap_fractions
        if not 0 <= lower <= upper <= 1:
            raise ValueError(
                "cap_fractions must be two ascending fractions from 0 to 1."
            )
        if not 0 < self.contamination <= 0.5:
            raise ValueError("contamination must be above 0 and at most 0.5.")
        if not 1 <= self.votes_needed <= 3:
            raise ValueError("votes_needed must be 1, 2 or 3.")
        size_fields = (
            "window_rows",
            "trees",
            "tree_rows",
            "neighbours",
            "covariance_rows",
        )
        for name in size_fields:
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1.")
        if self.seed < 0:
            raise ValueError("seed must not be negative.")
        if any(lag < 1 for lag in self.lags):
            raise ValueError("lags must be at least 1.")

    @classmethod
    def from_json(cls, text: str) -> "Settings":
        """Parse settings from a JSON object, using defaults for omitted fields."""
        config = json.loads(text)
        if unknown_keys := config.keys() - {field.name for field in fields(cls)}:
            raise ValueError(f"Unknown settings: {', '.join(sorted(unknown_keys))}.")
        tuple_fields = {
            key: tuple(val) for key, val in config.items() if isinstance(val, list)
        }
        return cls(**config | tuple_fields)

    def to_json(self) -> str:
        """Serialize the settings to JSON that :meth:`from_json` can parse."""
        return json.dumps(asdict(self), indent=2)

    @property
    def cutoff_fraction(self) -> float:
        """The score quantile above which a detector flags a row as anomalous."""
        return 1 - self.contamination


DEFAULTS = Settings()

# Analyse all buildings, with per-building gap filling and baselines.
WHOLE_ESTATE = Settings(top_buildings=None, pooled=False)
