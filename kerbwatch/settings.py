"""Run configuration and default values."""

from dataclasses import astuple, dataclass, replace
from datetime import date

# The violation types that count as camera tickets.
CAMERA_VIOLATIONS = (
    "PHTO SCHOOL ZN SPEED VIOLATION",
    "FAILURE TO STOP AT RED LIGHT",
    "BUS LANE VIOLATION",
)
DEFAULT_ROW_LIMIT = 50_000
DEFAULT_PAGE_SIZE = 50_000


@dataclass(frozen=True)
class PullFilter:
    """Filters applied to the source records in a pull. By default, all records are included.

    Both dates are inclusive bounds on the issue day. ``limit`` keeps only that many of the most
    recently issued records that pass the other filters.
    """

    open_only: bool = False
    camera_only: bool = False
    start_date: date | None = None
    end_date: date | None = None
    limit: int | None = None

    def __post_init__(self) -> None:
        if self.start_date and self.end_date and self.start_date > self.end_date:
            raise ValueError(
                f"start date {self.start_date} is after end date {self.end_date}"
            )
        if self.limit is not None and self.limit < 0:
            raise ValueError(f"limit must not be negative, got {self.limit}")

    def newest(self, limit: int = DEFAULT_ROW_LIMIT) -> "PullFilter":
        """Return a copy of this filter that keeps the ``limit`` most recently issued records."""
        return replace(self, limit=limit)


@dataclass(frozen=True)
class AlertThresholds:
    """Run-over-run change thresholds. A change at or above a threshold triggers an alert."""

    count_pct: float = 50.0
    count: float = 5_000
    amount_pct: float = 35.0
    amount: float = 250_000.0

    def scaled(self, factor: float) -> "AlertThresholds":
        """Return a copy with all four thresholds multiplied by ``factor``."""
        return AlertThresholds(*(threshold * factor for threshold in astuple(self)))


@dataclass(frozen=True)
class AnomalyRule:
    """Thresholds for detecting anomalies against a baseline of the preceding ``window`` values.

    A value is scored only if at least ``min_history`` values precede it. With
    ``pct_threshold=None``, only the z-score is used.
    """

    z_threshold: float = 3.0
    pct_threshold: float | None = 50.0
    window: int = 14
    min_history: int = 7

    def __post_init__(self) -> None:
        if not 1 <= self.min_history <= self.window:
            raise ValueError("min_history must lie between 1 and window")


@dataclass(frozen=True)
class RunSettings:
    """Business rules applied to a run."""

    camera_violations: tuple[str, ...] = CAMERA_VIOLATIONS
    thresholds: AlertThresholds = AlertThresholds()
    anomaly_rule: AnomalyRule = AnomalyRule()
