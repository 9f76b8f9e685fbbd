"""Time series definitions and anomaly detection thresholds."""

from dataclasses import dataclass
from datetime import timedelta

# Detectors report every 90 seconds, so a gap of twice that means a reading is missing.
SAMPLING_INTERVAL = timedelta(seconds=90)
GAP_THRESHOLD = timedelta(minutes=3)

# Default anomaly detection thresholds.
JUMP_THRESHOLD = 5
IQR_MULTIPLIER = 1.5
FREQUENCY_LIMIT = 100
SIGNED_FREQUENCY_LIMIT = 1000
R2_LIMIT = 0.9

# Counts outside this range are sensor fault codes.
PLAUSIBLE_COUNT_RANGE = (0, 254)


@dataclass(frozen=True)
class Series:
    """Column mapping for a time series. Rows with a null key or timestamp are excluded.

    Attributes:
        keys: Columns that identify a series; empty if the whole table is one series.
        time: Timestamp column that orders a series.
        value: Integer measurement column, or None if only timestamps are needed.
        winner: If set, deduplicate by timestamp, keeping the greatest row by these columns.
            Otherwise all rows are kept, and timestamp ties are ordered by value.
        skip_nulls: Whether to drop rows with a null value.
        keep_untimed: Whether to keep rows with a null timestamp, sorted last in their series.
    """

    keys: tuple[str, ...] = ("detector_id",)
    time: str = "starttime"
    value: str | None = "vehicle_count"
    winner: tuple[str, ...] = ()
    skip_nulls: bool = False
    keep_untimed: bool = False

    def __post_init__(self) -> None:
        for name in filter(None, (*self.keys, self.time, self.value, *self.winner)):
            if not name.isidentifier():
                raise ValueError(
                    f"{name!r} is not a plain column name; rename the column first"
                )


READING_SERIES = Series()
UNKEYED_SERIES = Series(keys=())
REPORTING_TIMES = Series(value=None)
# Live messages: keep the latest message for each reading, even if its count is null.
MESSAGE_SERIES = Series(winner=("received_at", "message_id"))
# Point store: a later write overwrites an earlier one.
POINT_SERIES = Series(time="point_time", winner=("write_seq",), skip_nulls=True)
# Readings deduplicated to match the point store: keep the maximum count per timestamp.
MAX_COUNT_SERIES = Series(winner=("vehicle_count",), skip_nulls=True)


@dataclass(frozen=True)
class Limits:
    """Thresholds that the main anomaly detector uses to flag a difference between readings.

    Attributes:
        multiplier: The difference must be more than this many interquartile ranges above Q3.
        frequency_limit: The absolute difference must occur fewer times than this in the series.
        r2_limit: The R-squared of a linear fit to the preceding readings must be below this.
        gap_limit: Minimum gap since the previous reading that marks a finding as only potential.
        history: Number of preceding readings used in the linear fit.
    """

    multiplier: float = IQR_MULTIPLIER
    frequency_limit: int = FREQUENCY_LIMIT
    r2_limit: float = R2_LIMIT
    gap_limit: timedelta = GAP_THRESHOLD
    history: int = 3

    def __post_init__(self) -> None:
        if self.history < 3:
            raise ValueError(
                "a history of under three readings always fits a straight line"
            )
        if not 0 <= self.r2_limit <= 1:
            raise ValueError("r2_limit must lie between 0 and 1")


@dataclass(frozen=True)
class IdRange:
    """Inclusive range of detector IDs from ``first_id`` to ``last_id``; None means unbounded."""

    first_id: int | None = None
    last_id: int | None = None

    def condition(self, column: str) -> str:
        """Return the range as a SQL predicate. A fully unbounded range also matches null IDs."""
        bounds = ((">=", self.first_id), ("<=", self.last_id))
        predicates = [
            f"{column} {op} {int(bound)}" for op, bound in bounds if bound is not None
        ]
        return " AND ".join(predicates) or "1 = 1"
