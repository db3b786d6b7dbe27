"""Job configuration and production defaults."""

from dataclasses import dataclass
from datetime import timedelta

# Ingestion flushes a batch after this interval or record count, whichever comes first.
FLUSH_INTERVAL = timedelta(seconds=10)
FLUSH_RECORDS = 20

# Micro-batch trigger interval for the analytics streams.
TRIGGER_INTERVAL = timedelta(seconds=15)

# Clock skew threshold: an event time this far past the landing time indicates a fast clock.
MAX_CLOCK_LEAD = timedelta(minutes=5)

# Arrhythmia is suspected when resting alerts exceed this fraction of all alerts.
RATIO_LIMIT = 0.5


@dataclass(frozen=True)
class AlertRules:
    """Thresholds for assigning an alert label to a reading.

    Attributes:
        low_limit: rates below this are low alerts.
        high_limit: rates above this are elevated.
        high_inclusive: whether a rate equal to `high_limit` also counts as elevated.
        critical_at_rest: whether an elevated rate at rest is critical instead of high.
    """

    low_limit: int = 50
    high_limit: int = 110
    high_inclusive: bool = True
    critical_at_rest: bool = True

    def __post_init__(self) -> None:
        if self.low_limit > self.high_limit:
            raise ValueError("low_limit must not exceed high_limit")


CURRENT_RULES = AlertRules()
EARLIER_RULES = AlertRules(high_inclusive=False)


@dataclass(frozen=True)
class Windowing:
    """Settings for epoch-aligned, end-exclusive sliding event-time windows.

    Attributes:
        length: the window duration.
        slide: the interval between consecutive window starts.
        lateness: the watermark delay, i.e. how far the maximum event time may pass a
            window's end before the window stops accepting readings.
    """

    length: timedelta = timedelta(minutes=5)
    slide: timedelta = timedelta(seconds=10)
    lateness: timedelta = timedelta(minutes=10)

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.length:
            raise ValueError("slide must be positive and no longer than the window")
        if self.lateness < timedelta(0):
            raise ValueError("lateness must not be negative")


PROFILE_WINDOWS = Windowing()
