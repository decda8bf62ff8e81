"""Half-open, epoch-aligned time windows that start at multiples of their hop."""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import lit, sequence

from windrow.functions.times import MINUTE_MS, SECOND_MS, floor_to

# Exceeds the interval between any two timestamps, so no window ever closes.
UNLIMITED_GRACE_MS = 2**61


def window_starts(ts_ms: Column, size_ms: Column | int, hop_ms: Column | int) -> Column:
    """Return the starts of all windows containing ``ts_ms``. The hop need not divide the size."""
    return sequence(
        floor_to(ts_ms - size_ms, hop_ms) + hop_ms, floor_to(ts_ms, hop_ms), lit(hop_ms)
    )


@dataclass(frozen=True)
class Windows:
    """Hopping windows of length ``size_ms`` that start every ``hop_ms``.

    In jobs that track stream time, a window closes once stream time is ``grace_ms`` past its end.
    """

    size_ms: int
    hop_ms: int
    grace_ms: int = 0

    def __post_init__(self):
        if not 0 < self.hop_ms <= self.size_ms:
            raise ValueError("the hop must be positive and at most the window size")
        if self.grace_ms < 0:
            raise ValueError("the grace must not be negative")

    @classmethod
    def tumbling(cls, size_ms: int) -> "Windows":
        return cls(size_ms, size_ms)

    @property
    def lifetime_ms(self) -> int:
        """The time from a window's start until it closes."""
        return self.size_ms + self.grace_ms

    def with_grace(self, grace_ms: int) -> "Windows":
        return replace(self, grace_ms=grace_ms)

    def kept_for(self, lifetime_ms: int) -> "Windows":
        """Return a copy whose windows close ``lifetime_ms`` after they start."""
        return self.with_grace(lifetime_ms - self.size_ms)

    def starts(self, ts_ms: Column) -> Column:
        """Return the starts of the windows containing ``ts_ms``, as an ascending array."""
        return window_starts(ts_ms, self.size_ms, self.hop_ms)

    def last_closed(self, stream_time_ms: Column) -> Column:
        """Return the start of the latest window that is closed at ``stream_time_ms``."""
        return floor_to(stream_time_ms - self.lifetime_ms, self.hop_ms)


# Default windows for jobs.
FATAL_WINDOWS = Windows(size_ms=3 * MINUTE_MS, hop_ms=MINUTE_MS)
WORD_WINDOWS = Windows.tumbling(65 * SECOND_MS)
BUNDLE_WINDOWS = Windows.tumbling(2 * MINUTE_MS)
SUM_WINDOWS = Windows.tumbling(3 * MINUTE_MS)
