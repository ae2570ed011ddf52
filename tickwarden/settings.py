"""Settings shared by the batch and streaming jobs."""

from dataclasses import dataclass

CLOCKS = ("timestamp_utc", "timestamp")


@dataclass(frozen=True)
class DetectorSettings:
    """Windowing and threshold settings for the z-score anomaly detector.

    Attributes:
        window_seconds: Sliding window duration. Must be a multiple of ``slide_seconds``.
        slide_seconds: Interval between the starts of consecutive windows.
        threshold: Minimum absolute z-score at which a tick is flagged.
        lateness_seconds: Watermark delay, or how long a stream keeps a window open after its end.
        clock: Event-time column used to assign quotes to windows. ``timestamp_utc`` is shifted by
            the exchange's time zone, so in a stream with mixed zones, quotes from western exchanges
            make eastern ones appear late. ``timestamp`` is the actual instant and avoids this.
        max_lead_seconds: If set, a stream drops quotes timestamped more than this many seconds
            after their arrival. A single future-dated quote would otherwise advance the watermark
            and close all earlier windows for every symbol.
    """

    window_seconds: int = 300
    slide_seconds: int = 60
    threshold: float = 3.0
    lateness_seconds: int = 60
    clock: str = "timestamp_utc"
    max_lead_seconds: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.slide_seconds <= self.window_seconds:
            raise ValueError("the slide must be positive and no longer than the window")
        if self.window_seconds % self.slide_seconds:
            raise ValueError("the window must be a whole number of slides")
        if not self.threshold > 0:
            raise ValueError("the threshold must be positive")
        if self.lateness_seconds < 0:
            raise ValueError("the lateness allowance cannot be negative")
        if self.clock not in CLOCKS:
            raise ValueError(f"the clock must be one of {CLOCKS}")

    @property
    def windows_per_tick(self) -> int:
        """Number of overlapping windows that contain each tick."""
        return self.window_seconds // self.slide_seconds


@dataclass(frozen=True)
class YearRange:
    """Inclusive range of calendar years to keep from indicator responses."""

    first: int = 2004
    last: int = 2024

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError("the first year cannot lie after the last")


DEFAULT_DETECTOR = DetectorSettings()
DEFAULT_YEARS = YearRange()
