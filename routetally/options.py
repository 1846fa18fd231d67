"""Job options and their defaults."""

from dataclasses import dataclass

from routetally.functions.times import HOUR, MINUTE, Windows
from routetally.validation import validate_integer

# Defaults for the ranking jobs.
TOP_N = 10
INTERVAL_SECONDS = 10
DELAY_SECONDS = 15
SLIDING = Windows(width=10, slide=5)
TWO_HOURS = Windows.tumbling(2 * HOUR)
TEN_MINUTES = Windows.tumbling(10 * MINUTE)


@dataclass(frozen=True)
class SlidingOptions:
    """Sliding-window ranking options: airports per window, window size and slide, and allowed lateness."""

    top_n: int = TOP_N
    window_seconds: int = SLIDING.width
    slide_seconds: int = SLIDING.slide
    delay_seconds: int = DELAY_SECONDS

    def __post_init__(self):
        validate_integer("top_n", self.top_n)
        validate_integer("delay", self.delay_seconds, minimum=0)
        Windows(self.window_seconds, self.slide_seconds)

    @property
    def windows(self) -> Windows:
        return Windows(self.window_seconds, self.slide_seconds)
