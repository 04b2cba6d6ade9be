"""Business constants and the load window, used as defaults for job parameters."""

from dataclasses import dataclass
from datetime import date, datetime

# Number of periods used to annualise daily volatility.
TRADING_DAYS_PER_YEAR = 252
# Starting amount, in dollars, for return calculations.
INITIAL_INVESTMENT = 1_000_000
# Number of entries in top and bottom rankings.
TOP_N = 5
# Sub-sector keys start after this offset to avoid overlapping with sector keys.
SUB_SECTOR_ID_OFFSET = 99
# Fund used as a proxy for the overall market.
BENCHMARK_TICKER = "MKTIDX"
# A bar that arrives more than this many days after its trade date is late. Allows for routine month-end deliveries.
LATE_AFTER_DAYS = 35
# Time zone of dividend dates and the load window.
EXCHANGE_TIME_ZONE = "America/New_York"


@dataclass(frozen=True)
class LoadWindow:
    """The time range that an extraction loads, in the exchange's local time.

    Prices end before the date of `run_time`, because that day's bar is incomplete. Dividends load up to `run_time`.
    """

    start: date = date(2023, 1, 1)
    run_time: datetime = datetime(2026, 4, 15, 12)

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is not None:
            raise ValueError(
                f"run_time is a clock time in {EXCHANGE_TIME_ZONE} and takes no time zone"
            )
        if self.run_time.date() < self.start:
            raise ValueError(
                f"run_time {self.run_time} lies before the start {self.start}"
            )


DEFAULT_WINDOW = LoadWindow()
