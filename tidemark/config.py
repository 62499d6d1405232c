"""Market settings that parameterise the operators.

The defaults describe a half-hourly market in the Pacific/Auckland zone with
two benchmark nodes.  Pass another :class:`Market` to any operator to run the
same jobs for a different zone, period length, benchmark set or threshold.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Market:
    """Constants of one market.

    zone: IANA zone in which trading dates and periods are local.
    period_seconds: length of one trading period.
    benchmarks: (node code, label) pairs; the first is the primary benchmark.
    spike_threshold: a period priced strictly above this is a spike.
    recent_since: default lower date bound of the "recent" analytics.
    completeness_since: first date the period-count check applies to.
    """

    zone: str = "Pacific/Auckland"
    period_seconds: int = 1800
    benchmarks: tuple[tuple[str, str], ...] = (
        ("QNA2201", "North benchmark"),
        ("QSB2201", "South benchmark"),
    )
    spike_threshold: float = 500.0
    recent_since: str = "2025-09-01"
    completeness_since: str = "1996-10-08"

    @property
    def primary(self) -> str:
        return self.benchmarks[0][0]

    @property
    def secondary(self) -> str:
        return self.benchmarks[1][0]

    @property
    def benchmark_codes(self) -> list[str]:
        return [code for code, _ in self.benchmarks]

    @property
    def accepted_day_periods(self) -> tuple[int, ...]:
        """Periods of a day of 23, 24 and 25 hours."""
        return tuple(hours * 3600 // self.period_seconds for hours in (23, 24, 25))

    @property
    def normal_day_periods(self) -> int:
        return 86400 // self.period_seconds


DEFAULT_MARKET = Market()
