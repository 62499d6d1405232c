"""Named quality rules and the expression that lists the rules a row breaks.

A rule is a condition every valid row satisfies.  A NULL result counts as
broken, so a rule that must let NULL pass says so itself.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_MARKET, Market

RuleSpec = Column | str | Callable[[], Column]

# Node codes: three capital letters followed by four digits.
POC_PATTERN = r"\A[A-Z]{3}[0-9]{4}\z"
# Whole-day filler value that stands in for a missing price.
PLACEHOLDER_PRICE = 100000.0
# Inclusive range of prices that can be real.
PLAUSIBLE_MIN, PLAUSIBLE_MAX = -10000.0, 50000.0


class PriceRules(dict[str, Column]):
    """Named rules, and one cheaper condition that holds where all of them do."""

    def __init__(self, rules: Mapping[str, Column], together: Column):
        super().__init__(rules)
        self.together = together


def price_rules(market: Market = DEFAULT_MARKET, plausible: tuple[float, float] = (PLAUSIBLE_MIN, PLAUSIBLE_MAX)
                ) -> PriceRules:
    """The six price rules, in reporting order.  The longest day of the market bounds its periods."""
    price = F.col("price_nzd_mwh")
    is_placeholder = F.abs(price) == F.lit(PLACEHOLDER_PRICE)
    rules = {
        "date_present": F.col("trading_date").isNotNull(),
        "period_in_range": F.col("trading_period").between(1, market.accepted_day_periods[-1]),
        "poc_format": F.col("poc").rlike(POC_PATTERN),
        "price_present": price.isNotNull(),
        "not_placeholder": price.isNull() | ~is_placeholder,
        "price_plausible": price.isNull() | is_placeholder
        | price.between(*plausible),
    }
    # A plausible price is present.  Spark parses the price anew for each mention of it in a filter.
    together = rules["date_present"] & rules["period_in_range"] & rules["poc_format"] & price.between(*plausible)
    if plausible[0] <= -PLACEHOLDER_PRICE or plausible[1] >= PLACEHOLDER_PRICE:
        together &= ~is_placeholder
    return PriceRules(rules, together)


PRICE_RULE_NAMES = (
    "date_present",
    "period_in_range",
    "poc_format",
    "price_present",
    "not_placeholder",
    "price_plausible",
)


def _condition(spec: RuleSpec) -> Column:
    if isinstance(spec, str):
        return F.expr(spec)
    if isinstance(spec, Column):
        return spec
    return spec()


def passes_all(rules: Mapping[str, RuleSpec]) -> Column:
    """True when the row satisfies every rule (a NULL result counts as broken).

    A plain conjunction short-circuits and builds no array, so selecting the
    valid rows, by far the most common case, stays cheap.
    """
    if isinstance(rules, PriceRules):
        return F.coalesce(rules.together, F.lit(False))
    out = None
    for cond in rules.values():
        c = F.coalesce(_condition(cond), F.lit(False))
        out = c if out is None else out & c
    return out if out is not None else F.lit(True)


def failed_rules(rules: Mapping[str, RuleSpec]) -> Column:
    """Names of the broken rules, in the mapping's order: none or one from each rule, put together."""
    none = F.array().cast("array<string>")
    return F.concat(none, *(F.when(_condition(rule), none).otherwise(F.array(F.lit(name)))
                            for name, rule in rules.items()))
