"""Raw price rows to clean prices: type, validate, keep the latest version,
add true interval times.

Validation runs before de-duplication, so an invalid revision never displaces
an older valid price.  Rejected rows keep their typed values and the names of
the rules they broke; they are not de-duplicated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_MARKET, Market
from tidemark.functions.casts import iso_date, number, safe_cast
from tidemark.functions.periods import period_start, period_start_wall_clock
from tidemark.functions.rules import RuleSpec, failed_rules, passes_all, price_rules
from tidemark.session import dealt_by

PRICE_KEY = ("trading_date", "trading_period", "poc")
# Version order of a price row: load time, then source path, then the value.
VERSION_ORDER = ("ingested_at", "source_file", "price_nzd_mwh")
TYPED_COLUMNS = ("trading_date", "trading_period", "poc", "price_nzd_mwh",
                 "source_file", "ingested_at")
CLEAN_COLUMNS = TYPED_COLUMNS + ("interval_start_utc", "interval_start_nz")
QUARANTINE_COLUMNS = TYPED_COLUMNS + ("failed_rules",)


def type_prices(raw: DataFrame) -> DataFrame:
    """Typed, named columns; malformed text becomes NULL and no row is dropped."""
    return raw.select(
        iso_date("TradingDate").alias("trading_date"),
        safe_cast("TradingPeriod", "int").alias("trading_period"),
        F.trim(F.col("PointOfConnection")).alias("poc"),
        number("DollarsPerMegawattHour").alias("price_nzd_mwh"),
        F.col("_source_file").alias("source_file"),
        F.col("_ingested_at").alias("ingested_at"),
    )


def check_rules(df: DataFrame, rules: Mapping[str, RuleSpec] | None = None) -> DataFrame:
    """Add ``failed_rules``: every broken rule, in the rules' order.  Rows that pass all of them need no look at each."""
    r = rules if rules is not None else price_rules()
    return df.withColumn("failed_rules", F.when(passes_all(r), F.array().cast("array<string>")).otherwise(failed_rules(r)))


def split_by_rules(df: DataFrame, rules: Mapping[str, RuleSpec] | None = None
                   ) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with the names of the rules they broke)."""
    r = rules if rules is not None else price_rules()
    valid = df.where(passes_all(r))
    rejected = df.where(~passes_all(r)).withColumn("failed_rules", failed_rules(r))
    return valid, rejected


def latest_per_key(df: DataFrame, keys: Sequence[str] = PRICE_KEY,
                   order: Sequence[str | Column] = VERSION_ORDER, parts: int | None = None) -> DataFrame:
    """One row per key: the greatest by ``order`` (all descending).

    The order must be total over the rows that can differ, so the pick is
    deterministic; rows equal in every order column are interchangeable.
    The key is fine-grained (one trading period of one node), so the shuffle
    on it has no hot partition even when one node holds many rows.  Rows are
    dealt out by key, to ``parts`` tasks if given, before they are sorted.
    """
    sort = [(F.col(c) if isinstance(c, str) else c).desc() for c in order]
    w = Window.partitionBy(*keys).orderBy(*sort)
    return (dealt_by(df, *keys, parts=parts).withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def add_interval_times(df: DataFrame, market: Market = DEFAULT_MARKET,
                       date_col: str = "trading_date", period_col: str = "trading_period") -> DataFrame:
    """Add ``interval_start_utc`` (instant) and ``interval_start_nz`` (local wall clock)."""
    return df.withColumns({
        "interval_start_utc": period_start(date_col, period_col, market.zone, market.period_seconds),
        "interval_start_nz": period_start_wall_clock(date_col, period_col, market.zone,
                                                     market.period_seconds),
    })


def checked_prices(raw: DataFrame, rules: Mapping[str, RuleSpec] | None = None) -> DataFrame:
    """Every typed row with its broken rules."""
    return check_rules(type_prices(raw), rules)


def _rules(rules: Mapping[str, RuleSpec] | None, market: Market = DEFAULT_MARKET) -> Mapping[str, RuleSpec]:
    return rules if rules is not None else price_rules(market)


def quarantined_prices(raw: DataFrame, rules: Mapping[str, RuleSpec] | None = None) -> DataFrame:
    """Rejected rows as the quarantine holds them; the rule list is built only
    for rows that break at least one rule."""
    r = _rules(rules)
    return (type_prices(raw).where(~passes_all(r))
            .withColumn("failed_rules", failed_rules(r))
            .select(*QUARANTINE_COLUMNS))


def valid_prices(raw: DataFrame, rules: Mapping[str, RuleSpec] | None = None) -> DataFrame:
    """Typed rows that pass every rule."""
    return type_prices(raw).where(passes_all(_rules(rules))).select(*TYPED_COLUMNS)


def clean_prices(raw: DataFrame, market: Market = DEFAULT_MARKET,
                 rules: Mapping[str, RuleSpec] | None = None) -> DataFrame:
    """The clean price table: one valid row per key, latest version, with times."""
    latest = latest_per_key(valid_prices(raw, _rules(rules, market)))
    return add_interval_times(latest, market).select(*CLEAN_COLUMNS)


def clean_and_quarantine(raw: DataFrame, market: Market = DEFAULT_MARKET,
                         rules: Mapping[str, RuleSpec] | None = None
                         ) -> tuple[DataFrame, DataFrame]:
    """Both outputs of one batch of raw rows."""
    valid, rejected = split_by_rules(type_prices(raw), _rules(rules, market))
    clean = add_interval_times(latest_per_key(valid), market).select(*CLEAN_COLUMNS)
    return clean, rejected.select(*QUARANTINE_COLUMNS)


def interval_times(raw: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Distinct (date, period) of the valid rows with their instant and wall clock."""
    keys = valid_prices(raw, price_rules(market)).select("trading_date", "trading_period").distinct()
    return add_interval_times(keys, market)
