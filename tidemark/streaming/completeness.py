"""Report each node's trading day once, when its last missing period arrives.

The stream keeps a small state for every node and month for good: which periods
of each day have come, as bits, and when.  So no row is too late, and a restart from the
checkpoint neither repeats nor loses a day.  For long histories let the session
keep the state on disk (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.config import DEFAULT_MARKET, Market
from tidemark.functions.calendar import month_start
from tidemark.functions.periods import day_periods
from tidemark.functions.rules import price_rules
from tidemark.operators.prices import valid_prices
from tidemark.streaming.ingest import ANY_AGE
from tidemark.streaming.update import RAW_SCHEMA

COMPLETED_SCHEMA = "poc STRING, trading_date DATE, periods INT, started_at TIMESTAMP, completed_at TIMESTAMP"


def _completed(key: tuple, rows: Iterator, state: GroupState) -> Iterator:
    """The days of a node's month that the batch completes.  Times are microseconds, and lists hold a value for each day."""
    import pandas as pd

    seen, started, latest = map(list, state.get) if state.exists else ([0] * 31, [0] * 31, [0] * 31)
    first, lengths = {}, {}
    for part in rows:
        lengths.update(zip(part["day"].tolist(), part["length"].tolist()))
        for at in zip(part["day"].tolist(), part["trading_period"].tolist(), part["at"].tolist()):
            first[at[:2]] = min(at[2], first.get(at[:2], at[2]))
    waiting = {day for day, length in lengths.items() if seen[day - 1].bit_count() < length}
    for (day, period), at in first.items():
        if day in waiting:
            i = day - 1
            started[i] = min(started[i], at) if seen[i] else at
            if not seen[i] >> period & 1:
                latest[i] = max(latest[i], at) if seen[i] else at
                seen[i] |= 1 << period
    state.update((seen, started, latest))
    done = sorted(day for day in waiting if seen[day - 1].bit_count() == lengths[day])
    if done:
        yield pd.DataFrame({"poc": key[0], "trading_date": [key[1].replace(day=day) for day in done], "periods": [lengths[day] for day in done],
                            "started": [started[day - 1] for day in done], "completed": [latest[day - 1] for day in done]})


def follow_completed_days(spark: SparkSession, raw_path: str, completed_path: str, checkpoint: str,
                          max_files_per_trigger: int = 200, market: Market = DEFAULT_MARKET) -> None:
    """Append the days that new files of the raw table complete to ``completed_path``, and stop.

    A day is complete once a valid price has come for every period of its real
    length.  ``started_at`` and ``completed_at`` are load times of its first price
    and of the last missing one; files must arrive in the order of their load times.
    """
    raw = (spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", str(max_files_per_trigger))
           .option("maxFileAge", ANY_AGE).parquet(raw_path))
    arrived = (valid_prices(raw, price_rules(market))
               .select("poc", month_start("trading_date").alias("month"), F.dayofmonth("trading_date").alias("day"),
                       "trading_period", F.unix_micros("ingested_at").alias("at"),
                       day_periods("trading_date", market.zone, market.period_seconds).alias("length"))
               .where("trading_period <= length"))
    days = arrived.groupBy("poc", "month").applyInPandasWithState(
        _completed, "poc STRING, trading_date DATE, periods INT, started BIGINT, completed BIGINT",
        "seen ARRAY<BIGINT>, started ARRAY<BIGINT>, latest ARRAY<BIGINT>", "append", GroupStateTimeout.NoTimeout)
    (days.select("poc", "trading_date", "periods", F.timestamp_micros("started").alias("started_at"),
                 F.timestamp_micros("completed").alias("completed_at"))
     .writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True)
     .start(completed_path).awaitTermination())
