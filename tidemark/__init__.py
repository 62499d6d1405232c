"""tidemark: interval time-series analytics on Apache Spark.

Loads delivered half-hourly price files and daily lake storage readings, keeps
row-level lineage, quarantines rows that break named quality rules, reconciles
late revisions, turns local trading periods into true instants across
daylight-saving changes, and publishes daily, monthly, intraday and seasonal
analytics.  Every operator is a lazy function from DataFrames to DataFrames.
"""

from tidemark.config import Market, DEFAULT_MARKET

__all__ = ["Market", "DEFAULT_MARKET"]
