"""Judge urls by allow and block rules on hosts and paths.

Each url is expanded into the host-suffix and path-prefix expressions that a rule
could name.  Those are joined with the rules on a short prefix of their hashes,
and the full digests confirm the matches.  The longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_DIGITS = 8  # hexadecimal digits of the joined prefix


def host_and_path(pages: DataFrame) -> DataFrame:
    """``page_id, url, host, path``; both parts are empty for NULL and for urls without ``://``."""
    after = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return pages.select("page_id", "url", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, url, host, path, rule, verdict`` for every distinct (page_id, url).

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains where the path starts with its own.  Of several the longest
    wins by host and path together, then the longer host; of rules that say both,
    block wins.  Without any, ``rule`` is NULL and the verdict is ``default``.
    Rules with a NULL host or path fit nothing.
    """
    rules = rules.select("host", "path", "verdict").dropna().distinct()
    # Only as many labels and as long paths as some rule has can match.
    shapes = rules.select(F.collect_set(F.size(F.split("host", "[.]"))).alias("labels"),
                          F.collect_set(F.length("path")).alias("lengths")).first()
    urls = host_and_path(pages)
    suffixes = [F.when(F.size(F.split("host", "[.]")) >= n, F.substring_index("host", ".", -n)) for n in shapes.labels]
    prefixes = [F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in shapes.lengths]
    wanted = (urls.select("page_id", "url", F.explode(F.array_compact(F.array(*suffixes))).alias("host"), "path")
              .select("page_id", "url", "host", F.explode(F.array_compact(F.array(*prefixes))).alias("path"))
              if suffixes else urls.limit(0))

    def digests(expressions: DataFrame) -> DataFrame:
        digest = F.sha2(F.concat_ws("\n", "host", "path"), 256)
        return expressions.withColumn("digest", digest).withColumn("short", F.substring(digest, 1, HASH_DIGITS))

    rule = F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"),
                    (F.col("verdict") != "allow").alias("blocks"), F.concat("host", "path").alias("rule"), "verdict")
    known = digests(rules).select("short", F.col("digest").alias("rule_digest"), rule.alias("found"))
    matches = (digests(wanted).select("page_id", "url", "digest", "short").join(known, "short")
               .filter("digest = rule_digest").select("page_id", "url", "found"))
    # One grouping brings urls and matches together; urls without a match have a NULL there.
    return (urls.select("page_id", "url", "host", "path", F.lit(None).cast(matches.schema["found"].dataType).alias("found"))
            .unionByName(matches.select("page_id", "url", F.lit(None).cast("string").alias("host"),
                                        F.lit(None).cast("string").alias("path"), "found"))
            .groupBy("page_id", "url").agg(F.max("host").alias("host"), F.max("path").alias("path"), F.max("found").alias("found"))
            .select("page_id", "url", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(default)).alias("verdict")))
