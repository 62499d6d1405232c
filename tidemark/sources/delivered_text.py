"""Price files that arrive as text in a table, one row per file."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.casts import iso_date
from tidemark.sources.csv import PRICE_SCHEMA
from tidemark.sources.tables import RAW_PRICE_COLUMNS

# The expected header; quotes around a name are allowed, as around any field.
_HEADER = "^" + ",".join(f'(?:{name}|"{name}")' for name in RAW_PRICE_COLUMNS) + "$"


def _with_lines(files: DataFrame) -> DataFrame:
    """``file_path, delivered_at, lines``: lines that hold more than spaces, without a leading byte order mark."""
    text = F.regexp_replace("content", "^\ufeff", "")
    lines = F.filter(F.split(text, "\r?\n"), lambda line: F.trim(line) != "")
    return files.select("file_path", "delivered_at", lines.alias("lines"))


def _header():
    return F.get("lines", F.lit(0))


def _is_expected():
    return F.coalesce(_header().rlike(_HEADER), F.lit(False))


def delivered_prices(files: DataFrame) -> DataFrame:
    """Raw price rows of all files with the expected header, as delivered, with path and load time.

    ``files`` has ``file_path``, ``content`` and ``delivered_at``.  Empty and
    missing fields are NULL, further fields are ignored, and repeated records stay.
    """
    records = _with_lines(files).where(_is_expected()).select(
        "file_path", "delivered_at", F.explode(F.slice("lines", F.lit(2), F.size("lines"))).alias("line"))
    fields = records.withColumn("f", F.from_csv("line", PRICE_SCHEMA, {"escape": '"'}))
    return fields.select(*(F.nullif(F.col("f").getField(c), F.lit("")).alias(c) for c in RAW_PRICE_COLUMNS),
                         F.col("file_path").alias("_source_file"), F.col("delivered_at").alias("_ingested_at"))


def files_set_aside(files: DataFrame) -> DataFrame:
    """``file_path, delivered_at, header`` of every file with another header; NULL if it has no line."""
    return _with_lines(files).where(~_is_expected()).select("file_path", "delivered_at", _header().alias("header"))


#: Further names of expected columns.
OTHER_NAMES = {"DollarsPerMWh": "DollarsPerMegawattHour"}


def _width(files: DataFrame) -> int:
    """As many fields as any first line can have."""
    return files.select(F.max(F.size(F.split(_header(), ",")))).first()[0] or 1


def _located(files: DataFrame, other_names: Mapping[str, str]) -> tuple[DataFrame, int]:
    """Files set aside, with ``places`` (which field of a line each expected column is), ``records`` and ``reason``; the most fields.

    ``places`` is NULL where the columns can't be told, and ``reason`` says why.
    """
    aside = _with_lines(files).where(~_is_expected())
    width = _width(aside)
    expected = [name.lower() for name in RAW_PRICE_COLUMNS]
    meant = F.create_map(*(F.lit(x) for name in RAW_PRICE_COLUMNS for x in (name.lower(), name.lower())),
                         *(F.lit(x.lower()) for pair in other_names.items() for x in pair))
    found = aside.withColumn("first", _fields(_header(), width)).withColumn(
        "names", F.transform("first", lambda name: meant[F.lower(F.trim(name))]))
    times = [F.size("names") - F.size(F.array_remove("names", name)) for name in expected]
    by_name = F.array(*(F.array_position("names", name).cast("int") for name in expected))
    has_names = F.exists("names", lambda name: name.isNotNull())
    is_record = ~has_names & iso_date(F.get("first", F.lit(0))).isNotNull()
    missing, repeated = (F.array_join(F.array_compact(F.array(*(
        F.when(n == 0 if absent else n > 1, name) for n, name in zip(times, RAW_PRICE_COLUMNS)))), ", ") for absent in (True, False))
    reason = (F.when(F.size("lines") == 0, "no lines").when(is_record, None).when(missing != "", F.concat(F.lit("missing: "), missing))
              .when(repeated != "", F.concat(F.lit("repeated: "), repeated)))
    return found.withColumn("reason", reason).select(
        "file_path", "delivered_at", "reason", _header().alias("header"),
        F.when(is_record, F.array(*map(F.lit, range(1, len(expected) + 1)))).when(F.col("reason").isNull(), by_name).alias("places"),
        F.when(is_record, F.col("lines")).otherwise(F.slice("lines", F.lit(2), F.size("lines"))).alias("records")), width


def _fields(line, width: int):
    """The fields of a line as a list."""
    cut = F.from_csv(line, ", ".join(f"c{i} STRING" for i in range(width)), {"escape": '"'})
    return F.array(*(cut.getField(f"c{i}") for i in range(width)))


def recovered_prices(files: DataFrame, other_names: Mapping[str, str] = OTHER_NAMES) -> DataFrame:
    """Raw price rows of the files set aside whose columns can be told, as ``delivered_prices`` gives them.

    A first line with each expected name once, in any order and case, tells them.
    So does one without any of the names that starts with a date: it's a record,
    and all lines are in the expected order.
    """
    located, width = _located(files, other_names)
    rows = (located.where("reason IS NULL").select("file_path", "delivered_at", "places", F.explode("records").alias("line"))
            .withColumn("fields", _fields("line", max(width, len(RAW_PRICE_COLUMNS)))))
    return rows.select(*(F.nullif(F.get("fields", F.get("places", F.lit(i)) - 1), F.lit("")).alias(name)
                         for i, name in enumerate(RAW_PRICE_COLUMNS)),
                       F.col("file_path").alias("_source_file"), F.col("delivered_at").alias("_ingested_at"))


def unrecovered_files(files: DataFrame, other_names: Mapping[str, str] = OTHER_NAMES) -> DataFrame:
    """``file_path, delivered_at, header, reason`` of the files that stay set aside."""
    return _located(files, other_names)[0].where("reason IS NOT NULL").select("file_path", "delivered_at", "header", "reason")
