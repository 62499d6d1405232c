"""Keys for documents whose ids may be missing or repeated, and edits of their texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents are told apart by id and text, so rows with equal ids but other texts stay apart
#: and exact repeats of a row share every decision.
KEY = ("doc_id", "text_key")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, text`` alone; NULL text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("text_key"), text.alias("text"))


def with_new_text(docs: DataFrame, changes: DataFrame, new_text: Column) -> DataFrame:
    """Documents with ``new_text`` where ``changes`` has a row for them; all columns stay.

    ``changes`` has the key columns and ``change``; ``new_text`` is made of the
    columns ``text`` and ``change``.  ``n_chars``, where there is one, follows the text.
    """
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    others = [c for c in docs.columns if c not in new]  # the text goes through the join once
    rows = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text",
                       F.struct(*others).alias("row"))
    joined = rows.alias("d").join(changes.alias("c"), F.expr(
        "d.doc_id <=> c.doc_id AND d.text_key = c.text_key"), "left").select("d.row", "d.text", "c.change")
    edited = joined.select("row", F.when(F.isnull("change"), F.col("text")).otherwise(new_text).alias("text"))
    return edited.select(*((new[c] if c in new else F.col("row").getField(c)).alias(c) for c in docs.columns))
