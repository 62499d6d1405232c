"""Prepare a text corpus for training, from raw documents to packed sequences.

Each stage takes the documents that the one before kept and returns those it
keeps, in the columns of ``documents``; the last returns the places of their
pieces in training sequences.  Stages are written to shared storage one by one,
so a lost executor costs no more than the stage in hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, line_dedup, queries, simhash, toxicity
from tidemark.session import stored
from tidemark.sources.tables import table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under one half, learnt from ``labels``.

    NULL and empty texts score like an average document and stay.  Without
    labelled toxic documents all stay.
    """
    model = toxicity.learn_toxicity(docs, table(spark, sf_dir, "labels"))
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))  # whatever columns they have, none is lost
    return toxicity.score_toxicity(rows, model).filter("score < 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that repeat an earlier one; of a copy an empty text may remain.  NULL texts stay NULL."""
    return line_dedup.remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in two bits at most, that with the least id.

    NULL and empty texts form one group.  Documents without an id stay like others.
    """
    return simhash.first_of_each_group(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of ``benchmark``.  NULL and empty texts stay."""
    return decontamination.remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences; NULL and empty texts have one piece, the end token."""
    return queries.packed_sequences(spark, sf_dir, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return stored(STAGES[-1][1](spark, docs, sf_dir), STAGES[-1][0])
