"""Corpus jobs over a folder of landed tables, each with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import binary_codes, decontamination, divergence, packing, phrases, pii, sentence_spans, simhash
from tidemark.llm import token_files, toxicity, url_rules, whitening
from tidemark.llm import line_dedup as lines
from tidemark.session import new_workspace
from tidemark.sources.tables import table

#: Verdicts on hosts with all their subdomains, for paths that start as given.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token ids in ORC, read the files back and return each document's place and checksum."""
    path = new_workspace(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that occur earlier in the corpus."""
    return sentence_spans.remove_repeated_spans(table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    vectors = table(spark, folder, "embeddings")
    return binary_codes.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, all places, and a digest of the plain kinds' places."""
    found = pii.find_personal_data(table(spark, folder, "documents"))
    kinds = [kind.name for kind in pii.BASE_KINDS]
    counts = [F.expr(f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}") for kind in kinds]
    base = found.withColumn("base", F.filter("spans", lambda s: s["rank"] < len(kinds)))
    return base.select("doc_id", *counts, F.sha2(pii.joined("base"), 256).alias("base_sha256"), pii.joined("spans").alias("spans"))


def packed_sequences(spark: SparkSession, folder: str, documents: DataFrame | None = None) -> DataFrame:
    """Where each document's pieces go in training sequences of 4096 tokens."""
    path = new_workspace(spark, "pieces")
    documents = table(spark, folder, "documents") if documents is None else documents
    packing.write_pieces(documents, path, _tokenizer("word_bpe_49k.json"), end_id=1, capacity=4096)
    return packing.place_pieces(spark, path, capacity=4096).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that repeat an earlier line but for one word at most."""
    return lines.remove_repeated_lines(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item and the words that match."""
    return decontamination.benchmark_overlaps(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("text_key")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, and the rule that decides."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, folder, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from labelled documents that aren't held out."""
    documents = table(spark, folder, "documents")
    model = toxicity.learn_toxicity(documents, table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's place along the 16 leading components, and how much of the variance each explains."""
    vectors = table(spark, folder, "embeddings")
    model = whitening.learn_whitening(vectors, components=16)
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return (whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("place")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))


def phrase_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how alike it stays to its text with another end and to the next document."""
    found = phrases.compare_with_edits(table(spark, folder, "documents"))
    return found.withColumns({name: F.lower(F.hex(name)) for name in ("fingerprint", "edited_fingerprint")})


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How each source's vocabulary departs from the other sources of its language, and by which terms."""
    return divergence.source_divergences(table(spark, folder, "documents"), least_documents=3, top_terms=200)
