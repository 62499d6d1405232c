"""How the vocabulary of each source departs from the others of its language.

Terms are counted by Arrow's own functions inside the tasks, so no text becomes
Python objects and only counts are shuffled.  The counts are dealt out in shards
by term.  A shard holds its terms' counts at all sources of a language as a
matrix, and gives each pair of sources its share of their divergence.
All arithmetic is on integers, so results don't depend on the order of sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import stored

#: What separates terms: every ASCII character but letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Shares are whole numbers of billionths.
SHARES = 1_000_000_000

#: Counts that a task holds before it adds up equal terms and hands them on.
HELD_COUNTS = 1_000_000
#: Counts in a shard, and numbers in a matrix, at most about so many.
SHARD_COUNTS = 100_000
MATRIX = 1 << 20


def _merged(tables: list):
    import pyarrow as pa

    added = pa.concat_tables(tables).group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return added.rename_columns({"n_sum": "n", "docs_sum": "docs"})


def _counted(batch):
    """``lang, source, term, n, docs`` of a batch of texts; the empty term counts the documents of each source."""
    import pyarrow as pa
    import pyarrow.compute as pc

    text, lang, source = batch.columns
    split = pc.split_pattern_regex(pc.ascii_lower(text), SEPARATORS)
    terms = pa.table({"doc": pc.list_parent_indices(split), "term": pc.list_flatten(split)})
    terms = terms.filter(pc.not_equal(terms["term"], "")).combine_chunks()
    term = terms["term"].combine_chunks().dictionary_encode()
    in_docs = (pa.table({"doc": terms["doc"], "term": term.indices})
               .group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")]))
    counts = pa.table({
        "lang": lang.take(in_docs["doc"]), "source": source.take(in_docs["doc"]), "term": in_docs["term"],
        "n": in_docs["count_all"]}).group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ([], "count_all")])
    documents = (pa.table({"lang": lang, "source": source}).group_by(["lang", "source"], use_threads=False)
                 .aggregate([([], "count_all")]))
    names = ["lang", "source", "term", "n", "docs"]
    return [pa.table([counts["lang"], counts["source"], pc.take(term.dictionary, counts["term"]), counts["n_sum"],
                      counts["count_all"]], names=names),
            pa.table([documents["lang"], documents["source"], pa.array([""] * len(documents)),
                      pa.array([0] * len(documents), pa.int64()), documents["count_all"]], names=names)]


def term_counts(docs: DataFrame, least_documents: int) -> DataFrame:
    """``lang, source, term, n, leads`` of terms in at least so many documents of a language, whatever their source.

    ``leads`` marks one row of each term in a language.  Every (lang, source)
    also has a row with an empty term.
    """
    def partial(batches):
        held = []
        for batch in batches:
            if batch.num_rows:
                held += _counted(batch)
            if sum(map(len, held)) > HELD_COUNTS:
                held = [_merged(held)]
                if len(held[0]) > HELD_COUNTS // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from _merged(held).to_batches()

    texts = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("text", "lang", "source")))
    parts = texts.mapInArrow(partial, "lang string, source string, term string, n long, docs long")
    # Dealt by term, so one shuffle serves the sums by source and those over all sources, and one order both windows.
    term = Window.partitionBy("lang", "term").orderBy("source")
    whole = term.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (parts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .withColumn("all_docs", F.sum("docs").over(whole)).filter((F.col("all_docs") >= least_documents) | (F.col("term") == ""))
            .select("lang", "source", "term", "n", ((F.row_number().over(term) == 1) & (F.col("term") != "")).alias("leads")))


def _shares(counts, totals):
    """1 + floor(SHARES (count + 1) / total), three digits at a time so that nothing overflows."""
    import numpy as np

    rest, share = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // totals
        rest = rest % totals
    return share + 1


def _divergence(own, other):
    return (own - other) ** 2 // other


def _shard_divergences(top_terms: int):
    """Function of a shard's counts and of all sources of its language: divergences by pair and by term."""
    def divergences(key, counts, sources):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        names, kept = sources["source"], sources["kept"][0].as_py()
        totals = sources["total"].to_numpy()[:, None] + kept
        size, found = len(names), []
        pairs = np.zeros((size, size), dtype=np.int64)

        def rows(part, at, items, values):
            found.append(pa.table({"lang": pa.repeat(key[0], len(at)), "source": names.take(pa.array(at)), "part": pa.repeat(part, len(at)),
                                   "item": items, "value": values}))

        terms = pc.unique(counts["term"])
        terms = terms.take(pc.sort_indices(terms))  # by bytes, as ties are broken
        place = pc.index_in(counts["term"], value_set=terms).to_numpy()
        at_source, n = pc.index_in(counts["source"], value_set=names.combine_chunks()).to_numpy(), counts["n"].to_numpy()
        step = max(1, MATRIX // size)
        for first in range(0, len(terms), step):
            here = (place >= first) & (place < first + step)
            matrix = np.zeros((size, min(step, len(terms) - first)), dtype=np.int64)
            matrix[at_source[here], place[here] - first] = n[here]
            shares = _shares(matrix, totals)
            for i in range(size):
                pairs[i] += _divergence(shares[i], shares).sum(axis=1)
            common = _shares(matrix.sum(axis=0), (totals - kept).sum() + kept)
            for i in range(size):
                more = np.flatnonzero((matrix[i] > 0) & (shares[i] > common))
                values = _divergence(shares[i, more], common[more])
                best = np.lexsort((more, -values))[:top_terms]
                rows("term", np.full(len(best), i), terms.take(pa.array(more[best] + first)), values[best])
        own, other = np.nonzero(~np.eye(size, dtype=bool))
        rows("pair", own, names.take(pa.array(other)), pairs[own, other])
        return pa.concat_tables(found)

    return divergences


def source_divergences(docs: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    A term's share is that of a source's terms, one added to each count, in
    billionths.  Part ``pair`` compares the source with each other one of its
    language over all terms.  Part ``term`` has the ``top_terms`` terms whose share
    is furthest above that in the whole language.  ``value`` is the squared
    difference of shares over the other share, rounded down for each term.

    NULL texts, languages and sources count as empty, repeated rows as often as
    they occur, and other columns are not read.  Sources without terms, and
    languages where no term is in ``least_documents`` documents, have pairs all the same.
    """
    counts = stored(term_counts(docs, least_documents), "term-counts")
    sources = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("leads").alias("leads"))
    sources = stored(sources.select("lang", "source", "total", F.sum("leads").over(Window.partitionBy("lang")).alias("kept")), "sources")
    # At least as many counts in a shard as there are pairs, so that sums by pair never outnumber the counts.
    pairs = sources.groupBy("lang").count().select(F.sum(F.col("count") * F.col("count"))).first()[0] or 0
    shards = 1 + counts.count() // max(SHARD_COUNTS, pairs)
    dealt = counts.filter("term != ''").withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)))
    everywhere = sources.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
    found = (dealt.groupBy("lang", "shard").cogroup(everywhere.groupBy("lang", "shard"))
             .applyInArrow(_shard_divergences(top_terms), "lang string, source string, part string, item string, value long"))
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", rank).filter((F.col("part") == "pair") | (F.col("rank") <= top_terms))
