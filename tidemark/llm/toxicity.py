"""Score texts for toxicity with a factorization machine over hashed terms.

Beside a weight for each term the machine learns a short vector, and the products
of the vectors score pairs: two terms may be harmless alone and toxic together.
Terms are words and their beginnings, so inflected forms share what is learnt.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored

BUCKETS = 1 << 20
_WORD = re.compile(r"\w+")
PREFIXES = (3, 4, 5, 6)

#: About this many labelled rows are learnt from; of more a fixed sample is taken by id.
LABELLED_ROWS = 20_000
#: Terms take part if their share of toxic documents is this many standard errors from the average, of all
#: documents or of those with a term that leans toxic.
LEAST_SIGNAL = 4.0
CACHED_WORDS = 500_000


def terms(word: str) -> set[int]:
    """Hashes of a lower-case word and of its beginnings."""
    import xxhash

    parts = {f"{word} ", *(word[:n] for n in PREFIXES if len(word) >= n)}
    return {xxhash.xxh32_intdigest(p) % BUCKETS for p in parts}


class Model(NamedTuple):
    """A factorization machine: one row of ``factors`` and one weight for each of ``buckets``."""

    buckets: object
    bias: float
    weights: object
    factors: object

    def scores(self, rows: list[list[int]]):
        """Probability of each row of places in ``buckets``."""
        import numpy as np

        flat, which = _flat(rows)
        linear = np.bincount(which, self.weights[flat], len(rows))
        sums = _summed(self.factors[flat], which, len(rows))
        squares = np.bincount(which, (self.factors[flat] ** 2).sum(axis=1), len(rows))
        total = self.bias + linear + ((sums ** 2).sum(axis=1) - squares) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _flat(rows: list[list[int]]):
    import numpy as np

    return (np.array([x for row in rows for x in row], dtype=np.int64),
            np.repeat(np.arange(len(rows)), [len(row) for row in rows]))


def _summed(values, groups, n: int):
    """Sums of the rows of ``values`` by group."""
    import numpy as np

    return np.stack([np.bincount(groups, column, n) for column in values.T], axis=1)


def fit_machine(buckets: list[int], rows: list[list[int]], labels: list[int], factors: int = 8,
                passes: int = 25, rate: float = 0.02, decay: float = 1e-4) -> Model:
    """Minimise log loss by Adam over shuffled batches.  ``rows`` hold places in ``buckets``."""
    import numpy as np

    draw = np.random.default_rng(7)
    y = np.array(labels, dtype=float)
    share = min(max(y.mean(), 1e-6), 1 - 1e-6) if len(y) else 1e-6
    # The last row of the table is the bias.
    table = np.zeros((len(buckets) + 1, factors + 1))
    table[:-1, 1:] = draw.normal(0, 0.02, (len(buckets), factors))
    table[-1, 0] = np.log(share / (1 - share))
    first, second, step = np.zeros_like(table), np.zeros_like(table), 0
    for _ in range(passes if 0 < y.sum() < len(y) else 0):
        order = draw.permutation(len(y))
        for at in range(0, len(order), 512):
            batch = order[at:at + 512]
            model = Model(buckets, table[-1, 0], table[:-1, 0], table[:-1, 1:])
            chosen = [rows[i] for i in batch]
            flat, which = _flat(chosen)
            error = (model.scores(chosen) - y[batch]) / len(batch)
            own = table[flat, 1:]
            sums = _summed(own, which, len(batch))
            slopes = np.column_stack([error[which], error[which, None] * (sums[which] - own)])
            slope = decay * table / len(table) + _summed(slopes, flat, len(table))
            slope[-1] = 0
            slope[-1, 0] = error.sum()
            step += 1
            first = 0.9 * first + 0.1 * slope
            second = 0.999 * second + 0.001 * slope ** 2
            table -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return Model(np.array(buckets, dtype=np.int64), float(table[-1, 0]), table[:-1, 0].copy(), table[:-1, 1:].copy())


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a fixed fifth, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def _literal(terms: list[int]) -> Column:
    return F.array(*map(F.lit, terms)).cast("array<int>")


def _telling_terms(rows: DataFrame) -> dict[int, bool]:
    """Terms whose share of toxic rows lies ``LEAST_SIGNAL`` standard errors from that of all rows, and whether above it."""
    n, toxic = rows.select(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = toxic / n if n else 0.0
    counts = rows.select(F.explode("terms").alias("term"), "toxic").groupBy("term").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    signal = (F.col("toxic") - share * F.col("n")) / F.sqrt(F.col("n") * max(share * (1 - share), 1e-9))
    return {r.term: r.signal > 0 for r in counts.select("term", "n", signal.alias("signal"))
            .filter((F.col("n") >= 3) & (F.abs("signal") >= LEAST_SIGNAL)).collect()}


def learn_toxicity(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> Model:
    """Learn ``labels.toxic`` (0 or 1) from the texts of documents that aren't held out.

    Rows with a NULL id or label teach nothing.  Without both labels every
    document gets nearly the share of toxic ones as its score.
    """
    usable = (labels.filter(F.col("toxic").isin(0, 1) & F.isnotnull("doc_id") & ~held_out())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    parts = max(1, usable.count())
    sample = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < labelled_rows)

    def all_terms(batches):
        import pyarrow as pa

        for batch in batches:
            found = [sorted(set().union(*map(terms, set(_WORD.findall((text.as_py() or "").lower())))))
                     for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)],
                                             names=["terms", "toxic"])

    # The sample is bounded, so it can go to every task, and no text is shuffled.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
    rows = stored(texts.mapInArrow(all_terms, "terms array<int>, toxic int"), "labelled-terms")
    alone = _telling_terms(rows)
    # A term can be harmless in general and yet decide about texts that hold a suspicious one.
    suspicious = [term for term, leans_toxic in alone.items() if leans_toxic]
    together = _telling_terms(rows.filter(F.arrays_overlap("terms", _literal(suspicious)))) if suspicious else {}
    buckets = sorted(alone.keys() | together.keys())
    place = {term: i for i, term in enumerate(buckets)}
    learnt = rows.select(F.array_intersect("terms", _literal(buckets)).alias("terms"), "toxic").collect()
    return fit_machine(buckets, [[place[t] for t in r.terms] for r in learnt], [r.toxic for r in learnt])


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """All columns of the documents, whole texts scored as ``score`` from 0 to 1; NULL text counts as empty.

    Columns of the documents named ``score`` give way to the new one.
    """
    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        place = {int(term): i for i, term in enumerate(model.buckets)}
        known: dict[str, list[int]] = {}
        rows = []
        for text in texts:
            found: set[int] = set()
            for word in set(_WORD.findall((text or "").lower())):
                own = known.get(word)
                if own is None:
                    own = known[word] = [place[t] for t in terms(word) if t in place]
                found.update(own)
            if len(known) > CACHED_WORDS:
                known.clear()
            rows.append(sorted(found))
        return pd.Series(model.scores(rows))

    return docs.withColumn("score", score("text"))
