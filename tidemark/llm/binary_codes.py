"""Nearest neighbours by cosine through multi-index hashing of learned binary codes.

Vectors are rotated so that the signs of their coordinates keep as much of them as
possible, and the signs are their code.  Codes are split into substrings, each
with an index of its own.  If two codes differ in at most ``r`` of ``m`` substrings'
bits, one substring differs in at most ``r // m``: probing each index that far
finds every code within the radius.  Those are ranked by their original vectors.
Queries with too few codes around them are compared with all vectors instead.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import stored

SUBSTRING_BITS = 16

#: Vectors that codes and the radius are learnt from.
LEARNT_FROM = 8_000
#: Queries that are sent to the tasks at once; more take several passes over the vectors.
QUERIES_PER_PASS = 20_000


class Codes(NamedTuple):
    """Rotations of centred vectors into codes, and the Hamming radius to search."""

    mean: object
    rotation: object
    radius: int

    def of(self, vectors):
        """Codes as rows of 16-bit substrings."""
        import numpy as np

        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        bits = (unit - self.mean) @ self.rotation > 0
        spare = -bits.shape[1] % SUBSTRING_BITS
        return np.packbits(np.pad(bits, ((0, 0), (0, spare))), axis=1).view(np.uint16)


def learn_codes(vectors, neighbours: int, recall: float = 0.97, rotations: int = 2, steps: int = 30) -> Codes:
    """Iterative quantization from random starts, and the radius that holds ``recall`` of true neighbours.

    The neighbours of a sample lie farther apart than those among all vectors,
    so the radius errs on the large side.
    """
    import numpy as np

    draw = np.random.default_rng(11)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    mean = unit.mean(axis=0)
    centred, size = unit - mean, unit.shape[1]
    found = []
    for _ in range(rotations):
        rotation = np.linalg.qr(draw.normal(size=(size, size)))[0]
        for _ in range(steps):
            signs = np.where(centred @ rotation > 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(centred.T @ signs)
            rotation = left @ right
        found.append(rotation)
    codes = Codes(mean, np.hstack(found), 0)
    bits = codes.of(vectors)
    distances = []
    for i in range(0, len(unit), max(1, len(unit) // 300)):
        near = unit @ unit[i]
        near[i] = -2
        best = np.argsort(-near, kind="stable")[:min(neighbours, len(unit) - 1)]
        distances += np.bitwise_count(bits[best] ^ bits[i]).sum(axis=1).tolist()
    return codes._replace(radius=int(np.quantile(distances, recall, method="higher")) if distances else bits.shape[1] * 16)


class _MultiIndex:
    def __init__(self, ids, vectors, codes: Codes):
        import numpy as np

        self.ids, self.vectors, self.radius = ids, vectors, codes.radius
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.codes = codes.of(vectors)
        # For each substring its values and which of them each vector has.
        self.tables = [np.unique(column, return_inverse=True) for column in self.codes.T]

    def search(self, own_id: int, vector, code, k: int):
        """Ids and cosines of the k nearest by cosine among all vectors with codes within the radius."""
        import numpy as np

        reach = self.radius // len(self.tables)
        near = np.zeros(len(self.ids), dtype=bool)
        for (values, which), substring in zip(self.tables, code):
            near |= (np.bitwise_count(values ^ substring) <= reach)[which]
        rows = np.flatnonzero(near)
        rows = rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= self.radius]
        rows = rows[self.ids[rows] != own_id]
        # Row by row, so that equal vectors have equal cosines.
        cosines = (self.vectors[rows] * vector).sum(axis=1) / (self.norms[rows] * np.sqrt((vector * vector).sum()))
        best = np.lexsort((self.ids[rows], -cosines))
        ids, cosines = self.ids[rows[best]], cosines[best]
        # Equal rows stand side by side and take one place.
        new = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (cosines[1:] != cosines[:-1]))[:len(ids)])[:k]
        return ids[new], cosines[new]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` as doubles, without NULL ids and NULL, zero or not wholly finite vectors.

    Vectors of another length than most can't be compared and are left out too.
    """
    found = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
             .filter("vec_id IS NOT NULL AND exists(embedding, x -> x != 0) AND "
                     "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"))
    size = found.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return found.filter(F.size("embedding") == (size.size if size else 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query up to k nearest vectors but its own, by cosine.

    Both tables have ``vec_id`` and ``embedding``.  Ties go to the smaller id.
    Equal rows count once.  There are fewer than k only if there are no more vectors.
    """
    import numpy as np

    spark = vectors.sparkSession
    usable = usable_vectors(vectors)
    schema = "query_id long, vec_id long, score double"
    total = usable.count()
    parts = max(1, total)
    sample = [r.embedding for r in usable.filter(
        F.pmod(F.xxhash64("vec_id"), F.lit(parts)) < LEARNT_FROM).select("embedding").collect()]
    asked = usable_vectors(queries)
    if not sample or asked.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = learn_codes(np.array(sample), k)

    def search(part: list, codes: Codes):
        ids = np.array([r.vec_id for r in part], dtype=np.int64)
        sent = spark.sparkContext.broadcast((ids, np.array([r.embedding for r in part]), codes))

        def nearest(batches):
            import pyarrow as pa

            ids, wanted, codes = sent.value
            wanted_codes = codes.of(wanted) if len(ids) else []
            for batch in batches:
                own = batch.column(0).to_numpy()
                index = _MultiIndex(own, batch.column(1).flatten().to_numpy().reshape(len(own), -1), codes)
                for at in range(0, len(ids), 2000):
                    found = [(i, *index.search(i, v, c, k)) for i, v, c in zip(
                        ids[at:at + 2000], wanted[at:at + 2000], wanted_codes[at:at + 2000])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found])),
                         pa.array(np.concatenate([f[1] for f in found])), pa.array(np.concatenate([f[2] for f in found]))],
                        names=["query_id", "vec_id", "score"])

        return usable.mapInArrow(nearest, schema)

    def search_all(asked: DataFrame, codes: Codes) -> DataFrame:
        found = spark.createDataFrame([], schema)
        passes = -(-asked.count() // QUERIES_PER_PASS)
        for number in range(passes):
            part = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).distinct().collect()
            found = found.union(search(part, codes))
        return found.distinct()

    near = stored(search_all(asked, codes), "near-vectors")
    full = near.groupBy("query_id").count().filter(F.col("count") >= k).select("query_id")
    short = asked.join(full, asked["vec_id"] == full["query_id"], "left_anti")
    everywhere = codes._replace(radius=codes.of(np.array(sample[:1])).size * SUBSTRING_BITS)
    found = near.join(full, "query_id", "left_semi").union(search_all(short, everywhere))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
