"""Find benchmark passages in training documents, also with some words replaced.

Spaced seeds are masks over a window of words: each mask ignores some positions,
so a window still hashes alike when words at those positions differ.  Equal
hashes propose an alignment of a document with a benchmark item, and the words
around it are then compared one by one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.documents import KEY, keyed_texts

#: Positions that count, of windows of up to eleven words.  Wherever three of sixteen words differ, one of these hits.
SEEDS = ((0, 1, 2, 3, 5, 6), (0, 1, 3, 7, 8, 10), (0, 1, 2, 4, 7, 10))
#: Benchmark items of fewer words match as a whole.  Wherever a fifth of the words of one of 8 to 15 differ, one of these hits.
SHORT = 16
SHORT_SEEDS = ((0, 1, 2, 4), (0, 1, 2, 3))
_WORD = re.compile(r"\w+")

#: Benchmark words that are sent to the tasks at once; a larger benchmark takes several passes.
WORDS_PER_PASS = 5_000_000


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _hashes(words: list[str]):
    import numpy as np
    import xxhash

    known: dict[str, int] = {}
    return np.array([known.get(w) or known.setdefault(w, xxhash.xxh3_64_intdigest(w)) for w in words], dtype=np.uint64)


def _seeded(words, seed: tuple[int, ...]):
    """A hash of every window of a text under one mask."""
    import numpy as np

    n = len(words) - seed[-1]
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for place in seed:
        total = (total ^ words[place:place + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


class _Index:
    """Seed hashes of some benchmark items, with where they come from."""

    def __init__(self, items: list[tuple[object, str]]):
        import numpy as np

        self.items = [(key, _hashes(_words(text or ""))) for key, text in items]
        self.tables = []
        for seed in (*SEEDS, *SHORT_SEEDS):
            found = [_seeded(words if (len(words) < SHORT) == (seed in SHORT_SEEDS) else words[:0], seed) for _, words in self.items]
            hashes = np.concatenate([np.zeros(0, np.uint64), *found])
            if not len(hashes):
                continue
            item = np.repeat(np.arange(len(found)), [len(f) for f in found])
            place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(f)) for f in found)])
            order = np.argsort(hashes, kind="stable")
            # Most windows of a document are dismissed by one look at this table.
            maybe = np.zeros(1 << 22, dtype=bool)
            maybe[hashes >> np.uint64(42)] = True
            self.tables.append((seed, hashes[order], item[order], place[order], maybe))

    def alignments(self, words) -> set[tuple[int, int]]:
        """(item, offset) wherever a window of the document has the hash of one of an item."""
        import numpy as np

        found: set[tuple[int, int]] = set()
        for seed, hashes, item, place, maybe in self.tables:
            own = _seeded(words, seed)
            at = np.flatnonzero(maybe[own >> np.uint64(42)])
            first, last = (np.searchsorted(hashes, own[at], side) for side in ("left", "right"))
            for i, a, b in zip(at[last > first], first[last > first], last[last > first]):
                found.update(zip(item[a:b].tolist(), (i - place[a:b]).tolist()))
        return found


def _longest_match(same, window: int, least_share: float) -> tuple[int, int, int] | None:
    """(start, end, equal words) of the part covered by windows in which enough words are equal.

    It starts and ends with an equal word.
    """
    import numpy as np

    window = min(window, len(same))
    sums = np.append(0, np.cumsum(same))
    good = np.flatnonzero(sums[window:] - sums[:-window] >= least_share * window)
    if not len(good):
        return None
    equal = good[0] + np.flatnonzero(same[good[0]:good[-1] + window])
    return int(equal[0]), int(equal[-1]) + 1, len(equal)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 16, least_words: int = 8,
                       least_share: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark passage: key columns, ``item_id``, ``start``, ``end``, ``equal_words``.

    A passage is ``window`` consecutive words of an item, or the whole item if it
    is shorter, of which ``least_share`` stand at the same places in the document.
    Items of fewer than ``least_words`` words and NULL texts match nothing.
    ``start`` and ``end`` count the document's words.  Case and punctuation don't
    matter.  A document and an item give one row, that with the most equal words;
    exact repeats of a row give one each.
    """
    spark = docs.sparkSession
    texts = keyed_texts(docs).select(F.col("doc_id").cast("long"), "text_key", "text")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna(subset=["text"]).distinct()
    words = items.agg(F.coalesce(F.sum(F.size(F.split("text", " "))), F.lit(0))).first()[0]
    passes = -(-words // WORDS_PER_PASS)
    schema = "doc_id long, text_key long, item_id long, start int, end int, equal_words int"

    def search(part: list[tuple[int, str]]):
        sent = spark.sparkContext.broadcast(part)

        def overlaps(batches):
            import pyarrow as pa

            index = _Index(sent.value)
            for batch in batches:
                rows = []
                for doc_id, key, text in zip(*(c for c in batch.columns)):
                    words = _hashes(_words(text.as_py()))
                    best: dict[int, tuple] = {}
                    for item, offset in index.alignments(words):
                        own = index.items[item][1]
                        if len(own) < least_words:
                            continue
                        first, last = max(0, -offset), min(len(own), len(words) - offset)
                        if last - first < min(window, len(own)):
                            continue
                        match = _longest_match(own[first:last] == words[offset + first:offset + last], window, least_share)
                        if match:
                            start, end, equal = match
                            found = (equal, -(offset + first + start), offset + first + end)
                            best[item] = max(best.get(item, found), found)
                    rows += [(doc_id.as_py(), key.as_py(), index.items[item][0], -start, end, equal)
                             for item, (equal, start, end) in best.items()]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(
                            zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()))],
                        names=[*KEY, "item_id", "start", "end", "equal_words"])

        return texts.mapInArrow(overlaps, schema)

    found = spark.createDataFrame([], schema)
    for k in range(passes):
        part = items if passes == 1 else items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == k)
        found = found.union(search([tuple(r) for r in part.collect()]))
    return found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """Documents that hold no benchmark passage; all their columns stay."""
    gone = benchmark_overlaps(docs, benchmark, **limits).select(*KEY).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("own_key"))
    return rows.join(gone, F.expr("row.doc_id <=> doc_id AND own_key = text_key"), "left_anti").select("row.*")
