"""Fingerprints of texts by the phrases that a Lempel-Ziv compressor would put in its dictionary.

A text is cut into phrases, each the shortest that hasn't occurred in it yet.
Texts that compress well together share many phrases.  The fingerprint keeps one
byte of the least hash of the phrase set under each of many permutations, so the
share of equal bytes estimates the share of phrases that two texts have in common.
"""

from __future__ import annotations

import hashlib

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import stored

#: Bytes of a fingerprint.  The error of a likeness is 0.04 with 128.
SIZE = 128
#: Phrases are told apart by polynomial hashes below this prime.
_PRIME = (1 << 61) - 1


class Phrases:
    """The phrases of a text, which can be read part by part."""

    def __init__(self, known: set[int] | None = None, begun: int = 0):
        self.known = known or set()
        self.begun = begun  # hash of the phrase at the end that isn't new yet

    def copy(self) -> Phrases:
        return Phrases(set(self.known), self.begun)

    def read(self, text: str) -> Phrases:
        known, phrase = self.known, self.begun
        for letter in map(ord, text):
            phrase = (phrase * 1_000_003 + letter + 1) % _PRIME
            if phrase not in known:
                known.add(phrase)
                phrase = 0
        self.begun = phrase
        return self

    def fingerprint(self) -> bytes:
        """``SIZE`` bytes; none for an empty text."""
        import numpy as np

        if not self.known:
            return b""
        mixed = np.fromiter(self.known, dtype=np.uint64, count=len(self.known))
        mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed >> np.uint64(32)).astype(np.uint32)
        odd = np.random.default_rng(17).integers(0, 1 << 31, (SIZE, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        least = [(odd * mixed[at:at + 4096]).min(axis=1) for at in range(0, len(mixed), 4096)]
        return np.min(least, axis=0).astype(np.uint8).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated share of common phrases, from 0 to 1; empty texts are like each other alone."""
    import numpy as np

    if a == b or not a or not b:
        return float(a == b)
    same = np.mean(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8))
    return max(0.0, float(same * 256 - 1) / 255)  # one in 256 bytes agrees by chance


class _Document:
    """A document whose last quarter can be replaced without reading the rest again."""

    def __init__(self, doc_id: int | None, text: str):
        self.doc_id, self.text, self.replaced = doc_id, text, len(text) // 4
        self.kept = Phrases().read(text[:len(text) - self.replaced])
        self.own = self.kept.copy().read(text[len(text) - self.replaced:]).fingerprint()

    def compared(self, following: _Document) -> dict:
        """The row of this document, given the one after it.  Can be called once."""
        new = following.text[:self.replaced]
        edited = self.kept.read(new).fingerprint()
        text = self.text[:len(self.text) - self.replaced] + new
        return {"doc_id": self.doc_id, "n_chars": len(self.text),
                "edited_sha256": hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest(),
                "fingerprint": self.own, "edited_fingerprint": edited,
                "near_edited": likeness(self.own, edited), "near_next": likeness(self.own, following.own)}


COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
            "near_edited double, near_next double")


def _batches(rows, columns: dict, size: int = 1000):
    """Rows as Arrow batches with the given columns; a row may lack some."""
    import pyarrow as pa

    schema, held = pa.schema(columns), []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _compared_columns() -> dict:
    import pyarrow as pa

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "double": pa.float64()}
    return {name: kinds[kind] for name, kind in (column.split() for column in COMPARED.split(", "))}


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edits of them, with how alike they are: the columns of ``COMPARED``.

    The edit replaces the last quarter of a text by the beginning, as long, of
    the next document's.  Documents follow one another by ``doc_id`` (NULL first)
    and then by a hash of the text; the first comes after the last.  NULL texts
    count as empty, repeated rows stay, and other columns are not read.

    Texts are sorted in ranges, so the next document is at hand for all but the
    last of each range, which are compared afterwards.
    """
    def in_ranges(batches):
        import pyarrow as pa

        part = TaskContext.get().partitionId()

        def rows():
            last = None
            for batch in batches:
                for doc_id, text in zip(*batch.columns):
                    document = _Document(doc_id.as_py(), text.as_py())
                    if last is None:
                        yield {"doc_id": document.doc_id, "part": part, "first": True, "text": document.text}
                    else:
                        yield last.compared(document)
                    last = document
            if last is not None:
                yield {"doc_id": last.doc_id, "part": part, "first": False, "text": last.text}

        return _batches(rows(), _compared_columns() | {"part": pa.int32(), "first": pa.bool_(), "text": pa.string()})

    def at_borders(batches):
        for batch in batches:
            pairs = (_Document(a, x).compared(_Document(b, y)) for a, x, b, y in zip(*(c.to_pylist() for c in batch.columns)))
            yield from _batches(pairs, _compared_columns())

    text = F.coalesce("text", F.lit(""))
    order = ["doc_id", F.xxhash64("text")]
    found = stored(docs.select(F.col("doc_id").cast("long"), text.alias("text")).repartitionByRange(*order)
                   .sortWithinPartitions(*order).mapInArrow(in_ranges, f"{COMPARED}, part int, first boolean, text string"), "phrases")
    # Two documents of each range are left.
    firsts = found.filter("first").select("part", F.col("doc_id").alias("next_id"), F.col("text").alias("next_text"))
    parts = firsts.select(F.col("part").alias("own_part"))
    following = parts.select("own_part", F.coalesce(
        F.lead("own_part").over(Window.orderBy("own_part")), parts.select(F.min("own_part")).scalar()).alias("part"))
    borders = (found.filter("NOT first").select("doc_id", "text", F.col("part").alias("own_part"))
               .join(following, "own_part").join(firsts, "part").select("doc_id", "text", "next_id", "next_text"))
    names = [column.split()[0] for column in COMPARED.split(", ")]
    return found.filter("part IS NULL").select(*names).union(borders.mapInArrow(at_borders, COMPARED))
