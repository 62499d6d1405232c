"""Remove passages that repeat an earlier passage of the corpus, sentence by sentence."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.documents import KEY, keyed_texts, with_new_text
from tidemark.session import stored

_SENTENCE_END = re.compile(r"[.!?]+\s+|\n\s*")
_WORDS = re.compile(r"\S+\s*")

#: A sentence of more words counts as several sentences of at most this many.
LONGEST_SENTENCE = 12


def _cuts(words: list[str]) -> list[int]:
    """How many words of a long sentence stand before each cut in it.

    Cuts follow the last word with the least hash of every ``LONGEST_SENTENCE``
    in a row.  They depend on the words around them alone, so a passage is cut
    alike wherever it stands, but for its first and last few words.
    """
    hashes = list(map(xxhash.xxh32_intdigest, words))
    found, cut = [], 0
    for end in range(LONGEST_SENTENCE, len(hashes) + 1):
        if cut <= end - LONGEST_SENTENCE:
            latest_first = hashes[end - LONGEST_SENTENCE:end][::-1]
            least = min(latest_first)
            cut = end - latest_first.index(least)
        elif hashes[end - 1] <= least:
            cut, least = end, hashes[end - 1]
        else:
            continue
        if cut < len(hashes):
            found.append(cut)
    return found


def _cut(text: str) -> Iterator[tuple[str, list[str], list[int]]]:
    """Each sentence with the white space after it, its words in lower case, and the cuts if it is long."""
    at = 0
    for end in [*(m.end() for m in _SENTENCE_END.finditer(text)), len(text)]:
        if sentence := text[at:end]:
            words = sentence.lower().split()
            yield sentence, words, _cuts(words) if len(words) > LONGEST_SENTENCE else []
        at = end


def sentences(text: str) -> list[str]:
    """The text cut into sentences, with the white space after them; joined they give the text."""
    found = []
    for sentence, _, cuts in _cut(text):
        if cuts:
            ends = [m.end() for m in _WORDS.finditer(sentence)]
            borders = [0, *(ends[n - 1] for n in cuts), len(sentence)]
            found += [sentence[a:b] for a, b in zip(borders, borders[1:])]
        else:
            found.append(sentence)
    return found


def spans(text: str, min_sentences: int, min_words: int) -> Iterator[tuple[int, int, int]]:
    """(first sentence, sentences, hash) of the shortest long enough runs from each sentence on and up to each sentence.

    Together they cover every sentence of a longer run that occurs elsewhere too.
    """
    words = [own[a:b] for _, own, cuts in _cut(text) for a, b in zip([0, *cuts], [*cuts, len(own)])]
    hashes = [xxhash.xxh3_64_digest(" ".join(w)) for w in words]
    before = [0, *accumulate(map(len, words))]
    first = 0
    for end in range(1, len(words) + 1):
        known = first
        while end - first >= min_sentences and before[end] - before[first] >= min_words:
            first += 1
        # From the new starts on no shorter run is long enough, and up to this end none but that from the last start.
        for start in range(min(known, max(first - 1, 0)), first):
            if words[start]:
                yield start, end - start, xxhash.xxh3_64_intdigest(b"".join(hashes[start:end])) - 2**63


def repeated_spans(docs: DataFrame, min_sentences: int = 2, min_words: int = 24) -> DataFrame:
    """Every span of sentences that occurs earlier in the corpus: key columns, ``first``, ``sentences``.

    A span is a run of at least ``min_sentences`` sentences and ``min_words``
    words, compared without regard to case and white space.  Earlier means a
    smaller (doc_id, text key, position); a NULL id comes first.
    """
    def hashes(batches):
        import pyarrow as pa

        for batch in batches:
            ids, keys, texts = (batch.column(i) for i in range(3))
            rows = []
            for i, text in enumerate(texts):
                rows += [(i, *span) for span in spans(text.as_py(), min_sentences, min_words)]
                if len(rows) > 100_000 or i + 1 == len(texts) and rows:
                    row, first, n, span = (pa.array(x) for x in zip(*rows))
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(row), keys.take(row), first.cast(pa.int32()), n.cast(pa.int32()), span],
                        names=[*KEY, "first", "sentences", "span"])
                    rows = []

    # Hashing costs far more than reading the hashes again.
    found = stored(keyed_texts(docs).select(F.col("doc_id").cast("long"), "text_key", "text")
                   .mapInArrow(hashes, "doc_id long, text_key long, first int, sentences int, span long"), "spans")
    # Most spans occur once; of those nothing but the hash is dealt out for counting.
    repeated = stored(found.groupBy("span").count().filter("count > 1").select("span"), "repeated-spans")
    places = stored(found.join(repeated, "span"), "repeated-places")
    place = F.struct("doc_id", "text_key", "first")
    origins = stored(places.groupBy("span").agg(F.min(place).alias("origin")), "span-origins")
    return places.join(origins, "span").filter(place > F.col("origin")).select(*KEY, "first", "sentences")


def remove_repeated_spans(docs: DataFrame, min_sentences: int = 2, min_words: int = 24) -> DataFrame:
    """Documents without the sentences that any repeated span covers; all rows and columns stay.

    Of a document that repeats another nothing but an empty text may remain.
    NULL texts stay NULL, and equal rows are treated alike.
    """
    @F.pandas_udf("string")
    def without(texts, changes):
        import pandas as pd

        def cut(text, change):
            if change is None:
                return text
            gone = {i for c in change for i in range(c["first"], c["first"] + c["sentences"])}
            return "".join(s for i, s in enumerate(sentences(text or "")) if i not in gone)

        return pd.Series([cut(t, c) for t, c in zip(texts, changes)], dtype=object)

    changes = (repeated_spans(docs, min_sentences, min_words).groupBy(*KEY)
               .agg(F.collect_set(F.struct("first", "sentences")).alias("change")))
    return with_new_text(docs, changes, without("text", "change"))
