"""Source divergences against plain counting on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tidemark.llm import divergence

SCHEMA = "text string, lang string, source string, n string, term int"


def plainly(rows, least_documents, top_terms):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in term) for term in found]
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    result = []
    for (lang, source), own in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= least_documents]

        def shares(counter):
            total = sum(counter[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (counter[t] + 1) // total for t in kept}

        p, others = shares(own), [s for k, s in counts if k == lang and s != source]
        pairs = {}
        for other in others:
            q = shares(counts[lang, other])
            pairs[other] = sum((p[t] - q[t]) ** 2 // q[t] for t in kept)
        q = shares(sum((c for (k, _), c in counts.items() if k == lang), Counter()))
        terms = {t: (p[t] - q[t]) ** 2 // q[t] for t in kept if own[t] and p[t] > q[t]}
        for part, values in (("pair", pairs), ("term", terms)):
            ranked = sorted(values, key=lambda item: (-values[item], item.encode()))
            result += [(lang, source, part, item, values[item], i + 1) for i, item in enumerate(ranked)
                       if part == "pair" or i < top_terms]
    return sorted(result)


@pytest.mark.parametrize("matrix", [1 << 20, 64])
def test_like_plain_counting(spark, monkeypatch, matrix):
    monkeypatch.setattr(divergence, "SHARD_COUNTS", 50)
    monkeypatch.setattr(divergence, "MATRIX", matrix)
    monkeypatch.setattr(divergence, "HELD_COUNTS", 40)
    draw = random.Random(8)
    words = ["tide", "Tide", "ÄRGER", "ärger", "été", "日本", "a", "Z", "x1y", "don't", "\0nul", "😀", "[", "under_score", "\x7f"]
    words += [f"w{'abcdefghij'[i]}{'klmnopqrst'[j]}" for i in range(10) for j in range(10)]
    rows = [(" ".join(draw.choices(words, k=draw.randint(0, 30))) + draw.choice(["", ".", " "]), draw.choice(["en", "de", None]),
             draw.choice(["a", "a", "a", "b", "é", None, f"s{i % 5}"]), "x", 1) for i in range(150)]
    rows += [rows[0]] * 60 + [(None, "en", "empty", "x", 1), ("only once here", "xx", "p", "x", 1), ("", "xx", "q", "x", 1), ("1", "yy", "r", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = divergence.source_divergences(docs, 3, 7).collect()
    assert sorted(map(tuple, got)) == plainly(rows, 3, 7)


def test_empty_table(spark):
    assert divergence.source_divergences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_of_very_large_counts():
    import numpy as np

    count, total = np.array([8 * 10 ** 14]), np.array([9 * 10 ** 14 + 7])
    assert divergence._shares(count, total).tolist() == [1 + 10 ** 9 * (8 * 10 ** 14 + 1) // (9 * 10 ** 14 + 7)]
