"""Fingerprints, the pair search and components against brute force on data made up here."""

import random

import numpy as np
import pytest
import xxhash

from tidemark.llm import simhash
from tidemark.operators.components import connected_components


def slow_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lower.translate({i: " " for i in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, near):
    """Least index reachable, by repeated passes."""
    least = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, j in near:
            if least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    return least


def test_fingerprints():
    for text in ("", " \n", "One", "one TWO", "a b c d e a b c", "É é\x1cx y z\tw", "word " * 50):
        assert simhash.fingerprint(text, 3) == slow_fingerprint(text)


@pytest.mark.parametrize("bits,distance", [(42, 2), (43, 1), (10, 2), (8, 0)])
def test_close_pairs(bits, distance):
    draw = random.Random(bits)
    values = {(draw.randrange(3), v ^ (1 << draw.randrange(bits)) ^ (1 << draw.randrange(bits)))
              for v in (draw.getrandbits(bits) for _ in range(12)) for _ in range(12)}
    nodes, values = (np.array(x, dtype=np.uint64) for x in zip(*values))
    order = np.lexsort((simhash._gray_rank(values), nodes))
    nodes, values = nodes[order], values[order]
    found = [(int(i), int(j)) for a, b in simhash.close_pairs(nodes, values, bits, distance) for i, j in zip(a, b)]
    assert sorted(found) == [(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
                             if nodes[i] == nodes[j] and (int(values[i]) ^ int(values[j])).bit_count() <= distance]


def test_components(spark):
    draw = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(draw.randrange(100, 200), draw.randrange(100, 200)) for _ in range(60)]
    links += [(300, x) for x in range(301, 400)] + [(5, 5)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    least = components(range(400), links)
    assert got == {x: least[x] for link in links for x in link if link[0] != link[1] or least[x] != x or x == 5}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("distance,node_prints", [(0, 0), (2, 0), (2, 6), (3, 0)])
def test_crowded_nodes_lose_no_link(spark, distance, node_prints):
    draw = random.Random(distance)
    values = [0, -1, -2**63]
    for _ in range(12):
        values.append(draw.getrandbits(64) - 2**63)
        for _ in range(9):
            values.append((values[-1] % 2**64 ^ 1 << draw.choice([0, 5, 30, 62, 63]) ^ 1 << draw.randrange(64)) - 2**63)
    values = sorted(set(values))
    near = [(i, j) for i, a in enumerate(values) for j, b in enumerate(values[:i])
            if ((a ^ b) % 2**64).bit_count() <= distance]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    place = {v: i for i, v in enumerate(values)}
    found = [(place[r.a], place[r.b]) for r in simhash.linked_fingerprints(prints, distance, node_prints).collect()]
    assert components(values, found) == components(values, near)
    assert node_prints or not distance or found


def test_near_duplicates_like_brute_force(spark):
    draw = random.Random(4)
    texts = [None, "", "\t"]
    for _ in range(25):
        words = [draw.choice("tide moon harbour rope sand gull pier north wave salt".split()) for _ in range(draw.randint(1, 300))]
        for _ in range(draw.randint(1, 5)):
            texts.append(" ".join(words))
            words[draw.randrange(len(words))] = "changed"
    rows = [(i * 7 % 1000, t, "x") for i, t in enumerate(texts)]
    rows += [rows[5], (None, texts[6], None), (None, "alone in its group", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    prints = [slow_fingerprint(r[1]) for r in rows]
    near = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    group = components(rows, near)
    first = {}
    for g, r in zip(group, rows):
        first[g] = min((x for x in (first.get(g), r[0]) if x is not None), default=None)
    got = simhash.near_duplicates(docs).collect()
    assert sorted(((str(r.doc_id), r.fingerprint % 2**64, str(r.component_id)) for r in got)) == sorted(
        (str(r[0]), p, str(first[g])) for r, p, g in zip(rows, prints, group))
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(x) for x in first.values())
    assert len(first) < len(rows) - 20
    assert simhash.first_of_each_group(docs.limit(0)).count() == 0


def test_each_group_keeps_a_document_whatever_its_id(spark):
    rows = [(None, "the tide turns at noon"), (None, "rope and sand for sale"), (None, "rope and sand for sale"),
            (7, "a gull sat on the pier all day"), (7, "salt wind from the north tonight"), (7, ""), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.first_of_each_group(docs).collect()]
    assert sorted(kept, key=str) == sorted({*rows} - {(8, "")}, key=str)
