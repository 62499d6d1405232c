"""Phrase fingerprints against a plain parser on made-up texts."""

import hashlib
import random

from tidemark.llm import phrases


def plain_phrases(text):
    found, at = set(), 0
    for end in range(1, len(text) + 1):
        if text[at:end] not in found:
            found.add(text[at:end])
            at = end
    return found


def sentence(draw, n):
    return " ".join("".join(draw.choices("etaoinshr", k=draw.randint(2, 7))) for _ in range(n))


def test_likeness_estimates_common_phrases():
    draw = random.Random(4)
    for share in (0, 0.3, 0.7, 0.95, 1):
        a = sentence(draw, 600)
        b = a[:int(len(a) * share)] + sentence(draw, 600)[int(len(a) * share):]
        own, other = plain_phrases(a), plain_phrases(b)
        prints = [phrases.Phrases().read(t).fingerprint() for t in (a, b)]
        assert abs(phrases.likeness(*prints) - len(own & other) / len(own | other)) < 0.13
        assert len(phrases.Phrases().read(a).known) == len(own)


def test_reading_in_parts_changes_nothing():
    text = "abababab" * 50 + "\0\0é😀"
    whole = phrases.Phrases().read(text).fingerprint()
    for cut in (0, 1, 7, 200, len(text)):
        assert phrases.Phrases().read(text[:cut]).copy().read(text[cut:]).fingerprint() == whole


def test_every_document_is_compared_with_the_next(spark):
    draw = random.Random(6)
    texts = {i * 3: sentence(draw, draw.randint(1, 80)) for i in range(60)}
    texts |= {1: None, 4: "", 7: "abc", 10: "😀" * 9, 13: "x" * 300_000, None: "first of all", 190: texts[0]}
    rows = [(i, t, "x", 1.0) for i, t in texts.items()] + [(190, texts[0], "y", 2.0)]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, part double").repartition(5)
    got = phrases.compare_with_edits(docs).collect()
    order = sorted(((r[0] is not None, r[0] or 0, r[1] or "") for r in rows))
    expected = []
    for (has_id, doc_id, text), (_, _, following) in zip(order, order[1:] + order[:1]):
        edited = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
        own, new, other = (phrases.Phrases().read(t).fingerprint() for t in (text, edited, following))
        expected.append((doc_id if has_id else None, len(text), hashlib.sha256(edited.encode()).hexdigest(), own, new,
                         phrases.likeness(own, new), phrases.likeness(own, other)))
    found = [(*r[:3], bytes(r.fingerprint), bytes(r.edited_fingerprint), *r[5:]) for r in got]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_few_documents(spark):
    schema = "doc_id long, text string"
    assert phrases.compare_with_edits(spark.createDataFrame([], schema)).count() == 0
    one = phrases.compare_with_edits(spark.createDataFrame([(5, "abcdefgh")], schema)).collect()
    assert [(r.n_chars, r.near_next, r.edited_sha256) for r in one] == [(8, 1.0, hashlib.sha256(b"abcdefab").hexdigest())]
