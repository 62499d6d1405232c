"""Repeated passages and lines against brute force on small corpora made up here."""

import random

import pytest

from tidemark.llm import line_dedup, sentence_spans

SCHEMA = "doc_id long, text string, n_chars long, line string, change int"


def corpus(seed, rows=60):
    """Documents of few different words, with shared, slightly changed and repeated lines and odd rows."""
    draw = random.Random(seed)
    word = lambda: draw.choice("tide moon harbour rope sand gull pier north wave salt".split())
    line = lambda n: " ".join(word() for _ in range(n))
    pool = [line(draw.randint(7, 12)) + "." for _ in range(12)]
    texts = []
    for _ in range(rows):
        lines = []
        for _ in range(draw.randint(0, 6)):
            x = draw.choice(pool) if draw.random() < 0.6 else line(draw.randint(1, 14)) + "."
            if draw.random() < 0.4:
                words = x.split()
                i = draw.randrange(len(words))
                words[i:i + 1] = draw.choice([[], [word()], [words[i], word()]])
                x = " ".join(words)
            lines.append(x)
        texts.append("\n".join(lines))
    texts += ["own words\n" + "\n".join(pool[:4]), "\n".join(pool[1:6])]
    rows = [(i, t, len(t), "x", 1) for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, pool[0], 1, None, None), (7, "other text\n" + pool[1], 1, None, 2), (90, None, None, None, 3),
            (91, "", 0, None, 4), (92, "a" * 30_000, 0, None, 5)]


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("seed", [1, 2])
def test_lines_like_brute_force(spark, seed):
    rows = corpus(seed)
    docs = spark.createDataFrame(rows, SCHEMA)
    keys = {(r.doc_id, r.text): r.k for r in docs.selectExpr("doc_id", "text", "xxhash64(coalesce(text, '')) AS k").collect()}
    place = lambda r: (r[0] is not None, r[0] or 0, keys[r[0], r[1]])
    lines = sorted({(*place(r), i, x) for r in rows for i, x in enumerate((r[1] or "").split("\n"))})
    gone = set()
    for at, (*_, x) in enumerate(lines):
        for *_, y in lines[:at]:
            if len(x) >= 20 and (x == y or min(len(x.split()), len(y.split())) >= 8 and len(y) >= 20
                                 and one_edit(x.split(), y.split())):
                gone.add(lines[at][:4])
                break
    expected = sorted((str(r[0]), str(r[1]) if r[1] is None else "\n".join(
        x for i, x in enumerate(r[1].split("\n")) if (*place(r), i) not in gone), str(r[4])) for r in rows)
    got = line_dedup.remove_repeated_lines(docs)
    assert got.columns == docs.columns
    got = got.collect()
    assert sorted((str(r.doc_id), str(r.text), str(r.change)) for r in got) == expected
    assert all(r.n_chars == len(r.text) for r in got if r.text)
    assert len(gone) > 40


def test_missing_id_is_no_number(spark):
    rows = [(None, "short one\nanother"), (-1, "short one\nanother"), (4, "short one\nanother")]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in got} == set(rows)


def test_sentences_join_to_the_text():
    for text in ("", "One. Two!  Three\n\n four", "a " * 70 + "end. x", "...", "no end", " \n lead. "):
        assert "".join(sentence_spans.sentences(text)) == text


@pytest.mark.parametrize("seed", [1, 2])
def test_spans_like_brute_force(spark, seed):
    rows = corpus(seed)
    docs = spark.createDataFrame(rows, SCHEMA)
    keys = {(r.doc_id, r.text): r.k for r in docs.selectExpr("doc_id", "text", "xxhash64(coalesce(text, '')) AS k").collect()}
    found = sorted({((r[0] is not None, r[0] or 0, keys[r[0], r[1]]), first, n, words)
                    for r in rows for first, n, words in sentence_spans.spans(r[1] or "", 2, 10)})
    seen, gone = set(), {}
    for place, first, n, words in found:
        if words in seen:
            gone.setdefault(place, set()).update(range(first, first + n))
        seen.add(words)
    expected = sorted((str(r[0]), str(r[1]) if r[1] is None else "".join(
        s for i, s in enumerate(sentence_spans.sentences(r[1]))
        if i not in gone.get((r[0] is not None, r[0] or 0, keys[r[0], r[1]]), ()))) for r in rows)
    got = sentence_spans.remove_repeated_spans(docs, 2, 10).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in got) == expected
    assert gone


def test_texts_are_hashed_once(spark, monkeypatch):
    plans, keep = [], sentence_spans.stored
    monkeypatch.setattr(sentence_spans, "stored", lambda frame, name: (
        plans.append(frame._jdf.queryExecution().executedPlan().toString()), keep(frame, name))[1])
    sentence_spans.repeated_spans(spark.createDataFrame(corpus(1), SCHEMA), 2, 10)
    assert sum("MapInArrow" in plan for plan in plans) == 1


def test_shared_passage_goes_from_the_later_document(spark):
    passage = " ".join(f"Sentence number {i} of the shared passage has its words." for i in range(7))
    docs = spark.createDataFrame([(1, f"Own start. {passage} Own end."), (2, f"Other start here. {passage} Other end."),
                                  (3, "Clean. Text. Stays. As. It. Is.")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in sentence_spans.remove_repeated_spans(docs).collect()}
    assert got == {1: f"Own start. {passage} Own end.", 2: "Other start here. Other end.",
                   3: "Clean. Text. Stays. As. It. Is."}


def test_passage_without_sentence_ends_is_found_at_any_place(spark):
    draw = random.Random(3)
    words = lambda n: " ".join(f"w{draw.randrange(10_000)}" for _ in range(n))
    passage = words(60)
    docs = spark.createDataFrame([(0, f"{words(30)} {passage} {words(30)}")] + [
        (i, f"{words(30 + i)} {passage} {words(30)}") for i in range(1, 13)], "doc_id long, text string")
    left = {r.doc_id: len(r.text.split()) for r in sentence_spans.remove_repeated_spans(docs).collect()}
    assert left.pop(0) == 120
    # Words at either end share a piece with words that aren't repeated.
    assert all(60 + i <= n <= 60 + i + 22 for i, n in left.items())


def test_short_sentences_at_the_end_of_a_passage_go_too(spark):
    passage = " ".join(f"Sentence number {i} of the shared passage has its words." for i in range(4)) + " So it was. Yes. Truly."
    docs = spark.createDataFrame([(1, f"Own start. {passage} Own end."), (2, f"Other start here. {passage} Other end.")],
                                 "doc_id long, text string")
    got = {r.doc_id: r.text for r in sentence_spans.remove_repeated_spans(docs).collect()}
    assert got == {1: f"Own start. {passage} Own end.", 2: "Other start here. Other end."}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert line_dedup.remove_repeated_lines(docs).count() == 0
    assert sentence_spans.remove_repeated_spans(docs).count() == 0
