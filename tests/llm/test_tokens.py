"""Encoding, token files and packing against the tokenizer itself and exact round trips."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm import encoder, packing, token_files
from tidemark.llm.encoder import WordCachedEncoder
from tidemark.session import new_workspace

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Texts made up for these tests.
ROWS = [(5, "Tide tables,  and\n\n more tides. " * 40), (1, None), (3, ""), (2, "It's 12 o'clock \t ok"), (3, "again"),
        (9, "x" * 5000), (None, "no id"), (7, "same"), (7, "same"), (8, "<|endoftext|> ça　va\x1c   ü")]


def direct(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_words_add_up_to_the_whole_text(path):
    fast, slow = WordCachedEncoder(path), Tokenizer.from_file(path)
    slow.encode_special_tokens = True

    @settings(max_examples=400, deadline=None)
    @given(st.text(st.sampled_from(" \n\t\r\x0b\x1c\x85　 aAbz'sé́ΣÇ1 2.,!?<|>日"), max_size=40))
    def same(text):
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == slow.encode(text, add_special_tokens=False).ids

    same()


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_texts_encoded_together_as_alone(path, monkeypatch):
    """However the texts are spaced, and with few words held."""
    monkeypatch.setattr(encoder, "CACHED_WORDS", 5)
    together, alone = WordCachedEncoder(path), WordCachedEncoder(path)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.text(st.sampled_from(" \n  \t\x1f\x1c\x85aAbz'séΣ1.,日"), max_size=15), max_size=5))
    def same(texts):
        assert together.encode_all(texts) == [alone.encode(text) for text in texts]
        assert len(together._older) <= 5 + 75

    same()


def test_token_files_round_trip(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumnRenamed("x", "y")
    path = new_workspace(spark, "tokens")
    token_files.write_token_files(docs.selectExpr("*", "1 AS part", "2 AS ids"), path, BYTES, 2)
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, 1, 2, 3, 3, 5, 7, 7, 8, 9]
    assert [r.start for r in got] == np.append(0, np.cumsum([r.n_tokens for r in got]))[:-1].tolist()
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == Counter((k, (*direct(BYTES, t), 2)) for k, t in ROWS)
    sums = token_files.with_checksums(token_files.read_token_files(spark, path)).collect()
    assert {(r.start, r.ids_crc32) for r in sums} == {
        (r.start, zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in got}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = new_workspace(spark, "tokens")
    token_files.write_token_files(docs, path, BYTES, 2)
    assert token_files.with_checksums(token_files.read_token_files(spark, path)).count() == 0
    path = new_workspace(spark, "pieces")
    packing.write_pieces(docs, path, WORDS, 1, 16)
    assert packing.place_pieces(spark, path, 16).count() == 0


def contents(runs, capacity):
    """Checks that sequences are gapless and within capacity; the number of sequences."""
    held = {}
    for run in runs:
        for i in range(run.count):
            held.setdefault(run.first_sequence + i // run.per_sequence, []).append(
                (run.offset + i % run.per_sequence * run.length, run.length))
    for pieces in held.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    return len(held)


def fewest(lengths, capacity):
    """Brute force: the least number of sequences."""
    best = len(lengths)

    def search(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= lengths[i]:
                rest = list(rooms)
                rest.remove(room)
                search(i + 1, [*rest, room - lengths[i]])
        search(i + 1, [*rooms, capacity - lengths[i]])

    search(0, [])
    return best


def test_plan_is_near_the_least_possible():
    draw = random.Random(3)
    extra = 0
    for _ in range(150):
        capacity = draw.choice([10, 20, 31])
        lengths = sorted((draw.randint(1, capacity) for _ in range(draw.randint(1, 9))), reverse=True)
        runs = packing.plan_sequences(Counter(lengths), capacity)
        assert Counter({k: sum(r.count for r in runs if r.length == k) for k in set(lengths)}) == Counter(lengths)
        extra += contents(runs, capacity) - fewest(lengths, capacity)
    assert extra <= 2


def test_reduction_keeps_the_least_possible():
    draw = random.Random(5)
    for _ in range(150):
        capacity = draw.choice([10, 17, 24])
        lengths = sorted((draw.randint(2, capacity) for _ in range(draw.randint(1, 8))), reverse=True)
        plan = packing._Plan(Counter(lengths), capacity)
        packing._reduce(plan)
        rest = sorted(plan.left.elements(), reverse=True)
        assert plan.sequences + fewest(rest, capacity) == fewest(lengths, capacity)


def test_plan_stays_small():
    # Many short pieces and few long ones, as in a corpus: the sequences can all be filled.
    pieces = {length: int(10**6 * np.exp(-length / 600)) + 20 for length in range(1, 4097)}
    runs = packing.plan_sequences(pieces, 4096)
    total = sum(k * n for k, n in pieces.items())
    assert max(r.first_sequence + -(-r.count // r.per_sequence) for r in runs) <= 1.001 * total / 4096
    assert len(runs) < 100_000


def test_packed_sequences_hold_every_token(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3).selectExpr("*", "3 AS piece")
    path = new_workspace(spark, "pieces")
    packing.write_pieces(docs, path, WORDS, 1, 16)
    placed = packing.place_pieces(spark, path, 16)
    rows = {r.sequence_id: r.ids for r in packing.token_sequences(spark, path, placed).collect()}
    texts = {}
    for r in placed.orderBy("doc_id", "start").collect():
        ids = rows[r.sequence_id][r.offset:r.offset + r.length]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
        texts.setdefault(r.doc_id, []).extend(ids)
    assert texts[5] == [*direct(WORDS, ROWS[0][1]), 1] and texts[1] == [1] and len(texts) == 8
    assert max(map(len, rows.values())) <= 16
