"""Personal data against plain patterns and checksums; all data here is made up."""

import re
import time

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in text.split(".")),
            "card": lambda: 12 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def plain_spans(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, p) in enumerate(PLAIN.items())
             for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return sorted(found)


def found(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    return {r.doc_id: r.spans for r in pii.find_personal_data(docs).collect()}


def test_like_plain_patterns(spark):
    part = st.sampled_from(["4111 1111 1111 1111", "5500-0000-0000-0004", "a.b@c-d.ef", "_g@h.i", "10.0.0.255", "1.2.3.999",
                            "0001.2.3.4", "+1 (555) 010-9999", "+49 30 1234567", "@", ".", "-", " ", "é", "😀", "9", "x", "\n", "+", "_"])

    @settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.lists(part, max_size=14).map("".join), min_size=150, max_size=150))
    def same(texts):
        for i, spans in found(spark, texts).items():
            base = [(s.start, s.rank, s.end, s.kind) for s in spans if s.rank < len(PLAIN)]
            assert base == plain_spans(texts[i]), texts[i]

    same()


def test_long_and_empty_texts(spark):
    texts = [None, "", "1 " * 60_000, "7" * 100_000, "a" * 100_000, "a@" + "b." * 50_000 + "c", "x@y.z " * 3000]
    got = found(spark, texts)
    assert [len(got[i]) for i in range(7)] == [0, 0, 0, 0, 0, 1, 3000]
    assert got[5][0].end == len(texts[5])


def test_texts_with_very_many_numbers(spark):
    card = "4111 1111 1111 1111"
    texts = ["12 a " * 200_000, f"{card};" * 100_000, "1.2.3.4 " * 1000 + f"x {card}"]
    began = time.monotonic()
    got = found(spark, texts)
    assert time.monotonic() - began < 60
    assert not got[0] and len(got[1]) == 100_000 and len(got[2]) == 1001
    assert [(s.start, s.end) for s in got[1][:258:257]] == [(0, 19), (257 * 20, 257 * 20 + 19)]
    assert (got[2][-1].start, got[2][-1].end) == (8002, 8021)


def test_empty_table(spark):
    assert pii.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_checksums_and_context(spark):
    got = found(spark, ["Pay to GB82 WEST 1234 5698 7654 32 now", "Pay to GB83 WEST 1234 5698 7654 32 now",
                        "Please call 030 1234 567", "Part number 030 1234 567", "SSN: 123-45-6789", "Lot 123-45-6789"])
    assert [[s.kind for s in got[i] if s.rank > 3] for i in range(6)] == [
        ["iban"], [], ["local_phone"], [], ["national_id"], []]
    assert (got[0][0].start, got[0][0].end) == (7, 34)
    assert round(got[2][0].score, 2) == 0.7
