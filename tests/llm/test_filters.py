"""Url rules, benchmark passages, toxicity and nearest neighbours on rows made up here."""

import itertools
import random

import numpy as np

from tidemark.llm import binary_codes, decontamination, toxicity, url_rules


def test_url_rules_like_brute_force(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/a", "block"), ("b.net", "/", "allow"), ("org", "", "block"), (None, "/", "block")]
    draw = random.Random(1)
    urls = [None, "", "no scheme.com/en/", "x://", "HTTP://WWW.Example.com/en/?q=/x", "a://b://c.com/", "s://com", "s://com/",
            "s://notexample.com/en/", "s://example.com\n/en/", "s://..com/", "s://" + "a." * 20_000 + "com/x"]
    urls += ["s://" + ".".join(draw.choice(["www", "example", "b", "net", "com", "Org"]) for _ in range(draw.randint(1, 4)))
             + draw.choice(["", "/", "/en/x", "/EN/", "/ab", "?/en/", "#x", "/en/#/"]) for _ in range(150)]

    def expected(url):
        rest = (url or "").partition("://")[2]
        end = min([i for i, c in enumerate(rest) if c in "/?#"], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
                if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[2:] if fits else (None, "allow")))

    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(0, None, "x")], "page_id long, url string, rule string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: expected(u) for i, u in enumerate(urls)}
    assert len(got) == len(urls)
    none = url_rules.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string"), "block")
    assert {r.verdict for r in none.collect()} == {"block"}


def test_seeds_hit_any_three_changed_words():
    for changed in itertools.combinations(range(16), 3):
        assert any(not {at + p for p in seed} & set(changed)
                   for seed in decontamination.SEEDS for at in range(16 - seed[-1]))


def test_short_items_are_hit_wherever_a_fifth_of_their_words_changed():
    for n in range(8, decontamination.SHORT):
        for changed in itertools.combinations(range(n), n // 5):
            assert any(not {at + p for p in seed} & set(changed)
                       for seed in decontamination.SHORT_SEEDS for at in range(n - seed[-1]))


def test_overlaps_like_comparing_everywhere(spark):
    draw = random.Random(12)
    word = lambda: f"w{draw.randrange(400)}"
    items = [[word() for _ in range(n)] for n in (8, 9, 12, 15, 16, 17, 30, 45) for _ in range(3)]
    docs = []
    for i in range(120):
        own = list(draw.choice(items))
        own = own[draw.randint(0, 6) * (len(own) > 20):]
        for at in draw.sample(range(len(own)), draw.randint(0, len(own) // 4)):
            own[at] = word()
        docs.append([word() for _ in range(draw.randint(0, 20))] + own + [word() for _ in range(draw.randint(0, 20))])

    def overlaps(doc, item, size):
        for at in range(len(doc) - size + 1):
            for start in range(len(item) - size + 1):
                if sum(a == b for a, b in zip(doc[at:at + size], item[start:start + size])) >= 0.8 * size:
                    return True
        return False

    expected = {(i, j) for i, doc in enumerate(docs) for j, item in enumerate(items) if overlaps(doc, item, min(16, len(item)))}
    tables = [spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], f"{name} long, text string")
              for name, texts in (("doc_id", docs), ("item_id", items))]
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(*tables).collect()}
    assert found == expected and len(found) > 80


def test_benchmark_passages(spark):
    draw = random.Random(6)
    text = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    items = [text(40), text(10), text(5), text(60)]
    changed = list(items[0])
    for i in range(4, 40, 7):
        changed[i] = "other"
    docs = [(1, text(50) + changed + text(50)), (2, text(300)), (3, items[1]), (4, items[2] + text(20)),
            (5, text(9) + items[3][20:37]), (6, text(30) + items[3][:9] + text(30)), (7, items[3][:30] + text(9000) + items[0])]
    rows = [(i, ", ".join(w).upper(), "x") for i, w in docs] + [(8, None, "x"), (9, "", "x"), (None, " ".join(items[1]), "x")]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None), (None, "")], "item_id long, text string")
    table = spark.createDataFrame(rows, "doc_id long, text string, text_key string")
    found = {(r.doc_id, r.item_id): (r.start, r.end, r.equal_words)
             for r in decontamination.benchmark_overlaps(table, benchmark).collect()}
    assert set(found) == {(1, 0), (3, 1), (5, 3), (7, 3), (7, 0), (None, 1)}
    assert found[1, 0] == (50, 89, 34) and found[5, 3][0] == 9
    kept = decontamination.remove_contaminated(table, benchmark)
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == [2, 4, 6, 8, 9]
    assert decontamination.remove_contaminated(table, benchmark.limit(0)).count() == len(rows)
    assert decontamination.remove_contaminated(table.limit(0), benchmark).count() == 0


def test_toxicity_learns_words_and_pairs(spark):
    draw = random.Random(8)
    plain = "tide moon harbour rope sand gull pier north wave salt".split()
    rows, labels = [], []
    for i in range(1500):
        words = [draw.choice(plain) for _ in range(draw.randint(3, 60))]
        # "grue" is harmless alone, and so is "zorp"; both together are toxic.
        one, other = draw.random() < 0.5, draw.random() < 0.5
        words += ["grue"] * one + ["zorp"] * other
        draw.shuffle(words)
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(one and other)))
    docs = spark.createDataFrame(rows + [(None, None, None), (5000, "", None), (5001, "a" * 50_000, None)], "doc_id long, text string, score string")
    truth = spark.createDataFrame(labels + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, truth)
    scored = toxicity.score_toxicity(docs, model).withColumn("held_out", toxicity.held_out()).collect()
    assert len(scored) == len(rows) + 3 and all(0 <= r.score <= 1 for r in scored)
    unseen = [(r.score >= 0.5) == labels[r.doc_id][1] for r in scored if r.held_out and r.doc_id < 1500]
    assert len(unseen) > 200 and np.mean(unseen) > 0.97
    nothing = toxicity.learn_toxicity(docs, truth.limit(0))
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(docs, nothing).collect())


def test_a_harmless_word_decides_beside_a_suspicious_one(spark):
    draw = random.Random(9)
    plain = "tide moon harbour rope sand gull pier north wave salt".split()
    rows, labels = [], []
    for i in range(6000):
        # Texts with "zorp" are as often toxic as all are: always beside "grue", and never otherwise.
        grue, zorp = draw.random() < 0.2, draw.random() < 0.3
        vile = not grue and not zorp and draw.random() < 0.225
        toxic = vile or grue and (zorp or draw.random() < 0.1)
        words = [draw.choice(plain) for _ in range(8)] + ["grue"] * grue + ["zorp"] * zorp + ["vile"] * vile
        draw.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs, truth = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, truth)
    asked = spark.createDataFrame([(1, "tide grue zorp"), (2, "tide grue"), (3, "tide zorp")], "doc_id long, text string")
    both, grue, zorp = (r.score for r in toxicity.score_toxicity(asked, model).orderBy("doc_id").collect())
    assert both > 0.8 and grue < 0.3 and zorp < 0.3


def test_nearest_neighbours(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(20, 24))
    vectors = (centres[draw.integers(0, 20, 1500)] + draw.normal(size=(1500, 24)) * 0.6).astype(np.float32)
    vectors[100:140] = vectors[99]  # copies tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2050, [0.0] * 24), (2100, [float("nan")] * 24), (2150, [None] + [1.0] * 23), (2200, [1.0]), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<float>").selectExpr("*", "'x' AS rank").repartition(5)
    got = {}
    for r in binary_codes.nearest_neighbours(table, table.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for i in range(0, 1500, 50):
        cosines = unit @ unit[i]
        for j, score in got[i]:
            assert abs(score - cosines[j]) < 1e-12 and j != i
        cosines[i] = -2
        hits += len({j for j, _ in got[i]} & set(np.lexsort((np.arange(1500), -cosines.round(12)))[:5].tolist()))
    assert set(got) == set(range(0, 1500, 50)) and hits / 150 >= 0.9
    assert [j for j, _ in got[100]] == [99, 101, 102, 103, 104]
    assert binary_codes.nearest_neighbours(table.limit(0), table).count() == 0


def test_isolated_vectors_have_neighbours_too(spark):
    draw = np.random.default_rng(6)
    vectors = np.repeat(draw.normal(size=(20, 24)), 50, axis=0) + draw.normal(size=(1000, 24)) * 0.01
    vectors = np.vstack([vectors, draw.normal(size=(10, 24))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    table = table.union(table.filter("vec_id < 20")).union(table.filter("vec_id < 20")).coalesce(2)
    got = {}
    for r in binary_codes.nearest_neighbours(table, table.filter("vec_id >= 1000 OR vec_id = 3")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert len(got.pop(3)) == 5
    assert got == {i: [j for j in np.argsort(-(unit @ unit[i])).tolist() if j != i][:5] for i in range(1000, 1010)}
    few = table.filter("vec_id < 4")
    assert binary_codes.nearest_neighbours(few, few).count() == 4 * 3
