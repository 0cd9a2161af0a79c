"""Benchmark leaks, languages, quality and model scores on made-up texts with known answers."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm import class_lm, jobs, language_id, quality_pu, string_tiling


def sentence(rng: random.Random, n: int, words: str) -> str:
    return " ".join(rng.choices(words.split(), k=n))


def brute_tiles(a: list[int], b: list[int], least: int) -> list[int]:
    """Lengths of greedy tiles, found by comparing every pair of places."""
    used_a, used_b, out = set(), set(), []
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and i + n not in used_a and j + n not in used_b:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return out
        used_a |= set(range(i, i + n))
        used_b |= set(range(j, j + n))
        out.append(n)


def test_tiles_match_brute_force():
    rng = random.Random(1)
    for _ in range(60):
        a, b = ([rng.randint(1, 3) for _ in range(rng.randint(0, 30))] for _ in range(2))
        found = string_tiling.tiles(np.array(a, np.uint64), np.array(b, np.uint64), 3)
        assert all(a[i : i + n] == b[j : j + n] for i, j, n in found)
        assert len({x for i, _, n in found for x in range(i, i + n)}) == sum(n for _, _, n in found)
        expected = brute_tiles(a, b, 3)
        # Of several longest runs either may come first; each rule then covers its own places.
        assert [n for _, _, n in found][:1] == expected[:1]
        left = [set(range(len(x))) - {y for tile in found for y in range(tile[side], tile[side] + tile[2])} for side, x in ((0, a), (1, b))]
        free = [[[x[i + k] for k in range(3)] for i in range(len(x) - 2) if {i, i + 1, i + 2} <= left[side]] for side, x in ((0, a), (1, b))]
        assert not [run for run in free[0] if run in free[1]]


def test_equal_words_do_not_multiply():
    tracemalloc.start()
    found = string_tiling.tiles(np.ones(100_000, np.uint64), np.ones(400, np.uint64))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [(0, 0, 400)] and peak < 100e6


def test_leaks_are_found_in_any_order(spark):
    item = [f"w{i}" for i in range(40)]
    moved = " ".join(item[20:] + ["and"] + item[:20])
    rows = [(1, f"Before. {' '.join(item).upper()}! After"), (2, moved), (3, " ".join(item[:12])), (4, None), (5, ""), (6, "x " * 50_000 + moved), (None, moved), (2, moved)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (None, "")], "item_id long, text string")
    got = string_tiling.contaminated(df, benchmark).collect()
    assert sorted((r.doc_id or 0, r.item_id, round(r.coverage, 2), r.n_tiles) for r in got) == [(0, 7, 1, 2), (1, 7, 1, 1), (2, 7, 1, 2), (2, 7, 1, 2), (6, 7, 1, 2)]
    assert sorted(r.doc_id for r in string_tiling.without_benchmark(df, benchmark).collect()) == [3, 4, 5]
    assert string_tiling.contaminated(df, benchmark.limit(0)).count() == 0


def test_items_that_repeat_themselves_are_found(spark):
    line = "one two three four five six "
    df = spark.createDataFrame([(1, "So: " + line * 25), (2, line)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(3, line * 25)], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.coverage) for r in string_tiling.contaminated(df, benchmark).collect()] == [(1, 3, 1)]


def test_unspaced_items_are_found_and_everyday_phrases_are_not_searched(spark):
    items = [(1, "今天天气很好我们去公园散步"), (2, "the"), (3, "天气"), (4, "on the other hand"), (5, "a blue moon was rising slowly over town")]
    rows = [(1, "他说今天天气很好我们去公园散步吧"), (2, "A blue moon was rising slowly, over town and the sea"), (3, "On the other hand, the moon")]
    df, benchmark = (spark.createDataFrame(r, f"{k} long, text string") for r, k in ((rows, "doc_id"), (items, "item_id")))
    got = string_tiling.contaminated(df, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in got) == [(1, 1, 1), (2, 5, 1)]
    assert {r.doc_id for r in string_tiling.without_benchmark(df, benchmark).collect()} == {3}


def test_languages_are_told_apart_and_noise_is_rejected(spark):
    rng = random.Random(2)
    words = {"xa": "the house of this other thing with them", "xb": "das haus und dieses andere ding zwischen ihnen"}
    rows = [(k, sentence(rng, 40, w)) for k, w in words.items() for _ in range(60)]
    model = language_id.fit(spark.createDataFrame([*rows, (None, "x"), ("xa", None)], "lang string, text string"))
    tests = ["the other house", "zwischen ihnen das haus", None, "", "123 !!", "qqxzj " * 200, "das haus " * 50_000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(tests)], "i int, text string")
    got = [r.f for r in df.select("i", language_id.identify(F.col("text"), model).alias("f")).orderBy("i").collect()]
    assert [r.lang for r in got[:5]] == ["xa", "xb", "und", "und", "und"] and got[6].lang == "xb"
    assert [r.rejected for r in got[:6]] == [False, False, True, True, True, True]
    for n in range(2, 4):  # after any known context the probabilities of all characters sum to one at most
        heads = np.unique(model.keys[n - 1] >> np.uint64(16), return_inverse=True)[1]
        assert np.bincount(heads, np.exp(model.logs[n - 1][:, 0])).max() <= 1 + 1e-6


def test_long_and_odd_calibration_texts_leave_rejection_on():
    rng = random.Random(6)
    words = "the house of this other thing with them"
    texts = [sentence(rng, 40, words) for _ in range(60)]
    codes = [np.concatenate([np.ones(language_id.ORDER - 1, np.uint64), language_id.characters(t)[1:]]) for t in texts]
    keys, n = np.unique(np.concatenate([language_id.ngrams(c, language_id.ORDER) for c in codes]), return_counts=True)
    model = language_id.LanguageModels.fitted(["xa"], {"xa": (keys, n.astype(float))})
    # Made up for the test: a long text with a few strange words, and noise.
    long, noise = sentence(rng, 20_000, words + " gnome"), "".join(rng.choices("qxzjkvw ", k=50_000))
    for odd in ([], [long], [noise], [long, noise]):
        model.calibrate([("xa", t) for t in [*(sentence(rng, 40, words) for _ in range(30)), *odd]])
        for text, rejected in ((sentence(rng, 40, words), False), (noise[:300], True), (noise, True)):
            entropy, length = next(model.entropies([text]))
            assert (language_id.deviation(entropy[0], model.usual[0], length) > model.limit[0]) == rejected


def test_quality_learns_without_negatives(spark):
    rng = random.Random(3)
    good = [sentence(rng, 60, "some calm words that follow one another here and there") + "." for _ in range(300)]
    bad = ["!!! BUY ### " * rng.randint(5, 30) for _ in range(100)]
    texts = spark.createDataFrame([*enumerate([*good, *bad]), (0, good[0])], "doc_id long, text string")
    trusted = spark.createDataFrame([(i, "x") for i in [*range(150), 0, None, 9999]], "doc_id long, text string")
    model = quality_pu.fit(texts, trusted)
    scores = model.score(np.array([quality_pu.features(t) for t in [*good, *bad]]))
    assert (scores[:300] > 0.5).mean() > 0.95 and (scores[300:] < 0.3).mean() > 0.95
    odd = spark.createDataFrame([(None, None), (None, ""), (1, "a " * 100_000)], "doc_id long, text string")
    for fitted in (model, quality_pu.fit(texts.unionAll(odd), trusted)):
        assert all(0 <= r.s <= 1 for r in odd.select(quality_pu.quality(odd.text, fitted).alias("s")).collect())


def test_quality_risk_matches_its_definition():
    rng = np.random.default_rng(2)
    p, u = rng.normal(1, 1, (7, 3)), rng.normal(0, 1, (11, 3))
    for weights, prior in ((rng.normal(0, 1, 4), 0.3), (np.array([2.0, 2, 2, 1]), 0.95)):

        def parts(w: np.ndarray) -> tuple[float, float]:
            def loss(row: np.ndarray, sign: int) -> float:
                return math.log1p(math.exp(-sign * (row @ w[:-1] + w[-1])))

            negative = sum(loss(r, -1) for r in u) / len(u) - prior * sum(loss(r, -1) for r in p) / len(p)
            return negative, prior * sum(loss(r, 1) for r in p) / len(p)

        risk, slope = quality_pu.risk_slope(weights, p, u, prior)
        negative, positive = parts(weights)
        assert risk == pytest.approx(negative)
        for i in range(4):
            step = np.eye(4)[i] * 1e-5
            up, down = parts(weights + step), parts(weights - step)
            expected = sum(up) - sum(down) if negative >= 0 else down[0] - up[0]
            assert slope[i] == pytest.approx(expected / 2e-5, abs=1e-6)
    assert negative < 0


def test_quality_keeps_good_documents_held_out(spark, medium_dir):
    marked = spark.read.parquet(os.path.join(medium_dir, "labels.parquet")).select("doc_id", "quality")
    rows = jobs.text_quality(spark, medium_dir).where("held_out").join(marked, "doc_id").collect()
    good, bad = ([r.predicted for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean(good) >= 0.9 and np.mean(bad) <= 0.3


def test_copies_do_not_crowd_others_out_of_the_samples(spark, monkeypatch):
    monkeypatch.setattr(language_id, "DOCUMENTS_PER_LANGUAGE", 60)
    monkeypatch.setattr(quality_pu, "FIT_ROWS", 60)
    rng = random.Random(5)
    texts = [sentence(rng, 30, "the house of this other thing with them") for _ in range(50)]
    few = spark.createDataFrame([("xa", i, t) for i, t in enumerate(texts)], "lang string, doc_id long, text string")
    many = few.unionAll(spark.createDataFrame([("xa", i, t) for i, t in enumerate(texts[:5] * 200)], few.schema))
    assert (quality_pu.fit(few, few).weights == quality_pu.fit(many, many).weights).all()
    for most in (60, 20):
        monkeypatch.setattr(language_id, "DOCUMENTS_PER_LANGUAGE", most)
        alone, crowded = language_id.fit(few), language_id.fit(many)
        assert all(len(a) and (a == b).all() for a, b in zip(alone.logs, crowded.logs))


def test_class_model_beats_single_words_on_new_text(spark, monkeypatch):
    monkeypatch.setattr(class_lm, "FREQUENT_WORDS", 30)  # most words then go through the join
    monkeypatch.setattr(class_lm, "CLASSES", 4)  # as the texts have two kinds of words
    rng = random.Random(4)
    kinds = [[f"a{i}x" for i in range(60)], [f"b{i}y" for i in range(60)]]
    texts = [" ".join(rng.choice(kinds[i % 2]) for i in range(50)) for _ in range(200)]
    train = spark.createDataFrame([(t,) for t in texts[:150]], "text string").select(F.col("text").cast("binary"))
    counts = class_lm.word_counts(train)
    model = class_lm.fit(train, counts)
    rows = [*enumerate(texts[150:]), (90, None), (91, ""), (92, "New A1X"), (None, "a1x")]
    got = class_lm.score(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    c = Counter(w for t in texts[:150] for w in [*t.split(), class_lm.END])
    total = sum(c.values()) + 0.5 * (len(c) + 1)
    for r in got:
        words = [*(dict(rows)[r.doc_id] or "").lower().split(), class_lm.END]
        assert r.n_tokens == len(words) and r.n_known == sum(w in c for w in words)
        assert r.base_score == pytest.approx(sum(math.log10((c[w] + 0.5) / total) for w in words))
    # Every word has a class, words of one kind share theirs, and each text's score follows from the classes.
    of = {w: model.classes[i] for w, i in model.index.items()}
    hashes = dict(zip(class_lm.word_hashes([w.encode() for w in c if isinstance(w, str)]).tolist(), (w.encode() for w in c if isinstance(w, str))))
    of |= {hashes[r.hash]: r["class"] for r in model.rare.collect()}
    assert len(of) == len(c)
    assert not {of[w.encode()] for w in kinds[0]} & {of[w.encode()] for w in kinds[1]}
    sizes = Counter()
    for w, n in c.items():
        sizes[of[w if w == class_lm.END else w.encode()]] += n + 0.5
    for r in got:
        before, score = of[class_lm.END], 0.0
        for w in [*(dict(rows)[r.doc_id] or "").lower().split(), class_lm.END]:
            name = w if w == class_lm.END else w.encode()
            if name not in of:
                score += math.log10(0.5 / total)
                continue
            score += model.follow[before, of[name]] + math.log10((c[w] + 0.5) / sizes[of[name]])
            before = of[name]
        assert r.score == pytest.approx(score)
    assert (10**model.follow).sum(1) == pytest.approx(1)
    new = [r for r in got if r.doc_id is not None and r.doc_id < 90]
    assert sum(r.score - r.base_score for r in new) / sum(r.n_tokens for r in new) > 0.2


def test_exchange_ends_where_no_single_move_helps():
    rng = np.random.default_rng(1)
    pairs = rng.integers(0, 9, (12, 12)) * (1 + 20 * (np.add.outer(np.arange(12), np.arange(12)) % 3 == 0))

    def likelihood(of: np.ndarray) -> float:
        table = class_lm.class_pairs(pairs, of, 3)
        return sum((x * np.log(np.maximum(x, 1))).sum() * sign for x, sign in ((table, 1), (table.sum(0), -1), (table.sum(1), -1)))

    found = class_lm.exchange_clusters(pairs.astype(float), 3, sweeps=50)
    for word in range(12):
        for other in range(3):
            moved = found.copy()
            moved[word] = other
            assert likelihood(moved) <= likelihood(found) + 1e-6


def test_pipeline_drops_what_the_classifier_rejects(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(corpus_pipeline.jobs, "quality_model", lambda *_: None)
    monkeypatch.setattr(quality_pu, "quality", lambda text, _: text.cast("double"))  # each text is its own score
    docs = spark.createDataFrame([("0.1",), ("0.2",), ("0.29",), ("0.31",)], "text string")
    assert [r.text for r in corpus_pipeline.good_quality(spark, docs, odd_dir).collect()] == ["0.31"]


def test_every_query_and_stage_takes_empty_tables(spark, odd_dir, tmp_path):
    for name in ("documents", "labels", "benchmark", "embeddings"):
        spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    for query in (jobs.benchmark_leaks, jobs.token_counts, jobs.model_scores, jobs.text_quality, jobs.languages, jobs.bpe_round_trip, corpus_pipeline.run):
        assert query(spark, str(tmp_path)).count() == 0, query.__name__


def test_without_labels_nothing_is_rejected(spark, odd_dir, tmp_path):
    docs = spark.createDataFrame([(1, "some words here", None), (2, None, None), (3, "12 !", None)], "doc_id long, text string, lang string")
    got = docs.select("doc_id", language_id.identify(F.col("text"), language_id.fit(docs)).alias("f")).orderBy("doc_id").collect()
    assert [(r.f.lang, r.f.rejected) for r in got] == [("und", False), ("und", True), ("und", True)]
    model = quality_pu.fit(docs, spark.createDataFrame([], "doc_id long"))
    assert [r[0] for r in docs.select(quality_pu.quality(F.col("text"), model)).collect()] == [0.5] * 3


def test_pipeline_on_odd_tables(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, odd_dir)
        assert after.columns == docs.columns, name
    out = corpus_pipeline.run(spark, odd_dir)
    assert 0.4 * before < out.count() < before and out.where("n_tokens = 0").count() == 0
