"""Importance resampling against a plain computation."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from ledgerline.llm import importance

SCHEMA = "doc_id long, text string, score string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest_run=1):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]
    return words, [zlib.crc32(r.encode()) % 10_000 for r in runs]


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(4)
    words = ["Straße", "été", "WORD", "x1", "a_b", "日本", "É", "the", "of\x85it", "end."]
    texts = [" ".join(rng.choice(words, 15 + i % 20)) for i in range(120)]
    texts += [None, "", "... !!!", texts[3], "the " * 900_000]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("longest_run", [1, 3])
def test_weights_scores_and_ranks(spark, docs, longest_run):
    target = spark.createDataFrame([("été the the 日本 the",), (None,), ("other words",)], "text string")
    rows = {r["doc_id"]: features(r["text"], longest_run) for r in docs.collect()}
    s = Counter(b for _, found in rows.values() for b in found)
    t = Counter(b for r in target.collect() for b in features(r["text"], longest_run)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in s}
    expected = {}
    for doc, (words, found) in rows.items():
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        expected[doc] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((d for d in rows if len(rows[d][0]) >= 20), key=lambda d: (-expected[d][2], d))
    for rank, doc in enumerate(order[: 30 * len(order) // 100], 1):
        expected[doc][3] = rank
    found = importance.resample(docs, target, percent=30, longest_run=longest_run).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in found} == expected


@pytest.mark.parametrize("spread", [5, 1 << 50])
def test_nth_largest_by_brackets(spark, monkeypatch, spread):
    monkeypatch.setattr(importance, "SORTED_ROWS", 50)
    rng = np.random.default_rng(2)
    values = sorted([int(v) for v in rng.integers(-spread, spread, 3_000)] + [7] * 2_000, reverse=True)
    table = spark.createDataFrame([(v,) for v in values], "value long").repartition(4).cache()
    for n in (1, 2, 777, 2_500, 4_999, 5_000):
        assert importance.nth_largest(table, n) == values[n - 1]


def test_repeated_rows_and_empty_tables(spark, docs):
    target = spark.createDataFrame([], "text string")
    twice = docs.limit(60).unionByName(docs.limit(60))
    found = importance.resample(twice, target, percent=25).collect()
    able = sum(r["n_words"] >= 20 for r in found)
    assert len(found) == 120
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 25 * able // 100 + 1))
    assert importance.resample(docs.limit(0), target).count() == 0
