"""Each operator on small tables with nulls, empty and repeated texts, against a plain computation."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from ledgerline.llm import (
    compression,
    cross_entropy,
    discriminant,
    host_rules,
    learned_index,
    mixing,
    packing,
    secrets,
    simhash,
    word_ids,
    wrappers,
)

WORDS = [f"w{a}{b}" for a in "abcdefgh" for b in "klmnopqr"]
SCHEMA = "doc_id long, text string, source string, n_words string, kept string"


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Columns n_words and kept clash with names that operators add."""
    texts = [prose(i, 60 + 7 * i) for i in range(30)]
    texts += [None, "", " \n\t", "one two", texts[3], texts[3] + " end", "a b c\na b c\n" * 40, "x#y *** |\n" * 30, "long " * 20000]
    rows = [(i, t, None if i % 9 == 8 else f"s{i % 3}", None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_host_rules(docs, empty):
    found = {r["doc_id"]: r for r in host_rules.judge_documents(docs).collect()}
    for doc in docs.collect():
        text = doc["text"] or ""
        words = text.split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if x.strip()]
        row = found[doc["doc_id"]]
        assert row["n_words"] == len(words) and row["n_repeat_words"] == len(covered)
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
    assert host_rules.keep_good_documents(docs).columns == docs.columns
    assert host_rules.judge_documents(empty).count() == 0


def test_host_with_mostly_failing_documents_is_rejected(spark):
    rows = [(i, "short" if i < 90 else prose(i, 200), "bad") for i in range(100)] + [(100 + i, prose(i, 200), f"h{i % 5}") for i in range(100)]
    judged = host_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r["doc_id"] for r in judged.filter("kept").collect()} == set(range(100, 200))


def test_near_duplicates(docs, empty):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: int(r["fingerprint"], 16) for i, r in found.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: r["component_id"] for i, r in found.items()} == group
    assert prints[30] == prints[31] == prints[32] == 0
    kept = simhash.keep_one_of_each(docs.unionByName(docs.filter("doc_id = 5")))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == sorted(set(group.values()))
    assert simhash.near_duplicates(empty).count() == 0


def test_links_in_large_buckets_connect_the_same_groups():
    rng = np.random.default_rng(1)
    prints = np.unique(np.uint64(7) ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)))
    usual = simhash.LARGE_BUCKET
    sizes = []
    try:
        for simhash.LARGE_BUCKET in (10, usual):
            a, b = simhash._links_inside(np.zeros(len(prints), np.int64), prints, 4)
            sizes.append((len(a), len(np.union1d(a, b))))
    finally:
        simhash.LARGE_BUCKET = usual
    assert sizes[0] == sizes[1] == (len(prints) - 1, len(prints))


def test_mix(docs, empty):
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count()
    by_source = {}
    for r in rows:
        by_source.setdefault(r["source"], []).append(r)
        assert 0 <= r["copies"] <= 3
    assert sum(g[0]["target"] for g in by_source.values()) == pytest.approx(sum(r["size"] for r in rows))
    for group in by_source.values():
        taken = sum(r["size"] * r["copies"] for r in group)
        assert taken <= group[0]["target"] + 1e-6
        assert group[0]["target"] - taken <= max(r["size"] for r in group)
    assert mixing.take_mix(docs).columns == docs.columns
    assert mixing.mix(empty).count() == 0


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack_documents(docs).collect()
    for doc in docs.collect():
        own = sorted((p for p in pieces if p["doc_id"] == doc["doc_id"]), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [1]
        assert all(p["ids_crc32"] == zlib.crc32(p["ids"]) for p in own)
    sequences = packing.packed_sequences(docs).collect()
    assert all(len(s["ids"]) == 4 * s["length"] <= 4 * 2048 for s in sequences)
    assert sum(s["length"] for s in sequences) == sum(p["length"] for p in pieces)
    cut = {(s["sequence_id"], o): s["ids"][4 * o : 4 * e] for s in sequences for o, e in zip(s["offsets"], [*s["offsets"][1:], s["length"]])}
    assert sorted(cut.values()) == sorted(bytes(p["ids"]) for p in pieces)
    assert packing.pack_documents(empty).count() == 0


def test_ids_keep_their_values_in_either_width():
    for ids in ([1, 65_535], [70_000, 2]):
        whole = np.array(ids, "<u4").tobytes()
        assert word_ids.read_ids(word_ids.narrow_ids(whole), 2).tolist() == ids
    assert len(word_ids.narrow_ids(np.array([1, 2], "<u4").tobytes())) == 4


def test_secrets(spark, empty):
    # credentials made up for this test
    texts = ['say token = "abcdefgh12" now', "AKIAABCDEFGHIJKL", "f" * 31, "0" * 40, None, "", "secret: token: abcdefghij"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["kind"] != secrets.TAGGED] for r in secrets.scan_documents(table).collect()}
    assert found == {0: [("assign", 4, 23)], 1: [("access", 0, 16)], 2: [], 3: [("hex", 0, 40)], 4: [], 5: [], 6: []}
    assert 'token = "[REDACTED]" now' in secrets.redact(table).filter("doc_id = 0").first()["text"]
    assert secrets.scan_documents(empty).count() == 0


def test_secrets_under_new_names_are_tagged_and_ordinary_texts_are_not():
    """Names, forms and values made up for this test; none is in the training."""
    rng = np.random.default_rng(3)
    texts = [prose(i, 120) for i in range(400)]
    tagger = secrets.train(texts)
    values = ["Wq7#rt5bn!2", "purple-cactus-sings-loudly", "zPq81LkdmV0x7Tb2NnQe45Rw", "MIICdgIBADANBgkqhkiG9w0BAQEFAASCAmAw"]
    names = ["vaultphrase: ", "signing_seed = ", "my door code is ", "hook_hmac="]
    planted = []
    for i in range(160):
        head = prose(1000 + i, int(rng.integers(5, 80))) + " " + names[i % 4]
        planted.append((head + values[i // 4 % 4] + " " + prose(2000 + i, 30), len(head)))
    found = secrets.text_secrets(tagger, [t for t, _ in planted])
    hits = [any(s[0] == secrets.TAGGED and s[1] <= at + 3 and s[2] > at for s in spans) for spans, (_, at) in zip(found, planted)]
    assert np.mean(hits) > 0.6
    ordinary = [prose(5000 + i, 150) + " page: 12 of the version 2.1 " for i in range(200)]
    assert sum(map(bool, secrets.text_secrets(tagger, ordinary))) < 10


def test_secrets_without_digits_are_tagged():
    # credentials made up for this test; the patterns don't read on after a line's end
    rng = np.random.default_rng(4)
    values = ["".join(rng.choice(list("abcdefghijklmnop"), 10)) for _ in range(300)]
    tagger = secrets.train([f"{prose(i, 30)} password: {v} {prose(i + 1000, 30)}" for i, v in enumerate(values)])
    before = prose(1, 1000)
    found = secrets.text_secrets(tagger, [f"{before} password:\ncorrecthorse {before}", before, ""])
    start = len(before) + len(" password:\n")
    assert found == [[(secrets.TAGGED, start, start + len("correcthorse"), start)], [], []]


def test_quality_and_toxicity_on_held_out_texts(spark, empty):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(600):
        words = prose(i, int(rng.integers(60, 200))).split()
        bad, toxic = i % 4 == 0, i % 5 == 0
        if toxic:
            for at in rng.integers(0, len(words), 5):
                words[at] = str(rng.choice(["vilefool", "rottenswine", "dumbcreature"]))
        rows.append((i, " ".join(w + "###" if bad else w for w in words), int(not bad), int(toxic)))
    table = spark.createDataFrame([*rows, (1000, None, 1, 0), (1001, "", None, None)], "doc_id long, text string, quality int, toxic int")
    known = table.filter("doc_id % 3 != 0")
    for scored, label in ((discriminant.score_quality(table, known), 2), (compression.score_toxicity(table, known), 3)):
        scores = {r["doc_id"]: r["score"] for r in scored.collect()}
        assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
        right = [(scores[r[0]] >= 0.5) == r[label] for r in rows if r[0] % 3 == 0]
        assert np.mean(right) > 0.9
    assert discriminant.score_quality(empty, known).count() == compression.score_toxicity(empty, known).count() == 0


def test_target_like_documents_score_lower(spark, docs, empty):
    target = spark.createDataFrame([("green apples and pears are sold here",)] * 50 + [(None,)], "text string")
    more = spark.createDataFrame([(99, "green apples are sold here")], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in cross_entropy.score_documents(docs.select("doc_id", "text").unionByName(more), target).collect()}
    assert scores[99] == min(scores.values()) and scores[30] == 0
    assert cross_entropy.score_documents(empty, target).count() == 0


def test_losses_come_from_exact_pair_counts(spark):
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdefghijklmnop"), 4)) for _ in range(3000)]
    corpora = [[" ".join(rng.choice(words, 400)) for _ in range(n)] for n in (40, 60)]
    target, docs = (spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3) for texts in corpora)
    encode = cross_entropy.WordIds.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    size = len(encode.ends_word) + 1
    ids = [[np.frombuffer(i, "<u4").tolist() for i in encode.texts(texts)] for texts in corpora]
    totals = [sum(map(len, texts)) for texts in ids]
    means = []
    for texts, total in zip(ids, totals):
        scale = totals[0] / total
        single, before = Counter(t for i in texts for t in i), Counter(b for i in texts for b in [size - 1, *i[:-1]])
        pairs = Counter(p for i in texts for p in zip([size - 1, *i], i))
        chance = {t: (n * scale + 0.5) / (totals[0] + 0.5 * size) for t, n in single.items()}
        unseen = 0.5 / (totals[0] + 0.5 * size)
        means.append([
            np.mean([-np.log((pairs[b, t] * scale + 50 * chance.get(t, unseen)) / (before[b] * scale + 50)) for b, t in zip([size - 1, *i], i)])
            for i in ids[1]
        ])
    for row in cross_entropy.score_documents(docs, target).collect():
        assert row["n_tokens"] == len(ids[1][row["doc_id"]])
        assert [row["target_loss"], row["background_loss"]] == pytest.approx([m[row["doc_id"]] for m in means], rel=1e-6)


def test_articles(spark):
    page = "<html><body><nav>menu</nav><div class='ad'>buy</div><article><h1>T {0}</h1>{1}</article><footer>&copy;</footer></body></html>"
    rows = [(i, "http://h.example/x", page.format(i, "<p>one &amp;\n two <b>x</b>" * (i + 1))) for i in range(5)]
    rows += [(5, None, "<p>alone"), (6, "http://h.example/y", None), (7, "http://h.example/z", "")]
    found = {r["page_id"]: r["text"] for r in wrappers.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: "\n".join([f"T {i}"] + ["one & two x"] * (i + 1)) for i in range(5)} | {5: "alone", 6: "", 7: ""}


@pytest.mark.parametrize(
    "page",
    [
        "<body><article class='post comments-open'><p>text</article></body>",
        "<body><main class=no-sidebar><div class='with-sidebar'><article><p>text</article></div><div id=comments><article class=comment>me</article></div></main>",
        "<body class=has-sidebar><div class=no-sidebar><article><p>text</article></div><div class=ad>buy</div></body>",
        "<body><div class=sidebar><article>teaser</article></div><article class=no-comments>text</article></body>",
    ],
)
def test_names_do_not_make_a_frame_of_the_article(page):
    wrapper = wrappers.json.dumps(wrappers.page_wrapper(page))
    assert wrappers.extract(page, wrapper) == "text"


def test_wrappers_do_not_grow_with_names_of_single_pages(spark):
    page = "<body><div class=top>Site</div><article id=post-{0} class='post tag-{0}'><h1>T{0}</h1><p>text {0}</article></body>"
    table = spark.createDataFrame([(i, "http://h.example/x", page.format(i)) for i in range(60)], "page_id long, url string, html string")
    pages = table.withColumn("host", wrappers.F.lit("h.example"))
    template = wrappers.host_templates(pages).first()["template"]
    few, all_ = (wrappers.host_wrappers(pages.limit(n).withColumn("template", wrappers.F.lit(template))).first()["wrapper"] for n in (5, 60))
    assert len(all_) < len(few) + 50 and "post-" not in all_
    assert {r["page_id"]: r["text"] for r in wrappers.extract_articles(table).collect()} == {i: f"T{i}\ntext {i}" for i in range(60)}


def test_plain_layouts_lose_what_their_pages_share(spark):
    page = (
        "<body><div class=x><a href=/>Home</a> <a href=/a>About us</a></div><div class='text no-sidebar'><div>Title {0}</div>"
        "<p>Story {0} at <a href=/>Home</a></p><p>And there is more of {0}</p></div><div>All rights reserved</div></body>"
    )
    rows = [(i, "http://h.example/x", page.format(i)) for i in range(8)] + [(9, "http://one.example/", page.format(9))]
    found = {r["page_id"]: r["text"] for r in wrappers.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found.pop(9) == "Home About us\nTitle 9\nStory 9 at Home\nAnd there is more of 9\nAll rights reserved"
    assert found == {i: f"Title {i}\nStory {i} at Home\nAnd there is more of {i}" for i in range(8)}


def test_deeply_nested_elements_end_where_they_should():
    deep = "<div>" * 2000 + "<nav>menu</nav>deep" + "</div>" * 2000
    page = f"<body><div><article><p>first{deep}<p>last</article></div><footer>end</footer></body>"
    wrapper = wrappers.json.dumps(wrappers.page_wrapper(page))
    assert wrappers.extract(page, wrapper) == wrappers.extract(page, None) == "first\ndeep\nlast"


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(20, 16))
    vectors = (centers[rng.integers(0, 20, 3000)] + 0.5 * rng.normal(size=(3000, 16))).astype(np.float32)
    vectors[100] = vectors[101]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    rows = learned_index.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), k=10).collect()
    exact = vectors[::20].astype(float) @ vectors.T.astype(float)
    hits = 0
    for row, products in enumerate(exact):
        products[20 * row] = -np.inf
        found = sorted((r for r in rows if r["query_id"] == 20 * row), key=lambda r: r["rank"])
        assert [r["rank"] for r in found] == list(range(1, 11))
        assert all(r["score"] == pytest.approx(products[r["vec_id"]]) for r in found)
        hits += len({r["vec_id"] for r in found} & set(np.argsort(-products)[:10].tolist()))
    assert hits >= 0.9 * exact.shape[0] * 10
    assert learned_index.nearest_neighbours(table.limit(0), table).count() == 0
