"""Language identification: gradients against differences, and accuracy on texts kept out."""

import numpy as np
from ledgerline.llm import language

# words made up for this test, each language with letters of its own
WORDS = {"aa": ["kato", "tuki", "akku", "otak"], "bb": ["ñeso", "séña", "eñes", "sosé"], "cc": ["дом", "мода", "дама", "ода"]}


def text(lang: str, seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS[lang], n))


def test_gradients_equal_differences_of_the_loss():
    rng = np.random.default_rng(1)
    network = language.LanguageNetwork(["x", "y", "z"])
    segments = rng.integers(97, 100, (5, language.SEGMENT)).astype(np.uint8)
    segments[0, 10:] = 0
    known = np.array([0, 1, 2, 2, 1])

    def loss() -> float:
        found = network.label(segments)[0].reshape(3, language.SEGMENT, 5)
        return -(np.log(found[known, :, np.arange(5)].astype(float)) * (segments != 0)).sum() / np.count_nonzero(segments)

    for weights, gradient in zip(network.weights, network.gradients(segments, known)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        usual, sides = weights[at], []
        for step in (0.02, -0.02):
            weights[at] = usual + step
            sides.append(loss())
        weights[at] = usual
        assert np.isclose(gradient[at], (sides[0] - sides[1]) / 0.04, rtol=0.02, atol=1e-5)


def test_languages_of_texts_kept_out(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_STEPS", 60)
    monkeypatch.setattr(language.train, "__defaults__", (60, 0.02, 0))
    schema = "doc_id long, text string, lang string, score string"
    known = [(i, text(x, i, 5 + i % 40), x, "") for i, x in enumerate(list(WORDS) * 30)]
    odd = [(900, None, "aa", ""), (901, "", None, ""), (902, "12 + 3!", "bb", ""), (None, "kato", "cc", ""), (904, "дом " * 60_000, "aa", "")]
    new = [(1000 + i, text(x, 1000 + i, 30), None, "") for i, x in enumerate(list(WORDS) * 10)]
    table = spark.createDataFrame(known + odd[:4], schema)
    rows = language.identify(spark.createDataFrame(new + odd + new[:2], schema), table).collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(new) + len(odd) + 2
    assert [found[i]["language"] for i in (900, 901, 902)] == ["und"] * 3
    assert found[904]["language"] == "cc"
    assert np.mean([found[i]["language"] == x for (i, *_), x in zip(new, list(WORDS) * 10)]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_without_known_languages_or_texts(spark):
    schema = "doc_id long, text string, lang string"
    table = spark.createDataFrame([(1, "some text", None)], schema)
    assert [r["language"] for r in language.identify(table, table).collect()] == ["und"]
    assert language.identify(table.limit(0), table).count() == 0
