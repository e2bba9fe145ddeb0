import random

import numpy as np

from shoplake.llm import quality


def made_up_text(draw, good):
    words = ["".join(draw.choices("abdeiklmnorstu", k=draw.randint(2, 9))) for _ in range(draw.randint(5, 300))]
    if good:
        return " ".join(w + draw.choice(["", "", "", "", "", ".", ","]) for w in words)
    return draw.choice([" | ".join(words), " ".join(words[:3] * 40), " ".join(words).upper() + "!!", "\n".join(["buy now"] * 50)])


def test_quality_of_unseen_texts(spark, documents):
    draw = random.Random(4)
    good = [int(draw.random() < 0.7) for _ in range(600)]
    texts = [made_up_text(draw, g) for g in good]
    labels = spark.createDataFrame([*((i, g) for i, g in enumerate(good[:400])), (401, None), (3, good[3]), (9999, 1)], "doc_id long, quality int")
    docs = documents([*texts, None, "", " \n", "so it goes " * 900_000])
    model = quality.train(docs, labels)
    rows = quality.score(docs, model).orderBy("doc_id").collect()
    right = sum((r.score >= 0.7) == bool(g) for r, g in zip(rows[400:600], good[400:], strict=True))
    assert right >= 190
    assert len(rows) == 604 and all(0 <= r.score <= 1 for r in rows)
    assert rows[600].score == rows[601].score == rows[602].score and rows[603].score < 0.5


def test_statistics_of_a_text():
    found = dict(zip(quality.STATISTICS, quality.statistics("Été, été.\nÉté, ÉTÉ|9\nx\nx".encode()), strict=True))
    assert np.isclose(found["log_words"], np.log(6)) and np.isclose(found["distinct_words"], 4 / 6)
    assert np.isclose(found["capitals"], 1 / 24) and np.isclose(found["non_ascii"], 8 / 24) and np.isclose(found["symbols"], 1 / 24)
    assert np.isclose(found["repeated_lines"], 1 / 4) and np.isclose(found["word_length"], 19 / 6)


def test_long_texts_are_measured_in_pieces(monkeypatch):
    text = " ".join(f"word{k % 700} nö" for k in range(90_000)).encode()
    assert len(text) > 1 << 20
    whole = quality.statistics(text)
    monkeypatch.setattr(quality, "word_pieces", lambda data: [data])
    assert whole == quality.statistics(text)


def test_labels_of_one_kind_give_a_constant(spark, documents):
    docs = documents(["a", "b", None])
    for value in (0, 1):
        model = quality.train(docs, spark.createDataFrame([(0, value), (1, value)], "doc_id long, quality int"))
        assert {r.score for r in quality.score(docs, model).collect()} == {value}
    unlabelled = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality.score(docs, unlabelled).collect()} == {0.5}
    assert quality.score(docs.limit(0), unlabelled).count() == 0
