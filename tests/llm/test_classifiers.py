import math
import random
from collections import Counter

import numpy as np

from shoplake.llm import language_id, toxicity

# Made-up words stand for languages and for insults.
SYLLABLES = {"aa": ["ka", "ki", "to"], "bb": ["ol", "ert", "ung"], "cc": ["ño", "sé", "ki"]}


def prose(draw, lang, words):
    return ". ".join(" ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(8)) for _ in range(words // 8 + 1)) + "."


def test_languages_of_unseen_texts(documents):
    draw = random.Random(1)
    langs = [draw.choice("abc") * 2 for _ in range(240)]
    texts = [prose(draw, g, draw.randint(1, 40)) for g in langs]
    model = language_id.train(documents([*texts[:160], None, "..."], langs=[*langs[:160], "aa", "zz"]))
    assert model.languages == ["aa", "bb", "cc"]
    odd = [None, "", "12 ?!", "KAKITO KAKITO", "ol" * 3_000_000]
    rows = language_id.identify(documents(texts[160:] + odd), model).orderBy("doc_id").collect()
    found = [r.lang_pred for r in rows]
    assert sum(a == b for a, b in zip(found, langs[160:], strict=False)) >= 78
    assert found[80:] == ["und", "und", "und", "aa", "bb"]
    assert all(0 <= r.score <= 1 for r in rows) and [r.score for r in rows[80:83]] == [0, 0, 0]


def plain_buckets(text):
    """The hash bucket of every n-gram of a text, one letter at a time."""
    padded, found = "  " + "".join(c if c.isalpha() else " " for c in text.lower()) + "  ", []
    for end in range(3, len(padded) + 1):
        for n in language_id.ORDERS:
            mixed = 0
            for k, letter in enumerate(padded[end - n : end], 1):
                mixed = (ord(letter) * 0x9E3779B1 ^ (mixed + k) * 0x85EBCA6B) % 2**32
            found.append((mixed ^ mixed >> 15) * 0x2C1B3C6D % 2**32 >> 17)
    return found


def test_language_scores_equal_plain_naive_bayes(documents):
    draw = random.Random(4)
    langs = [draw.choice("aaabc") * 2 for _ in range(60)]
    texts = ["Ka, ño!", *(prose(draw, g, draw.randint(1, 9))[: draw.randint(3, 60)] for g in langs[1:])]
    counts, share = {g: Counter() for g in set(langs)}, Counter(langs)
    for g, text in zip(langs, texts, strict=True):
        counts[g].update(plain_buckets(text))
    total = {g: sum(c.values()) + 0.5 * language_id.BUCKETS for g, c in counts.items()}
    unseen = ["ka", "ert ño", "seki 7 TO", "ung", "zzz"]
    found = language_id.identify(documents(unseen), language_id.train(documents(texts, langs=langs))).orderBy("doc_id").collect()
    for text, row in zip(unseen, found, strict=True):
        logs = {g: math.log(share[g] / 60) + sum(math.log((counts[g][b] + 0.5) / total[g]) for b in plain_buckets(text)) for g in counts}
        best = max(logs, key=logs.get)
        assert row.lang_pred == best
        assert abs(row.score - 1 / sum(math.exp(v - logs[best]) for v in logs.values())) < 1e-3


def test_blocks_do_not_change_language_scores(monkeypatch):
    draw = random.Random(3)
    model = language_id.LanguageModel(["a", "b"], np.random.default_rng(0).normal(size=(language_id.BUCKETS, 2)).astype(np.float32) / 50, np.zeros(2))
    texts = [prose(draw, "cc", 50) for _ in range(9)]
    whole = language_id.posterior(model, texts)
    monkeypatch.setattr(language_id, "_BLOCK", 37)
    assert np.allclose(whole, language_id.posterior(model, texts), atol=1e-4)
    assert np.allclose(whole[4], language_id.posterior(model, texts[4:5])[0], atol=1e-4)


def test_without_labels_no_language_is_known(documents):
    docs = documents(["ka", None])
    model = language_id.train(docs)
    assert [r.lang_pred for r in language_id.identify(docs, model).collect()] == ["und", "und"]
    assert language_id.identify(docs.limit(0), model).count() == 0


def test_toxic_documents_and_their_sentences(spark, documents):
    draw = random.Random(2)
    texts, toxic = [], []
    for _ in range(500):
        sentences = prose(draw, "aa", draw.randint(8, 200)).split(". ")
        toxic.append(int(draw.random() < 0.2))
        if toxic[-1]:
            sentences[draw.randrange(len(sentences))] += f" {draw.choice(['grumble', 'MUTTER', 'blörk'])} kato"
        texts.append(". ".join(sentences))
    labels = spark.createDataFrame([*((i, t) for i, t in enumerate(toxic[:350])), (3, toxic[3]), (4, None), (9999, 1)], "doc_id long, toxic int")
    docs = documents([*texts, None, "", "calm"])
    rows = toxicity.score(docs, toxicity.train(docs, labels)).orderBy("doc_id").collect()
    for r, label in zip(rows[350:500], toxic[350:], strict=True):
        assert (r.score >= 0.3) == bool(label)
        assert not label or any(w in r.worst_sentence for w in ("grumble", "MUTTER", "blörk"))
    assert all(0 <= r.score < 0.1 and len(rows) == 503 for r in rows[500:])


def test_long_texts_are_scored_in_pieces(monkeypatch):
    words, _, _ = toxicity.words_of(b"grumble")
    model = toxicity.ToxicityModel(words, np.array([4.0]), -6.0)
    text = ("Ka to ki. " * 40 + "So grumble on. " + "ka ki " * 60).encode()
    whole = toxicity.score_text(model, text)
    assert text[whole[2] : whole[3]].strip() == b"So grumble on."
    monkeypatch.setattr(toxicity, "_PIECE", 64)
    pieces = toxicity.score_text(model, text)
    assert pieces[1:] == whole[1:] and abs(pieces[0] - whole[0]) < 0.05


def test_labels_of_one_kind_give_a_constant(spark, documents):
    docs = documents(["a", "b", None])
    for value in (0, 1):
        model = toxicity.train(docs, spark.createDataFrame([(0, value), (1, value)], "doc_id long, toxic int"))
        assert {round(r.score, 3) for r in toxicity.score(docs, model).collect()} == {value}
    assert toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int")).words.size == 0
