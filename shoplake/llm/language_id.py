"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text on the executors and brings home one
matrix of log-probabilities, languages by hash buckets. Its size does not depend on the
corpus, so it is broadcast. Scoring is a sparse product in numpy: the bucket numbers of a
batch of texts pick rows of the matrix, which are summed text by text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import fields_after, runs

#: n-gram lengths, and the number of hash buckets that they share.
ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
UNKNOWN = "und"
_BLOCK = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """languages: the labels in code point order; weights: (BUCKETS, languages) log-probabilities; prior: log-shares."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray


@cache
def _letters() -> np.ndarray:
    """True for every code point that is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _gram_blocks(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket numbers of the n-grams of lower-cased texts, with the text that each belongs to, in blocks of bounded size.

    Whatever isn't a letter counts as a space. Texts are set apart by spaces, so no n-gram with letters of two texts arises.
    """
    lead = max(ORDERS) - 1
    gap = " " * lead
    lowered = [f"{t.lower()}{gap}" for t in texts]
    joined = gap + "".join(lowered)
    ends = np.cumsum([len(t) for t in lowered]) + lead
    for start in range(lead, len(joined), _BLOCK):
        codes = np.frombuffer(joined[start - lead : start + _BLOCK].encode("utf-32-le"), np.uint32)
        codes = np.where(_letters()[codes], codes, np.uint32(32))
        owner = np.searchsorted(ends, np.arange(start, start + len(codes) - lead), side="right")
        mixed = np.zeros(len(codes), np.uint32)
        for order in range(1, max(ORDERS) + 1):
            mixed = codes * np.uint32(0x9E3779B1) ^ (np.concatenate([mixed[:1] * 0, mixed[:-1]]) + np.uint32(order)) * np.uint32(0x85EBCA6B)
            if order in ORDERS:
                full = mixed[lead:]
                yield ((full ^ full >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(17)).astype(np.int64), owner


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """A model from every row of `labelled` whose text has a letter and whose language isn't null.

    Repeated rows count each time. Without such rows the model knows no language.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            for a, b in runs(batch.column(0)):
                by_lang: dict[str, list[str]] = {}
                for text, lang in zip(batch.column(0)[a:b].to_pylist(), batch.column(1)[a:b].to_pylist(), strict=True):
                    if lang is not None and _has_letter(text):
                        by_lang.setdefault(lang, []).append(text)
                for lang, own in by_lang.items():
                    total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    texts[lang] = texts.get(lang, 0) + len(own)
                    for buckets, _ in _gram_blocks(own):
                        total += np.bincount(buckets, minlength=BUCKETS)
        for lang, total in totals.items():
            there = np.flatnonzero(total)
            yield pa.record_batch([pa.array([lang] * (len(there) + 1), pa.string()), pa.array([-1, *there], pa.int32()), pa.array([texts[lang], *total[there]], pa.int64())], names=["lang", "bucket", "n"])

    found = (
        labelled.select(text_col, lang_col)
        .mapInArrow(counted, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        .toPandas()  # BUCKETS rows a language at most
    )
    languages = sorted(found["lang"].unique())
    counts = np.zeros((BUCKETS, len(languages)))
    prior = np.zeros(len(languages))
    for k, lang in enumerate(languages):
        own = found[found["lang"] == lang]
        grams = own[own["bucket"] >= 0]
        counts[grams["bucket"], k] = grams["n"]
        prior[k] = own.loc[own["bucket"] < 0, "n"].sum()
    counts += smoothing
    return LanguageModel(languages, np.log(counts / counts.sum(0)).astype(np.float32), np.log(prior / max(prior.sum(), 1)))


def posterior(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """(texts, languages) probabilities."""
    scores = np.tile(model.prior, (len(texts), 1))
    for buckets, owner in _gram_blocks(texts):
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        scores[owner[starts]] += np.add.reduceat(model.weights[buckets], starts, axis=0)
    likely = np.exp(scores - scores.max(1, keepdims=True))
    return likely / likely.sum(1, keepdims=True)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: its id, lang_pred and score, the language's probability.

    A null text, a text without a letter, or any text under a model that knows no language
    gives `und` with score 0. Equal scores go to the first language in code point order.
    Every text is read to its end. Repeated rows stay repeated; an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            langs, scores = [UNKNOWN] * len(batch), np.zeros(len(batch))
            for a, b in runs(batch.column(1)) if known.languages else ():
                texts = batch.column(1)[a:b].to_pylist()
                rows = [i for i, text in enumerate(texts) if _has_letter(text)]
                if rows:
                    likely = posterior(known, [texts[i] for i in rows])
                    for i, best, p in zip(rows, likely.argmax(1), likely.max(1), strict=True):
                        langs[a + i], scores[a + i] = known.languages[best], min(p, 1.0)
            yield pa.record_batch([batch.column(0), pa.array(langs, pa.string()), pa.array(scores)], names=[id_col, "lang_pred", "score"])

    return docs.select(id_col, text_col).mapInArrow(told, fields_after(docs.schema[id_col], "lang_pred string, score double"))
