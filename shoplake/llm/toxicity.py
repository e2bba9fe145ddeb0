"""Toxicity by multiple-instance learning: labels mark documents, the model scores sentences.

A sentence's score is a logistic function of the summed weights of its distinct words. A
document's score is the noisy-or of its sentences: the chance that at least one is toxic.
Training fits the word weights to document labels through that noisy-or, so the weights
learn which sentences carry the label, and scoring can point them out.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import fields_after, runs

#: Labelled documents that a model is fitted on at most; of more, those with the lowest hash of their id are taken.
MOST_LABELLED = 12_000
#: Words that get a weight, at most: those whose presence says most about the label, by their chi-square against chance.
MOST_WORDS = 4096
LEAST_CHI_SQUARE = 10.0
_STOP = 2
_PIECE = 1 << 20


def _classes() -> np.ndarray:
    """For each byte: 0 in a word, 1 between words, 2 at the end of a sentence. Bytes of non-ASCII letters are in words."""
    kinds = np.ones(256, np.uint8)
    kinds[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 0
    kinds[[0x0A, 0x21, 0x2E, 0x3F]] = _STOP
    return kinds


_KINDS = _classes()
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint64)


def _pieces(data: bytes) -> Iterator[tuple[int, bytes]]:
    """The text in pieces of bounded size with their places, cut after the end of a sentence where there is one."""
    start = 0
    while len(data) - start > _PIECE:
        end = 1 + max(data.rfind(stop, start, start + _PIECE) for stop in (b".", b"\n", b"!", b"?", b" "))
        end = end if end > start else start + _PIECE
        yield start, data[start:end]
        start = end
    yield start, data[start:]


def words_of(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of UTF-8 text: 64-bit hashes of its lower-cased words, the number of each word's sentence, and the sentences' starts."""
    raw = np.frombuffer(data, np.uint8)
    kinds = _KINDS[raw]
    inside = kinds == 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first)
    sentences = np.concatenate([[0], np.flatnonzero(kinds == _STOP) + 1])
    if not len(starts):
        return np.zeros(0, np.uint64), starts, sentences
    at = np.arange(len(raw))
    place = at - np.maximum.accumulate(np.where(first, at, 0))
    powers = np.cumprod(np.full(int(place.max()) + 1, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
    hashes = np.add.reduceat(np.where(inside, _LOWER[raw] * powers[place], np.uint64(0)), starts)
    return hashes ^ hashes >> np.uint64(29), np.searchsorted(sentences, starts, side="right") - 1, sentences


@dataclass(frozen=True)
class ToxicityModel:
    """words: sorted hashes; weights: one for each of them; bias: the score of a sentence without such words, as a logit."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def known(self, hashes: np.ndarray, sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct known words of each sentence, as pairs of sentence and word number."""
        if not len(self.words) or not len(hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        table, mask = self._table()
        slots = table[(hashes & mask).astype(np.int64)]
        near = np.flatnonzero(slots)
        number = np.minimum(np.searchsorted(self.words, hashes[near]), len(self.words) - 1)
        same = self.words[number] == hashes[near]
        pairs = np.unique(sentence[near[same]] * len(self.words) + number[same])
        return pairs // len(self.words), pairs % len(self.words)

    def _table(self) -> tuple[np.ndarray, np.uint64]:
        """True at the low bits of every known word: few other words pass."""
        if "_low" not in self.__dict__:
            low = np.zeros(1 << 18, bool)
            low[(self.words & np.uint64(len(low) - 1)).astype(np.int64)] = True
            self.__dict__["_low"] = low
        return self.__dict__["_low"], np.uint64((1 << 18) - 1)


def _sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most: int) -> DataFrame:
    """(text, label) of at most `most` labelled documents; the label of an id labelled several times is the largest."""
    chosen = (
        labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64(id_col), id_col).limit(most)
    )
    return docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col).select("text", "label")


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          most: int = MOST_LABELLED, least_docs: int = 3, most_words: int = MOST_WORDS) -> ToxicityModel:
    """Fit a model to the document labels (1 toxic, 0 not) of at most `most` documents, with weights for at most `most_words` words.

    Null labels are left out. Without documents of both labels the model knows no word and
    gives every text the share of toxic ones.
    """
    sample = _sample(docs, labels, id_col, text_col, label_col, most)

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = np.unique(np.concatenate([words_of(p)[0] for _, p in _pieces((text or "").encode())]))
                yield pa.record_batch([pa.array([0, *words.view(np.int64)]), pa.array([True, *[False] * len(words)]), pa.array([label] * (len(words) + 1), pa.int64())], names=["word", "whole", "toxic"])

    tally = (
        sample.mapInArrow(told, "word long, whole boolean, toxic long")
        .groupBy("whole", "word").agg(F.count("*").alias("n"), F.sum("toxic").alias("k"))
        .where(F.col("whole") | (F.col("n") >= least_docs))
    )
    totals = [(r.n, r.k) for r in tally.where("whole").collect()] or [(0, 0)]
    n, k = totals[0]
    if not 0 < k < n:
        share = min(max(k / n if n else 0.0, 1e-6), 1 - 1e-6)
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))))
    expected = F.col("n") * (k / n)
    telling = F.pow(F.col("k") - expected, 2) / expected
    best = tally.where("not whole").where(telling >= LEAST_CHI_SQUARE).orderBy(telling.desc(), "word").limit(most_words)
    words = np.sort(np.array([r.word for r in best.select("word").collect()], np.int64).view(np.uint64))
    blank = ToxicityModel(words, np.zeros(len(words)), 0.0)
    shared = docs.sparkSession.sparkContext.broadcast(blank)

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                number, sentence, base = [], [], 0
                for _, piece in _pieces((text or "").encode()):
                    hashes, own, sentences = words_of(piece)
                    held, known = shared.value.known(hashes, own)
                    number.append(known)
                    sentence.append(held + base)
                    base += len(sentences)
                rows.append((label, base, np.concatenate(number).astype(np.int32).tobytes(), np.concatenate(sentence).astype(np.int32).tobytes()))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)], names=["label", "sentences", "words", "owner"])

    return _fit(words, sample.mapInArrow(bags, "label int, sentences int, words binary, owner binary").collect())


def _fit(words: np.ndarray, rows: list) -> ToxicityModel:
    """Minimise the log-loss of the documents' noisy-or over word weights and bias, with Adam."""
    label = np.array([r.label for r in rows], float)
    offset = np.concatenate([[0], np.cumsum([r.sentences for r in rows])])
    number = np.concatenate([np.frombuffer(r.words, np.int32) for r in rows])
    owner = np.concatenate([np.frombuffer(r.owner, np.int32) + a for r, a in zip(rows, offset, strict=False)])
    held, place = np.unique(owner, return_inverse=True)  # sentences with known words
    doc = np.searchsorted(offset, held, side="right") - 1
    plain = np.diff(offset) - np.bincount(doc, minlength=len(rows))
    value = np.zeros(len(words) + 1)
    value[-1] = -5.0
    first, second = np.zeros_like(value), np.zeros_like(value)
    chance = lambda z: 1 / (1 + np.exp(-np.clip(z, -40, 40)))
    for step in range(1, 401):
        z = value[-1] + np.bincount(place, value[number], len(held))
        clean = -(np.bincount(doc, np.logaddexp(0, z), len(rows)) + plain * np.logaddexp(0, value[-1]))
        pull = np.where(label > 0, -np.exp(clean) / np.maximum(-np.expm1(clean), 1e-9), 1.0)
        by_sentence = chance(z) * pull[doc]
        slope = np.append(np.bincount(number, by_sentence[place], len(words)) + 0.5 * value[:-1], by_sentence.sum() + (plain * pull).sum() * chance(value[-1])) / len(rows)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        value -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return ToxicityModel(words, value[:-1], float(value[-1]))


def score_text(model: ToxicityModel, data: bytes) -> tuple[float, float, int, int]:
    """The text's score, its worst sentence's score, and where that sentence starts and ends in the UTF-8 bytes."""
    clean, worst = 0.0, (-np.inf, 0, 0)
    for base, piece in _pieces(data):
        hashes, sentence, starts = words_of(piece)
        held, number = model.known(hashes, sentence)
        z = model.bias + np.bincount(held, model.weights[number], len(starts))
        clean -= np.logaddexp(0, z).sum()
        top = int(z.argmax())
        if z[top] > worst[0]:
            worst = (z[top], base + int(starts[top]), base + int(starts[top + 1] if top + 1 < len(starts) else len(piece)))
    return float(-np.expm1(clean)), float(1 / (1 + np.exp(-worst[0]))), worst[1], worst[2]


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: its id, score (0 to 1), worst_sentence and that sentence's own score.

    Null and empty texts score as one sentence without known words. Every text is read to
    its end. The first of equally bad sentences is named. Repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one weight for each known word

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in runs(batch.column(1)):
                texts = [(t or "").encode() for t in batch.column(1)[a:b].to_pylist()]
                found = [score_text(shared.value, t) for t in texts]
                yield pa.record_batch([
                    batch.column(0)[a:b], pa.array([f[0] for f in found]), pa.array([f[1] for f in found]),
                    pa.array([t[f[2] : f[3]].decode(errors="ignore").strip() for t, f in zip(texts, found, strict=True)], pa.string()),
                ], names=[id_col, "score", "sentence_score", "worst_sentence"])

    return docs.select(id_col, text_col).mapInArrow(told, fields_after(docs.schema[id_col], "score double, sentence_score double, worst_sentence string"))
