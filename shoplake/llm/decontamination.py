"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton holds every run of words that occurs in an item. A document's words are
streamed through it, which tells at each word how long the longest run ending there is that
some item has too. A document word is hit if it lies in an occurrence of a window: `window`
consecutive words of an item, or a whole item that is shorter.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import cut_lineage, fields_after, quoted

#: Lower-cases ASCII letters, keeps digits and all bytes of other letters, and makes the rest a space.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)
#: Words of test items in one automaton, which takes about 600 bytes a word; a larger benchmark is searched in several blocks.
BLOCK_WORDS = 500_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


@dataclass
class Automaton:
    """steps: transitions by word; link: the state of the longest run that ends alike elsewhere; length: the longest run."""

    window: int
    steps: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    items: dict[int, set] = field(default_factory=dict)
    whole: dict[int, dict[int, set]] = field(default_factory=dict)

    def _state(self, length: int, steps: dict[bytes, int], link: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.steps) - 1

    def _split(self, before: int, word: bytes, target: int) -> int:
        """The state of the run that goes on from `before` by `word`, parted from longer ones in `target`."""
        if self.length[target] == self.length[before] + 1:
            return target
        twin = self._state(self.length[before] + 1, dict(self.steps[target]), self.link[target])
        self.link[target] = twin
        while before >= 0 and self.steps[before].get(word) == target:
            self.steps[before][word] = twin
            before = self.link[before]
        return twin

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            known = self.steps[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
                continue
            new, at = self._state(self.length[last] + 1, {}, 0), last
            while at >= 0 and word not in self.steps[at]:
                self.steps[at][word] = new
                at = self.link[at]
            if at >= 0:
                self.link[new] = self._split(at, word, self.steps[at][word])
            last = new

    def _holder(self, state: int, words: int) -> int:
        """The state that holds the last `words` words of the runs of `state`."""
        while self.length[self.link[state]] >= words:
            state = self.link[state]
        return state

    def name(self, item: object, words: list[bytes]) -> None:
        """Note where the windows of an item end, once all items are added."""
        state = 0
        for i, word in enumerate(words, 1):
            state = self.steps[state][word]
            if i >= self.window:
                self.items.setdefault(self._holder(state, self.window), set()).add(item)
        if 0 < len(words) < self.window:
            self.whole.setdefault(self._holder(state, len(words)), {}).setdefault(len(words), set()).add(item)

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Spans (first word, end) that windows cover, merged and in order, and the items that have them."""
        steps, link, length, window, whole = self.steps, self.link, self.length, self.window, self.whole
        spans, items, state, run = [], set(), 0, 0
        for i, word in enumerate(words):
            following = steps[state].get(word)
            if following is None:
                if not state:
                    continue
                while state and following is None:
                    state = link[state]
                    following = steps[state].get(word)
                if following is None:
                    run = 0
                    continue
                run = length[state]
            state = following
            run += 1
            if run >= window:
                spans.append((i + 1 - run, i + 1))
                items |= self.items.get(self._holder(state, window), set())
            if whole:
                at = state
                while at > 0:
                    for size, own in whole.get(at, {}).items():
                        if size <= run:
                            spans.append((i + 1 - size, i + 1))
                            items |= own
                    at = link[at]
        return merged(spans), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def build(items: list[tuple[object, list[bytes]]], window: int) -> Automaton:
    made = Automaton(window)
    for _, words in items:
        made.add(words)
    for item, words in items:
        made.name(item, words)
    return made


_built: dict[str, Automaton] = {}
_FOUND = "n_words long, n_hit long, spans array<struct<first: long, end: long>>, items array<string>"
_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))


def _blocks(items: Iterator[tuple], most_words: int) -> Iterator[list[tuple]]:
    held, size = [], 0
    for item_id, text in items:
        words = words_of(text)
        if held and size + len(words) > most_words:
            yield held
            held, size = [], 0
        held.append((item_id, words))
        size += len(words)
    yield held


def _told(spans: list[list[tuple[int, int]]], items: list[list[str]]) -> list[pa.Array]:
    return [
        pa.array([sum(b - a for a, b in s) for s in spans], pa.int64()),
        pa.array([[{"first": a, "end": b} for a, b in s] for s in spans], _SPANS), pa.array(items, pa.list_(pa.string())),
    ]


def _search_block(docs: DataFrame, block: list[tuple], window: int) -> DataFrame:
    """`docs` (one column, then text) with what one block's automaton finds; each Python worker builds it once."""
    held, key, first = docs.sparkSession.sparkContext.broadcast(block), uuid.uuid4().hex, docs.columns[0]

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _built:
            _built.clear()  # one block's automaton at a time
            _built[key] = build(held.value, window)
        for batch in batches:
            words = [words_of(text.as_py()) for text in batch.column(1)]
            found = [_built[key].search(w) for w in words]
            lengths = pa.array([len(w) for w in words], pa.int64())
            yield pa.record_batch([batch.column(0), lengths, *_told([s for s, _ in found], [sorted(i) for _, i in found])], names=[first, "n_words", "n_hit", "spans", "items"])

    return docs.mapInArrow(told, fields_after(docs.schema[0], _FOUND))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per row of `docs`: its id, n_words, n_hit, `spans` (first word and end of every hit run) and the `items` found.

    Items are named by their ids as text, in code point order; a null id is the empty string. Null texts have no
    words, and an item without words is never found. Repeated rows of `docs` stay repeated; repeated
    items count as one. An empty benchmark hits nothing. The benchmark is read in blocks of
    about `block_words` words. All documents are searched for one block after the other, so
    an executor holds one block's automaton. What later blocks find is joined by the text's hash.
    """
    if window < 1:
        raise ValueError("a window has one word at least")
    named = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")), item_text_col)
    blocks = _blocks(named.toLocalIterator(), block_words)
    first = next(blocks)
    digest = F.sha2(F.coalesce(text_col, F.lit("")), 256)
    later = [
        cut_lineage(_search_block(docs.select(digest.alias("digest"), text_col), block, window).where("n_hit > 0").dropDuplicates(["digest"])) for block in blocks
    ]
    if not later:
        return _search_block(docs.select(id_col, text_col), first, window)
    row = F.struct(F.col(id_col).alias("id"), digest.alias("digest")).alias("row")
    found = _search_block(docs.select(row, text_col), first, window)
    more = reduce(DataFrame.unionByName, later).groupBy("digest").agg(F.flatten(F.collect_list("spans")).alias("more_spans"), F.flatten(F.collect_list("items")).alias("more_items"))
    both = found.join(more, F.col("row.digest") == F.col("digest"), "left").select(
        F.col("row.id").alias(id_col), "n_words", F.concat("spans", F.coalesce("more_spans", F.array())).alias("spans"), F.array_sort(F.array_union("items", F.coalesce("more_items", F.array()))).alias("items")
    )

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [merged([(s["first"], s["end"]) for s in own]) for own in batch.column(2).to_pylist()]
            yield pa.record_batch([*batch.columns[:2], *_told(spans, batch.column(3).to_pylist())], names=[id_col, "n_words", "n_hit", "spans", "items"])

    return both.mapInArrow(joined, fields_after(both.schema[0], _FOUND))


def cut_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of `spans` (first word, end) and what stands between them; a line break marks each cut."""
    data = text.encode()
    places = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(_WORD_BYTES))]
    parts, start = [], 0
    for a, b in merged(spans):
        parts.append(data[start : places[a][0]].strip())
        start = places[b - 1][1]
    return b"\n".join([p for p in [*parts, data[start:].strip()] if p]).decode()


def remove_leaks(docs: DataFrame, leaks: DataFrame, most_words: int, most_share: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without benchmark passages: columns and order of columns stay.

    `leaks` is what `find_leaks` says of these documents. A document of which over
    `most_share` of the words are hit goes as a whole. From the others, every hit span of
    over `most_words` words is cut. Texts without such spans stay as they are. Rows that
    repeat an id must repeat its text.
    """
    found = leaks.where("n_hit > 0").select(F.col(id_col).alias("leaky"), (F.col("n_hit") / F.col("n_words") > most_share).alias("goes"), "spans").dropDuplicates(["leaky"])
    long = F.filter("spans", lambda s: s.end - s.first > most_words)
    found = found.select("leaky", F.struct("goes", long.alias("spans")).alias("found"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut_spans(t, [(s["first"], s["end"]) for s in own]) for t, own in zip(texts, spans, strict=True)], dtype=object)

    whole = docs.select(F.col(id_col).alias("leaky"), F.struct("*").alias("doc")).join(found, "leaky", "left").where("found is null or not found.goes")
    touched = F.col("found").isNotNull() & (F.size("found.spans") > 0)
    plain = whole.where(~touched).select("doc.*")
    if most_share <= 0:
        return plain  # no document with a hit is left to cut
    return plain.unionByName(whole.where(touched).select(*[cut(f"doc.{quoted(c)}", "found.spans").alias(c) if c == text_col else F.col(f"doc.{quoted(c)}") for c in docs.columns]))
