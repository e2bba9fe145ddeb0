"""Exact token counts for a word-level BPE tokenizer, without building the token lists.

A text's pre-tokens are independent of each other in BPE, so a text's count is the sum over
its pre-tokens. Most are whole vocabulary entries. Which entries really encode alone as one
token is proved once per Python worker, by running the merges on each of them; a matching
pre-token then counts one by a set look-up. Only the rest goes through the merges.
"""

import json
import re
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shoplake.llm.common import fields_after

#: Merge counts kept per worker; the store is emptied when full.
MOST_KEPT = 300_000


def _byte_letters() -> list[str]:
    """The printable letter that byte-level BPE writes for each byte value."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def _lowered_otherwise(normal: Callable[[str], str]) -> list[str]:
    """Letters that `str.lower` may treat unlike the tokenizer: a word-final sigma, and letters newer than this Python."""
    new = [c for c in map(chr, range(0x20000)) if unicodedata.category(c) == "Cn"]
    return ["\u03a3", *(a for a, b in zip(new, normal("".join(new)), strict=True) if a != b)]


def _split_otherwise(spans: Callable[[str], list[tuple[int, int]]], pattern: regex.Pattern) -> frozenset[str]:
    """Letters that the tokenizer's pattern engine classes unlike this one, such as those of a newer Unicode."""
    found = set()
    for start in range(0x80, 0x40000, 0x4000):
        letters = [chr(c) for c in range(start, start + 0x4000) if not 0xD800 <= c < 0xE000]
        text = "".join(f"a{c}{c}\n" for c in letters)  # split in another way for a letter, a digit, a space and all others
        found |= {letters[a // 4] for a, _ in {*spans(text)} ^ {m.span() for m in pattern.finditer(text)}}
    return frozenset(found)


def token_counter(definition: str) -> Callable[[str | None], int]:
    """A function that counts a text's tokens as the tokenizer of this JSON definition does.

    The definition must split texts by one pattern into byte-level pieces for a BPE model
    with a word-end suffix. Special strings inside a text count as the library counts them.
    """
    parts = json.loads(definition)
    try:
        split, level = parts["pre_tokenizer"]["pretokenizers"]
        fits = (split["type"], split["behavior"], split["invert"], level["type"], level["use_regex"]) == (
            "Split", "Removed", True, "ByteLevel", False)
        suffix = parts["model"]["end_of_word_suffix"]
    except (KeyError, TypeError, ValueError):
        fits = False
    if not fits or parts["model"]["type"] != "BPE":
        raise ValueError("not a word-level byte BPE tokenizer")
    tokenizer = Tokenizer.from_str(definition)
    merge, normal = tokenizer.model.tokenize, tokenizer.normalizer.normalize_str
    pattern = regex.compile(split["pattern"]["Regex"])
    pieces = pattern.findall
    letters = _byte_letters()
    byte_of = {c: b for b, c in enumerate(letters)}
    letter_table = dict(enumerate(letters))

    def merged(piece: str) -> int:
        return len(merge(piece.encode().decode("latin-1").translate(letter_table)))

    whole = set()
    for entry in parts["model"]["vocab"]:
        if entry.endswith(suffix) and len(merge(entry.removesuffix(suffix))) == 1:
            try:
                whole.add(bytes(byte_of[c] for c in entry.removesuffix(suffix)).decode())
            except (KeyError, UnicodeDecodeError):
                continue  # not the text of any pre-token
    odd = regex.compile(f"[{''.join(_lowered_otherwise(normal))}]").search
    spans = lambda text: [span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
    unlike = _split_otherwise(spans, pattern)
    # One range is searched fast and rules out nearly all texts; only the others are looked through letter by letter.
    beyond = re.compile(f"[{min(unlike, default=chr(0x10FFFF))}-\U0010ffff]").search
    special = [t["content"] for t in parts["added_tokens"]]
    specials = regex.compile("|".join(map(regex.escape, special))) if special else None
    kept: dict[str, int] = {}

    def plain(text: str) -> int:
        if not text.isascii() and beyond(text) and not unlike.isdisjoint(text):
            return len(tokenizer.encode(text, add_special_tokens=False).ids)
        simple = text.isascii() or not odd(text) and unicodedata.is_normalized("NFC", text)
        found = pieces(text.lower() if simple else normal(text))
        total = len(found)
        for piece in found:
            if piece not in whole:
                more = kept.get(piece)
                if more is None:
                    if len(kept) >= MOST_KEPT:
                        kept.clear()
                    more = kept[piece] = merged(piece) - 1
                total += more
        return total

    def count(text: str | None) -> int:
        if not text:
            return 0
        if specials is None or not specials.search(text):
            return plain(text)
        return len(specials.findall(text)) + sum(plain(part) for part in specials.split(text))

    return count


_counters: dict[int, Callable[[str | None], int]] = {}


def count_tokens(docs: DataFrame, definition: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: its id, n_bytes, n_tokens and over_limit (n_tokens > limit).

    A null text counts as empty: no bytes, no tokens. Repeated rows are counted each. An
    empty table gives an empty result. Other columns of `docs` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # a vocabulary's fixed size

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _counters:
            _counters[key] = token_counter(shared.value)
        count = _counters[key]
        for batch in batches:
            n = pa.array([count(t.as_py()) for t in batch.column(1)], pa.int64())
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.record_batch([batch.column(0), size, n, pc.greater(n, limit)], names=[id_col, "n_bytes", "n_tokens", "over_limit"])

    return docs.select(id_col, text_col).mapInArrow(counted, fields_after(docs.schema[id_col], "n_bytes long, n_tokens long, over_limit boolean"))
