import os
import random

import pytest
from tokenizers import Tokenizer

from shoplake.llm.token_counts import count_tokens, token_counter

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def definition():
    with open(PATH, encoding="utf-8") as f:
        return f.read()


def test_counts_equal_the_library_on_random_text(definition):
    count, library = token_counter(definition), Tokenizer.from_file(PATH)
    draw = random.Random(5)
    letters = "aAbZ éÉİΣς́̇'st reLL0 9²½\n\t\x1c\x85 #$%&<|>ſKÅ‍नि中漢😀ñꟋ"
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 30))) for _ in range(3000)]
    texts += [f"{a}{chr(c)}{b}" for c in (0x88F, 0xC5C, 0xCDC, 0x32808, *draw.sample(range(0xE000, 0x40000), 3000)) for a, b in (("a", "a"), ("1 ", "st"))]
    texts += [f"{t}<|endoftext|>{t}<|startoftext|>" for t in texts[:200]] + ["the " * 50_000]
    assert [count(t) for t in texts] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_table(documents, definition):
    docs = documents([None, "", "the dog's tail", "é", "the " * 3000], ids=[1, 2, 3, 3, 4])
    rows = sorted(map(tuple, count_tokens(docs, definition).collect()))
    assert rows == [(1, 0, 0, False), (2, 0, 0, False), (3, 2, 1, False), (3, 14, 4, False), (4, 12000, 3000, True)]
    assert count_tokens(docs.limit(0), definition).count() == 0


def test_refuses_other_tokenizers(definition):
    with pytest.raises(ValueError):
        token_counter('{"pre_tokenizer": null, "model": {"type": "BPE"}}')
