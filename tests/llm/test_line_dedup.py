import random
from collections import Counter

import pytest

from shoplake.llm import line_dedup
from shoplake.llm.line_dedup import CuckooFilter

SPACE = " \t\n\r\v\f"


def keys(text):
    return ["".join(c.lower() if c.isascii() else c for c in x.strip(SPACE)) for x in (text or "").split("\n")]


def plain(texts, least):
    seen = Counter(k for t in texts for k in set(keys(t)))
    out = []
    for t in texts:
        stay = [x for x, k in zip((t or "").split("\n"), keys(t), strict=True) if not k or seen[k] < least]
        out.append((len(keys(t)), len(keys(t)) - len(stay), "\n".join(stay)))
    return out


def random_texts(n, seed=2):
    draw = random.Random(seed)
    lines = ["Share this", " share THIS\t", "É", "é", "", " ", *(f"line {i}" for i in range(30))]
    return [None, "", "\n", "Share this", *("\n".join(draw.choices(lines, k=draw.randint(1, 8))) for _ in range(n))]


def test_equals_brute_force(documents):
    texts = random_texts(60)
    for least in (2, 10, 1000):
        rows = line_dedup.dedup_lines(documents(texts), least).orderBy("doc_id").collect()
        assert [tuple(r)[1:] for r in rows] == plain(texts, least)
    assert line_dedup.dedup_lines(documents(["a"]).limit(0), 2).count() == 0


def test_filters_in_many_small_groups_and_shards_give_the_same(documents, monkeypatch):
    monkeypatch.setattr(line_dedup, "MOST_FILTER_BYTES", 100)
    monkeypatch.setattr(line_dedup, "SHARDS", 5)
    texts = random_texts(30)
    rows = line_dedup.dedup_lines(documents(texts), 5).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == plain(texts, 5)


def test_deleting_documents_undoes_their_insertion(documents):
    first, more = documents(random_texts(40)), documents(random_texts(40, seed=9))
    before = line_dedup.count_references(first)
    after = line_dedup.count_references(more, before)
    undone = line_dedup.count_references(more, after, deleted=True)
    assert sorted(map(tuple, undone.collect())) == sorted(map(tuple, before.collect()))
    filters = line_dedup.build_filters(before, 8)
    grown = line_dedup.update_filters(filters, before, after, 8)
    shrunk = line_dedup.update_filters(grown, after, undone, 8)
    for held, counts in ((grown, after), (shrunk, before)):
        sets = {r.shard: CuckooFilter.from_bytes(r["filter"]) for r in held.collect()}
        assert all(r.key in sets[r.shard] for r in counts.where("n_docs >= 8").collect())
        true = {r.key for r in counts.where("n_docs >= 8").collect()}
        assert sum(r.key in sets.get(r.shard, ()) for r in after.collect() if r.key not in true) == 0


def test_cuckoo_filter():
    draw = random.Random(0)
    some, others = [draw.randbytes(16) for _ in range(600)], [draw.randbytes(16) for _ in range(20_000)]
    made = CuckooFilter(100)  # far too small, so that keys spill
    for key in some:
        made.insert(key)
    made = CuckooFilter.from_bytes(made.to_bytes())
    assert all(k in made for k in some)
    for key in some[:500]:
        made.delete(key)
    assert all(k in made for k in some[500:]) and sum(k in made for k in others) < 60
    for key in some[500:]:
        made.delete(key)
    assert not made.tags.any()
    with pytest.raises(KeyError):
        made.delete(some[0])


def test_null_and_shared_ids_lose_common_lines(spark, documents):
    rows = line_dedup.dedup_lines(documents(["all\na", "all\nb", "all\nc", "d", None], ids=[None, None, 7, 7, None]), least_docs=3).collect()
    assert sorted((str(r.doc_id), r.n_dropped, r.kept) for r in rows) == [("7", 0, "d"), ("7", 1, "c"), ("None", 0, ""), ("None", 1, "a"), ("None", 1, "b")]
