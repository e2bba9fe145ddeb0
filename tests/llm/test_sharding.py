import random
from collections import defaultdict
from hashlib import sha256

from shoplake.llm.sharding import assign_shards


def least_largest(sizes, shards):
    """By dynamic programming over all cuts of the list."""
    before = [0]
    for s in sizes:
        before.append(before[-1] + s)
    best = before[:]
    for _ in range(shards - 1):
        best = [min(max(best[j], before[i] - before[j]) for j in range(i + 1)) for i in range(len(before))]
    return best[-1]


def check(docs, texts, shards):
    rows = assign_shards(docs, shards).collect()
    assert len(rows) == len(texts)
    sizes, slots, of_text = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        sizes[r.shard] += len((r.text or "").encode()) + 8
        slots[r.shard].append(r.slot)
        of_text[r.text].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_text.values()) and all(0 <= s < shards for s in sizes)
    groups = defaultdict(int)
    for t in texts:
        groups["0" if t is None else sha256(t.encode()).hexdigest()] += len((t or "").encode()) + 8
    assert max(sizes.values()) == least_largest([groups[k] for k in sorted(groups)], shards)
    return sizes


def test_largest_shard_is_as_small_as_can_be(documents):
    draw = random.Random(6)
    texts = [None, None, "", "", *("é" * draw.randint(0, 40) + str(draw.randint(0, 90)) for _ in range(250))]
    for shards in (1, 2, 7, 24):
        check(documents(texts), texts, shards)
    check(documents(texts, ids=[5] * len(texts)), texts, 3)


def test_ranges_with_several_groups_are_divided(documents, monkeypatch):
    monkeypatch.setattr("shoplake.llm.sharding._FIRST_DIGITS", 1)
    draw = random.Random(7)
    texts = [str(i) * draw.randint(1, 30) for i in range(300)]
    check(documents(texts), texts, 11)


def test_a_hot_group_leaves_the_others_even(documents):
    texts = ["copy" * 10] * 400 + [f"{i:040}" for i in range(800)]
    sizes = sorted(check(documents(texts), texts, 8).values())
    assert len(sizes) == 8 and sizes[-1] == 400 * 48 and sizes[1] > 0.8 * 800 * 48 / 7  # what precedes the hot group may not fill a shard


def test_fewer_groups_than_shards_and_no_rows(documents):
    check(documents(["a", "a", None]), ["a", "a", None], 5)
    assert assign_shards(documents(["a"]).limit(0), 3).count() == 0
