import random

import xxhash
from pyspark.sql import types as T

from shoplake.llm.components import connected_components
from shoplake.llm.simhash import near_duplicate_groups, similar_pairs, text_fingerprint


def plain_fingerprint(text):
    words = [w.lower() for w in (text or "").encode().split()]
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(ids, bits, most):
    root = {i: i for i in ids}
    for _ in ids:
        for i, x in zip(ids, bits, strict=True):
            for j, y in zip(ids, bits, strict=True):
                if (x ^ y).bit_count() <= most:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_pairs_equal_brute_force(spark):
    draw = random.Random(3)
    found = {0, 2**64 - 1}
    for _ in range(40):
        base = draw.getrandbits(64)
        found |= {base, *(base ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5))) for _ in range(12))}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    table = spark.createDataFrame([(signed(x),) for x in found], T.StructType([T.StructField("bits", T.LongType())]))
    for most in (0, 1, 3):
        true = {tuple(sorted((signed(x), signed(y)))) for x in found for y in found if x < y and (x ^ y).bit_count() <= most}
        assert sorted(map(tuple, similar_pairs(table, most).collect())) == sorted(true)


def test_groups_equal_brute_force(documents):
    draw = random.Random(4)
    base = [" ".join(draw.choices(["ab", "CD", "é", "f", "gh", "i,"], k=60)) for _ in range(6)]
    texts = [None, "", " \n", "one", "One", "one two", "x y z", *base, *(b.upper() for b in base), *(b + " end" for b in base), *(b.replace("f", "q", 1) for b in base)]
    ids = draw.sample(range(1000), len(texts))
    bits = [plain_fingerprint(t) for t in texts]
    assert [text_fingerprint(t) % (1 << 64) for t in texts] == bits
    true = groups_of(ids, bits, 3)
    rows = near_duplicate_groups(documents(texts, ids)).collect()
    assert {r.doc_id: r.component_id for r in rows} == true and len(rows) == len(texts)


def test_long_texts_are_read_to_their_end():
    draw = random.Random(5)
    words = [str(draw.randrange(9)) for _ in range(70_000)]
    text = " ".join(words)
    assert text_fingerprint(text) % (1 << 64) == plain_fingerprint(text)
    assert text_fingerprint(f"{text} {'z y x ' * 70_000}") != text_fingerprint(text)


def test_repeated_rows_and_no_rows(documents):
    rows = near_duplicate_groups(documents(["a b c d", "a b c d", "q"], ids=[7, 7, 9])).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(7, 7), (7, 7), (9, 9)]
    assert near_duplicate_groups(documents(["a"]).limit(0)).count() == 0


def test_components_of_long_paths_and_stars(spark):
    draw = random.Random(1)
    path, star = list(range(100, 160)), [(5, k) for k in range(200, 260)]
    draw.shuffle(path)
    links = [*zip(path, path[1:], strict=False), *star, (3, 3), (260, 259)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, rows)) == sorted([*((n, 100) for n in path), *((n, 5) for n in (5, *range(200, 261)))])
