import random

from pyspark.sql import functions as F

from shoplake.llm.minhash import as_text, likeness, with_signature


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def compare(spark, pairs):
    table = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "n int, a string, b string")
    marked = with_signature(with_signature(table, F.col("a"), "x"), F.col("b"), "y")
    return marked.select("n", as_text(F.col("x")).alias("x"), as_text(F.col("y")).alias("y"), likeness(F.col("x"), F.col("y")).alias("near")).orderBy("n").collect()


def test_estimates_come_near_the_true_likeness(spark):
    draw = random.Random(2)
    pairs = []
    for size in (6, 20, 60, 400, 3000):
        for share in (0, 0.05, 0.2, 0.5, 1) * 12:
            words = [str(draw.random()) for _ in range(size)]
            cut = round(size * (1 - share))
            pairs.append((" ".join(words), " ".join(words[:cut] + [str(draw.random()) for _ in words[cut:]])))
    off = []
    for r, (a, b) in zip(compare(spark, pairs), pairs, strict=True):
        x, y = shingles(a), shingles(b)
        off.append(r.near - len(x & y) / len(x | y))
        assert (r.x == r.y) == (a == b) and len(r.x) == 256
    for k in range(0, len(off), 60):  # by size of text
        assert abs(sum(off[k : k + 60]) / 60) < 0.03
    assert max(map(abs, off[120:])) < 0.25 and sum(map(abs, off[180:])) / 120 < 0.04


def test_odd_texts(spark):
    rows = compare(spark, [("a b", "a  b\n"), ("", None), (" \t", ""), ("a", ""), ("a", "A"), ("w " * 40_000, "w w w w w w")])
    assert [r.near for r in rows] == [1.0, 1.0, 1.0, 0.0, 0.0, 1.0]
    assert rows[1].x == rows[1].y == ""
