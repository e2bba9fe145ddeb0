from itertools import groupby

import pytest
from pyspark.sql import functions as F

from shoplake.llm.mixing import mix, targets, word_count


def test_targets_share_the_excess_by_weight():
    assert targets({"a": 10, "b": 10, "c": 10}, {"a": 1, "b": 2, "c": 3}, 3) == pytest.approx({"a": 5, "b": 10, "c": 15})
    # b would get 2/6 of 610 but has 3 x 5 words to give; a and c share the rest.
    assert targets({"a": 600, "b": 5, "c": 5}, {"a": 1, "b": 2, "c": 3}, 3) == pytest.approx({"a": 580, "b": 15, "c": 15})
    assert targets({}, {}, 3) == {} and targets({"a": 0}, {"a": 1}, 3) == {"a": 0}


@pytest.fixture(scope="module")
def mixed(documents):
    texts = [*("w " * (1 + i % 7) for i in range(3000)), None, " ", "a\x0bb\xa0c"]
    sources = [*("b" if i % 3 else None if i % 5 else "A" for i in range(3000)), "b", "empty", "é"]
    docs = documents(texts, sources=sources)
    run = lambda seed=0: mix(docs.repartition(5), word_count(F.col("text")), (1, 2, 3), 3, seed).join(docs.select("doc_id", "source"), "doc_id").collect()
    return texts, run(), run(), run(1)


def test_sources_come_near_their_targets(mixed):
    texts, rows, _, _ = mixed
    assert len(rows) == len(texts)
    taken, aim, sizes = {}, {}, {}
    for r in rows:
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        aim[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert sizes["é"] == 2 and sizes["empty"] == 0
    weights = {"A": 1, "b": 2, "empty": 3, "é": 1, None: 2}
    assert aim == pytest.approx(targets(sizes, weights, 3))
    assert all(abs(taken[s] - aim[s]) <= 8 for s in aim)
    assert sum(taken.values()) <= sum(sizes.values())


def test_reruns_agree_and_the_seed_matters(mixed):
    _, rows, again, other = mixed
    told = lambda found: sorted((r.doc_id, r.copies) for r in found)
    assert told(rows) == told(again) != told(other)


def test_the_order_serves_all_sources_alike(mixed):
    _, rows, _, _ = mixed
    early = [r for r in rows if r.size and 0 < r.finish <= 0.25 and r.target > 1000]
    for source in {r.source for r in early}:
        own = [r for r in early if r.source == source]
        assert sum(r.size for r in own) / own[0].target == pytest.approx(0.25, abs=0.02)


def test_taken_documents_equal_a_plain_queue(spark, documents, mixed):
    texts, rows, _, _ = mixed
    ids = spark.range(len(texts)).select("id", F.xxhash64(F.lit(0), "id").alias("spot")).collect()
    spots = {r.id: r.spot % 2**64 for r in ids}
    sent, turns = {}, []
    for turn in range(3):
        for r in sorted(rows, key=lambda r: spots[r.doc_id]):
            if r.size:
                sent[r.source] = sent.get(r.source, 0) + r.size
                turns.append((sent[r.source] / r.target, r.size, r.doc_id))
    budget, spent, copies = sum(r.size for r in rows), 0, {r.doc_id: int(not r.size) for r in rows}
    for _, served in groupby(sorted(turns), key=lambda t: t[0]):  # documents that finish together are taken together
        served = list(served)
        spent += sum(size for _, size, _ in served)
        if spent > budget:
            break
        for _, _, doc in served:
            copies[doc] += 1
    assert copies == {r.doc_id: r.copies for r in rows}


def test_no_rows(documents):
    assert mix(documents(["a"]).limit(0), word_count(F.col("text")), (1,)).count() == 0
