"""The corpus queries on a small folder of tables, against the definitions of their columns."""

import hashlib
import re
import zlib

import pytest

from shoplake.llm import queries

PASSAGE = "one two three four five six seven eight nine ten"


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    prose = lambda k: " ".join(f"{'aeiou'[(i * k) % 5]}{'bdg'[i % 3]}o" for i in range(30 + k))
    texts = [None, "", f"x {PASSAGE} y", "É|\nÉ|", *[prose(k) for k in range(40)], "footer line\nown", prose(3)]
    docs = documents(texts, langs=["aa", "bb"] * (len(texts) // 2))
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("b", PASSAGE), ("a", PASSAGE), (None, "so it goes")], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root, dict(enumerate(texts))


def held_out(doc_id, modulus, rest):
    return zlib.crc32(str(doc_id).encode()) % modulus == rest


def test_models_hold_out_their_fold(spark, folder):
    root, texts = folder
    for query, modulus, rest in ((queries.document_languages, 5, 0), (queries.document_toxicity, 4, 2), (queries.document_quality, 4, 2)):
        rows = query(spark, root).collect()
        assert {r.doc_id: r.held_out for r in rows} == {i: held_out(i, modulus, rest) for i in texts}
        assert all(0 <= r.score <= 1 for r in rows)


def test_leaks_name_their_items(spark, folder):
    root, texts = folder
    found = {r.doc_id: r for r in queries.benchmark_leaks(spark, root).collect()}
    assert len(found) == len(texts)
    hit, clean = found[2], found[0]
    assert (hit.n_words, hit.n_hit, hit.n_items, hit.contaminated) == (12, 10, 2, True)
    assert hit.items_sha256 == hashlib.sha256(b"a,b").hexdigest()
    assert (clean.n_words, clean.n_hit, clean.n_items, clean.contaminated, clean.items_sha256) == (0, 0, 0, False, hashlib.sha256(b"").hexdigest())


def test_sizes_checksums_and_fingerprints(spark, folder):
    root, texts = folder
    for r in queries.document_shards(spark, root).collect():
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "bytes", None)
    groups = {r.doc_id: r for r in queries.near_duplicate_documents(spark, root).collect()}
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in groups.values())
    assert groups[0].fingerprint == "0" * 16 and groups[1].component_id == 0 and groups[len(texts) - 1].component_id == groups[7].component_id
    lines = {r.doc_id: r for r in queries.common_lines(spark, root).collect()}
    assert (lines[3].n_lines, lines[3].n_dropped, lines[3].kept_sha256) == (2, 0, hashlib.sha256("É|\nÉ|".encode()).hexdigest())
    sizes = {r.doc_id: r["size"] for r in queries.source_mix(spark, root).collect()}
    assert sizes == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}


def test_filter_audit_covers_every_document(spark, folder):
    root, texts = folder
    rows = queries.filter_order_audit(spark, root).where("step = 1").collect()
    assert {r.part for r in rows} == {"aa", "bb"} and all(r.kept + r.removed == len(texts) / 2 for r in rows)
