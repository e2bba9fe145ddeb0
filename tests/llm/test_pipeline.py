import pytest

import corpus_pipeline

PASSAGE = "one two three four five six seven eight nine ten"


def test_a_long_document_loses_only_the_benchmark_passage(spark, documents, tmp_path):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    before, after = " ".join(f"a{i}" for i in range(300)), " ".join(f"b{i}" for i in range(300))
    docs = documents([f"{before} {PASSAGE} {after}", f"so {PASSAGE}", "nothing"])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert {r.doc_id: r.text for r in kept.collect()} == {0: f"{before}\n{after}", 2: "nothing"}


def test_null_and_shared_ids_lose_no_text(spark, documents, tmp_path):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    text = lambda k: " ".join(f"{k}{i}" for i in range(40))
    texts = [text("a"), text("b"), text("c"), text("d"), text("d"), text("a"), f"{text('e')} {PASSAGE}", f"{text('f')} {PASSAGE}"]
    docs = documents(texts, ids=[None, None, 7, 7, 3, None, None, 7])
    own = lambda rows: sorted((str(r.doc_id), r.text) for r in rows.collect())
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert own(kept) == sorted([("None", texts[0]), ("None", texts[1]), ("7", texts[2]), ("3", texts[3]), ("None", texts[6]), ("7", texts[7])])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, kept, str(tmp_path))
    left = sorted([("None", texts[0]), ("None", texts[1]), ("7", texts[2]), ("3", texts[3]), ("None", text("e")), ("7", text("f"))])
    assert clean.columns == docs.columns and own(clean) == left
    # One source: the mix takes every row once, equal rows too.
    assert own(corpus_pipeline.mix_sources(spark, clean.unionByName(clean), str(tmp_path))) == sorted(left * 2)


def test_the_mix_is_written_in_its_order(spark, documents, tmp_path):
    docs = documents([f"{i} is a text of five" for i in range(24)], sources=["a"] * 18 + ["b"] * 6)
    corpus_pipeline.mix_sources(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/mix")
    files = sorted((tmp_path / "mix").glob("part-*"))
    order = [r.source for f in files for r in spark.read.parquet(str(f)).collect()]
    # b weighs twice as much as a and is repeated for it, so every third document is from a.
    assert len(order) == 24 and all(sorted(order[k : k + 3]) == ["a", "b", "b"] for k in range(0, 24, 3))


def test_all_stages_with_odd_column_names_and_long_texts(spark, documents, tmp_path):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    text = lambda k: " ".join(f"{'kst'[(i * k) % 3]}{'aeiou'[(i + k) % 5]}{i % (7 + k)}" for i in range(40 + k))
    texts = [*[text(k) for k in range(30)], text(4), "12 34", None, "long words " * 300_000]
    docs = documents(texts, langs=["aa"] * len(texts)).withColumnRenamed("score", "a `quoted` name").withColumnRenamed("size", "with space")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    placed = corpus_pipeline.run(spark, str(tmp_path))
    own = [c for c in docs.columns if c != "shard"]  # the shard number takes the place of a column of that name
    assert placed.columns[: len(own)] == own and placed.columns[len(own) :] == ["shard", "slot"]
    assert sorted(r.text for r in placed.collect()) == sorted([*texts[:30], texts[-1]])


def test_without_language_labels_the_pipeline_stops(spark, documents, tmp_path):
    with pytest.raises(ValueError, match="language label"):
        corpus_pipeline.keep_known_languages(spark, documents(["some text"]), str(tmp_path))
    assert corpus_pipeline.keep_known_languages(spark, documents(["some text"]).limit(0), str(tmp_path)).count() == 0
