import pytest
from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
    # Extra columns whose names operators use for their own results.
    *[T.StructField(name, T.StringType()) for name in ("size", "shard", "key", "id", "score", "bits", "found", "copies", "n_words")],
])


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a table of documents from texts, with ids from 0 or as given."""

    def make(texts, ids=None, sources=None, langs=None):
        ids = ids or range(len(texts))
        sources, langs = sources or ["s"] * len(texts), langs or [None] * len(texts)
        rows = [(i, t, g, s, len(t or ""), *["x"] * 9) for i, t, s, g in zip(ids, texts, sources, langs, strict=True)]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)

    return make
