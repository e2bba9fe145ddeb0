"""From raw documents to training shards, one operator a stage.

Every stage reads what the one before it kept and writes its own result, so a job that
stops can go on from the last finished stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import decontamination, language_id, mixing, sharding, simhash
from shoplake.llm.common import id_bucket, quoted, read_table
from shoplake.sources.storage import new_work_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language the labelled ones teach; texts without a letter go.

    Without any labelled document no language is known, which would drop the whole corpus: that raises ValueError.
    """
    if docs.isEmpty():
        return docs
    model = language_id.train(docs.where(id_bucket("doc_id", 5) != 0))
    if not model.languages:
        raise ValueError("no document has a language label to learn from")
    told = language_id.identify(docs.select(F.struct("*").alias("doc"), "text"), model, id_col="doc")
    return told.where(F.col("lang_pred") != language_id.UNKNOWN).select("doc.*")


def with_row_key(docs: DataFrame) -> DataFrame:
    """(row, text, source, doc): every document with a key that only rows equal in all columns share, whatever their ids.

    Keys sort by id, null last.
    """
    rest = [quoted(c) for c in docs.columns if c not in ("doc_id", "text")]
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.sha2("text", 256).alias("digest"), F.struct(F.lit(0).alias("_"), *rest).alias("rest"))
    return docs.select(key.alias("row"), "text", "source", F.struct("*").alias("doc"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates. Different texts may share an id or have none."""
    keyed = with_row_key(docs)
    groups = simhash.near_duplicate_groups(keyed, shingle=3, most_bits=3, id_col="row")
    kept = groups.where("row = component_id").select("row").distinct()
    return keyed.select("row", "doc").join(kept, "row").dropDuplicates(["row"]).select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the ten-word passages of the benchmark; one that consists of them by more than half goes as a whole."""
    keyed = with_row_key(docs).select("row", "doc.*")
    leaks = decontamination.find_leaks(keyed, read_table(spark, folder, "benchmark"), window=10, id_col="row")
    return decontamination.remove_leaks(keyed, leaks, most_words=0, most_share=0.5, id_col="row").drop("row")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them and in its order, sources weighing 1, 2, 3 in turn; rows that it doesn't take go."""
    keyed = with_row_key(docs)
    mixed = mixing.mix(keyed, mixing.word_count(F.col("text")), weight_cycle=(1, 2, 3), most_repeats=3, id_col="row")
    taken = mixed.where("copies > 0").select("*", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("turn"))
    finish = F.when(F.col("turn") > 0, F.col("finish") + F.col("turn") * F.col("source_size") / F.col("target")).otherwise(F.col("finish"))
    whole = keyed.select("row", "doc").dropDuplicates(["row"]).join(taken.select("row", finish.alias("finish")), "row")
    return whole.orderBy("finish", "row").select("doc.*")


def cut_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their shard of 24 and their slot in it."""
    return sharding.assign_shards(docs, shards=24)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents of `folder`; each result is written to the session's shared work folder."""
    docs = read_table(spark, folder, "documents")
    out = new_work_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
