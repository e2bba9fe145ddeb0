"""Where jobs put intermediate and output folders.

Intermediate results go under the shared folder the cluster names in
`spark.checkpoint.dir`, never under a machine-local temporary folder. Only a
local session with no such setting gets a fresh folder of its own.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Of Parquet files that the library writes. They take about a quarter less room than with Spark's default.
COMPRESSION = "zstd"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; on a local session without one, a new folder is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="shoplake-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """df written to the shared checkpoint folder: later reads, and lost executors, don't compute it again."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared root for one run of `name`."""
    return f"{shared_root(spark)}/shoplake/{name}-{uuid.uuid4().hex}"


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that writes a DataFrame once and returns it as read back, for steps that use it several times.

    The rows lie as Parquet under the shared root, which takes a fraction of a checkpoint's disk, and each
    reader loads only the columns it needs. The files are removed when the block ends, so a result
    that still reads them must be written before.
    """
    root = new_work_folder(spark, "work")
    written = []

    def store(df: DataFrame) -> DataFrame:
        written.append(f"{root}/{len(written)}")
        path = written[-1]
        df.write.parquet(path, compression=COMPRESSION)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield store
    finally:
        where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
        where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)
