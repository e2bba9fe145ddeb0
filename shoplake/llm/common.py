"""Helpers shared by the corpus operators."""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.sources.storage import shared_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """`df` written to the session's shared checkpoint folder, so that a lost executor costs no recomputation."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def fields_after(field: T.StructField, ddl: str) -> T.StructType:
    """The type of rows with a column of a given table first, whatever its name and type, then those of `ddl`."""
    return T.StructType([T.StructField(field.name, field.dataType), *T.DataType.fromDDL(ddl)])


def quoted(name: str) -> str:
    """A column's name as part of an expression, whatever characters it has."""
    return f"`{name.replace('`', '``')}`"


def id_bucket(column: str, modulus: int) -> "F.Column":
    """crc32 of the id's text modulo `modulus`: the same fold for an id in every run."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def runs(texts: pa.Array, most_bytes: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Slices (start, end) of a text column of about `most_bytes` each; a longer text is a slice of its own."""
    start, held = 0, 0
    for i, size in enumerate(pc.binary_length(texts).to_pylist()):
        if held and held + (size or 0) > most_bytes:
            yield start, i
            start, held = i, 0
        held += size or 0
    if start < len(texts):
        yield start, len(texts)


_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_pieces(data: bytes, most_bytes: int = 1 << 20) -> Iterator[bytes]:
    """A UTF-8 text in pieces of about `most_bytes`, cut only where ASCII white space sets words apart."""
    start = 0
    while len(data) - start > most_bytes:
        space = _SPACE.search(data, start + most_bytes)
        end = space.start() if space else len(data)
        yield data[start:end]
        start = end
    yield data[start:]
