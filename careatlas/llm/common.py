"""Helpers shared by the corpus operators: white space, shared storage, checked broadcasts."""

from __future__ import annotations

import uuid
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.sources.store import default_store_root

# ASCII white space; every other character belongs to a word.
BLANKS = r"[\x20\x09-\x0D]+"
BLANK_CHARS = " \t\n\x0b\x0c\r"

BROADCAST_ROWS = 10_000

_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def stored(df: DataFrame, name: str, codec: str | None = None) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back, compressed by ``codec`` or as the session does.

    This cuts the lineage: executors lost later re-read the table instead of
    computing it again, and row ids given before stay the same.
    """
    path = f"{default_store_root(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=codec)
    if _written.get() is not None:
        _written.get().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StoredTables:
    """The tables that ``stored`` writes while this is open, so that a job can delete those that nothing reads any more."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __enter__(self) -> StoredTables:
        self._paths: list[str] = []
        self._before = _written.set(self._paths)
        return self

    def __exit__(self, *error: object) -> None:
        _written.reset(self._before)

    def keep_newest(self) -> None:
        """Delete all of them but the last."""
        context = self.spark.sparkContext
        for path in map(context._jvm.org.apache.hadoop.fs.Path, self._paths[:-1]):
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
        del self._paths[:-1]


def small_side(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it has at most BROADCAST_ROWS rows, else as it is.

    Pass a stored table: counting it reads only Parquet footers.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def spare_names(df: DataFrame, *names: str) -> list[str]:
    """A name for each of ``names`` that no column of ``df`` has, whatever its case."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out
