"""A Parquet table maintained by upserts, stored as a snapshot plus a change log.

Each micro-batch appends only the rows of the keys it changed, under
``log/b=<batch>``; writing a batch is idempotent, so a batch that Spark
replays after a failure rewrites the same rows. Readers take the newest row
per key over the latest snapshot and the batches after it. ``compact``
writes the current rows as a new snapshot, so reads never scan more than the
batches since the last compaction. A key is deleted by a row carrying a
deletion marker; readers leave such keys out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from careatlas.functions.ordering import first_per_group
from careatlas.sources.store import list_children, path_complete

_BATCH = "_batch"
_DELETED = "_deleted"


class ChangeLogTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self._stored = StructType(
            list(schema.fields)
            + [StructField(_BATCH, LongType(), True), StructField(_DELETED, BooleanType(), True)]
        )

    def _numbered(self, folder: str, prefix: str) -> list[int]:
        out = []
        for name in list_children(self.spark, f"{self.root}/{folder}"):
            if name.startswith(prefix) and name[len(prefix):].isdigit():
                if path_complete(self.spark, f"{self.root}/{folder}/{name}"):
                    out.append(int(name[len(prefix):]))
        return sorted(out)

    def batches(self) -> list[int]:
        return self._numbered("log", "b=")

    def snapshots(self) -> list[int]:
        return self._numbered("snap", "v=")

    def _rows(self, upto: int | None) -> DataFrame:
        snaps = [v for v in self.snapshots() if upto is None or v <= upto]
        base = snaps[-1] if snaps else -1
        parts = []
        if snaps:
            parts.append(self.spark.read.schema(self._stored).parquet(f"{self.root}/snap/v={base}"))
        logged = [b for b in self.batches() if b > base and (upto is None or b <= upto)]
        if logged:
            paths = [f"{self.root}/log/b={b}" for b in logged]
            parts.append(self.spark.read.schema(self._stored).parquet(*paths))
        if not parts:
            return self.spark.createDataFrame([], self._stored)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return first_per_group(rows, self.keys, [F.col(_BATCH).desc()])

    def read(self, upto: int | None = None) -> DataFrame:
        """The current rows (as of batch ``upto`` when given), deleted keys left out."""
        rows = self._rows(upto)
        return rows.filter(~F.col(_DELETED)).select(*self.schema.names)

    def read_batch(self, batch: int) -> DataFrame:
        """The rows that one batch recorded, without deletions."""
        rows = self.spark.read.schema(self._stored).parquet(f"{self.root}/log/b={batch}")
        return rows.filter(~F.col(_DELETED)).select(*self.schema.names)

    def changes(self, since: int) -> DataFrame:
        """The current rows of all keys that batches after ``since`` recorded; every row with ``since`` below 0.

        Old log batches may be removed once all readers of changes have seen them.
        """
        later = [f"{self.root}/log/b={b}" for b in self.batches() if b > since]
        if since < 0 or not later:
            return self.read() if since < 0 else self.spark.createDataFrame([], self.schema)
        rows = first_per_group(self.spark.read.schema(self._stored).parquet(*later), self.keys, [F.col(_BATCH).desc()])
        return rows.filter(~F.col(_DELETED)).select(*self.schema.names)

    def append(self, changed: DataFrame, batch: int, deleted: DataFrame | None = None) -> None:
        """Record the new rows of ``changed`` keys, and deletions of ``deleted`` keys."""
        rows = changed.select(*self.schema.names).select(
            "*", F.lit(batch).cast("long").alias(_BATCH), F.lit(False).alias(_DELETED)
        )
        if deleted is not None:
            gone = deleted.select(
                *[
                    F.col(f.name) if f.name in self.keys else F.lit(None).cast(f.dataType).alias(f.name)
                    for f in self.schema.fields
                ]
            ).select("*", F.lit(batch).cast("long").alias(_BATCH), F.lit(True).alias(_DELETED))
            rows = rows.unionByName(gone)
        rows.write.mode("overwrite").parquet(f"{self.root}/log/b={batch}")

    def compact(self) -> None:
        """Write the current rows as the snapshot of the last batch.

        Later reads start from it, so they scan only the batches after it.
        """
        done = self.batches()
        if not done or (self.snapshots() and self.snapshots()[-1] >= done[-1]):
            return
        last = done[-1]
        current = self._rows(last).filter(~F.col(_DELETED))
        current.write.mode("overwrite").parquet(f"{self.root}/snap/v={last}")
