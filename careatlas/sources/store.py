"""Stored stage tables on shared storage.

Each stage output is written as Parquet under a folder whose name tells what
the stage was made from. A folder counts as complete only when Spark's commit marker
``_SUCCESS`` is present, so a run stopped half-way rebuilds just the stage
that was being written and reuses every earlier one. Stored stages also cut
the lineage of long plans, so a lost executor re-reads a stage instead of
recomputing everything before it.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Callable, Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import careatlas


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table that Spark finished writing."""
    fs, hpath = _hadoop_path(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and in full, the same from any working directory."""
    fs, hpath = _hadoop_path(spark, path)
    return hpath.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString()


def file_digests(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, str]:
    """For each name a digest of the files at or under its path: their names, sizes and times of change.

    A path without files has an empty digest. One Spark job lists and digests all files, so
    tables of very many files cost the driver no call per file; no file is opened.
    """
    roots = {name: qualified(spark, path) for name, path in paths.items() if path_exists(spark, path)}
    digests = dict.fromkeys(paths, "")
    if roots:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(sorted(set(roots.values())))
        file, mark = F.col("path"), F.xxhash64("path", "length", "modificationTime")
        marks = [F.bit_xor(F.when((file == root) | file.startswith(f"{root}/"), mark)) for root in roots.values()]
        digests.update(zip(roots, map(str, files.agg(*marks).first())))
    return digests


def _code_digest() -> str:
    """Of the code that stored stages depend on: all but the corpus operators."""
    root = Path(careatlas.__file__).parent
    h = hashlib.sha1(careatlas.__version__.encode())
    for f in sorted(root.rglob("*.py")):
        if f.relative_to(root).parts[0] != "llm":
            h.update(f.read_bytes())
    return h.hexdigest()[:12]


CODE_DIGEST = _code_digest()


NAMESPACE_KEY = "careatlas.namespace"


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read as configured. When it was set at run time through
    ``setCheckpointDir`` (which adds a folder per Spark context), the parent
    of that per-context folder is used, so a restarted run finds what an
    earlier run stored. Without either, a local session gets a new temporary
    folder; a cluster must name a folder that all executors share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="careatlas-"))
    return context.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


def default_store_root(spark: SparkSession) -> str:
    """``<checkpoint folder>/careatlas[/<namespace>]``.

    The optional session setting ``careatlas.namespace`` keeps separate runs
    (for example timing runs) apart inside the shared folder.
    """
    base = checkpoint_base(spark)
    ns = spark.conf.get(NAMESPACE_KEY, None)
    return f"{base}/careatlas/{ns}" if ns else f"{base}/careatlas"


def path_key(*parts: str) -> str:
    """A short stable key for folders and names alone: it outlives changes of code and data."""
    return hashlib.sha1(repr(parts).encode()).hexdigest()[:16]


def run_key(*parts: object) -> str:
    """A short stable key for a run configuration and the code that runs it."""
    h = hashlib.sha1(CODE_DIGEST.encode())
    for p in parts:
        h.update(repr(p).encode())
    return h.hexdigest()[:16]


class StageStore:
    """Stored tables under ``root``.

    With ``root=None`` nothing is stored: stages stay lazy plans, which is
    what unit tests and ad-hoc queries want.
    """

    def __init__(self, spark: SparkSession, root: str | None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None

    def path(self, name: str) -> str:
        if self.root is None:
            raise ValueError("this store keeps no tables")
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return self.root is not None and path_complete(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as stage ``name`` (replacing any copy) and return the stored rows."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stored stage if complete, else ``build()`` written and read back."""
        if self.root is None:
            return build()
        if not self.has(name):
            return self.write(name, build())
        return self.read(name)


def snapshot(spark: SparkSession, path: str | None, load: Callable[[], DataFrame]) -> DataFrame:
    """Read the snapshot stored at ``path``; on a miss call ``load`` and store it.

    ``load`` runs only when no complete snapshot exists, so later runs never
    touch the source again. With ``path=None`` the source is read directly.
    """
    if path is None:
        return load()
    if not path_complete(spark, path):
        load().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
