"""Named input tables of one data folder, read as Parquet."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from careatlas.sources import schemas
from careatlas.sources.csv import read_delimited
from careatlas.sources.store import path_exists


class TableSet:
    """Lazily opens the tables of a folder: ``<name>.parquet``, or else ``<name>.csv`` or ``<name>.txt``.

    ``elsewhere`` names another file or folder for some tables, which also ends in one of these.
    Opening a table only records the scan; Catalyst later prunes its columns
    and pushes filters into the Parquet reader. Tables with a declared
    layout are opened with it, which skips reading file footers to infer
    one; ``infer=True`` reads each file's own layout instead (for registry
    exports whose headers differ, resolved later through column aliases).
    """

    def __init__(self, spark: SparkSession, folder: str, infer: bool = False, elsewhere: Mapping[str, str] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.infer = infer
        self.elsewhere = {name: path.rstrip("/") for name, path in (elsewhere or {}).items()}
        self._open: dict[str, DataFrame] = {}
        self._paths: dict[str, str] = {}

    def path(self, name: str) -> str:
        """Where the table has landed."""
        if name in self.elsewhere:
            return self.elsewhere[name]
        if name not in self._paths:
            forms = [f"{self.folder}/{name}.{form}" for form in ("parquet", "csv", "txt")]
            self._paths[name] = next((p for p in forms if path_exists(self.spark, p)), forms[0])
        return self._paths[name]

    def __getitem__(self, name: str) -> DataFrame:
        """The table; text exports have every column as text and the missing-value tokens as NULL.

        Fields of a ``.txt`` export are separated by ``|``, those of a ``.csv`` export by commas.
        Later steps parse what they need.
        """
        if name not in self._open:
            path = self.path(name)
            if path.endswith((".csv", ".txt")):
                columns = schemas.TABLES[name].names if name in schemas.TABLES else ()
                self._open[name] = read_delimited(self.spark, path, "|" if path.endswith(".txt") else ",", columns)
            else:
                reader = self.spark.read
                if not self.infer and name in schemas.TABLES:
                    reader = reader.schema(schemas.TABLES[name])
                self._open[name] = reader.parquet(path)
        return self._open[name]

    def as_text(self, name: str, keep: tuple[str, ...] = ()) -> DataFrame:
        """The table with every column cast to text, except the ``keep`` columns."""
        df = self[name]
        return df.select(
            *[df[c] if c in keep else df[c].cast("string").alias(c) for c in df.columns]
        )
