"""CSV reading and writing with the registry conventions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.text import NULL_TOKENS, null_tokens


def read_csv_strings(
    spark: SparkSession,
    path: str | list[str],
    na: tuple[str, ...] = NULL_TOKENS,
    multiline: bool = False,
    separator: str = ",",
) -> DataFrame:
    """A headed CSV with every column as text and the ``na`` tokens as NULL.

    Doubled quotes inside quoted fields are read as one quote. ``multiline``
    allows line breaks inside quoted fields; it stops Spark from splitting a
    file across tasks, so it is off unless the file needs it.
    """
    df = (
        spark.read.option("header", True)
        .option("sep", separator)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("inferSchema", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(path)
    )
    return df.select(*[null_tokens(df[c], na).alias(c) for c in df.columns])


def _bare(name: str) -> str:
    """A column name without case and punctuation: ``City/Town``, ``City Town`` and ``city_town`` are the same."""
    return re.sub(r"[^0-9a-z]", "", name.lower())


def read_delimited(spark: SparkSession, path: str, separator: str = ",", columns: Sequence[str] = ()) -> DataFrame:
    """Files as their publishers deliver them: one or many, each with its own header line.

    Every column is text, with the missing-value tokens as NULL. Values may hold separators, line
    breaks, backslashes and doubled quotes if they are quoted. Files may order their columns
    differently or lack some. Columns are named as in ``columns`` where only case and punctuation differ.

    Line breaks inside values keep Spark from splitting a file, so large tables should come as many files.
    Headers are found in one pass over the lines; they can't hold line breaks.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"))
    first = lines.groupBy("file").agg(F.min_by("value", "line").alias("header"))
    headers = [r.header for r in first.select("header").distinct().collect()]
    # Only if layouts differ must files be named one by one.
    paths = {headers[0]: path} if len(headers) == 1 else {
        r.header: r.files for r in first.groupBy("header").agg(F.collect_list("file").alias("files")).collect()}
    known = {_bare(c): c for c in columns}
    parts = []
    for header in sorted(paths):
        part = read_csv_strings(spark, paths[header], multiline=True, separator=separator)
        parts.append(part.toDF(*[known.get(_bare(c), c) for c in part.columns]))
    if not parts:
        raise ValueError(f"no file with a header line at {path}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV read back with inferred column types (reports, figures)."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", True)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a headed CSV with NULL as an empty field.

    ``single_file`` gathers the rows into one part file; it is meant for
    reports, whose size is bounded by the number of counties.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )
