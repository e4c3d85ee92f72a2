"""Readers and writers: the input tables, stored stages, caches and CSV reports."""

from careatlas.sources.csv import read_csv_inferred, read_csv_strings, read_delimited, write_csv
from careatlas.sources.store import StageStore, default_store_root, path_complete
from careatlas.sources.tables import TableSet

__all__ = [
    "StageStore",
    "TableSet",
    "default_store_root",
    "path_complete",
    "read_csv_inferred",
    "read_csv_strings",
    "read_delimited",
    "write_csv",
]
