"""Run one job from the command line and store its result.

    python -m careatlas county_preparedness --data /data/landing --out /data/out/metrics
    python -m careatlas hha_zip_match_summary --data /data/landing --out qc.csv --format csv
    python -m careatlas --list

The job's rows are written as Parquet (default) or as one headed CSV file.
The session comes from ``spark-submit`` settings when run on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from careatlas.plans import analyses, jobs, refresh, scopes
from careatlas.session import build_session
from careatlas.sources.csv import write_csv
from careatlas.streaming import jobs as streams

MODULES = (jobs, scopes, analyses, refresh, streams)


def published_jobs() -> dict[str, object]:
    """Every public function of the plan modules that takes ``(spark, data_dir)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns_rows = sig.return_annotation in ("DataFrame", DataFrame)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns_rows:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="careatlas", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("--data", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="where to write the job's rows")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = published_jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.data or not args.out:
        parser.error("a known job, --data and --out are required")
    spark = build_session(f"careatlas-{args.job}")
    df = available[args.job](spark, args.data)
    if args.format == "csv":
        write_csv(df, args.out)
    else:
        df.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
