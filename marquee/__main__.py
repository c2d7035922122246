"""Run one catalogue job from the command line.

    spark-submit --py-files marquee.zip -m marquee films.career_summary /data/catalogue \
        --param 'names=["sean connery"]' --out /data/reports/careers

The job is ``<module>.<function>`` under ``marquee.plans``; it is called with
the session, the catalogue folder and any ``--param name=<json value>``.
The result is written as Parquet to ``--out`` (a new folder), or its first
rows are printed with ``--show``.
"""

from __future__ import annotations

import argparse
import importlib
import json

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee")
    parser.add_argument("job", help="module.function under marquee.plans, e.g. films.career_summary")
    parser.add_argument("folder", help="catalogue folder: <table>.parquet files or published tables")
    parser.add_argument("--param", action="append", default=[], help="name=<json value>")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"marquee.plans.{module_name}"), function_name)
    params = {}
    for item in args.param:
        key, _, raw = item.partition("=")
        params[key] = json.loads(raw)

    spark = SparkSession.builder.appName(f"marquee {args.job}").getOrCreate()
    result = job(spark, args.folder, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
