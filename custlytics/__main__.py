"""Command line: list the jobs, or run one and show or save its result.

    python -m custlytics list
    python -m custlytics run web_product_funnel s3a://bucket/shop/ [--rows 50] [--out PATH]
    python -m custlytics explain web_product_funnel s3a://bucket/shop/

Under spark-submit the session takes its master and settings from the
submit command; jobs that write tables need ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from custlytics.catalog import job, jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="custlytics")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a data folder")
    run.add_argument("name")
    run.add_argument("data_dir")
    run.add_argument("--rows", type=int, default=20, help="rows to show")
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    explain = sub.add_parser(
        "explain", help="print the physical plan of a job's result (jobs that write tables still write them)"
    )
    explain.add_argument("name")
    explain.add_argument("data_dir")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            summary = " ".join((inspect.getdoc(fn) or "").split("\n\n")[0].split())
            print(f"{name:34s} {summary}")
        return
    spark = SparkSession.builder.appName(f"custlytics-{args.name}").getOrCreate()
    result = job(args.name)(spark, args.data_dir)
    if args.command == "explain":
        result.explain("formatted")
    elif args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
