"""Run one job from the command line.

    python -m tidepool access.group_sum /data/tables --out /data/results/group_sum
    python -m tidepool app.os_user_count /data/tables --show 20

The job is ``<module>.<function>`` under ``tidepool.plans``; its result is written as Parquet to
``--out`` or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import importlib


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write or print its result."""
    parser = argparse.ArgumentParser(prog="tidepool", description="Run one tidepool job over a folder of tables.")
    parser.add_argument("job", help="<module>.<function> under tidepool.plans, e.g. access.group_sum")
    parser.add_argument("folder", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet (replacing what is there)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default=None, help="Spark master; the cluster default when omitted")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tidepool.plans.{module_name}"), function_name)

    from pyspark.sql import SparkSession

    from tidepool.session import DEFAULT_CONF
    builder = SparkSession.builder.appName(f"tidepool {args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
