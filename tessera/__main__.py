"""Run one job from the command line and print or store its result.

    python -m tessera traffic.top_plates /data/tables
    python -m tessera recommend.item_cf /data/tables --out /data/out/item_cf --master local[8]

The job is ``<module>.<function>`` of ``tessera.plans``, called as ``job(spark, folder)``.
"""

from __future__ import annotations

import argparse
import importlib

from tessera.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function of tessera.plans, such as traffic.top_plates")
    parser.add_argument("data_dir", help="folder holding <table>.parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of printing it")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=8)
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    module_name, function_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"tessera.plans.{module_name}"), function_name)
    spark = build_session(args.master, "tessera", args.shuffle_partitions)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
