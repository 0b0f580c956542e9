"""Run one job from the command line.

    python -m stockwise kpi.supplier_on_time_pct /data/feeds
    python -m stockwise study.box_plot_summaries /data/feeds --out /data/reports/box

The job is named as ``<module>.<function>`` under ``stockwise.plans`` (or
``streaming.jobs.<function>``). Without ``--out`` the first rows are printed;
with it the result is written as Parquet to a new folder at that path.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, func = name.rpartition(".")
    package = "stockwise." + (module if module.startswith("streaming") else "plans." + module)
    return getattr(importlib.import_module(package), func)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m stockwise", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="module.function, for example kpi.order_fill_rate")
    parser.add_argument("feeds", help="folder holding <feed>.parquet for the seven feeds")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"stockwise {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.feeds)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
