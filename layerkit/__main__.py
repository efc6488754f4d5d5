"""Run one job from the command line and write its result.

    python -m layerkit layerkit.plans.layers:silver_build /data/feed --out /data/out/silver
    python -m layerkit layerkit.plans.directory:top_states /data/feed --show 10

The job is named by its import path (``module:function``); it receives the
session and the tables folder. The result is written with ``--format``
(Parquet by default) to ``--out``, or ``--show`` prints its first rows.
"""

from __future__ import annotations

import argparse
import importlib


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m layerkit", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="module:function of the job, e.g. layerkit.plans.layers:gold_build")
    parser.add_argument("tables_dir", help="folder holding the feed's tables as <name>.parquet")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="errorifexists", help="save mode for --out (default errorifexists)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)

    module, _, name = args.job.partition(":")
    job = getattr(importlib.import_module(module), name)

    from pyspark.sql import SparkSession

    spark = (SparkSession.builder.appName(f"layerkit {name}")
             .config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate())
    result = job(spark, args.tables_dir)
    if args.show:
        result.show(args.show, truncate=False)
    elif args.out:
        result.write.format(args.format).mode(args.mode).save(args.out)
    else:
        parser.error("give --out or --show")


if __name__ == "__main__":
    main()
