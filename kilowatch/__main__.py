"""Run one job over a folder of input tables.

    python -m kilowatch JOB DATA_DIR [--output PATH] [--format parquet|csv] [--show N]

Without --output the first rows are printed.  An existing --output path is
never replaced: the run fails instead.  Spark settings come from the
usual places (spark-submit options, spark-defaults.conf); set
spark.checkpoint.dir to a shared folder when running on a cluster.
"""

from __future__ import annotations

import argparse
import sys


def main(argv=None) -> int:
    from kilowatch.jobs import JOBS

    parser = argparse.ArgumentParser(prog="python -m kilowatch")
    parser.add_argument("job", choices=sorted(JOBS), metavar="JOB",
                        help="one of: " + ", ".join(sorted(JOBS)))
    parser.add_argument("data_dir")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"kilowatch {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
