r"""Run one job over a landing folder from the command line.

    python -m callscope plans.churn.churn_counts_job /data/landing --show 20
    spark-submit --py-files callscope.zip --conf spark.checkpoint.dir=hdfs:///shared/ck \
        callscope/__main__.py plans.charges.charge_bands_job s3a://telecom/landing --out s3a://telecom/reports/bands

JOB is the dotted path of a ``*_job(spark, folder)`` function inside the package. Without
``--out`` the first rows are shown; with it the whole result is written as parquet or CSV.
Streaming and table jobs keep their checkpoints and tables under ``spark.checkpoint.dir``, in a new
folder for each run. With ``--space`` they keep them in a folder of your choice, and running the same
command again continues where it stopped:

    python -m callscope streaming.refresh.results_refresh_job /data/landing --space hdfs:///shared/usage
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from callscope.workspace import SPACE_SETTING


def resolve(job: str):
    """The ``*_job`` function named by a dotted path inside the package."""
    module, _, name = job.rpartition(".")
    if not module or not name.endswith("_job"):
        raise SystemExit(f"not a job path: {job!r} (expected e.g. plans.churn.churn_counts_job)")
    return getattr(importlib.import_module(f"callscope.{module}"), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="callscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="dotted path of a *_job function, e.g. plans.charges.charge_bands_job")
    parser.add_argument("landing", help="folder holding call_msgs.parquet, charge_msgs.parquet, ...")
    parser.add_argument("--out", help="write the whole result here instead of showing it")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--space", help="shared folder in which the job's checkpoints and tables stay from run to run")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"callscope {args.job}").getOrCreate()
    if args.space:
        spark.conf.set(SPACE_SETTING, args.space)
    result = job(spark, args.landing)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
