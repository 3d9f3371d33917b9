"""Run one job and write its result.

    python -m cardwatch.cli plans.payments:card_velocity_job /data/tables /data/out/card_velocity

The job is named as ``module:function`` below the ``cardwatch`` package; it
is called with the session and the input folder and its result is written
as Parquet (or CSV with ``--format csv``). ``--master`` starts a local
session; without it the job runs in the session of the cluster it was
submitted to, with the recommended cluster settings applied.
"""

from __future__ import annotations

import argparse
import importlib


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write its result."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function below cardwatch, e.g. plans.fraud_dataset:fraud_dataset_job")
    parser.add_argument("data_dir", help="folder with the source tables")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", help="run locally, e.g. local[8]")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from cardwatch.session import apply_cluster_conf, local_session

    if args.master:
        cores = args.master.strip("local[]") or "8"
        spark = local_session(cores=int(cores) if cores.isdigit() else 8)
    else:
        spark = SparkSession.builder.getOrCreate()
        apply_cluster_conf(spark)
    module_name, func_name = args.job.split(":")
    job = getattr(importlib.import_module(f"cardwatch.{module_name}"), func_name)
    writer = job(spark, args.data_dir).write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
