"""Run one job from the command line.

    spark-submit -m tablewash people.person_cleanse_accepted /data/tables --output /data/out/accepted

The job is named ``<module>.<function>`` from ``tablewash.plans``; it reads
its input tables from the given folder.  The result is written as Parquet to
``--output`` (replacing it, staged) or, without ``--output``, its row count is
printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tablewash.sinks.tables import write_truncate


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and write or count its result."""
    parser = argparse.ArgumentParser(prog="tablewash", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> in tablewash.plans, e.g. people.person_cleanse_accepted")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tablewash.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"tablewash {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = job(spark, args.data_dir)
    if args.output:
        write_truncate(result, args.output)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
