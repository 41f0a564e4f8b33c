"""Run one job over a data folder: ``python -m quarry <job> <data_dir> [<output_dir>]``.

``<job>`` is a job function of ``quarry.plans`` (for example ``transactions.customer_metrics`` or
``catalog.top_genres``). Its result is written as Parquet to ``<output_dir>`` when given, or else
its first rows are printed. The session is taken from the environment (``spark-submit`` or a
local default); it must name ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import importlib
import sys

from pyspark.sql import SparkSession


def main(argv: list[str]) -> int:
    if len(argv) not in (2, 3) or "." not in argv[0]:
        print(__doc__)
        return 2
    module_name, job_name = argv[0].rsplit(".", 1)
    job = getattr(importlib.import_module(f"quarry.plans.{module_name}"), job_name)
    spark = SparkSession.builder.appName(f"quarry {argv[0]}").getOrCreate()
    result = job(spark, argv[1])
    if len(argv) == 3:
        result.write.mode("errorifexists").parquet(argv[2])
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
