"""Where jobs put the folders they write.

Jobs that write intermediate or published tables place them below the shared folder named by the
session setting ``spark.checkpoint.dir``, which on a cluster points at storage every executor can
reach. Each run takes a fresh sub-folder for what it stores on the way, so a rerun never reads a
half-written folder of an earlier one. Files that others fetch after every run have a fixed place, where a run
replaces the ones before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises if the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/quarry/{job}/{uuid.uuid4().hex}"


def published_path(spark: SparkSession, job: str, name: str) -> str:
    """Where ``job`` publishes ``name``: the same place in every run, so that a rerun replaces it."""
    return f"{shared_root(spark)}/quarry/published/{job}/{name}"
