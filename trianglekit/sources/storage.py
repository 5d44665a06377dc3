"""Locations in the shared work folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, where jobs keep tables and state."""
    location = spark.conf.get("spark.checkpoint.dir", None)
    if not location:
        location = spark.sparkContext.getCheckpointDir()
    if not location:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: jobs write their tables and state there"
        )
    return location.rstrip("/")


def scratch_location(spark: SparkSession, kind: str) -> str:
    """A fresh, unused folder for one intermediate or output table."""
    return f"{work_dir(spark)}/trianglekit/{kind}/{uuid.uuid4().hex}"
