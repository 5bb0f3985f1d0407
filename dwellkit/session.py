"""A SparkSession configured for dwellkit jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on or benefit from at any scale.
JOB_CONF = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target shuffle partition and file split sizes that fit executor memory;
    # AQE sizes reducers to the advisory size, so the partition count can stay
    # high on a large cluster without producing tiny tasks.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    # Dates and tick boundaries are UTC; pin the session zone for display too.
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "dwellkit",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with dwellkit's settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(JOB_CONF, **{"spark.sql.shuffle.partitions": str(shuffle_partitions)}, **(extra or {}))
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
