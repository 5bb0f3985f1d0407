"""Intermediate tables that are written once and read by several later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dwellkit.sources.versioned import new_run_dir

#: Makes Spark delete the shuffle files of a query when it ends, rather than when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: The most bytes that a Python worker is sent at once.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

#: Parquet looks at its buffers only every hundred rows, which may be gigabytes if each row holds megabytes.
LARGE_ROWS = {
    "parquet.block.size": str(32 << 20),
    "parquet.block.size.row.check.min": "1",
    "parquet.block.size.row.check.max": "1",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def staged(df: DataFrame, name: str, codec: str | None = None, batch_bytes: int | None = None, large_rows: bool = False) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then share one computation, and a lost executor costs only its
    running tasks. The files stay until the work folder is cleaned; the shuffle files
    behind them are no longer needed and go at once. ``codec`` names another compression
    than the session's, and ``batch_bytes`` bounds what Python workers are sent at once, for tables of large rows.
    ``large_rows`` keeps few rows in memory, both here and when the table is read.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    wanted = {FREE_SHUFFLES: "true"} | ({BATCH_BYTES: str(batch_bytes)} if batch_bytes else {})
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        df.write.options(**(LARGE_ROWS if large_rows else {})).parquet(path, compression=codec)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)
