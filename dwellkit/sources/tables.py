"""Parquet tables under one base folder, read with declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from dwellkit.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``.

    Tables with a declared schema are read with it, so column types never
    depend on the files found; the Parquet scan still prunes columns and
    pushes filters down.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
