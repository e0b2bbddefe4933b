"""Reading the job's input tables (Parquet, one folder or file per table)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ("forum_posts", "landed_posts", "post_labels", "coins", "price_responses", "landed_candles")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one input table; ``columns`` narrows the scan to what a job uses."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
