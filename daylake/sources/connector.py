"""Document-store collections read through a Spark connector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scan_connector(spark: SparkSession, fmt: str, options: dict, schema: StructType | None = None) -> DataFrame:
    """Read a collection through connector `fmt` (such as `mongodb`), with the collection's schema when given."""
    reader = spark.read.format(fmt).options(**options)
    return (reader.schema(schema) if schema is not None else reader).load()
