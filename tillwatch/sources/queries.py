"""Jobs that only read, repartition or write transactions, given a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.files import new_output_path
from tillwatch.sources import sinks
from tillwatch.sources.tables import HISTORY


def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction history with the record schema."""
    return HISTORY.read(spark, data_dir)


def repartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the transaction history round-robin into 16 partitions."""
    return HISTORY.read(spark, data_dir).repartition(sinks.DEFAULT_WRITE_PARTITIONS)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the transaction history."""
    return HISTORY.read(spark, data_dir).agg(F.count("*").alias("row_count"))


def write_chunked(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the transaction history as evenly sized files with a row limit per file."""
    output = output or new_output_path(spark, "chunked")
    return sinks.write_chunked(HISTORY.read(spark, data_dir), output).rows
