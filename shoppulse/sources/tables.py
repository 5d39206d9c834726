"""Read the shop tables with declared schemas, as batch or as stream.

A table is ``<tables_dir>/<name>.parquet``: one Parquet file or a folder of
them. Readers select columns early so that the scan reads only what a job
uses, and filters written on raw columns reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse import schemas
from shoppulse.session import is_directory


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns=None) -> DataFrame:
    """Batch read of a shop table with its declared schema."""
    df = spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of a shop table's files with its declared schema.

    New files landing in the table's folder arrive as new micro-batches. A
    table stored as a single file is streamed from its folder with a file-name
    filter, since a file stream source needs a folder.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))


def stream_files(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of every Parquet file in a landing folder, read with a table's schema."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to one topic and return its values as text (column ``value``).

    Needs the Kafka connector on the classpath; offsets are tracked in the
    streaming checkpoint rather than auto-committed.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
        .selectExpr("CAST(value AS STRING) AS value")
    )


def text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Lines landing in a folder as a stream of ``value`` strings: the offline topic."""
    return spark.readStream.text(folder)
