"""Sinks: keyed merges into date-partitioned Parquet tables, batch folders, topics.

Plain Parquet has no MERGE, so a merge reads only the partitions a batch
touches, unions the batch, keeps one row per key, writes the result to a
staging folder and then overwrites just those partitions. Replaying a batch
gives the same table, which makes foreachBatch writers safe to retry. It
assumes a single writer per table; readers may see a partition being replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.session import path_exists, remove_own_dir


def keep_one_per_key(df: DataFrame, keys, order_cols, latest: bool = False) -> DataFrame:
    """One row per key: the smallest (or, with latest, the largest) by order_cols.

    Remaining columns break ties (nulls first), so the choice is deterministic.
    The aggregation is partial, so a hot key is combined map-side.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    ordered = list(order_cols) + [c for c in others if c not in order_cols]
    pick = (F.max if latest else F.min)(F.struct(*ordered)).alias("_row")
    out = df.groupBy(*keys).agg(pick)
    return out.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)


def touched_partitions(df: DataFrame, partition_col: str) -> list:
    """Distinct partition values of a batch (a handful of dates), for pruning."""
    return [r[0] for r in df.select(partition_col).distinct().collect()]


def read_partitions(spark: SparkSession, path: str, schema, partition_col: str, values) -> DataFrame | None:
    """Rows of the given partitions of a stored table, or None if it does not exist yet."""
    if not values or not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path).where(F.col(partition_col).isin(list(values)))


def cluster_by_partition(df: DataFrame, partition_col: str) -> DataFrame:
    """Rows of one table partition together, split over several tasks where a partition is large."""
    return df.hint("rebalance", partition_col)


def overwrite_partitions(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_col: str,
    staged: bool = True,
    options: dict | None = None,
    staging_key: str | None = None,
) -> set | None:
    """Replace the partitions present in df; returns the values written when staged.

    When df was computed from the same table (staged), it is first written to
    a staging folder, which breaks the read-then-overwrite cycle on one path.
    With a staging_key (a micro-batch id), a retry after a crash between the
    staging write and the end of the overwrite re-applies the completed staging
    copy instead of recomputing from a partly replaced table.
    """
    source = cluster_by_partition(df, partition_col)
    staging = None
    written = None
    if staged:
        staging = f"{path.rstrip('/')}_staging/{staging_key or uuid.uuid4().hex}"
        if not (staging_key and path_exists(spark, f"{staging}/_SUCCESS")):
            source.write.mode("overwrite").partitionBy(partition_col).parquet(staging)
        source = spark.read.schema(df.schema).parquet(staging)
        written = set(touched_partitions(source, partition_col))
    (
        source.write.mode("overwrite")
        .options(**(options or {}))
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    if staging:
        remove_own_dir(spark, staging)
    return written


def clear_partitions(spark: SparkSession, path: str, schema, partition_col: str, values) -> None:
    """Empty the given partitions of a stored table with Spark's static partition overwrite.

    A dynamic overwrite cannot empty a partition (no rows, nothing replaced), so
    the table is attached as a temporary external table and each partition is
    overwritten with zero rows; dropping the external table keeps the data.
    """
    if not values:
        return
    name = f"shoppulse_clear_{uuid.uuid4().hex[:12]}"
    data_cols = [f for f in schema.fields if f.name != partition_col]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    empty = f"{name}_empty"
    spark.createDataFrame([], T.StructType(data_cols)).createOrReplaceTempView(empty)
    spark.sql(
        f"CREATE TABLE {name} ({ddl}, `{partition_col}` STRING) USING parquet "
        f"PARTITIONED BY (`{partition_col}`) LOCATION '{path}'"
    )
    try:
        cols = ", ".join(f"`{f.name}`" for f in data_cols)
        for v in values:
            literal = str(v).replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (`{partition_col}` = '{literal}')")
            spark.sql(f"INSERT OVERWRITE {name} PARTITION (`{partition_col}` = '{literal}') SELECT {cols} FROM {empty}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(empty)


def merge_partitioned(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    keys,
    partition_col: str,
    order_cols,
    latest: bool = False,
    extra_partitions=(),
    partitions=None,
    options: dict | None = None,
    staging_key: str | None = None,
) -> list:
    """Upsert rows into a partitioned table: per key the smallest (or latest) row wins.

    Only the partitions the batch holds, plus extra_partitions (where older
    versions of its keys live), are read and rewritten. An empty batch writes
    nothing. partitions, when the caller already knows them, lists the
    partition values the batch holds; options go to the Parquet writer.
    Returns the partitions rewritten.
    """
    updates = updates.persist()
    try:
        held = touched_partitions(updates, partition_col) if partitions is None else partitions
        parts = sorted(set(held) | set(extra_partitions))
        if not parts:
            return []
        existing = read_partitions(spark, path, updates.schema, partition_col, parts)
        combined = updates if existing is None else existing.unionByName(updates)
        merged = keep_one_per_key(combined, keys, order_cols, latest=latest)
        written = overwrite_partitions(
            spark, merged, path, partition_col, staged=existing is not None, options=options, staging_key=staging_key
        )
        if written is not None and extra_partitions:
            # A key that moved can leave its old partition with no rows.
            clear_partitions(spark, path, updates.schema, partition_col, [p for p in parts if p not in written])
        return parts
    finally:
        updates.unpersist()


def replace_keys(
    spark: SparkSession,
    replaced: DataFrame,
    rows: DataFrame,
    path: str,
    keys,
    partition_col: str,
    staging_key: str | None = None,
) -> list:
    """Drop every stored row whose key is in replaced, then add rows.

    replaced carries the keys and their partition; a key may end with no row.
    """
    parts = sorted(
        set(touched_partitions(replaced, partition_col)) | set(touched_partitions(rows, partition_col))
    )
    if not parts:
        return []
    existing = read_partitions(spark, path, rows.schema, partition_col, parts)
    kept = rows if existing is None else existing.join(replaced.select(*keys).distinct(), list(keys), "left_anti").unionByName(rows)
    written = overwrite_partitions(spark, kept, path, partition_col, staged=existing is not None, staging_key=staging_key)
    if written is not None:
        # Replacing keys can leave a partition with no rows at all.
        clear_partitions(spark, path, rows.schema, partition_col, [p for p in parts if p not in written])
    return parts


def write_batch_folder(df: DataFrame, path: str, batch_id: int, partition_col: str | None = None) -> None:
    """Write one micro-batch's rows to their own folder; a retry overwrites the same folder."""
    w = df.write.mode("overwrite")
    if partition_col:
        w = w.partitionBy(partition_col)
    w.parquet(f"{path.rstrip('/')}/batch_id={int(batch_id)}")


def write_topic_files(df: DataFrame, path: str, batch_id: int, topic_col: str = "topic", value_col: str = "value") -> None:
    """Offline topic sink: each message's text in a folder per topic, one folder per batch."""
    (
        df.select(F.col(topic_col).alias("topic"), F.col(value_col).alias("value"))
        .write.mode("overwrite")
        .partitionBy("topic")
        .text(f"{path.rstrip('/')}/batch_id={int(batch_id)}")
    )


def kafka_sink(stream: DataFrame, bootstrap_servers: str, checkpoint: str, topic_col: str = "topic", value_col: str = "value"):
    """Publish a stream of (topic, value) rows to Kafka, unkeyed; needs the Kafka connector.

    Offsets of the source and the sink's progress live in the checkpoint, so a
    restart resumes without re-reading committed input.
    """
    return (
        stream.select(F.col(topic_col).alias("topic"), F.col(value_col).cast("string").alias("value"))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint)
        .start()
    )
