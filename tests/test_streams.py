"""Streams equal batch: many micro-batches, rows out of time order, a restart, a replayed batch."""

import os

import pyarrow.parquet as pq
import pytest

from shoppulse.plans import duckdb_sql
from shoppulse.sources.tables import stream_files
from shoppulse.streaming import cdc, ingest
from tests.compare import assert_same, duck, duck_rows, spark_rows
from tests.conftest import tables_dir

SCALE = "sf0.01"


def land(table: str, folder: str, parts: int, seed: int = 7, scale: str = SCALE):
    """Split a table into files whose order mixes early and late rows."""
    t = pq.read_table(os.path.join(tables_dir(scale), f"{table}.parquet"))
    n = t.num_rows
    # Interleave: file k gets rows k, k+parts, ... so every file spans the whole time range.
    import numpy as np

    idx = np.arange(n)
    rng = np.random.default_rng(seed)
    rng.shuffle(idx)
    chunks = np.array_split(idx, parts)
    paths = []
    for k, c in enumerate(chunks):
        p = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(t.take(sorted(c)), p)
        paths.append(p)
    return paths


def run_in_two_phases(spark, scratch, table, job, parts=6, scale=SCALE, **kw):
    landing = os.path.join(scratch, "landing")
    staged = os.path.join(scratch, "staged")
    os.makedirs(landing)
    os.makedirs(staged)
    files = land(table, staged, parts, scale=scale)
    root = os.path.join(scratch, "out")
    half = len(files) // 2
    for i, f in enumerate(files[:half]):
        os.rename(f, os.path.join(landing, os.path.basename(f)))
    job.run(spark, stream_files(spark, landing, table, max_files_per_trigger=1), root, **kw)
    for f in files[half:]:
        os.rename(f, os.path.join(landing, os.path.basename(f)))
    # A new query on the same checkpoint: a restart that continues where it stopped.
    job.run(spark, stream_files(spark, landing, table, max_files_per_trigger=1), root, **kw)
    return root


def expect(name, scale=SCALE):
    return duck_rows(duck(tables_dir(scale)), duckdb_sql(name))


def test_ingest_stream_matches_batch(spark, scratch_dir):
    import json

    from shoppulse.plans.ingest import stamp_ingest_time, route_by_log_type

    root = run_in_two_phases(spark, scratch_dir, "log_lines", ingest)
    got = {r.line_id: (r.topic, json.loads(r.value)) for r in ingest.read_routed(spark, root).collect()}
    base = tables_dir(SCALE)
    topics = {r.line_id: r.topic for r in route_by_log_type(spark, base).collect()}
    values = {r.line_id: json.loads(r.value) for r in stamp_ingest_time(spark, base).collect()}
    assert got == {k: (topics[k], values[k]) for k in topics}
    rejected = ingest.read_rejects(spark, root).count()
    total = pq.read_metadata(os.path.join(base, "log_lines.parquet")).num_rows
    assert rejected + len(got) == total


def test_relay_stream_sends_each_row_once(spark, scratch_dir):
    import json

    root = run_in_two_phases(spark, scratch_dir, "change_feed", cdc, parts=8)
    got = [(r.feed_id, r.row_index, json.loads(r.value)) for r in cdc.read_messages(spark, root).collect()]
    keys = [(f, i) for f, i, _ in got]
    assert len(keys) == len(set(keys))
    con = duck(tables_dir(SCALE))
    want = con.execute(
        """SELECT DISTINCT ON (feed_id) feed_id, row_data FROM change_feed
           WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb' AND table_name = 'order_info' AND event_type = 'INSERT'"""
    ).fetchall()
    expected = {(f, i + 1): dict(m) for f, rows in want for i, m in enumerate(rows or [])}
    assert {(f, i): v for f, i, v in got} == expected


def test_session_stream_many_batches_and_restart(spark, scratch_dir):
    from shoppulse.streaming import sessions

    root = run_in_two_phases(spark, scratch_dir, "app_actions", sessions, parts=5)
    assert_same(spark_rows(sessions.read_sessions(spark, root)), expect("device_sessions"))


def test_topic_files_round_trip(spark, scratch_dir):
    import json

    from shoppulse.sources.tables import stream_table, text_stream

    root = os.path.join(scratch_dir, "ingest")
    ingest.run(spark, stream_table(spark, tables_dir("sf0.001"), "log_lines"), root)
    routed = {(r.topic, json.dumps(json.loads(r.value), sort_keys=True)) for r in ingest.read_routed(spark, root).collect()}
    topics = spark.read.text(ingest.IngestPaths(root).topics).collect()
    back = {(r.topic, json.dumps(json.loads(r.value), sort_keys=True)) for r in topics}
    assert back == routed and len(topics) == len(routed)
    # The same folder is a topic for a downstream stream.
    seen = []
    q = (
        text_stream(spark, os.path.join(ingest.IngestPaths(root).topics, "batch_id=0", "topic=startup"))
        .writeStream.foreachBatch(lambda df, bid: seen.append(df.count()))
        .option("checkpointLocation", os.path.join(scratch_dir, "ck"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    assert sum(seen) == sum(1 for t, _ in routed if t == "startup")


def test_retry_after_a_crash_mid_overwrite_reapplies_the_staged_merge(spark, scratch_dir):
    import shutil

    from shoppulse.sources.sinks import merge_partitioned

    table = os.path.join(scratch_dir, "t")
    first = spark.createDataFrame([("a", 1, "d1"), ("b", 2, "d1"), ("c", 3, "d2")], "k string, v long, d string")
    merge_partitioned(spark, first, table, ["k"], "d", ["v"])
    batch = spark.createDataFrame([("a", 0, "d1"), ("e", 5, "d2")], "k string, v long, d string")
    merge_partitioned(spark, batch, table, ["k"], "d", ["v"], staging_key="batch_7")
    after = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    # Simulate a crash during the overwrite: the staging copy survives and one day is lost.
    # (The lost folder is made up for the test by removing what the merge wrote.)
    staged = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    spark.createDataFrame([("a", 0, "d1"), ("b", 2, "d1"), ("c", 3, "d2"), ("e", 5, "d2")], "k string, v long, d string") \
        .write.mode("overwrite").partitionBy("d").parquet(table + "_staging/batch_7")
    shutil.rmtree(os.path.join(table, "d=d2"))
    merge_partitioned(spark, batch, table, ["k"], "d", ["v"], staging_key="batch_7")
    assert sorted(tuple(r) for r in spark.read.parquet(table).collect()) == after == staged
    assert after == [("a", 0, "d1"), ("b", 2, "d1"), ("c", 3, "d2"), ("e", 5, "d2")]
