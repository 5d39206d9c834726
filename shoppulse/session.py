"""Session-level helpers: shared work folders and file-system access.

Jobs that write tables or cut lineage use the shared folder the cluster names
in ``spark.checkpoint.dir``. Only when that setting is absent on a local
master (tests, a laptop) does the library create a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set for this session if absent on a local master."""
    d = spark.conf.get(CHECKPOINT_CONF, None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        d = tempfile.mkdtemp(prefix="shoppulse-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/shoppulse/{name}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def with_scheme(spark: SparkSession, path: str) -> str:
    """A path with the scheme and host of its file system, as readers outside Spark need it."""
    fs, p = _fs(spark, path)
    whole = fs.makeQualified(p).toString()
    return whole.replace("file:/", "file:///", 1) if whole.startswith("file:/") and not whole.startswith("file://") else whole


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    """The whole text of a small file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file that readers see whole or not at all."""
    fs, p = _fs(spark, path)
    _, hidden = _fs(spark, f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}")
    stream = fs.create(hidden)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(hidden, p):
        raise RuntimeError(f"{path} exists or cannot be written")


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that this run created itself."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


# Session settings for large clusters: adaptive execution re-plans joins and
# partition counts from measured sizes, splits skewed join partitions, and
# sizes shuffle partitions to about 256 MB so tasks fit executor memory.
LARGE_CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(builder, overrides: dict | None = None):
    """Apply LARGE_CLUSTER_CONF (and overrides) to a SparkSession builder."""
    for k, v in {**LARGE_CLUSTER_CONF, **(overrides or {})}.items():
        builder = builder.config(k, v)
    return builder
