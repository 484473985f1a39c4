"""Session defaults, table access and the shared work folder.

Jobs that must write (exports, model files, streaming checkpoints) put their
output under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder is shared storage on a cluster, so a job never writes to a
machine-local temporary folder.  Each run takes a fresh sub-folder, so reruns
never overwrite a path that a plan is still reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around.  Correctness never depends on them;
# they decide the physical plan (adaptive re-planning, skew splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "requestscope",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def table_path(tables_dir: str, name: str) -> str:
    """Location of one named Parquet table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint folder.

    When the session names none, the warehouse folder (also shared storage on
    a cluster) hosts it and becomes the checkpoint folder as well.
    """
    sc = spark.sparkContext
    # The configured folder, not the per-application sub-folder Spark adds to
    # it, so artefacts saved by one application are found by the next.
    root = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None) \
        or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_requestscope_checkpoints"
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for one run of one job."""
    return f"{work_root(spark)}/requestscope/{purpose}/{uuid.uuid4().hex}"


def stable_work_dir(spark: SparkSession, purpose: str, key: str) -> str:
    """A folder that is the same for every run with the same key.

    Used for artefacts that later runs reuse, such as saved models trained
    from a given tables folder.
    """
    digest = uuid.uuid5(uuid.NAMESPACE_URL, key).hex
    return f"{work_root(spark)}/requestscope/{purpose}/{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker file (e.g. a day's completion flag)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def move_new(spark: SparkSession, source: str, target: str) -> bool:
    """Move a file to a place that is still free; False if something lies there already."""
    jvm = spark.sparkContext._jvm
    old, new = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    fs = new.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(new.getParent())
    return not fs.exists(new) and bool(fs.rename(old, new))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))
