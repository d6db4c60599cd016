"""Session settings and the shared workspace for job outputs.

Jobs that write tables, topic folders, models or streaming checkpoints put
them under the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be on shared storage (HDFS, S3, a network mount) so that every
executor, and a restarted driver, sees the same files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. AQE coalesces small shuffle partitions
# and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "smogwatch",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required. A local session (one machine, as
    in tests) without it gets a fresh scratch folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
        root = tempfile.mkdtemp(prefix="smogwatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df):
    """``df.checkpoint()`` into the shared checkpoint folder (set up if needed)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared workspace."""
    return f"{checkpoint_root(spark)}/smogwatch/{job}/run-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table of the landed data set."""
    return spark.read.parquet(table_path(tables_dir, name))


def materialize(df, path: str, partition_by: list[str] | None = None):
    """Write ``df`` as Parquet to ``path`` and read it back.

    Used to cut long lineages (instead of local checkpoints, which are lost
    with an executor) and to make each result a stable, re-readable table.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # Read with the written schema: an empty partitioned result has no data
    # files to infer it from.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
