"""Session defaults and the shared storage location for saved tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every job here relies on: adaptive execution re-plans joins from
# runtime sizes and splits skewed shuffle partitions; UTC keeps dates stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "strata",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        # Local mode runs every task in the driver's JVM.
        conf["spark.driver.memory"] = "8g"
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def storage_root(spark: SparkSession) -> str:
    """The shared folder for saved copies, checkpoints and target tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which every
    executor can reach.  Only a local-mode session without that setting gets a
    fresh private temporary folder, which then also serves as checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = _LOCAL_ROOTS.get(sc.applicationId)
        if root is None:
            root = tempfile.mkdtemp(prefix="strata-")
            _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def materialize(df):
    """Cut the lineage of a frame that several jobs read: write it as Parquet to a new
    folder under the shared storage root and read it back.  Later jobs then prune
    columns and push filters into the scan instead of recomputing the frame, and
    losing an executor afterwards costs no recomputation."""
    spark = df.sparkSession
    path = run_folder(spark, "stage")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep_table(df, name: str) -> str:
    """Append a small result that outlives the job, such as fitted centroids or error figures, to the
    table ``kept/<name>`` under the storage root, with the time it was ``saved_at``."""
    path = f"{storage_root(df.sparkSession)}/kept/{name}"
    df.withColumn("saved_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(path)
    return path


def kept_table(spark: SparkSession, name: str):
    """The rows that ``keep_table`` saved last under ``name``."""
    rows = spark.read.parquet(f"{storage_root(spark)}/kept/{name}")
    latest = rows.agg(F.max("saved_at")).first()[0]
    return rows.where(F.col("saved_at") == F.lit(latest)).drop("saved_at")
