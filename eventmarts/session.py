"""Session settings and the shared storage locations a job writes to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit the marts at any scale: adaptive execution re-plans joins
# (broadcasting sides that turn out small), coalesces small shuffle partitions
# and splits skewed ones, and the session runs in UTC so dates of timestamps
# never move.  Shuffles start with many partitions and are coalesced towards
# the advisory size, so a partition fits in executor memory at any data size.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def cluster_conf(executors: int, cores_per_executor: int, input_bytes: int) -> dict[str, str]:
    """Settings sized for a cluster and an input volume.

    Input splits of 512 MiB keep the task count of a 100 TB scan near
    200,000; the initial shuffle partition count gives every core several
    tasks and at most about 1 GiB per partition before adaptive coalescing.
    """
    cores = max(1, executors * cores_per_executor)
    per_gib = max(1, input_bytes // (1 << 30))
    return {
        "spark.sql.files.maxPartitionBytes": str(512 << 20),
        "spark.sql.shuffle.partitions": str(max(cores * 3, per_gib)),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(max(cores * 3, per_gib)),
    }


LAKE_ROOT_KEY = "spark.eventmarts.lake.root"

# Version of the stored layout (marts, stream checkpoints, markers); a new
# layout starts from a fresh lake folder instead of reading incompatible state.
LAYOUT_VERSION = "v2"


def build_session(master: str | None = None, app_name: str = "eventmarts", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session may lack one; it then gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="eventmarts-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def lake_root(spark: SparkSession, source: str) -> str:
    """Where jobs over the tables in ``source`` keep their marts.

    ``spark.eventmarts.lake.root`` names it; otherwise it lies under the
    checkpoint folder, one sub-folder per source so that sources never mix.
    """
    base = spark.conf.get(LAKE_ROOT_KEY, None) or os.path.join(checkpoint_dir(spark), f"eventmarts-lake-{LAYOUT_VERSION}")
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return os.path.join(base, f"{os.path.basename(os.path.normpath(source))}-{tag}")


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the frame only once
    (an eager reliable checkpoint computes it twice: once to count, once to
    save) and stores it columnar.  The files survive lost executors; they live
    under ``eventmarts-stages`` in the checkpoint folder, which can be cleared
    once the job that made them has finished.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "eventmarts-stages", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)
