"""Session helpers: lineage cuts in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: a machine-local folder would not
    survive the loss of an executor.  A ``local[...]`` session, which runs on
    one machine anyway, gets a fresh scratch folder when none is named.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        conf = tempfile.mkdtemp(prefix="tillroll-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the checkpoint folder and
    read it back.

    Used where later steps must see exactly the same rows as an earlier pass
    (for example partition-local numbering), or where several outputs share
    one expensive input.  Unlike an eager RDD checkpoint, the frame is
    computed once, and the written table survives the loss of executors.
    """
    path = job_output_dir(df.sparkSession, label, parent_conf=None)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def job_output_dir(spark: SparkSession, label: str,
                   parent_conf: str | None = "spark.tillroll.output.dir") -> str:
    """A fresh folder for a job's stored output.

    The setting ``parent_conf`` names the parent when set; otherwise the
    session's checkpoint folder, which a cluster shares, is used.
    """
    parent = (spark.conf.get(parent_conf, None) if parent_conf else None) or ensure_checkpoint_dir(spark)
    return f"{parent.rstrip('/')}/tillroll-{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system Spark itself uses."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
