"""Where jobs keep state, and how iterative jobs cut their lineage.

Iterative jobs (graph searches, rank iterations) and stateful jobs (stream
checkpoints, versioned tables) need a folder that every executor can reach
and that survives a lost executor.  That folder is the session's
``spark.checkpoint.dir``, the shared location a cluster names for exactly
this; nothing here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Layout of the state that jobs keep under the checkpoint root; state of another layout is not read.
STATE_LAYOUT = 5


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: this job keeps state there"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for ``job`` over ``inputs`` under the checkpoint root.

    The same job over the same inputs gets the same folder, so a stopped job
    resumes from its state; other inputs get another folder.
    """
    digest = hashlib.sha256("\0".join(inputs).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/tabulon-state-{STATE_LAYOUT}/{job}/{digest}"


def data_version(spark: SparkSession, path: str) -> str:
    """Changes whenever the files at ``path`` do: a checksum of their names, sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    marks = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("mark"))
    return str(marks.agg(F.sum("mark"), F.count("*")).first())


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and start a fresh plan from it.

    Iterative jobs call this every round so that plans do not grow with the
    number of rounds, and so that a lost executor only recomputes one round.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)

