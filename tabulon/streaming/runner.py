"""Running a streaming query until the files present now are processed.

Every stream job here reads parquet files as they arrive in a folder, keeps
its progress (and any aggregation state) in a checkpoint folder, and writes
each micro-batch through ``foreachBatch`` into versioned tables keyed by the
batch id.  If the job stops after writing a batch but before recording it in
the checkpoint, Spark replays that batch on restart; the replay is committed
under the same batch id and replaces the earlier attempt for readers, so
nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def arrivals(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream of the rows of parquet files landing in ``source_dir``, a few files per batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def run_until_caught_up(
    stream: DataFrame,
    checkpoint: str,
    handle_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    name: str | None = None,
) -> None:
    """Process everything available now, batch by batch, then stop.

    Progress and state live in ``checkpoint``: running again continues with
    the files that arrived since, and a stopped run resumes without
    processing any file twice.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle_batch)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
