"""Helpers shared by the report modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulon.operators.lineage import job_folder
from tabulon.sources.sinks import new_folder_name, write_table


def finish(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Return ``df``, or write it as table ``name`` under ``output_dir`` and return the written table."""
    if output_dir is None:
        return df
    return write_table(df, f"{output_dir.rstrip('/')}/{name}")


def run_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A new folder under the checkpoint folder for the tables of one run of ``job``."""
    return f"{job_folder(spark, job, tables_dir)}/{new_folder_name('run')}"
