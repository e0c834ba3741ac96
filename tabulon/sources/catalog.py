"""Naming tables and rules for SQL users.

``register_tables`` makes the raw tables queryable by name, and
``register_functions`` defines the report rules as temporary SQL functions.
They are SQL-bodied functions, which Catalyst inlines into the plan like any
other expression, so SQL users get the same native speed as the DataFrame
API and no Python UDF is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulon.functions.rules import proficiency_sql
from tabulon.sources.tables import REPORT_TABLES, read_table

# Bodies of the SQL functions; they state the rules of tabulon.functions.rules in SQL.
SQL_FUNCTIONS = {
    "formFullName": (
        "first STRING, last STRING",
        "STRING",
        "concat('Mr.', substring(first, 1, 2), ' ', last)",
    ),
    "playerProficiency": (
        "medal STRING, age STRING",
        "STRING",
        proficiency_sql("medal", "age"),
    ),
    "isTempChange": (
        "target INT, actual INT",
        "INT",
        "CAST(abs(CAST(target AS BIGINT) - CAST(actual AS BIGINT)) > 5 AS INT)",
    ),
}


def register_tables(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register every raw table of ``tables_dir`` as a temporary view under its own name."""
    for name in REPORT_TABLES:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return list(REPORT_TABLES)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df


def register_functions(spark: SparkSession) -> list[str]:
    """Define the report rules as temporary SQL functions of this session."""
    for name, (params, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}"
        )
    return list(SQL_FUNCTIONS)
