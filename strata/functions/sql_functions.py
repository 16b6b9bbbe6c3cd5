"""SQL expression functions and a summary per group.

``register_sql_functions`` defines the arithmetic helpers as SQL functions
(``CREATE TEMPORARY FUNCTION ... RETURN``), which Spark inlines into the
calling plan like any built-in expression. ``summary_by_partition`` gives
summary statistics of several columns per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# name -> (parameters, body); bodies are plain SQL expressions.
SQL_FUNCTIONS = {
    "square": ("x DOUBLE", "x * x"),
    "cube": ("x DOUBLE", "x * x * x"),
    "add_numbers": ("a DOUBLE, b DOUBLE", "a + b"),
    # Whole-number quotient, NULL when dividing by zero.
    "guarded_divide": ("a DOUBLE, b DOUBLE", "CAST(round(try_divide(a, nullif(b, 0)), 0) AS DECIMAL(38,0))"),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    for name, (params, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURN {body}")
    return list(SQL_FUNCTIONS)


def square_elements(values):
    """Apply a function to each array element (here: squares), JVM-side."""
    return F.transform(values, lambda x: x * x)


def summary_by_partition(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Per group and column: count, mean, sample deviation, min, quartiles, max; nulls and NaN don't count.

    Plain aggregates, so a large group is combined map-side. Columns without values in a group have no row there.
    """
    pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols))
    values = df.select(F.col(key).cast("string").alias("group_key"), F.inline(pairs)).where("v IS NOT NULL AND NOT isnan(v)")
    v = F.col("v")
    q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return values.groupBy("group_key", "column_name").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"), F.min(v).alias("min"),
        q.alias("_q"), F.max(v).alias("max")).select(
        "group_key", "column_name", "n", "mean", "stddev", "min", F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max")
