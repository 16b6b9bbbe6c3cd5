"""Which officials stood in which match, keyed to the dimension of officials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.versions import VersionedTable
from strata.plans.cricket import DOCUMENT, current_matches, match_raw, referee_dim, referee_names
from strata.session import new_job_folder, read_table


def match_referee_fact(current: DataFrame, officials: DataFrame) -> DataFrame:
    """One row per match document and official, with the ``referee_id`` that ``officials`` gives the name and type."""
    number = F.try_variant_get("info", "$.match_type_number", "int").alias("match_type_number")
    named = referee_names(current.withColumn("match_type_number", number), *DOCUMENT, "match_type_number")
    return named.join(officials, ["referee_name", "referee_type"]).select(
        *DOCUMENT, "match_type_number", "referee_id", "referee_name", "referee_type")


def store_match_officials(spark: SparkSession, root: str, current: DataFrame) -> DataFrame:
    """Write the dimension, then the fact with the keys as stored, and return the fact."""
    dimension, fact = VersionedTable(spark, f"{root}/referee_dim"), VersionedTable(spark, f"{root}/match_referee_fact")
    dimension.publish(referee_dim(current))
    fact.publish(match_referee_fact(current, dimension.read()))
    return fact.read()


def match_referee_fact_at(spark: SparkSession, base: str) -> DataFrame:
    current = current_matches(match_raw(read_table(spark, base, "match_files")))
    return store_match_officials(spark, new_job_folder(spark, "match-officials"), current)
