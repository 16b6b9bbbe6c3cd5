"""The four-query heavy workload: distinct keys, filtered sum, grouped count, full sort.

Inventory is represented by line items (supplier as warehouse, quantity as
quantity on hand) and addresses by customers joined to their nation (nation key
as state, nation name as county, market segment as city).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.relational import dense_sequence, small_dimension
from strata.session import read_table

WAREHOUSES = (11, 2, 14)
STATES = (2, 11, 14)


def distinct_warehouse_keys(inventory: DataFrame) -> DataFrame:
    """Every distinct warehouse key (a NULL key is one value)."""
    return inventory.select(F.col("l_suppkey").alias("warehouse_key")).distinct()


def filtered_quantity_sum(inventory: DataFrame, warehouses=WAREHOUSES) -> DataFrame:
    """Total quantity on hand over a few warehouses; the filter reaches the scan."""
    return (inventory.filter(F.col("l_suppkey").isin(list(warehouses)))
            .agg(F.sum("l_quantity").cast("double").alias("total_quantity")))


def addresses(customer: DataFrame, nation: DataFrame) -> DataFrame:
    return customer.select("c_custkey", "c_nationkey", "c_mktsegment").join(
        small_dimension(nation.select("n_nationkey", "n_name")), F.col("c_nationkey") == F.col("n_nationkey"))


def address_counts(customer: DataFrame, nation: DataFrame, states=STATES) -> DataFrame:
    """Addresses per county and city within a few states."""
    return (addresses(customer.filter(F.col("c_nationkey").isin(list(states))), nation)
            .groupBy(F.col("n_name").alias("county"), F.col("c_mktsegment").alias("city"))
            .agg(F.count(F.lit(1)).alias("address_count")))


def sorted_addresses(customer: DataFrame, nation: DataFrame) -> DataFrame:
    """All addresses by county ascending, city descending, customer key; with position.

    The position comes from a range-partitioned sort plus per-partition offsets,
    so no single task sees all rows.
    """
    rows = addresses(customer, nation).select("c_custkey", F.col("n_name").alias("county"),
                                              F.col("c_mktsegment").alias("city"))
    order = [F.asc_nulls_last("county"), F.desc_nulls_last("city"), F.asc_nulls_last("c_custkey")]
    return dense_sequence(rows, order, name="pos").select("c_custkey", "county", "city", "pos")


def heavy_distinct_keys_at(spark: SparkSession, base: str) -> DataFrame:
    return distinct_warehouse_keys(read_table(spark, base, "lineitem"))


def heavy_filtered_sum_at(spark: SparkSession, base: str) -> DataFrame:
    return filtered_quantity_sum(read_table(spark, base, "lineitem"))


def heavy_group_count_at(spark: SparkSession, base: str) -> DataFrame:
    return address_counts(read_table(spark, base, "customer"), read_table(spark, base, "nation"))


def heavy_full_sort_at(spark: SparkSession, base: str) -> DataFrame:
    return sorted_addresses(read_table(spark, base, "customer"), read_table(spark, base, "nation"))


HEAVY_DISTINCT_KEYS_SQL = "SELECT DISTINCT l_suppkey AS warehouse_key FROM lineitem"

HEAVY_FILTERED_SUM_SQL = """
SELECT CAST(sum(l_quantity) AS DOUBLE) AS total_quantity FROM lineitem WHERE l_suppkey IN (11, 2, 14)
"""

HEAVY_GROUP_COUNT_SQL = """
SELECT n_name AS county, c_mktsegment AS city, count(*) AS address_count
FROM customer JOIN nation ON c_nationkey = n_nationkey
WHERE c_nationkey IN (2, 11, 14)
GROUP BY n_name, c_mktsegment
"""

HEAVY_FULL_SORT_SQL = """
SELECT c_custkey, n_name AS county, c_mktsegment AS city,
       row_number() OVER (ORDER BY n_name ASC NULLS LAST, c_mktsegment DESC NULLS LAST, c_custkey ASC) AS pos
FROM customer JOIN nation ON c_nationkey = n_nationkey
"""
