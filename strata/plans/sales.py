"""Sales analytics over the order star schema.

Three reports:

* ``revenue_analysis`` -- yearly revenue and distinct parts of the 1990s by
  region, nation and market segment, with three subtotal levels.
* ``customer_quarter_metrics`` -- one row of measures per customer and quarter.
* ``customer_analysis`` -- the customer-quarter rows rolled up by time and
  geography, with per-customer ratios.

Plan notes. The date range is written as a range on ``o_orderdate`` so that it
reaches the Parquet scan. Nation and region are tiny fixed dimensions and are
broadcast; the big joins (orders to lineitem, orders to customer) are left to
Catalyst and AQE. Subtotals are computed on pre-aggregated rows: the revenue
report first reduces the join to distinct (year, nation, segment, part) keys
with their revenue, so the four-way ``Expand`` of the grouping sets runs on the
reduced set rather than on every line item.

Order totals are summed after the line-item join, so an order's total counts
once per line item. This follows the report's published definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import WHOLE, ntz
from strata.operators.relational import grouping_level, small_dimension
from strata.session import read_table

DECADE_START = "1990-01-01"
DECADE_END = "2000-01-01"

# Grouping level -> (rank, label) of the revenue report.
REVENUE_LEVELS = {0: (1, "YEAR/REGION/NATION/SEGMENT"), 1: (2, "YEAR/REGION/NATION"),
                  3: (3, "YEAR/REGION"), 7: (4, "YEAR")}

# Grouping level -> label of the customer report.
CUSTOMER_LEVELS = {0: "CUSTOMER_SEGMENT_DETAIL", 1: "NATION_REGION_SUMMARY",
                   3: "REGION_SUMMARY", 7: "GLOBAL_SUMMARY"}


def _geography(customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Customers with their nation and region names (dimensions broadcast)."""
    geo = small_dimension(nation.select("n_nationkey", "n_name", "n_regionkey")).join(
        small_dimension(region.select("r_regionkey", "r_name")),
        F.col("n_regionkey") == F.col("r_regionkey"))
    return customer.join(small_dimension(geo), F.col("c_nationkey") == F.col("n_nationkey"))


def _decade_orders(orders: DataFrame) -> DataFrame:
    return orders.filter((F.col("o_orderdate") >= ntz(DECADE_START)) & (F.col("o_orderdate") < ntz(DECADE_END)))


def revenue_analysis(orders: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame,
                     lineitem: DataFrame, exact: bool = True, lg_config_k: int = 14) -> DataFrame:
    """Yearly 1990s revenue (whole millions) and distinct parts, with subtotals.

    Distinct parts are merged up the subtotal levels as mergeable summaries
    built once per finest group: exact bitmaps of part keys (one 32,768-key
    bucket each) or, with ``exact=False``, HyperLogLog sketches with
    ``2**lg_config_k`` buckets. The line-item join is aggregated once, map-side,
    to (finest group, part bucket); only that small table is expanded into the
    four grouping sets, so the expansion never touches individual line items.
    """
    o = _decade_orders(orders.select("o_orderkey", "o_custkey", "o_totalprice", "o_orderdate"))
    c = _geography(customer.select("c_custkey", "c_nationkey", "c_mktsegment"), nation, region)
    line = lineitem.select("l_orderkey", "l_partkey")
    # Orders meet customers at order level first, so line-level rows are shuffled only once.
    placed = o.join(c, F.col("o_custkey") == F.col("c_custkey"))
    base = (line.join(placed, F.col("l_orderkey") == F.col("o_orderkey"))
            .select(F.year("o_orderdate").alias("sales_year"), F.col("r_name").alias("region_name"),
                    F.col("n_name").alias("nation_name"), F.col("c_mktsegment").alias("market_segment"),
                    "l_partkey", F.col("o_totalprice").cast("decimal(18,2)").alias("price")))
    keys = ["sales_year", "region_name", "nation_name", "market_segment"]
    sets = [keys, keys[:3], keys[:2], keys[:1]]
    level_of = ["region_name", "nation_name", "market_segment"]
    if exact:
        finest = base.groupBy(*keys, F.bitmap_bucket_number("l_partkey").alias("_bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("l_partkey")).alias("_parts"),
            F.sum("price").alias("_revenue"))
        per_bucket = finest.groupingSets([[F.col(k) for k in s] + [F.col("_bucket")] for s in sets],
                                         *keys, "_bucket").agg(
            F.bitmap_count(F.bitmap_or_agg("_parts")).alias("_n"), F.sum("_revenue").alias("_revenue"),
            grouping_level(level_of).alias("level"))
        rolled = per_bucket.groupBy("level", *keys).agg(F.sum("_n").alias("total_items"),
                                                        F.sum("_revenue").alias("revenue"))
    else:
        finest = base.groupBy(*keys).agg(F.hll_sketch_agg("l_partkey", lg_config_k).alias("_sketch"),
                                         F.sum("price").alias("_revenue"))
        rolled = finest.groupingSets([[F.col(k) for k in s] for s in sets], *keys).agg(
            F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("total_items"),
            F.sum("_revenue").alias("revenue"), grouping_level(level_of).alias("level"))
    rank = F.create_map(*[x for k, (r, _) in REVENUE_LEVELS.items() for x in (F.lit(k), F.lit(r))])
    label = F.create_map(*[x for k, (_, lab) in REVENUE_LEVELS.items() for x in (F.lit(k), F.lit(lab))])
    millions = (F.round("revenue", -6) / F.lit(1000000)).cast(WHOLE)
    return (rolled
            .select(F.col("level").cast("int").alias("groups_id"),
                    rank[F.col("level")].cast("int").alias("group_rank"),
                    label[F.col("level")].alias("group_key"),
                    F.col("sales_year").cast("int"), "region_name", "nation_name", "market_segment",
                    F.col("total_items").cast("bigint"), millions.alias("total_revenue_in_millions"))
            .filter((F.col("total_revenue_in_millions") > 0) & (F.col("total_items") > 0)))


def _grouping_sets(df: DataFrame, sets: list[list[str]], keys: list[str], aggs: list,
                   level_of: list[str]) -> DataFrame:
    """``GROUP BY GROUPING SETS`` with a ``level`` column over a subset of the keys."""
    grouped = df.groupingSets([[F.col(k) for k in s] for s in sets], *keys)
    return grouped.agg(*aggs, grouping_level(level_of).alias("level"))


def order_star(orders: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame,
               lineitem: DataFrame, part: DataFrame, supplier: DataFrame) -> DataFrame:
    """Line items of 1990s orders joined to customer, geography, part and supplier.

    ``part`` must provide ``p_mfgr`` and ``lineitem`` must provide ``l_shipmode``.
    """
    o = _decade_orders(orders.select("o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice",
                                     "o_orderdate", "o_orderpriority"))
    c = _geography(customer.select("c_custkey", "c_name", "c_acctbal", "c_mktsegment", "c_nationkey"),
                   nation, region)
    li = lineitem.select("l_orderkey", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice",
                         "l_discount", "l_tax", "l_returnflag", "l_shipmode")
    p = part.select("p_partkey", "p_brand", "p_mfgr")
    s = supplier.select("s_suppkey")
    placed = o.join(c, F.col("o_custkey") == F.col("c_custkey"))
    return (li.join(placed, F.col("l_orderkey") == F.col("o_orderkey"))
            .join(p, F.col("l_partkey") == F.col("p_partkey"))
            .join(s, F.col("l_suppkey") == F.col("s_suppkey")))


def customer_quarter_metrics(star: DataFrame) -> DataFrame:
    """Per customer and quarter: 26 measures of orders, variety, money and habits.

    Money is rounded to 0.01 million per customer-quarter, as the report
    defines. Instead of twelve ``count(distinct)`` columns, which would copy
    every line item once per distinct column, the measures come from four
    aggregations joined on (customer, year, quarter):

    * line measures, the three favourites (``mode``) and the distinct brands,
      makers and ship modes -- small fixed domains, so their sets stay small;
    * order measures from one row per order (orders, urgent, low-priority,
      completed, open, with returns, active months);
    * distinct parts and distinct suppliers, each de-duplicated on its own key.

    Each aggregation combines map-side and is keyed by value as well as by
    customer, so a customer with a large share of the rows is still spread.
    """
    def money(name):
        return F.col(name).cast("decimal(18,2)")

    def millions(total):
        return F.round(total / F.lit(1000000), 2)

    key = ["c_custkey", "order_year", "order_quarter"]
    rows = (star.withColumn("order_year", F.year("o_orderdate"))
            .withColumn("order_quarter", F.quarter("o_orderdate")))
    first_date, last_date = F.min("o_orderdate"), F.max("o_orderdate")
    lines = rows.groupBy(*key, F.col("c_name").alias("customer_name"),
                         F.col("c_acctbal").alias("account_balance"), F.col("c_mktsegment").alias("market_segment"),
                         F.col("r_name").alias("region_name"), F.col("n_name").alias("nation_name")).agg(
        F.size(F.collect_set("p_brand")).cast("bigint").alias("unique_brands"),
        F.size(F.collect_set("p_mfgr")).cast("bigint").alias("unique_manufacturers"),
        millions(F.sum(money("o_totalprice"))).alias("total_order_value_millions"),
        millions(F.sum(money("l_extendedprice"))).alias("total_extended_price_millions"),
        F.round(F.avg(money("o_totalprice")), 2).alias("avg_order_value"),
        F.round(F.avg(money("l_extendedprice")), 2).alias("avg_line_item_value"),
        millions(F.sum(money("l_discount") * money("l_extendedprice"))).alias("total_discount_millions"),
        millions(F.sum(money("l_tax") * money("l_extendedprice"))).alias("total_tax_millions"),
        F.sum("l_quantity").alias("total_quantity_ordered"),
        F.avg("l_quantity").alias("avg_quantity_per_line"),
        F.size(F.collect_set("l_shipmode")).cast("bigint").alias("unique_shipping_modes"),
        first_date.cast("date").alias("first_order_date"),
        last_date.cast("date").alias("last_order_date"),
        F.datediff(last_date.cast("date"), first_date.cast("date")).alias("customer_lifetime_days"),
        F.mode("p_brand", deterministic=True).alias("most_purchased_brand"),
        F.mode("p_mfgr", deterministic=True).alias("most_used_manufacturer"),
        F.mode("l_shipmode", deterministic=True).alias("preferred_shipping_mode"))
    per_order = rows.groupBy(*key, "o_orderkey").agg(
        F.first("o_orderpriority").alias("_priority"), F.first("o_orderstatus").alias("_status"),
        F.month(F.first("o_orderdate")).alias("_month"), F.max(F.col("l_returnflag") == "R").alias("_returned"))
    orders = per_order.groupBy(*key).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("_priority") == "1-URGENT").alias("urgent_orders"),
        F.count_if(F.col("_priority") == "5-LOW").alias("low_priority_orders"),
        F.count_if(F.col("_status") == "F").alias("completed_orders"),
        F.count_if(F.col("_status") == "O").alias("open_orders"),
        F.count_if("_returned").alias("orders_with_returns"),
        F.size(F.collect_set("_month")).cast("bigint").alias("active_months"))
    parts = (rows.filter(F.col("l_partkey").isNotNull()).select(*key, "l_partkey").distinct()
             .groupBy(*key).agg(F.count(F.lit(1)).alias("unique_parts_purchased")))
    suppliers = (rows.filter(F.col("l_suppkey").isNotNull()).select(*key, "l_suppkey").distinct()
                 .groupBy(*key).agg(F.count(F.lit(1)).alias("unique_suppliers")))
    joined = lines.join(orders, key).join(parts, key, "left").join(suppliers, key, "left")
    return joined.select(
        "c_custkey", "customer_name", "account_balance", "market_segment", "region_name", "nation_name",
        *key[1:], "total_orders", F.coalesce("unique_parts_purchased", F.lit(0)).alias("unique_parts_purchased"),
        F.coalesce("unique_suppliers", F.lit(0)).alias("unique_suppliers"), "unique_brands", "unique_manufacturers",
        "total_order_value_millions", "total_extended_price_millions", "avg_order_value", "avg_line_item_value",
        "total_discount_millions", "total_tax_millions", "total_quantity_ordered", "avg_quantity_per_line",
        "urgent_orders", "low_priority_orders", "completed_orders", "open_orders", "unique_shipping_modes",
        "orders_with_returns", "first_order_date", "last_order_date", "customer_lifetime_days", "active_months",
        "most_purchased_brand", "most_used_manufacturer", "preferred_shipping_mode")


def customer_analysis(metrics: DataFrame) -> DataFrame:
    """Roll customer-quarter metrics up by year, quarter and geography (four levels).

    Every level keeps year and quarter, and a customer's region, nation and
    segment are fixed, so each customer contributes exactly one metrics row to
    a group: distinct customers is the row count, with no distinct expansion.
    """
    keys = ["order_year", "order_quarter", "region_name", "nation_name", "market_segment"]
    sets = [keys, keys[:4], keys[:3], keys[:2]]
    customers = F.count("c_custkey")
    rolled = _grouping_sets(metrics, sets, keys, [
        customers.alias("unique_customers"),
        F.sum("total_orders").alias("total_orders_all"),
        F.sum("unique_parts_purchased").alias("total_unique_parts"),
        F.sum("unique_suppliers").alias("total_unique_suppliers"),
        F.sum("total_order_value_millions").alias("total_revenue_millions"),
        F.avg("avg_order_value").alias("avg_order_value_across_customers"),
        F.sum("total_discount_millions").alias("total_discounts_millions"),
        F.sum("total_tax_millions").alias("total_tax_millions"),
        F.avg("customer_lifetime_days").alias("avg_customer_lifetime_days"),
        F.avg("active_months").alias("avg_active_months_per_customer"),
        F.avg("account_balance").alias("avg_account_balance"),
        F.round(F.try_divide(F.sum("total_order_value_millions"), F.nullif(customers, F.lit(0))), 2)
        .alias("revenue_per_customer"),
        F.round(F.try_divide(F.sum("total_orders").cast("double"), F.nullif(customers, F.lit(0))), 1)
        .alias("orders_per_customer"),
    ], level_of=["region_name", "nation_name", "market_segment"])
    label = F.create_map(*[x for k, lab in CUSTOMER_LEVELS.items() for x in (F.lit(k), F.lit(lab))])
    return (rolled.filter(F.col("unique_customers") > 0)
            .select(F.col("level").cast("int").alias("grouping_level"),
                    label[F.col("level")].alias("analysis_level"), *keys,
                    *[c for c in rolled.columns if c not in keys and c != "level"]))


def sales_report_order(df: DataFrame) -> DataFrame:
    """Order of the stored revenue report: rank, then year, region, nation, segment."""
    return df.orderBy("group_rank", "sales_year", F.asc_nulls_last("region_name"),
                      F.asc_nulls_last("nation_name"), F.asc_nulls_last("market_segment"))


def sales_total(orders: DataFrame, quarter: str = "1996_Q4",
                sellers: tuple[int, ...] = (7, 42, 99, 123456789)) -> DataFrame:
    """Sales of each listed seller in one quarter ('YYYY_Qn'), plus their total (seller NULL).

    The quarter becomes a date range that reaches the scan; the seller list is
    a small parameter table, so a seller without sales still gets a row (0).
    """
    year, q = int(quarter[:4]), int(quarter[-1])
    start = f"{year}-{3 * (q - 1) + 1:02d}-01"
    end = f"{year + (q == 4)}-{(3 * q) % 12 + 1:02d}-01"
    in_quarter = orders.filter((F.col("o_orderdate") >= ntz(start)) & (F.col("o_orderdate") < ntz(end))
                               & F.col("o_custkey").isin(list(sellers)))
    per_seller = in_quarter.groupBy(F.col("o_custkey").alias("seller_id")).agg(
        F.sum(F.col("o_totalprice").cast("decimal(18,2)")).alias("_amount"))
    listed = orders.sparkSession.createDataFrame([(int(s),) for s in sellers], "seller_id bigint")
    amounts = listed.join(per_seller, "seller_id", "left").select(
        "seller_id", F.coalesce("_amount", F.lit(0)).cast("decimal(38,2)").alias("amount"))
    return amounts.rollup("seller_id").agg(F.sum("amount").cast("decimal(38,2)").alias("amount"))


def _tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def revenue_analysis_at(spark: SparkSession, base: str) -> DataFrame:
    return revenue_analysis(*_tables(spark, base, "orders", "customer", "nation", "region", "lineitem"))


def revenue_analysis_approx_at(spark: SparkSession, base: str) -> DataFrame:
    return revenue_analysis(*_tables(spark, base, "orders", "customer", "nation", "region", "lineitem"),
                            exact=False)


def sales_total_at(spark: SparkSession, base: str) -> DataFrame:
    return sales_total(read_table(spark, base, "orders"))


SALES_TOTAL_SQL = """
WITH listed(seller_id) AS (VALUES (7), (42), (99), (123456789)),
per AS (
  SELECT l.seller_id, CAST(coalesce(sum(CAST(o.o_totalprice AS DECIMAL(18,2))), 0) AS DECIMAL(38,2)) AS amount
  FROM listed l LEFT JOIN orders o
    ON o.o_custkey = l.seller_id AND year(o.o_orderdate) = 1996 AND quarter(o.o_orderdate) = 4
  GROUP BY l.seller_id)
SELECT CAST(seller_id AS BIGINT) AS seller_id, amount FROM per
UNION ALL SELECT NULL, CAST(sum(amount) AS DECIMAL(38,2)) FROM per
"""

REVENUE_ANALYSIS_SQL = """
WITH base AS (
  SELECT CAST(year(o.o_orderdate) AS INTEGER) AS sales_year, r.r_name AS region_name,
         n.n_name AS nation_name, c.c_mktsegment AS market_segment, l.l_partkey,
         CAST(o.o_totalprice AS DECIMAL(18,2)) AS price
  FROM lineitem l
  JOIN orders o ON l.l_orderkey = o.o_orderkey
  JOIN customer c ON o.o_custkey = c.c_custkey
  JOIN nation n ON c.c_nationkey = n.n_nationkey
  JOIN region r ON n.n_regionkey = r.r_regionkey
  WHERE year(o.o_orderdate) BETWEEN 1990 AND 1999
), agg AS (
  SELECT CAST(4 * grouping(region_name) + 2 * grouping(nation_name) + grouping(market_segment) AS INTEGER) AS groups_id,
         sales_year, region_name, nation_name, market_segment,
         CAST(count(DISTINCT l_partkey) AS BIGINT) AS total_items,
         CAST(round(sum(price) / 1000000, 0) AS DECIMAL(38,0)) AS total_revenue_in_millions
  FROM base
  GROUP BY GROUPING SETS ((sales_year, region_name, nation_name, market_segment),
                          (sales_year, region_name, nation_name), (sales_year, region_name), (sales_year))
)
SELECT groups_id,
       CAST(CASE groups_id WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 3 THEN 3 ELSE 4 END AS INTEGER) AS group_rank,
       CASE groups_id WHEN 0 THEN 'YEAR/REGION/NATION/SEGMENT' WHEN 1 THEN 'YEAR/REGION/NATION'
                      WHEN 3 THEN 'YEAR/REGION' ELSE 'YEAR' END AS group_key,
       sales_year, region_name, nation_name, market_segment, total_items, total_revenue_in_millions
FROM agg
WHERE total_items > 0 AND total_revenue_in_millions > 0
"""
