"""Physical-plan checks: pushed filters, no nested-loop joins, no Python in native paths."""

from __future__ import annotations

from strata.plans import devices, heavy, query_history, sales, usage


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_reaches_the_scan(spark, sf001):
    text = plan(sales.revenue_analysis_at(spark, sf001))
    assert "GreaterThanOrEqual(o_orderdate" in text and "LessThan(o_orderdate" in text
    assert "GreaterThanOrEqual(start_time" in plan(usage.usage_spikes_at(spark, sf001))
    assert "GreaterThanOrEqual(ingestion_time" in plan(devices.device_metrics_at(spark, sf001))


def test_either_key_join_is_an_equi_join(spark, sf001):
    text = plan(query_history.query_lineage_at(spark, sf001))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_projection_is_pruned(spark, sf001):
    text = formatted(spark, heavy.heavy_filtered_sum_at(spark, sf001))
    assert "ReadSchema: struct<l_suppkey:bigint,l_quantity:double>" in text
    assert "PushedFilters: [In(l_suppkey" in text


def test_subtotals_expand_summaries_not_line_items(spark, sf001):
    text = formatted(spark, sales.revenue_analysis_at(spark, sf001))
    assert text.count("Expand") >= 1
    # The grouping-set expansion sits above the per-group bitmap aggregate, so it copies
    # one summary per group and part bucket instead of every joined line item.
    expand_at = text.index("Expand")
    assert "bitmap_construct_agg" in text[expand_at:]
    assert "count(distinct" not in text.lower()
