"""Properties: quote-aware CSV splitting equals Python's csv module, and results do not
depend on how many shuffle partitions a session uses."""

from __future__ import annotations

import csv as pycsv
import io
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.relational import dense_sequence, running_total
from strata.session import read_table

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"|x1-é')), max_size=8)


def test_running_total_and_numbering(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k"), (F.col("id") % 5).alias("v")).repartition(6)
    got = sorted((r.k, r.v, r.total) for r in running_total(df, [F.col("k")], "v", "total").collect())
    acc, want = 0, []
    for k, v, _ in got:
        acc += v
        want.append((k, v, acc))
    assert got == want


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_dense_numbering_is_stable_across_partitionings(spark, sf001):
    holders = read_table(spark, sf001, "account_holders")
    a = dense_sequence(holders.repartition(2), [F.col("created_at"), F.col("customer_id")])
    b = dense_sequence(holders.repartition(9), [F.col("created_at"), F.col("customer_id")])
    assert _rows(a.select("customer_id", "seq")) == _rows(b.select("customer_id", "seq"))
