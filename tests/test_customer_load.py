"""Loading customers by declared text widths. Long texts are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata.plans.customer_load import WIDTHS, CustomerLoad
from strata.session import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_longer_text_is_cut_or_its_row_rejected(spark, scratch, folder):
    holders = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "account_holders").withColumn(
        "city", F.when(F.col("customer_id") % 3 == 0, F.repeat(F.lit(" é𝒳"), 40)).otherwise(F.col("city"))).withColumn(
        "gender", F.substring("gender", 1, F.when(F.col("customer_id") % 2 == 0, 1).otherwise(9)))
    rows = [r.asDict() for r in holders.collect()]
    cut = [{k: v[:WIDTHS[k]] if k in WIDTHS and v is not None else v for k, v in row.items()} for row in rows]
    order = lambda found: sorted(found, key=repr)
    load = CustomerLoad(spark, scratch)
    table = load.run(holders)
    assert table.dtypes == holders.dtypes and order(r.asDict() for r in table.collect()) == order(cut)
    assert load.rejected.read().count() == 0
    assert order(r.asDict() for r in load.run(table).collect()) == order(cut)
    fits = [row for row, short in zip(rows, cut, strict=True) if row == short]
    assert 0 < len(fits) < len(rows)
    assert order(r.asDict() for r in load.run(holders, truncate_columns=False).collect()) == order(fits)
    assert order(r.asDict() for r in load.rejected.read().collect()) == order(
        row for row, short in zip(rows, cut, strict=True) if row != short)
