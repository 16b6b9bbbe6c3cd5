"""Loading account holders into the customer table with its declared text widths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.changes import conform_columns
from strata.operators.versions import VersionedTable
from strata.session import new_job_folder, read_table

# Declared widths of the customer table's text columns, in characters; the card number has no limit.
WIDTHS = {"gender": 1, "state": 2, "credit_card_cvv": 4, "zip_code": 10, "ssn": 11, "mobile_number": 15} | dict.fromkeys(
    ("first_name", "last_name", "city", "country"), 50) | dict.fromkeys(
    ("address_line1", "address_line2", "created_by", "updated_by"), 100)


class CustomerLoad:
    """The customer table and the rows that its last load rejected, below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.customers = VersionedTable(spark, f"{root}/customers")
        self.rejected = VersionedTable(spark, f"{root}/rejected")

    def run(self, holders: DataFrame, truncate_columns: bool = True) -> DataFrame:
        """Replace the table by ``holders`` and return it.

        With ``truncate_columns``, text is cut to its column's width. Without it, a row with longer text is rejected
        as it came, and all others are loaded.
        """
        layout = [(c.name, f"varchar({WIDTHS[c.name]})" if c.name in WIDTHS else c.dataType.simpleString())
                  for c in holders.schema]
        rows = conform_columns(holders, layout, truncate=truncate_columns)
        too_long = F.greatest(*[F.coalesce(F.length(name) > width, F.lit(False)) for name, width in WIDTHS.items()])
        self.rejected.publish(holders.where(F.lit(not truncate_columns) & too_long))
        self.customers.publish((rows if truncate_columns else rows.where("NOT _too_long")).drop("_too_long"))
        return self.customers.read()


def customer_table_load_at(spark: SparkSession, base: str) -> DataFrame:
    return CustomerLoad(spark, new_job_folder(spark, "customers")).run(read_table(spark, base, "account_holders"))
