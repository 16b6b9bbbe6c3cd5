"""Account-holder jobs: masked views per role, card providers, numbering and checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import masks
from strata.operators.changes import add_column_backfill
from strata.operators.masking import apply_masks, mask_by_tag, masked_view, with_tags
from strata.operators.quality import null_counts
from strata.operators.relational import dense_sequence, lookup_or_all
from strata.operators.versions import VersionedTable
from strata.session import RunContext, read_table

# Direct column policies of the account-holder table.
HOLDER_POLICIES = {
    "ssn": masks.mask_govt_id,
    "credit_card_provider": masks.mask_govt_id,
    "credit_card_number": masks.mask_card,
    "date_of_birth": masks.mask_birth_date,
    "annual_income": masks.mask_income,
    "mobile_number": masks.mask_phone,
    "gender": masks.mask_by_state,
}

PII_TAG = "PII"
PII_COLUMNS = ("ssn", "credit_card_number", "mobile_number")


def with_card_provider(holders: DataFrame) -> DataFrame:
    """Add ``credit_card_provider`` right after the card number."""
    cols = []
    for name in holders.columns:
        cols.append(F.col(name))
        if name == "credit_card_number":
            cols.append(masks.card_provider(F.col("credit_card_number")).alias("credit_card_provider"))
    return holders.select(*cols)


def card_providers(holders: DataFrame) -> DataFrame:
    return holders.select("customer_id", masks.card_provider(F.col("credit_card_number")).alias("credit_card_provider"))


def store_card_provider(table: VersionedTable) -> str:
    """Add ``credit_card_provider`` to the stored holder table and fill it for existing rows."""
    current = table.read()
    return table.publish(add_column_backfill(current, "credit_card_provider",
                                             masks.card_provider(F.col("credit_card_number"))))


def masked_holders(holders: DataFrame, ctx: RunContext) -> DataFrame:
    """The holder table as ``ctx.role`` sees it at ``ctx.as_of``."""
    return apply_masks(with_card_provider(holders), HOLDER_POLICIES, ctx)


def masked_by_tag(holders: DataFrame, ctx: RunContext) -> DataFrame:
    """Only the PII tag applies: tagged columns become a constant for every role."""
    tagged = with_tags(holders, {c: PII_TAG for c in PII_COLUMNS})
    return mask_by_tag(tagged, {PII_TAG: masks.constant(masks.PII_CONSTANT)}, ctx)


def masked_finance_view(holders: DataFrame, ctx: RunContext) -> DataFrame:
    """A view whose own policy hides card numbers for every role, over the masked table."""
    return masked_view(with_card_provider(holders), HOLDER_POLICIES,
                       {"credit_card_number": masks.constant(masks.FINANCE_CONSTANT)}, ctx)


def publish_masked_copies(holders: DataFrame, roles: list[str], as_of: datetime, root: str) -> dict[str, str]:
    """Write one masked copy per role, for readers who can reach files directly."""
    out = {}
    for role in roles:
        path = f"{root}/role={role}"
        masked_holders(holders, RunContext(as_of=as_of, role=role)).write.mode("overwrite").parquet(path)
        out[role] = path
    return out


def holder_lookup_or_all(holders: DataFrame, customer_id=10011) -> DataFrame:
    return lookup_or_all(holders, "customer_id", customer_id).select("customer_id", "first_name", "last_name",
                                                                     "state")


def number_holders(holders: DataFrame) -> DataFrame:
    """Dense 1..n sequence in creation order (ties broken by customer id)."""
    order = [F.asc_nulls_last("created_at"), F.asc_nulls_last("customer_id")]
    return dense_sequence(holders.select("customer_id", "created_at"), order, name="seq").select("customer_id", "seq")


def pii_masked_partial_at(spark: SparkSession, base: str) -> DataFrame:
    ctx = RunContext(as_of=datetime(2026, 1, 1, 10, 0, 0), role="USERADMIN")
    return masked_holders(read_table(spark, base, "account_holders"), ctx)


def pii_masked_public_at(spark: SparkSession, base: str) -> DataFrame:
    ctx = RunContext(as_of=datetime(2026, 1, 1, 20, 0, 0), role="PUBLIC")
    return masked_holders(read_table(spark, base, "account_holders"), ctx)


def pii_masked_admin_at(spark: SparkSession, base: str) -> DataFrame:
    ctx = RunContext(as_of=datetime(2026, 1, 1, 20, 0, 0), role="SYSADMIN")
    return masked_holders(read_table(spark, base, "account_holders"), ctx)


def pii_masked_by_tag_at(spark: SparkSession, base: str) -> DataFrame:
    return masked_by_tag(read_table(spark, base, "account_holders"), RunContext(role="SYSADMIN"))


def pii_masked_view_at(spark: SparkSession, base: str) -> DataFrame:
    ctx = RunContext(as_of=datetime(2026, 1, 1, 10, 0, 0), role="USERADMIN")
    return masked_finance_view(read_table(spark, base, "account_holders"), ctx)


def card_provider_at(spark: SparkSession, base: str) -> DataFrame:
    return card_providers(read_table(spark, base, "account_holders"))


def holder_lookup_or_all_at(spark: SparkSession, base: str) -> DataFrame:
    return holder_lookup_or_all(read_table(spark, base, "account_holders"))


def number_account_holders_at(spark: SparkSession, base: str) -> DataFrame:
    return number_holders(read_table(spark, base, "account_holders"))


def pii_null_checks_at(spark: SparkSession, base: str) -> DataFrame:
    return null_counts(read_table(spark, base, "account_holders"))


CARD_PROVIDER_SQL = """
SELECT customer_id,
       CASE left(credit_card_number, 1) WHEN '4' THEN 'VISA' WHEN '5' THEN 'MASTERCARD' WHEN '3' THEN 'AMEX'
            WHEN '6' THEN 'DISCOVER' ELSE 'UNKNOWN' END AS credit_card_provider
FROM account_holders
"""

HOLDER_LOOKUP_OR_ALL_SQL = """
SELECT customer_id, first_name, last_name, state FROM account_holders
WHERE customer_id = 10011 OR NOT EXISTS (SELECT 1 FROM account_holders WHERE customer_id = 10011)
"""

NUMBER_ACCOUNT_HOLDERS_SQL = """
SELECT customer_id, row_number() OVER (ORDER BY created_at, customer_id) AS seq FROM account_holders
"""

PII_MASKED_PUBLIC_SQL = """
SELECT customer_id, first_name, last_name,
       CASE WHEN upper(state) IN ('NY', 'CA') THEN gender ELSE '*******' END AS gender,
       '***MASKED***' AS ssn, DATE '1900-01-01' AS date_of_birth, '****************' AS credit_card_number,
       '***MASKED***' AS credit_card_provider, credit_card_expiry, credit_card_cvv,
       CAST(-1 AS DECIMAL(12,2)) AS annual_income,
       CASE WHEN mobile_number IS NOT NULL THEN '***-***-' || right(mobile_number, 4) END AS mobile_number,
       address_line1, address_line2, city, state, zip_code, country, created_at, created_by, updated_at, updated_by
FROM account_holders
"""
