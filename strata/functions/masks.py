"""Masking policies: functions from a column (and the run context) to a masked column.

A policy never changes the column's type, so a masked table has the schema of
the clear one. "Administrator" means SYSADMIN or ACCOUNTADMIN; "partial"
means USERADMIN.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.session import RunContext

ADMIN_ROLES = ("SYSADMIN", "ACCOUNTADMIN")
PARTIAL_ROLE = "USERADMIN"
MASKED = "***MASKED***"
PII_CONSTANT = "***PII***"
FINANCE_CONSTANT = "***PII FINANCE***"
JSON_MASK = "---MASKED---"
SEVEN_STARS = "*******"
PLACEHOLDER_BIRTH_DATE = "1900-01-01"
# States whose holders' gender is shown to every role.
OPEN_STATES = ("NY", "CA")
OPEN_STATE_ROLES = ("PUBLIC", "USERADMIN")
# Hours (inclusive) during which income is shown to non-administrators.
INCOME_HOURS = (9, 16)

# A policy takes the column to mask, a lookup of the other clear columns and the context.
Policy = Callable[[Column, Callable[[str], Column], RunContext], Column]


def is_admin(ctx: RunContext) -> bool:
    return ctx.role.upper() in ADMIN_ROLES


def is_partial(ctx: RunContext) -> bool:
    return ctx.role.upper() == PARTIAL_ROLE


def mask_govt_id(col: Column, other, ctx: RunContext) -> Column:
    """Partial role: first 7 characters become 'xxx-xx-' when longer than 10; else fully masked."""
    if is_admin(ctx):
        return col
    if is_partial(ctx):
        return F.when(F.length(col) > 10, F.concat(F.lit("xxx-xx-"), F.substring(col, 8, 1 << 30))) \
            .otherwise(F.lit(MASKED))
    return F.lit(MASKED)


def mask_card(col: Column, other, ctx: RunContext) -> Column:
    """Partial role: stars and the last 4 characters, same length. Others: 16 stars."""
    if is_admin(ctx):
        return col
    if is_partial(ctx):
        return F.concat(F.repeat(F.lit("*"), F.greatest(F.length(col) - 4, F.lit(0))), F.right(col, F.lit(4)))
    return F.lit("*" * 16)


def mask_birth_date(col: Column, other, ctx: RunContext) -> Column:
    if is_admin(ctx):
        return col
    return F.lit(PLACEHOLDER_BIRTH_DATE).cast("date")


def mask_income(col: Column, other, ctx: RunContext) -> Column:
    """Clear to administrators, and to others only during working hours; else -1."""
    if is_admin(ctx):
        return col
    lo, hi = INCOME_HOURS
    if lo <= ctx.as_of.hour <= hi:
        return col
    return F.lit(-1).cast("decimal(12,2)")


def mask_phone(col: Column, other, ctx: RunContext) -> Column:
    """'***-***-' and the last 4 characters; NULL stays NULL."""
    if is_admin(ctx):
        return col
    return F.when(col.isNotNull(), F.concat(F.lit("***-***-"), F.right(col, F.lit(4))))


def mask_phone_digits(col: Column, other, ctx: RunContext) -> Column:
    """Every digit becomes 'X'."""
    if is_admin(ctx):
        return col
    return F.regexp_replace(col, r"\d", "X")


def mask_by_state(col: Column, other, ctx: RunContext) -> Column:
    """Clear to the roles that may see open states, where the holder's upper-cased state is one; else seven stars."""
    if is_admin(ctx):
        return col
    if ctx.role.upper() not in OPEN_STATE_ROLES:
        return F.lit(SEVEN_STARS)
    return F.when(F.upper(other("state")).isin(*OPEN_STATES), col).otherwise(F.lit(SEVEN_STARS))


def constant(value: str) -> Policy:
    """A policy that shows ``value`` to every role, administrators included."""
    def policy(col: Column, other, ctx: RunContext) -> Column:
        return F.lit(value)
    return policy


def card_provider(number: Column) -> Column:
    """Card provider from the first character: 4 VISA, 5 MASTERCARD, 3 AMEX, 6 DISCOVER."""
    first = F.substring(number, 1, 1)
    return (F.when(first == "4", "VISA").when(first == "5", "MASTERCARD").when(first == "3", "AMEX")
            .when(first == "6", "DISCOVER").otherwise("UNKNOWN"))
