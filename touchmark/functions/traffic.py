"""Predicates that classify log rows by traffic type.

Jobs combine these predicates differently, so there is deliberately no single "clean" view of the logs.
String comparisons are exact, and a null flag never matches.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The logs identify users by install id.
USER_KEY = "install_id_unique1"

ACTIVITY_TYPES = ("install", "open", "event")
ENGAGEMENT_TYPES = ("open", "event")


def is_approved() -> Column:
    """Match approved conversions, excluding rejected and pending ones."""
    return F.col("log_status") == "approved"


def is_production() -> Column:
    """Match rows that come from neither a debug build nor a test profile."""
    return (F.col("debug_mode") == 0) & (F.col("test_profile_id") == 0)


def is_clean() -> Column:
    """Match approved conversions from production traffic."""
    return is_approved() & is_production()


def has_type(*log_types: str) -> Column:
    """Match rows with any of the given log types."""
    return F.col("log_type").isin(*log_types)


def all_not_null(first_column: str, *other_columns: str) -> Column:
    """Match rows where all given columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    condition = F.col(first_column).isNotNull()
    for name in other_columns:
        condition &= F.col(name).isNotNull()
    return condition


def is_user_action() -> Column:
    """Match clean conversions that have both a user key and a timestamp."""
    return is_clean() & all_not_null(USER_KEY, "log_created")


def is_attributable() -> Column:
    """Match conversions attributable to install touches: approved, not debug and not a re-engagement."""
    return is_approved() & (F.col("debug_mode") == 0) & (F.col("is_reengagement") == 0)


def is_payment() -> Column:
    """Match rows with positive revenue, even if refunded later."""
    return F.col("revenues_usd") > 0


def starts_reengagement() -> Column:
    """Match a user's first action after being re-engaged by an ad."""
    return F.col("is_reengagement") == 1


def is_reengagement_activity() -> Column:
    """Match rows that start or follow a re-engagement."""
    return starts_reengagement() | F.col("reengagement_id").isNotNull()


def is_paid_reengagement() -> Column:
    """Match rows whose re-engagement is attributed to a known publisher."""
    return F.col("reengagement_publisher_id") > 0
