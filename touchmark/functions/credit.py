"""Rules for attributing conversions to publishers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchmark.functions.traffic import is_paid_reengagement

# Labels that reports show in place of a missing name.
ORGANIC = "Organic"
UNKNOWN = "Unknown"


def effective_publisher() -> Column:
    """Return the re-engagement publisher for a paid re-engagement, otherwise the install publisher."""
    return F.when(is_paid_reengagement(), F.col("reengagement_publisher_id")).otherwise(
        F.col("install_publisher_id")
    )


def strict_effective_publisher() -> Column:
    """Return the re-engagement publisher id, falling back to the install publisher only if it is 0 (no re-engagement).

    A missing or unresolved re-engagement publisher is passed through unchanged, so no partner is credited for the row.
    """
    reengagement_publisher = F.col("reengagement_publisher_id")
    return F.when(reengagement_publisher == 0, F.col("install_publisher_id")).otherwise(
        reengagement_publisher
    )


def is_assist() -> Column:
    """Check whether a link's conversion was attributed to a paid publisher other than the link's own. Never null."""
    attributed_publisher = F.col("attributed_publisher_id")
    return F.coalesce(
        (attributed_publisher > 0) & (F.col("publisher_id") != attributed_publisher),
        F.lit(False),
    )
