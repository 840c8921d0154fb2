"""Column expressions for id forms and count buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Usual id forms: a track is 'TR' plus 16 upper-case letters or digits; a user
# is 40 lower-case hex digits.  \A and \z anchor at the very ends of the
# string, so a trailing newline does not pass.
TRACK_ID_PATTERN = r"\ATR[A-Z0-9]{16}\z"
USER_ID_PATTERN = r"\A[0-9a-f]{40}\z"


def odd_track_id(col: str = "track_id") -> Column:
    """True when a non-null track id is not in the usual form."""
    c = F.col(col)
    return c.isNotNull() & ~c.rlike(TRACK_ID_PATTERN)


def odd_user_id(col: str = "user_id") -> Column:
    """True when a non-null user id is not in the usual form."""
    c = F.col(col)
    return c.isNotNull() & ~c.rlike(USER_ID_PATTERN)


def power_of_two_bucket(col: str = "count") -> Column:
    """null for null, -1 below 0, 0 for 0, else b with 2^(b-1) <= count < 2^b.

    b is the bit length of the count, taken exactly from its binary form.
    """
    c = F.col(col)
    return (F.when(c.isNull(), F.lit(None).cast("int"))
            .when(c < 0, F.lit(-1))
            .when(c == 0, F.lit(0))
            .otherwise(F.length(F.bin(c.cast("bigint")))).cast("int"))
