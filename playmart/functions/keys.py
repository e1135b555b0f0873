"""The composite key that identifies a play across loads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight event fields that make up the key, in key order.
EVENT_KEY_PARTS = ["userId", "artist", "registration", "sessionId", "firstName", "lastName", "auth", "ts"]


def plain_integer_text(value: Column) -> Column:
    """A number as plain decimal digits: no decimal point, exponent or padding.

    Whole-number doubles such as 1631172289350.0 become '1631172289350'.
    A value that does not fit a 64-bit integer becomes NULL.
    """
    return value.try_cast("bigint").cast("string")


def event_key() -> Column:
    """userId, artist, registration, sessionId, firstName, lastName, auth, ts
    joined with '-'. NULL when any part is NULL; '-' in values is not escaped."""
    parts = []
    for name in EVENT_KEY_PARTS:
        column = F.col(name)
        if name in ("registration", "sessionId", "ts"):
            column = plain_integer_text(column)
        parts.append(column)
    joined = []
    for i, part in enumerate(parts):
        if i:
            joined.append(F.lit("-"))
        joined.append(part)
    # concat (not concat_ws) so that any NULL part makes the key NULL
    return F.concat(*joined)
