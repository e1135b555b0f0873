"""Quarantine rules and load stamps.

Quarantine only labels rows; flagged rows are loaded like any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_key_rule(key: str) -> Column:
    """Flag for the dimension loads: the business key is NULL."""
    return F.col(key).isNull()


def null_user() -> Column:
    return F.col("userId").isNull()


def null_artist() -> Column:
    return F.col("artist").isNull()


def bad_status() -> Column:
    """A known status other than 200; a NULL status passes."""
    return F.col("status").isNotNull() & (F.col("status") != 200)


def suspect_play() -> Column:
    """Flag for the play log: no user, no artist, or a non-200 status.

    Never NULL: an empty userId and a NULL status both pass.
    """
    return null_user() | null_artist() | bad_status()


def audit_stamp(run_ts: dt.datetime | Column) -> Column:
    """The load time stamped on rows, fixed once per run so all tables agree."""
    if isinstance(run_ts, Column):
        return run_ts.cast("timestamp")
    return F.lit(run_ts).cast("timestamp")
