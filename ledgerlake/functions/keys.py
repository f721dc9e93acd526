"""Identifier conventions.

Accounts and platform users have long ids whose first 25 characters (the short id) are what
event exports carry; web platform ids are short already and kept whole. Document references are
GUIDs that arrive in mixed case, with or without dashes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHORT_ID_LENGTH = 25
WEB_PLATFORM = 3


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def guid(col) -> Column:
    """Normal form of a GUID reference: lower case without dashes."""
    return F.replace(F.lower(_c(col)), F.lit("-"), F.lit(""))


def short_id(col) -> Column:
    """The 25-character short form of an account or platform user id."""
    return F.substring(_c(col), 1, SHORT_ID_LENGTH)


def public_id(platform_user_id, platform) -> Column:
    """Public id of a platform link: whole on web, else the short id."""
    return F.when(_c(platform) == WEB_PLATFORM, _c(platform_user_id)).otherwise(short_id(platform_user_id))
