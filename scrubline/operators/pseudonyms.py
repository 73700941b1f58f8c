"""Stable pseudonyms for ids."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SHORTEST_KEY = 16


def pseudonym(id_col: str, key: bytes) -> Column:
    """A text that stands for the id: its HMAC-SHA-256 under ``key``, in hex.

    Equal ids get equal pseudonyms under one key.  Without the key, trying every
    id tells nothing.  The key travels inside the Python function, so it does
    not show in query plans or event logs, as a literal would.  NULL stays NULL.
    """
    if len(key) < SHORTEST_KEY:
        raise ValueError(f"the key needs at least {SHORTEST_KEY} bytes")

    @F.pandas_udf("string")
    def keyed(ids: pd.Series) -> pd.Series:
        known = {i: hmac.new(key, i.encode(), hashlib.sha256).hexdigest() for i in ids.dropna().unique()}
        return ids.map(known).astype("object")

    return keyed(F.col(id_col).cast("string"))
