"""Locations from the postcode service."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Countries whose locations feed synthetic records.
DEFAULT_COUNTRIES = ("England", "Wales")

_REPLY_SCHEMA = "struct<status: string, result: struct<postcode: string, country: string, admin_district: string>>"


def filter_locations(df: DataFrame, countries: Sequence[str] = DEFAULT_COUNTRIES, body: str = "body", keep: Sequence[str] = ("lookup_id",)) -> DataFrame:
    """Replies located in ``countries``, as ``*keep, City, PostCode``.

    A reply counts when its body parses and ``result.country`` is exactly
    one of ``countries``.  ``City`` is the district and ``PostCode`` the
    postcode, both as text; a NULL district stays NULL.
    """
    reply = F.from_json(F.col(body), _REPLY_SCHEMA)
    return (
        df.select(*[F.col(c) for c in keep], reply.alias("r"))
        .where(F.col("r.result.country").isin(*countries))
        .select(*keep, F.col("r.result.admin_district").alias("City"), F.col("r.result.postcode").alias("PostCode"))
    )


def usable_locations(df: DataFrame, countries: Sequence[str] = DEFAULT_COUNTRIES) -> DataFrame:
    """Located replies with both a district and a postcode."""
    return filter_locations(df, countries).where(F.col("City").isNotNull() & F.col("PostCode").isNotNull())
