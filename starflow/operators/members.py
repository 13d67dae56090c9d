"""Dimension members: distinct values, the current attribute of each member,
and the split of incoming members into known and new ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_members(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows over ``columns``. NULL is a value here, so ``(id, NULL)``
    and ``(NULL, NULL)`` appear once each when present."""
    return df.select(*columns).distinct()


def latest_value(value: str, order: str = "loaded_at") -> Column:
    """Aggregate: the non-NULL ``value`` of the row with the greatest ``order``,
    ties going to the greatest value by code point; NULL when every value is
    NULL. One partial aggregate per task, so a hot member never lands whole in
    one task."""
    picked = F.max(F.when(F.col(value).isNotNull(), F.struct(F.col(order), F.col(value))))
    return picked.getField(value)


def member_attributes(df: DataFrame, business_key: str, attributes: Sequence[str],
                      order: str = "loaded_at", by: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL business key (per ``by`` group), each attribute taken
    with :func:`latest_value`. Keys compare exactly: nothing is trimmed.

    A single attribute is first reduced to one row per key and value, with the
    greatest ``order``. That is a hash aggregate, so the rows are not sorted; only
    the few values of each member enter the aggregate that needs a sort."""
    rows = df.where(F.col(business_key).isNotNull())
    keys = [business_key, *by]
    if not attributes:
        return rows.select(*keys).distinct()
    if len(attributes) == 1:
        rows = rows.groupBy(*keys, *attributes).agg(F.max(order).alias(order))
    return rows.groupBy(*keys).agg(*[latest_value(a, order).alias(a) for a in attributes])


def lookup_keys(members: DataFrame, dim: DataFrame, business_key: str, key: str) -> DataFrame:
    """Each incoming member with the stored surrogate key of its business key, or
    NULL. Attributes come from the members, the key from the dimension."""
    return members.join(dim.select(business_key, key), business_key, "left")


def existing_members(members: DataFrame, dim: DataFrame, business_key: str, key: str) -> DataFrame:
    """Incoming members already stored, with the stored key and incoming attributes."""
    return members.join(dim.select(business_key, key), business_key, "inner")


def new_members(members: DataFrame, dim: DataFrame, business_key: str) -> DataFrame:
    """Incoming members whose business key is not stored."""
    return members.join(dim.select(business_key), business_key, "left_anti")
