"""Upserts expressed as anti-join plus union, for table formats without MERGE."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """The source of an upsert holds two rows for one key."""


def check_unique(source: DataFrame, keys: Sequence[str]) -> None:
    """Reject a source with two rows for one key. Runs one aggregate job."""
    dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"source has several rows for key {dup[0].asDict()}")


def upsert_scd1(target: DataFrame, source: DataFrame, keys: Sequence[str],
                validate: bool = True) -> DataFrame:
    """SCD Type 1 upsert: a target row whose key matches a source row is replaced
    by it, an unmatched source row is inserted and other target rows stay.
    Nothing is deleted. The result keeps the target's columns and types.

    With ``validate`` a source holding two rows for one key is rejected, as a
    merge would be; callers that build unique sources can skip the check.
    """
    keys = list(keys)
    if validate:
        check_unique(source, keys)
    kept = target.join(source.select(*keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(source.select(*[F.col(c).cast(target.schema[c].dataType).alias(c)
                                            for c in target.columns]))


def match_keys(rows: DataFrame, keys: DataFrame, columns: Sequence[str], how: str,
               broadcast: bool = False) -> DataFrame:
    """The ``rows`` whose ``columns`` equal those of any row of ``keys``
    (``how="left_semi"``) or of none (``"left_anti"``), NULL matching NULL.
    Repeated keys change nothing. ``broadcast`` is for callers that have checked
    the size of ``keys``: ``rows`` are then not shuffled."""
    k = keys.select(*columns)
    k = (F.broadcast(k) if broadcast else k).alias("k")
    return rows.alias("r").join(k, [F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}")) for c in columns], how)


def upsert_replace(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   broadcast: bool = False) -> DataFrame:
    """Composite-key upsert that replaces groups: every target row whose ``keys``
    equal those of any source row (NULL matching NULL) is removed, and all
    source rows are added, repeats kept. Measures are replaced, never added,
    and applying the same source twice equals applying it once.

    ``broadcast`` is for callers that have checked the source's size: its keys
    are then broadcast, so the (large) target streams through the anti-join
    without being shuffled. Otherwise Spark chooses the join.
    """
    kept = match_keys(target, source, keys, "left_anti", broadcast)
    return kept.unionByName(source.select(*[F.col(c).cast(target.schema[c].dataType).alias(c)
                                            for c in target.columns]))
