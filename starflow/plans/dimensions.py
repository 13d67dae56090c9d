"""SCD Type 1 dimensions: first builds and ordered merges of deliveries.

Keys: a new member gets ``m+1, m+2, ...`` above the highest stored key
``m``, in ascending order of the lower-case hex MD5 of its business key, then of
the key. Stored members keep their keys; members absent from a delivery stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.operators.keys import assign_keys, max_key
from starflow.operators.members import member_attributes
from starflow.plans.specs import DimensionSpec


def incoming_members(rows: DataFrame, spec: DimensionSpec, order: str = "loaded_at") -> DataFrame:
    """One row per non-NULL business key of ``rows`` taken as one batch, with its
    latest non-NULL attributes and its derived attributes."""
    members = member_attributes(rows, spec.business_key, spec.attributes, order)
    return spec.with_derived(members)


def build_dimension(rows: DataFrame, spec: DimensionSpec, order: str = "loaded_at") -> DataFrame:
    """The dimension of ``rows`` with nothing stored: keys ``1..n``."""
    members = incoming_members(rows, spec, order)
    return assign_keys(members, spec.business_key, spec.key, 0).select(*spec.columns)


def keyed_batch(stored: DataFrame, members: DataFrame, spec: DimensionSpec,
                order_first: tuple[str, ...] = ()) -> DataFrame:
    """Known members with their stored key and new members with new keys above
    the stored maximum, as one batch ready to upsert.

    One left lookup serves both kinds; splitting it on a NULL key keeps the
    aggregated members below a single shuffle that both branches reuse.
    """
    bk, key = spec.business_key, spec.key
    looked = members.join(stored.select(bk, key), bk, "left")
    known = looked.where(F.col(key).isNotNull())
    fresh = looked.where(F.col(key).isNull()).drop(key)
    keyed = assign_keys(fresh, bk, key, max_key(stored, key), order_first=order_first)
    return known.select(*spec.columns).unionByName(keyed.select(*spec.columns))


def merge_members(stored: DataFrame, members: DataFrame, spec: DimensionSpec,
                  order_first: tuple[str, ...] = ()) -> DataFrame:
    """SCD Type 1 upsert of keyed ``members`` into ``stored``: stored rows of
    absent members stay, present members keep their key and take the incoming
    attributes, new members get new keys. Matching on the business key equals
    matching on the surrogate key here, because a present member carries its
    stored key and a new member's key is above every stored one."""
    bk = spec.business_key
    kept = stored.select(*spec.columns).join(members.select(bk), bk, "left_anti")
    return kept.select(*spec.columns).unionByName(keyed_batch(stored, members, spec, order_first))


def merge_batch(stored: DataFrame, rows: DataFrame, spec: DimensionSpec,
                order: str = "loaded_at") -> DataFrame:
    """Upsert the members of ``rows``, taken as one delivery, into ``stored``."""
    return merge_members(stored, incoming_members(rows, spec, order), spec)


def delivered_members(rows: DataFrame, specs: Sequence[DimensionSpec],
                      load_col: str = "load_id", order: str = "loaded_at") -> DataFrame:
    """The members of several dimensions in each delivery of ``rows``, from one scan:
    ``dimension``, ``load_col``, ``member`` and ``name``, its latest non-NULL
    attribute in that delivery. A dimension has one such attribute at most."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(s.name).alias("dimension"), F.col(s.business_key).alias("member"),
                 (F.col(s.attributes[0]) if s.attributes else F.lit(None).cast("string")).alias("name"))
        for s in specs]))
    members = rows.select(load_col, order, cells.alias("_m")).select(load_col, order, "_m.*")
    return member_attributes(members, "member", ["name"], order, by=["dimension", load_col])


def merge_delivered(stored: DataFrame, delivered: DataFrame, spec: DimensionSpec,
                    load_col: str = "load_id", single: bool = False) -> DataFrame:
    """Apply deliveries, given as :func:`delivered_members`, to ``stored`` one after
    another in ascending ``load_col``, computed in one set-based pass.

    Equal to merging each delivery in turn: a member's attributes come from the
    last delivery that holds it (within it, the latest non-NULL value, NULL if
    none), and new members are numbered by first delivery, then MD5 order. A caller
    that knows of a ``single`` delivery spares the plan these two steps.
    """
    if single:
        names = [F.col("name").alias(a) for a in spec.attributes]
        members = delivered.where(F.col("dimension") == spec.name).select(F.col("member").alias(spec.business_key), *names)
        return merge_members(stored, spec.with_derived(members), spec)
    last = F.max(F.struct(load_col, "name")).getField("name")
    members = (delivered.where(F.col("dimension") == spec.name)
               .groupBy(F.col("member").alias(spec.business_key))
               .agg(F.min(load_col).alias("_first"), *[last.alias(a) for a in spec.attributes]))
    return merge_members(stored, spec.with_derived(members), spec, order_first=("_first",))
