"""Take a merged delivery back out of silver and the gold star.

What a delivery replaced is found where it still stands: the rows of the other
deliveries in silver, and the rows from before all merges in the base version of
each gold table (see :meth:`TableStore.base`), whose folders must be kept. So a
merge needs no journal, and deliveries can be withdrawn in any order and number.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.operators.merge import match_keys
from starflow.plans.dimensions import delivered_members
from starflow.plans.facts import FACT_KEY_BROADCAST_ROWS, merge_facts, resolve_keys, surviving_facts, with_part
from starflow.plans.pipeline import SalesPipeline, in_parallel
from starflow.plans.specs import FACT_TABLE, GOLD_TABLES, SALES_DIMENSIONS, DimensionSpec
from starflow.sources import storage
from starflow.sources.schemas import FACT_KEYS
from starflow.sources.tables import PART

BUSINESS_KEYS = [spec.business_key for spec in SALES_DIMENSIONS]


def earlier_names(stored: DataFrame, base: DataFrame, gone: DataFrame, others: DataFrame,
                  spec: DimensionSpec) -> DataFrame:
    """The stored dimension with the names its members would have without the
    delivery ``gone``: that of the last of the ``others`` that holds the member,
    else the one in ``base``. A member that only ``gone`` brought keeps its name.
    Both deliveries are given as :func:`delivered_members`."""
    key, name = spec.business_key, spec.attributes[0]
    named = gone.where(F.col("dimension") == spec.name).select(F.col("member").alias(key))
    known = (others.where(F.col("dimension") == spec.name).select(F.col("member").alias(key), "load_id", "name")
             .unionByName(base.select(key, F.lit(None).cast("long").alias("load_id"), F.col(name).alias("name"))))
    # A NULL load_id sorts below every delivery, so the base counts last.
    last = (known.join(named, key, "left_semi").groupBy(key)
            .agg(F.max(F.struct("load_id", "name")).alias("_last")))
    restored = F.when(F.col("_last").isNotNull(), F.col("_last.name")).otherwise(F.col(name))
    return stored.join(last, key, "left").withColumn(name, restored).select(*spec.columns)


def withdraw_load(pipeline: SalesPipeline, load_id: int) -> None:
    """Leave silver, the fact table and the members' names as if the delivery had
    never come. Surrogate keys and members stay, so nothing that refers to them
    breaks. The delivery then counts as not applied: a corrected one can be loaded
    under its number.

    A delivery that was never applied changes nothing, so withdrawing twice equals
    once, and a run that stopped half-way is simply repeated: silver, which the
    steps read, comes last. Its partition is moved beside the silver folder, where
    the faulty rows can be looked at. A delivery that a full refresh took in can't be
    told from the others there; that is a ``ValueError``, as is a silver folder that
    lacks one of the merged deliveries.
    """
    store, silver_path = pipeline.store, pipeline.silver_path
    held = {t: store.applied_loads(t) for t in GOLD_TABLES}
    tables = [t for t in GOLD_TABLES if load_id in held[t]]
    base_loads = {t: store.loads_of(t, store.base(t)) for t in tables}
    if any(load_id in base_loads[t] for t in tables):
        raise ValueError(f"delivery {load_id} is part of a full refresh: refresh again without it")
    in_silver = set(storage.list_dir_names(pipeline.spark, silver_path))
    merged = {t: held[t] - base_loads[t] for t in tables}
    missing = sorted(k for k in set().union(*merged.values()) if f"load_id={k}" not in in_silver)
    if missing:
        raise ValueError(f"silver does not hold the merged deliveries {missing}")
    if tables:
        _restore_names(pipeline, load_id, tables, merged, held)
    if FACT_TABLE in tables:
        _restore_facts(pipeline, load_id, merged[FACT_TABLE] - {load_id}, held[FACT_TABLE] - {load_id})
    if f"load_id={load_id}" in in_silver:
        storage.rename(pipeline.spark, f"{silver_path}/load_id={load_id}",
                       f"{silver_path}.withdrawn-{load_id}-{uuid.uuid4().hex[:12]}")


def _restore_names(pipeline: SalesPipeline, load_id: int, tables: list[str], merged: dict, held: dict) -> None:
    """Put earlier names back; dimensions without names only drop the delivery from
    their record."""
    store, specs = pipeline.store, [s for s in SALES_DIMENSIONS if s.name in tables]
    named = [s for s in specs if s.attributes]
    needed = sorted(set().union(*(merged[s.name] for s in specs)))
    members = None
    if named:
        staged = store.stage(delivered_members(pipeline.silver().where(F.col("load_id").isin(needed)), named))
        members = pipeline.spark.read.schema("member STRING, dimension STRING, load_id LONG, name STRING").parquet(staged)

    def restore(spec: DimensionSpec) -> None:
        rows = pipeline.table(spec.name)
        if spec.attributes:
            base = store.base(spec.name)
            before = (pipeline.spark.read.schema(spec.schema).parquet(*store.folders(spec.name, base)) if base
                      else rows.limit(0))
            others = members.where(F.col("load_id").isin(sorted(merged[spec.name] - {load_id})))
            rows = earlier_names(rows, before, members.where(F.col("load_id") == load_id), others, spec)
        store.write(rows, spec.name, held[spec.name] - {load_id})

    try:
        in_parallel(restore, specs)
    finally:
        if members is not None:
            storage.remove_own_output(pipeline.spark, staged)


def _restore_facts(pipeline: SalesPipeline, load_id: int, merged: Iterable[int], loads: Iterable[int]) -> None:
    """Rebuild the four-key groups that the delivery held: the rows of the last other
    delivery holding a group, else those of the base version. Only the parts of
    these groups are read and written anew."""
    store, spark = pipeline.store, pipeline.spark
    silver, dims = pipeline.silver(), pipeline.dimensions()
    gone = silver.where(F.col("load_id") == load_id).select(*BUSINESS_KEYS).distinct()
    staged = [store.stage(with_part(resolve_keys(gone, dims)))]
    try:
        groups = spark.read.parquet(staged[0])
        sizes = {r[0]: r[1] for r in groups.groupBy(PART).count().collect()}
        small = sum(sizes.values()) <= FACT_KEY_BROADCAST_ROWS
        others = silver.where(F.col("load_id").isin(sorted(merged)))
        again = surviving_facts(match_keys(others, groups, BUSINESS_KEYS, "left_semi", small), dims)
        staged.append(store.stage(again))
        base = store.base(FACT_TABLE)
        before = pipeline.fact_folders(store.split_folders(FACT_TABLE, sizes, base)[0] if base else [])
        restored = merge_facts(match_keys(before, groups, FACT_KEYS, "left_semi", small), spark.read.parquet(staged[1]))
        touched, kept = store.split_folders(FACT_TABLE, sizes)
        others_stay = match_keys(pipeline.fact_folders(touched), groups, FACT_KEYS, "left_anti", small)
        store.write(with_part(others_stay.unionByName(restored)), FACT_TABLE, loads, kept)
    finally:
        for folder in staged:
            storage.remove_own_output(spark, folder)
