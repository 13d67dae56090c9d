"""The fact table: star joins from business keys to surrogate keys, first
builds and ordered merges of deliveries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions import safe_ratio
from starflow.operators.merge import upsert_replace
from starflow.plans.specs import DimensionSpec
from starflow.sources.schemas import FACT_COLUMNS, FACT_KEYS
from starflow.sources.tables import PART


def resolve_keys(rows: DataFrame, dims: Mapping[DimensionSpec, DataFrame]) -> DataFrame:
    """Add each dimension's surrogate key by a left equi-join on its business key.

    A NULL or unknown business key gets a NULL key; since a dimension holds one
    row per business key, no row is dropped or multiplied. Spark sizes each side
    from its files: small dimensions are broadcast, large ones use a sort-merge
    join whose hot keys adaptive execution splits.
    """
    for spec, dim in dims.items():
        rows = rows.join(dim.select(spec.business_key, spec.key), spec.business_key, "left")
    return rows


def fact_rows(rows: DataFrame, dims: Mapping[DimensionSpec, DataFrame],
              keep: tuple[str, ...] = ()) -> DataFrame:
    """One fact row per sales row: three measures and four surrogate keys."""
    resolved = resolve_keys(rows, dims)
    unit_price = safe_ratio("Revenue", "Units_sold").alias("Unit_price")
    return resolved.select("Revenue", "Units_sold", unit_price,
                           *[c for c in FACT_COLUMNS if c.startswith("dim_")], *keep)


# Date keys per part of the stored fact table. New dates get consecutive keys, so
# a delivery's own dates share few parts, and their number grows with the calendar.
DATES_PER_PART = 32


def with_part(facts: DataFrame) -> DataFrame:
    """Add the part that stores each row. It depends on the date key alone: rows
    that a delivery replaces have its date keys, so they lie in its parts."""
    part = F.expr(f"dim_date_key div {DATES_PER_PART}").cast("string")
    return facts.withColumn(PART, F.coalesce(part, F.lit("none")))


# Largest batch whose four fact keys are broadcast to the merge (about 10 MB):
# below it the stored fact table is not shuffled at all.
FACT_KEY_BROADCAST_ROWS = 250_000


def merge_facts(stored: DataFrame, facts: DataFrame, batch_rows: int | None = None) -> DataFrame:
    """Replace every stored row sharing its four keys (NULL matching NULL) with a
    batch row, and add the rest.

    ``batch_rows`` is the counted size of the batch (one fact row per sales row,
    so counting the sales rows is enough). At most ``FACT_KEY_BROADCAST_ROWS``
    and the batch keys are broadcast; otherwise, or when the size is unknown,
    Spark plans a shuffled join.
    """
    small = batch_rows is not None and batch_rows <= FACT_KEY_BROADCAST_ROWS
    return upsert_replace(stored.select(*FACT_COLUMNS), facts.select(*FACT_COLUMNS), FACT_KEYS,
                          broadcast=small)


def surviving_facts(rows: DataFrame, dims: Mapping[DimensionSpec, DataFrame],
                    load_col: str = "load_id") -> DataFrame:
    """The fact rows left of several deliveries merged one after another in
    ascending ``load_col``, as one batch ready to merge.

    ``dims`` must already hold every member of ``rows``; because a member's key
    never changes once given, the final dimensions resolve each delivery exactly
    as the dimensions of that delivery would. For each four-key group only the
    rows of the last delivery holding it survive, as they would after merging
    each delivery in turn. The last delivery per group comes from a partial
    aggregate, so a hot key group is pre-combined in every task.
    """
    facts = fact_rows(rows, dims, keep=(load_col,))
    last = facts.groupBy(*FACT_KEYS).agg(F.max(load_col).alias("_last")).alias("l")
    f = facts.alias("f")
    cond = [F.col(f"f.{k}").eqNullSafe(F.col(f"l.{k}")) for k in FACT_KEYS]
    cond.append(F.col(f"f.{load_col}") == F.col("l._last"))
    return f.join(last, cond, "left_semi").select(*FACT_COLUMNS)
