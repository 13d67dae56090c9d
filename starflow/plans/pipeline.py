"""Bronze to gold as one Spark application: silver, then the four dimensions,
then the fact table, each stored before the next step reads it.

The silver folder is partitioned by delivery (``load_id``), so an incremental
run adds or replaces one delivery's partition and a rerun of that delivery
replaces the same partition. Gold tables live in a :class:`TableStore`; each
version records the deliveries it contains, which makes every step safe to
repeat: a restarted run skips what is recorded and redoes the rest. A delivery
that arrives late is merged together with the later ones already applied, so it
is not lost and newer data still wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.plans.dimensions import build_dimension, delivered_members, merge_delivered
from starflow.plans import facts as fact_plans
from starflow.plans.facts import fact_rows, merge_facts, surviving_facts, with_part
from starflow.plans.silver import to_silver
from starflow.plans.specs import DIMENSIONS_BY_NAME, FACT_TABLE, GOLD_TABLES, SALES_DIMENSIONS, DimensionSpec
from starflow.sources import storage
from starflow.sources.files import overwrite_parquet, read_parquet, write_partitions
from starflow.sources.schemas import FACT_COLUMNS, FACT_KEYS, FACT_SCHEMA, SILVER_SCHEMA
from starflow.sources.tables import PART, TableStore, ensure_namespace


def in_parallel(fn, items) -> None:
    """Run ``fn`` on each item from its own thread. The dimensions of a load are
    independent of one another, so their Spark jobs are submitted together and
    share the cluster instead of waiting on each other's stages."""
    items = list(items)
    if not items:
        return
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        for done in [pool.submit(fn, item) for item in items]:
            done.result()


def delivery_numbers(raw: DataFrame) -> list[int]:
    """The delivery numbers of a feed, ascending."""
    rows = raw.select("load_id").where(F.col("load_id").isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


class SalesPipeline:
    """The sales star under one storage root.

    ``root`` holds ``<silver_namespace>/carsales`` (the silver folder) and the
    gold tables under ``<gold_namespace>/``; the gold tables are registered in
    the session catalog as ``<gold_namespace>.<table>``.
    """

    def __init__(self, spark: SparkSession, root: str, gold_namespace: str = "gold",
                 silver_namespace: str = "silver"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.silver_namespace = silver_namespace
        self.store = TableStore(spark, self.root, gold_namespace)
        self.silver_path = f"{self.root}/{silver_namespace}/carsales"

    # -- reading ---------------------------------------------------------
    def silver(self) -> DataFrame:
        """The silver folder, read by path with its declared schema."""
        return read_parquet(self.spark, self.silver_path, SILVER_SCHEMA)

    def table(self, name: str) -> DataFrame:
        schema = FACT_SCHEMA if name == FACT_TABLE else DIMENSIONS_BY_NAME[name].schema
        df = self.store.read(name, schema)
        if df is None:
            raise LookupError(f"gold table {name} has not been written")
        return df

    def fact_folders(self, folders: Sequence[str]) -> DataFrame:
        """The fact rows of some of the table's folders, perhaps none."""
        if not folders:
            return self.spark.createDataFrame([], FACT_SCHEMA)
        return self.store.read_folders(FACT_TABLE, folders, FACT_SCHEMA)

    def dimensions(self) -> dict:
        return {spec: self.table(spec.name) for spec in SALES_DIMENSIONS}

    def row_counts(self) -> DataFrame:
        """One row per dataset with its row count, as a lazy frame."""
        parts = [self.silver().agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit("silver").alias("dataset"), "row_count")]
        for name in GOLD_TABLES:
            parts.append(self.table(name).agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("dataset"), "row_count"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select("dataset", F.col("row_count").cast("long"))

    # -- setup -------------------------------------------------------------
    def ensure_namespaces(self) -> None:
        ensure_namespace(self.spark, self.silver_namespace)
        ensure_namespace(self.spark, self.store.namespace)

    def seed(self, tables: Mapping[str, DataFrame]) -> None:
        """Store existing gold tables as the starting state, recording no delivery."""
        self.ensure_namespaces()

        def store(name):
            cols = FACT_COLUMNS if name == FACT_TABLE else DIMENSIONS_BY_NAME[name].columns
            rows = tables[name].select(*cols)
            self.store.write(with_part(rows) if name == FACT_TABLE else rows, name, afresh=True)

        in_parallel(store, [n for n in GOLD_TABLES if n in tables])

    # -- full refresh --------------------------------------------------------
    def full_refresh(self, raw: DataFrame) -> DataFrame:
        """Rebuild silver and gold from the whole raw feed; stored gold tables are
        replaced, not read. Each table records the deliveries of the feed, so a
        later incremental run only applies others. Returns the row count of each
        written dataset."""
        self.ensure_namespaces()
        loads = delivery_numbers(raw)
        overwrite_parquet(to_silver(raw), self.silver_path, partition_by=["load_id"])
        silver = self.silver()
        in_parallel(lambda spec: self.store.write(build_dimension(silver, spec), spec.name, loads, afresh=True),
                    SALES_DIMENSIONS)
        self.store.write(with_part(fact_rows(silver, self.dimensions())), FACT_TABLE, loads, afresh=True)
        return self.row_counts()

    # -- incremental ---------------------------------------------------------
    def is_applied(self, load_id: int, tables: Sequence[str] = tuple(GOLD_TABLES)) -> bool:
        return all(load_id in self.store.applied_loads(t) for t in tables)

    def apply_loads(self, raw: DataFrame, load_ids: Sequence[int],
                    tables: Sequence[str] = tuple(GOLD_TABLES), write_silver: bool = True,
                    force: bool = False) -> None:
        """Apply the deliveries ``load_ids`` as one commit per table: the silver
        partitions, then the four dimensions (together), then the fact table,
        which resolves its keys against the dimensions as committed.

        A table that holds all of ``load_ids`` is skipped unless ``force``.
        Re-applying deliveries a table already holds gives the same table, so a
        partly applied group is simply redone. Deliveries later than one of
        ``load_ids`` that a table already holds are merged again with it; their
        rows come from silver, or from ``raw`` when silver is not written.
        """
        group = set(load_ids)
        applied = {t: self.store.applied_loads(t) for t in tables}
        pending = [t for t in tables if force or not group <= applied[t]]
        if not pending:
            return
        if write_silver:
            # One scan of the feed per delivery lands it in silver; the
            # dimensions and facts then read only that partition.
            write_partitions(to_silver(raw.where(F.col("load_id").isin(sorted(group)))), self.silver_path, ["load_id"])
        source = self.silver() if write_silver else to_silver(raw)

        to_merge = {t: sorted(group | {k for k in applied[t] if k > min(group)}) for t in pending}
        specs = [spec for spec in SALES_DIMENSIONS if spec.name in pending]
        if specs:
            self._merge_dimensions(source, specs, to_merge, {s.name: applied[s.name] | group for s in specs})
        if FACT_TABLE in pending:
            rows = source.where(F.col("load_id").isin(to_merge[FACT_TABLE]))
            facts = fact_rows if len(to_merge[FACT_TABLE]) == 1 else surviving_facts
            self._merge_facts(facts(rows, self.dimensions()), applied[FACT_TABLE] | group)

    def _merge_dimensions(self, source: DataFrame, specs: Sequence[DimensionSpec],
                          to_merge: Mapping[str, list[int]], loads: Mapping[str, Iterable[int]]) -> None:
        """Merge the deliveries ``to_merge`` of each dimension. One scan of the sales
        rows gives the members of all dimensions; only these are read again."""
        needed = sorted({k for s in specs for k in to_merge[s.name]})
        staged = self.store.stage(delivered_members(source.where(F.col("load_id").isin(needed)), specs))
        members = self.spark.read.schema("member STRING, dimension STRING, load_id LONG, name STRING").parquet(staged)

        def merge(spec):
            delivered = members.where(F.col("load_id").isin(to_merge[spec.name]))
            stored = self.store.read_or_empty(spec.name, spec.schema)
            merged = merge_delivered(stored, delivered, spec, single=len(to_merge[spec.name]) == 1)
            self.store.write(merged, spec.name, loads[spec.name])

        try:
            in_parallel(merge, specs)
        finally:
            storage.remove_own_output(self.spark, staged)

    def _merge_facts(self, batch: DataFrame, loads: Iterable[int]) -> None:
        """Merge a batch of fact rows into the stored table, touching only the parts
        that hold its date keys. The batch is stored first: its size, its parts and
        the merge then come from one run of the star join.

        A small batch rewrites its parts. A large one is added beside the stored rows,
        which it replaces when they are read: a merge then costs what the batch does,
        however large the table is."""
        staged = self.store.stage(with_part(batch))
        try:
            rows = self.spark.read.schema(f"{FACT_SCHEMA.toDDL()}, {PART} STRING").parquet(staged)
            sizes = {r[0]: r[1] for r in rows.groupBy(PART).count().collect()}
            touched, kept = self.store.split_folders(FACT_TABLE, sizes)
            in_parts = all(f"/{PART}=" in f for f in touched)
            if touched and in_parts and sum(sizes.values()) > fact_plans.FACT_KEY_BROADCAST_ROWS:
                self.store.write(rows, FACT_TABLE, loads, kept + touched, replaces=FACT_KEYS)
                return
            stored = self.fact_folders(touched)
            self.store.write(with_part(merge_facts(stored, rows, sum(sizes.values()))), FACT_TABLE, loads, kept)
        finally:
            storage.remove_own_output(self.spark, staged)

    def run_incremental(self, raw: DataFrame, tables: Sequence[str] = tuple(GOLD_TABLES),
                        write_silver: bool = True, loads_per_commit: int | None = 1,
                        load_ids: Iterable[int] | None = None) -> None:
        """Apply every delivery of ``raw`` (or those in ``load_ids``) in ascending
        ``load_id``.

        With ``loads_per_commit=1`` each delivery is merged and committed on its
        own. A larger value, or ``None`` for the whole backlog, catches up with
        one set-based merge per group of deliveries, which gives the same tables
        with one rewrite per group instead of one per delivery. Deliveries
        already recorded in every table are skipped.
        """
        self.ensure_namespaces()
        if load_ids is None:
            load_ids = delivery_numbers(raw)
        pending = [k for k in sorted(load_ids) if not self.is_applied(k, tables)]
        step = loads_per_commit or max(1, len(pending))
        if len(pending) <= step:
            if pending:
                self.apply_loads(raw, pending, tables, write_silver)
            return
        # Late deliveries are merged with later ones already applied, so these are needed as well.
        later = {k for t in tables for k in self.store.applied_loads(t) if k > pending[0]}
        with self.split_feed(raw.where(F.col("load_id").isin(sorted(later.union(pending))))) as rows:
            for i in range(0, len(pending), step):
                self.apply_loads(rows, pending[i:i + step], tables, write_silver)

    @contextmanager
    def split_feed(self, raw: DataFrame) -> Iterator[DataFrame]:
        """The feed stored by delivery for as long as it is needed: one scan splits
        it, and each commit then reads only its own delivery."""
        split = self.store.stage(raw, partition_by=["load_id"])
        try:
            yield read_parquet(self.spark, split, raw.schema)
        finally:
            storage.remove_own_output(self.spark, split)

    def merge_report(self, raw: DataFrame) -> DataFrame:
        """Apply the deliveries of ``raw``, none of them applied before, and report
        for each what its merge did to the fact table: rows before and after,
        replaced rows, added rows and distinct dates (NULL counting as one). The table
        is counted once; after that, only what each merge changed."""
        sizes, before = [], self.table(FACT_TABLE).count()
        folders = self.store.folders(FACT_TABLE)
        with self.split_feed(raw) as feed:
            for k in delivery_numbers(feed):
                self.run_incremental(feed, write_silver=False, load_ids=[k])
                merged = self.store.folders(FACT_TABLE)
                change = self.store.difference(FACT_TABLE, folders, merged, FACT_SCHEMA).agg(F.sum("_sign")).first()[0]
                sizes.append((k, before, before + (change or 0)))
                before, folders = sizes[-1][2], merged
        dates = F.count_distinct("Date_ID") + F.max(F.col("Date_ID").isNull().cast("int"))
        added = raw.groupBy("load_id").agg(F.count(F.lit(1)).alias("rows_added"), dates.alias("dates_touched"))
        merges = self.spark.createDataFrame(sizes, "load_id long, rows_before long, rows_after long")
        return merges.join(added, "load_id").select(
            "load_id", "rows_before", (F.col("rows_before") + F.col("rows_added") - F.col("rows_after")).alias("rows_removed"),
            "rows_added", "rows_after", "dates_touched")

    # -- replay check --------------------------------------------------------
    def replay_check(self, raw: DataFrame, load_ids: Iterable[int] | None = None) -> DataFrame:
        """Apply each delivery, then apply it again, and count per delivery and
        gold table the rows in the multiset symmetric difference of the table
        before and after the repeat (surrogate keys included).

        Both versions stay on storage, so the differences are computed in one
        aggregate per table over all deliveries after the loads have run. Folders that
        both versions hold are not read, unless the repeat added rows beside them that
        differ from the delivery's own (:meth:`_changed_folders`).
        """
        self.ensure_namespaces()
        if load_ids is None:
            load_ids = delivery_numbers(raw)
        pairs: dict[str, list[tuple[int, list[str], list[str]]]] = {t: [] for t in GOLD_TABLES}
        with self.split_feed(raw) as feed:
            for k in sorted(load_ids):
                self.apply_loads(feed, [k])
                before = {t: self.store.folders(t) for t in GOLD_TABLES}
                self.apply_loads(feed, [k], force=True)
                for t in GOLD_TABLES:
                    pairs[t].append((k, *self._changed_folders(t, before[t], self.store.folders(t))))
        out = None
        for table, versions in pairs.items():
            part = symmetric_difference_counts(self.store, table, versions).select(
                "load_id", F.lit(table).alias("dataset"), "changed_rows")
            out = part if out is None else out.unionByName(part)
        return out

    def _changed_folders(self, table: str, before: list[str], after: list[str]) -> tuple[list[str], list[str]]:
        """The folders of two successive versions between which all their differences lie.

        Parts with the same folders are the same. Where the later version only added
        folders, they hide rows of the same keys. If they repeat the newest folders of
        the version before row by row, they hide exactly these, and comparing the two
        is enough; otherwise the changed parts are compared whole."""
        names = {f.rsplit("/", 1)[1] for f in set(before) ^ set(after)}
        old, new = ([f for f in side if f.rsplit("/", 1)[1] in names] for side in (before, after))
        added = sorted(set(new) - set(old))
        if not added or not set(old) < set(new):
            return old, new
        newest = sorted({f.rsplit("/", 1)[1]: f for f in sorted(old)}.values())
        sides = [self.spark.read.schema(FACT_SCHEMA).parquet(*folders) for folders in (newest, added)]
        signed = sides[0].withColumn("_sign", F.lit(1)).unionByName(sides[1].withColumn("_sign", F.lit(-1)))
        differ = signed.groupBy(*FACT_COLUMNS).agg(F.sum("_sign").alias("_d")).where("_d <> 0")
        return (old, new) if differ.limit(1).count() else ([], [])


def symmetric_difference_counts(store: TableStore, table: str,
                                versions: Sequence[tuple[int, list[str], list[str]]]) -> DataFrame:
    """For each ``(load_id, folders before, folders after)``, the number of rows in
    the multiset symmetric difference of the two lists of the table's folders."""
    spark, sides = store.spark, None
    schema = FACT_SCHEMA if table == FACT_TABLE else DIMENSIONS_BY_NAME[table].schema
    for load_id, before, after in versions:
        for folders, sign in ((before, 1), (after, -1)):
            if not folders:
                continue
            df = store.read_folders(table, folders, schema).select(F.lit(load_id).cast("long").alias("load_id"),
                                                 F.lit(sign).alias("_sign"), "*")
            sides = df if sides is None else sides.unionByName(df)
    loads = spark.createDataFrame([(k,) for k, _, _ in versions], "load_id long")
    if sides is None:
        return loads.withColumn("changed_rows", F.lit(0).cast("long"))
    cols = [c for c in sides.columns if c not in ("load_id", "_sign")]
    per_row = sides.groupBy("load_id", *cols).agg(F.sum("_sign").alias("_d"))
    per_load = per_row.groupBy("load_id").agg(F.sum(F.abs("_d")).cast("long").alias("changed_rows"))
    return (loads.join(per_load, "load_id", "left")
            .select("load_id", F.coalesce("changed_rows", F.lit(0)).cast("long").alias("changed_rows")))
