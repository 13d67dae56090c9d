"""Gold tables: external Parquet tables in the session catalog, kept as
immutable versions.

Stock Spark cannot ``MERGE`` into a Parquet table, and overwriting a folder that
the same plan reads deletes the input. So each write of a table goes to a new
folder ``<root>/<namespace>/<table>/v<number>``, and the catalog
entry is pointed at it once the write has committed (Spark's ``_SUCCESS``
marker). Readers therefore see either the previous version or the new one,
never a partial one, and a failed write leaves the previous version in place.
A small file ``_applied/v<number>``, created before the version, lists the raw
deliveries that the version contains, which is how a restarted run knows what it
already applied. Creating it also reserves the number for one writer.

A large table can be stored in parts, one folder per value of its column
``part``. A version then holds only the parts that were written anew, and its
small file names the folders of earlier versions that it keeps. In the catalog
such a table is a view over its current folders.

A part may also lie in several folders, when a write added rows beside the stored
ones in place of writing the part anew. The table then has key columns (``_keys``),
and readers see, for each key, the rows of the newest folder that holds it.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starflow.operators.merge import match_keys
from starflow.sources import storage
from starflow.sources.files import open_writers

_VERSION = re.compile(r"v(\d{8})")

# The column that names a row's part; it is stored in folder names only.
PART = "part"


@dataclass(frozen=True)
class Version:
    number: int
    path: str


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create a namespace (schema) if it is missing; repeating it is harmless."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Point the catalog entry ``name`` (``namespace.table``) at ``path``,
    creating the entry and its namespace when missing."""
    namespace, table = name.split(".", 1)
    ensure_namespace(spark, namespace)
    escaped = path.replace("'", "\\'")
    if spark.catalog.tableExists(name):
        # Setting the location also drops the cached file listing of the table.
        spark.sql(f"ALTER TABLE `{namespace}`.`{table}` SET LOCATION '{escaped}'")
    else:
        spark.sql(f"CREATE TABLE `{namespace}`.`{table}` USING parquet LOCATION '{escaped}'")


def register_view(spark: SparkSession, name: str, root: str, folders: list[str], keys: Sequence[str] = ()) -> None:
    """Let ``name`` show the rows of ``folders``, all below ``root``. Parts that lie in
    several folders show the newest rows of each of the ``keys``."""
    def files(some: list[str]) -> str:
        return f"parquet.`{root}/{{{','.join(f.removeprefix(f'{root}/') for f in some)}}}`"

    single, several = split_overlaid(folders)
    queries = [f"SELECT * FROM {files(single)}"] if single else []
    if several:
        last = f"max({_FOLDER_VERSION}) OVER (PARTITION BY {', '.join(f'`{k}`' for k in keys)})"
        queries.append(f"SELECT * EXCEPT (_version, _last) FROM (SELECT *, {_FOLDER_VERSION} AS _version, {last} AS _last "
                       f"FROM {files(several)}) WHERE _version = _last")
    namespace, view = name.split(".", 1)
    ensure_namespace(spark, namespace)
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{view}` AS {' UNION ALL '.join(queries)}")


# The version number in the path of a row's file: .../v00000007/part=3/<file>.
_FOLDER_VERSION = "cast(substr(substring_index(_metadata.file_path, '/', -3), 2, 8) AS int)"


def split_overlaid(folders: Iterable[str]) -> tuple[list[str], list[str]]:
    """The folders of parts that lie in one folder, and those of parts in several."""
    folders = list(folders)
    names = Counter(f.rsplit("/", 1)[1] for f in folders)
    several = [f for f in folders if names[f.rsplit("/", 1)[1]] > 1]
    return [f for f in folders if names[f.rsplit("/", 1)[1]] == 1], several


def newest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of rows read from several versions' folders, those of the newest version that
    holds their ``keys``, NULL matching NULL."""
    last = F.max("_version").over(Window.partitionBy(*keys))
    return (rows.withColumn("_version", F.expr(_FOLDER_VERSION)).withColumn("_last", last)
            .where("_version = _last").select(*rows.columns))


def write_external_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` as the table ``name`` with its files at ``path``, replacing the
    table's rows, and return the table read back by name."""
    spark = df.sparkSession
    namespace = name.split(".", 1)[0]
    ensure_namespace(spark, namespace)
    df.write.mode("overwrite").option("path", path).format("parquet").saveAsTable(name)
    return spark.table(name)


def read_or_empty(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """The table ``name`` when it exists, otherwise a relation with no rows and
    the given columns and types, so a first load runs the same plan as a later
    one. The empty relation folds away at optimisation time."""
    if spark.catalog.tableExists(name):
        return spark.table(name)
    return spark.createDataFrame([], schema)


# Bits of the table by which rows without a counterpart are left out early (16 MB).
_MARK_WORDS_LOG2 = 21


def possible_matches(rows: DataFrame, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The ``rows`` whose ``columns`` may equal those of a row of ``keys``, NULL matching
    NULL: all that do, and a few others. The hash of each key marks one bit in a broadcast
    table of fixed size, so ``rows`` are not shuffled, however many keys there are."""
    key_hash = F.xxhash64(*columns)
    word, bit = F.shiftrightunsigned(key_hash, 64 - _MARK_WORDS_LOG2), key_hash.bitwiseAND(F.lit(63)).cast("int")
    marks = (keys.select(word.alias("_word"), bit.alias("_bit"))
             .groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_marks")))
    return (rows.withColumn("_word", word).withColumn("_bit", bit).join(F.broadcast(marks), "_word")
            .where("getbit(_marks, _bit) = 1").select(*rows.columns))


class TableStore:
    """The versioned gold tables of one namespace under a storage root."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "gold"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace

    def qualified(self, table: str) -> str:
        return f"{self.namespace}.{table}"

    def table_root(self, table: str) -> str:
        return f"{self.root}/{self.namespace}/{table}"

    def versions(self, table: str, committed: bool = True) -> list[Version]:
        found = []
        base = self.table_root(table)
        for name in storage.list_dir_names(self.spark, base):
            m = _VERSION.fullmatch(name)
            if m:
                found.append(Version(int(m.group(1)), f"{base}/{name}"))
        found.sort(key=lambda v: v.number)
        if committed:
            found = [v for v in found if storage.exists(self.spark, f"{v.path}/_SUCCESS")]
        return found

    def current(self, table: str) -> Version | None:
        """The newest committed version; folders of writes that never committed
        are skipped."""
        for version in reversed(self.versions(table, committed=False)):
            if storage.exists(self.spark, f"{version.path}/_SUCCESS"):
                return version
        return None

    def _record(self, table: str, number: int) -> str:
        return f"{self.table_root(table)}/_applied/v{number:08d}"

    def applied_loads(self, table: str) -> frozenset[int]:
        """The raw deliveries that the current version contains, in whatever
        order they were applied."""
        return self.loads_of(table, self.current(table))

    def loads_of(self, table: str, version: Version | None) -> frozenset[int]:
        """The raw deliveries that ``version`` contains; none without a version."""
        if version is None:
            return frozenset()
        applied = storage.read_text(self.spark, self._record(table, version.number)).partition("\n")[0]
        return frozenset(map(int, applied.split()))

    def base(self, table: str) -> Version | None:
        """The newest committed version that was written afresh, not by a merge:
        the state that the deliveries since then were merged into."""
        found = [v for v in self.versions(table) if storage.exists(self.spark, self._base_mark(table, v.number))]
        return found[-1] if found else None

    def _base_mark(self, table: str, number: int) -> str:
        return f"{self.table_root(table)}/_base/v{number:08d}"

    def folders(self, table: str, version: Version | None = None) -> list[str]:
        """The folders that hold the rows of a version, by default the current one:
        one per part, or a single one when the table is not stored in parts."""
        cur = version or self.current(table)
        if cur is None:
            return []
        own = [f"{cur.path}/{n}" for n in storage.list_dir_names(self.spark, cur.path) if n.startswith(f"{PART}=")]
        kept = storage.read_text(self.spark, self._record(table, cur.number)).split("\n")[1:]
        return own + [f"{self.table_root(table)}/{k}" for k in kept] or [cur.path]

    def read(self, table: str, schema: StructType | None = None) -> DataFrame | None:
        """The current version, read by path, so the frame keeps seeing this
        version even after later writes. A known ``schema`` skips reading it
        from the files."""
        folders = self.folders(table)
        return self.read_folders(table, folders, schema) if folders else None

    def read_folders(self, table: str, folders: Sequence[str], schema: StructType | None = None) -> DataFrame:
        """The rows of some folders of a version. Give all folders of a part or none."""
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        single, several = split_overlaid(folders)
        if not several:
            return reader.parquet(*folders)
        rows = newest_rows(reader.parquet(*several), self.keys(table))
        return reader.parquet(*single).unionByName(rows) if single else rows

    def difference(self, table: str, before: Sequence[str], after: Sequence[str], schema: StructType) -> DataFrame:
        """What a version, given by its folders, shows more (``_sign`` 1) or less (-1) than
        the one before it. Rows that both show may occur once with each sign.

        Parts written anew are compared whole. Where rows were added beside the stored
        ones, only these and the rows that they replace are returned."""
        def part(folder: str) -> str:
            return folder.rsplit("/", 1)[1]

        changed = {part(f) for f in set(before) ^ set(after)}
        gone, new = ([f for f in side if part(f) in changed] for side in (before, after))
        anew = {part(f) for f in set(gone) - set(new)} | (changed - {part(f) for f in gone})
        sides = [(sign, [f for f in side if part(f) in anew]) for sign, side in ((1, new), (-1, gone))]
        found = [self.read_folders(table, folders, schema).withColumn("_sign", F.lit(sign)) for sign, folders in sides if folders]
        beside, added = ([f for f in side if part(f) not in anew] for side in (gone, sorted(set(new) - set(gone))))
        if added:
            keys, reader = self.keys(table), self.spark.read.schema(schema)
            more = reader.parquet(*added)
            stored = reader.parquet(*beside).withColumn("_version", F.expr(_FOLDER_VERSION))
            last = F.max("_version").over(Window.partitionBy(*keys))
            shown = possible_matches(stored, more, keys).withColumn("_last", last).where("_version = _last")
            replaced = match_keys(shown.select(*more.columns), more, keys, "left_semi")
            found += [more.withColumn("_sign", F.lit(1)), replaced.withColumn("_sign", F.lit(-1))]
        if not found:
            return self.spark.createDataFrame([], schema).withColumn("_sign", F.lit(1))
        return reduce(DataFrame.unionByName, found)

    def keys(self, table: str) -> list[str]:
        """The columns by which newer rows replace older ones, if any write added rows
        beside stored ones."""
        return storage.read_text(self.spark, f"{self.table_root(table)}/_keys").split("\n")

    def split_folders(self, table: str, parts: Iterable[str],
                      version: Version | None = None) -> tuple[list[str], list[str]]:
        """The folders of a version, by default the current one, that may hold rows
        of ``parts``, and the others."""
        names = {f"{PART}={p}" for p in parts}
        touched, kept = [], []
        for folder in self.folders(table, version):
            name = folder.rsplit("/", 1)[1]
            (touched if name in names or not name.startswith(f"{PART}=") else kept).append(folder)
        return touched, kept

    def read_or_empty(self, table: str, schema: StructType) -> DataFrame:
        df = self.read(table, schema)
        if df is None:
            return self.spark.createDataFrame([], schema)
        return df.select(*schema.fieldNames())

    def write(self, df: DataFrame, table: str, loads: Iterable[int] = (), keep: Iterable[str] = (),
              afresh: bool = False, replaces: Sequence[str] = ()) -> Version:
        """Write ``df`` as the next version, which contains the deliveries
        ``loads``, and point the catalog at it. With a column ``part`` the rows are
        stored in parts, and the folders ``keep`` of earlier versions stay in use.
        ``afresh`` marks rows that do not build on the version before (:meth:`base`).
        With ``replaces``, always the same columns for a table, the rows take the place
        of all rows in the ``keep`` folders that share these columns' values."""
        if replaces:
            storage.create_text(self.spark, f"{self.table_root(table)}/_keys", "\n".join(replaces))
        taken = self.versions(table, committed=False)
        root = self.table_root(table)
        number = (taken[-1].number if taken else 0) + 1
        applied = "\n".join([" ".join(map(str, sorted(loads))), *[k.removeprefix(f"{root}/") for k in keep]])
        while not storage.create_text(self.spark, self._record(table, number), applied):
            number += 1
        if afresh:
            storage.create_text(self.spark, self._base_mark(table, number), "")
        path = f"{root}/v{number:08d}"
        in_parts = PART in df.columns
        try:
            if in_parts:
                # One part's rows meet in few tasks, so it gets few files; adaptive
                # execution splits a large part over several tasks.
                with open_writers(self.spark):
                    df.hint("rebalance", PART).write.mode("errorifexists").partitionBy(PART).parquet(path)
            else:
                df.write.mode("errorifexists").parquet(path)
        except Exception:
            # The number is this call's own, and so is what it has written.
            storage.remove_own_output(self.spark, path)
            raise
        if in_parts and self.folders(table) == [path]:
            # No rows at all: an empty file keeps the columns for readers by name.
            df.drop(PART).limit(0).write.parquet(f"{path}/{PART}=none")
        self._register(table)
        return Version(number, path)

    def _register(self, table: str) -> None:
        folders = self.folders(table)
        if folders[0].rsplit("/", 1)[1].startswith(f"{PART}="):
            register_view(self.spark, self.qualified(table), self.table_root(table), folders, self.keys(table))
        else:
            register_table(self.spark, self.qualified(table), folders[0])

    def stage(self, df: DataFrame, partition_by: Iterable[str] = ()) -> str:
        """Store rows that later writes need several times. The caller removes the
        returned folder after those writes."""
        path = f"{self.root}/{self.namespace}/_staged/{uuid.uuid4().hex}"
        with open_writers(self.spark):
            df.write.partitionBy(*partition_by).parquet(path)
        return path

    def remove_staged(self, path: str) -> None:
        """Delete rows that :meth:`stage` stored, once nothing reads them."""
        storage.remove_own_output(self.spark, path)

    def attach(self, tables: list[str]) -> None:
        """Register the current version of each table in this session's catalog,
        as a new session must before reading the tables by name."""
        for table in tables:
            if self.current(table) is not None:
                self._register(table)
