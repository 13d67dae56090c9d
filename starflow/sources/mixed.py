"""Parquet folders whose files changed schema over the years, read as one table.

Spark merges schemas that differ in their columns, but not in a column's type. So the
files are first put into groups whose schemas do merge: all files are tried together,
and where that fails they are halved by age, since a schema tends to change once and
then stay. Spark reads the footers of a group in parallel. A few changes among many
files take a few tries each; any mixture gives the same rows.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType


def _merged_schema(spark: SparkSession, root: str, files: list[str]) -> StructType | None:
    """The merged schema of some files, or None if a column has several types."""
    try:
        return spark.read.option("mergeSchema", "true").option("basePath", root).parquet(*files).schema
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return None


def schema_groups(spark: SparkSession, path: str) -> list[tuple[StructType, list[str]]]:
    """The folder's files in groups, each with its merged schema. No column has two types
    within a group; groups that agree on their common columns are joined into one."""
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(path).select("modificationTime", "path"))
    todo = [[r.path for r in sorted(found.collect())]]
    groups: list[tuple[dict[str, DataType], list[str]]] = []
    while todo:
        files = todo.pop()
        if not files:
            continue
        schema = _merged_schema(spark, path, files)
        if schema is None:
            todo += [files[len(files) // 2:], files[:len(files) // 2]]
            continue
        types = {f.name: f.dataType for f in schema.fields}
        for known, members in groups:
            if all(known.get(c, t) == t for c, t in types.items()):
                known.update(types)
                members += files
                break
        else:
            groups.append((types, list(files)))
    out = []
    for types, files in groups:
        schema = StructType()
        for name, dtype in types.items():
            schema.add(name, dtype)
        out.append((schema, files))
    return out


def read_mixed(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Every row and column of a Parquet folder with files of several schemas.

    The columns of ``declared`` come first, with its types; the others follow by name,
    as text if their type changed. A column that a row's file lacks is NULL. A value
    that its declared type can't hold ends the read with an error instead of being lost.
    An empty folder has no rows.
    """
    groups = schema_groups(spark, path)
    types = {f.name: f.dataType for f in declared.fields}
    others: dict[str, DataType] = {}
    for schema, _ in groups:
        for field in schema.fields:
            if field.name not in types:
                same = others.get(field.name, field.dataType) == field.dataType
                others[field.name] = field.dataType if same else StringType()
    types |= dict(sorted(others.items()))
    rows = None
    for schema, files in groups:
        held = set(schema.fieldNames())
        part = spark.read.schema(schema).option("basePath", path).parquet(*files).select(*[
            (F.col(f"`{c}`") if c in held else F.lit(None)).cast(t).alias(c) for c, t in types.items()])
        rows = part if rows is None else rows.unionByName(part)
    return spark.createDataFrame([], declared) if rows is None else rows
