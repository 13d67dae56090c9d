"""Declared schemas of every layer. Column names keep the feed's spelling."""

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The nine source columns of a sales line, as delivered.
SALE_COLUMNS = ["Branch_ID", "BranchName", "Dealer_ID", "DealerName", "Model_ID",
                "Date_ID", "Year", "Revenue", "Units_sold"]

RAW_SCHEMA = _schema(
    ("Branch_ID", StringType()), ("BranchName", StringType()),
    ("Dealer_ID", StringType()), ("DealerName", StringType()),
    ("Model_ID", StringType()), ("Date_ID", StringType()),
    ("Year", IntegerType()), ("Revenue", LongType()), ("Units_sold", LongType()),
    ("load_id", LongType()), ("loaded_at", TimestampType()),
)
RAW_COLUMNS = RAW_SCHEMA.fieldNames()

SILVER_SCHEMA = _schema(*[(f.name, f.dataType) for f in RAW_SCHEMA.fields],
                        ("Model_Category", StringType()), ("Unit_price", DoubleType()))
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()

FACT_SCHEMA = _schema(
    ("Revenue", LongType()), ("Units_sold", LongType()), ("Unit_price", DoubleType()),
    ("dim_dealer_key", LongType()), ("dim_branch_key", LongType()),
    ("dim_model_key", LongType()), ("dim_date_key", LongType()),
)
FACT_COLUMNS = FACT_SCHEMA.fieldNames()
FACT_KEYS = ["dim_dealer_key", "dim_branch_key", "dim_model_key", "dim_date_key"]

# A feed whose sales lines carry an id: each row is one delivery (change) of a line.
LINE_SCHEMA = StructType([*_schema(("change_id", LongType()), ("line_id", LongType())).fields, *RAW_SCHEMA.fields])
LINE_SILVER_SCHEMA = StructType([*LINE_SCHEMA.fields, *SILVER_SCHEMA.fields[len(RAW_COLUMNS):]])
LINE_FACT_SCHEMA = StructType([*_schema(("line_id", LongType())).fields, *FACT_SCHEMA.fields])
