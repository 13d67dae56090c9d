"""Declarative specs of the star's dimensions and fact table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starflow.functions import prefix_token


@dataclass(frozen=True)
class DimensionSpec:
    """An SCD Type 1 dimension: a business key, attributes and a surrogate key.

    ``attributes`` are taken from the sales rows (the latest non-NULL value);
    ``derived`` attributes are computed from the business key itself.
    """

    name: str
    business_key: str
    key: str
    attributes: tuple[str, ...] = ()
    derived: tuple[tuple[str, Callable[[Column], Column]], ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [self.business_key, *self.attributes, *[n for n, _ in self.derived], self.key]

    @property
    def schema(self) -> StructType:
        fields = [StructField(c, StringType(), True) for c in self.columns[:-1]]
        return StructType([*fields, StructField(self.key, LongType(), True)])

    def with_derived(self, df):
        for name, fn in self.derived:
            df = df.withColumn(name, fn(F.col(self.business_key)))
        return df


DIM_MODEL = DimensionSpec("dim_model", "Model_ID", "dim_model_key",
                          derived=(("Model_Category", prefix_token),))
DIM_BRANCH = DimensionSpec("dim_branch", "Branch_ID", "dim_branch_key", attributes=("BranchName",))
DIM_DEALER = DimensionSpec("dim_dealer", "Dealer_ID", "dim_dealer_key", attributes=("DealerName",))
DIM_DATE = DimensionSpec("dim_date", "Date_ID", "dim_date_key")

# The order in which a load writes the dimensions; the fact table comes last.
SALES_DIMENSIONS = (DIM_MODEL, DIM_BRANCH, DIM_DEALER, DIM_DATE)
DIMENSIONS_BY_NAME = {d.name: d for d in SALES_DIMENSIONS}
FACT_TABLE = "fact_sales"
GOLD_TABLES = [*[d.name for d in SALES_DIMENSIONS], FACT_TABLE]
