"""starflow: incremental dimensional modelling on Apache Spark.

Raw sales records move through three layers:

* bronze - the raw feed, one Parquet folder of delivered sales lines;
* silver - the same rows plus two derived columns (``Model_Category``,
  ``Unit_price``), stored as Parquet partitioned by delivery;
* gold - a star schema of SCD Type 1 dimensions with stable surrogate keys and
  a fact table keyed by those dimensions, kept as versioned external tables.

Every operator is a ``DataFrame -> DataFrame`` function built from the public
DataFrame API, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
