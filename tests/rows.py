"""Hand-built sales rows for the tests. All names and values are made up."""

from __future__ import annotations

import datetime as dt

from starflow.sources.schemas import RAW_SCHEMA


def at(load: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2020, 1, load, 12, minute, tzinfo=dt.timezone.utc)


# Branch_ID, BranchName, Dealer_ID, DealerName, Model_ID, Date_ID, Year, Revenue, Units_sold, load_id, loaded_at
BATCH1 = [
    ("B1", "North", "D1", "Acme", "Alfa-M1", "DT20200101", 2020, 100, 2, 1, at(1, 0)),
    ("B1", "North", "D1", "Acme", "Alfa-M1", "DT20200101", 2020, 70, 1, 1, at(1, 1)),
    ("B2", "South", "D2", "Bolt", "Beta-X-9", "DT20200102", 2020, 90, 3, 1, at(1, 2)),
    ("B2", "South", "D2", "Bolt", "Gamma", "DT20210103", 2021, 50, 0, 1, at(1, 3)),
    ("B2", "South", None, None, "Gamma", "DT20210103", 2021, 40, 1, 1, at(1, 4)),
]
BATCH2 = [
    ("B1", "North", "D1", "Acme Ltd", "Alfa-M1", "DT20200101", 2020, 200, 4, 2, at(2, 0)),
    ("B3", "East", "D3", "Core", "Delta-M2", "DT20210104", 2021, 30, None, 2, at(2, 1)),
    ("B3", "Eastside", "D3", "Core", "Delta-M2", "DT20210105", 2021, 60, 2, 2, at(2, 2)),
    ("B2", None, "D2", None, "-Lead", "DT20200102", 2020, -90, -3, 2, at(2, 3)),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
