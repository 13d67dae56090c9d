"""Reference SQL for the jobs, written for DuckDB over views named after the
tables (``car_sales_raw``, ``gold_dim_model`` ... ``gold_fact_sales``).

Each constant states what one job returns, independently of the Spark plan, so
the tests can compare the two. Jobs whose result is an estimate have none.
"""

from __future__ import annotations

CATEGORY = "split_part(Model_ID, '-', 1)"
UNIT_PRICE = "CASE WHEN Units_sold <> 0 THEN CAST(Revenue AS DOUBLE) / CAST(Units_sold AS DOUBLE) END"

RAW_ROWS_SQL = "SELECT * FROM car_sales_raw"

SILVER_ROWS_SQL = f"""
SELECT *, {CATEGORY} AS Model_Category, {UNIT_PRICE} AS Unit_price FROM car_sales_raw
"""

UNITS_BY_YEAR_BRANCH_SQL = """
SELECT Year, BranchName, CAST(sum(Units_sold) AS BIGINT) AS Total_units_sold
FROM car_sales_raw GROUP BY Year, BranchName
ORDER BY Year ASC NULLS FIRST, Total_units_sold DESC NULLS LAST, BranchName ASC NULLS FIRST
"""


def _latest_names(bk: str, name: str, by_load: bool) -> str:
    """Per business key (and delivery): the non-NULL name of the latest row,
    ties to the greatest name."""
    part = f"{bk}, load_id" if by_load else bk
    return f"""
    SELECT {part}, {name} FROM (
      SELECT {part}, {name}, row_number() OVER (
        PARTITION BY {part} ORDER BY loaded_at DESC, {name} DESC) AS rn
      FROM car_sales_raw WHERE {bk} IS NOT NULL AND {name} IS NOT NULL) WHERE rn = 1"""


def _incoming(bk: str, name: str) -> str:
    """Members of the whole feed taken as one batch, with their latest name."""
    return f"""
    SELECT m.{bk}, n.{name}
    FROM (SELECT DISTINCT {bk} FROM car_sales_raw WHERE {bk} IS NOT NULL) m
    LEFT JOIN ({_latest_names(bk, name, False)}) n USING ({bk})"""


def _initial_dimension(bk: str, attr: str | None, key: str) -> str:
    if attr is None:
        members = f"SELECT DISTINCT {bk} FROM car_sales_raw WHERE {bk} IS NOT NULL"
        cols = bk
    elif attr == "Model_Category":
        members = f"SELECT DISTINCT {bk}, {CATEGORY} AS Model_Category FROM car_sales_raw WHERE {bk} IS NOT NULL"
        cols = f"{bk}, {attr}"
    else:
        members = _incoming(bk, attr)
        cols = f"{bk}, {attr}"
    return f"""
SELECT {cols}, CAST(row_number() OVER (ORDER BY md5({bk}), {bk}) AS BIGINT) AS {key}
FROM ({members}) x"""


def _folded_dimension(bk: str, attr: str | None, key: str, stored: str) -> str:
    """A stored dimension after every delivery is applied in ascending order:
    stored members absent from the feed stay, stored members present take the
    attribute of their last delivery, new members are numbered above the stored
    maximum by first delivery, then MD5."""
    if attr is None:
        member_cols, pick, attr_cols = "", "", ""
    elif attr == "Model_Category":
        member_cols = f", {CATEGORY.replace('Model_ID', 's.Model_ID')} AS Model_Category"
        pick, attr_cols = "", ", Model_Category"
    else:
        member_cols = f", n.{attr}"
        pick = (f" LEFT JOIN ({_latest_names(bk, attr, True)}) n"
                f" ON n.{bk} = s.{bk} AND n.load_id = s.last_load")
        attr_cols = f", {attr}"
    return f"""
WITH span AS (
  SELECT {bk}, min(load_id) AS first_load, max(load_id) AS last_load
  FROM car_sales_raw WHERE {bk} IS NOT NULL GROUP BY {bk}),
members AS (SELECT s.{bk}, s.first_load{member_cols} FROM span s{pick}),
top AS (SELECT coalesce(max({key}), 0) AS mk FROM {stored})
SELECT d.{bk}{', d.' + attr if attr else ''}, d.{key} FROM {stored} d
WHERE d.{bk} NOT IN (SELECT {bk} FROM members)
UNION ALL
SELECT x.{bk}{attr_cols.replace(', ', ', x.') if attr else ''}, d.{key}
FROM members x JOIN {stored} d ON d.{bk} = x.{bk}
UNION ALL
SELECT x.{bk}{attr_cols.replace(', ', ', x.') if attr else ''},
       CAST((SELECT mk FROM top) + row_number() OVER (ORDER BY x.first_load, md5(x.{bk}), x.{bk}) AS BIGINT)
FROM members x WHERE x.{bk} NOT IN (SELECT {bk} FROM {stored})"""


DIMENSIONS = [("dim_model", "Model_ID", "Model_Category", "dim_model_key"),
              ("dim_branch", "Branch_ID", "BranchName", "dim_branch_key"),
              ("dim_dealer", "Dealer_ID", "DealerName", "dim_dealer_key"),
              ("dim_date", "Date_ID", None, "dim_date_key")]

DIM_MODEL_INITIAL_SQL = _initial_dimension("Model_ID", "Model_Category", "dim_model_key")
DIM_BRANCH_INITIAL_SQL = _initial_dimension("Branch_ID", "BranchName", "dim_branch_key")
DIM_DEALER_INITIAL_SQL = _initial_dimension("Dealer_ID", "DealerName", "dim_dealer_key")
DIM_DATE_INITIAL_SQL = _initial_dimension("Date_ID", None, "dim_date_key")

DIM_MODEL_INCREMENTAL_SQL = _folded_dimension("Model_ID", "Model_Category", "dim_model_key", "gold_dim_model")
DIM_BRANCH_INCREMENTAL_SQL = _folded_dimension("Branch_ID", "BranchName", "dim_branch_key", "gold_dim_branch")
DIM_DEALER_INCREMENTAL_SQL = _folded_dimension("Dealer_ID", "DealerName", "dim_dealer_key", "gold_dim_dealer")
DIM_DATE_INCREMENTAL_SQL = _folded_dimension("Date_ID", None, "dim_date_key", "gold_dim_date")

# The dealer dimension built load by load from nothing stored.
EMPTY_DEALERS = "(SELECT * FROM gold_dim_dealer WHERE false)"
DEALERS_CREATED_THEN_MERGED_SQL = _folded_dimension("Dealer_ID", "DealerName", "dim_dealer_key",
                                                    EMPTY_DEALERS)


def _star_facts(dims: dict[str, str], with_load: bool = False) -> str:
    """One fact row per raw row, keys looked up in the given dimension queries."""
    load = ", r.load_id" if with_load else ""
    return f"""
SELECT r.Revenue, r.Units_sold,
       CASE WHEN r.Units_sold <> 0 THEN CAST(r.Revenue AS DOUBLE) / CAST(r.Units_sold AS DOUBLE) END AS Unit_price,
       dd.dim_dealer_key, db.dim_branch_key, dm.dim_model_key, dt.dim_date_key{load}
FROM car_sales_raw r
LEFT JOIN ({dims['dim_dealer']}) dd ON dd.Dealer_ID = r.Dealer_ID
LEFT JOIN ({dims['dim_branch']}) db ON db.Branch_ID = r.Branch_ID
LEFT JOIN ({dims['dim_model']}) dm ON dm.Model_ID = r.Model_ID
LEFT JOIN ({dims['dim_date']}) dt ON dt.Date_ID = r.Date_ID"""


INITIAL_DIMS = {"dim_model": DIM_MODEL_INITIAL_SQL, "dim_branch": DIM_BRANCH_INITIAL_SQL,
                "dim_dealer": DIM_DEALER_INITIAL_SQL, "dim_date": DIM_DATE_INITIAL_SQL}
FOLDED_DIMS = {"dim_model": DIM_MODEL_INCREMENTAL_SQL, "dim_branch": DIM_BRANCH_INCREMENTAL_SQL,
               "dim_dealer": DIM_DEALER_INCREMENTAL_SQL, "dim_date": DIM_DATE_INCREMENTAL_SQL}
STORED_DIMS = {d: f"SELECT * FROM gold_{d}" for d, *_ in DIMENSIONS}

FACT_SALES_INITIAL_SQL = _star_facts(INITIAL_DIMS)

_KEYS = ["dim_dealer_key", "dim_branch_key", "dim_model_key", "dim_date_key"]
_SAME_KEYS = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in _KEYS)
_FACT_COLS = "Revenue, Units_sold, Unit_price, " + ", ".join(_KEYS)


def _merged_facts(loads: str = "TRUE") -> str:
    """The stored fact table after the deliveries that meet a condition, in order,
    with the keys that members have after all deliveries."""
    return f"""
WITH f AS (SELECT * FROM ({_star_facts(FOLDED_DIMS, with_load=True)}) WHERE {loads}),
last AS (SELECT {', '.join(_KEYS)}, max(load_id) AS last_load FROM f GROUP BY ALL)
SELECT {_FACT_COLS} FROM gold_fact_sales a
WHERE NOT EXISTS (SELECT 1 FROM last b WHERE {_SAME_KEYS})
UNION ALL
SELECT {', '.join('a.' + c.strip() for c in _FACT_COLS.split(','))} FROM f a
JOIN last b ON {_SAME_KEYS} AND a.load_id = b.last_load
"""


FACT_SALES_INCREMENTAL_SQL = _merged_facts()
FACTS_WITHOUT_FAULTY_LOAD_SQL = _merged_facts("load_id <> 12")


def _of_lines(sql: str) -> str:
    """A query of the plain feed, asked of the feed whose lines carry an id."""
    return sql.replace("car_sales_raw", "car_sales_lines")


# With the id columns, each feed row is one fact row: the last change of a line stays.
FACT_SALES_BY_LINE_SQL = f"""
WITH last AS (
  SELECT * FROM car_sales_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY load_id DESC, change_id DESC) = 1)
SELECT r.line_id, r.Revenue, r.Units_sold,
       CASE WHEN r.Units_sold <> 0 THEN CAST(r.Revenue AS DOUBLE) / CAST(r.Units_sold AS DOUBLE) END AS Unit_price,
       dd.dim_dealer_key, db.dim_branch_key, dm.dim_model_key, dt.dim_date_key
FROM last r
LEFT JOIN ({_of_lines(FOLDED_DIMS['dim_dealer'])}) dd ON dd.Dealer_ID = r.Dealer_ID
LEFT JOIN ({_of_lines(FOLDED_DIMS['dim_branch'])}) db ON db.Branch_ID = r.Branch_ID
LEFT JOIN ({_of_lines(FOLDED_DIMS['dim_model'])}) dm ON dm.Model_ID = r.Model_ID
LEFT JOIN ({_of_lines(FOLDED_DIMS['dim_date'])}) dt ON dt.Date_ID = r.Date_ID
"""

# A fact row counts from its delivery (a stored one: from the start, load 0) until the
# next delivery that holds its four keys. So every row adds once and is taken off once.
MONTHLY_REPORT_CHANGES_SQL = f"""
WITH f AS (SELECT * FROM ({_star_facts(FOLDED_DIMS, with_load=True)})
           UNION ALL SELECT {_FACT_COLS}, 0 FROM gold_fact_sales),
spans AS (SELECT {', '.join(_KEYS)}, load_id, lead(load_id) OVER (PARTITION BY {', '.join(_KEYS)} ORDER BY load_id) AS until
          FROM (SELECT DISTINCT {', '.join(_KEYS)}, load_id FROM f)),
events AS (SELECT *, 1 AS s FROM f UNION ALL
           SELECT {', '.join('a.' + c.strip() for c in _FACT_COLS.split(','))}, b.until, -1
           FROM f a JOIN spans b ON {_SAME_KEYS} AND a.load_id = b.load_id WHERE b.until IS NOT NULL),
steps AS (
  SELECT e.load_id, CASE WHEN regexp_full_match(d.Date_ID, 'DT[0-9]{{8}}')
           THEN CAST(date_trunc('month', try_strptime(substr(d.Date_ID, 3), '%Y%m%d')) AS DATE) END AS month,
         b.Branch_ID, sum(s) AS lines, count(Units_sold) FILTER (s = 1) - count(Units_sold) FILTER (s = -1) AS un,
         coalesce(sum(s * Units_sold), 0) AS u,
         count(Revenue) FILTER (s = 1) - count(Revenue) FILTER (s = -1) AS rn, coalesce(sum(s * Revenue), 0) AS r
  FROM events e LEFT JOIN ({FOLDED_DIMS['dim_date']}) d ON d.dim_date_key = e.dim_date_key
  LEFT JOIN ({FOLDED_DIMS['dim_branch']}) b ON b.dim_branch_key = e.dim_branch_key GROUP BY ALL),
sums AS (SELECT load_id, month, Branch_ID, sum(lines) OVER w AS l, sum(un) OVER w AS un, sum(u) OVER w AS u,
                sum(rn) OVER w AS rn, sum(r) OVER w AS r
         FROM steps WINDOW w AS (PARTITION BY month, Branch_ID ORDER BY load_id)),
figures AS (SELECT load_id, month, Branch_ID, l, CASE WHEN un > 0 THEN u END AS u, CASE WHEN rn > 0 THEN r END AS r FROM sums),
pairs AS (SELECT load_id, month, Branch_ID,
                 CAST(coalesce(lag(l) OVER w, 0) AS BIGINT) AS lines_before, CAST(l AS BIGINT) AS lines_after,
                 CAST(lag(u) OVER w AS BIGINT) AS units_before, CAST(u AS BIGINT) AS units_after,
                 CAST(lag(r) OVER w AS BIGINT) AS revenue_before, CAST(r AS BIGINT) AS revenue_after
          FROM figures WINDOW w AS (PARTITION BY month, Branch_ID ORDER BY load_id))
SELECT * FROM pairs WHERE load_id > 0 AND (lines_before, units_before, revenue_before)
  IS DISTINCT FROM (lines_after, units_after, revenue_after)
"""


def _one_batch_dimension(bk: str, attr: str | None, key: str, stored: str) -> str:
    """A stored dimension after the whole feed is applied as one delivery."""
    if attr is None:
        members = f"SELECT DISTINCT {bk} FROM car_sales_raw WHERE {bk} IS NOT NULL"
    elif attr == "Model_Category":
        members = f"SELECT DISTINCT {bk}, {CATEGORY} AS Model_Category FROM car_sales_raw WHERE {bk} IS NOT NULL"
    else:
        members = _incoming(bk, attr)
    cols = f"x.{bk}" + (f", x.{attr}" if attr else "")
    return f"""
WITH members AS ({members}),
top AS (SELECT coalesce(max({key}), 0) AS mk FROM {stored})
SELECT d.{bk}{', d.' + attr if attr else ''}, d.{key} FROM {stored} d
WHERE d.{bk} NOT IN (SELECT {bk} FROM members)
UNION ALL
SELECT {cols}, d.{key} FROM members x JOIN {stored} d ON d.{bk} = x.{bk}
UNION ALL
SELECT {cols}, CAST((SELECT mk FROM top) + row_number() OVER (ORDER BY md5(x.{bk}), x.{bk}) AS BIGINT)
FROM members x WHERE x.{bk} NOT IN (SELECT {bk} FROM {stored})"""


ONE_BATCH_DIMS = {d: _one_batch_dimension(bk, attr, key, f"gold_{d}") for d, bk, attr, key in DIMENSIONS}

UPSERT_COMPOSITE_KEY_SQL = f"""
WITH f AS ({_star_facts(ONE_BATCH_DIMS)})
SELECT {_FACT_COLS} FROM gold_fact_sales a
WHERE NOT EXISTS (SELECT 1 FROM f b WHERE {_SAME_KEYS})
UNION ALL SELECT {_FACT_COLS} FROM f
"""

UPSERT_SCD1_SQL = ONE_BATCH_DIMS["dim_dealer"]

JOIN_STAR_KEYS_SQL = f"""
SELECT Revenue, Units_sold, {', '.join(_KEYS)} FROM ({_star_facts(STORED_DIMS)})
"""

INCOMING_DEALERS = _incoming("Dealer_ID", "DealerName")

JOIN_KEY_LOOKUP_SQL = f"""
SELECT i.Dealer_ID, i.DealerName, d.dim_dealer_key
FROM ({INCOMING_DEALERS}) i LEFT JOIN gold_dim_dealer d USING (Dealer_ID)
"""

FILTER_EXISTING_MEMBERS_SQL = f"""
SELECT i.Dealer_ID, i.DealerName, d.dim_dealer_key
FROM ({INCOMING_DEALERS}) i JOIN gold_dim_dealer d USING (Dealer_ID)
"""

FILTER_NEW_MEMBERS_SQL = f"""
SELECT i.Dealer_ID, i.DealerName FROM ({INCOMING_DEALERS}) i
WHERE NOT EXISTS (SELECT 1 FROM gold_dim_dealer d WHERE d.Dealer_ID = i.Dealer_ID)
"""

ASSIGN_SURROGATE_KEYS_SQL = f"""
SELECT Dealer_ID, DealerName,
       CAST((SELECT coalesce(max(dim_dealer_key), 0) FROM gold_dim_dealer)
            + row_number() OVER (ORDER BY md5(Dealer_ID), Dealer_ID) AS BIGINT) AS dim_dealer_key
FROM ({FILTER_NEW_MEMBERS_SQL})
"""

UNION_MEMBERS_SQL = f"{FILTER_EXISTING_MEMBERS_SQL} UNION ALL {ASSIGN_SURROGATE_KEYS_SQL}"

AGG_GROUPED_SUM_SQL = """
SELECT Year, Branch_ID, Dealer_ID, CAST(sum(Units_sold) AS BIGINT) AS total_units,
       CAST(sum(Revenue) AS BIGINT) AS total_revenue, count(*) AS row_count
FROM car_sales_raw GROUP BY Year, Branch_ID, Dealer_ID
"""

AGG_DISTINCT_MEMBERS_SQL = "SELECT DISTINCT Dealer_ID, DealerName FROM car_sales_raw"

AGG_MAX_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, CAST(coalesce(max({key}), 0) AS BIGINT) AS max_key FROM gold_{d}"
    for d, _, _, key in DIMENSIONS)

DEDUPE_BY_KEY_SQL = f"""
SELECT i.Dealer_ID, i.DealerName, l.last_loaded_at FROM ({INCOMING_DEALERS}) i
JOIN (SELECT Dealer_ID, max(loaded_at) AS last_loaded_at FROM car_sales_raw
      WHERE Dealer_ID IS NOT NULL GROUP BY Dealer_ID) l USING (Dealer_ID)
"""

SORT_MULTI_KEY_SQL = """
SELECT * FROM car_sales_raw ORDER BY Year ASC NULLS FIRST, Revenue DESC NULLS LAST,
  Dealer_ID ASC NULLS FIRST, Model_ID ASC NULLS FIRST, Branch_ID ASC NULLS FIRST,
  Date_ID ASC NULLS FIRST, loaded_at ASC NULLS FIRST
"""

FN_PREFIX_TOKEN_SQL = f"SELECT Model_ID, {CATEGORY} AS Model_Category FROM car_sales_raw"
FN_UNIT_PRICE_SQL = f"SELECT Revenue, Units_sold, {UNIT_PRICE} AS Unit_price FROM car_sales_raw"
FN_CAST_SQL = "SELECT Units_sold, CAST(Units_sold AS VARCHAR) AS units_text FROM car_sales_raw"
PROJECT_COLUMNS_SQL = """
SELECT Dealer_ID AS dealer_id, Model_ID AS model_id, Revenue AS revenue, Units_sold AS units,
       'bronze' AS layer FROM car_sales_raw
"""


def _counts(tables: dict[str, str]) -> str:
    return " UNION ALL ".join(f"SELECT '{name}' AS dataset, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
                              for name, sql in tables.items())


GOLD_INITIAL_LOAD_SQL = _counts({"silver": RAW_ROWS_SQL, **INITIAL_DIMS, "fact_sales": RAW_ROWS_SQL})
GOLD_INCREMENTAL_LOAD_SQL = _counts({"silver": RAW_ROWS_SQL, **FOLDED_DIMS,
                                     "fact_sales": FACT_SALES_INCREMENTAL_SQL})

GOLD_LOAD_REPLAY_SQL = """
SELECT l.load_id, t.dataset, CAST(0 AS BIGINT) AS changed_rows
FROM (SELECT DISTINCT load_id FROM car_sales_raw) l
JOIN (VALUES ('dim_model'), ('dim_branch'), ('dim_dealer'), ('dim_date'), ('fact_sales')) t(dataset) ON true
"""

FACT_RECONCILIATION_SQL = """
SELECT count(*) AS silver_rows, count(*) AS fact_rows,
       CAST(sum(Revenue) AS BIGINT) AS silver_revenue, CAST(sum(Revenue) AS BIGINT) AS fact_revenue,
       CAST(sum(Units_sold) AS BIGINT) AS silver_units, CAST(sum(Units_sold) AS BIGINT) AS fact_units,
       count(*) FILTER (WHERE Dealer_ID IS NULL OR Branch_ID IS NULL OR Model_ID IS NULL
                        OR Date_ID IS NULL) AS null_key_rows
FROM car_sales_raw
"""

FACT_SALES_WIDE_SQL = f"""
SELECT r.Revenue, r.Units_sold, {UNIT_PRICE.replace('Units_sold', 'r.Units_sold').replace('Revenue', 'r.Revenue')} AS Unit_price,
       r.Model_ID, {CATEGORY.replace('Model_ID', 'r.Model_ID')} AS Model_Category,
       r.Branch_ID, b.BranchName, r.Dealer_ID, d.DealerName, r.Date_ID
FROM car_sales_raw r
LEFT JOIN ({DIM_BRANCH_INITIAL_SQL}) b ON b.Branch_ID = r.Branch_ID
LEFT JOIN ({DIM_DEALER_INITIAL_SQL}) d ON d.Dealer_ID = r.Dealer_ID
"""

REVENUE_BY_CATEGORY_YEAR_SQL = f"""
SELECT Year, {CATEGORY} AS Model_Category, CAST(sum(Revenue) AS BIGINT) AS total_revenue,
       CAST(sum(Units_sold) AS BIGINT) AS total_units, count(*) AS row_count
FROM car_sales_raw GROUP BY ALL
"""

REVENUE_BY_BRANCH_YEAR_SQL = f"""
SELECT t.Year, t.Branch_ID, n.BranchName, t.total_revenue, t.total_units FROM (
  SELECT Year, Branch_ID, CAST(sum(Revenue) AS BIGINT) AS total_revenue,
         CAST(sum(Units_sold) AS BIGINT) AS total_units
  FROM car_sales_raw GROUP BY Year, Branch_ID) t
LEFT JOIN ({_latest_names('Branch_ID', 'BranchName', False)}) n ON n.Branch_ID = t.Branch_ID
"""

TOP_DEALERS_PER_YEAR_SQL = """
SELECT Year, CAST(rank AS INTEGER) AS rank, Dealer_ID, revenue FROM (
  SELECT Year, Dealer_ID, revenue,
         row_number() OVER (PARTITION BY Year ORDER BY revenue DESC, Dealer_ID ASC) AS rank
  FROM (SELECT Year, Dealer_ID, CAST(sum(Revenue) AS BIGINT) AS revenue FROM car_sales_raw
        WHERE Year IS NOT NULL AND Dealer_ID IS NOT NULL GROUP BY Year, Dealer_ID)
  WHERE revenue IS NOT NULL) WHERE rank <= 10
"""

DEALER_SHARE_OF_BRANCH_UNITS_SQL = """
WITH d AS (SELECT Branch_ID, Dealer_ID, CAST(coalesce(sum(Units_sold), 0) AS BIGINT) AS units
           FROM car_sales_raw WHERE Branch_ID IS NOT NULL GROUP BY Branch_ID, Dealer_ID),
b AS (SELECT Branch_ID, CAST(sum(units) AS BIGINT) AS branch_units FROM d GROUP BY Branch_ID)
SELECT d.Branch_ID, d.Dealer_ID, d.units, b.branch_units,
       CASE WHEN b.branch_units <> 0 THEN CAST(d.units AS DOUBLE) / b.branch_units END AS share
FROM d JOIN b USING (Branch_ID) WHERE d.Dealer_ID IS NOT NULL
"""

UNIT_PRICE_STATS_BY_CATEGORY_SQL = f"""
SELECT Model_Category, count(p) AS n_priced, min(p) AS min_price, max(p) AS max_price, avg(p) AS avg_price
FROM (SELECT {CATEGORY} AS Model_Category, {UNIT_PRICE} AS p FROM car_sales_raw) GROUP BY Model_Category
"""

_BRANCH_YEAR_UNITS = """
SELECT Branch_ID, Year, CAST(coalesce(sum(Units_sold), 0) AS BIGINT) AS units FROM car_sales_raw
WHERE Branch_ID IS NOT NULL AND Year IS NOT NULL GROUP BY Branch_ID, Year
"""

BRANCH_UNITS_YOY_CHANGE_SQL = f"""
SELECT a.Branch_ID, a.Year, a.units, b.units AS prev_units, a.units - b.units AS change
FROM ({_BRANCH_YEAR_UNITS}) a LEFT JOIN ({_BRANCH_YEAR_UNITS}) b
  ON b.Branch_ID = a.Branch_ID AND b.Year = a.Year - 1
"""

BRANCH_UNITS_RUNNING_TOTAL_SQL = f"""
SELECT Branch_ID, Year, units,
       CAST(sum(units) OVER (PARTITION BY Branch_ID ORDER BY Year) AS BIGINT) AS running_units
FROM ({_BRANCH_YEAR_UNITS})
"""

BRANCH_RANK_BY_YEAR_SQL = f"""
SELECT Year, Branch_ID, units, CAST(rank() OVER (PARTITION BY Year ORDER BY units DESC) AS INTEGER) AS rank
FROM ({_BRANCH_YEAR_UNITS})
"""

CATEGORY_MIX_BY_BRANCH_SQL = f"""
WITH c AS (SELECT Branch_ID, {CATEGORY} AS Model_Category,
                  CAST(coalesce(sum(Units_sold), 0) AS BIGINT) AS units
           FROM car_sales_raw WHERE Branch_ID IS NOT NULL GROUP BY ALL),
b AS (SELECT Branch_ID, sum(units) AS total FROM c GROUP BY Branch_ID)
SELECT c.Branch_ID, c.Model_Category, c.units,
       CASE WHEN b.total <> 0 THEN CAST(c.units AS DOUBLE) / CAST(b.total AS DOUBLE) END AS share
FROM c JOIN b USING (Branch_ID)
"""

REVENUE_ROLLUP_YEAR_BRANCH_CATEGORY_SQL = f"""
SELECT CAST(CASE grouping(Year, Branch_ID, Model_Category) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       Year, Branch_ID, Model_Category, CAST(sum(Revenue) AS BIGINT) AS total_revenue, count(*) AS row_count
FROM (SELECT Year, Branch_ID, {CATEGORY} AS Model_Category, Revenue FROM car_sales_raw)
GROUP BY ROLLUP (Year, Branch_ID, Model_Category)
"""

DISTINCT_DEALERS_BY_BRANCH_YEAR_SQL = """
SELECT Branch_ID, Year, count(DISTINCT Dealer_ID) AS dealers FROM car_sales_raw
WHERE Branch_ID IS NOT NULL AND Year IS NOT NULL AND Dealer_ID IS NOT NULL GROUP BY Branch_ID, Year
"""

WEIGHTED_UNIT_PRICE_BY_BRANCH_YEAR_SQL = """
SELECT Branch_ID, Year, count(*) FILTER (WHERE priced) AS priced_rows,
       CASE WHEN sum(Units_sold) FILTER (WHERE priced) <> 0 THEN
         CAST(sum(Revenue) FILTER (WHERE priced) AS DOUBLE) / CAST(sum(Units_sold) FILTER (WHERE priced) AS DOUBLE)
       END AS avg_price
FROM (SELECT *, Revenue IS NOT NULL AND Units_sold IS NOT NULL AND Units_sold <> 0 AS priced FROM car_sales_raw)
WHERE Branch_ID IS NOT NULL AND Year IS NOT NULL GROUP BY Branch_ID, Year
"""

GOLD_REVENUE_BY_CATEGORY_SQL = """
SELECT m.Model_Category, CAST(sum(f.Revenue) AS BIGINT) AS total_revenue,
       CAST(sum(f.Units_sold) AS BIGINT) AS total_units, count(*) AS row_count
FROM gold_fact_sales f LEFT JOIN gold_dim_model m ON m.dim_model_key = f.dim_model_key
GROUP BY m.Model_Category
"""

GOLD_DEALER_REVENUE_SQL = """
SELECT d.Dealer_ID, d.DealerName, d.dim_dealer_key, count(f.dim_dealer_key) AS fact_rows,
       CAST(coalesce(sum(f.Revenue), 0) AS BIGINT) AS revenue
FROM gold_dim_dealer d LEFT JOIN gold_fact_sales f ON f.dim_dealer_key = d.dim_dealer_key
GROUP BY d.Dealer_ID, d.DealerName, d.dim_dealer_key
"""

BRONZE_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, list_filter([
    CASE WHEN Branch_ID IS NULL THEN 'null_branch_id' END,
    CASE WHEN Dealer_ID IS NULL THEN 'null_dealer_id' END,
    CASE WHEN Model_ID IS NULL THEN 'null_model_id' END,
    CASE WHEN Date_ID IS NULL THEN 'null_date_id' END,
    CASE WHEN Revenue IS NULL THEN 'null_revenue' END,
    CASE WHEN Units_sold IS NULL THEN 'null_units' END,
    CASE WHEN Units_sold = 0 THEN 'zero_units' END,
    CASE WHEN Year IS NOT NULL AND regexp_full_match(Date_ID, 'DT[0-9]{8}')
              AND Year <> CAST(substr(Date_ID, 3, 4) AS INTEGER) THEN 'year_mismatch' END], lambda x: x IS NOT NULL) AS reasons
  FROM car_sales_raw) WHERE len(reasons) > 0
"""

LATE_ROWS_BY_LOAD_SQL = """
WITH r AS (
  SELECT load_id,
         CASE WHEN regexp_full_match(Date_ID, 'DT[0-9]{8}') THEN try_strptime(substr(Date_ID, 3, 8), '%Y%m%d')::DATE END AS sold,
         make_date(CAST(2019 + (load_id - 1) // 4 AS BIGINT), CAST(((load_id - 1) % 4) * 3 + 1 AS BIGINT), 1) AS start
  FROM car_sales_raw)
SELECT load_id, count(*) AS row_count, count(*) FILTER (WHERE sold < start) AS late_rows,
       count(*) FILTER (WHERE sold IS NULL) AS unknown_date_rows,
       CAST(max(datediff('day', sold, start)) FILTER (WHERE sold < start) AS INTEGER) AS max_days_late
FROM r GROUP BY load_id
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT Branch_ID, BranchName, Dealer_ID, DealerName, Model_ID, Date_ID, Year, Revenue, Units_sold,
       count(*) AS copies, count(DISTINCT load_id) AS loads
FROM car_sales_raw GROUP BY Branch_ID, BranchName, Dealer_ID, DealerName, Model_ID, Date_ID, Year, Revenue, Units_sold
HAVING count(*) > 1
"""

RESTATED_FACT_KEYS_SQL = """
SELECT Branch_ID, Dealer_ID, Model_ID, Date_ID, count(DISTINCT load_id) AS n_loads,
       min(load_id) AS first_load, max(load_id) AS last_load, count(DISTINCT Revenue) AS n_revenues
FROM car_sales_raw
WHERE Branch_ID IS NOT NULL AND Dealer_ID IS NOT NULL AND Model_ID IS NOT NULL AND Date_ID IS NOT NULL
GROUP BY Branch_ID, Dealer_ID, Model_ID, Date_ID HAVING count(DISTINCT load_id) >= 2
"""

MEMBER_NAME_CONFLICTS_SQL = """
SELECT member_type, business_key, list_sort(list(DISTINCT name)) AS names, CAST(count(DISTINCT name) AS BIGINT) AS n_names
FROM (SELECT 'branch' AS member_type, Branch_ID AS business_key, BranchName AS name FROM car_sales_raw
      UNION ALL SELECT 'dealer', Dealer_ID, DealerName FROM car_sales_raw)
WHERE business_key IS NOT NULL AND name IS NOT NULL
GROUP BY member_type, business_key HAVING count(DISTINCT name) >= 2
"""

NEW_MEMBERS_PER_LOAD_SQL = " UNION ALL ".join(f"""
SELECT '{d}' AS dimension, l.load_id, CAST(count(f.{bk}) AS BIGINT) AS new_members
FROM (SELECT DISTINCT load_id FROM car_sales_raw) l
LEFT JOIN (SELECT {bk}, min(load_id) AS load_id FROM car_sales_raw WHERE {bk} IS NOT NULL GROUP BY {bk}) f
  ON f.load_id = l.load_id AND f.{bk} NOT IN (SELECT {bk} FROM gold_{d})
GROUP BY l.load_id""" for d, bk, _, _ in DIMENSIONS)

FACT_ORPHAN_KEYS_SQL = " UNION ALL ".join(f"""
SELECT '{d}' AS dimension, count(*) AS fact_rows, count(*) FILTER (WHERE f.{key} IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.{key} IS NOT NULL AND f.{key} NOT IN (SELECT {key} FROM gold_{d} WHERE {key} IS NOT NULL)) AS orphan_keys
FROM gold_fact_sales f""" for d, _, _, key in DIMENSIONS)

DIMENSION_INTEGRITY_SQL = " UNION ALL ".join(f"""
SELECT '{d}' AS dimension, count(*) AS row_count, count(DISTINCT {bk}) AS distinct_business_keys,
       count(DISTINCT {key}) AS distinct_keys, count(*) FILTER (WHERE {bk} IS NULL) AS null_business_keys,
       count(*) FILTER (WHERE {key} IS NULL) AS null_keys, CAST(min({key}) AS BIGINT) AS min_key,
       CAST(max({key}) AS BIGINT) AS max_key
FROM gold_{d}""" for d, bk, _, key in DIMENSIONS)

MEMBER_NAME_HISTORY_SQL = """
SELECT member_type, business_key, name, min(load_id) AS first_load, max(load_id) AS last_load,
       count(*) AS row_count
FROM (SELECT 'branch' AS member_type, Branch_ID AS business_key, BranchName AS name, load_id FROM car_sales_raw
      UNION ALL SELECT 'dealer', Dealer_ID, DealerName, load_id FROM car_sales_raw)
WHERE business_key IS NOT NULL AND name IS NOT NULL
GROUP BY member_type, business_key, name
"""

_SOURCE_COLUMNS = ["Branch_ID", "BranchName", "Dealer_ID", "DealerName", "Model_ID", "Date_ID", "Year",
                   "Revenue", "Units_sold"]
_CELLS = " UNION ALL ".join(f"SELECT load_id, '{c}' AS column_name, CAST({c} AS VARCHAR) AS v FROM car_sales_raw"
                            for c in _SOURCE_COLUMNS)
LOAD_COLUMN_PROFILE_SQL = f"""
WITH cells AS ({_CELLS}),
     firsts AS (SELECT column_name, v, min(load_id) AS load_id FROM cells WHERE v IS NOT NULL GROUP BY ALL),
     unseen AS (SELECT load_id, column_name, count(*) AS n FROM firsts GROUP BY ALL),
     shares AS (SELECT load_id, column_name, count(*) AS row_count, 1 - count(v) / count(*) AS null_share,
                       count(DISTINCT v) AS distinct_values FROM cells GROUP BY ALL)
SELECT s.load_id, s.column_name, row_count, null_share,
       lag(null_share) OVER (PARTITION BY s.column_name ORDER BY s.load_id) AS previous_null_share,
       distinct_values, coalesce(u.n, 0) AS unseen_values
FROM shares s LEFT JOIN unseen u ON u.load_id = s.load_id AND u.column_name = s.column_name"""

SALES_DASHBOARD_MONTHLY_SQL = f"""
WITH g AS (
  SELECT CASE WHEN regexp_full_match(Date_ID, 'DT[0-9]{{8}}')
              THEN CAST(date_trunc('month', try_strptime(substr(Date_ID, 3), '%Y%m%d')) AS DATE) END AS month,
         Branch_ID, Model_Category, any_value(BranchName) AS BranchName, count(*) AS sales_lines,
         CAST(sum(Units_sold) AS BIGINT) AS units, CAST(sum(Revenue) AS BIGINT) AS revenue
  FROM ({FACT_SALES_INCREMENTAL_SQL}) f
  LEFT JOIN ({DIM_DATE_INCREMENTAL_SQL}) d ON d.dim_date_key = f.dim_date_key
  LEFT JOIN ({DIM_BRANCH_INCREMENTAL_SQL}) b ON b.dim_branch_key = f.dim_branch_key
  LEFT JOIN ({DIM_MODEL_INCREMENTAL_SQL}) m ON m.dim_model_key = f.dim_model_key
  GROUP BY 1, 2, 3),
pairs AS (
  SELECT a.month, a.Branch_ID, a.Model_Category,
         CAST(sum(b.revenue) FILTER (year(b.month) = year(a.month) AND b.month <= a.month) AS BIGINT) AS revenue_year_to_date,
         CAST(sum(b.revenue) FILTER (b.month = a.month - INTERVAL 1 YEAR) AS BIGINT) AS revenue_year_ago
  FROM g a JOIN g b ON a.Branch_ID IS NOT DISTINCT FROM b.Branch_ID
                   AND a.Model_Category IS NOT DISTINCT FROM b.Model_Category
  GROUP BY 1, 2, 3)
SELECT g.*, revenue_year_to_date, revenue_year_ago
FROM g JOIN pairs p ON p.month IS NOT DISTINCT FROM g.month AND p.Branch_ID IS NOT DISTINCT FROM g.Branch_ID
                   AND p.Model_Category IS NOT DISTINCT FROM g.Model_Category"""

def _name_versions(member_type: str, bk: str, name: str, stored: str) -> str:
    """Every version of a member's name with the sales delivered while it was valid."""
    return f"""
SELECT '{member_type}' AS member_type, v.k AS business_key, v.name, v.valid_from_load, v.valid_to_load,
       count(r.load_id) AS sales_lines, CAST(sum(r.Revenue) AS BIGINT) AS revenue
FROM (
  SELECT k, name, load_id AS valid_from_load, lead(load_id) OVER (PARTITION BY k ORDER BY load_id NULLS FIRST) AS valid_to_load
  FROM (
    SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w AS begins
    FROM (
      SELECT {bk} AS k, {name} AS name, NULL AS load_id FROM {stored}
      UNION ALL
      SELECT m.{bk}, n.{name}, m.load_id
      FROM (SELECT DISTINCT {bk}, load_id FROM car_sales_raw WHERE {bk} IS NOT NULL) m
      LEFT JOIN ({_latest_names(bk, name, True)}) n USING ({bk}, load_id))
    WINDOW w AS (PARTITION BY k ORDER BY load_id NULLS FIRST))
  WHERE begins) v
LEFT JOIN car_sales_raw r ON r.{bk} = v.k AND r.load_id >= coalesce(v.valid_from_load, r.load_id)
  AND (v.valid_to_load IS NULL OR r.load_id < v.valid_to_load)
GROUP BY v.k, v.name, v.valid_from_load, v.valid_to_load"""


GOLD_HISTORY_LOAD_SQL = " UNION ALL ".join([
    _name_versions("branch", "Branch_ID", "BranchName", "gold_dim_branch"),
    _name_versions("dealer", "Dealer_ID", "DealerName", "gold_dim_dealer")])

REFERENCE_SQL = {
    "gold_history_load": GOLD_HISTORY_LOAD_SQL,
    "scan_parquet": RAW_ROWS_SQL,
    "scan_sql_path": SILVER_ROWS_SQL,
    "scan_table": "SELECT Dealer_ID, DealerName, dim_dealer_key FROM gold_dim_dealer",
    "scan_or_empty": "SELECT Model_ID, Model_Category, dim_model_key FROM gold_dim_model",
    "sink_parquet_overwrite": RAW_ROWS_SQL,
    "sink_external_table": "SELECT Branch_ID, BranchName, dim_branch_key FROM gold_dim_branch",
    "silver_load": SILVER_ROWS_SQL,
    "units_by_year_branch": UNITS_BY_YEAR_BRANCH_SQL,
    "fn_prefix_token": FN_PREFIX_TOKEN_SQL,
    "fn_unit_price": FN_UNIT_PRICE_SQL,
    "fn_cast": FN_CAST_SQL,
    "project_columns": PROJECT_COLUMNS_SQL,
    "agg_grouped_sum": AGG_GROUPED_SUM_SQL,
    "agg_distinct_members": AGG_DISTINCT_MEMBERS_SQL,
    "agg_max_key": AGG_MAX_KEY_SQL,
    "dedupe_by_key": DEDUPE_BY_KEY_SQL,
    "sort_multi_key": SORT_MULTI_KEY_SQL,
    "join_key_lookup": JOIN_KEY_LOOKUP_SQL,
    "filter_existing_members": FILTER_EXISTING_MEMBERS_SQL,
    "filter_new_members": FILTER_NEW_MEMBERS_SQL,
    "assign_surrogate_keys": ASSIGN_SURROGATE_KEYS_SQL,
    "union_members": UNION_MEMBERS_SQL,
    "upsert_scd1": UPSERT_SCD1_SQL,
    "upsert_composite_key": UPSERT_COMPOSITE_KEY_SQL,
    "upsert_create_or_merge": DEALERS_CREATED_THEN_MERGED_SQL,
    "join_star_keys": JOIN_STAR_KEYS_SQL,
    "dim_model_initial": DIM_MODEL_INITIAL_SQL,
    "dim_branch_initial": DIM_BRANCH_INITIAL_SQL,
    "dim_dealer_initial": DIM_DEALER_INITIAL_SQL,
    "dim_date_initial": DIM_DATE_INITIAL_SQL,
    "fact_sales_initial": FACT_SALES_INITIAL_SQL,
    "gold_initial_load": GOLD_INITIAL_LOAD_SQL,
    "fact_reconciliation": FACT_RECONCILIATION_SQL,
    "fact_sales_wide": FACT_SALES_WIDE_SQL,
    "dim_model_incremental": DIM_MODEL_INCREMENTAL_SQL,
    "dim_branch_incremental": DIM_BRANCH_INCREMENTAL_SQL,
    "dim_dealer_incremental": DIM_DEALER_INCREMENTAL_SQL,
    "dim_date_incremental": DIM_DATE_INCREMENTAL_SQL,
    "fact_sales_incremental": FACT_SALES_INCREMENTAL_SQL,
    "gold_withdraw_load": FACTS_WITHOUT_FAULTY_LOAD_SQL,
    "fact_sales_by_line": FACT_SALES_BY_LINE_SQL,
    "monthly_report_changes": MONTHLY_REPORT_CHANGES_SQL,
    "fact_incremental_catchup": FACT_SALES_INCREMENTAL_SQL,
    "gold_incremental_load": GOLD_INCREMENTAL_LOAD_SQL,
    "gold_load_replay": GOLD_LOAD_REPLAY_SQL,
    "revenue_by_category_year": REVENUE_BY_CATEGORY_YEAR_SQL,
    "revenue_by_branch_year": REVENUE_BY_BRANCH_YEAR_SQL,
    "top_dealers_per_year": TOP_DEALERS_PER_YEAR_SQL,
    "dealer_share_of_branch_units": DEALER_SHARE_OF_BRANCH_UNITS_SQL,
    "unit_price_stats_by_category": UNIT_PRICE_STATS_BY_CATEGORY_SQL,
    "branch_units_yoy_change": BRANCH_UNITS_YOY_CHANGE_SQL,
    "branch_units_running_total": BRANCH_UNITS_RUNNING_TOTAL_SQL,
    "branch_rank_by_year": BRANCH_RANK_BY_YEAR_SQL,
    "category_mix_by_branch": CATEGORY_MIX_BY_BRANCH_SQL,
    "revenue_rollup_year_branch_category": REVENUE_ROLLUP_YEAR_BRANCH_CATEGORY_SQL,
    "distinct_dealers_by_branch_year": DISTINCT_DEALERS_BY_BRANCH_YEAR_SQL,
    "weighted_unit_price_by_branch_year": WEIGHTED_UNIT_PRICE_BY_BRANCH_YEAR_SQL,
    "gold_revenue_by_category": GOLD_REVENUE_BY_CATEGORY_SQL,
    "gold_dealer_revenue": GOLD_DEALER_REVENUE_SQL,
    "bronze_quarantine": BRONZE_QUARANTINE_SQL,
    "load_column_profile": LOAD_COLUMN_PROFILE_SQL,
    "sales_dashboard_monthly": SALES_DASHBOARD_MONTHLY_SQL,
    "late_rows_by_load": LATE_ROWS_BY_LOAD_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "restated_fact_keys": RESTATED_FACT_KEYS_SQL,
    "member_name_conflicts": MEMBER_NAME_CONFLICTS_SQL,
    "new_members_per_load": NEW_MEMBERS_PER_LOAD_SQL,
    "fact_orphan_keys": FACT_ORPHAN_KEYS_SQL,
    "dimension_integrity": DIMENSION_INTEGRITY_SQL,
    "member_name_history": MEMBER_NAME_HISTORY_SQL,
}
