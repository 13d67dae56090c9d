"""A plain-Python statement of the incremental rules, applied one load at a
time, used as a brute-force reference for the Spark plans on small inputs."""

from __future__ import annotations

import hashlib

# Index of each raw column in a row tuple.
COL = {c: i for i, c in enumerate(["Branch_ID", "BranchName", "Dealer_ID", "DealerName", "Model_ID",
                                   "Date_ID", "Year", "Revenue", "Units_sold", "load_id", "loaded_at"])}
DIMS = [("dim_model", "Model_ID", None), ("dim_branch", "Branch_ID", "BranchName"),
        ("dim_dealer", "Dealer_ID", "DealerName"), ("dim_date", "Date_ID", None)]


def _md5(s: str) -> str:
    return hashlib.md5(s.encode("utf-8")).hexdigest()


def latest_name(rows, name_col):
    named = [(r[COL["loaded_at"]], r[COL[name_col]]) for r in rows if r[COL[name_col]] is not None]
    return max(named)[1] if named else None


def apply_dimension(dim: dict, rows, bk: str, name_col: str | None) -> dict:
    """dim maps business key -> (attribute, key); returns the merged copy."""
    dim = dict(dim)
    members: dict = {}
    for r in rows:
        if r[COL[bk]] is not None:
            members.setdefault(r[COL[bk]], []).append(r)
    top = max((k for _, k in dim.values()), default=0)

    def attr(b, rs):
        if name_col is not None:
            return latest_name(rs, name_col)
        return b.split("-", 1)[0] if bk == "Model_ID" else None

    for b, rs in members.items():
        if b in dim:
            dim[b] = (attr(b, rs), dim[b][1])
    fresh = sorted((b for b in members if b not in dim), key=lambda b: (_md5(b), b))
    for i, b in enumerate(fresh):
        dim[b] = (attr(b, members[b]), top + i + 1)
    return dim


def fact_rows(rows, dims: dict) -> list[tuple]:
    out = []
    for r in rows:
        rev, units = r[COL["Revenue"]], r[COL["Units_sold"]]
        price = rev / units if rev is not None and units not in (None, 0) else None
        keys = tuple(None if r[COL[bk]] is None else dims[name][r[COL[bk]]][1]
                     for name, bk in (("dim_dealer", "Dealer_ID"), ("dim_branch", "Branch_ID"),
                                      ("dim_model", "Model_ID"), ("dim_date", "Date_ID")))
        out.append((rev, units, price, *keys))
    return out


def apply_load(state: dict, rows) -> dict:
    """state: {'dim_*': dict, 'fact_sales': list}; one load applied."""
    new = {name: apply_dimension(state[name], rows, bk, attr) for name, bk, attr in DIMS}
    batch = fact_rows(rows, new)
    keys = {r[3:] for r in batch}
    new["fact_sales"] = [r for r in state["fact_sales"] if r[3:] not in keys] + batch
    return new


def run(state: dict, rows) -> dict:
    for k in sorted({r[COL["load_id"]] for r in rows}):
        state = apply_load(state, [r for r in rows if r[COL["load_id"]] == k])
    return state
