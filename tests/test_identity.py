"""Components and dealer groups against plain-Python versions."""

import random

import pytest

from starflow.operators.components import connected_components
from starflow.plans.identity import identity_groups


def groups_of(nodes, linked):
    """Each node's group as a frozenset, by searching from every node."""
    out = {}
    for start in nodes:
        if start in out:
            continue
        group, todo = {start}, [start]
        while todo:
            x = todo.pop()
            new = {y for y in nodes if y not in group and linked(x, y)}
            group |= new
            todo += new
        out |= dict.fromkeys(group, frozenset(group))
    return out


@pytest.mark.parametrize("edges", [
    [(i, i + 1) for i in range(60)] + [(100, 7), (200, 201), (201, 200), (5, 5), (300, None)],
    [(0, i) for i in range(1, 80)] + [(1000, i) for i in range(50, 120)],
    [(5, 5)]])
def test_components(spark, edges):
    real = {frozenset(e) for e in edges if None not in e and e[0] != e[1]}
    nodes = {n for e in real for n in e}
    expected = {n: min(g) for n, g in groups_of(nodes, lambda x, y: frozenset((x, y)) in real).items()}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long"), "x", "y").collect()}
    assert got == {n: c for n, c in expected.items() if n != c}


def near(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_dealer_groups_equal_those_of_comparing_all_pairs(spark):
    rnd = random.Random(5)
    # Made-up dealers: names over few letters, so that many are one edit apart.
    rows = [("AB"[i % 2], f"D{rnd.randrange(60)}", "".join(rnd.choice("abÅ汽") for _ in range(rnd.randint(1, 7)))) for i in range(110)]
    rows += [("A", "D900", None), ("B", "D900", "  "), ("A", "D901", " Bolt  &\tSons "), ("B", "D902", "BOLT & SON"),
             ("B", "D903", "x" * 700), ("A", "D904", "x" * 350 + "y" + "x" * 350), ("A", None, "Bolt & Sons"), rows[0]]
    names = {}
    for source, dealer, name in rows:
        if dealer is not None:
            names.setdefault((source, dealer), set()).update([" ".join(name.lower().split())] if name and name.strip() else [])
    expected = groups_of(names, lambda x, y: any(near(a, b) for a in names[x] for b in names[y]))
    got = identity_groups(spark.createDataFrame(rows, "source string, Dealer_ID string, DealerName string")).collect()
    assert len(got) == len(names)
    for r in got:
        group = expected[r.source, r.Dealer_ID]
        assert ((r.group_source, r.group_dealer_id), r.group_size) == (min(group), len(group))
    assert len({min(g) for g in expected.values()}) > 10
