"""Approximate nearest neighbours by inner product.

1. Vectors become points whose distance falls as the inner product with a query
   grows: one extra coordinate fills each up to the largest norm.
2. Points are projected onto a few random directions drawn from the normal
   distribution. It is 2-stable: a projected squared distance, divided by the
   true one, follows the chi-square distribution.
3. Vectors are dealt at random into blocks of bounded size. A kd-tree over a
   block's projections yields its leaves by rising projected distance from a
   query, and the vectors found are verified on the original data.
4. A search stops when a vector nearer than the k-th best so far would, with
   probability ``recall``, have been met: the chi-square test on the next leaf's
   projected distance.
5. The best of all blocks are merged per query.

Equal vectors of a block are compared once and share their smallest ids. Vectors
that are null, empty, zero or hold a null or non-finite component take no part,
nor do those whose length is not the most common one. A query never finds rows
with its own id. A query row that is repeated is searched once; rows that share an id
but not their vector share one list, the best of all of them. Fewer candidates than ``k`` are all returned; no usable query
gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIRECTIONS = 8  # projected dimensions; even, for the closed form of the chi-square test
LEAF = 256  # vectors in a leaf of the tree
BLOCK = 8192  # vectors in a block, on average
QUERIES = 1024  # queries searched together
ASKED = 16384  # queries dealt to a block together, on average


def chi_square(x: np.ndarray, dimensions: int = DIRECTIONS) -> np.ndarray:
    """The chi-square distribution function for an even number of dimensions."""
    half = np.minimum(x / 2, 700)
    return 1 - np.exp(-half) * sum(half ** i / math.factorial(i) for i in range(dimensions // 2))


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """A kd-tree's leaves: split at the median of the widest direction."""
    done, todo = [], [np.arange(len(points))]
    while todo:
        own = todo.pop()
        if len(own) <= LEAF:
            done.append(own)
            continue
        p = points[own]
        axis, half = int(np.argmax(np.ptp(p, axis=0))), len(own) // 2
        order = np.argpartition(p[:, axis], half)
        todo += [own[order[:half]], own[order[half:]]]
    return done


def best_of(score: np.ndarray, vec: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best columns of each row: high scores first, then small numbers."""
    if score.shape[1] > k:
        cut = -np.partition(-score, k - 1, axis=1)[:, k - 1:k]
        if ((score >= cut).sum(1) == k).all():
            keep = np.nonzero(score >= cut)[1].reshape(len(score), k)
            return np.take_along_axis(score, keep, 1), np.take_along_axis(vec, keep, 1)
        order = np.lexsort((vec, -score))[:, :k]
        return np.take_along_axis(score, order, 1), np.take_along_axis(vec, order, 1)
    return score, vec


def search(vectors: np.ndarray, queries: np.ndarray, largest: float, k: int, recall: float) -> np.ndarray:
    """For each query, the numbers of the k best vectors found (-1: none)."""
    random = np.random.default_rng(5)
    norm = np.einsum("ij,ij->i", vectors, vectors)
    lifted = np.column_stack([vectors, np.sqrt(np.maximum(largest ** 2 - norm, 0))])
    directions = random.normal(size=(lifted.shape[1], DIRECTIONS))
    points, targets = lifted @ directions, queries @ directions[:-1]
    tree = leaves(points)
    low, high = (np.array([f(points[x], axis=0) for x in tree]) for f in (np.min, np.max))
    gap = np.maximum(np.maximum(low - targets[:, None], targets[:, None] - high), 0)
    gap = (gap ** 2).sum(2)
    order, length = np.argsort(gap, axis=1, kind="stable"), np.einsum("ij,ij->i", queries, queries)
    found, score = np.full((len(queries), k), -1), np.full((len(queries), k), -np.inf)
    active = np.arange(len(queries))
    for step in range(len(tree)):
        nearest = order[active, step]
        distance = length[active] + largest ** 2 - 2 * score[active].min(1)  # of the k-th best
        with np.errstate(divide="ignore", invalid="ignore"):
            go = ~(chi_square(gap[active, nearest] / np.maximum(distance, 1e-12)) >= recall)
        active, nearest = active[go], nearest[go]
        if not len(active):
            break
        by = np.argsort(nearest, kind="stable")
        for own in np.split(by, np.flatnonzero(np.diff(nearest[by])) + 1):
            leaf, q = tree[nearest[own[0]]], active[own]
            new = queries[q] @ vectors[leaf].T
            score[q], found[q] = best_of(np.hstack([score[q], new]), np.hstack([found[q], np.broadcast_to(leaf, new.shape)]), k)
    return found


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) + 0.0


def search_block(largest: float, k: int, recall: float):
    """Searches one block's vectors for all queries dealt to it."""
    def run(group: pa.Table) -> pa.Table:
        asked = group["is_query"].to_numpy()
        ids, data = group["vec_id"].to_numpy(), matrix(group["vector"])
        order = np.argsort(ids[~asked], kind="stable")
        ids_here, here = ids[~asked][order], data[~asked][order]
        out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        parts = [out]
        if len(here) and asked.any():
            _, first, inverse = np.unique(here.view(f"V{here.shape[1] * 8}").ravel(), return_index=True, return_inverse=True)
            rows = np.argsort(inverse, kind="stable")  # by vector, then by id
            begin = np.searchsorted(inverse[rows], np.arange(len(first) + 1))
            query_ids, queries = ids[asked], data[asked]
            for at in range(0, len(queries), QUERIES):
                q = queries[at:at + QUERIES]
                found = search(here[first], q, largest, k + 1, recall)  # one more: a query may find itself
                who, which = np.nonzero(found >= 0)
                vector = found[who, which]
                many = np.minimum(np.diff(begin)[vector], k + 1)
                who, vector = np.repeat(who, many), np.repeat(vector, many)
                row = rows[begin[vector] + np.arange(len(vector)) - np.repeat(np.cumsum(many) - many, many)]
                score = (q[who] * here[row]).sum(1)
                other = ids_here[row] != query_ids[at + who]
                who, row, score = who[other], row[other], score[other]
                best = np.lexsort((ids_here[row], -score, who))
                rank = np.arange(len(best)) - np.searchsorted(who[best], who[best])
                best = best[rank < k]
                parts.append([query_ids[at + who[best]], ids_here[row[best]], score[best]])
        return pa.table([np.concatenate(x) for x in zip(*parts)], ["query_id", "vec_id", "score"])
    return run


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that take part."""
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common.n if common else 0))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.97, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the inner
    product) of the ``k`` nearest rows found for each row where ``is_query`` (a
    condition on ``vec_id``) holds, ties to the smaller id."""
    rows = usable(vectors, id_col, vector_col).select("*", is_query.alias("asks"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, asks, largest = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.sqrt(squares))).first()
    blocks, parts = count // BLOCK + 1, asks // ASKED + 1
    deal = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    own = rows.select("vec_id", "vector", F.lit(False).alias("is_query"), deal(blocks, 1).alias("block"), each(parts).alias("part"))
    asked = rows.where("asks").dropDuplicates(["vec_id", "vector"]).select("vec_id", "vector", F.lit(True).alias("is_query"), each(blocks).alias("block"), deal(parts, 2).alias("part"))
    found = own.union(asked).groupBy("block", "part").applyInArrow(
        search_block(largest or 0.0, k, recall), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
