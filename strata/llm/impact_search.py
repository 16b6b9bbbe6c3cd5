"""Exact top-k search by inner product over an impact-ordered index.

The index lists, for every dimension and every impact (the value of a component), the vectors that have it.
Segments of high impact are added to the scores first. What is left of a vector bounds what its score can still
change, so the search of a block stops as soon as that proves which few vectors can be among the best; those are
then scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.texts import stage, table_at
from strata.llm.vector_blocks import (
    MASKED, dealt, exact_kind, first_columns, matrix, repeated_for, whole_vectors)

BLOCK_ROWS, QUERY_ROWS, QUERIES_AT_ONCE = 4096, 4096, 256
DIRECTORY = -1
SEGMENTS = "block int, dimension int, impact int, members array<long>"
#: A search may stop once no more than this many times ``k`` vectors are possible members.
POSSIBLE = 8


def _segments(block: pa.Table) -> pa.Table:
    """Posting segments of one block: members are positions in the block's list of ids, which the directory row holds."""
    block = block.sort_by("vec_id")
    values = matrix(block["x"])
    member, dimension = np.nonzero(values)
    impact = values[member, dimension]
    order = np.lexsort((member, dimension, impact))
    member, dimension, impact = member[order], dimension[order], impact[order]
    first = np.flatnonzero(np.append(True, (np.diff(dimension) != 0) | (np.diff(impact) != 0))[:len(member)])
    ids = block["vec_id"].to_numpy()
    ends = np.append(first[1:], len(member)) if len(first) else first
    offsets = np.concatenate([[0, len(ids)], len(ids) + ends])
    return pa.table({
        "block": pa.array(np.full(len(first) + 1, block["block"][0].as_py()), pa.int32()),
        "dimension": pa.array(np.append(DIRECTORY, dimension[first]), pa.int32()),
        "impact": pa.array(np.append(0, impact[first]), pa.int32()),
        "members": pa.LargeListArray.from_arrays(offsets, np.concatenate([ids, member])).cast(pa.list_(pa.int64()))})


def impact_index(rows: DataFrame) -> tuple[DataFrame, int]:
    """The posting segments of all ``whole_vectors`` rows, written once, and the number of blocks."""
    blocked, blocks = dealt(rows.select("vec_id", "x", "row"), BLOCK_ROWS, "block")
    return stage(blocked.groupBy("block").applyInArrow(_segments, SEGMENTS), "impact-index"), blocks


class Postings:
    """One block's segments, from the highest impact to the lowest."""

    def __init__(self, segments: pa.Table):
        dimension, impact = segments["dimension"].to_numpy(), segments["impact"].to_numpy()
        members = segments["members"].combine_chunks()
        sizes, flat = members.value_lengths().to_numpy(), members.flatten().to_numpy()
        place = np.repeat(np.arange(len(sizes)), sizes)
        posted = dimension[place] != DIRECTORY
        self.ids, self.member = flat[~posted], flat[posted]
        self.dimension, self.impact = dimension[place][posted], impact[place][posted].astype(np.int64)
        self.width = int(dimension.max(initial=0)) + 1

    def bands(self, width: int) -> list[np.ndarray]:
        """Matrices of the components of like impact: those of the highest power of two first, the lowest last."""
        level, out = np.frexp(np.abs(self.impact))[1], []
        for n in np.unique(level)[::-1]:
            part, at = np.zeros((width, len(self.ids)), np.int64), level == n
            part[self.dimension[at], self.member[at]] = self.impact[at]
            out.append(part)
        return out


def best_of_block(bands: list[np.ndarray], own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns and scores of every query's ``k`` best vectors; ``own`` marks pairs that don't count.

    Bands have a column for each vector, queries a row each; both are of a type that holds all scores exactly.
    """
    scores = np.where(own, MASKED, 0).astype(queries.dtype)
    energies = [np.square(part, dtype=float).sum(axis=0) for part in bands]
    length = np.sqrt(np.square(queries, dtype=float).sum(axis=1))[:, None]
    for done, part in enumerate(bands, 1):
        scores += queries @ part
        left = sum(energies[done:])
        if done == len(bands) or k >= scores.shape[1]:
            continue
        # By the Cauchy-Schwarz inequality no score can change by more than this; the factor covers rounding.
        slack = (length * np.sqrt(left) * 1.00001 + 1e-3).astype(queries.dtype)
        few = slice(0, 16)  # where these show that too many vectors are still possible, the others aren't asked
        for asked in few, slice(None):
            surely = np.partition(scores[asked] - slack[asked], -k, axis=1)[:, -k, None]
            possible = (scores[asked] + slack[asked] >= surely) & ~own[asked]
            proven = possible.sum() <= POSSIBLE * k * len(possible)
            if not proven:
                break
        if proven:
            row, column = np.nonzero(possible)
            scores = np.full_like(scores, MASKED)
            scores[row, column] = np.einsum("ij,ji->i", queries[row], sum(bands)[:, column])
            break
    at = first_columns(scores, k)
    return at, np.take_along_axis(scores, at, 1)


def _searched(k: int):
    def search(segments: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if segments.num_rows and queries.num_rows:
            postings, wanted = Postings(segments), matrix(queries["x"])
            width = max(postings.width, wanted.shape[1])
            wanted = np.pad(wanted, ((0, 0), (0, width - wanted.shape[1])))
            bands = postings.bands(width)
            kind = exact_kind(wanted, sum(bands)) if bands else np.float32
            bands, wanted = [part.astype(kind) for part in bands], wanted.astype(kind)
            rows, ids = queries["row"].to_numpy(), queries["vec_id"].to_numpy()
            for start in range(0, len(rows), QUERIES_AT_ONCE):
                part = slice(start, start + QUERIES_AT_ONCE)
                at, scores = best_of_block(bands, ids[part, None] == postings.ids, wanted[part], k)
                real = scores != MASKED
                query = np.broadcast_to(np.arange(len(at))[:, None], at.shape)[real]
                found.append((rows[part][query], ids[part][query], postings.ids[at[real]], scores[real].astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("row", "query_id", "vec_id", "score"), columns, strict=True)))

    return search


def top_matches(vectors: DataFrame, is_query: str, k: int = 20, factor: int = 64, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of every query's ``k`` best vectors.

    Queries are the rows for which the condition ``is_query`` on ``vec_id`` holds; a query never finds rows with
    its own id. Scores are inner products of whole numbers (components times ``factor``, rounded down); equal ones
    rank by ``vec_id``. Vectors that are null or hold null or non-finite components take no part; shorter vectors
    count as ending in zeros. Rows that repeat an id are candidates each, and as queries get a list each. With
    fewer than ``k`` candidates all are returned, and an empty table gives no rows.
    """
    rows = whole_vectors(vectors, factor, id_col, vector_col)
    index, blocks = impact_index(rows)
    queries, groups = dealt(rows.where(is_query), QUERY_ROWS, "queries")
    left = repeated_for(index, "queries", groups).groupBy("block", "queries")
    right = repeated_for(queries, "block", blocks).groupBy("block", "queries")
    found = left.cogroup(right).applyInArrow(_searched(k), "row long, query_id long, vec_id long, score long")
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors_at(spark: SparkSession, base: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return top_matches(table_at(spark, base, "embeddings"), "vec_id % 20 = 0")
