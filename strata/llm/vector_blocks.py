"""Whole-number vectors in blocks of bounded size, so that queries meet all rows block by block.

Components become whole numbers, which makes every inner product exact and every result repeatable.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import stage

# Larger components count as this, so that an inner product always fits 63 bits.
LARGEST = 1 << 26
MASKED = -np.inf


def whole_vectors(vectors: DataFrame, factor: int, id_col: str, vector_col: str, *others: Column) -> DataFrame:
    """``vec_id``, ``x`` (every component times ``factor``, rounded down) and ``others``, written once.

    Rows whose vector is null or holds a null or non-finite component are left out. ``row`` numbers the rows, so
    that rows which repeat an id stay apart.
    """
    value = F.col(vector_col)
    unfit = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform(value, lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * factor, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    rows = vectors.where(value.isNotNull() & ~unfit).select(
        F.col(id_col).cast("long").alias("vec_id"), *others, scaled.alias("x"))
    return stage(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")


def dealt(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """``rows`` with the number of their block, and how many blocks of about ``size`` rows there are.

    Blocks follow from the row number, not from an id or a value, so copies spread like any other rows.
    """
    blocks = max(1, -(-rows.count() // size))
    return rows.withColumn(name, F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")), blocks


def repeated_for(rows: DataFrame, name: str, blocks: int) -> DataFrame:
    """Every row once for each block of the other side."""
    return rows.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))


def matrix(lists: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Lists of numbers as the rows of a matrix; shorter lists end in zeros."""
    array = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = array.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))), np.int64)
    starts = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - starts[row]] = array.flatten().to_numpy(zero_copy_only=False)
    return out


def exact_kind(left: np.ndarray, right: np.ndarray) -> type:
    """The fastest floating-point type in which every sum of products of both matrices is exact."""
    most = left.shape[1] * float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0))
    return np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.longdouble


def first_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Per row the columns of the ``k`` greatest scores, best first, equal scores in column order."""
    k = min(k, scores.shape[1])
    if k < scores.shape[1]:
        least = np.partition(scores, -k, axis=1)[:, -k, None]
        above, equal = scores > least, scores == least
        room = k - above.sum(axis=1, keepdims=True)
        crowded = np.flatnonzero(equal.sum(axis=1) > room[:, 0])
        equal[crowded] &= np.cumsum(equal[crowded], axis=1) <= room[crowded]
        at = np.nonzero(above | equal)[1].reshape(len(scores), k)
    else:
        at = np.broadcast_to(np.arange(k), (len(scores), k))
    order = np.argsort(-np.take_along_axis(scores, at, 1), axis=1, kind="stable")
    return np.take_along_axis(at, order, 1)
