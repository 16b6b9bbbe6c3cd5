"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Each positive asks for the best negatives in a window below its own score, and the windows of one anchor overlap.
Their upper limits cut the scores into disjoint slots. Every block of rows keeps the best few of each slot; a
window's answer is then merged from its own slot and the slots below it, so each score is looked at once however
many windows hold it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.texts import stage, table_at
from strata.llm.vector_blocks import (
    MASKED, dealt, exact_kind, first_columns, matrix, repeated_for, whole_vectors)

BLOCK_ROWS, ANCHOR_ROWS, ANCHORS_AT_ONCE = 8192, 4096, 512
NO_LIMIT = -(1 << 62)
FOUND = "row long, anchor_id long, slot int, vec_id long, score long"


def _best_by_slot(k: int, same_label: bool):
    """Best rows of a block for each anchor and slot.

    With ``same_label`` all rows of the anchor's label form one slot; otherwise rows of other labels fall into the
    slots that the anchor's ``limits`` make. Slot ``n`` holds the scores that exactly ``n`` limits reach.
    """
    def best(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and anchors.num_rows:
            rows = rows.sort_by("vec_id")
            ids, labels, x = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["x"])
            wanted = matrix(anchors["x"], x.shape[1])
            x = np.pad(x, ((0, 0), (0, wanted.shape[1] - x.shape[1])))
            kind = exact_kind(wanted, x)
            x, wanted = x.T.astype(kind), wanted.astype(kind)
            row, anchor_ids, anchor_labels = (anchors[c].to_numpy() for c in ("row", "vec_id", "label"))
            limits = None if same_label else matrix(anchors["limits"])
            for start in range(0, len(row), ANCHORS_AT_ONCE):
                part = slice(start, start + ANCHORS_AT_ONCE)
                scores, alike = wanted[part] @ x, anchor_labels[part, None] == labels
                if same_label:
                    slots = {1: alike & (anchor_ids[part, None] != ids)}
                else:
                    reached = sum((scores <= limit[:, None]).astype(np.int8) for limit in limits[part].T)
                    slots = {n: (reached == n) & ~alike for n in range(1, limits.shape[1] + 1)}
                for slot, members in slots.items():
                    some = np.flatnonzero(members.any(axis=1))
                    masked = np.where(members[some], scores[some], kind(MASKED))
                    at = first_columns(masked, k)
                    values = np.take_along_axis(masked, at, 1)
                    real = values != MASKED
                    anchor = np.broadcast_to(some[:, None], at.shape)[real] + start
                    found.append((row[anchor], anchor_ids[anchor], np.full(len(anchor), slot, np.int32),
                                  ids[at[real]], values[real].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [
            np.zeros(0, kind) for kind in (np.int64, np.int64, np.int32, np.int64, np.int64)]
        return pa.table(dict(zip(("row", "anchor_id", "slot", "vec_id", "score"), columns, strict=True)))

    return best


def _best(blocked: DataFrame, blocks: int, anchors: DataFrame, groups: int, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of every anchor and slot over all blocks, with their ``place``."""
    left = repeated_for(blocked, "anchors", groups).groupBy("block", "anchors")
    right = repeated_for(anchors, "block", blocks).groupBy("block", "anchors")
    found = left.cogroup(right).applyInArrow(_best_by_slot(k, same_label), FOUND)
    order = Window.partitionBy("row", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, most_percent: int = 100, factor: int = 256, id_col: str = "vec_id",
                   label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Anchors are the rows for which the condition ``is_anchor`` on ``vec_id`` holds. An anchor's positives are the
    best other rows of its label. For each of them the best rows of other labels are returned whose score lies
    between ``least_percent`` and ``most_percent`` of the positive's. Scores are inner products of whole numbers
    (components times ``factor``, rounded down); equal ones go by ``vec_id``.

    Rows with a null label, a null vector, or a null or non-finite component take no part. Rows that repeat an id
    count each; an anchor never finds rows with its own id as positives. A positive with a negative score has an
    empty window. Anchors without positives or negatives give no rows, nor does an empty table.
    """
    labelled = vectors.where(F.col(label_col).isNotNull())
    rows = whole_vectors(labelled, factor, id_col, vector_col, F.col(label_col).cast("long").alias("label"))
    blocked, blocks = dealt(rows, BLOCK_ROWS, "block")
    chosen = rows.where(is_anchor).select(*(F.col(c).alias(c) for c in rows.columns))  # columns of its own, to be joined with
    anchors, groups = dealt(chosen, ANCHOR_ROWS, "anchors")
    wanted = stage(_best(blocked, blocks, anchors, groups, positives, True).select(
        "row", "anchor_id", F.col("place").alias("turn"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
        F.expr(f"(score * {most_percent} - pmod(score * {most_percent}, 100)) div 100").alias("limit")), "positives")
    limits = wanted.groupBy("row").agg(F.sort_array(F.collect_list("limit"), asc=False).alias("limits"))
    limits = limits.withColumn("limits", F.expr(
        f"concat(limits, array_repeat({NO_LIMIT}L, {positives} - size(limits)))"))
    slots = _best(blocked, blocks, anchors.join(limits, "row"), groups, negatives, False).select(
        "row", "slot", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    # A window holds its own slot and all below it, whose scores more limits reach. An anchor has a few rows here.
    windows = wanted.join(slots, "row").where(
        (F.col("slot") >= F.col("turn")) & (100 * F.col("negative_score") >= least_percent * F.col("positive_score")))
    order = Window.partitionBy("row", "turn").orderBy(F.desc("negative_score"), "negative_id")
    return windows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hard_negatives_at(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh row counts under the next of the ten labels."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table_at(spark, base, "embeddings").select("vec_id", "embedding", moved.alias("label"))
    return hard_negatives(vectors, "vec_id % 100 = 0")
