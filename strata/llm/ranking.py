"""Keeping the best rows per list, in tasks and between them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Branches of the merge between single tasks and the final lists.
BRANCHES = 256
#: Rows that a task gathers before it drops those that can't be among the best.
ROWS_AT_ONCE = 1 << 20


class BestRows:
    """The rows with the highest positive scores per list, equal scores by smallest id.

    Memory depends on the number of lists, not on the rows that pass.
    """

    def __init__(self, lists: int, most: int):
        self.most = most
        self.floor = np.ones(lists, np.int64)     # the least score that may still enter a list
        self.rows = np.zeros((3, 0), np.int64)
        self.waiting: list[np.ndarray] = []
        self.size = 0

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer a table of scores, with a row per id and a column per list."""
        row, number = np.nonzero(scores >= self.floor)
        self.waiting.append(np.stack([number, scores[row, number], ids[row]]))
        self.size += len(row)
        if self.size > ROWS_AT_ONCE:
            self.settle()

    def settle(self) -> np.ndarray:
        """List, score and id of the best rows so far."""
        number, score, ids = rows = np.concatenate([self.rows, *self.waiting], axis=1)
        rows = rows[:, np.lexsort((ids, -score, number))]
        first = np.searchsorted(rows[0], rows[0])
        place = np.arange(rows.shape[1]) - first
        last = rows[:, place == self.most - 1]
        self.floor[last[0]] = last[1]
        self.rows, self.waiting, self.size = rows[:, place < self.most], [], 0
        return self.rows


def merge_best(found: DataFrame, key: str, order: list[Column], most: int) -> DataFrame:
    """The first ``most`` rows per ``key`` in ``order``, with their ``rank`` from 1.

    Lists of single tasks are merged in branches first, then the branches of each key, so no task
    sees the lists of all tasks.
    """
    branch = found.withColumn("branch", F.pmod(F.spark_partition_id(), F.lit(BRANCHES)))
    for group in ([key, "branch"], [key]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        branch = branch.withColumn("rank", place).filter(F.col("rank") <= most)
    return branch.drop("branch")
