"""Totals of runs of equal keys in rows that arrive sorted, one Arrow batch after the other.

After range partitioning and sorting, equal keys stand together, and only the
first and the last run of a partition may go on in another one. So a task can
settle all other runs alone and needs no more memory than a batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class RunTotals:
    """Adds up the weights of rows with equal ``keys`` (the first columns, without nulls).

    ``feed`` returns the runs that have ended, each as its first row and its
    total, leaving out those below ``least``; the first run of all and the last,
    which ``end`` returns, are never left out.
    """

    def __init__(self, keys: int, least: int = 0):
        self.keys, self.least = keys, least
        self.rest: tuple[list[pa.Array], int] | None = None
        self.first = True

    def feed(self, columns: list[pa.Array], weights: np.ndarray) -> tuple[list[pa.Array], np.ndarray]:
        if not len(weights):
            return columns, weights
        if self.rest:
            columns = [pa.concat_arrays(pair) for pair in zip(self.rest[0], columns, strict=True)]
            weights = np.concatenate([[self.rest[1]], weights])
        begins = np.zeros(len(weights), bool)
        begins[0] = True
        for column in columns[: self.keys]:
            begins[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(begins)
        totals = np.add.reduceat(weights, starts)
        self.rest = [column.slice(starts[-1], 1) for column in columns], int(totals[-1])
        starts, totals = starts[:-1], totals[:-1]
        chosen = totals >= self.least
        if len(chosen) and self.first:
            chosen[0], self.first = True, False
        at = pa.array(starts[chosen])
        return [column.take(at) for column in columns], totals[chosen]

    def end(self) -> tuple[list[pa.Array], np.ndarray] | None:
        return (self.rest[0], np.array([self.rest[1]])) if self.rest else None
