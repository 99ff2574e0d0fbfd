"""Groups of sorted rows, and which nodes a task has joined."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows sorted by `column`, in batches that hold whole groups, with the bounds of the groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(column).to_numpy(zero_copy_only=False)
        if held and held[-1].column(column)[-1].as_py() != ids[0]:
            yield _bounded(held, column)
            held = []
        last = int(np.searchsorted(ids != ids[-1], False)) if ids[0] == ids[-1] else int(np.flatnonzero(ids != ids[-1])[-1]) + 1
        if last:
            yield _bounded([*held, batch.slice(0, last)], column)
            held = []
        held.append(batch.slice(last))
    if held:
        yield _bounded(held, column)


def _bounded(batches: list[pa.RecordBatch], column: str) -> tuple[pa.RecordBatch, np.ndarray]:
    rows = pa.concat_batches(batches) if len(batches) > 1 else batches[0]
    ids = rows.column(column).to_numpy(zero_copy_only=False)
    return rows, np.concatenate(([0], np.flatnonzero(ids[1:] != ids[:-1]) + 1, [len(ids)]))


class Union:
    """Which nodes a task has joined so far."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def root(self, node: int) -> int:
        path = []
        while (up := self.above.get(node, node)) != node:
            path.append(node)
            node = up
        for below in path:
            self.above[below] = node
        return node

    def join(self, a: int, b: int) -> bool:
        """Whether the two were apart until now."""
        a, b = self.root(a), self.root(b)
        self.above[max(a, b)] = min(a, b)
        return a != b
