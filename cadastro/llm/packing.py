"""Best-fit packing of documents into sequences that mix sources and keep copies apart.

Every open sequence (bin) carries two bitmaps: the sources and the duplicate
clusters that it holds.  Bins are ordered by the room they have left.  A
document goes to the fullest bin that still has room for it and shares neither
its source nor its cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
#: Documents packed together; a partition with more is packed in several runs, whole documents each.
RUN_ROWS = 50_000


class OpenBins:
    """Bins by room left, under a tree whose nodes hold the bits that all bins below them share."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.everything = -1  # all bits: where there is no bin, everything conflicts
        self.shared = [self.everything] * (2 * self.leaves)
        self.bins: list[dict[int, list[int]]] = [{} for _ in range(self.leaves)]

    def _update(self, room: int) -> None:
        node = room + self.leaves
        shared = self.everything
        for mask in self.bins[room]:
            shared &= mask
        self.shared[node] = shared
        while node > 1:
            node >>= 1
            self.shared[node] = self.shared[2 * node] & self.shared[2 * node + 1]

    def _next(self, room: int, mask: int) -> int:
        """Least room of at least ``room`` whose bins don't all share a bit of the mask, or -1."""
        if room >= self.leaves:
            return -1
        node = room + self.leaves
        while self.shared[node] & mask:
            while node & 1:  # a right child: nothing further right below this parent
                node >>= 1
            if node == 0:
                return -1
            node += 1
        while node < self.leaves:
            node *= 2
            if self.shared[node] & mask:
                node += 1
        return node - self.leaves

    def add(self, room: int, mask: int, number: int) -> None:
        known = self.bins[room].setdefault(mask, [])
        known.append(number)
        if len(known) == 1:
            self._update(room)

    def take(self, size: int, mask: int) -> tuple[int, int, int] | None:
        """Remove and return the tightest compatible bin: room, mask, number."""
        mask |= 1  # no bin has this bit, but a place without bins has all
        room = self._next(size, mask)
        while room >= 0:
            for held, numbers in self.bins[room].items():
                if not held & mask:
                    number = numbers.pop()
                    if not numbers:
                        del self.bins[room][held]
                        self._update(room)
                    return room, held, number
            room = self._next(room + 1, mask)
        return None


def pack(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[tuple[int, int]]:
    """Bin number and offset of each item.

    ``sources`` and ``clusters`` are bit masks whose lowest bit is free; 0
    conflicts with nothing.  A bin carries both in one mask.
    """
    bins, count = OpenBins(capacity), 0
    above = max((s.bit_length() for s in sources), default=0)
    placed = [(0, 0)] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        mask = sources[i] | clusters[i] << above
        found = bins.take(sizes[i], mask)
        if found is None:
            found = (capacity, 0, count)
            count += 1
        room, held, number = found
        placed[i] = (number, capacity - room)
        if room > sizes[i]:
            bins.add(room - sizes[i], held | mask, number)
    return placed


def _bits(values: list) -> list[int]:
    """One bit per value that occurs more than once; a value on its own can't conflict."""
    _, place, times = np.unique(np.array(values), return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1
    return [2 << int(number[p]) if times[p] > 1 else 0 for p in place]


def pack_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack ``docs`` (``id``, ``size``, ``source``, ``cluster``) into sequences of ``capacity``.

    Returns ``id``, ``source``, ``bin``, ``bin_offset``, ``doc_offset`` and
    ``length``: which part of which document fills which part of a bin.
    Documents longer than a bin are cut; their full parts fill bins of their
    own.  No bin holds two parts of one source or of one duplicate cluster.
    The input's partitions are packed side by side in their order, so no
    document moves between tasks and a training order is kept from one
    partition to the next.  Documents of size 0 or NULL get a part of length 0
    without a bin.  A NULL source or cluster conflicts with nothing.  An empty
    table gives an empty result.
    """

    def pack_run(rows: pa.Table, first: int) -> tuple[pa.RecordBatch, int]:
        sizes = rows.column("size").to_numpy()
        parts = np.maximum(-(-sizes // capacity), 1)
        owner = np.repeat(np.arange(len(sizes)), parts)
        offset = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * capacity
        length = np.minimum(sizes[owner] - offset, capacity)
        number, at = np.full(len(owner), -1), np.zeros(len(owner), int)
        whole = length == capacity
        number[whole] = first + np.arange(whole.sum())
        first += int(whole.sum())
        loose = np.flatnonzero(~whole & (length > 0))
        masks = []
        for name in ("source", "cluster"):
            column = rows.column(name)
            missing = column.is_null().to_numpy()
            bits = _bits(column.fill_null(0).to_numpy()[owner[loose]]) if len(loose) else []
            masks.append([0 if missing[o] else b for o, b in zip(owner[loose], bits)])
        placed = pack(length[loose].tolist(), *masks, capacity)
        if placed:
            number[loose] = [n + first for n, _ in placed]
            at[loose] = [o for _, o in placed]
            first = int(number.max()) + 1
        out = [
            rows.column("id").take(pa.array(owner)).combine_chunks(),
            pa.array(number, pa.int64(), mask=number < 0),
            pa.array(at, pa.int64(), mask=number < 0),
            pa.array(offset, pa.int64()),
            pa.array(length, pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(out, ["id", "bin", "bin_offset", "doc_offset", "length"]), first

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= RUN_ROWS:
                done, number = pack_run(pa.Table.from_batches(held), number)
                held = []
                yield done
        if sum(map(len, held)):
            yield pack_run(pa.Table.from_batches(held), number)[0]

    rows = docs.select(
        "id",
        F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        F.when(F.col("source").isNotNull(), F.xxhash64("source")).alias("source"),
        F.when(F.col("cluster").isNotNull(), F.xxhash64("cluster")).alias("cluster"),
    )
    id_type = docs.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, bin long, bin_offset long, doc_offset long, length long")
