"""Packing token ids into training sequences with the minimum bin slack method.

A document's full windows become sequences of their own.  Its remainder waits with those of the
documents read around it.  Each new sequence begins with the longest remainder; a dynamic program
over a bitset of reachable lengths then finds the multiset of waiting lengths that comes closest
to filling it, and walking back through the bitsets gives how often each length is used.  A
multiset is used again while its lengths last.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowpaw.llm.token_ids import chunk_ids
from snowpaw.session import bound_batches

CAPACITY = 2048
WINDOW = 4096  # remainders that wait together


def least_slack(counts: dict[int, int], space: int) -> dict[int, int]:
    """How often to use each length so that the sum is as large as possible within ``space``."""
    reached, steps = 1, []
    room = (1 << (space + 1)) - 1
    for length in sorted(counts, reverse=True):
        left = min(counts[length], space // length)
        take = 1
        while left:  # counts in binary: 1, 2, 4, ... and the rest
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= (reached << (length * take)) & room
            left -= take
            take *= 2
        if reached >> space & 1:
            break
    total = reached.bit_length() - 1
    used: dict[int, int] = defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            used[length] += take
            total -= length * take
    return dict(used)


def fill(counts: dict[int, int], capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """(lengths of a sequence with their counts, how many such sequences) until none are left."""
    counts = {length: n for length, n in counts.items() if n}
    while counts:
        longest = max(counts)
        rest = {length: n - (length == longest) for length, n in counts.items()}
        used = least_slack({length: n for length, n in rest.items() if n}, capacity - longest)
        used[longest] = used.get(longest, 0) + 1
        times = min(counts[length] // n for length, n in used.items())
        for length, n in used.items():
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        yield used, times


class _Packer:
    """Packs one partition; ``out`` collects rows of pieces."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.waiting: dict[int, list] = defaultdict(list)
        self.count = 0
        self.out: list[tuple] = []

    def put(self, pieces: list[tuple]) -> None:
        """Make one sequence of pieces (id, document's tokens, start, ids)."""
        offset = 0
        for doc, total, start, ids in pieces:
            self.out.append((doc, start, len(ids) // 4, total, self.sequence, offset, ids))
            offset += len(ids) // 4
        self.sequence += 1

    def add(self, doc, ids: bytes) -> None:
        size = 4 * self.capacity
        total = len(ids) // 4
        full = len(ids) - len(ids) % size
        for at in range(0, full, size):
            self.put([(doc, total, at // 4, ids[at : at + size])])
        if full < len(ids):
            self.waiting[(len(ids) - full) // 4].append((doc, total, full // 4, ids[full:]))
            self.count += 1

    def pack(self, last: bool = False) -> None:
        """Pack what waits.  Sequences with slack wait for the next window, or are cut at last."""
        slack = []
        for used, times in fill({length: len(rows) for length, rows in self.waiting.items()}, self.capacity):
            full = sum(length * n for length, n in used.items()) == self.capacity
            for _ in range(times):
                pieces = [self.waiting[length].pop() for length, n in used.items() for _ in range(n)]
                self.put(pieces) if full else slack.extend(pieces)
        self.waiting.clear()
        self.count = len(slack)
        if last:
            self.cut(slack)
        else:
            for piece in slack:
                self.waiting[len(piece[3]) // 4].append(piece)

    def cut(self, pieces: list[tuple]) -> None:
        """Cut pieces to fill sequences exactly; the last ids go to lengths that are powers of two."""
        left = sum(len(p[3]) // 4 for p in pieces)
        pieces = pieces[::-1]
        while left:
            size = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= size
            own = []
            while size:
                doc, total, start, ids = pieces.pop()
                if len(ids) // 4 > size:
                    pieces.append((doc, total, start + size, ids[4 * size :]))
                    ids = ids[: 4 * size]
                own.append((doc, total, start, ids))
                size -= len(ids) // 4
            self.put(own)


def _pack(tokenizer: str, capacity: int, end_id: int, window: int):
    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_ids(tokenizer)
        end = end_id.to_bytes(4, "little")
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33)
        kind = None

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.out)) or [()] * len(names)
            packer.out = []
            kinds = [kind, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            kind = batch.column(0).type
            for doc, text in zip(batch.column(0), batch.column(1)):
                packer.add(doc.as_py(), encoder.encode(text.as_py()) + end)
                if packer.count >= window:
                    packer.pack()
                if len(packer.out) >= 2048:
                    yield rows()
        if kind is not None:
            packer.pack(last=True)
            yield rows()

    return run


def pack_sequences(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 1, window: int = WINDOW,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Pieces of documents in sequences of at most ``capacity`` token ids.

    Each row is a piece: the document's id, ``start`` (its ids before the piece), ``length``,
    ``doc_tokens`` (all its ids, ``end_id`` included), ``sequence_id``, ``offset`` in the sequence
    and ``ids`` as little-endian unsigned 32-bit integers.  Every id of every document is in
    exactly one piece.  Each partition is packed on its own, in windows of ``window`` remainders,
    so neighbours in the input stay close and nothing is shuffled.  Every sequence is full but for
    the last few of a partition, whose lengths are powers of two, which need no padding.  Null and
    empty texts hold their end id only.  Rows that repeat an id are packed like others.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(
        _pack(tokenizer, capacity, end_id, window),
        f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    ).withColumnRenamed("id", id_col)
