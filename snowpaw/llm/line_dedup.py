"""Removing lines that many documents share, such as menus, notices and licence texts.

1. Every line becomes a 128-bit hash of its key (the line without white space at its ends, A-Z
   lower-cased), with its document and its number there.
2. The hashes are dealt into ranges and sorted by hash, document and line.  One pass over each range
   counts a key's documents by their first occurrences.  A key's lines are held until it has met
   enough documents; from then on they are given out as they pass.  A key that continues in the next
   range is counted over both, so a line that fills many ranges needs no task of its own.
3. Each document gets a compressed bitmap of the lines that it keeps.  Texts are only read again to
   apply it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowpaw.session import scratch_path

BLANK = b" \t\n\x0b\x0c\r"


def _own(id_col: str, text_col: str) -> Column:
    """Tells documents apart; the id alone would not, where it is null or repeated."""
    return F.xxhash64(id_col, text_col)


def _hashes(min_chars: int):
    """One row for each line that has a key, and one without hash that counts the text's lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, owners, numbers, counts = [], [], [], []
            for row, text in enumerate(batch.column(2)):
                lines = (text.as_py() or "").encode("utf-8", "replace").lower().split(b"\n")  # bytes lower-case A-Z only
                counts.append(len(lines))
                for number, line in enumerate(lines):
                    key = line.strip(BLANK)
                    if key and (min_chars <= 1 or len(key.decode("utf-8", "replace")) >= min_chars):
                        digests.append(xxhash.xxh3_128_digest(key))
                        owners.append(row)
                        numbers.append(number)
            n = batch.num_rows
            high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            none = pa.nulls(n, pa.int64())
            owners = pa.array(np.concatenate((np.array(owners, np.int64), np.arange(n))))
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([pa.array(high), none]), pa.concat_arrays([pa.array(low), none]),
                 batch.column(0).take(owners), batch.column(1).take(owners), pa.array([*numbers, *counts], pa.int64())],
                ["high", "low", "id", "own", "line"])

    return run


class _Keys:
    """Follows the keys of one sorted range; ``out`` collects (batch, rows, key or None)."""

    def __init__(self, min_docs: int):
        self.min_docs = min_docs
        self.key = self.own = None
        self.docs, self.held, self.first = 0, [], True
        self.out: list[tuple] = []
        self.edges: list[tuple] = []

    def add(self, batch: pa.RecordBatch) -> None:
        high, low, own = (batch.column(c).to_numpy() for c in (0, 1, 3))
        n = len(own)
        new_key = np.ones(n, bool)
        new_key[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        new_key[0] = self.key != (high[0], low[0])
        new_doc = new_key.copy()
        new_doc[1:] |= own[1:] != own[:-1]
        new_doc[0] |= own[0] != self.own
        if new_key[0]:
            self.close()
        new_key[0] = True
        starts = np.flatnonzero(new_key)
        ends = np.append(starts[1:], n)
        self.key = (high[0], low[0])
        self.extend(batch, range(0, ends[0]), new_doc)
        if len(starts) > 1:
            self.close()
            # Keys that begin and end inside the batch are decided at once.
            common = np.repeat(np.add.reduceat(new_doc.astype(np.int64), starts) >= self.min_docs, ends - starts)
            common[: ends[0]] = common[starts[-1] :] = False
            self.out.append((batch, np.flatnonzero(common), None))
            self.key = (high[starts[-1]], low[starts[-1]])
            self.extend(batch, range(starts[-1], n), new_doc)
        self.own = own[-1]

    def extend(self, batch: pa.RecordBatch, rows: range, new_doc: np.ndarray) -> None:
        self.docs += int(new_doc[rows.start : rows.stop].sum())
        self.held.append((batch, np.asarray(rows)))
        if self.docs >= self.min_docs:
            self.out += [(b, r, None) for b, r in self.held]
            self.held = []

    def close(self, last: bool = False) -> None:
        """End the current key.  At either end of the range, what is undecided stays open."""
        if self.key is not None:
            if self.first or last:
                self.edges.append((*self.key, self.docs))
                self.out += [(b, r, self.key) for b, r in self.held]
            self.first = False
        self.key, self.docs, self.held = None, 0, []


def _common(min_docs: int):
    """Lines of common keys, without hash; lines of undecided keys, with it; and, without line, the
    documents of the keys at both ends of the range."""
    names = ["high", "low", "id", "own", "line", "docs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, kind = _Keys(min_docs), None

        def rows() -> Iterator[pa.RecordBatch]:
            for batch, at, key in keys.out:
                if len(at):
                    high, low = (pa.array([k] * len(at), pa.int64()) for k in key or (None, None))
                    yield pa.RecordBatch.from_arrays(
                        [high, low, *[batch.column(c).take(pa.array(at)) for c in (2, 3, 4)], pa.nulls(len(at), pa.int64())], names)
            keys.out = []

        for batch in batches:
            if batch.num_rows:
                kind = batch.column(2).type
                keys.add(batch)
                yield from rows()
        keys.close(last=True)
        yield from rows()
        if keys.edges:
            high, low, docs = (pa.array(c, pa.int64()) for c in zip(*keys.edges))
            none = pa.nulls(len(docs), pa.int64())
            yield pa.RecordBatch.from_arrays([high, low, pa.nulls(len(docs), kind), none, none, docs], names)

    return run


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps, dropped = [], []
        for n, lines in zip(batch.column(2).to_pylist(), batch.column(3)):
            keep = np.ones(n, bool)
            keep[lines.values.to_numpy()] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
            dropped.append(n - int(keep.sum()))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(dropped, pa.int64()), pa.array(maps, pa.binary())], ["id", "own", "n_lines", "n_dropped", "keep"])


def kept_lines(text: str | None, n_lines: int, keep: bytes) -> str:
    """The lines of ``text`` that its bitmap keeps."""
    lines = (text or "").split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=n_lines)
    return "\n".join([lines[i] for i in np.flatnonzero(bits)])


def line_bitmaps(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Per document: id, own, n_lines, n_dropped and keep, a zlib-compressed bitmap of its lines.

    Lines are what \\n separates; null and empty texts are one empty line.  A line is dropped, in
    every document, if its key has at least ``min_chars`` code points and at least ``min_docs``
    documents have it.  Blank lines have no key and stay.  Rows that repeat both id and text are one
    document; those that share only the id, null included, are told apart by ``own``.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"high long, low long, id {kind}, own long, line long"
    path = scratch_path(spark, "line-hashes")
    docs.select(F.col(id_col).alias("id"), _own(id_col, text_col).alias("own"), F.col(text_col).alias("text")).mapInArrow(
        _hashes(min_chars), schema).write.parquet(path)
    lines = spark.read.parquet(path)

    path = scratch_path(spark, "common-lines")
    order = ["high", "low", "id", "own"]
    lines.where("high is not null").repartitionByRange(*order).sortWithinPartitions(*order, "line").mapInArrow(
        _common(min_docs), f"{schema}, docs long").write.parquet(path)
    found = spark.read.schema(f"{schema}, docs long").parquet(path)
    # At most two keys for each range.
    edges = found.where("docs is not null").groupBy("high", "low").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    undecided = found.where("docs is null and high is not null").drop("docs")
    dropped = found.where("high is null").select("id", "own", "line").unionByName(
        undecided.join(F.broadcast(edges), ["high", "low"]).select("id", "own", "line"))

    totals = lines.where("high is null").select("id", "own", F.col("line").alias("n"), F.lit(None).cast("long").alias("line"))
    return totals.unionByName(dropped.withColumn("n", F.lit(None).cast("long"))).groupBy("id", "own").agg(
        F.max("n").alias("n_lines"), F.collect_list("line").alias("lines")
    ).mapInArrow(_bitmaps, f"id {kind}, own long, n_lines long, n_dropped long, keep binary")


def _with_bitmaps(docs: DataFrame, min_docs: int, min_chars: int, id_col: str, text_col: str) -> DataFrame:
    """(row, n_lines, n_dropped, keep) for every row of ``docs``."""
    path = scratch_path(docs.sparkSession, "line-bitmaps")
    line_bitmaps(docs, min_docs, min_chars, id_col, text_col).write.parquet(path)
    bitmaps = docs.sparkSession.read.parquet(path)  # files tell Spark its size, and so how to join it
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc"), _own(id_col, text_col).alias("doc_own"))
    return rows.join(bitmaps, F.col("doc").eqNullSafe(F.col("id")) & (F.col("doc_own") == F.col("own"))).select(
        "row", "n_lines", "n_dropped", "keep")


def _kept_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = zip(*(batch.column(c).to_pylist() for c in (1, 2, 4)))
        found = [hashlib.sha256(kept_lines(*t).encode("utf-8", "replace")).hexdigest() for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), batch.column(3), pa.array(found, pa.string())], ["id", "n_lines", "n_dropped", "kept_sha256"])


def kept_line_digests(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Per row: id, n_lines, n_dropped and kept_sha256, the SHA-256 of the lines that stay."""
    kind = docs.schema[id_col].dataType.simpleString()
    rows = _with_bitmaps(docs.select(id_col, text_col), min_docs, min_chars, id_col, text_col)
    return rows.select(f"row.{id_col}", f"row.{text_col}", "n_lines", "n_dropped", "keep").mapInArrow(
        _kept_digests, f"id {kind}, n_lines long, n_dropped long, kept_sha256 string").withColumnRenamed("id", id_col)


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs`` without the lines that :func:`line_bitmaps` drops; other columns stay.

    Every row stays, if need be with an empty text; null becomes empty.
    """
    apply = F.udf(kept_lines, "string")
    rows = _with_bitmaps(docs, min_docs, min_chars, id_col, text_col)
    text = F.when(F.col("n_dropped") > 0, apply(f"row.{text_col}", "n_lines", "keep")).otherwise(
        F.coalesce(f"row.{text_col}", F.lit("")))
    return rows.select(*[text.alias(c) if c == text_col else F.col(f"row.{c}") for c in docs.columns])
