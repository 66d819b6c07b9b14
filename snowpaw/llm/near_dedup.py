"""Near-duplicate documents: banded MinHash candidates, verified sequentially by Bayes' rule.

1. Every text becomes a set of word shingles, a MinHash signature of that set and, from it, band
   keys.  Texts with equal sets are one from here on.
2. Sets that share a band key belong to one *family*.  A bucket only links its members to its
   smallest one, so a bucket of n sets gives n - 1 links, not n squared.
3. Families are cut into blocks of bounded bytes.  For each pair of blocks, one task compares the
   signatures a batch of values at a time and drops a pair as soon as the posterior probability
   that it reaches the threshold falls below the chosen miss probability.  What remains is
   verified on the full sets, unless both sets are connected by then.  Only links of a spanning
   forest leave the task.
4. Chance matches can chain a large corpus into few huge families, where pairs of blocks would grow
   with the square of their size.  Their sets are compared around the smallest set of a bucket
   first, and then only inside buckets that still hold sets of several groups.
5. Connected components of the links give each document its group.

With 40 bands of 5 values, a pair of similarity 0.8 shares no band with probability 1.3e-7.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowpaw.llm.words import combine, mix, sliced_words
from snowpaw.operators.components import connected_components
from snowpaw.session import bound_batches, scratch_path

BANDS, BAND_VALUES = 40, 5
BATCH, BATCHES = 16, 8
BLOCK_BYTES = 4 << 20
FAMILY_BLOCKS = 16  # a larger family costs less by its buckets: a set lies in 40 of them at most
SET_BYTES = 2048  # what a set costs a block besides its shingles

_SEEDS = np.random.Generator(np.random.PCG64(7)).integers(0, 2**32, (2, BANDS * BAND_VALUES), dtype=np.uint32)
_FACTORS, _SHIFTS = (_SEEDS[0] | np.uint32(1))[:, None], _SEEDS[1][:, None]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``size`` lower-cased words, as ascending hashes.

    A text with fewer words is one shingle, one without words an empty set.
    """
    for i, j, words in sliced_words(texts, lower=True):
        hashes = words.hashes()
        shingles, at = words.shingles(hashes, size)
        bounds = np.searchsorted(at, words.first)
        for k in range(j - i):
            a, b = words.first[k], words.first[k + 1]
            if b - a >= size:
                found = np.sort(shingles[bounds[k] : bounds[k + 1]])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            else:
                yield combine(hashes, np.array([a]), b - a) if b > a else hashes[:0]


def signature(shingles: np.ndarray, values: int = BANDS * BAND_VALUES) -> np.ndarray:
    """MinHash values of a set that is not empty."""
    small = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(values, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(small), 4096):
        np.minimum(out, (small[k : k + 4096] * _FACTORS[:values] + _SHIFTS[:values]).min(axis=1), out=out)
    return out


def _features(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, prints, bands = [], [], []
            for s in shingle_sets(batch.column(1), size):
                counts.append(len(s))
                if not len(s):
                    prints.append((None, None))
                    bands.append(None)
                    continue
                prints.append((int(mix(s).sum().view(np.int64)), int(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum().view(np.int64))))
                rows = signature(s).reshape(BANDS, BAND_VALUES).astype(np.uint64)
                key = np.arange(BANDS, dtype=np.uint64)
                for v in range(BAND_VALUES):
                    key = mix(key * np.uint64(0x9FB21C651E98DF25) + rows[:, v])
                bands.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array([p[0] for p in prints], pa.int64()),
                 pa.array([p[1] for p in prints], pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "print_a", "print_b", "bands"])

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for s in shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.binary()), *batch.columns[2:]],
                ["id", "shingles", *batch.schema.names[2:]])

    return run


def least_matches(compared: int, similarity: float, miss: float) -> int:
    """The fewest equal values among ``compared`` that keep a pair in the race.

    With a uniform prior, the posterior probability that a pair with m equal values of n reaches
    ``similarity`` is that of at most m successes in n + 1 draws of that chance.
    """
    tail = 0.0
    for m in range(compared + 1):
        tail += math.comb(compared + 1, m) * similarity**m * (1 - similarity) ** (compared + 1 - m)
        if tail >= miss:
            return m
    return compared


def block_links(
    sets: list[np.ndarray], sides: np.ndarray | None, percent: int, miss: float, known: np.ndarray | None = None,
) -> list[tuple[int, int]]:
    """Links of a spanning forest over sets whose similarity is at least ``percent`` in 100.

    ``sides``, if given, limits the comparison to sets of different sides.  Sets with equal values
    of ``known`` are connected already.
    """
    values = BATCH * BATCHES
    signs = np.array([signature(s, values) for s in sets])
    sizes = np.array([len(s) for s in sets])
    bounds = [least_matches(BATCH * (k + 1), percent / 100, miss) for k in range(BATCHES)]
    group = np.arange(len(sets)) if known is None else np.unique(known, return_inverse=True)[1]
    links = []
    for lo in range(0, len(sets), 64):
        strip = np.arange(lo, min(lo + 64, len(sets)))
        equal = np.zeros((len(strip), len(sets)), np.uint8)
        for v in range(BATCH):
            equal += signs[strip, v][:, None] == signs[None, :, v]
        left, right = np.nonzero(equal >= bounds[0])
        equal = equal[left, right].astype(np.int64)
        left = strip[left]
        small, large = np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
        keep = (left < right) & (100 * small >= percent * large) & (group[left] != group[right])
        if sides is not None:
            keep &= sides[left] != sides[right]
        left, right, equal = left[keep], right[keep], equal[keep]
        for k in range(1, BATCHES):
            part = slice(k * BATCH, (k + 1) * BATCH)
            equal = equal + (signs[left, part] == signs[right, part]).sum(axis=1)
            keep = equal >= bounds[k]
            left, right, equal = left[keep], right[keep], equal[keep]
        for at in np.argsort(-equal, kind="stable"):  # likely links first: they spare later checks
            a, b = int(left[at]), int(right[at])
            if group[a] == group[b]:
                continue
            both = np.sort(np.concatenate((sets[a], sets[b])))
            common = int((both[1:] == both[:-1]).sum())
            if 100 * common >= percent * (len(both) - common):
                links.append((a, b))
                group[group == group[b]] = group[a]
    return links


def _verify(percent: int, miss: float):
    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        sides = table["block"].to_numpy() if table["one"][0].as_py() != table["two"][0].as_py() else None
        known = table["known"].to_numpy() if "known" in table.column_names else None
        links = block_links(sets, sides, percent, miss, known)
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()),
                         "b": pa.array([ids[b] for _, b in links], pa.int64())})

    return run


def _pairs_of_blocks(sets: DataFrame) -> DataFrame:
    """Copy each row of a block to all pairs (one, two) of ``blocks`` blocks that hold its own."""
    return sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"one": F.least("block", "other"), "two": F.greatest("block", "other")}).drop("other", "blocks")


def _blocks(size: str, block_bytes: int) -> Column:
    return F.ceil(F.sum(size) / block_bytes).cast("int").alias("blocks")


def _block() -> Column:
    return F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block")


def bucket_links(sets: DataFrame, banded: DataFrame, percent: int, miss: float, block_bytes: int) -> DataFrame:
    """Links (a, b) that connect all similar sets that share a bucket.

    ``sets`` holds (id, shingles), ``banded`` (id, size in bytes, band) for each bucket of a set.
    """

    def compare(places: DataFrame) -> DataFrame:
        return sets.join(places, "id").groupBy("unit", "one", "two").applyInArrow(_verify(percent, miss), "a long, b long")

    # Each set meets the smallest one that it shares a bucket with, and others around that one.
    # A set that many others meet is copied to each of their blocks.
    hubs = banded.groupBy("band").agg(F.min("id").alias("hub"))
    around = banded.join(hubs, "band").groupBy("id", "size").agg(F.min("hub").alias("unit"))
    units = around.groupBy("unit").agg(_blocks("size", block_bytes))
    places = around.where("id != unit").join(units, "unit").select("id", "unit", _block()).unionByName(
        units.select(F.col("unit").alias("id"), "unit", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")))
    first = compare(places.withColumns({"one": F.col("block"), "two": F.col("block")})).checkpoint()

    # Buckets whose sets are all connected by now are done; of buckets with the same sets, one is enough.
    groups = connected_components(first)
    banded = banded.join(groups, F.col("id") == F.col("node"), "left").select(
        "id", "size", "band", F.coalesce("root", "id").alias("known"))
    undecided = (
        banded.groupBy("band").agg(
            F.min("known").alias("least"), F.max("known").alias("most"), _blocks("size", block_bytes),
            F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("print_a"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("print_b"))
        .where("least != most")
        .groupBy("print_a", "print_b").agg(F.min(F.struct("band", "blocks")).alias("b")).select("b.*")
    )
    places = banded.join(undecided, "band").select("id", "known", F.col("band").alias("unit"), "blocks", _block())
    return first.unionByName(compare(_pairs_of_blocks(places)))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80,
    miss: float = 1e-6, block_bytes: int = BLOCK_BYTES, family_blocks: int = FAMILY_BLOCKS,
) -> DataFrame:
    """Per document: id, n_shingles (size of its shingle set), component_id and kept.

    Documents are linked when their sets of ``size``-word shingles have a Jaccard similarity of at
    least ``percent`` in 100; ``component_id`` is the smallest id that links reach, and only the
    document of that id is kept.  Null, empty and blank texts have no shingles, link with nothing
    and stay.  Ids are whole numbers and tell documents apart; rows that repeat an id get the same
    result.  Rows of a null id link with nothing and stay.  Other columns are ignored.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    path = scratch_path(spark, "near-features")
    texts.mapInArrow(
        _features(size), "id long, n_shingles long, print_a long, print_b long, bands array<long>"
    ).write.parquet(path)
    features = spark.read.parquet(path)

    # One row for each distinct set, standing for all its documents.
    sets = features.where("n_shingles > 0 and id is not null").groupBy("print_a", "print_b").agg(
        F.min(F.struct("id", "n_shingles", "bands")).alias("s")
    ).select("print_a", "print_b", "s.*").checkpoint()
    banded = sets.select("id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    families = connected_components(banded.join(buckets, "band").where("id > hub").select("id", "hub"))

    # Blocks of bounded bytes: a family of k blocks is compared as k * (k + 1) / 2 pairs of them.
    members = sets.join(families, F.col("id") == F.col("node")).select(
        "id", (F.col("n_shingles") * 8 + SET_BYTES).alias("size"), "root")
    blocks = members.groupBy("root").agg(_blocks("size", block_bytes))
    members = members.join(blocks, "root").select("id", "size", "root", "blocks", _block())
    path = scratch_path(spark, "near-members")
    members.write.parquet(path)
    members = spark.read.parquet(path)
    links = _pairs_of_blocks(
        texts.join(members.where(F.col("blocks") <= family_blocks), "id").select("id", "text", "root", "blocks", "block")
        .mapInArrow(_sets(size), "id long, shingles binary, root long, blocks int, block int")
    ).groupBy("root", "one", "two").applyInArrow(_verify(percent, miss), "a long, b long")

    huge = members.where(F.col("blocks") > family_blocks).select("id", "size")
    if not huge.isEmpty():
        path = scratch_path(spark, "near-sets")
        texts.join(huge, "id").select("id", "text").mapInArrow(_sets(size), "id long, shingles binary").write.parquet(path)
        links = links.unionByName(bucket_links(
            spark.read.parquet(path), sets.join(huge, "id").select("id", "size", F.explode("bands").alias("band")),
            percent, miss, block_bytes))
    groups = connected_components(links)

    named = sets.join(groups, F.col("id") == F.col("node"), "left").select(
        "print_a", "print_b", F.coalesce("root", "id").alias("component_id"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return features.join(named, ["print_a", "print_b"], "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps, with all their columns."""
    path = scratch_path(docs.sparkSession, "near-gone")
    near_duplicates(docs, id_col, text_col, **options).where("not kept").select(id_col).write.parquet(path)
    gone = docs.sparkSession.read.parquet(path)  # files tell Spark its size, and so how to join it
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)
