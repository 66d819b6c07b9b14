"""Phrases whose words occur together more often than apart.

1. Texts are cut into blocks of a bounded number of words, which are stored as numbers from each
   block's own word list.  Only the word lists meet to find the words that are frequent overall; each
   block then gets the numbers that its words have there.  No task needs the whole vocabulary.
2. Every block counts its runs of two and three frequent words in a counting quotient filter, as a
   phrase can't be more frequent than its words.  The keys are spread over shards by their upper bits,
   and the sorted filters of each shard are merged.
3. What is frequent goes on to scoring, as ordinary joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snowpaw.llm import quotient_filter as Q
from snowpaw.operators.joins import lookup_join
from snowpaw.operators.numbering import row_ids
from snowpaw.session import scratch_path

BLOCK_WORDS = 1 << 20
SHARD_KEYS = 1 << 22  # runs of words that each shard counts
PARTS = 64  # in which a language's best phrases are chosen first

# Lower-case A-Z; a tab separates words like a space, and these marks and line ends end a piece.
_TABLE = bytearray(range(256))
_TABLE[65:91] = range(97, 123)
_TABLE[9] = 32
for _c in b".,;:!?\n\x0b\x0c\r":
    _TABLE[_c] = 10


class _Words(dict):
    """Numbers of one language's words in a block; -1 stands for nothing, 0 for the end of a piece."""

    def __init__(self, lang: str, listed: list[tuple[str, bytes]]):
        super().__init__({b"": -1, b"\n": 0})
        self.lang, self.listed = lang, listed

    def __missing__(self, word: bytes) -> int:
        self.listed.append((self.lang, word))
        self[word] = n = len(self.listed)
        return n


BLOCKS = "block long, tokens binary, lang string, word string, own int, n long"


def _number_words(block_words: int):
    """One row of tokens for each block, and one for each word of its list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        listed: list[tuple[str, bytes]] = []
        langs: dict[str, _Words] = {}
        tokens: list[np.ndarray] = []
        size = 0

        def rows() -> Iterator[pa.RecordBatch]:
            ids = np.concatenate(tokens)
            counts = np.bincount(ids, minlength=len(listed) + 1)[1:]
            n = len(listed)
            none = pa.nulls(1, pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([ids.tobytes()], pa.binary()), none, none, pa.nulls(1, pa.int32()), pa.nulls(1, pa.int64())],
                ["block", "tokens", "lang", "word", "own", "n"])
            for at in range(0, n, 1 << 16):
                part = listed[at : at + (1 << 16)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(part)), pa.nulls(len(part), pa.binary()), pa.array([lang for lang, _ in part], pa.string()),
                     pa.array([word for _, word in part], pa.binary()).cast(pa.string()),
                     pa.array(np.arange(at + 1, at + len(part) + 1, dtype=np.int32)), pa.array(counts[at : at + len(part)].astype(np.int64))],
                    ["block", "tokens", "lang", "word", "own", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = langs.get(lang) or langs.setdefault(lang, _Words(lang, listed))
                data = (text.as_py() or "").encode("utf-8", "replace").translate(_TABLE) + b"\n"
                found = data.replace(b"\n", b" \n ").split(b" ")
                ids = np.fromiter(map(words.__getitem__, found), np.int32, len(found))
                tokens.append(ids[ids >= 0])
                size += len(tokens[-1])
                if size >= block_words:
                    yield from rows()
                    block, size = block + 1, 0
                    listed.clear(), langs.clear(), tokens.clear()
        if size:
            yield from rows()

    return run


def pack(ids: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Three word numbers of ``width`` bits (an even number) as one pair of halves."""
    half = np.uint64(width // 2)
    a, b, c = ids
    return a << half | b >> half, (b & ((np.uint64(1) << half) - np.uint64(1))) << np.uint64(width) | c


def unpack(high: np.ndarray, low: np.ndarray, width: int) -> list[np.ndarray]:
    half = np.uint64(width // 2)
    ones = (np.uint64(1) << half) - np.uint64(1)
    return [high >> half, (high & ones) << half | low >> np.uint64(width), low & ((np.uint64(1) << np.uint64(width)) - np.uint64(1))]


def _count(width: int, shard_bits: int):
    """Filters of one block's runs of two and three frequent words, one for each shard."""
    half = 3 * width // 2

    def run(block: pa.Table, words: pa.Table) -> pa.Table:
        shards, filters = [], []
        tokens = np.frombuffer(block["tokens"][0].as_py(), np.int32) if len(block) else np.zeros(0, np.int32)
        known = np.zeros(int(tokens.max(initial=0)) + 1, np.uint64)
        known[words["own"].to_numpy()] = words["id"].to_numpy()
        ids = known[tokens]
        a, b, c = ids[:-1], ids[1:], np.append(ids[2:], np.uint64(0))[: max(len(ids) - 1, 0)]
        two = (a > 0) & (b > 0)
        three = two & (c > 0)
        runs = [np.concatenate((a[two], a[three])), np.concatenate((b[two], b[three])),
                np.concatenate((np.zeros(int(two.sum()), np.uint64), c[three]))]
        high, low, counts = Q.total(*Q.permute(*pack(runs, width), half), None, half)
        # As many quotients as entries, more or less.
        quotient = min(half, max(shard_bits, len(high).bit_length()))
        bounds = np.searchsorted(high >> np.uint64(half - shard_bits), np.arange((1 << shard_bits) + 1, dtype=np.uint64))
        for shard in np.flatnonzero(np.diff(bounds)):
            part = slice(bounds[shard], bounds[shard + 1])
            shards.append(shard)
            filters.append(Q.to_bytes(high[part], low[part], counts[part], half, quotient))
        return pa.table({"shard": pa.array(shards, pa.int64()), "filter": pa.array(filters, pa.binary())})

    return run


def _merge(width: int, least: int):
    half = 3 * width // 2

    def run(shard: pa.Table) -> pa.Table:
        high, low, counts = Q.merge(shard["filter"].to_pylist(), half)
        often = counts >= least
        a, b, c = unpack(*Q.restore(high[often], low[often], half), width)
        return pa.table({"i": a.astype(np.int64), "j": b.astype(np.int64), "k": c.astype(np.int64), "a": counts[often]})

    return run


def frequent_phrases(
    docs: DataFrame, least: int = 10, text_col: str = "text", lang_col: str = "lang", block_words: int = BLOCK_WORDS,
    shard_keys: int = SHARD_KEYS,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Words, phrases and language sizes, as stored tables.

    Words are (id, lang, word, n) with n occurrences, ``least`` or more.  Phrases are (i, j, k, a): the
    ids of their words (k is 0 for two words) and their occurrences, ``least`` or more.  Sizes are
    (lang, n) with all occurrences of all words.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "phrase-blocks")
    docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).mapInArrow(
        _number_words(block_words), BLOCKS).write.parquet(path)
    blocks = spark.read.parquet(path)
    lists = blocks.where("tokens is null").drop("tokens")

    path = scratch_path(spark, "phrase-words")
    totals = lists.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    totals.write.parquet(path)
    totals = spark.read.parquet(path)
    path = scratch_path(spark, "phrase-frequent")
    row_ids(totals.where(F.col("n") >= least), "id").write.parquet(path)
    words = spark.read.parquet(path)
    sizes = totals.groupBy("lang").agg(F.sum("n").alias("n"))

    last, tokens = words.agg(F.coalesce(F.max("id"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    width = max(4, 2 * ceil(last.bit_length() / 2))
    shard_bits = max(0, ceil(log2(2 * tokens / shard_keys))) if tokens else 0
    numbers = lists.join(words.select("lang", "word", "id"), ["lang", "word"]).select(F.col("block").alias("of"), "own", "id")
    filters = blocks.where("tokens is not null").select("block", "tokens").groupBy("block").cogroup(
        numbers.groupBy("of")).applyInArrow(_count(width, min(shard_bits, 3 * width // 2)), "shard long, filter binary")
    path = scratch_path(spark, "phrases")
    filters.groupBy("shard").applyInArrow(_merge(width, least), "i long, j long, k long, a long").write.parquet(path)
    return words, spark.read.parquet(path), sizes


def score(left: str, right: str) -> Column:
    """floor(1,000,000 * a * a / (left * right)), exact for counts of up to 15 digits."""
    a, left, right = (f"cast({c} as decimal(15,0))" for c in ("a", left, right))
    return F.expr(f"cast(1000000 as decimal(7,0)) * {a} * {a} div ({left} * {right})").cast("long")


def collocations(
    docs: DataFrame, least: int = 10, top: int = 2000, percent: int = 50, text_col: str = "text", lang_col: str = "lang", **options,
) -> DataFrame:
    """The best phrases of two or three words per language: lang, rank, phrase, a, l, r, n, score.

    Words are what spaces and tabs separate, A-Z lower-cased; phrases don't reach across ``.,;:!?``, line
    ends or texts.  ``a`` counts a phrase (``least`` or more), ``l`` and ``r`` the two parts of the cut
    that scores lowest, ``n`` all words of the language.  A phrase inside a longer one that has at
    least ``percent`` in 100 of its occurrences is left out.  Null texts are empty, and a null language
    is ``und``.  Repeated rows count each time; ties in score go by ``a``, then by the phrase.
    """
    words, phrases, sizes = frequent_phrases(docs, least, text_col, lang_col, **options)
    two, three = phrases.where("k = 0").drop("k"), phrases.where("k > 0")
    inside = three.select("i", "j", "a").unionByName(three.select(F.col("j").alias("i"), F.col("k").alias("j"), "a"))
    longer = inside.groupBy("i", "j").agg(F.max("a").alias("longer"))

    def named(rows: DataFrame, key: str) -> DataFrame:
        lookup = words.select(F.col("id").alias(key), F.col("word").alias(f"word_{key}"), F.col("n").alias(f"n_{key}"))
        return lookup_join(rows, lookup, [key])

    pairs = two.join(longer, ["i", "j"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a"))).drop("longer")
    pairs = named(named(pairs, "i"), "j").select(
        "i", "a", F.concat_ws(" ", "word_i", "word_j").alias("phrase"),
        F.struct(score("n_i", "n_j").alias("score"), F.lit(1).alias("cut"), F.col("n_i").alias("l"), F.col("n_j").alias("r")).alias("s"))
    three = lookup_join(three, two.withColumnRenamed("a", "a_ij"), ["i", "j"])
    three = lookup_join(three, two.select(F.col("i").alias("j"), F.col("j").alias("k"), F.col("a").alias("a_jk")), ["j", "k"])
    three = named(named(named(three, "i"), "j"), "k").select(
        "i", "a", F.concat_ws(" ", "word_i", "word_j", "word_k").alias("phrase"),
        F.least(
            F.struct(score("n_i", "a_jk").alias("score"), F.lit(1).alias("cut"), F.col("n_i").alias("l"), F.col("a_jk").alias("r")),
            F.struct(score("a_ij", "n_k").alias("score"), F.lit(2).alias("cut"), F.col("a_ij").alias("l"), F.col("n_k").alias("r")),
        ).alias("s"))

    found = lookup_join(pairs.unionByName(three), words.select(F.col("id").alias("i"), "lang"), ["i"]).select(
        "lang", "phrase", "a", "s.l", "s.r", "s.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each part's best first, so that one language never meets whole in one task.
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    best = found.withColumn("part", part).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
