"""Grouping spelling variants: words one letter away from a much more frequent word.

Words are searched in cells of a bounded size.  A cell holds one bitset for each position and letter,
with a bit for every listed word that has the letter there.  Reading a word letter by letter, bitwise
operations follow all listed words at once: those that match so far, and those that are one letter off
so far, for which later letters are looked up at the same position (a letter was replaced), one further
on (the listed word has one more) or one before (it has one less).

Two words of at least m letters that are one letter apart share their first or their last m // 2
letters, so words only meet those that share either.  Where too many do, they are cut into parts, and each
pair of parts makes a cell.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from math import ceil, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowpaw.operators.joins import lookup_join
from snowpaw.session import checkpoint_root, scratch_path

CELL_WORDS = 4096
COUNTED_WORDS = 1 << 19  # that a task holds before it passes their counts on

# Latin-1 bytes: letters in lower case (only A-Z change), anything else a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def _counts(least_letters: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in counts]
            out = pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                counts.update((text.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).split())
                if len(counts) >= COUNTED_WORDS:
                    yield rows()
        yield rows()

    def long_enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in run(batches):
            yield batch.filter(pa.compute.greater_equal(pa.compute.utf8_length(batch.column(0)), least_letters))

    return long_enough


class Cell:
    """Listed words by position and letter, as bitsets."""

    def __init__(self, words: list[str]):
        self.words = words
        self.all = (1 << len(words)) - 1
        at, lengths = defaultdict(list), defaultdict(list)
        for k, word in enumerate(words):
            lengths[len(word)].append(k)
            for i, letter in enumerate(word):
                at[i, letter].append(k)
        self.at = {key: self._bits(ks) for key, ks in at.items()}
        self.lengths = {n: self._bits(ks) for n, ks in lengths.items()}

    def _bits(self, numbers: list[int]) -> int:
        bits = bytearray(len(self.words) // 8 + 1)
        for k in numbers:
            bits[k >> 3] |= 1 << (k & 7)
        return int.from_bytes(bits, "little")

    def near(self, queries: list[str]) -> Iterator[tuple[str, list[int]]]:
        """Each query with the listed words exactly one letter away; sorted ones share their steps."""
        at, last = self.at.get, ""
        steps = [(self.all, 0, 0, 0)]
        for word in queries:
            same = 0
            while same < len(word) and same < len(last) and word[same] == last[same]:
                same += 1
            del steps[same + 1 :]
            exact, replaced, longer, shorter = steps[-1]
            for i in range(same, len(word)):
                letter = word[i]
                here = at((i, letter), 0)
                replaced = replaced & here | exact & ~here
                longer = (longer | exact) & at((i + 1, letter), 0)
                shorter = shorter & at((i - 1, letter), 0) | exact
                exact &= here
                steps.append((exact, replaced, longer, shorter))
            last, n = word, len(word)
            found = (replaced & self.lengths.get(n, 0) | (longer | exact) & self.lengths.get(n + 1, 0)
                     | shorter & self.lengths.get(n - 1, 0))
            numbers = []
            while found:
                lowest = found & -found
                numbers.append(lowest.bit_length() - 1)
                found ^= lowest
            yield word, numbers


def _near(cell: pa.Table) -> pa.Table:
    """Near words of one cell, each pair both ways."""
    one, two = cell["one"][0].as_py(), cell["two"][0].as_py()
    parts = cell["part"].to_pylist()
    counts = dict(zip(cell["word"].to_pylist(), cell["n"].to_pylist()))
    listed = sorted({w for w, p in zip(cell["word"].to_pylist(), parts) if p == one})
    queries = listed if one == two else sorted({w for w, p in zip(cell["word"].to_pylist(), parts) if p == two})
    pairs = [(word, listed[k]) for word, found in Cell(listed).near(queries) for k in found]
    if one != two:
        pairs += [(b, a) for a, b in pairs]
    return pa.table({"word": pa.array([a for a, _ in pairs], pa.string()), "near": pa.array([b for _, b in pairs], pa.string()),
                     "near_n": pa.array([counts[b] for _, b in pairs], pa.int64())})


def near_words(words: DataFrame, least_letters: int, cell_words: int = CELL_WORDS) -> DataFrame:
    """(word, near, near_n) for all pairs of ``words`` (word, n) that are one letter apart."""
    size = F.length("word")
    ends = [F.when(m >= least_letters, F.concat_ws(side, m, cut("word", F.floor(m / 2).cast("int"))))
            for m in (size - 1, size) for side, cut in (("<", F.left), (">", F.right))]
    # Both words of a pair have the shorter one's length among their two.
    met = words.withColumn("ends", F.explode(F.array_compact(F.array(*ends))))
    sizes = met.groupBy("ends").agg(F.count(F.lit(1)).alias("size"))
    large = sizes.where(F.col("size") > cell_words).select("ends", F.ceil(F.col("size") / cell_words).cast("int").alias("parts"))
    bundles = max(1, ceil(4 * words.count() / cell_words))
    parts = F.coalesce("parts", F.lit(1))
    cells = (
        lookup_join(met, large, ["ends"], how="left")
        .withColumn("cell", F.when(F.col("parts") > 1, F.col("ends")).otherwise(F.pmod(F.xxhash64("ends"), F.lit(bundles)).cast("string")))
        .withColumn("part", F.pmod(F.xxhash64("word"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("cell", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "part", "word", "n")
    )
    return cells.groupBy("cell", "one", "two").applyInArrow(_near, "word string, near string, near_n long").distinct()


def spelling_variants(
    docs: DataFrame, least_letters: int = 6, least: int = 5, ratio: int = 5, text_col: str = "text", cell_words: int = CELL_WORDS,
) -> DataFrame:
    """Per word: word, form, root, n, n_near and form_n.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, of at least
    ``least_letters`` letters and with ``n`` occurrences, ``least`` or more.  ``n_near`` other words are
    one inserted, deleted or replaced letter away.  The most frequent of them, on ties the first by
    code points, is the word's ``form`` if it has at least ``ratio`` (2 or more) times its occurrences.
    ``root`` is where forms of forms end; a word without form is its own root.  Null texts have no
    words; repeated rows count each time; other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    path = scratch_path(spark, "spelling-words")
    docs.select(F.col(text_col).alias("text")).mapInArrow(_counts(least_letters), "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least).write.parquet(path)
    words = spark.read.parquet(path)

    nearest = near_words(words, least_letters, cell_words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    form = -F.col("best.less") >= ratio * F.col("n")
    path = scratch_path(spark, "spelling-forms")
    words.join(nearest, "word", "left").select(
        "word", F.when(form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(form, -F.col("best.less")).alias("form_n")).write.parquet(path)
    forms = spark.read.parquet(path)

    # Each form is ``ratio`` times as frequent as its word, which bounds the chains; a step doubles their reach.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or least
    reach, longest = 1, int(log(most / least, ratio) + 1e-9) + 1
    while reach < longest:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
        reach *= 2
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
