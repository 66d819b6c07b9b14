"""Token counts of byte-pair vocabularies, without producing token ids.

The count is the number of initial symbols less the number of merges.  Merging keeps the symbols
of a piece in a linked list and its adjacent pairs in a heap: the pair of lowest rank, leftmost on
ties, is merged again and again until no pair is in the vocabulary.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A plain word is made of letters that every library takes for letters, after one space at most.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN = re.compile(f" ?[{LETTERS}]+")

# A chunk is a plain word, or a run of white space and what stands up to the next.  No vocabulary
# piece reaches from a word into the white space or the marks after it, apostrophes aside, so texts
# can be cut there.  Characters that only some libraries take for white space don't end a chunk.
CHUNK = re.compile(rf" ?[{LETTERS}]++(?=[ \t-\r!-&(-/:-@\[-`{{-~]|\Z)|\s*\S+(?:[^\S \t-\r]\s*\S*)*|\s+")
# Chunks that a task remembers, and their longest; longer ones hardly ever repeat.
CACHED_CHUNKS = 1 << 19
CACHED_LETTERS = 40


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left after merging adjacent pairs in order of rank."""
    symbols = list(symbols)
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j >= n or (symbols[i], symbols[j]) != pair:  # one of them was merged meanwhile
            continue
        symbols[i], symbols[j] = pair[0] + pair[1], ""
        merges += 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (new := (symbols[i], symbols[k])) in ranks:
                heapq.heappush(heap, (ranks[new], i, new))
        if (h := before[i]) >= 0 and (new := (symbols[h], symbols[i])) in ranks:
            heapq.heappush(heap, (ranks[new], h, new))
    return n - merges


@lru_cache(1)
def _vocabulary(path: str):
    """Ranks of the merges, the library's own splitter, and a pattern of the special tokens."""
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
    special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
    return {pair: rank for rank, pair in enumerate(pairs)}, Tokenizer.from_file(path).pre_tokenizer, special


def byte_symbols(split) -> dict[int, str]:
    """How a byte-level vocabulary writes the characters of plain words, for ``str.translate``."""
    letters = [chr(c) for c in range(256) if PLAIN.fullmatch(chr(c))]
    return str.maketrans({c: split(c)[0][0] for c in [" ", *letters]})


class ChunkCounts(dict):
    """Token count of each chunk met so far; forgets all when it holds ``CACHED_CHUNKS``."""

    def __init__(self, path: str):
        self.ranks, splitter, self.special = _vocabulary(path)
        self.split = splitter.pre_tokenize_str
        self.symbols = byte_symbols(self.split)

    def __missing__(self, chunk: str) -> int:
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        if PLAIN.fullmatch(chunk):
            count = merged_length(chunk.translate(self.symbols), self.ranks)
        else:
            ordinary = self.special.split(chunk)  # a special token in the text counts as one
            count = len(ordinary) - 1
            for part in ordinary:
                if part:
                    count += sum(merged_length(piece, self.ranks) for piece, _ in self.split(part))
        if len(chunk) <= CACHED_LETTERS:
            self[chunk] = count
        return count


def _count(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts(path)
        for batch in batches:
            sizes, tokens = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                sizes.append(len(text.encode()))
                tokens.append(sum(map(counts.__getitem__, CHUNK.findall(text))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    ``tokenizer`` is the path of a byte-level BPE vocabulary in JSON, at the same place on every
    machine.  Nothing is added to a text; null counts as empty.  Whole texts are counted, in the
    partitions in which they are read.  Ids are passed on as they are; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = rows.select("id").schema.add("n_bytes", "long").add("n_tokens", "long")
    return rows.mapInArrow(_count(tokenizer), schema).select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
