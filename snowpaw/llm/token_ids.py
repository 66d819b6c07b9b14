"""Token ids of texts as little-endian 32-bit integers, by the tokenizers library.

The library takes several microseconds for each word, and texts repeat their words, so chunks of
text that were encoded before are remembered, within a bound, from one task of a worker to the next.
"""

from __future__ import annotations

import struct
from functools import lru_cache

from snowpaw.llm.token_counts import CACHED_LETTERS, CHUNK, PLAIN, byte_symbols

CACHED_CHUNKS = 1 << 18


class ChunkIds(dict):
    """Ids of each chunk met so far, as bytes; forgets all when it holds ``CACHED_CHUNKS``."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.symbols = byte_symbols(self.tokenizer.pre_tokenizer.pre_tokenize_str)

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        if PLAIN.fullmatch(chunk):  # one piece, so the library need not look for pieces
            ids = [t.id for t in self.model.tokenize(chunk.translate(self.symbols))]
        else:
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        out = struct.pack(f"<{len(ids)}I", *ids)
        if len(chunk) <= CACHED_LETTERS:
            self[chunk] = out
        return out

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, CHUNK.findall(text or "")))


@lru_cache(1)
def chunk_ids(path: str) -> ChunkIds:
    """The worker's encoder for a vocabulary."""
    return ChunkIds(path)
