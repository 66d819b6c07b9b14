"""Token counts, stored ids and packed sequences against the tokenizers library."""

from __future__ import annotations

import random
import zlib
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from snowpaw.llm.packing import CAPACITY, fill, least_slack, pack_sequences
from snowpaw.llm.token_counts import ChunkCounts, CHUNK, count_tokens
from snowpaw.llm.token_ids import ChunkIds
from snowpaw.llm.token_store import read_token_ids, stored_spans, write_token_ids
from tests.llm.conftest import ODD_TEXTS, by_id, table


@lru_cache(1)
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


def encode(vocabulary, text):
    return library(vocabulary).encode(text or "", add_special_tokens=False).ids


def random_texts(n):
    rng = random.Random(5)
    alphabet = list(" \n\t\r\x0b\x1c\x1f\x85  　​") * 3 + list("aZé'sté!?.1２#|東👍<|endoftext|>")
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(n)]


def test_chunks_encode_like_whole_texts(vocabulary):
    counts, ids, whole = ChunkCounts(vocabulary), ChunkIds(vocabulary), Tokenizer.from_file(vocabulary)
    for text in random_texts(4000) + [t or "" for t in ODD_TEXTS]:
        want = whole.encode(text, add_special_tokens=False).ids
        assert "".join(CHUNK.findall(text)) == text
        assert np.frombuffer(ids.encode(text), np.uint32).tolist() == want, repr(text)
        assert sum(counts[c] for c in CHUNK.findall(text)) == len(want), repr(text)


def test_counts(odd, empty, documents, vocabulary):
    got = by_id(count_tokens(odd, vocabulary))
    for i, text in enumerate(ODD_TEXTS):
        n = len(encode(vocabulary, text))
        assert tuple(got[i]) == (i, len((text or "").encode()), n, n > 1024)
    assert count_tokens(empty, vocabulary).count() == 0
    got = by_id(count_tokens(documents, vocabulary))
    for r in documents.where("doc_id < 100").collect():
        assert got[r.doc_id].n_tokens == len(encode(vocabulary, r.text))


def test_store_round_trip(spark, odd, empty, vocabulary, tmp_path):
    write_token_ids(odd.repartition(5), vocabulary, f"{tmp_path}/odd")
    stored = by_id(read_token_ids(spark, f"{tmp_path}/odd"))
    spans = by_id(stored_spans(spark, f"{tmp_path}/odd"))
    start = 0
    for i, text in enumerate(ODD_TEXTS):
        ids = encode(vocabulary, text) + [2]
        assert stored[i].ids == ids
        assert tuple(spans[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    parts = sorted((r.part, i) for i, r in stored.items())
    assert [i for _, i in parts] == sorted(stored)
    assert [r.doc_id for r in read_token_ids(spark, f"{tmp_path}/odd", [4]).collect()] == [4]
    write_token_ids(empty, vocabulary, f"{tmp_path}/empty")
    assert stored_spans(spark, f"{tmp_path}/empty").count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_least_slack_is_optimal(seed):
    rng = random.Random(seed)
    for _ in range(60):
        counts = {rng.randint(1, 40): rng.randint(1, 3) for _ in range(rng.randint(1, 5))}
        space = rng.randint(1, 90)
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        used = least_slack(counts, space)
        assert all(n <= counts[length] for length, n in used.items())
        assert sum(length * n for length, n in used.items()) == max(s for s in sums if s <= space)


def test_fill_uses_every_length_once():
    counts = {700: 5, 1348: 3, 2000: 2, 48: 7, 1: 1}
    left = dict(counts)
    for used, times in fill(dict(counts), CAPACITY):
        assert sum(length * n for length, n in used.items()) <= CAPACITY
        for length, n in used.items():
            left[length] -= n * times
    assert not any(left.values())


def check_packing(pieces, texts, vocabulary):
    docs, sequences = {}, {}
    for p in pieces:
        docs.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append(p)
    for i, text in texts.items():
        ids = encode(vocabulary, text) + [1]
        own = sorted(docs[i], key=lambda p: p.start)
        at = 0
        for p in own:
            assert (p.start, p.length, p.doc_tokens) == (at, len(p.ids) // 4, len(ids))
            at += p.length
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
    for own in sequences.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == CAPACITY or at & (at - 1) == 0
    assert set(docs) == set(texts)


def test_packing(odd, empty, documents, vocabulary):
    check_packing(pack_sequences(odd.repartition(3), vocabulary, window=4).collect(), dict(enumerate(ODD_TEXTS)), vocabulary)
    assert pack_sequences(empty, vocabulary).count() == 0
    some = documents.where("doc_id < 300").coalesce(1)
    pieces = pack_sequences(some, vocabulary, window=64).collect()
    check_packing(pieces, {r.doc_id: r.text for r in some.collect()}, vocabulary)
    tokens = sum(p.length for p in pieces)
    assert len({p.sequence_id for p in pieces}) <= tokens // CAPACITY + 11


def test_repeated_ids_pack(spark, vocabulary):
    pieces = pack_sequences(table(spark, ["same text"] * 3, ids=[5, 5, None]), vocabulary).collect()
    assert sum(p.length for p in pieces) == 3 * (len(encode(vocabulary, "same text")) + 1)


def test_long_chunks_are_not_remembered(vocabulary):
    """Texts without spaces give long chunks that never repeat."""
    ids, counts = ChunkIds(vocabulary), ChunkCounts(vocabulary)
    texts = [chr(0x4E00 + i) * 300 + "。" for i in range(50)] + ["plain words, plain words"]
    for text in texts:
        want = library(vocabulary).encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids.encode(text), np.uint32).tolist() == want
        assert sum(map(counts.__getitem__, CHUNK.findall(text))) == len(want)
    assert 0 < len(ids) < 10 and 0 < len(counts) < 10
