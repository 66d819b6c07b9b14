"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import uuid

import numpy as np
from pyspark.sql import functions as F

from snowpaw.llm import near_dedup
from snowpaw.operators.components import connected_components
from snowpaw.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from snowpaw.llm.near_dedup import drop_near_duplicates, least_matches, near_duplicates
from tests.llm.conftest import ODD_TEXTS, by_id, table

SPACE = re.compile(r"[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def check_exact(got, texts):
    groups = {}
    for i, t in texts.items():
        groups.setdefault(SPACE.sub(" ", t or ""), []).append(i)
    assert set(got) == set(texts)
    for text, own in groups.items():
        for i in own:
            want = (i, min(own), len(own), i == min(own), hashlib.sha256(text.encode()).hexdigest())
            assert tuple(got[i])[:4] == want[:4]
            assert len(got[i].text_sha256) < 64 or got[i].text_sha256 == want[4]


def test_exact(odd, documents):
    check_exact(by_id(exact_duplicates(odd)), dict(enumerate(ODD_TEXTS)))
    # One file in each micro-batch: later batches must know what earlier ones held.
    check_exact(by_id(exact_duplicates(odd.repartition(4), files_per_batch=1)), dict(enumerate(ODD_TEXTS)))
    check_exact(by_id(exact_duplicates(documents)), {r.doc_id: r.text for r in documents.collect()})


def test_exact_tells_clashing_digests_apart(odd):
    got = by_id(exact_duplicates(odd, digest=lambda text: F.substring(F.sha2(text, 256), 1, 1)))
    check_exact(got, dict(enumerate(ODD_TEXTS)))


def test_exact_keeps_one_of_repeated_rows(spark, empty):
    docs = table(spark, ["a b", "a  b", "c", None], ids=[1, 1, 1, None])
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect())[0] == (0, "")
    assert left.count() == 3
    assert exact_duplicates(empty).count() == 0


def test_exact_knows_earlier_deliveries(spark, tmp_path):
    deliveries = [(["a b", "c", "c", None], [5, 6, 7, 8]), (["a  b", "d", "c", "d"], [1, 2, 3, 4]), (["", "e"], [9, 10])]
    for n, (texts, ids) in enumerate(deliveries):
        table(spark, texts, ids=ids).write.parquet(f"{tmp_path}/my docs/{n}")

    def judged(n, **options):
        docs = spark.read.parquet(f"{tmp_path}/my docs/{n}")
        got = exact_duplicates(docs, state=f"{tmp_path}/state{len(options)}", delivery=n, **options)
        return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got.collect()}

    # The second run makes most digests clash.
    for options in ({}, {"digest": lambda text: F.substring(F.sha2(text, 256), 1, 0)}):
        assert judged(0, **options) == {5: (5, 1, True), 6: (6, 2, True), 7: (6, 2, False), 8: (8, 1, True)}
        second = {1: (5, 2, False), 2: (2, 2, True), 3: (6, 3, False), 4: (2, 2, False)}
        assert judged(1, **options) == second
        assert judged(1, **options) == second  # repeated after a failure, say
        assert judged(2, **options) == {9: (8, 2, False), 10: (10, 1, True)}
    left = drop_exact_duplicates(spark.read.parquet(f"{tmp_path}/my docs/1"), state=f"{tmp_path}/state0", delivery=3)
    assert left.count() == 0


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def brute_groups(texts, size):
    sets = {i: shingles(t, size) for i, t in texts.items()}
    by_shingle, root = {}, {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sorted(texts):
        seen = set()
        for s in sets[i]:
            seen.update(by_shingle.setdefault(s, []))
            by_shingle[s].append(i)
        for j in seen:
            common = len(sets[i] & sets[j])
            if 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (i, len(sets[i]), find(i), find(i) == i) for i in texts}


def mutated(n):
    """Made-up family of texts: each copy changes some words of one original."""
    rng = random.Random(3)
    base = [f"w{rng.randint(0, 10**6)}" for _ in range(120)]
    out = []
    for _ in range(n):
        words = list(base)
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = f"x{rng.randint(0, 10**6)}"
        out.append(" ".join(words))
    return out


def test_near(spark, odd, documents, empty):
    texts = {r.doc_id: r.text for r in documents.collect()}
    want = brute_groups(texts, 4)
    assert sum(not w[3] for w in want.values()) > 20
    assert {i: tuple(r) for i, r in by_id(near_duplicates(documents, size=4)).items()} == want
    assert {i: tuple(r) for i, r in by_id(near_duplicates(odd, size=4)).items()} == brute_groups(dict(enumerate(ODD_TEXTS)), 4)
    assert near_duplicates(empty).count() == 0


def test_near_family_over_several_blocks(spark):
    texts = mutated(300)
    got = near_duplicates(table(spark, texts), size=4, block_bytes=200_000)
    assert {i: tuple(r) for i, r in by_id(got).items()} == brute_groups(dict(enumerate(texts)), 4)


def test_near_huge_family_by_its_buckets(spark):
    texts = mutated(300)
    got = near_duplicates(table(spark, texts), size=4, block_bytes=200_000, family_blocks=1)
    assert {i: tuple(r) for i, r in by_id(got).items()} == brute_groups(dict(enumerate(texts)), 4)


def test_near_work_follows_candidates_not_families(spark, tmp_path, monkeypatch):
    # Made-up chain: each set shares one bucket with the next, and each second pair is equal.
    n = 400
    rows = [(i, (np.arange(100, dtype=np.uint64) + np.uint64(i // 2 * 1000)).tobytes()) for i in range(n)]
    banded = spark.createDataFrame([(i, 1000, b) for i in range(n) for b in (i, i + 1)], "id long, size long, band long")
    verify, folder = near_dedup._verify, str(tmp_path)

    def counting(percent, miss):
        compare = verify(percent, miss)

        def run(sets):
            with open(f"{folder}/{uuid.uuid4().hex}", "w") as file:
                file.write(str(sets.num_rows**2))
            return compare(sets)

        return run

    monkeypatch.setattr(near_dedup, "_verify", counting)
    links = near_dedup.bucket_links(spark.createDataFrame(rows, "id long, shingles binary"), banded, 80, 1e-6, 10_000)
    assert {tuple(sorted(r)) for r in links.collect()} == {(i, i + 1) for i in range(0, n, 2)}
    assert n <= sum(int(f.read_text()) for f in tmp_path.iterdir()) < 10 * n


def test_near_keeps_rows_without_id(spark):
    docs = table(spark, ["a b c d e f"] * 4, ids=[None, 3, 2, 2])
    assert sorted((r.doc_id or 0) for r in drop_near_duplicates(docs).collect()) == [0, 2, 2]


def test_least_matches_grows_with_evidence():
    bounds = [least_matches(16 * k, 0.8, 1e-6) for k in range(1, 9)]
    assert bounds == sorted(bounds) and 0 < bounds[0] and bounds[-1] < 0.8 * 128


def test_components(spark):
    rng = random.Random(1)
    links = [(k, k + 1) for k in range(100, 160)] + [(rng.randint(0, 99), rng.randint(0, 99)) for _ in range(60)] + [(5, 5)]
    root = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in root:
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert dict(map(tuple, got.collect())) == root
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
