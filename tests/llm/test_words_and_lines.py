"""Phrases, spelling variants and shared lines, against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from snowpaw.llm import quotient_filter
from snowpaw.llm.collocations import collocations
from snowpaw.llm.line_dedup import drop_common_lines, kept_line_digests
from snowpaw.llm.spelling import Cell, spelling_variants

from .conftest import ODD_TEXTS, by_id, table

LOWER = {c: c + 32 for c in range(65, 91)}
BLANK = " \t\n\x0b\x0c\r"


def rows_of(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


# --- phrases -------------------------------------------------------------------------------


def plain_phrases(rows, least, top=2000, percent=50):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, n in counts.items():
        found = [p for p, a in n.items() if len(p) > 1 and a >= least]
        inside = {q for p in found if len(p) == 3 for q in (p[:2], p[1:]) if 100 * n[p] >= percent * n[q]}
        scored = []
        for p in found:
            if p not in inside:
                score, cut = min((1000000 * n[p] ** 2 // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -n[p], " ".join(p).encode(), n[p[:cut]], n[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("least, top, sizes", [(3, 2000, {}), (2, 7, {"block_words": 3000, "shard_keys": 500})])
def test_phrases(spark, documents, odd, least, top, sizes):
    docs = documents.limit(150).select("lang", "text").unionByName(odd.selectExpr("cast(null as string) lang", "text"))
    docs = spark.createDataFrame(docs.collect(), docs.schema)
    got = sorted(rows_of(collocations(docs, least, top, **sizes), "*"))
    assert got == plain_phrases(rows_of(docs, "lang", "text"), least, top)
    assert len(got) > 20


def test_phrases_of_nothing(empty):
    assert collocations(empty).count() == 0


@pytest.mark.parametrize("half", [6, 27, 32, 33, 63])
def test_quotient_filter_loses_nothing(half):
    rng = np.random.default_rng(half)
    high, low = (rng.integers(0, 1 << min(half, 5), 3000, dtype=np.uint64) << np.uint64(half - min(half, 5)) for _ in range(2))
    filters = []
    for part in (slice(0, 2000), slice(2000, 2000), slice(2000, 3000)):
        keys = quotient_filter.permute(high[part], low[part], half)
        filters.append(quotient_filter.to_bytes(*quotient_filter.total(*keys, None, half), half, min(half, 9)))
    filters += filters[:1] * 300  # counts beyond a byte
    a, b, counts = quotient_filter.merge(filters, half)
    a, b = quotient_filter.restore(a, b, half)
    want = Counter(zip(high.tolist(), low.tolist()))
    for key, n in Counter(zip(high[:2000].tolist(), low[:2000].tolist())).items():
        want[key] += 300 * n
    assert dict(zip(zip(a.tolist(), b.tolist()), counts.tolist())) == want


# --- spelling variants ---------------------------------------------------------------------


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(texts, least_letters=6, least=5, ratio=5):
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least}
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= ratio * n else None
    out = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(out)


# Misspellings made up for the test, in chains: each form is at least five times as frequent.
MISSPELT = ["receive " * 700, "recieve recceive receve " * 30, "receeve " * 130, "recceeve " * 25, "reccceeve " * 5,
            "Éclairs éclairs eclairs ÷clairs " * 6, "abcdef abcdeg abcdfe bcdefa abcdefg zabcdef abcde " * 5, None, ""]


@pytest.mark.parametrize("cell_words", [4096, 3])
def test_spelling_variants(spark, documents, cell_words):
    texts = MISSPELT + [r.text for r in documents.select("text").limit(150).collect()] + ODD_TEXTS
    got = sorted(rows_of(spelling_variants(table(spark, texts), cell_words=cell_words), "*"))
    assert got == plain_variants(texts)
    assert ("reccceeve", "recceeve", "receive", 5, 1, 25) in got


def test_cell_finds_words_one_letter_apart():
    rng = np.random.default_rng(3)
    words = sorted({"".join(rng.choice(list("ab"), rng.integers(1, 8))) for _ in range(150)})
    for word, found in Cell(words).near(words):
        assert {words[k] for k in found} == {w for w in words if one_letter_apart(word, w)}, word


def test_spelling_variants_of_nothing(empty):
    assert spelling_variants(empty).count() == 0


# --- lines ---------------------------------------------------------------------------------


def plain_lines(rows, min_docs, min_chars=1):
    def key(line):
        return line.strip(BLANK).translate(LOWER)

    owners = defaultdict(set)
    for row in rows:
        for line in (row[1] or "").split("\n"):
            if len(key(line)) >= min_chars:
                owners[key(line)].add(row)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = "\n".join(line for line in lines if len(owners.get(key(line), ())) < min_docs)
        out.append((doc_id, len(lines), kept))
    return out


LINES = ["Menu\nfirst\nMenu", " menu\t\nsecond", "MENU\r\n\nthird", "menu", "ÉTÉ\nété", "été", "été\x0b", "a\nb\nc\na", "a", "a", None, ""]


@pytest.mark.parametrize("partitions, min_docs, min_chars", [(8, 2, 1), (8, 3, 2), (50, 3, 1), (1, 4, 1)])
def test_shared_lines(spark, documents, partitions, min_docs, min_chars):
    texts = LINES + ODD_TEXTS + [r.text for r in documents.select("text").limit(100).collect()] + ["one line\n" * 500] * 40
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        docs = table(spark, texts)
        got = by_id(kept_line_digests(docs, min_docs, min_chars))
        left = by_id(drop_common_lines(docs, min_docs, min_chars))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    for doc_id, n_lines, kept in plain_lines(list(enumerate(texts)), min_docs, min_chars):
        row = got[doc_id]
        assert (row.n_lines, row.kept_sha256) == (n_lines, hashlib.sha256(kept.encode()).hexdigest()), doc_id
        assert (row.n_dropped > 0) == (kept != (texts[doc_id] or "")), doc_id
        assert (left[doc_id].text, left[doc_id].kept) == (kept, "x"), doc_id


def test_lines_of_repeated_and_null_ids(spark):
    docs = table(spark, ["x\n1", "x\n1", "x\n2", "x\n3", "x\n3"], ids=[7, 7, 7, None, None])
    # The first two rows are one document, and so are the last two.
    assert [r.n_dropped for r in kept_line_digests(docs, 3).collect()] == [1] * 5
    assert [r.n_dropped for r in kept_line_digests(docs, 4).collect()] == [0] * 5


def test_lines_of_nothing(empty):
    assert kept_line_digests(empty).count() == 0
    assert drop_common_lines(empty).columns == empty.columns
