"""Quality rules, importance sampling, sharding, URL rules and mixing against plain versions."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from snowpaw.llm.importance import importance_sample
from snowpaw.llm.mixing import in_mixed_order, mix_sources, schedule, with_positions
from snowpaw.llm.quality_rules import RULES, judge, keep_good, order_rules
from snowpaw.llm.running import running_total
from snowpaw.llm.sharding import assign_shards, ring, share_out
from snowpaw.llm.url_rules import UrlRule, judge_urls
from tests.conftest import data_dir
from tests.llm.conftest import ODD_TEXTS, by_id, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts, repeated = Counter(windows), set()
    for i, w in enumerate(windows):
        if counts[w] > 1:
            repeated.update(range(i, i + 8))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed)


def test_quality_measures(odd, empty, documents):
    got = by_id(judge(odd))
    assert {i: tuple(r)[1:7] for i, r in got.items()} == {i: plain_measures(t) for i, t in enumerate(ODD_TEXTS)}
    got = by_id(judge(documents))
    assert {i: tuple(r)[1:7] for i, r in got.items()} == {r.doc_id: plain_measures(r.text) for r in documents.collect()}
    assert judge(empty).count() == 0 and keep_good(empty).count() == 0


def test_quality_verdicts(spark, documents, labels):
    verdicts = judge(documents).join(labels, "doc_id").collect()
    good = [r.kept for r in verdicts if r.quality == 1 and not r.base_failed]
    junk = [r.kept for r in verdicts if r.quality == 0]
    assert sum(good) >= 0.99 * len(good)
    assert sum(junk) <= 0.05 * len(junk)


def test_long_runs_are_fine_in_scripts_without_spaces(spark):
    # Made-up texts: clean sentences with a space after each, and the same length of Latin letters.
    chinese = " ".join(f"今天我们在第{k}个城市的图书馆里读了很多有意思的书。" for k in range(25))
    japanese = " ".join(f"わたしたちは{k}番目の町の図書館でおもしろい本を読みました。" for k in range(25))
    thai = " ".join(f"วันนี้เราอ่านหนังสือที่น่าสนใจในห้องสมุดของเมืองที่{k}" for k in range(25))
    latin = " ".join(f"abcdefghijklmnopqrstuvwxyz{k}" for k in range(25))
    docs = table(spark, [chinese, japanese, thai, latin, latin + " 今天我们"])
    assert [r.failed_rule for r in sorted(judge(docs, RULES).collect(), key=lambda r: r.doc_id)] == [None, None, None, "word_length", "word_length"]
    assert {r.doc_id for r in keep_good(docs, RULES).collect()} == {0, 1, 2}


def test_rule_order_changes_no_verdict(documents):
    ordered = order_rules(documents)
    assert sorted(r.name for r in ordered) == sorted(r.name for r in RULES)
    one = {r.doc_id for r in judge(documents, RULES).where("kept").collect()}
    two = {r.doc_id for r in keep_good(documents, RULES[::-1]).collect()}
    assert one == two


def test_importance(spark, documents, labels, odd, empty):
    got = importance_sample(documents, labels)
    rows = got.join(labels, "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1]
    junk = [r.kept for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.9 > 0.3 > sum(junk) / len(junk)
    share = labels.agg(F.avg("quality")).first()[0]
    assert got.where("kept").count() == round(share * documents.count())
    got = by_id(importance_sample(odd, labels, keep_share=0.5))
    assert len(got) == len(ODD_TEXTS) and got[0].log_weight == got[1].log_weight == 0.0
    assert importance_sample(empty, labels).count() == 0
    assert importance_sample(odd, labels.where("false")).where("kept").count() == 0


def test_importance_learns_from_part_of_the_labels(spark):
    documents, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet") for name in ("documents", "labels"))
    known = labels.where("doc_id % 2 = 0")
    rows = importance_sample(documents, known).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    good, junk = [r.log_weight for r in rows if r.quality], [r.log_weight for r in rows if not r.quality]
    wins = sum((g > j) + (g == j) / 2 for g in good for j in junk)
    assert wins > 0.98 * len(good) * len(junk)


def test_shards(odd, empty, documents):
    for docs, shards in ((odd, 3), (documents, 7)):
        rows = assign_shards(docs, shards).collect()
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        slots, sizes = defaultdict(list), Counter()
        for r in rows:
            data = texts[r.doc_id].encode()
            assert (r["size"], r.text_crc32) == (len(data) + 16, zlib.crc32(data))
            slots[r.shard].append(r.slot)
            sizes[r.shard] += r["size"]
        assert len(rows) == len(texts)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        largest = max(r["size"] for r in rows)
        assert max(sizes.values()) <= sum(sizes.values()) / shards * 1.01 + 2 * largest
    assert assign_shards(empty, 3).count() == 0


def test_another_shard_moves_little():
    totals = dict.fromkeys(range(1 << 14), 1000)

    def owners(shards):
        return {(c, low): s for c, low, _, s in share_out(totals, ring(shards), shards, 0.0002)}

    old, new = owners(20), owners(21)
    moved = sum(new.get(k) != s for k, s in old.items())
    assert moved < 0.25 * len(old)  # a fresh deal would move 95 in 100


RULE_SET = [
    UrlRule("org", "/", "allow"), UrlRule("example.org", "/es/", "block"), UrlRule("example.org", "/es/ok", "allow"),
    UrlRule("example.org", "/en/1", "block"), UrlRule("com", "/de/", "block"), UrlRule("a.com", "", "block"), UrlRule("a.com", "", "allow"),
]
URLS = [
    None, "", "no scheme", "http://", "http://ORG/", "http://x.org", "http://x.org/", "http://x.org?q=/es/", "https://www.Example.org/es/1",
    "https://example.org/es/ok/2#a", "https://example.org/es", "https://badexample.org/es/", "http://a.b.example.org/en/12", "http://example.org/en/2",
    "http://a.com", "http://b.a.com/de/x", "http://aa.com/de/", "http://com/de/?x", "http://x.com/fr/://org/", "http://x.org./", "ftp://é.org/ü",
    "http://example.org/es/ÿ", "http://x.org/", "http://x.org/",
]


def plain_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULE_SET if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return (host, path, best and best.host + best.path, best.verdict if best else "allow")


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_url_rules(spark, partitions):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = by_id(judge_urls(pages, RULE_SET), "page_id")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {i: tuple(r)[1:] for i, r in got.items()} == {i: plain_verdict(u) for i, u in enumerate(URLS)}
    assert judge_urls(pages.where("false"), RULE_SET).count() == 0
    assert {r.verdict for r in judge_urls(pages, [], default="block").collect()} == {"block"}


@pytest.mark.parametrize("weights", [
    [1], [500, 50, 50, 400], [3, 3, 1], [k**0.5 + 0.1 for k in range(30)], [0.0001, 0.29994, 0.69996], [1 / 3, 0.123456789, 1e-5, 2**0.5],
])
@pytest.mark.parametrize("lengths", ["even", "some end early"])
def test_schedule_stays_within_a_block_of_the_weights_given(weights, lengths):
    share = [w / sum(weights) for w in weights]
    blocks = [max(1, round(30_000 * w)) if lengths == "even" else 1 + 700 * (k % 3) for k, w in enumerate(share)]
    done, target, turn = [0] * len(blocks), [0.0] * len(blocks), 0
    for sources, numbers in schedule(blocks, weights, chunk=1000):
        for s, k in zip(sources, numbers):
            assert k == done[s]
            done[s] += 1
            left = 1.0  # one block flows in each turn, and what a source no longer takes goes to the others
            while left > 1e-9 and (active := [i for i, b in enumerate(blocks) if b - target[i] > 1e-9]):
                rate = sum(share[i] for i in active)
                step = min(left, *((blocks[i] - target[i]) * rate / share[i] for i in active))
                for i in active:
                    target[i] += step * share[i] / rate
                left -= step
            assert max(abs(d - t) for d, t in zip(done, target)) < 1
            turn += 1
    assert done == blocks and turn == sum(blocks)


def test_mixing(spark, documents, empty):
    weights = {f"src{k}": 1 + k % 3 for k in range(20)}
    rows = sorted(mix_sources(documents, weights, block_bytes=4000).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(documents.count()))
    assert {r.doc_id for r in rows} == {r.doc_id for r in documents.collect()}
    seen, total = defaultdict(set), sum(weights.values())
    for r in rows[: len(rows) // 3]:
        seen[r.source].add(r.block)
    turn = rows[len(rows) // 3].turn
    for source, w in weights.items():
        assert max(seen[source], default=-1) + 1 <= turn * w / total + 2
    assert mix_sources(empty).count() == 0


def test_mixing_takes_thousands_of_sources(spark):
    docs = table(spark, ["some text"] * 3000, sources=[f"host{k % 2500}" for k in range(3000)])
    rows = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.position for r in rows) == list(range(3000))
    assert len({r.source for r in rows}) == len({r.turn for r in rows}) == 2500


def test_mixed_order_keeps_rows(spark):
    docs = table(spark, ODD_TEXTS + ["b"], sources=[None, "a", "b"] * 8 + ["a", "c"], ids=[None, *range(1, len(ODD_TEXTS)), 3])
    mixed = in_mixed_order(docs)
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))


def test_running_total(spark):
    rows = running_total(spark.range(1000).repartition(7), ["id"], before=F.col("id"), rank=F.lit(1)).collect()
    assert {(r.id, r.before, r["rank"]) for r in rows} == {(i, i * (i - 1) // 2, i) for i in range(1000)}


def test_positions_replace_older_ones(spark):
    docs = table(spark, ["a", "bb", "ccc"]).withColumn("mix_position", F.lit("old"))
    again = with_positions(with_positions(docs))
    assert again.columns == docs.columns
    assert sorted(r.mix_position for r in again.collect()) == [0, 1, 2]
