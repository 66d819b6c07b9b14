"""What one stage of the corpus pipeline hands to the next."""

from __future__ import annotations

import corpus_pipeline
from snowpaw.llm.mixing import mix_sources
from tests.llm.conftest import table


def test_sequences_follow_the_mixture_over_unequal_files(spark, tmp_path):
    # Made-up texts that grow with their place in the mixture, so that later files are larger.
    ids = range(400)
    short = table(spark, ["word"] * len(ids), sources=["a", "b"] * 200)
    place = {r.doc_id: r.position for r in mix_sources(short).collect()}
    docs = table(spark, ["word " * (1 + place[i]) for i in ids], sources=["a", "b"] * 200)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.maxPartitionBytes": "2k", "spark.sql.files.openCostInBytes": "2k"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        corpus_pipeline.source_mixing(spark, docs, "").write.parquet(f"{tmp_path}/mixed")
        mixed = spark.read.parquet(f"{tmp_path}/mixed")
        pieces = corpus_pipeline.packing(spark, mixed, "").select("doc_id", "sequence_id").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    place = {r.doc_id: r.position for r in mix_sources(docs).collect()}
    parts = {}
    for p in pieces:  # each partition numbers its sequences from a multiple of 2**33
        parts.setdefault(p.sequence_id >> 33, set()).add(place[p.doc_id])
    assert len(parts) > 3
    assert [i for k in sorted(parts) for i in sorted(parts[k])] == list(ids)
