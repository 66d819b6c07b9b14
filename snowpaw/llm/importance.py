"""Importance resampling: choose the documents of a raw corpus that look like a target corpus.

Both corpora are modelled as bags of hashed word n-grams.  A document's importance weight is the
ratio of its likelihoods under the two models; Gumbel noise on the logarithm of the weight turns
"the k largest" into a draw of k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowpaw.llm.running import running_total
from snowpaw.llm.words import sliced_words

BUCKETS = 10_000
SAMPLE_ROWS = 20_000


def _buckets(texts: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all words and word pairs of a slice, with the bounds of each text, twice."""
    for _, _, words in sliced_words(texts, lower=True):
        hashes = words.hashes()
        pairs, at = words.shingles(hashes, 2)
        yield (hashes % np.uint64(buckets)).astype(np.int64), words.first
        yield (pairs % np.uint64(buckets)).astype(np.int64), np.searchsorted(at, words.first)


def _count(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, buckets), np.int64)
        for batch in batches:
            target = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for k, texts in enumerate((batch.column(0), batch.column(0).filter(pa.array(target)))):
                for found, _ in _buckets(texts, buckets):
                    counts[k] += np.bincount(found, minlength=buckets)
        at = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[0][at]), pa.array(counts[1][at])], ["bucket", "raw", "target"])

    return run


def _score(ratio: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            slices = _buckets(batch.column(1), len(ratio))
            for found, bounds in slices:
                pairs, pair_bounds = next(slices)
                total = 0.0
                for f, b in ((found, bounds), (pairs, pair_bounds)):
                    run_sum = np.concatenate(([0.0], np.cumsum(ratio[f])))
                    total = total + run_sum[b[1:]] - run_sum[b[:-1]]
                parts.append(total)
            weights = np.concatenate(parts) if parts else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights)], ["id", "log_weight"])

    return run


def importance_sample(
    docs: DataFrame, labels: DataFrame, target: str = "quality = 1", id_col: str = "doc_id", text_col: str = "text",
    keep_share: float | None = None, buckets: int = BUCKETS, sample_rows: int = SAMPLE_ROWS, seed: int = 0,
) -> DataFrame:
    """Per document: id, log_weight, sample_key (log weight plus Gumbel noise) and kept.

    The target model is fitted on documents whose label row meets ``target``, from a sample of at
    most ``sample_rows`` label rows (chosen by a hash of the id); the raw model counts every
    document.  ``keep_share`` of the documents are drawn; by default the target's share of the
    label sample.  Noise depends on id and ``seed`` only, so a repeated run draws the same.
    A text without words weighs nothing (log weight 0).  Rows whose id is null cannot be labelled
    but are scored and drawn like others; labels of a null id count for nothing.
    """
    chosen = (
        labels.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.expr(f"coalesce({target}, false)").alias("target"))
        .groupBy("id").agg(F.max("target").alias("target"))
        .orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(sample_rows).checkpoint()
    )
    if keep_share is None:
        keep_share = chosen.agg(F.avg(F.col("target").cast("double"))).first()[0] or 0.0
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The sample has a fixed size at most, so it may be broadcast.
    marked = texts.join(F.broadcast(chosen.where("target")), "id", "left").select("text", F.coalesce("target", F.lit(False)).alias("target"))
    counted = marked.mapInArrow(_count(buckets), "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target"))
    counts = np.zeros((2, buckets))
    for bucket, raw, wanted in counted.collect():  # one row for each bucket at most
        counts[:, bucket] = raw, wanted
    # The target model leans on the raw one by half, so n-grams that the sample lacks weigh little.
    raw = (counts[0] + 1) / (counts[0].sum() + buckets)
    ratio = np.log((counts[1] / max(1.0, counts[1].sum()) + raw) / 2 / raw)

    uniform = (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed + 1)), 11) + 0.5) / float(1 << 53)
    scored = texts.mapInArrow(_score(ratio), docs.select(F.col(id_col).alias("id")).schema.add("log_weight", "double")).select(
        "id", "log_weight", (F.col("log_weight") - F.log(-F.log(uniform))).alias("sample_key"))
    ranked = running_total(scored.withColumn("down", -F.col("sample_key")), ["down", "id"], rank=F.lit(1))
    wanted = F.lit(keep_share) * F.lit(docs.count())
    return ranked.select(F.col("id").alias(id_col), "log_weight", "sample_key", (F.col("rank") < F.round(wanted)).alias("kept"))
