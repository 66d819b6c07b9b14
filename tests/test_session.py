"""What operators set for the session."""

from __future__ import annotations

import pyarrow as pa
import pytest

from snowpaw.llm.packing import pack_sequences
from snowpaw.llm.quality_rules import RULES, keep_good
from snowpaw.session import BATCH_BYTES, BATCH_CONF


def largest_batch(docs) -> int:
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["n"])

    return docs.mapInArrow(sizes, "n long").agg({"n": "max"}).first()[0]


@pytest.mark.parametrize("operator", [lambda docs: keep_good(docs, RULES), lambda docs: pack_sequences(docs, "unread")])
def test_long_texts_reach_python_in_bounded_batches(spark, operator):
    docs = spark.newSession().range(0, 1500, 1, 1).selectExpr("id as doc_id", "repeat('word ', 2000) as text")
    assert largest_batch(docs) > 2 * BATCH_BYTES
    operator(docs)
    assert largest_batch(docs) < 1.1 * BATCH_BYTES


def test_a_batch_size_of_the_session_stays(spark):
    session = spark.newSession()
    session.conf.set(BATCH_CONF, "1m")
    pack_sequences(session.range(1).selectExpr("id as doc_id", "'word' as text"), "unread")
    assert session.conf.get(BATCH_CONF) == "1m"
