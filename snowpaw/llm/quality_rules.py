"""Quality rules for documents, applied as a cascade that stops at the first failure.

Every rule looks at one document and says whether it is junk.  A sample shows how long each rule
takes and how many documents it rejects; the rules then run in descending order of rejections per
second, each on what earlier ones let pass.  The order changes the cost, never the verdict.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowpaw.llm.words import Words, mix, sliced_words, sums
from snowpaw.session import bound_batches

SAMPLE_ROWS = 2_000
WINDOW = 8

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITALS = bytes(range(65, 91))
#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese put few spaces between words.
_UNSPACED = re.compile("[\u0E00-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\U00020000-\U0003FFFF]")

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass
class Document:
    """What rules see: the text in UTF-8 and its measures."""

    text: bytes
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Document], bool]


def _lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line.strip()]


def _repeated_lines(d: Document) -> bool:
    return d.n_dup_lines > 0 and 10 * d.n_dup_lines > 4 * len(_lines(d.text))


def _few_letters(d: Document) -> bool:
    ascii_other = len(d.text.translate(None, b"0123456789.,;:!?()[]{}'\"/\\-_=+~^@`#*$%&|<> \t\n\v\f\r"))
    return 2 * ascii_other < len(d.text) - d.n_words


def _word_length(d: Document) -> bool:
    if d.word_chars <= 12 * d.n_words:
        return d.word_chars < 2 * d.n_words
    return 2 * len(_UNSPACED.findall(d.text.decode(errors="ignore"))) <= d.word_chars


#: Word length, symbols and repeated lines follow common practice for web text.
RULES = (
    Rule("symbols", lambda d: 10 * d.n_symbols > d.n_words),
    Rule("word_length", _word_length),
    Rule("repeated_lines", _repeated_lines),
    Rule("capitals", lambda d: 10 * (len(d.text) - len(d.text.translate(None, _CAPITALS))) > 3 * d.word_chars),
    Rule("exclamations", lambda d: 3 * d.text.count(b"!") > d.n_words),
    Rule("few_letters", _few_letters),
)


def measure(words: Words) -> dict[str, np.ndarray]:
    """The measures of each text of a slice."""
    data, offsets, first = words.data, words.offsets, words.first
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts] = 1
    np.subtract.at(inside, words.ends, 1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    windows, at = words.shingles(words.hashes(), WINDOW)
    owner = np.searchsorted(first, at, side="right").astype(np.uint64)
    windows = mix(windows + owner * np.uint64(0x9E3779B97F4A7C15))  # windows of other texts don't count
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    covered = np.zeros(len(words.starts) + 1, np.int32)
    if len(twice):
        found = at[twice[np.minimum(np.searchsorted(twice, windows), len(twice) - 1)] == windows]
        covered[found] += 1
        covered[found + WINDOW] -= 1
    text = data.tobytes()
    dup_lines = []
    for a, b in zip(offsets[:-1], offsets[1:]):
        lines = _lines(text[a:b])
        dup_lines.append(len(lines) - len(set(lines)))
    return {
        "n_words": np.diff(first),
        "word_chars": sums(inside & (data & 0xC0 != 0x80), offsets),
        "n_symbols": sums(_SYMBOL[data], offsets),
        "n_dup_lines": np.array(dup_lines, np.int64),
        "n_repeat_words": sums(np.cumsum(covered[:-1]) > 0, first),
    }


def _documents(texts: pa.Array) -> Iterator[Document]:
    for i, j, words in sliced_words(texts):
        columns = [c.tolist() for c in measure(words).values()]
        text = words.data.tobytes()
        for k in range(j - i):
            yield Document(text[words.offsets[k] : words.offsets[k + 1]], *[c[k] for c in columns])


def base_failed(d: Document) -> bool:
    """Too short, or mostly repeated."""
    return d.n_words < 20 or 100 * d.n_repeat_words > 30 * d.n_words


def first_failure(d: Document, rules: Sequence[Rule]) -> str | None:
    return next((r.name for r in rules if r.rejects(d)), None)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second, most first, on about ``sample_rows`` documents."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = [0.0] * len(rules), [0] * len(rules)
        for batch in batches:
            for d in _documents(batch.column(0)):
                if not base_failed(d):
                    for k, rule in enumerate(rules):
                        began = time.perf_counter()
                        rejected[k] += bool(rule.rejects(d))
                        seconds[k] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays([pa.array([r.name for r in rules]), pa.array(seconds), pa.array(rejected)], ["name", "seconds", "rejected"])

    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = docs.select(F.col(text_col).alias("text")).sample(share, seed=1)
    totals = sample.mapInArrow(probe, "name string, seconds double, rejected long").groupBy("name").agg(F.sum("rejected") / (F.sum("seconds") + 1e-9))
    worth = dict(map(tuple, totals.collect()))  # one row for each rule
    return sorted(rules, key=lambda r: -worth.get(r.name, 0.0))


def judge(docs: DataFrame, rules: Sequence[Rule] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, the measures, base_failed, kept and failed_rule (the first rule that failed).

    n_words counts words, word_chars their characters, n_symbols the characters ``#*$%&|<>``,
    n_dup_lines lines that repeat an earlier one, n_repeat_words the words inside 8-word windows
    that the text has twice or more.  Texts of under 20 words, null and empty ones included, and
    texts with over 30 in 100 repeated words fail before the rules.  Other columns are ignored.
    """
    rules = order_rules(docs, text_col=text_col) if rules is None else list(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for d in _documents(batch.column(1)):
                short = base_failed(d)
                failure = None if short else first_failure(d, rules)
                rows.append((*[getattr(d, m) for m in MEASURES], short, not short and failure is None, failure))
            kinds = [pa.int64()] * len(MEASURES) + [pa.bool_(), pa.bool_(), pa.string()]
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                ["id", *MEASURES, "base_failed", "kept", "failed_rule"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = rows.select("id").schema
    for name in MEASURES:
        schema = schema.add(name, "long")
    schema = schema.add("base_failed", "boolean").add("kept", "boolean").add("failed_rule", "string")
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, rules: Sequence[Rule] | None = None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns; nothing is shuffled."""
    bound_batches(docs.sparkSession)
    rules = order_rules(docs, text_col=text_col) if rules is None else list(rules)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [not base_failed(d) and first_failure(d, rules) is None for d in _documents(batch.column(at))]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
