"""Token counts of texts as a tokenizers-library file gives them.

Arrow functions return lengths only. A text is cut at white space, where the tokenizer cuts it
anyway, so each distinct word is encoded once per process, in batches of equal bytes, and a text's count
is the sum over its words. Before any counting, the tokenizer is asked whether white space is such a
safe boundary; if it is not, whole texts are encoded.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.words import WordTable, by_bytes, text_bytes, word_spans
from quarry.sources.tables import read_table

#: Bytes of text taken up at a time, and bytes of distinct words encoded in one call.
SLICE_BYTES = 8_000_000
CALL_BYTES = 1_000_000
#: Words whose counts a process remembers (16 bytes each); it starts anew beyond that.
REMEMBERED_WORDS = 4_000_000

_PROBES = ("don't stop", "a  b\n\nc\td", " x 12 3.4 ", "é ü ß 日本 語", "I'll  <b> 's s", "A\r\nB ")


def splits_at_space(tokenizer: Tokenizer) -> bool:
    """Whether white space separates tokens and is dropped, tried on texts of many kinds."""

    def tokens(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    return all(
        tokens(text) == [i for word in text.split() for i in tokens(word)] for text in _PROBES
    )


def _lengths(tokenizer: Tokenizer, words: list[str]) -> np.ndarray:
    """Token counts of ``words``, encoded in calls of about CALL_BYTES."""
    ends = np.cumsum([len(w) for w in words])
    counts: list[int] = []
    while len(counts) < len(words):
        start = len(counts)
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + CALL_BYTES, side="right")))
        encoded = tokenizer.encode_batch_fast(words[start:end], add_special_tokens=False)
        counts.extend(len(e) for e in encoded)
    return np.array(counts, dtype=np.int64)


@lru_cache(maxsize=1)
def _counter(definition: str) -> tuple[Tokenizer, WordTable | None]:
    """The tokenizer and, if white space is a safe boundary, its table of words; one per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not splits_at_space(tokenizer):
        return tokenizer, None
    return tokenizer, WordTable(lambda words: _lengths(tokenizer, words)[:, None], 1, REMEMBERED_WORDS)


def text_lengths(definition: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and tokens of every text."""
    tokenizer, table = _counter(definition)
    raw, at = text_bytes(texts)
    if table is None:
        return np.diff(at), _lengths(tokenizer, [t or "" for t in texts.to_pylist()])
    hashes, firsts, ends = word_spans(raw, at, fold=False)
    each = table.rows(raw, hashes, firsts, ends)[:, 0].astype(np.int64)
    sums = np.concatenate([[0], np.cumsum(each)])
    return np.diff(at), np.diff(sums[np.searchsorted(firsts, at)])


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. No special tokens are added,
    their strings inside a text count as the library has them, and nothing is cut off. A null text
    counts as empty: no bytes, no tokens. Repeated rows each get their row.
    """
    # The file is read once, here, and its text goes to the executors (a few MB for any tokenizer).
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in by_bytes(batch, "text", SLICE_BYTES):
                sizes, counts = text_lengths(definition, piece.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(sizes), pa.array(counts), pa.array(counts > limit)],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Token counts of all documents; the tokenizer defaults to one of the folder TOKENIZER_DIR."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, data_dir, "documents"), path)
