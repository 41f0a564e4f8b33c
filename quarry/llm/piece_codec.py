"""SentencePiece encoding and decoding on the fast tokenizers backend.

A SentencePiece model file is a protobuf message. ``parse_model`` reads the parts that decide how
text is cut, and ``build_tokenizer`` rebuilds them for the tokenizers library: the normaliser, the
metaspace marker for spaces, the merges of a BPE model or the scores of a unigram model, and bytes
as a fallback for unknown characters. The sentencepiece library is only used to verify that both
give the same pieces: every distinct word is cut by both, and where they differ, the pieces of
sentencepiece are kept.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from quarry.llm.words import ONLY_SPACE, by_bytes, free_reserves, kept_alone, mix, text_bytes, word_spans
from quarry.sources.tables import read_table

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
#: Bytes of text encoded at a time in a task; one longer text is encoded by itself.
BATCH_BYTES = 500_000
#: New words that are encoded at a time; the tokenizer needs about 1 KB for each until it is done.
WORDS_AT_ONCE = 20_000
#: Words whose pieces a process remembers (about 50 bytes each); it starts anew beyond that.
REMEMBERED_WORDS = 2_000_000


@dataclass
class PieceModel:
    """What a model file says about cutting text."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    unigram: bool = True
    byte_fallback: bool = False
    unk_id: int = 0
    charsmap: bytes = b""
    dummy_prefix: bool = True
    remove_extra_spaces: bool = True


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of every field of a protobuf message."""

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    at = 0
    while at < len(data):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield tag >> 3, data[at : at + size]
        at += size


def parse_model(data: bytes) -> PieceModel:
    """Read a serialized SentencePiece model."""
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            parts = dict(_fields(value))
            score = struct.unpack("<f", parts[2])[0] if 2 in parts else 0.0
            model.pieces.append((parts[1].decode(), score, parts.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
            kind = trainer.get(3, 1)
            if kind not in (1, 2):
                raise ValueError("only unigram and BPE models cut text by scores or merges")
            model.unigram = kind == 1
            model.byte_fallback = bool(trainer.get(35, 0))
            model.unk_id = trainer.get(40, 0)
        elif number == 3:
            normalizer = dict(_fields(value))
            model.charsmap = normalizer.get(2, b"")
            model.dummy_prefix = bool(normalizer.get(3, 1))
            model.remove_extra_spaces = bool(normalizer.get(4, 1))
    return model


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Pairs of pieces that join to a piece, the best-scored result first."""
    ids = {piece: i for i, (piece, _, kind) in enumerate(model.pieces) if kind == NORMAL}
    found = []
    for piece, i in ids.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in ids and right in ids:
                found.append((-model.pieces[i][1], ids[left], ids[right], left, right))
    return [(left, right) for *_, left, right in sorted(found)]


def _joins_words(model: PieceModel) -> bool:
    """Whether a piece reaches over the start of a word, so that words can't be cut one by one."""
    return any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _, _ in model.pieces)


def build_tokenizer(data: bytes) -> Tokenizer:
    """A tokenizer that cuts text as the given SentencePiece model does."""
    model = parse_model(data)
    if model.unigram:
        scores = [(piece, score) for piece, score, _ in model.pieces]
        backend = models.Unigram(scores, model.unk_id, model.byte_fallback)
    else:
        backend = models.BPE(
            {piece: i for i, (piece, _, _) in enumerate(model.pieces)},
            _merges(model),
            unk_token=model.pieces[model.unk_id][0],
            fuse_unk=True,
            byte_fallback=model.byte_fallback,
        )
    tokenizer = Tokenizer(backend)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.remove_extra_spaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(SPACE))
    steps.append(normalizers.Replace(" ", SPACE))
    tokenizer.normalizer = normalizers.Sequence(steps)
    if not _joins_words(model):
        words = Regex(f"{SPACE}+[^{SPACE}]*")
        tokenizer.pre_tokenizer = pre_tokenizers.Split(words, "isolated")
    ends = [decoders.Strip(" ", 1, 0)] if model.dummy_prefix else []
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *ends]
    )
    return tokenizer


class Encoder:
    """Encodes columns of texts with one model, checking its words against sentencepiece."""

    def __init__(self, model: bytes, threads: int = 1) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        self.threads = threads
        self.tokenizer = build_tokenizer(model)
        self.reference = SentencePieceProcessor(model_proto=model)
        parts = parse_model(model)
        self.by_word = (
            parts.dummy_prefix
            and not parts.remove_extra_spaces
            and not parts.charsmap
            and not _joins_words(parts)
        )
        self._forget()

    def _forget(self) -> None:
        """Start with no remembered words: sorted keys, each word's row, and the rows' columns."""
        self.keys, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.same, self.back = np.zeros(0, bool), np.zeros(0, bool)
        self.flat = np.zeros(0, np.int32)

    def _remember(self, keys: np.ndarray, places: np.ndarray, words: Iterator[list[str]]) -> None:
        """Encode new words, given in groups, and put their sorted keys at ``places`` among the others.

        All are added at once, since that copies what is remembered.
        """
        sizes, flat, same, back = [], [self.flat], [self.same], [self.back]
        for group in words:
            ids, agree, again = self.encode(group)
            sizes.append(np.fromiter(map(len, ids), np.int32, len(ids)))
            flat.append(np.fromiter(chain.from_iterable(ids), np.int32, int(sizes[-1].sum())))
            same.append(agree)
            back.append(again)
        added = np.concatenate(sizes)
        starts = len(self.flat) + np.cumsum(added, dtype=np.int64) - added
        rows = np.arange(len(self.keys), len(self.keys) + len(keys), dtype=np.int32)
        self.keys, self.rows = np.insert(self.keys, places, keys), np.insert(self.rows, places, rows)
        self.starts, self.sizes = np.append(self.starts, starts), np.append(self.sizes, added)
        self.same, self.back, self.flat = np.concatenate(same), np.concatenate(back), np.concatenate(flat)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], np.ndarray, np.ndarray]:
        """Ids of each text, whether both libraries agree, and whether decoding gives it back."""
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [e.ids for e in encoded]
        wanted = self.reference.encode(texts, num_threads=self.threads)
        same = np.array([a == b for a, b in zip(ids, wanted)], dtype=bool)
        for i in np.flatnonzero(~same):
            ids[i] = wanted[i]
        back = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        return ids, same, np.array([a == b for a, b in zip(back, texts)], dtype=bool)

    def encode_column(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """As ``encode``, for an Arrow column; distinct words are encoded once where that is the same."""
        raw, at = text_bytes(texts)
        if not self.by_word:
            ids, same, back = self.encode([t or "" for t in texts.to_pylist()])
            return pa.array(ids, pa.list_(pa.int32())), same, back
        hashes, firsts, ends = word_spans(raw, at, separators=ONLY_SPACE, fold=False)
        words_at = np.searchsorted(firsts, at)
        # Spaces before a word belong to it, but for the one that the marker stands for.
        before = firsts - np.concatenate([[0], ends[:-1]]) - 1
        head = words_at[:-1][np.diff(words_at) > 0]
        before[head] = firsts[head] - at[:-1][np.diff(words_at) > 0]
        # Spaces after the last word make a last, empty word.
        last = np.where(np.diff(words_at) > 0, ends[words_at[1:] - 1] if len(ends) else 0, at[:-1])
        after = at[1:] - last
        keys = mix(hashes ^ (before.astype(np.uint64) << np.uint64(20)))
        distinct, example, place = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED_WORDS:
            self._forget()
        places = np.searchsorted(self.keys, distinct)
        new = np.flatnonzero(places == np.searchsorted(self.keys, distinct, side="right"))
        if len(new):
            data = raw.tobytes()
            groups = (example[new[k : k + WORDS_AT_ONCE]] for k in range(0, len(new), WORDS_AT_ONCE))
            words = ([" " * int(before[i]) + data[firsts[i] : ends[i]].decode() for i in g] for g in groups)
            self._remember(distinct[new], places[new], words)
        rows = self.rows[np.searchsorted(self.keys, distinct)][place]
        each = self.sizes[rows]
        ids_at = np.concatenate([[0], np.cumsum(each, dtype=np.int64)])
        flat = self.flat[np.repeat(self.starts[rows] - ids_at[:-1], each) + np.arange(ids_at[-1])]
        ids_at = ids_at[words_at]

        def whole(good: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(~good[rows])])[words_at]) == 0

        same, back = whole(self.same), whole(self.back)
        lists = pa.ListArray.from_arrays(pa.array(ids_at.astype(np.int32)), pa.array(flat))
        loose = np.flatnonzero(after)
        if len(loose):
            listed = lists.to_pylist()
            some, same[loose], back[loose] = self.encode([texts[int(i)].as_py() for i in loose])
            for i, row in zip(loose, some):
                listed[i] = row
            lists = pa.array(listed, pa.list_(pa.int32()))
        return lists, same, back


@kept_alone
def _encoder(model: bytes, threads: int) -> Encoder:
    """One encoder per process, so that later tasks know the words of earlier ones."""
    return Encoder(model, threads)


def encode_texts(docs: DataFrame, model_file: str, threads: int = 1) -> DataFrame:
    """Piece ids of every text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns a row per row with
    ``doc_id``, ``piece_ids``, ``n_pieces``, ``backends_agree`` (the rebuilt tokenizer cuts the text as
    sentencepiece does) and ``round_trip`` (decoding gives the text back). A null text counts as
    empty and has no pieces. ``threads`` is the number of cores a task has for encoding.
    """
    # A model file has a few MB at most; its bytes go to the executors with the function.
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model, threads)
        for batch in batches:
            for piece in by_bytes(batch, "text", BATCH_BYTES):
                ids, same, back = encoder.encode_column(piece.column("text"))
                sizes = ids.value_lengths().cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), ids, sizes, pa.array(same), pa.array(back)],
                    names=["doc_id", "piece_ids", "n_pieces", "backends_agree", "round_trip"],
                )
                del piece, ids, sizes, same, back
                free_reserves()

    schema = "doc_id long, piece_ids array<int>, n_pieces long, backends_agree boolean, round_trip boolean"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, schema
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``doc_id`` and ``piece_ids``; null ids give a null text."""
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = build_tokenizer(model)
        for batch in batches:
            ids = batch.column("piece_ids").to_pylist()
            texts = tokenizer.decode_batch([i or [] for i in ids], skip_special_tokens=False)
            texts = [None if i is None else t for i, t in zip(ids, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"]
            )

    return encoded.select(F.col("doc_id").cast("long"), "piece_ids").mapInArrow(
        run, "doc_id long, text string"
    )


def document_pieces(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Piece ids of all documents; the model defaults to one of the folder TOKENIZER_DIR."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(read_table(spark, data_dir, "documents"), path)
