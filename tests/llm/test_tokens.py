"""Token counts and piece ids against the libraries themselves."""

import os
import struct
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarry.llm.piece_codec import SPACE, Encoder, build_tokenizer, decode_pieces, encode_texts
from quarry.llm.token_counts import count_tokens
from quarry.llm.words import WordTable, text_bytes, word_spans
from tests.llm.samples import documents, sentence

TEXTS = [sentence(1), "don't  stop\n\nI'll", " x ", "a ", "<|endoftext|>x <|ENDOFTEXT|>", "日本語 🎉▁ x", "ΟΔΟΣ é", "  a  b", "\x00 <s>"]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts(spark, name):
    docs, tokenizer = documents(spark, TEXTS), Tokenizer.from_file(tokenizer_file(name))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in count_tokens(docs, tokenizer_file(name)).collect():
        text = texts[r.doc_id]
        wanted = len(tokenizer.encode(text, add_special_tokens=False))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), wanted, wanted > 2048)


def test_pieces_and_back(spark):
    docs, path = documents(spark, TEXTS), tokenizer_file("piece_bpe_32k.model")
    reference = SentencePieceProcessor(model_file=path)
    encoded = encode_texts(docs, path)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in encoded.collect():
        assert r.piece_ids == reference.encode(texts[r.doc_id]) and r.backends_agree
        assert r.round_trip == ("▁" not in texts[r.doc_id])  # the marker itself comes back as a space
    back = {r.doc_id: r.text for r in decode_pieces(encoded, path).collect()}
    assert back == {i: text.replace("▁", " ") for i, text in texts.items()}


def most_memory(run) -> int:
    """Bytes that ``run`` had at most, without what was there before."""
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_encoder_finds_remembered_words_without_copying_them():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoder, reference = Encoder(model), SentencePieceProcessor(model_proto=model)
    for start in (0, 20_000, 10_000):  # the last words are all known by then
        texts = [" ".join(f"w{i * 7919 % 40_000}" for i in range(k, k + 100)) for k in range(start, start + 20_000, 100)]
        found, same, back = encoder.encode_column(pa.array(texts))
        assert found.to_pylist() == reference.encode(texts) and same.all() and back.all()
    assert most_memory(lambda: encoder.encode_column(pa.array(["w1 w2"]))) < 200_000


def test_word_table_finds_remembered_words_without_copying_them():
    table = WordTable(lambda words: np.array([[float(w[1:])] for w in words]), 1, 1_000_000)

    def numbers(words: list[int]) -> list[float]:
        raw, at = text_bytes(pa.array([" ".join(f"w{i}" for i in words)]))
        return table.rows(raw, *word_spans(raw, at))[:, 0].tolist()

    for words in (range(0, 40_000, 2), range(40_000), [7, 7, 50_000, 3]):
        assert numbers(words) == list(words)
    assert most_memory(lambda: numbers([1, 2])) < 200_000


def message(*fields: tuple[int, int | float | bytes]) -> bytes:
    """A protobuf message of small fields, each a number and a value."""
    out = b""
    for number, value in fields:
        if isinstance(value, int):
            kind, body = 0, bytes([value])
        elif isinstance(value, float):
            kind, body = 5, struct.pack("<f", value)
        else:
            kind, body = 2, bytes([len(value)]) + value
        tag = number << 3 | kind
        out += (bytes([tag]) if tag < 128 else bytes([tag & 127 | 128, tag >> 7])) + body
    return out


def test_unigram_model(spark, scratch_dir):
    """A small model made up for this test: scores decide between several ways to cut a word."""
    special = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)] + [(f"<0x{i:02X}>", 0.0, 6) for i in range(256)]
    words = [SPACE, "a", "b", "c", "ab", "bc", "abc", f"{SPACE}a", f"{SPACE}ab", "cab", "é"]
    pieces = special + [(word, -1.5 - 0.7 * (i % 4) - i / 10, 1) for i, word in enumerate(words)]
    model = b"".join(message((1, message((1, p.encode()), (2, s), (3, k)))) for p, s, k in pieces)
    model += message((2, message((3, 1), (35, 1), (40, 0))), (3, message((1, b"identity"), (3, 1), (4, 0))))
    path = f"{scratch_dir}/unigram.model"
    with open(path, "wb") as file:
        file.write(model)
    texts = ["abcab cab", "abcabcabc  bca", "a", "xé 日 ab", "c" * 50, " bcab"]
    reference = SentencePieceProcessor(model_file=path)
    tokenizer = build_tokenizer(model)
    for text in texts:
        assert tokenizer.encode(text, add_special_tokens=False).ids == reference.encode(text)
    docs = documents(spark, texts)
    wanted = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in encode_texts(docs, path).collect():
        assert r.backends_agree and r.round_trip and r.piece_ids == reference.encode(wanted[r.doc_id])
