"""Tests for tokenization, TFRecord framing and token file I/O."""

from __future__ import annotations

import os
import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    random_sentence,
)
from tests.support import assert_same_rows, sort_rows, collect_sorted_rows
from tidemark.llm import tokens
from tidemark.llm.queries import token_records
from tidemark.llm.support.framing import (
    CorruptRecordError,
    crc32c,
    encode_records,
    decode_records,
)
from tidemark.llm.token_files import (
    read_index,
    read_shuffled,
    read_token_files,
    write_token_files,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "\x00",
    "'s",
]
EDGE_CASE_FRAGMENTS += [
    "'",
    "a",
    "The",
    "é",
    "—",
    "中",
    "🙂",
    "7",
    ".",
    "long" * 6,
    "<|endoftext|>",
]


def packed(text):
    return np.array(reference_token_ids(text), "<u4").tobytes()


def bitwise_crc32c(message):
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=4,
    )
)
def test_cached_encoding_matches_full_text_tokenization(encoder, texts):
    assert encoder.encode([text.encode() for text in texts]) == list(map(packed, texts))


def test_special_token_literal_encodes_to_its_id(encoder):
    texts = [
        "Before it",
        "One <|endoftext|> two",
        "",
        "<|endoftext|>",
        "Just <|endoftext",
    ]
    encoded = encoder.encode([text.encode() for text in texts])
    assert encoded == list(map(packed, texts))
    assert np.frombuffer(encoded[3], "<u4").tolist() == [50256, 0]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_SLOTS", 16)
    monkeypatch.setattr(tokens, "_CACHE_IDS", 3000)
    encoder = tokens.Encoder()
    for text in [random_sentence(seed % 3, 60 * seed) for seed in range(12)]:
        assert encoder.encode([text.encode()]) == [packed(text)]


def test_custom_tokenizer_matches_reference():
    encoder = tokens.Encoder(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    (ids,) = encoder.encode([b"Two  Words"])
    assert np.frombuffer(ids, "<u4").tolist() == reference_token_ids(
        "Two  Words", "word_bpe_49k.json"
    )


def test_crc32c_matches_bitwise_reference():
    messages = [
        np.random.default_rng(size).bytes(size) for size in [*range(140), 5000, 70_001]
    ]
    assert crc32c(messages).tolist() == list(map(bitwise_crc32c, messages))
    assert crc32c([b"123456789"]).tolist() == [0xE3069283]


def test_masked_checksums_detect_any_corrupt_byte():
    def masked_crc32c(message):
        crc = bitwise_crc32c(message)
        return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF

    (record,) = encode_records([b"abc"])
    assert record == struct.pack(
        "<QI3sI", 3, masked_crc32c(record[:8]), b"abc", masked_crc32c(b"abc")
    )
    for offset in range(len(record)):
        with pytest.raises(CorruptRecordError):
            decode_records(
                [record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]],
                "made up",
            )


def test_edge_case_rows_round_trip_with_ordered_and_shuffled_reads(spark, tmp_path):
    output_dir = str(tmp_path / "token files")
    write_token_files(documents(spark, EDGE_CASE_ROWS), output_dir)
    records = sorted(
        collect_sorted_rows(read_token_files(spark, output_dir)),
        key=lambda record: record[1],
    )
    doc_ids, token_offsets, token_counts, payloads = zip(*records)
    assert sort_rows(zip(doc_ids, payloads)) == sort_rows(
        (i, packed(text)) for i, text in EDGE_CASE_ROWS
    )
    assert doc_ids == (None, None, -5, 1, 2, 3, 4, 5, 6, 7, 7, 8, 8)
    assert token_offsets == tuple(accumulate(token_counts[:-1], initial=0))

    shuffled_reads = [
        list(map(tuple, read_shuffled(spark, output_dir, seed).collect()))
        for seed in (1, 1, 2)
    ]
    assert shuffled_reads[0] == shuffled_reads[1] != shuffled_reads[2]
    assert sort_rows(shuffled_reads[0]) == sort_rows(records)


def test_token_offsets_are_contiguous_across_files(spark, data_root, tmp_path):
    rows = sorted(corpora.given(f"{data_root}/sf0.01", "documents", "doc_id", "text"))
    payloads = [packed(text) for _, text in rows]
    token_counts = [len(payload) // 4 for payload in payloads]
    expected = zip(
        dict(rows),
        accumulate(token_counts, initial=0),
        token_counts,
        map(zlib.crc32, payloads),
    )
    assert_same_rows(
        token_records(spark, f"{data_root}/sf0.01", str(tmp_path)), expected
    )
    assert len(list(tmp_path.glob("*.tfrecord"))) > 1


def test_reader_ignores_orphan_files_and_raises_on_corruption(spark, tmp_path):
    large_id_encoder = tokens.Encoder(end_id=70_000)
    write_token_files(documents(spark, [(1, "a b c")]), str(tmp_path), large_id_encoder)
    (token_file,) = tmp_path.glob("*.tfrecord")
    (tmp_path / "part-0000000-lost.tfrecord").write_bytes(b"left by a lost task")
    assert collect_sorted_rows(
        read_index(spark, str(tmp_path)), "doc_id", "offset", "length"
    ) == [(1, 0, 40)]
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path)))[0][3][
        -4:
    ] == struct.pack("<I", 70_000)
    token_file.write_bytes(token_file.read_bytes()[:-1])
    with pytest.raises(Exception, match="damaged record"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(spark, path):
    write_token_files(documents(spark, []), path)
    assert collect_sorted_rows(read_token_files(spark, path)) == []
    with pytest.raises(Exception, match="already exists"):
        write_token_files(documents(spark, [(1, "a")]), path)
