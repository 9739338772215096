"""Round-trip tests for tokenization, range coding and token files. Corrupt data is synthetic."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_array_equal
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm import corpora
from tillscope.llm import queries, tokenizing
from tillscope.llm.range_coder import CorruptBlockError, decode_block, encode_block
from tillscope.llm.texts import iter_chunk_slices
from tillscope.llm.token_files import read_token_files, write_token_files
from tillscope.llm.tokenizing import TextEncoder

EDGE_CASE_CHARS = [*"aZéÉßİΣ'.,-_1 \t\n\x0b\x1c\x85\xa0̸́<=日"]
EDGE_CASE_CHARS += ["'s", "'LL", "<|endoftext|>", "</w>"]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(Path(queries.word_tokenizer_file()).read_text())


def encode_texts(encoder, texts):
    lengths, ids = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths))[:-1]]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS)).map("".join) | st.text(), max_size=6
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encoder.wordwise
    assert encode_texts(encoder, texts) == list(map(ids_of, texts))


def test_encoding_is_correct_after_word_cache_reset(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "_WORDS_REMEMBERED", 20)
    for text in map(corpora.prose, range(3)):
        assert encode_texts(encoder, [text]) == [ids_of(text)]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    tokenizer_path = Path(queries.word_tokenizer_file()).with_name("byte_bpe_50k.json")
    encoder = TextEncoder(tokenizer_path.read_text())
    text = "Two  spaces,\nand a line."
    assert not encoder.wordwise
    assert encode_texts(encoder, [text, ""]) == [
        Tokenizer.from_file(str(tokenizer_path)).encode(text).ids,
        [],
    ]


@given(st.lists(st.text(max_size=30)), st.integers(1, 50))
def test_chunks_cover_all_texts_in_order(texts, size):
    texts = pa.array(["skipped", *texts])[1:]
    assert [
        text for chunk in iter_chunk_slices(texts, size) for text in texts[chunk]
    ] == list(texts)


@pytest.mark.parametrize("count", [0, 1, 2, 512, 513, 40_000])
@pytest.mark.parametrize("id_limit", [1, 2, 49_408, 1 << 19])
def test_block_round_trip(count, id_limit):
    rng = np.random.default_rng(count)
    skewed_ids = np.where(
        rng.random(count) < 0.01, rng.integers(0, id_limit, count), id_limit - 1
    )
    for ids in (rng.integers(0, id_limit, count), skewed_ids):
        assert_array_equal(decode_block(encode_block(ids, id_limit)), ids)


def test_compresses_patterns_of_each_context_order():
    def bits_per_id(ids):
        return 8 * len(encode_block(np.array(ids), 50_000)) / len(ids)

    rng = np.random.default_rng(0)
    assert bits_per_id(rng.integers(0, 16, 100_000) * 1000) < 4.5
    assert bits_per_id(np.tile(rng.permutation(1000), 100)) < 1
    # This sequence needs order-2 context: each ID has many successors, but each pair has only one.
    sequence = [0, 1]
    while len(sequence) < 100_000:
        sequence.append((sequence[-1] + 3 * sequence[-2]) % 31)
    assert len(set(zip(sequence, sequence[1:]))) > 200 and bits_per_id(sequence) < 1


def test_block_format_is_stable():
    block = encode_block(np.arange(3000) ** 2 % 997, 1000)
    assert (len(block), zlib.crc32(block)) == (1744, 1054352084)


def test_decodes_legacy_block_format():
    block = bytes.fromhex(
        "434d5231694f8700c800000007000000a8a6e0e60900a4d9d71f2f0363c7c505d016e4d8fd311bad7a4aaf57"
        "bfef0f50e179761492c945154f9d"
    )
    assert_array_equal(decode_block(block), np.arange(200) ** 2 % 7)


def test_compresses_phrase_first_seen_late_in_lane():
    def encoded_size(ids):
        return len(encode_block(np.pad(ids, (512 - len(ids), 0)), 1000))

    phrase = np.arange(1, 41)
    assert encoded_size(np.tile(phrase, 5)) - encoded_size(np.tile(phrase, 2)) < len(
        phrase
    )


def test_detects_truncation_or_bit_flip_at_any_offset():
    block = encode_block(np.arange(30), 100)
    for offset in range(len(block)):
        flipped = block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for corrupt_block in (block[:offset], flipped):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupt_block)


def test_rejects_out_of_range_ids():
    with pytest.raises(ValueError, match="limit"):
        encode_block(np.array([5]), 5)


def test_edge_case_documents_round_trip_in_order(
    spark, as_if_large, odd_docs, ids_of, tmp_path
):
    output_dir = f"{tmp_path}/tokens"
    write_token_files(
        odd_docs, output_dir, queries.word_tokenizer_file(), end_id=2, block_bytes=2000
    )
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    actual = Counter((row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in rows)
    assert actual == Counter(
        (doc_id, *ids_of(text), 2) for doc_id, text, _ in corpora.make_edge_case_rows()
    )
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row.doc_id for row in rows[2:]),
    ]
    assert (
        spark.read.parquet(output_dir).count()
        > len(list(Path(output_dir).glob("part-*")))
        > 1
    )


def test_empty_table_writes_no_blocks(spark, no_docs, tmp_path):
    write_token_files(
        no_docs, f"{tmp_path}/tokens", queries.word_tokenizer_file(), end_id=2
    )
    assert read_token_files(spark, f"{tmp_path}/tokens").collect() == []


def test_reading_corrupt_file_raises_checksum_error(spark, odd_docs, tmp_path):
    write_token_files(
        odd_docs.limit(2), f"{tmp_path}/good", queries.word_tokenizer_file(), 2
    )
    blocks = pq.read_table(f"{tmp_path}/good")
    truncated = pa.array([block[:-1] for block in blocks["block"].to_pylist()])
    pq.write_table(
        blocks.drop("block").append_column("block", truncated), tmp_path / "bad"
    )
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, f"{tmp_path}/bad").collect()


def test_token_query_returns_every_document(spark, small_shop, ids_of):
    expected, start = [], 0
    for doc in (
        pq.read_table(f"{small_shop}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*ids_of(doc["text"]), 2], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.range_coded_tokens(spark, small_shop).collect()) == expected
