"""Tests that sequence packing preserves every token and bounds padding and open windows."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tests.llm import corpora
from tillscope.llm import queries
from tillscope.llm.packing import (
    BestFitPacker,
    Piece,
    merge_leftovers,
    pack_documents,
    padded_ids,
)
from tillscope.sources.dataset import read_table
from tillscope.support.frames import create_small_dataframe


def place(packer, *lengths):
    """Pack pieces of the given lengths and return the piece lengths in each emitted window."""
    pieces = (Piece(0, 0, length, np.arange(length)) for length in lengths)
    return get_piece_lengths(
        window for piece in pieces for window in packer.place(piece)
    )


def get_piece_lengths(windows):
    return [[len(piece.ids) for piece in window.pieces] for window in windows]


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = BestFitPacker(capacity=10, open_windows=2, max_padding=10)
    assert place(packer, 5, 7, 2) == []
    assert get_piece_lengths(packer.windows) == [[7, 2], [5]]
    assert place(packer, 6) == [[7, 2]]
    assert place(packer, 24) == [[10], [10], [6, 4]]


def test_window_exceeding_max_padding_is_filled_before_eviction():
    packer = BestFitPacker(capacity=10, open_windows=1, max_padding=1)
    assert place(packer, 6, 6) == [[6, 4]]
    assert get_piece_lengths(packer.windows) == [[2]]


@pytest.mark.parametrize("choices", [[51], [1, 2, 99, 100, 101, 350], range(1, 100)])
def test_open_windows_and_padding_stay_bounded(choices):
    lengths = random.Random(1).choices(choices, k=500)
    packer, emitted = BestFitPacker(capacity=100, open_windows=8, max_padding=3), []
    for length in lengths:
        emitted += place(packer, length)
        assert len(packer.windows) <= 8
    emitted += get_piece_lengths(merge_leftovers(packer.windows, max_padding=3))
    assert sum(map(sum, emitted)) == sum(lengths)
    assert all(97 <= sum(window) <= 100 for window in emitted[:-1])


def test_packs_every_token_of_edge_case_documents_exactly_once(spark, ids_of):
    docs = corpora.documents(spark, corpora.make_edge_case_rows(), partitions=9)
    rows = pack_documents(
        docs, queries.word_tokenizer_file(), 1, 256, open_windows=3
    ).collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    actual = Counter()
    for row in rows:
        token_ids, offset = np.frombuffer(row.ids, "<u4").tolist(), 0
        for piece in row.pieces:
            assert piece.offset == offset and piece.length > 0
            offset += piece.length
            indexed_tokens = enumerate(token_ids[piece.offset : offset], piece.start)
            actual.update(
                (piece.doc_id, piece.doc_tokens, *indexed_token)
                for indexed_token in indexed_tokens
            )
        assert offset == len(token_ids) == row.length <= 256
    tokenized = [
        (doc_id, [*ids_of(text), 1])
        for doc_id, text, _ in corpora.make_edge_case_rows()
    ]
    assert actual == Counter(
        (n, len(token_ids), *entry)
        for n, token_ids in tokenized
        for entry in enumerate(token_ids)
    )


def test_empty_input_returns_no_sequences(no_docs):
    assert queries.training_sequences(no_docs).collect() == []


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(n, np.full(n, 7, "<u4").tobytes()) for n in (1, 3, 4, 8)]
    padded_df = create_small_dataframe(spark, rows, "length long, ids binary").select(
        padded_ids(258, capacity=8)
    )
    actual = [
        np.frombuffer(token_ids, "<u4").tolist() for (token_ids,) in padded_df.collect()
    ]
    assert actual == [[7], [7] * 3 + [258] * 5, [7] * 4, [7] * 8]


def test_packed_pieces_query_covers_all_documents_with_low_padding(
    spark, medium_shop, ids_of
):
    pieces_df = queries.packed_pieces(spark, medium_shop)
    pieces_by_doc_id = defaultdict(list)
    for piece in pieces_df.orderBy("start").collect():
        pieces_by_doc_id[piece.doc_id].append(piece)
    for doc in read_table(spark, medium_shop, "documents").collect():
        token_ids = np.array([*ids_of(doc.text), 1], "<u4")
        end = 0
        for piece in pieces_by_doc_id.pop(doc.doc_id):
            assert (piece.start, piece.doc_tokens) == (end, len(token_ids))
            end += piece.length
            assert piece.ids_crc32 == zlib.crc32(token_ids[piece.start : end])
        assert end == len(token_ids)
    token_count, sequence_count = pieces_df.agg(
        F.sum("length"), count_distinct("sequence_id")
    ).first()
    assert not pieces_by_doc_id and token_count > 0.99 * 2048 * sequence_count
