import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer

from chartloom.llm.jobs import packed_pieces, read_documents
from chartloom.llm.packing import assemble_sequences, pack_documents
from chartloom.llm.tokens import default_tokenizer_path, make_text_encoder
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    edge_case_text_lists,
    documents,
    make_unique_text,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support import executed_plan


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode(spark):
    return make_text_encoder(spark, default_tokenizer_path())


def as_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


@settings(deadline=None, max_examples=400)
@given(edge_case_text_lists)
def test_word_cache_does_not_change_token_ids(encode, ids_of, texts):
    texts = [*texts, " a<|endoftext|> <|endoftext|>b."]
    encoded = encode(pa.array(texts, pa.string())).to_pylist()
    assert list(map(as_ids, encoded)) == list(map(ids_of, texts))


def test_other_tokenizer_types_encode_unsplit_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    (encoded,) = make_text_encoder(spark, path)(
        pa.array(["Two  Words. Or three"])
    ).to_pylist()
    expected = Tokenizer.from_file(path).encode(
        "Two  Words. Or three", add_special_tokens=False
    )
    assert as_ids(encoded) == expected.ids


def test_sequences_are_fixed_length_windows_of_concatenated_documents(spark, ids_of):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(3, make_unique_text(1, 30))] * 2,
    ]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, rows), "ids", "offset", "partition"
    )
    docs = docs.repartition(20, "doc_id").sortWithinPartitions("doc_id", "text")
    token_stream = [
        token for row in docs.collect() for token in [*ids_of(row.text), 50256]
    ]

    pieces = pack_documents(docs, 100, end_id=50256)
    sequences = (
        assemble_sequences(pieces, 100, pad_id=7).orderBy("sequence_id").collect()
    )
    assert [row.sequence_id for row in sequences] == list(
        range(-(-len(token_stream) // 100))
    )
    for row in sequences:
        window = token_stream[100 * row.sequence_id :][:100]
        assert as_ids(row.token_ids)[: row.n_tokens] == window
        end_offsets = np.cumsum([piece.length for piece in row.boundaries]).tolist()
        assert [piece.offset for piece in row.boundaries] + [len(window)] == [
            0,
            *end_offsets,
        ]


@pytest.mark.parametrize(
    ("n_empty", "last"), [(11, [0, 0, 0, 9, 9, 9, 9, 9]), (12, [0] * 4)]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, n_empty, last):
    pieces = pack_documents(documents(spark, [None] * n_empty), 8)
    sequences = assemble_sequences(pieces, 8, pad_id=9).orderBy("sequence_id").collect()
    assert [as_ids(row.token_ids) for row in sequences] == [[0] * 8, last]


def test_packed_pieces_cover_every_token_exactly_once(spark, small_tables, ids_of):
    pieces = packed_pieces(spark, small_tables)
    assert "Exchange" not in executed_plan(pieces)
    pieces_by_doc, position = defaultdict(list), 0
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        assert divmod(position, 1024) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= 1024 - piece.offset
        position += piece.length
        pieces_by_doc[piece.doc_id].append(piece)

    for row in read_documents(spark, small_tables).collect():
        token_ids = np.array([*ids_of(row.text), 0], "<u4")
        start = 0
        for piece in pieces_by_doc[row.doc_id]:
            assert (piece.start, piece.doc_tokens) == (start, len(token_ids))
            assert piece.ids_crc32 == zlib.crc32(
                token_ids[start : start + piece.length]
            )
            start += piece.length
        assert start == len(token_ids)
