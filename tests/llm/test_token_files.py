from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from pitwall.llm.huffman import BLOCK_TOKENS, HuffmanCode
from pitwall.llm.token_files import TokenFiles, write_token_files
from pitwall.llm.tokenizing import ID_DTYPE, Vocabulary
from tests.helpers import KEEP_SMALL_PARTITIONS, session_settings
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_docs,
    generate_prose,
)

ROWS = [
    *((i * 37 % 101, generate_prose(i, 5 * i)) for i in range(60)),
    *make_edge_case_docs(),
]


@settings(deadline=None)
@given(st.lists(st.integers(1, 10**6) | st.integers(1, 9), min_size=1, max_size=6))
def test_huffman_code_is_optimal_within_length_limit(counts):
    lengths = HuffmanCode.from_counts(np.array(counts), max_bits=3).lengths.tolist()
    valid_lengths = [
        list(candidate)
        for candidate in product((1, 2, 3), repeat=len(counts))
        if sum(2.0**-bits for bits in candidate) <= 1
    ]
    assert lengths in valid_lengths
    assert np.dot(lengths, counts) == np.dot(valid_lengths, counts).min()


def test_canonical_codes_are_ordered_by_length_then_id():
    code = HuffmanCode.from_counts(np.array([1, 8, 0, 1, 3]), max_bits=8)
    bits, _ = code.encode(np.array([1, 4, 0, 3]))
    assert f"{int.from_bytes(bits[:2]):016b}".startswith(
        "".join(["0", "10", "110", "111"])
    )
    with pytest.raises(ValueError, match="Id 2 has no code"):
        code.encode(np.array([1, 2]))
    with pytest.raises(ValueError, match="fit 3 ids"):
        HuffmanCode.from_counts(np.array([1, 1, 1]), max_bits=1)


@settings(deadline=None, max_examples=50)
@given(st.integers(1, 3000), st.integers(1, 500), st.integers(9, 24))
def test_encode_decode_round_trips_any_token_range(n_ids, n_symbols, max_bits):
    rng = np.random.default_rng(n_ids)
    ids = rng.zipf(1.3, n_ids) % n_symbols
    code = HuffmanCode.from_counts(np.bincount(ids) ** 2, max_bits)
    bits, checkpoints = code.encode(ids)
    start, stop = sorted(rng.integers(0, n_ids + 1, 2).tolist())
    assert code.decode(bits, checkpoints, 0, n_ids).tolist() == ids.tolist()
    assert (
        code.decode(bits, checkpoints, start, stop).tolist() == ids[start:stop].tolist()
    )


def test_block_decodes_independently_of_preceding_blocks():
    ids = np.arange(3 * BLOCK_TOKENS) ** 2 % 23
    code = HuffmanCode.from_counts(np.bincount(ids), max_bits=8)
    bits, checkpoints = code.encode(ids)
    corrupted = bytes(50) + bits[50:]
    assert (
        code.decode(corrupted, checkpoints, BLOCK_TOKENS, len(ids))
        == ids[BLOCK_TOKENS:]
    ).all()


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("word_bpe_49k.json", end_id=1)


@pytest.fixture(scope="module")
def folder(spark, vocabulary, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens"))
    with session_settings(spark, KEEP_SMALL_PARTITIONS):
        write_token_files(
            documents(spark, ROWS), vocabulary, path, 12, segment_tokens=1500
        )
    return path


def test_token_files_round_trip_all_documents_in_order(spark, folder, vocabulary):
    token_files = TokenFiles.open(spark, folder)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    rows = token_files.documents().orderBy("start").collect()
    assert to_multiset(
        (row.doc_id, *np.frombuffer(row.ids, ID_DTYPE)) for row in rows
    ) == to_multiset(
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for doc_id, text in ROWS
    )
    non_null_ids = sorted(doc_id for doc_id, _ in ROWS if doc_id is not None)
    assert [row.doc_id for row in rows] == [None, None, *non_null_ids]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]

    token_bytes = b"".join(row.ids for row in rows)
    range_rows = token_files.between(1000, 6001).orderBy("start").collect()
    assert len(range_rows) > 1
    assert b"".join(row.ids for row in range_rows) == token_bytes[4 * 1000 : 4 * 6001]
    assert token_files.between(10**9, 10**10).collect() == []
    assert token_files.code.lengths.max() == 12
    assert (
        token_files.segments.selectExpr("sum(length(bits))").first()[0]
        < len(token_bytes) / 4
    )


def test_existing_files_are_not_overwritten(spark, folder, vocabulary):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, []), vocabulary, folder)


def test_empty_input_writes_empty_files(spark, vocabulary, tmp_path):
    token_files = write_token_files(documents(spark, []), vocabulary, str(tmp_path))
    assert token_files.documents().collect() == []
