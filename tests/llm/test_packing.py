import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitwall.llm.packing import (
    AttentionCost,
    assemble_sequences,
    balance_chunks,
    pack_documents,
)
from pitwall.llm.queries import training_pieces
from pitwall.llm.tokenizing import ID_DTYPE, Vocabulary
from pitwall.sources.scratch import stage
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_docs,
    generate_prose,
)

CAPACITY = 128
COST = AttentionCost(linear=1, quadratic=1)
ROWS = [
    *((i, generate_prose(i, 7 * (i % 20))) for i in range(150)),
    *make_edge_case_docs(),
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.json", end_id=0)


@pytest.fixture(scope="module")
def pieces(spark, vocabulary):
    return stage(
        pack_documents(documents(spark, ROWS), vocabulary, CAPACITY, COST, 80_000)
    )


def reference_balanced_packing(lengths: list[int], capacity: int) -> list[tuple]:
    n_sequences = -(-sum(lengths) // capacity)
    used_tokens = [0] * n_sequences
    costs = [0] * n_sequences
    placements = []
    pending = [(length, chunk, 0) for chunk, length in enumerate(lengths)]
    while pending:
        pending.sort(key=lambda entry: (-entry[0], entry[1]))
        length, chunk, chunk_offset = pending.pop(0)
        n_tokens = min(length, capacity - min(used_tokens))
        candidates = [
            sequence
            for sequence in range(n_sequences)
            if used_tokens[sequence] + n_tokens <= capacity
        ]
        target = min(candidates, key=costs.__getitem__)
        placements.append((target, used_tokens[target], chunk, chunk_offset, n_tokens))
        used_tokens[target] += n_tokens
        costs[target] += COST(n_tokens)
        if n_tokens < length:
            pending.append((length - n_tokens, chunk, chunk_offset + n_tokens))
    return placements


@given(st.lists(st.integers(1, 16), max_size=40))
def test_assigns_each_chunk_to_lowest_cost_sequence_with_capacity(lengths):
    assert list(balance_chunks(lengths, 16, COST)) == reference_balanced_packing(
        lengths, 16
    )


def test_selects_sequence_by_cost_not_length():
    # After three chunks, sequence 0 holds 7 tokens at cost 56 and sequence 1 holds 8 at cost 40.
    assert [
        placement.sequence for placement in balance_chunks([7, 4, 4, 2], 10, COST)
    ] == [0, 1, 1, 1]


def test_every_token_is_packed_exactly_once(pieces, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = Counter()
    for doc_id, text in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces.collect()
        for token in enumerate(np.frombuffer(piece.ids, ID_DTYPE).tolist(), piece.start)
    )


def test_sequences_are_contiguous_with_bounded_padding(pieces, vocabulary):
    ids_by_sequence = defaultdict(bytes)
    for piece in pieces.orderBy("offset").collect():
        assert (4 * piece.offset, 4 * piece.length) == (
            len(ids_by_sequence[piece.sequence_id]),
            len(piece.ids),
        )
        ids_by_sequence[piece.sequence_id] += piece.ids
    padding = [CAPACITY - len(ids) // 4 for ids in ids_by_sequence.values()]
    assert min(padding) >= 0
    assert sum(padding) < 3 * CAPACITY
    assembled = assemble_sequences(pieces, vocabulary, CAPACITY).select(
        "sequence_id", "ids"
    )
    padded = {
        sequence_id: ids.ljust(4 * CAPACITY, b"\0")
        for sequence_id, ids in ids_by_sequence.items()
    }
    assert dict(assembled.collect()) == padded


def test_packing_is_independent_of_partitioning_and_row_order(
    spark, pieces, vocabulary
):
    docs = documents(spark, ROWS[::-1]).repartition(2)
    repacked = pack_documents(docs, vocabulary, CAPACITY, COST, 80_000)
    assert to_multiset(repacked, "*") == to_multiset(pieces, "*")


def test_checksum_uses_32_bit_token_ids(spark):
    piece = training_pieces(documents(spark, [(1, "Hello")])).first()
    assert piece.ids_crc32 == zlib.crc32(np.array([15496, 0], "<u4"))


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).collect() == []
