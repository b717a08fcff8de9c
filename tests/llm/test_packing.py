import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    token_ids,
)
from tillwise.llm.jobs import END_ID, TOKENIZER
from tillwise.llm.packing import (
    PackedSequence,
    Piece,
    build_balanced_steps,
    pack_documents,
    pack_pool,
)
from tillwise.llm.tokens import tokenizer_file


def pack_lengths(lengths: list[int], tiers: list[int]) -> list[PackedSequence]:
    return list(
        pack_pool(
            [Piece(doc_id, b"", 0, length) for doc_id, length in enumerate(lengths)],
            tiers,
        )
    )


def run_packing(docs_df, **kwargs):
    return (
        pack_documents(docs_df, tokenizer_file(TOKENIZER), END_ID, **kwargs)
        .orderBy("sequence_id", "offset")
        .collect()
    )


def test_fills_gaps_in_long_sequences_from_shorter_tiers():
    layout = [
        (tier, [(piece.doc_id, piece.length) for piece in pieces])
        for tier, pieces in pack_lengths([27, 5, 6, 2, 4], [4, 8, 16])
    ]
    assert layout == [
        (16, [(0, 16)]),
        (16, [(0, 11), (1, 5)]),
        (8, [(2, 6), (3, 2)]),
        (4, [(4, 4)]),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70), max_size=40))
def test_pack_pool_preserves_all_tokens_and_pads_only_last_sequence(lengths):
    sequences = pack_lengths(lengths, [4, 8, 32])
    packed_positions = [
        (p.doc_id, pos)
        for _, pieces in sequences
        for p in pieces
        for pos in range(p.start, p.start + p.length)
    ]
    assert sorted(packed_positions) == [
        (doc_id, pos) for doc_id, length in enumerate(lengths) for pos in range(length)
    ]
    padding = [
        tier - sum(piece.length for piece in pieces) for tier, pieces in sequences
    ]
    assert not any(padding[:-1]) and 0 <= sum(padding) < 4


def test_steps_group_sequences_by_attention_cost_across_pools():
    def make_sequence(*lengths):
        return PackedSequence(4, [Piece(0, b"", 0, length) for length in lengths])

    pools = [
        [make_sequence(4), make_sequence(1, 1, 2), make_sequence(4)],
        [make_sequence(2, 1, 1)],
        [make_sequence(3, 1)],
    ]
    costs = [
        [sequence.attention_cost() for sequence in step]
        for step in build_balanced_steps(pools, step_tokens=8)
    ]
    assert costs == [[16, 16], [6, 6], [10]]


def test_every_token_is_packed_exactly_once(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_text(doc_id, int(rng.lognormvariate(4, 1))))
        for doc_id in range(400)
    ] + make_edge_case_rows()
    pieces = run_packing(
        make_documents_df(spark, rows), step_tokens=4096, pool_tokens=50_000, shards=3
    )

    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, pos, token)
        for piece in pieces
        for pos, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    tokenized_docs = [(doc_id, token_ids(text)) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), pos, token)
        for doc_id, ids in tokenized_docs
        for pos, token in enumerate(ids)
    )

    step_tiers, padding = defaultdict(list), 0
    for _, sequence_pieces in itertools.groupby(
        pieces, lambda piece: piece.sequence_id
    ):
        sequence_pieces = list(sequence_pieces)
        offsets = list(
            itertools.accumulate((piece.length for piece in sequence_pieces), initial=0)
        )
        assert [piece.offset for piece in sequence_pieces] == offsets[:-1] and offsets[
            -1
        ] <= sequence_pieces[0].tier
        padding += sequence_pieces[0].tier - offsets[-1]
        step_tiers[sequence_pieces[0].step_id].append(sequence_pieces[0].tier)
    assert padding < 0.005 * packed_tokens.total()
    assert {piece.tier for piece in pieces} == {256, 512, 1024, 2048}
    assert all(len(set(tiers)) == 1 for tiers in step_tiers.values())
    assert sum(sum(tiers) != 4096 for tiers in step_tiers.values()) <= 3 * 4


def test_packing_is_independent_of_input_order_and_partitioning(spark):
    rows = [(i % 40, generate_text(i, 90)) for i in range(60)]
    assert run_packing(
        make_documents_df(spark, rows, partitions=1), shards=2
    ) == run_packing(make_documents_df(spark, rows[::-1], partitions=5), shards=2)


def test_empty_input_produces_no_pieces(spark):
    assert run_packing(make_documents_df(spark, [])) == []


def test_rejects_step_size_not_divisible_by_sequence_length(spark):
    with pytest.raises(ValueError, match="whole sequences"):
        run_packing(make_documents_df(spark, []), step_tokens=3000)
