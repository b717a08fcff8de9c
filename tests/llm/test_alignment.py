import functools
import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    assert_extra_columns_kept,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, read_table_rows
from tillwise.llm.alignment import (
    align_tokens,
    find_shared_boundaries,
    with_link_scores,
)
from tillwise.llm.jobs import ALIGNED_TOKENIZERS, aligned_tokenizations
from tillwise.llm.token_bytes import ByteTokenizer, pretokenize
from tillwise.llm.tokens import tokenizer_file


@functools.cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_path, b_path = map(tokenizer_file, ALIGNED_TOKENIZERS)
    a_tokenizer = Tokenizer.from_file(a_path)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=b_path)


def groups_of(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Encode the full text with both tokenizers and pair the token groups between shared byte boundaries."""
    if not text or "▁" in text:
        return []
    a_tokenizer, b_tokenizer = tokenizers()
    a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b_tokenizer.encode(text)
    a_ends = list(
        itertools.accumulate(len(a_tokenizer.id_to_token(token)) for token in a_ids)
    )
    b_sizes = (
        (
            1
            if b_tokenizer.is_byte(token)
            else len(b_tokenizer.id_to_piece(token).replace("▁", " ").encode())
        )
        for token in b_ids
    )
    b_ends = list(itertools.accumulate(b_sizes))
    shared_boundaries = set(a_ends) & set(b_ends)

    def split_at_boundaries(ids: list[int], ends: list[int]) -> list[list[int]]:
        bounds = [0, *(i + 1 for i, end in enumerate(ends) if end in shared_boundaries)]
        return [ids[start:end] for start, end in itertools.pairwise(bounds)]

    return list(
        zip(
            split_at_boundaries(a_ids, a_ends),
            split_at_boundaries(b_ids, b_ends),
            strict=True,
        )
    )


def brute_force_alignments(texts: list) -> list[tuple]:
    """Return each text's expected counts (A tokens, B tokens, groups, links), two link scores, groups and links."""
    groups_per_text = list(map(groups_of, texts))
    links_per_text = [
        Counter(pair for group in groups for pair in itertools.product(*group))
        for groups in groups_per_text
    ]
    pair_counts = Counter(pair for links in links_per_text for pair in links)
    max_counts = Counter()
    for (a_id, _), count in pair_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                occurrences
                for pair, occurrences in links.items()
                if pair_counts[pair] == max_counts[pair[0]]
            ),
            sum(occurrences * pair_counts[pair] for pair, occurrences in links.items()),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
            sorted((*pair, occurrences) for pair, occurrences in links.items()),
        )
        for groups, links in zip(groups_per_text, links_per_text)
    ]


def run_alignment(docs_df):
    return align_tokens(docs_df, *map(tokenizer_file, ALIGNED_TOKENIZERS))


def assert_matches_brute_force(rows: list) -> None:
    for row, expected in zip(rows, brute_force_alignments([row.text for row in rows])):
        *counts, groups, links = row.alignment
        assert (
            *counts,
            row.n_best,
            row.count_sum,
            groups,
            list(map(tuple, links)),
        ) == expected, row.text


def test_finds_all_shared_boundaries_at_any_density():
    rng = np.random.default_rng(0)
    for density in (0.02, 0.1, 0.5, 0.95, 1):
        text_ends = np.append(np.unique(rng.integers(1, 5000, 6)), 5000)
        a_ends, b_ends = (
            np.union1d(np.flatnonzero(rng.random(5000) < density) + 1, text_ends)
            for _ in "AB"
        )
        shared_boundaries = find_shared_boundaries(
            a_ends, b_ends, np.searchsorted(a_ends, text_ends)
        )
        assert list(a_ends[shared_boundaries]) == list(np.intersect1d(a_ends, b_ends))


def test_both_tokenizers_support_splitting_on_spaces_and_newlines():
    assert all(
        ByteTokenizer(tokenizer_file(name)).word_openers == set(b" \n")
        for name in ALIGNED_TOKENIZERS
    )


def test_long_text_without_spaces_is_pretokenized_by_line_and_matches_brute_force(
    spark,
):
    rng = random.Random(3)
    chars = [*map(chr, range(0x4E00, 0x4E80)), *"，。かなa1"]
    line_endings = ["\n", "\n", "\n\n", "\r\n", "\n\n\n", "\t\n", "\u3000\n"]
    text = "".join(
        "".join(rng.choices(chars, k=40)) + rng.choice(line_endings)
        for _ in range(2500)
    )
    pretokens, _ = pretokenize(pa.array([text.encode()]), b" \n")
    assert max(map(len, pretokens.to_pylist())) < 1000
    assert_matches_brute_force(
        with_link_scores(run_alignment(make_documents_df(spark, [(1, text)]))).collect()
    )


def test_edge_case_texts_match_brute_force_when_most_pairs_are_shuffled(
    shuffling_spark,
):
    fragments = [
        *"the tokenization It 's 12 345 é ß 漢字 かな 😀 ... <s> </s> <unk> <0x41> <|endoftext|> ﬁ ́ �".split(),
        *(
            " ",
            " ",
            " ",
            " ",
            "  ",
            "\n",
            "\r\n",
            "\t",
            "\x00",
            "\x1c",
            "\x85",
            "\xa0",
            " ",
            "　",
            " ",
        ),
    ]
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)
    ] + ["a ▁ b"]
    scored_df = with_link_scores(
        run_alignment(make_documents_df(shuffling_spark, enumerate(texts))),
        broadcast_pairs=20,
    )
    assert_matches_brute_force(scored_df.collect())


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [*make_edge_case_rows(), (1, generate_text("windows", 140_000))]],
    ids=len,
)
def test_handles_edge_case_rows_and_empty_input(spark, rows):
    docs_df = make_documents_df(spark, rows).withColumns(
        dict.fromkeys(["Alignment", "n_best", "row_no"], F.lit("own"))
    )
    result = with_link_scores(run_alignment(docs_df)).collect()
    assert len(result) == len(rows) and all(row.row_no == "own" for row in result)
    assert_matches_brute_force(result)
    assert_extra_columns_kept(result)


def test_aggregates_links_for_long_span_without_shared_boundaries(spark):
    text = "er" * 50_000
    (row,) = run_alignment(make_documents_df(spark, [(1, text)])).collect()
    assert row.alignment.n_links == sum(
        len(a_ids) * len(b_ids) for a_ids, b_ids in groups_of(text)
    )
    assert (
        sum(link.times for link in row.alignment.links) == row.alignment.n_links > 10**8
    )


def test_job_matches_brute_force(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            *metrics,
            groups and hashlib.sha256(groups.encode()).hexdigest(),
        )
        for doc, (*metrics, groups, _) in zip(
            docs, brute_force_alignments([doc["text"] for doc in docs])
        )
    ]
    assert_same_rows(aligned_tokenizations(spark, sample_dir).collect(), expected)
