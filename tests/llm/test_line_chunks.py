import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_extra_columns_kept,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import read_table_rows
from tillwise.llm import line_chunks
from tillwise.llm.jobs import deduplicated_lines
from tillwise.llm.line_chunks import remove_repeated_chunks


def lines(seed, num_lines: int) -> list[str]:
    return [generate_text((seed, i), 4) for i in range(num_lines)]


def run_line_dedup(spark, texts: list[list[str]]) -> list[list[str]]:
    rows = (
        remove_repeated_chunks(
            make_documents_df(spark, enumerate(map("\n".join, texts)))
        )
        .orderBy("doc_id")
        .collect()
    )
    deduped = [row.text.split("\n") if row.text else [] for row in rows]
    assert [row.removed_lines for row in rows] == [
        len(before) - len(after) for before, after in zip(texts, deduped)
    ]
    return deduped


def test_removes_duplicate_chunks_at_any_offset_and_keeps_first_occurrence(
    shuffling_spark,
):
    shared_lines = lines("shared", 30)
    texts = [
        lines(("before", i), i) + shared_lines + lines(("after", i), 3)
        for i in range(12)
    ]
    first, *rest, duplicate = run_line_dedup(shuffling_spark, [*texts, texts[3]])
    assert first == texts[0] and duplicate == []
    for before, after in zip(texts[1:], rest):
        assert [line for line in after if line not in shared_lines] == [
            line for line in before if line not in shared_lines
        ]
        assert not set(after) & set(shared_lines)


def test_blank_lines_between_paragraphs_do_not_affect_deduplication(spark):
    def interleave_blank_lines(text: list[str]) -> list[str]:
        return [line for paragraph in text for line in (paragraph, "")]

    texts = [
        lines(("before", i), 2) + lines("shared", 20) + lines(("after", i), 2)
        for i in range(3)
    ]
    texts.append(texts[0])
    deduped = run_line_dedup(spark, texts)
    assert deduped[-1] == [] and len(deduped[1]) < 12
    assert run_line_dedup(spark, list(map(interleave_blank_lines, texts))) == list(
        map(interleave_blank_lines, deduped)
    )


def test_preserves_every_distinct_line_when_chunks_overlap(spark):
    rng = random.Random(3)
    shared_lines = ["", " ", *lines("stock", 4)]
    texts = [
        rng.choices([*shared_lines, *lines(i, 2)], k=rng.randint(2, 40))
        for i in range(60)
    ]
    deduped = run_line_dedup(spark, texts)
    assert sum(map(len, deduped)) < sum(map(len, texts))
    assert {line for text in deduped for line in text} == {
        line for text in texts for line in text
    }


def test_preserves_single_line_duplicates_blank_lines_and_inexact_matches(spark):
    texts = [
        [*lines(i, 3), "Accept cookies", "", " ", "", *lines(-i, 3)]
        for i in range(1, 6)
    ]
    texts += [[line.upper() for line in texts[0]], [line + "\r" for line in texts[0]]]
    assert run_line_dedup(spark, texts) == texts


def test_resolves_hash_collisions_by_comparing_chunk_bytes(spark, monkeypatch):
    original_chunks = line_chunks._chunks
    monkeypatch.setattr(
        line_chunks,
        "_chunks",
        lambda *args: original_chunks(*args).withColumn("digest", F.lit(0)),
    )
    texts = [lines(1, 9), lines(2, 9), lines(1, 9)]
    assert run_line_dedup(spark, texts) == [*texts[:2], []]


def test_removes_duplicates_within_long_document(spark):
    unique_lines = [str(i) for i in range(60_000)]
    (deduped,) = run_line_dedup(spark, [unique_lines + unique_lines])
    assert (
        deduped[: len(unique_lines)] == unique_lines
        and len(deduped) < len(unique_lines) + 20
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (doc_id, text and text.replace(" ", "\n"))
            for doc_id, text in make_edge_case_rows()
        ],
    ],
    ids=len,
)
def test_edge_case_rows_and_empty_input_are_unchanged(spark, rows):
    result = remove_repeated_chunks(
        make_documents_df(spark, rows).withColumn("Removed_Lines", F.lit("old"))
    ).collect()
    assert sorted(((row.doc_id, row.text) for row in result), key=str) == sorted(
        rows, key=str
    )
    assert not any(row.removed_lines for row in result)
    assert_extra_columns_kept(result)


def test_tie_break_prefers_non_null_doc_id(spark):
    text = "\n".join(lines("text", 5))
    result = remove_repeated_chunks(
        make_documents_df(spark, [(None, text), (7, text)])
    ).collect()
    assert {row.doc_id: row.text for row in result} == {7: text, None: ""}


def brute_force_line_dedup(texts: list[list[str]], window_size: int) -> list[list[str]]:
    """Return each text's non-blank lines, dropping every previously seen sliding window of ``window_size`` lines."""
    seen, deduped = set(), []
    for text in texts:
        non_blank_lines = [line for line in text if line.strip()]
        keep_mask = [True] * len(non_blank_lines)
        for start in range(len(non_blank_lines) - window_size + 1):
            if (window := tuple(non_blank_lines[start : start + window_size])) in seen:
                keep_mask[start : start + window_size] = [False] * window_size
            seen.add(window)
        deduped.append(list(itertools.compress(non_blank_lines, keep_mask)))
    return deduped


def assert_approximates_brute_force(
    texts: list[list[str]], deduped: list[list[str]]
) -> None:
    """Assert that only lines in duplicate two-line windows were removed.

    At least 90% of those lines must be removed, including every line in a duplicate three-line window.
    """
    deduped, original = (
        [[line for line in text if line.strip()] for text in corpus]
        for corpus in (deduped, texts)
    )
    lower_bounds, upper_bounds = (
        brute_force_line_dedup(texts, window_size) for window_size in (2, 3)
    )
    assert all(
        set(lower) <= set(actual) <= set(upper)
        for lower, actual, upper in zip(lower_bounds, deduped, upper_bounds)
    )
    num_removed, num_removable = (
        sum(map(len, original)) - sum(map(len, remaining))
        for remaining in (deduped, lower_bounds)
    )
    assert num_removed >= 0.9 * num_removable > 0


def test_detects_injected_duplicate_blocks_of_varying_length(spark):
    blocks = [
        lines(("block", i), length) for i, length in enumerate([2, 3, 4, 6, 10] * 8)
    ]
    texts = [
        lines(("before", i), 1 + i % 7) + blocks[i % 40] + lines(("after", i), 3)
        for i in range(400)
    ]
    assert_approximates_brute_force(texts, run_line_dedup(spark, texts))


def test_job_removes_nearly_all_duplicate_lines(spark, sample_dir):
    result_df = deduplicated_lines(spark, sample_dir)
    assert result_df.columns == ["doc_id", "text", "removed_lines"]
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    )
    assert_approximates_brute_force(
        *(
            [row[1].split("\n") for row in rows]
            for rows in (docs, sorted(result_df.collect()))
        )
    )
