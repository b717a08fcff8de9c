import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_extra_columns_kept,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    substitute_words,
)
from tests.support import read_table_rows
from tillwise.llm import decontamination
from tillwise.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contaminated,
)
from tillwise.llm.jobs import benchmark_contamination
from tillwise.operators.joins import lookup


def run_contamination_check(spark, texts: list, items: list) -> list:
    benchmark_df = make_documents_df(spark, enumerate(items), key="item_id")
    return (
        flag_contaminated(make_documents_df(spark, enumerate(texts)), benchmark_df)
        .orderBy("doc_id")
        .collect()
    )


def brute_force_starts(text: list[str], item: list[str]) -> set[int]:
    padded_text, padded_item = (
        [pad] * 2 + words + [pad] * 2 for words, pad in ((text, "<"), (item, ">"))
    )
    return {
        max(start - 2, 0)
        for start, item_start in itertools.product(
            range(len(padded_text)), range(len(padded_item))
        )
        if sum(
            a == b
            for a, b in zip(
                padded_text[start : start + 13],
                padded_item[item_start : item_start + 13],
            )
        )
        >= 11
    }


def test_tolerates_any_two_substitutions_but_not_three(spark):
    item = generate_text("item", 13)
    substitutions = [
        *itertools.combinations(range(13), 2),
        (0, 1, 2),
        (10, 11, 12),
        (0, 11, 12),
        (3, 6, 9),
    ]
    texts = [
        f"{generate_text(positions, 20)} {substitute_words(item, *positions)} {generate_text(positions[::-1], 20)}"
        for positions in substitutions
    ]
    assert [
        row.contaminated for row in run_contamination_check(spark, texts, [item])
    ] == [len(positions) == 2 for positions in substitutions]


@pytest.mark.parametrize("contexts_per_seed", [0, 1, 16])
def test_overlaps_match_brute_force_on_small_vocabulary(
    shuffling_spark, monkeypatch, contexts_per_seed
):
    monkeypatch.setattr(decontamination, "_CONTEXTS_PER_SEED", contexts_per_seed)
    rng = random.Random(4)
    texts, items = (
        [rng.choices("abc", [4, 2, 1], k=rng.randint(11, 40)) for _ in range(count)]
        for count in (60, 6)
    )
    result = run_contamination_check(
        shuffling_spark,
        *([" ".join(words) for words in corpus] for corpus in (texts, items)),
    )
    for text, row in zip(texts, result):
        starts_per_item = [brute_force_starts(text, item) for item in items]
        assert row.overlap_starts == sorted(set().union(*starts_per_item))
        assert row.item_id == next(
            (item_id for item_id, starts in enumerate(starts_per_item) if starts), None
        )
    assert 5 < sum(row.contaminated for row in result) < 55


def test_handles_case_punctuation_cjk_and_short_items(spark):
    items = [
        generate_text("long", 20),
        generate_text("short", 8),
        generate_text("tiny", 4),
        "今天的天气非常好我们一起去公园散步吧",
        None,
        "",
    ]
    texts = [
        items[0].upper().replace(" ", ",\n"),
        f"so {items[1]} too",
        substitute_words(items[1], 7),
        f"so {items[2]} too",
        "他说今天的天气非常好，我们一起去花园散步吧。",
    ]
    assert [row.item_id for row in run_contamination_check(spark, texts, items)] == [
        0,
        1,
        None,
        2,
        3,
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    words = generate_text("item", 14).split()
    docs_df = make_documents_df(
        spark, [(1, " ".join(words[:7])), (2, " ".join(words[7:]))], partitions=1
    )
    assert (
        drop_contaminated(
            docs_df, make_documents_df(spark, [(1, " ".join(words))], key="item_id")
        ).count()
        == 2
    )


def test_drops_only_contaminated_edge_case_rows(spark):
    rows = make_edge_case_rows()
    contaminated_rows = [rows[4], rows[6], rows[-1]]
    benchmark_df = make_documents_df(
        spark, [(None, text[-150:]) for _, text in contaminated_rows * 2], key="item_id"
    )
    result = drop_contaminated(make_documents_df(spark, rows), benchmark_df).collect()
    assert sorted(((row.doc_id, row.text) for row in result), key=str) == [
        row for row in rows if row not in contaminated_rows
    ]
    assert_extra_columns_kept(result)


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert run_contamination_check(spark, [], [generate_text("item", 20)]) == []
    assert [
        row.contaminated
        for row in run_contamination_check(spark, [generate_text("text", 20), None], [])
    ] == [False, False]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=["1111111"])


def test_short_items_require_exact_match(spark):
    items = [generate_text(("short", length), length) for length in range(1, 12)]
    snippets = items + [substitute_words(item, 0) for item in items]
    result = run_contamination_check(
        spark, [f"one two {snippet} three" for snippet in snippets], items
    )
    assert [row.item_id for row in result] == [*range(11), *[None] * 11]
    assert all(row.overlap_starts == [2] for row in result[:10])


def test_join_output_scales_linearly_when_items_and_documents_share_a_prefix(
    spark, monkeypatch
):
    joined_dfs = []
    monkeypatch.setattr(
        decontamination,
        "lookup",
        lambda *args, **kwargs: joined_dfs.append(lookup(*args, **kwargs))
        or joined_dfs[-1],
    )

    def count_joined_rows(num_docs: int) -> int:
        joined_dfs.clear()
        items, texts = (
            [
                f"Which of the following statements is true? {generate_text((side, i), 9)}"
                for i in range(num_docs)
            ]
            for side in ("item", "text")
        )
        texts[::100] = [substitute_words(item, 7, 10, 13, 14) for item in items[::100]]
        expected = [i if i % 100 == 0 else None for i in range(num_docs)]
        assert [
            row.item_id for row in run_contamination_check(spark, texts, items)
        ] == expected
        return sum(df.count() for df in joined_dfs)

    assert count_joined_rows(2000) <= 4.5 * count_joined_rows(500)


def test_finds_all_overlaps_in_multi_window_text_and_overwrites_existing_columns(spark):
    item = generate_text("item", 13)
    filler = generate_text("filler", 7)
    docs_df = make_documents_df(
        spark, [(1, f"{filler} {substitute_words(item, 0, 12)} " * 15_000)]
    )
    existing_columns = dict.fromkeys(
        ["Contaminated", "item_id", "overlap_starts"], F.lit("old")
    )
    (row,) = flag_contaminated(
        docs_df.withColumns(existing_columns),
        make_documents_df(spark, [(7, item)], key="item_id"),
    ).collect()
    assert (row.contaminated, row.item_id) == (True, 7)
    assert row.overlap_starts == [
        20 * i + start for i in range(15_000) for start in (6, 7, 8)
    ]


def test_job_flags_documents_containing_benchmark_items(spark, sample_dir):
    result_df = benchmark_contamination(spark, sample_dir)
    assert result_df.columns == ["doc_id", "contaminated", "item_id", "overlap_starts"]
    docs, items = (
        read_table_rows(sample_dir, name) for name in ("documents", "benchmark")
    )
    exact_match_ids = {
        doc["doc_id"]
        for doc in docs
        if any(item["text"] in doc["text"] for item in items)
    }
    flagged_ids = {row.doc_id for row in result_df.filter("contaminated").collect()}
    assert (
        result_df.count() == len(docs)
        and exact_match_ids <= flagged_ids
        and 0 < len(flagged_ids) < 0.1 * len(docs)
    )
