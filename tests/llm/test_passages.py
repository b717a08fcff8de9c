import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_extra_columns_kept,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    brute_force_components,
    substitute_words,
)
from tests.support import read_table_rows
from tillwise.llm.jobs import deduplicated_passages
from tillwise.llm.passages import PassageRule, remove_repeated_passages


def run_passage_dedup(spark, texts: list[str], **options) -> list:
    return (
        remove_repeated_passages(make_documents_df(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )


def jaccard(*texts: str) -> float:
    left, right = (
        {tuple(words[start : start + 5]) for start in range(len(words) - 4)}
        for words in map(str.split, texts)
    )
    return len(left & right) / len(left | right)


def test_lsh_banding_meets_target_recall():
    assert PassageRule().banding() == (12, 5)
    bands, rows = PassageRule(similarity=0.9, recall=0.9999).banding()
    assert 1 - (1 - 0.9**rows) ** bands >= 0.9999 and bands * rows <= 64


def test_paragraph_clusters_match_brute_force(shuffling_spark):
    """Excerpts span whole paragraphs here, so only LSH banding can match non-identical paragraphs."""
    rng = random.Random(6)
    base_texts = [generate_text(seed, 60) for seed in range(8)]
    texts = [
        substitute_words(
            rng.choice(base_texts[:1] * 4 + base_texts),
            *rng.sample(range(60), rng.randint(0, 3)),
        )
        for _ in range(150)
    ]
    rule = PassageRule(min_words=60, excerpt_words=60, recall=0.999999)
    component_ids = brute_force_components(
        texts, lambda left, right: jaccard(left, right) >= 0.8
    )

    result = run_passage_dedup(shuffling_spark, texts, rule=rule, block_size=5)
    assert [row.text for row in result] == [
        text if component_ids[doc_id] == doc_id else ""
        for doc_id, text in enumerate(texts)
    ]
    assert [
        min(row.source_doc_ids, default=row.doc_id) for row in result
    ] == component_ids
    assert 30 < len(set(component_ids)) < 120


def test_removes_near_duplicates_regardless_of_line_breaks(spark):
    """Every unchanged word sequence is shorter than an excerpt, so only LSH banding can find the duplicates."""

    def wrap_text(text: str, width: int, line_break: str = "\n") -> str:
        words = text.split()
        return line_break.join(
            " ".join(words[start : start + width])
            for start in range(0, len(words), width)
        )

    passage = generate_text("wrapped", 60)
    before = generate_text("before", 20)
    after = generate_text("after", 20)
    long_line = generate_text("line", 50)
    near_duplicate = substitute_words(passage, 30)
    texts = [
        wrap_text(passage, 10),
        wrap_text(near_duplicate, 7),
        wrap_text(near_duplicate, 20, "\n\n"),
        near_duplicate,
        f"{before}\n\n{wrap_text(near_duplicate, 12)}\n\n{after}",
        f"{long_line}\n{wrap_text(near_duplicate, 1)}",
    ]
    expected = [texts[0], "", "", "", f"{before}\n\n\n{after}", f"{long_line}\n"]
    assert [row.text for row in run_passage_dedup(spark, texts)] == expected


def test_removes_embedded_passage_at_exact_word_boundaries(spark):
    passages = [generate_text(length, length) for length in (50, 51, 64, 200)]
    contexts = [
        (
            generate_text(("before", doc_id), doc_id * 3),
            generate_text(("after", doc_id), 200 - doc_id),
        )
        for doc_id in range(40)
    ]
    # Vary the line breaks between copies.
    embedded = [
        passages[doc_id % 4].replace(" ", "\n", doc_id % 3) for doc_id in range(40)
    ]
    texts = [
        f"{before} {passage}. {after}"
        for (before, after), passage in zip(contexts, embedded)
    ]
    for doc_id, row in enumerate(run_passage_dedup(spark, texts)):
        if doc_id < 4:
            assert (row.text, row.removed_words, row.removed_spans) == (
                texts[doc_id],
                0,
                [],
            )
        else:
            assert (row.text, row.source_doc_ids[0]) == (
                " ".join(contexts[doc_id]),
                doc_id % 4,
            )
            assert set(row.source_doc_ids) <= set(range(doc_id % 4, doc_id, 4))
            assert [texts[doc_id][start:end] for start, end in row.removed_spans] == [
                f"{embedded[doc_id]}. "
            ]


def test_removes_duplicates_but_keeps_short_repeats_and_adjacent_lines(spark):
    paragraph = generate_text("paragraph", 55)
    short_text = generate_text("short", 31)
    texts = [
        f"😀 Héading\n{paragraph}.\n{short_text}\nmiddle\n{paragraph.upper()}!\nend",
        f"other\n{substitute_words(paragraph, 27)}\nlines {short_text} too",
        generate_text("copied", 300),
        generate_text("copied", 300),
    ]
    expected = [
        f"😀 Héading\n{paragraph}.\n{short_text}\nmiddle\nend",
        f"other\nlines {short_text} too",
        texts[2],
        "",
    ]
    assert [row.text for row in run_passage_dedup(spark, texts)] == expected


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=len)
def test_edge_case_rows_and_empty_input_are_unchanged(spark, rows):
    stale_columns = dict.fromkeys(
        ["Removed_Words", "removed_spans", "source_doc_ids"], F.lit("old")
    )
    result = remove_repeated_passages(
        make_documents_df(spark, rows).withColumns(stale_columns)
    ).collect()
    assert sorted(((row.doc_id, row.text) for row in result), key=str) == sorted(
        rows, key=str
    )
    assert not any(row.removed_words for row in result)
    assert_extra_columns_kept(result)


def brute_force_passage_dedup(texts: list[str]) -> list[list[str]]:
    """Return each text's words that are not covered by a previously seen 50-gram, checking every 50-gram."""
    seen, retained_words = set(), []
    for words in (re.findall(r"[^\W_]+", text.lower()) for text in texts):
        duplicate_positions = set()
        for start in range(len(words) - 49):
            if (ngram := tuple(words[start : start + 50])) in seen:
                duplicate_positions.update(range(start, start + 50))
            seen.add(ngram)
        retained_words.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
    return retained_words


def test_default_rule_matches_brute_force_on_overlapping_quotes(shuffling_spark):
    rng = random.Random(8)
    source_words = generate_text("source", 700).split()

    def sample_quote() -> str:
        start = rng.randrange(620)
        return " ".join(source_words[start : start + rng.randint(30, 80)])

    texts = [
        " ".join(
            [
                generate_text(seed, 60),
                sample_quote(),
                generate_text(-seed, 60),
                sample_quote(),
            ]
        )
        for seed in range(1, 60)
    ]
    assert [
        row.text.split() for row in run_passage_dedup(shuffling_spark, texts)
    ] == brute_force_passage_dedup(texts)


def test_keeps_new_lines_removes_embedded_near_duplicates_and_respects_min_words(spark):
    def generate_lines(seed: str, count: int) -> list[str]:
        return [generate_text((seed, line_no), 10) for line_no in range(count)]

    copied = generate_lines("copied", 100)
    block = generate_lines("block", 6)
    short_text = generate_text("short", 49)
    edited = [*block[:3], substitute_words(block[3], 0), *block[4:]]
    texts = [
        copied,
        copied[:50]
        + generate_lines("inserted", 1)
        + copied[50:]
        + generate_lines("new", 19),
        generate_lines("a", 9) + block + generate_lines("b", 9),
        generate_lines("c", 7) + edited + generate_lines("d", 8),
        *(
            [short_text],
            [short_text],
            [generate_text("e", 80), short_text, generate_text("f", 80)],
        ),
    ]
    expected = [
        texts[0],
        generate_lines("inserted", 1) + generate_lines("new", 19),
        texts[2],
        generate_lines("c", 7) + generate_lines("d", 8),
        *texts[4:],
    ]
    assert [
        row.text.split("\n")
        for row in run_passage_dedup(spark, list(map("\n".join, texts)))
    ] == expected


def test_removes_entire_duplicate_spanning_multiple_windows(spark):
    long_text = "\n".join(
        generate_text(("line", line_no), 500) for line_no in range(300)
    )
    result = run_passage_dedup(
        spark, [long_text, f"{generate_text('start', 333)} {long_text}\nend"]
    )
    assert [row.text for row in result] == [
        long_text,
        f"{generate_text('start', 333)} \nend",
    ]


def test_job_removes_all_duplicates_with_few_false_positives(spark, sample_dir):
    result_df = deduplicated_passages(spark, sample_dir)
    assert result_df.columns == [
        "doc_id",
        "text",
        "removed_words",
        "removed_spans",
        "source_doc_ids",
    ]
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    )
    max_word_counts = list(
        map(len, brute_force_passage_dedup([text for _, text in docs]))
    )
    word_counts = [
        len(re.findall(r"[^\W_]+", row.text)) for row in sorted(result_df.collect())
    ]
    assert all(
        count <= limit
        for count, limit in zip(word_counts, max_word_counts, strict=True)
    ) and sum(word_counts) > 0.97 * sum(max_word_counts)
