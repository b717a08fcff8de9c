"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_extra_columns_kept,
    query_corpus,
    make_documents_df,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, read_table_rows
from tillwise.llm.automata import compile_patterns
from tillwise.llm.jobs import SECRET_COUNTS_SQL, scanned_secrets
from tillwise.llm.secret_scan import BASE_RULES, RULES, SecretRule, find_secrets


def backtracked(text: str | None, rules=RULES) -> list[tuple]:
    """Return the expected secrets by applying each rule with Python's backtracking regex engine."""
    secrets = [
        (rule.kind, *match.span(), match.start("value"))
        for rule in rules
        for match in re.finditer(
            f"(?:{rule.lead})(?P<value>{rule.value})", text or "", re.ASCII
        )
        if len(match["value"].encode()) >= rule.min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def run_secret_scan(spark, texts: list, rules=RULES) -> list[list[tuple]]:
    rows = (
        find_secrets(make_documents_df(spark, enumerate(texts)), rules)
        .select("doc_id", "secrets")
        .collect()
    )
    return [list(map(tuple, secrets)) for _, secrets in sorted(rows)]


def test_automaton_accepts_exactly_at_match_end_positions():
    patterns = ["a(b|ca)*c", "(?i:ab){2,3}", "[^a]c?a+", "b.{2}(a|)c"]
    text = "".join(random.Random(0).choices("abcAB\n", [4, 4, 4, 1, 1, 1], k=1500))
    automaton = compile_patterns(patterns, anywhere=True)
    accept_masks = automaton.accepts[
        automaton.states_after(np.frombuffer(text.encode(), np.uint8))
    ]
    for index, pattern in enumerate(patterns):
        suffix_regex = re.compile(rf"(?:{pattern})\Z")
        assert list(accept_masks >> index & 1) == [
            bool(suffix_regex.search(text, 0, end + 1)) for end in range(len(text))
        ]


def test_automaton_is_minimal():
    assert len(compile_patterns(["abb"], anywhere=True).moves) == 4
    assert (
        len(compile_patterns(["(aa)+|a(aa)*|aaa"]).moves)
        == len(compile_patterns(["a+"]).moves)
        == 3
    )


@pytest.mark.parametrize(
    "pattern", ["a*", r"\bkey", "a+?", "(?=a)a", r"(a)\1", "a[ab]{20}"]
)
def test_rejects_unsupported_or_overly_complex_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern], anywhere=True)


def test_scan_matches_backtracking_regex_on_dense_fragments(spark):
    fragments = [
        *"token TOKEN passwd Secret api_key apikey toKen = = : \" ' AKIA 0A1B2C3D 0123456789ab é 😀 . @".split(),
        *(
            " ",
            " ",
            "\n",
            "x",
            "Bearer ",
            "ghp_",
            "://me:",
            "-----BEGIN PRIVATE KEY-----",
        ),
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(900))) for _ in range(1500)]
    expected = list(map(backtracked, texts))
    assert run_secret_scan(spark, texts) == expected
    assert {kind for kind, *_ in itertools.chain(*expected)} == {
        rule.kind for rule in RULES
    }


def test_discarded_match_consumes_input_and_matches_do_not_span_documents(spark):
    texts = [
        "token=token:abcdefg",
        "é token = 'abcdef'",
        "token=abcde",
        "f" * 23,
        "f" * 23,
        f"secret:{'f' * 24}",
    ]
    assert run_secret_scan(spark, texts) == [
        [],
        [("assign", 2, 17, 11)],
        [],
        [],
        [],
        [("assign", 0, 31, 7), ("hex", 7, 31, 7)],
    ]


def test_prefers_leftmost_match_over_earliest_ending_match(spark):
    assert run_secret_scan(spark, ["abcd bc"], [SecretRule("own", "", "abcd|bc")]) == [
        [("own", 0, 4, 0), ("own", 5, 7, 5)]
    ]


@pytest.mark.parametrize(
    "lead, value", [("a+", "a+b"), ("(?:ab)?", "[ab]+c"), ("a[ab]*", "ba|c")]
)
def test_value_starts_after_longest_prefix_that_allows_a_match(spark, lead, value):
    rng = random.Random(3)
    rules = [SecretRule("own", lead, value, 2)]
    texts = [
        " ".join(rng.choices(["aaab", "abc", "ababc", "abba", "aac", "bc", "ab"], k=9))
        for _ in range(50)
    ]
    assert run_secret_scan(spark, texts, rules) == [
        backtracked(text, rules) for text in texts
    ]


def test_scan_avoids_catastrophic_backtracking(spark):
    rule = SecretRule("own", "(?:a|aa)+b|a+", "c")
    assert run_secret_scan(spark, ["a" * 5000 + "c"], [rule]) == [
        [("own", 0, 5001, 5000)]
    ]


def test_matches_span_lane_and_window_boundaries_in_long_text(spark):
    text = (
        "é" * (2**20 - 5000)
        + "token=" * 5000
        + " "
        + "0" * 100_000
        + " words" * 10**6
        + " AKIA"
        + "Z" * 16
    )
    assert run_secret_scan(spark, [text]) == [backtracked(text)]


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=len)
def test_edge_case_rows_and_empty_input_have_no_secrets(spark, rows):
    result = find_secrets(
        make_documents_df(spark, rows).withColumn("Secrets", F.lit("old"))
    ).collect()
    assert [row.secrets for row in result] == [[]] * len(rows)
    assert_extra_columns_kept(result)


def test_job_returns_secret_spans_counts_and_digests(spark, sample_dir):
    def format_spans(text: str, rules) -> str:
        return ",".join(
            f"{kind}:{start}:{end}" for kind, start, end, _ in backtracked(text, rules)
        )

    rows = scanned_secrets(spark, sample_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        query_corpus(sample_dir, "documents", SECRET_COUNTS_SQL),
    )
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_dir, "documents")
    }
    for row in rows:
        assert (
            row.base_sha256
            == hashlib.sha256(
                format_spans(texts[row.doc_id], BASE_RULES).encode()
            ).hexdigest()
        )
        assert row.spans == format_spans(texts[row.doc_id], RULES)
    assert any(row.n_assign for row in rows)
