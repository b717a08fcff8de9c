import itertools
import math
import random

import numpy as np
import pytest

from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    words,
)
from tillwise.llm.corpus import read_table
from tillwise.llm.jobs import toxicity_scores
from tillwise.llm.label_model import fit_label_model
from tillwise.llm.toxicity import fit_toxicity_model


def train_and_score(
    spark, rows: list[tuple], labels: list[tuple], eval_texts: list, **options
) -> list[float]:
    model = fit_toxicity_model(
        make_documents_df(spark, rows),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        **options,
    )
    return [
        row[1]
        for row in make_documents_df(spark, enumerate(eval_texts))
        .select("doc_id", model.score())
        .orderBy("doc_id")
        .collect()
    ]


def generate_comment(seed, *toxic_terms: str) -> str:
    """Generate text from a small shared vocabulary and append the given terms, which are synthetic test data."""
    return " ".join(
        [*random.Random(seed).choices(words("common", 100), k=40), *toxic_terms]
    )


def test_label_model_recovers_accuracies_and_discounts_correlated_votes():
    rng = np.random.default_rng(0)
    true_labels = rng.random(200_000) < 0.2
    rates = np.array([[0.02, 0.05, 0.03, 0.01, 0.08], [0.8, 0.7, 0.6, 0.5, 0.6]])
    votes = rng.random((len(true_labels), 5)) < rates[true_labels.astype(int)]
    vote_patterns, counts = np.unique(
        np.column_stack([votes, votes[:, 4]]).astype(int), axis=0, return_counts=True
    )

    model = fit_label_model(vote_patterns, counts, np.zeros((2, len(vote_patterns))))
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.recall[:5] == pytest.approx(rates[1], abs=0.04)
    assert model.precision[:5] == pytest.approx(
        true_labels @ votes.astype(int) / votes.sum(axis=0), abs=0.04
    )
    assert model.parents[5] == 4 or model.parents[4] == 5
    correlated, independent = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 0, 0, 1, 0, 0]])
    )
    assert correlated < 0.2 and independent > 0.8


def test_learns_toxicity_in_unknown_language_from_labels(shuffling_spark):
    def generate_toxic_terms(seed) -> list[str]:
        return [f"grokk{suffix}" for suffix in words(seed, 2)]

    rows = [
        (
            doc_id,
            generate_comment(
                doc_id, *(generate_toxic_terms(doc_id) if doc_id % 5 == 0 else [])
            ),
        )
        for doc_id in range(600)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    eval_texts = [
        generate_comment("new", *generate_toxic_terms("new")),
        generate_comment("clean"),
        f"{generate_text('long', 60_000)} {' '.join(generate_toxic_terms('end') * 200)}",
    ]
    toxic_score, clean_score, toxic_suffix_score = train_and_score(
        shuffling_spark, rows, labels, eval_texts, max_examples=200
    )
    assert toxic_score > 0.9 and clean_score < 0.1 and toxic_suffix_score > 0.9


def test_classifier_learns_from_weak_supervision_without_labels(spark):
    rng = random.Random(1)
    toxic_terms = ["idiot", "stupid", "scum", "bullshit", "shut up"]
    rows = [
        (
            doc_id,
            generate_comment(
                doc_id, *(rng.sample(toxic_terms, 3) if doc_id % 5 == 0 else [])
            ),
        )
        for doc_id in range(500)
    ]
    toxic_score, clean_score = train_and_score(
        spark,
        rows,
        [],
        [generate_comment("new", "Moron!", "vermin"), generate_comment("clean")],
    )
    assert toxic_score > 0.5 and clean_score < 0.1


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=len)
def test_edge_case_or_empty_training_data_gives_low_scores(spark, rows):
    labels = [(None, 1), (9000, None), (9003, 0), (9003, 0), (9006, 0), (123, 1)]
    null_score, empty_score, *other_scores = train_and_score(
        spark, rows, labels, [text for _, text in make_edge_case_rows()]
    )
    assert null_score == empty_score and all(
        0 <= score < 0.5 for score in [null_score, *other_scores]
    )


def test_held_out_documents_meet_per_class_recall_thresholds(spark, sample_dir):
    scored = (
        toxicity_scores(spark, sample_dir)
        .join(read_table(spark, sample_dir, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(scored) == read_table(spark, sample_dir, "documents").count()
    for label, min_recall in ((1, 0.8), (0, 0.97)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scored
                    if row.held_out and row.toxic == label
                ]
            )
            >= min_recall
        )


def test_posteriors_match_enumerated_joint_distribution():
    votes = np.array(list(itertools.product((0, 1), repeat=4)))
    model = fit_label_model(
        votes,
        *(np.random.default_rng(1).integers(1, 99, shape) for shape in (16, (2, 16))),
    )

    def joint_probability(label: int, row: np.ndarray) -> float:
        vote_probs = (
            model.firing[label, index, row[parent]]
            for index, parent in enumerate(model.parents)
        )
        return abs(1 - label - model.prior) * math.prod(
            abs(1 - vote - prob) for vote, prob in zip(row, vote_probs)
        )

    clean_probs, toxic_probs = (
        np.array([joint_probability(label, row) for row in votes]) for label in (0, 1)
    )
    assert (clean_probs + toxic_probs).sum() == pytest.approx(1)
    assert model.posterior(votes) == pytest.approx(
        toxic_probs / (clean_probs + toxic_probs)
    )


def test_flags_threats_and_insults_but_not_benign_uses_of_lexicon_words(
    spark, sample_dir
):
    # These sentences are synthetic test data.
    benign_texts = [
        "Please empty the trash before you leave.",
        "Our street's garbage and trash are collected on Fridays.",
        "A clown made balloon animals at her birthday party.",
        "Skim off any scum that rises while the stock simmers.",
        "After the crash those shares were worthless.",
        "Whoever is the loser of this round deals the next.",
        "Garbage in, garbage out.",
        "An ugly bug made our cache useless.",
        "That was a stupid mistake on my part.",
        "This vaccine will not hurt you.",
    ]
    toxic_texts = [
        "I am going to find you and strangle you.",
        "We'll shoot him tonight.",
        "I hope you die.",
        "Come here again and I break your legs.",
        "You are such a clown, go back to the circus.",
        "Those people are nothing but vermin.",
        "What a pathetic idiot.",
    ]
    model = fit_toxicity_model(
        *(read_table(spark, sample_dir, name) for name in ("documents", "labels"))
    )
    scores = dict(
        make_documents_df(spark, enumerate(benign_texts + toxic_texts))
        .select("text", model.score())
        .collect()
    )
    assert {text for text, score in scores.items() if score >= 0.5} == set(
        toxic_texts
    ), scores


def test_classifier_learns_benign_context_for_lexicon_word(spark):
    suffixes = ["you idiot", "idiot savant", "a savant", "", ""]
    rows = [
        (doc_id, generate_comment(doc_id, suffixes[doc_id % 5]))
        for doc_id in range(500)
    ]
    eval_texts = [generate_comment("new", suffix) for suffix in suffixes]
    scores = train_and_score(
        spark,
        rows,
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)],
        eval_texts,
    )
    assert [score > 0.5 for score in scores] == [True, False, False, False, False]


def test_resolves_label_conflicts_as_toxic_and_detects_toxicity_in_later_windows(spark):
    rows = [
        (doc_id, generate_comment(doc_id, "grokk" * (doc_id % 5 == 0)))
        for doc_id in range(300)
    ]
    labels = [(doc_id, 0) for doc_id in range(300)] + [
        (doc_id, 1) for doc_id in range(0, 300, 5)
    ]
    long_text = " ".join([generate_comment("long")] * 8000)
    scores = train_and_score(
        spark,
        rows,
        labels,
        [generate_comment("new", "grokk"), long_text + " grokk" * 2000, long_text],
    )
    assert [score > 0.5 for score in scores] == [True, True, False]
