"""Toxicity scoring with weak supervision.

1. Lexicons are induced from any available labels and used as labeling functions (LFs) alongside the built-in lexicons
   and patterns.
2. A label model learns the LFs' accuracies and correlations from their votes on the full corpus.
3. A linear classifier is trained on the label model's posteriors. Besides the votes, it uses hashed unigrams and
   bigrams from both classes, so it learns abuse that no LF covers and contexts in which an LF is wrong.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.corpus import (
    TEXTS_PER_SLICE,
    iter_slices,
    split_batches,
    stored,
    to_utf8_bytes,
)
from tillwise.llm.label_model import LabelModel, fit_label_model, logistic
from tillwise.llm.toxic_voters import (
    LEXICONS,
    LITERAL_CONTEXT_WORDS,
    PATTERNS,
    TermExtractor,
    Vocabulary,
    LabelingFunctions,
)
from tillwise.llm.words import WordBatch, mix_hash
from tillwise.operators.joins import lookup

_MAX_LABELING_FUNCTIONS = 20
_NUM_INDUCED_LEXICONS = 4
_CANDIDATE_TERMS_PER_TEXT = 2
_INDUCED_PRECISION = 0.9
# Pseudo-count of clean texts used to smooth a term's precision.
_UNCERTAINTY_PENALTY = 3
# Prior for each built-in LF: the number of pseudo-examples on which it fires alone, and its precision on them.
_PRIOR_TEXTS = 20
_PRIOR_PRECISION = 0.9
_FEATURE_MASK = np.uint64(2**64 - 2**40)
# A feature is selected if the residuals of the texts containing it sum to at least this many standard deviations.
_SIGNIFICANCE_THRESHOLD = 3
_RESIDUAL_THRESHOLD = 0.1
_TERMS_PER_PARTIAL_AGG = 2_000_000
_L1_PENALTY = 0.5
_TRAINING_STEPS = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression whose ``weights`` cover the intercept, the votes and the hashed ``features``, in that order."""

    voters: LabelingFunctions
    label_model: LabelModel
    features: Vocabulary
    weights: np.ndarray

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that the full text in ``text_col`` is toxic.

        Identical texts get the same score, and null is treated as empty. Long texts are processed in windows and use
        about five times their size in memory.
        """

        def score_slice(texts: pa.Array, extractor: TermExtractor) -> pa.Array:
            rows, columns = _build_sparse_inputs(
                texts, extractor, self.voters, self.features
            )
            return pa.array(
                logistic(np.bincount(rows, self.weights[columns], len(texts)))
            )

        return _apply_sliced_udf(score_slice, "double", to_utf8_bytes(text_col))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
) -> ToxicityModel:
    """Fit a toxicity model on the ``text`` of ``docs`` and on ``labels`` (``doc_id``, ``toxic``), which may be empty.

    The label model is fitted on every document. The lexicons and classifier are fitted on a hash-based sample of at
    most ``max_examples`` labeled ids and as many others. Their vocabulary sizes are unbounded.

    Null text is treated as empty. Labels with a null id or value are ignored, and conflicting labels for the same id
    or text resolve to toxic. The sample is deduplicated by text. Other columns are ignored. A model fitted on an empty
    table relies only on the built-in labeling functions.
    """
    examples = stored(_sample_examples(docs, labels, max_examples))
    labeled_df = examples.filter("label IS NOT NULL")
    hashed_lexicons = {
        name: TermExtractor().listed(words) for name, words in lexicons.items()
    }
    lfs = LabelingFunctions(hashed_lexicons | _induce_lexicons(labeled_df), patterns)
    if len(lfs.names) > _MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"There can be at most {_MAX_LABELING_FUNCTIONS} voters, since every combination of votes is counted."
        )

    def compute_vote_masks(texts: pa.Array, extractor: TermExtractor) -> pa.Array:
        return pa.array(lfs.ballots(texts, extractor.windows(texts), extractor))

    vote_mask_col = _apply_sliced_udf(
        compute_vote_masks, "long", to_utf8_bytes()
    ).alias("ballot")
    votes_df = docs.select(vote_mask_col, F.lit(-1).alias("label")).union(
        examples.select(vote_mask_col, "label")
    )
    vote_counts = (
        votes_df.groupBy("ballot")
        .agg(
            *(
                F.count_if(F.col("label").eqNullSafe(label)).alias(str(label))
                for label in (-1, None, 0, 1)
            )
        )
        .toArrow()
        .sort_by("ballot")
    )
    vote_masks, n_corpus, n_unlabeled, n_clean, n_toxic = (
        column.to_numpy() for column in vote_counts.columns
    )
    votes = lfs.votes(vote_masks)
    label_model = fit_label_model(votes, n_corpus, np.array([n_clean, n_toxic]))

    prior_columns = [lfs.names.index(name) + 1 for name in (*lexicons, *patterns)]
    inputs = np.nonzero(np.insert(votes, 0, 1, axis=1))
    expected_toxic = n_toxic + n_unlabeled * label_model.posterior(votes)
    baseline_weights = _fit_l1_logistic_regression(
        *inputs,
        expected_toxic,
        n_toxic + n_clean + n_unlabeled,
        prior_columns,
        1 + len(lfs.names),
    )
    features = _select_significant_features(
        examples, ToxicityModel(lfs, label_model, Vocabulary([]), baseline_weights)
    )
    n_columns = len(baseline_weights) + len(features.terms)
    weights = _fit_l1_logistic_regression(
        *_build_training_set(examples, lfs, label_model, features),
        prior_columns,
        n_columns,
    )
    return ToxicityModel(lfs, label_model, features, weights)


def _apply_sliced_udf(
    kernel: Callable[[pa.Array, TermExtractor], pa.Array],
    return_type: str,
    text_col: Column,
) -> Column:
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extractor = TermExtractor()
        for texts in batches:
            for rows in iter_slices(texts):
                yield kernel(texts[rows], extractor)

    return F.arrow_udf(apply, return_type)(text_col)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a sample of distinct texts, each with its ``label`` (null if unlabeled)."""

    def sample_by_hash(df: DataFrame) -> DataFrame:
        # Prefilter so that each task contributes few rows to the global limit.
        sample_key = F.pmod(F.xxhash64("doc_id"), 2**53)
        prefiltered_df = df.filter(
            sample_key < 2.0**54 * max_examples / max(df.count(), 1)
        )
        return (
            prefiltered_df.groupBy("doc_id")
            .agg(F.max("label").alias("label"))
            .orderBy(sample_key, "doc_id")
            .limit(max_examples)
        )

    labeled_df = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("double").alias("label")
    ).dropna()
    corpus_df = docs.select("doc_id", F.lit(None).cast("double").alias("label"))
    sampled_df = (
        sample_by_hash(labeled_df)
        .union(sample_by_hash(corpus_df))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.select("doc_id", to_utf8_bytes()).join(
        F.broadcast(sampled_df), "doc_id"
    )
    deduplicated_df = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return deduplicated_df.groupBy("text").agg(F.max("label").alias("label"))


def _hash_ngram_features(
    _: TermExtractor, words: WordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 24-bit hash and row index of every unigram and bigram."""
    bigram_starts = words.in_one_text(np.arange(len(words.hashes)), 2)
    bigram_hashes = mix_hash(
        mix_hash(words.hashes[bigram_starts]) + words.hashes[bigram_starts + 1]
    )
    return (
        np.append(words.hashes, bigram_hashes) & _FEATURE_MASK,
        words.rows[np.append(words.text_no, words.text_no[bigram_starts])],
    )


def _extract_distinct_terms(
    texts: pa.Array, extractor: TermExtractor, extract: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct terms or features as signed integers, with their row indices."""

    def deduplicate(values: np.ndarray) -> np.ndarray:
        values.sort()
        return np.append(values[:1], values[1:][values[1:] != values[:-1]])

    extracted = (extract(extractor, words) for words in extractor.windows(texts))
    chunks = [deduplicate(terms.view(np.int64) | rows) for terms, rows in extracted]
    packed_keys = chunks[0] if len(chunks) == 1 else deduplicate(np.concatenate(chunks))
    return packed_keys - packed_keys % TEXTS_PER_SLICE, packed_keys % TEXTS_PER_SLICE


def _induce_lexicons(examples: DataFrame) -> dict[str, np.ndarray]:
    """Build lexicons from the most predictive terms of each toxic example.

    A term is eligible if it appears in at least two toxic examples and few clean ones.

    Near-duplicates of a toxic text make all its rare words look predictive. Its abusive terms also occur elsewhere and
    so rank higher, which is why each text contributes only its top-ranked terms. Words known to have an abusive sense
    are exempt from this per-text limit.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def aggregate_by_term(tables: list[pa.Table]) -> list[pa.RecordBatch]:
            groups = pa.concat_tables(tables).group_by("term", use_threads=False)
            return groups.aggregate([("label", "sum"), ("label", "count")]).to_batches()

        extractor, buffer = TermExtractor(), []
        for batch in split_batches(batches):
            terms, rows = _extract_distinct_terms(
                batch["text"], extractor, TermExtractor.terms
            )
            buffer.append(pa.table({"term": terms, "label": batch["label"].take(rows)}))
            if sum(map(len, buffer)) >= _TERMS_PER_PARTIAL_AGG:
                yield from aggregate_by_term(buffer)
                buffer = []
        if buffer:
            yield from aggregate_by_term(buffer)

    def explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = TermExtractor()
        for batch in split_batches(batches):
            terms, rows = _extract_distinct_terms(
                batch["text"], extractor, TermExtractor.terms
            )
            yield pa.record_batch(
                {"example": batch["example"].take(rows), "term": terms}
            )

    predictive_terms = stored(
        examples.mapInArrow(
            compute_partial_counts, "term long, label_sum double, label_count long"
        )
        .groupBy("term")
        .agg(F.sum("label_sum").alias("count"), F.sum("label_count").alias("texts"))
        .filter(f"count >= 2 AND count >= {_INDUCED_PRECISION} * texts")
        .withColumn("rank", F.expr(f"-count / (texts + {_UNCERTAINTY_PENALTY})"))
    )
    toxic_df = examples.filter("label = 1").select(
        F.xxhash64("text").alias("example"), "text"
    )
    top_terms = (
        lookup(
            toxic_df.mapInArrow(explode_terms, "example long, term long"),
            predictive_terms,
            "term",
            key_counts=predictive_terms,
        )
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("example").orderBy("rank", "term")),
        )
        .filter(F.col("place") <= _CANDIDATE_TERMS_PER_TEXT)
        .select("rank", "term")
    )
    is_ambiguous = F.col("term").isin(
        TermExtractor().listed(" ".join(LITERAL_CONTEXT_WORDS)).view(np.int64).tolist()
    )
    ranked_terms = (
        top_terms.union(predictive_terms.filter(is_ambiguous).select("rank", "term"))
        .distinct()
        .collect()
    )
    selected_terms = np.array(
        [term for _, term in sorted(ranked_terms)], np.int64
    ).view(np.uint64)
    return {
        f"induced_{i + 1}": selected_terms[i::_NUM_INDUCED_LEXICONS]
        for i in range(_NUM_INDUCED_LEXICONS)
    }


def _compute_soft_labels(
    labels: pa.Array, votes: np.ndarray, label_model: LabelModel
) -> np.ndarray:
    """Return each example's label, falling back to the label model's posterior if it is unlabeled."""
    hard_labels = labels.to_numpy(zero_copy_only=False)
    return np.where(np.isnan(hard_labels), label_model.posterior(votes), hard_labels)


def _select_significant_features(
    examples: DataFrame, baseline_model: ToxicityModel
) -> Vocabulary:
    """Select the features with a significantly positive or negative residual sum under the votes-only baseline.

    Other features would get no weight. A significant feature occurs in several texts with large residuals, so the
    first pass collects candidates from those texts and the second tests their significance.
    """
    lfs = baseline_model.voters

    def iter_residuals(
        batches: Iterator[pa.RecordBatch], extractor: TermExtractor
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for batch in split_batches(batches):
            votes = lfs.votes(
                lfs.ballots(batch["text"], extractor.windows(batch["text"]), extractor)
            )
            scores = logistic(
                baseline_model.weights[0] + votes @ baseline_model.weights[1:]
            )
            yield batch["text"], _compute_soft_labels(
                batch["label"], votes, baseline_model.label_model
            ) - scores

    def extract_candidate_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts, residuals in iter_residuals(batches, extractor := TermExtractor()):
            if len(
                high_residual_texts := texts.filter(
                    np.abs(residuals) > _RESIDUAL_THRESHOLD
                )
            ):
                yield pa.record_batch(
                    {
                        "feature": _extract_distinct_terms(
                            high_residual_texts, extractor, _hash_ngram_features
                        )[0]
                    }
                )

    def collect_vocabulary(features: DataFrame) -> Vocabulary:
        return Vocabulary(
            [features.select("feature").toArrow()["feature"].to_numpy().view(np.uint64)]
        )

    feature_counts = (
        examples.mapInArrow(extract_candidate_features, "feature long")
        .groupBy("feature")
        .count()
    )
    candidates = collect_vocabulary(
        feature_counts.filter(F.col("count") >= _SIGNIFICANCE_THRESHOLD**2)
    )

    def sum_residuals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, len(candidates.terms)))
        for texts, residuals in iter_residuals(batches, extractor := TermExtractor()):
            features, rows = _extract_distinct_terms(
                texts, extractor, _hash_ngram_features
            )
            positions, vocab_indices = candidates.find(features.view(np.uint64))
            sums += [
                np.bincount(
                    vocab_indices, residuals[rows[positions]] ** power, sums.shape[1]
                )
                for power in (1, 2)
            ]
        yield pa.record_batch(
            {
                "feature": candidates.terms.view(np.int64),
                "error": sums[0],
                "variance": sums[1],
            }
        )

    if not len(candidates.terms):
        return candidates
    # Round so that floating-point summation order does not affect the result.
    return collect_vocabulary(
        examples.mapInArrow(
            sum_residuals, "feature long, error double, variance double"
        )
        .groupBy("feature")
        .agg(F.expr("round(abs(sum(error)) / sqrt(sum(variance)), 6) AS deviations"))
        .filter(F.col("deviations") >= _SIGNIFICANCE_THRESHOLD)
    )


def _build_sparse_inputs(
    texts: pa.Array,
    extractor: TermExtractor,
    lfs: LabelingFunctions,
    features: Vocabulary,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the nonzero entries in the binary input matrix, in row-major order."""
    feature_offset = 1 + len(lfs.names)
    n_columns = feature_offset + len(features.terms)
    flat_indices = []

    def iter_windows_and_collect_features() -> Iterator[WordBatch]:
        for words in extractor.windows(texts):
            ngram_hashes, rows = _hash_ngram_features(extractor, words)
            positions, vocab_indices = features.find(ngram_hashes)
            flat_indices.append(
                np.unique(rows[positions] * n_columns + feature_offset + vocab_indices)
            )
            yield words

    votes = lfs.votes(
        lfs.ballots(texts, iter_windows_and_collect_features(), extractor)
    )
    rows, columns = np.nonzero(np.insert(votes, 0, 1, axis=1))
    return np.divmod(
        np.unique(np.concatenate([rows * n_columns + columns, *flat_indices])),
        n_columns,
    )


def _build_training_set(
    examples: DataFrame,
    lfs: LabelingFunctions,
    label_model: LabelModel,
    features: Vocabulary,
) -> tuple:
    """Group examples by inputs and label, and return each group's sparse inputs, expected toxic count and total count."""

    def get_nonzero_columns(texts: pa.Array, extractor: TermExtractor) -> pa.Array:
        rows, columns = _build_sparse_inputs(texts, extractor, lfs, features)
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(texts) + 1)), columns
        )

    inputs = _apply_sliced_udf(get_nonzero_columns, "array<long>", F.col("text")).alias(
        "inputs"
    )
    grouped_df = examples.select(inputs, "label").groupBy("inputs", "label").count()
    table = (
        grouped_df.withColumn("order", F.xxhash64("inputs", "label"))
        .toArrow()
        .sort_by("order")
    )
    column_lists, labels, counts = (
        table[name].combine_chunks() for name in ("inputs", "label", "count")
    )
    rows = column_lists.value_parent_indices().to_numpy()
    columns = column_lists.flatten().to_numpy()
    votes = np.zeros((len(table), len(lfs.names) + 2), int)
    votes[rows, columns.clip(max=len(lfs.names) + 1)] = 1
    return (
        rows,
        columns,
        _compute_soft_labels(labels, votes[:, 1:-1], label_model) * counts.to_numpy(),
        counts.to_numpy(),
    )


def _fit_l1_logistic_regression(
    rows: np.ndarray,
    columns: np.ndarray,
    n_toxic: np.ndarray,
    n_total: np.ndarray,
    prior_columns: list[int],
    n_columns: int,
) -> np.ndarray:
    """Fit an L1-regularized logistic regression on soft labels using accelerated proximal gradient descent (FISTA).

    Pseudo-examples are added as a prior for each of the ``prior_columns``. A comparable number of clean pseudo-examples
    with no votes pulls the intercept negative.
    """
    prior_rows = len(n_total) + np.arange(len(prior_columns) + 1)
    rows = np.concatenate([rows, prior_rows, prior_rows[:-1]])
    columns = np.concatenate(
        [columns, np.zeros_like(prior_rows), np.array(prior_columns, int)]
    )
    n_toxic = np.append(
        n_toxic, [_PRIOR_TEXTS * _PRIOR_PRECISION] * len(prior_columns) + [0]
    )
    n_total = np.append(
        n_total,
        [_PRIOR_TEXTS] * len(prior_columns) + [_PRIOR_TEXTS * (len(prior_columns) + 1)],
    )

    step_size = 1 / (
        np.bincount(columns, (n_total * np.bincount(rows))[rows], n_columns) / 4 + 1
    )
    shrinkage = step_size * _L1_PENALTY * (np.arange(n_columns) > 0)
    weights = lookahead = np.zeros(n_columns)
    for iteration in range(_TRAINING_STEPS):
        errors = n_total * logistic(np.bincount(rows, lookahead[columns])) - n_toxic
        updated = lookahead - step_size * np.bincount(columns, errors[rows], n_columns)
        weights, prev_weights = (
            np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0),
            weights,
        )
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return weights
