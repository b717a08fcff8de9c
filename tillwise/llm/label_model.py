"""A generative model that infers a latent label's probability from noisy, correlated labelling functions (LFs)."""

import itertools
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 2000
_TOLERANCE = 1e-5
_PSEUDO_COUNT = 0.05


@dataclass(frozen=True)
class LabelModel:
    """Given the label, each LF depends on at most one other, its parent, so correlated votes aren't double-counted.

    ``firing[label, lf, parent_vote]`` is the probability that the LF fires. The root is its own parent, and its
    probability is the same for both parent votes.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    # Per LF: precision is P(label = 1 | LF fires), and recall is P(LF fires | label = 1).
    precision: np.ndarray
    recall: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of binary votes."""
        firing = self.firing[:, np.arange(votes.shape[1]), votes[:, self.parents]]
        log_likelihood = np.log(np.where(votes, firing, 1 - firing)).sum(axis=2)
        return logistic(
            np.log(self.prior / (1 - self.prior))
            + log_likelihood[1]
            - log_likelihood[0]
        )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_label_model(
    votes: np.ndarray, unlabelled_counts: np.ndarray, labelled_counts: np.ndarray
) -> LabelModel:
    """Fit the model by expectation maximization (EM) from the distinct rows of ``votes`` and their counts.

    ``labelled_counts[label]`` holds the counts among rows with a known label, and may be all zero. Labelled rows are
    upweighted to the total of ``unlabelled_counts``, so that a large corpus can't dominate them. The posterior is
    initialized so that two positive votes make both labels equally likely.
    """
    labelled_weights = labelled_counts * max(
        unlabelled_counts.sum() / max(labelled_counts.sum(), 1), 1
    )
    posterior = logistic(2.0 * votes.sum(axis=1) - 4)
    for _ in range(_MAX_ITERATIONS):
        model = _maximization_step(
            votes,
            labelled_weights + unlabelled_counts * np.array([1 - posterior, posterior]),
        )
        posterior, previous_posterior = model.posterior(votes), posterior
        if np.allclose(posterior, previous_posterior, rtol=0, atol=_TOLERANCE):
            break
    return model


def _maximization_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Estimate the model parameters from vote rows weighted by ``weights[label]``."""
    lf_indices = np.arange(votes.shape[1])
    # joint_counts[label, lf, other_lf, vote, other_vote]
    joint_counts = np.empty((2, len(lf_indices), len(lf_indices), 2, 2))
    for label, vote, other_vote in itertools.product((0, 1), repeat=3):
        joint_counts[label, :, :, vote, other_vote] = (
            (votes == vote).T * weights[label]
        ) @ (votes == other_vote) + _PSEUDO_COUNT
    marginals = joint_counts.sum(axis=4, keepdims=True)
    other_marginals = joint_counts.sum(axis=3, keepdims=True)
    expected_counts = (
        marginals * other_marginals / joint_counts.sum(axis=(3, 4), keepdims=True)
    )
    parents = _chow_liu_tree(
        (joint_counts * np.log(joint_counts / expected_counts)).sum(axis=(0, 3, 4))
    )

    firing_counts = weights @ votes + _PSEUDO_COUNT
    label_totals = weights.sum(axis=1) + 2 * _PSEUDO_COUNT
    rates = firing_counts / label_totals[:, None]
    # When a parent's vote is rarely observed with a label, back off to the LF's overall rate for that label.
    parent_joint_counts = joint_counts[:, lf_indices, parents] - _PSEUDO_COUNT
    firing = (parent_joint_counts[:, :, 1] + rates[:, :, None]) / (
        parent_joint_counts.sum(axis=2) + 1
    )
    firing[:, 0] = rates[:, :1]
    return LabelModel(
        label_totals[1] / label_totals.sum(),
        parents,
        firing.clip(1e-12, 1 - 1e-12),
        firing_counts[1] / firing_counts.sum(axis=0),
        rates[1],
    )


def _chow_liu_tree(mutual_info: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree rooted at LF 0 (Chow and Liu, 1968)."""
    parents = np.zeros(len(mutual_info), int)
    unvisited = set(range(1, len(mutual_info)))
    while unvisited:
        next_lf = max(sorted(unvisited), key=lambda lf: mutual_info[lf, parents[lf]])
        unvisited.remove(next_lf)
        for lf in unvisited:
            if mutual_info[lf, next_lf] > mutual_info[lf, parents[lf]]:
                parents[lf] = next_lf
    return parents
