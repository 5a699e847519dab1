"""Weak supervision label model, fitted to noisy votes without ground truth (Dawid and Skene, 1979).

Each item has a latent class, good or bad. Each rule votes against, abstains or votes for, and the rules are
conditionally independent given the class. Expectation-maximization (EM) alternates between estimating each item's
posterior and each rule's vote probabilities. Items with the same votes are interchangeable, so EM uses pattern counts.
"""

from dataclasses import dataclass

import numpy as np

AGAINST, ABSTAIN, FOR = -1, 0, 1

# Priors for a rule's votes (against, abstain, for) on bad and on good items, and for the fraction of good items.
# They prevent label switching between the two classes and regularize the fit on very small datasets.
PRIOR_VOTE_PROBS = ((0.45, 0.50, 0.05), (0.01, 0.50, 0.49))
PRIOR_GOOD_PROB = 0.8
# Prior strength as a pseudocount: this many items or this fraction of all items, whichever is larger.
PRIOR_ITEMS, PRIOR_SHARE = 20, 0.001

_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the class prior ``good_share`` and vote probabilities ``habits[rule, is_good, vote + 1]``."""

    good_share: float
    habits: np.ndarray

    def prior_log_odds(self) -> float:
        """Return the prior log odds that an item is good."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    def evidence(self) -> np.ndarray:
        """Return the log-likelihood ratio of good to bad for each rule and vote."""
        return np.log(self.habits[:, 1] / self.habits[:, 0])

    def accuracies(self) -> np.ndarray:
        """Return each rule's probability of being correct when it does not abstain."""
        joint = self.habits * np.array([1 - self.good_share, self.good_share])[:, None]
        correct = joint[:, 0, 0] + joint[:, 1, 2]
        incorrect = joint[:, 1, 0] + joint[:, 0, 2]
        return correct / (correct + incorrect)

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability that an item is good for each vote pattern."""
        log_odds = self.prior_log_odds() + self.evidence()[
            np.arange(len(self.habits)), patterns + 1
        ].sum(axis=1)
        return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, can_vote_for: np.ndarray
) -> LabelModel:
    """Fit a maximum a posteriori model to vote patterns weighted by ``counts``, running EM until convergence.

    ``can_vote_for`` marks the rules that can vote for an item; the others only vote against or abstain.
    """
    prior = np.tile(PRIOR_VOTE_PROBS, (len(can_vote_for), 1, 1))
    prior[~can_vote_for, :, 1] += prior[~can_vote_for, :, 2] - _TOLERANCE
    prior[~can_vote_for, :, 2] = _TOLERANCE
    one_hot = (patterns[:, :, None] == np.array([AGAINST, ABSTAIN, FOR])).astype(float)
    model = LabelModel(PRIOR_GOOD_PROB, prior)
    prior_weight = max(PRIOR_ITEMS, PRIOR_SHARE * counts.sum())
    while True:
        good_counts = model.posterior(patterns) * counts
        vote_counts = (
            np.einsum(
                "pc,prv->rcv",
                np.column_stack([counts - good_counts, good_counts]),
                one_hot,
            )
            + prior_weight * prior
        )
        good_share = (good_counts.sum() + prior_weight * PRIOR_GOOD_PROB) / (
            counts.sum() + prior_weight
        )
        previous = model
        model = LabelModel(
            float(good_share), vote_counts / vote_counts.sum(axis=2, keepdims=True)
        )
        if (
            max(
                np.abs(model.habits - previous.habits).max(),
                abs(model.good_share - previous.good_share),
            )
            < _TOLERANCE
        ):
            return model
