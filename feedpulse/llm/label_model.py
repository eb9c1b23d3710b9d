"""Estimate the accuracy of heuristic labelling functions from their agreement alone.

Each labeller votes good (1) or bad (-1), or abstains (0). Votes are assumed independent given a
document's true class, with separate probabilities for each labeller and class (Dawid and Skene,
1979). Documents with identical votes are interchangeable, so the model is fitted on their counts.
"""

from dataclasses import dataclass

import numpy as np

# Vote pseudo-counts (bad, abstain, good) for the bad and good classes. They keep all probabilities
# above zero and prevent label switching by assuming labellers are better than random.
_PRIOR_VOTES = np.array([[2.0, 1.0, 0.5], [0.5, 1.0, 2.0]])
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene model with two classes, bad and good.

    ``shares`` holds class priors, and ``chances`` vote probabilities by class, labeller and vote.
    """

    shares: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Run expectation-maximisation on distinct ``votes`` rows, initialised by majority vote."""
        one_hot_votes = votes[:, :, None] == np.array([-1, 0, 1])
        p_good = (np.sign(votes.sum(axis=1)) + 1) / 2
        for _ in range(_MAX_ITERATIONS):
            class_counts = np.stack([1 - p_good, p_good]) * counts
            vote_counts = (
                np.einsum("cp,plv->clv", class_counts, one_hot_votes)
                + _PRIOR_VOTES[:, None]
            )
            class_priors = (class_counts.sum(axis=1) + 1) / (counts.sum() + 2)
            model = cls(
                class_priors, vote_counts / vote_counts.sum(axis=2, keepdims=True)
            )
            p_good, prev_p_good = model.posterior(votes), p_good
            if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
                break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """Each labeller's estimated accuracy, excluding abstentions."""
        joint_bad, joint_good = self.shares[:, None, None] * self.chances
        correct = joint_bad[:, 0] + joint_good[:, 2]
        incorrect = joint_bad[:, 2] + joint_good[:, 0]
        return correct / (correct + incorrect)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of ``votes``."""
        log_ratios = np.log(self.chances[1] / self.chances[0])
        log_odds = log_ratios[np.arange(len(log_ratios)), votes + 1].sum(axis=1)
        return sigmoid(log_odds + np.log(self.shares[1] / self.shares[0]))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2
