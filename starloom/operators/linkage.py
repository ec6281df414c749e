"""Unsupervised estimation of match weights for record linkage (Fellegi and Sunter 1969)."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EM_ITERATIONS = 200
_INITIAL_MATCH_SHARE = 0.1


@dataclass(frozen=True)
class MatchWeights:
    """The prior log odds that a candidate pair is a match, and the weight of each level of each comparison."""

    prior: float
    levels: dict[str, list[float]]

    def log_odds(self) -> Column:
        """Return the match score of a candidate pair. A null comparison contributes zero."""
        terms = [
            F.zeroifnull(F.get(F.lit(weights), F.col(name)))
            for name, weights in self.levels.items()
        ]
        return sum(terms, F.lit(self.prior))


def learn_match_weights(
    pairs: DataFrame, comparisons: Mapping[str, int], count_col: str
) -> MatchWeights:
    """Fit matches and non-matches as two latent classes using expectation maximization.

    ``comparisons`` maps columns of ``pairs`` to their number of levels. Level 0 is disagreement, higher levels
    mean closer agreement, and null is unknown. The fit needs only the pair count per comparison pattern, so only
    a small, bounded result is collected. ``count_col`` holds the number of pairs that each row represents.
    """
    patterns = (
        pairs.groupBy(*comparisons)
        .agg(F.sum(count_col).alias("count"))
        .orderBy(*comparisons)
        .collect()
    )
    counts = np.array([row["count"] for row in patterns], dtype=float)
    one_hot = {
        name: np.array(
            [[row[name] == level for row in patterns] for level in range(num_levels)],
            dtype=float,
        )
        for name, num_levels in comparisons.items()
    }
    # Assume that matches favor the higher levels. This prior initializes the fit and smooths it as one pseudo-count.
    level_priors = {
        name: _normalize(4.0 ** np.arange(num_levels))
        for name, num_levels in comparisons.items()
    }

    prior = np.log(_INITIAL_MATCH_SHARE / (1 - _INITIAL_MATCH_SHARE))
    weights = {
        name: np.log(probs / probs[::-1]) for name, probs in level_priors.items()
    }
    for _ in range(_EM_ITERATIONS):
        log_odds = prior + sum(weights[name] @ one_hot[name] for name in comparisons)
        matches = counts / (1 + np.exp(-log_odds))
        non_matches = counts - matches
        prior = np.log(
            (matches.sum() + _INITIAL_MATCH_SHARE)
            / (non_matches.sum() + 1 - _INITIAL_MATCH_SHARE)
        )
        for name, probs in level_priors.items():
            weights[name] = np.log(
                _normalize(one_hot[name] @ matches + probs)
                / _normalize(one_hot[name] @ non_matches + probs[::-1])
            )
    return MatchWeights(
        float(prior),
        {name: level_weights.tolist() for name, level_weights in weights.items()},
    )


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum()
