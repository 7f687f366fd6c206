"""Combines the votes of several unreliable labelers without any true labels.

A labeler votes 1, 0 or abstains (null). Expectation-maximisation estimates how common the
label is and how often each labeler is right about positive and about negative rows. It
needs only the number of rows per combination of votes, at most 3**n rows for n labelers,
which Spark counts over all data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Reliability:
    """Share of positive rows, and each labeler's shares of right votes on positive and negative rows."""

    positive: float
    right: dict[str, tuple[float, float]]

    def weights(self, name: str) -> tuple[float, float]:
        """What a vote of 0 and a vote of 1 add to the log odds."""
        yes, no = self.right[name]
        return math.log((1 - yes) / no), math.log(yes / (1 - no))

    def log_odds(self, votes: dict[str, int | None]) -> float:
        """Log odds that a row with these votes is positive."""
        return math.log(self.positive / (1 - self.positive)) + sum(
            self.weights(name)[vote] for name, vote in votes.items() if vote is not None)

    def posterior(self) -> Column:
        """The same as a probability, for columns named like the labelers."""
        terms = [F.when(F.col(n) == 1, F.lit(self.weights(n)[1])).when(F.col(n) == 0, F.lit(self.weights(n)[0]))
                 .otherwise(F.lit(0.0)) for n in self.right]
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(math.log(self.positive / (1 - self.positive))))))


def estimate(votes: DataFrame, labelers: Sequence[str], positive: float = 0.5,
             right: tuple[float, float] = (0.8, 0.8), rounds: int = 100) -> Reliability:
    """Estimates reliabilities from all rows of ``votes``; without any rows, returns the starting values.

    A labeler never counts as worse than chance, which fixes what 1 and 0 mean.
    """
    counts = [(r.asDict(), r["n"]) for r in votes.groupBy(*labelers).agg(F.count("*").alias("n")).collect()]
    model = Reliability(positive, dict.fromkeys(labelers, right))
    total = sum(n for _, n in counts)
    for _ in range(rounds if total else 0):
        share = [1 / (1 + math.exp(-model.log_odds({k: v[k] for k in labelers}))) for v, _ in counts]
        agreed = {}
        for name in labelers:
            voted = [(v[name], p, n) for (v, n), p in zip(counts, share) if v[name] is not None]
            # Ten rows' worth of the starting values keeps rarely voting labelers near them.
            yes = (10 * right[0] + sum(n * p * v for v, p, n in voted)) / (10 + sum(n * p for _, p, n in voted))
            no = (10 * right[1] + sum(n * (1 - p) * (1 - v) for v, p, n in voted)) / (10 + sum(n * (1 - p) for _, p, n in voted))
            yes = min(0.995, max(0.01, yes))
            agreed[name] = yes, min(0.99, max(1.005 - yes, no))
        model = Reliability(min(0.99, max(0.01, sum(n * p for (_, n), p in zip(counts, share)) / total)), agreed)
    return model
