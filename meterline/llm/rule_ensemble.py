"""A sparse ensemble of readable rules that scores documents for quality.

Paths of small boosted trees become conjunctions over text statistics. A logistic regression
with an absolute-value penalty keeps few of them, and those are compiled into one Spark column
expression, which can be printed, stored or used in SQL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.text_statistics import RATES, labelled_sample, measure
from meterline.llm.trees import Forest, fit_forest

#: A condition is (feature, threshold, True for "at most" or False for "above").
Rule = frozenset


@dataclass
class RuleEnsemble:
    """Weighted rules and an intercept, on the log-odds scale."""

    intercept: float
    rules: list[tuple[float, Rule]] = field(default_factory=list)

    def expression(self) -> Column:
        """The score, 0 to 1, as a column over the statistics' names."""
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            holds = F.lit(True)
            for f, cut, below in sorted(rule):
                holds = holds & ((F.col(RATES[f]) <= cut) if below else (F.col(RATES[f]) > cut))
            total = total + F.when(holds, F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def tree_rules(forest: Forest) -> list[Rule]:
    """Every path from a root to a node below it, as a set of conditions; equal ones once."""
    found: dict[Rule, None] = {}

    def walk(node: int, path: Rule) -> None:
        if path:
            found.setdefault(path)
        if forest.left[node] != node:
            f, cut = int(forest.feature[node]), float(forest.threshold[node])
            walk(int(forest.left[node]), path | {(f, cut, True)})
            walk(int(forest.right[node]), path | {(f, cut, False)})

    for root in forest.roots:
        walk(int(root), Rule())
    return list(found)


def rule_matrix(x: np.ndarray, rules: list[Rule]) -> np.ndarray:
    """1 where a row meets a rule, else 0."""
    out = np.ones((len(x), len(rules)), np.float32)
    for k, rule in enumerate(rules):
        for f, cut, below in rule:
            out[:, k] *= (x[:, f] <= cut) if below else (x[:, f] > cut)
    return out


def lasso_logistic(a: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Intercept and weights by accelerated proximal gradient steps; the intercept is not penalised."""
    n, share = len(y), np.clip(y.mean(), 1e-6, 1 - 1e-6)
    w, b = np.zeros(a.shape[1]), float(np.log(share / (1 - share)))
    v, c, t = w, b, 1.0
    probe = np.ones(a.shape[1])
    for _ in range(20):  # largest eigenvalue, for the step length
        probe = a.T @ (a @ probe)
        probe /= np.linalg.norm(probe) + 1e-12
    step = 1 / (0.25 * (np.linalg.norm(a @ probe) ** 2 / n + 1))
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(a @ v + c))) - y
        moved = v - step * (a.T @ error) / n
        new_w = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        new_b = c - step * error.mean()
        new_t = (1 + np.sqrt(1 + 4 * t * t)) / 2
        v, c = new_w + (t - 1) / new_t * (new_w - w), new_b + (t - 1) / new_t * (new_b - b)
        w, b, t = new_w, new_b, new_t
    return b, w


def fit_rule_ensemble(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, trees: int = 40, depth: int = 3,
                      penalty: float = 5e-4) -> RuleEnsemble:
    """Rules for ``labels.quality``, from at most ``max_rows`` labelled documents.

    Without any label the ensemble scores 0.5; with one kind of label, near that label.
    """
    x, y = labelled_sample(docs, labels, max_rows)
    if not len(y):
        return RuleEnsemble(0.0)
    rules = tree_rules(fit_forest(x, y, trees=trees, depth=depth))
    if not rules:
        return RuleEnsemble(float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))))
    intercept, weights = lasso_logistic(rule_matrix(x, rules), y, penalty)
    return RuleEnsemble(float(intercept), [(float(w), r) for w, r in zip(weights, rules) if w])


def score_documents(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """``doc_id``, every text statistic and ``score`` for each row; null texts count as empty."""
    return measure(docs).withColumn("score", ensemble.expression())
