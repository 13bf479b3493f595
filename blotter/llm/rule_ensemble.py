"""Sparse rule ensemble (RuleFit; Friedman and Popescu, 2008) fitted on a bounded training set.

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold
conditions. Logistic regression with an L1 (lasso) penalty then selects and weights a small subset.
The model compiles to a single column expression, so scoring needs no Python UDF.
"""

import json
import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_LEARNING_RATE = 0.3
_SUBSAMPLE = 0.7

# L2 term added to a node's Hessian sum, so a few rows cannot cause a split or a large leaf value.
_SMOOTHING = 1.0


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


type Rule = tuple[Condition, ...]


def _evaluate_rule(
    rule: Rule, features: Column | dict[str, np.ndarray]
) -> Column | np.ndarray:
    return reduce(
        operator.and_, (cond.holds(features[cond.statistic]) for cond in rule)
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier whose log-odds are the intercept plus the weights of all matching rules."""

    intercept: float
    weighted_rules: Sequence[tuple[float, Rule]] = ()

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a column expression over a struct of features."""
        terms = (
            when(_evaluate_rule(rule, features), w).otherwise(0.0)
            for w, rule in self.weighted_rules
        )
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def to_json(self) -> str:
        return json.dumps([self.intercept, self.weighted_rules])

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        intercept, rules = json.loads(text)
        return cls(
            intercept,
            tuple((w, tuple(map(Condition._make, rule))) for w, rule in rules),
        )

    def __str__(self) -> str:
        rules = (
            f"{w:+.3f} if {' and '.join(map(str, rule))}"
            for w, rule in self.weighted_rules
        )
        return "\n".join([f"{self.intercept:+.3f}", *rules])


def _balanced_sum(terms: list[Column]) -> Column:
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    *,
    trees: int = 30,
    depth: int = 3,
    penalty: float = 1e-3,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels. `penalty` is the L1 strength relative to mean log loss.

    If either class is missing, return an intercept-only model with the smoothed prior log-odds.
    """
    prior = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior)
    # Deduplicate rules that match the same examples, keeping the shortest.
    candidates = _generate_boosted_rules(
        features, labels, prior, trees, depth, np.random.default_rng(seed)
    )
    rules_by_coverage: dict[bytes, Rule] = {}
    for rule in sorted(candidates, key=len):
        rules_by_coverage.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(rules_by_coverage.values())
    design = [
        np.ones(len(labels), bool),
        *(_evaluate_rule(rule, features) for rule in rules),
    ]
    intercept, *weights = _fit_lasso_logistic(
        np.column_stack(design), labels, penalty
    ).tolist()
    selected_rules = [(weight, rule) for weight, rule in zip(weights, rules) if weight]
    return RuleEnsemble(
        intercept, tuple(sorted(selected_rules, key=lambda entry: -abs(entry[0])))
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _generate_boosted_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees on row and feature subsamples and yield each non-root node's path."""
    sort_indices = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    log_odds = np.full(len(labels), prior)
    for _ in range(n_trees):
        probs = _sigmoid(log_odds)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        sample_mask = rng.random(len(labels)) < _SUBSAMPLE
        sampled_features = rng.permutation(list(sort_indices))[
            : math.ceil(_SUBSAMPLE * len(sort_indices))
        ].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        for path, node_mask in nodes:
            train_mask = node_mask & sample_mask
            sorted_rows = {
                name: sort_indices[name][train_mask[sort_indices[name]]]
                for name in sampled_features
                if len(path) < max_depth
            }
            if split := _find_best_split(features, sorted_rows, residuals, hessians):
                for cond in (split, split._replace(above=False)):
                    nodes.append(
                        (
                            (*path, cond),
                            node_mask & cond.holds(features[cond.statistic]),
                        )
                    )
            else:
                leaf_value = residuals[train_mask].sum() / (
                    hessians[train_mask].sum() + _SMOOTHING
                )
                log_odds[node_mask] += _LEARNING_RATE * leaf_value
        yield from (path for path, _ in nodes[1:])


def _find_best_split(
    features: dict[str, np.ndarray],
    sorted_rows: dict[str, np.ndarray],
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> Condition | None:
    """Return the split with the highest gain, if any, given a node's rows sorted by each feature."""
    best_split, best_gain = None, 0.0
    for name, rows in sorted_rows.items():
        values = features[name][rows]
        if not (splits := np.flatnonzero(np.diff(values))).size:
            continue
        cum_resid = np.cumsum(residuals[rows])
        cum_hess = np.cumsum(hessians[rows])
        gains = (
            cum_resid[splits] ** 2 / (cum_hess[splits] + _SMOOTHING)
            + (cum_resid[-1] - cum_resid[splits]) ** 2
            / (cum_hess[-1] - cum_hess[splits] + _SMOOTHING)
            - cum_resid[-1] ** 2 / (cum_hess[-1] + _SMOOTHING)
        )
        if gains.max() > best_gain:
            split_index = splits[gains.argmax()]
            threshold = float(values[split_index : split_index + 2].mean())
            best_split = Condition(name, True, threshold)
            best_gain = gains.max()
    return best_split


def _fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit the weights by proximal Newton steps. The first column is the unpenalised intercept."""
    unique_rows, inverse = np.unique(
        np.packbits(design, axis=1), axis=0, return_inverse=True
    )
    unique_rows = np.unpackbits(unique_rows, axis=1, count=design.shape[1]).astype(
        np.float32
    )
    row_freqs = np.bincount(inverse) / len(labels)
    positive_freqs = np.bincount(inverse, labels) / len(labels)
    penalties = np.where(np.arange(design.shape[1]) > 0, penalty, 0.0)

    def compute_log_odds(weights: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero(weights)
        return unique_rows[:, nonzero] @ weights[nonzero]

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = compute_log_odds(weights)
        return (
            row_freqs @ np.logaddexp(0, log_odds)
            - positive_freqs @ log_odds
            + penalties @ abs(weights)
        )

    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = _sigmoid(compute_log_odds(weights))
        loss = compute_loss(weights)
        gradient = unique_rows.T @ (row_freqs * probs - positive_freqs).astype(
            np.float32
        )
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties))
        scaled = unique_rows[:, active]
        scaled *= np.sqrt(row_freqs * np.maximum(probs * (1 - probs), 1e-5))[:, None]
        step = np.zeros(len(weights))
        step[active] = _coordinate_descent(
            scaled.T @ scaled, gradient[active], weights[active], penalties[active]
        )
        weights = min(
            (weights + step / 2**halvings for halvings in range(5)), key=compute_loss
        )
        if loss - compute_loss(weights) < 1e-7:
            break
    return weights


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the step that minimises an L1-penalised quadratic, using cyclic soft thresholding."""
    weights = initial_weights.copy()
    current_gradient = gradient.astype(float)
    for _ in range(100):
        prev_weights = weights.copy()
        for j, row in enumerate(hessian):
            rho = row[j] * weights[j] - current_gradient[j]
            delta = (
                math.copysign(max(abs(rho) - penalties[j], 0), rho) / row[j]
                - weights[j]
            )
            if delta:
                weights[j] += delta
                current_gradient += delta * row
        if np.abs(weights - prev_weights).max(initial=0) < 1e-4:
            break
    return weights - initial_weights
