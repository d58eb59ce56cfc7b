"""Predictions and losses computed from a logit array column and a label column, both passed by name.

Classes are zero-based indices ranked by descending logit, with ties broken by the lower index. Arithmetic uses
double precision and subtracts the maximum logit, so results stay finite for logits of any magnitude.

Spark interprets lambdas but generates code for other array functions, so each metric uses at most one lambda pass.
``transform(array(x), name -> ...)[0]`` evaluates ``x`` once per row rather than once per element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from sporeprint.functions.arrays import all_finite

TOP_K = 5


def is_scorable(logits: str, label: str) -> Column:
    """Return true if all logits are finite and the label is a valid index into them; never null."""
    return all_finite(logits) & expr(f"get({logits}, {label}) IS NOT NULL")


def argmax_class(logits: str) -> Column:
    return expr(f"int(array_position({logits}, array_max({logits}))) - 1")


def top_k_classes(logits: str, k: int = TOP_K) -> Column:
    """Return the top ``k`` classes in rank order, or all classes if there are fewer than ``k``."""
    return expr(
        f"slice(sort_array(transform({logits}, (x, i) -> struct(-x AS negated, i AS idx))), 1, {k}).idx"
    )


def label_rank(logits: str, label: str) -> Column:
    """Return the one-based rank of the label, computed without sorting."""
    label_logit = f"get({logits}, {label})"
    n_ranked_higher = expr(
        f"size(filter({logits}, (x, i) -> if(i < {label}, x >= {label_logit}, x > {label_logit})))"
    )
    return when(argmax_class(logits) == col(label), 1).otherwise(n_ranked_higher + 1)


def softmax(logits: str) -> Column:
    normaliser_sql = (
        f"struct({_max_logit_sql(logits)} AS peak, {_sum_exp_sql(logits)} AS total)"
    )
    return expr(
        f"transform(array({normaliser_sql}), s -> transform({logits}, x -> exp(x - s.peak) / s.total))[0]"
    )


def confidence(logits: str) -> Column:
    """Return the softmax probability of the top class."""
    return expr(f"1 / {_sum_exp_sql(logits)}")


def cross_entropy(logits: str, label: str) -> Column:
    """Return the negative natural log of the label's softmax probability."""
    return expr(
        f"ln({_sum_exp_sql(logits)}) + ({_max_logit_sql(logits)} - get({logits}, {label}))"
    )


def top_k_accuracies(rank: str) -> list[Column]:
    """Return aggregates ``top_1_acc`` to ``top_5_acc``: the fraction of rows with rank <= k. Null ranks are misses."""
    return [
        expr(f"try_divide(count_if({rank} <= {k}), count(*)) AS top_{k}_acc")
        for k in range(1, TOP_K + 1)
    ]


def _max_logit_sql(logits: str) -> str:
    return f"double(array_max({logits}))"


def _sum_exp_sql(logits: str) -> str:
    return f"transform(array({_max_logit_sql(logits)}), peak -> aggregate({logits}, 0D, (sum, x) -> sum + exp(x - peak)))[0]"
