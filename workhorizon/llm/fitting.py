"""Helpers for fitting small models: bounded labelled sampling and a quasi-Newton minimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int, label_agg: Column | None = None
) -> DataFrame:
    """Return ``doc_id``, the label and ``text`` for at most ``max_docs`` labelled documents.

    ``label_agg`` aggregates a document's labels. It defaults to ``good``, true if all have quality
    1. Documents are sampled by a hash of their id, so the sample is independent of partitioning.
    Null ids and labels are ignored, and rows are deduplicated by id, keeping the minimum text.
    """
    label_agg = (
        (F.min("quality") == 1).alias("good") if label_agg is None else label_agg
    )
    doc_labels = labels.groupBy("doc_id").agg(label_agg).dropna()
    sampled_labels = (
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(*sampled_labels.columns)
        .agg(F.min("text").alias("text"))
    )


def limit_to_budget(sample: DataFrame, size: Column, budget: int) -> DataFrame:
    """Keep :func:`sample_labelled_docs` rows, in sampling order, up to a total size of ``budget``.

    A document that exceeds the budget on its own is skipped.
    """
    size = F.coalesce(size, F.lit(0))
    running_total = F.sum(size).over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    eligible = sample.filter(size <= budget).withColumn("so_far", running_total)
    return eligible.filter(F.col("so_far") <= budget).drop("so_far")


def minimize(
    objective: Objective, x0: np.ndarray, max_steps: int = 200, tolerance: float = 1e-5
) -> np.ndarray:
    """Minimise ``objective`` with L-BFGS. The objective returns its value and gradient."""
    x = x0
    value, grad = objective(x)
    history = deque(maxlen=12)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(grad, history)
        for _ in range(30):
            new_value, new_grad = objective(x + step)
            if new_value <= value + 1e-4 * (grad @ step):
                break
            step = step / 2
        else:
            break
        if step @ (new_grad - grad) > 1e-12:
            history.append((step, new_grad - grad))
        improvement = value - new_value
        x, value, grad = x + step, new_value, new_grad
        if improvement <= tolerance * max(abs(value), 1):
            break
    return x


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return grad / max(np.linalg.norm(grad), 1)
    result, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ result) / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - (grad_diff @ result) / (step @ grad_diff)) * step
    return result
