"""Shared kernel classifier utilities: stratified sampling, the Nyström map and solvers."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    shiftrightunsigned,
    xxhash64,
)

from tallyflow.operators.ranking import top_k
from tallyflow.operators.skew import lookup_join

_NEWTON_STEPS = 30


def stratified_sample(df: DataFrame, label_col: str, max_per_label: int) -> DataFrame:
    """Sample at most ``max_per_label`` rows per non-null label, ranked from 1 in ``place``.

    Rows are sampled by a hash of their id, so the result does not depend on the partitioning.
    A cutoff derived from the label counts prefilters to slightly more rows than needed, so only
    those are shuffled.
    """
    uniform_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    df = df.filter(isnotnull(label_col)).withColumn("_draw", uniform_hash)
    oversample_size = max_per_label + 6 * math.sqrt(max_per_label) + 20
    cutoffs = df.groupBy(label_col).agg(
        (oversample_size / count_distinct("_draw")).alias("_cutoff")
    )
    candidates = lookup_join(df, cutoffs, [label_col]).filter(
        col("_draw") <= col("_cutoff")
    )
    order = ["_draw", xxhash64(*df.columns)]
    return top_k(candidates, [label_col], order, max_per_label).drop("_draw", "_cutoff")


def nystrom_map(landmark_kernel: np.ndarray) -> np.ndarray:
    """Return the matrix that projects kernel values against the landmarks to feature vectors.

    Dot products of those vectors approximate the kernel (Williams and Seeger, 2001). Components
    with near-zero eigenvalues, caused by redundant landmarks, are dropped.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel.astype(np.float64))
    is_significant = eigenvalues > 1e-5 * eigenvalues[-1]
    return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])


def fit_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weights and bias of a linear SVM with squared hinge loss, for labels of +1 or -1.

    Minimises ``|w|^2 + sum(cost * max(0, 1 - label * f(x))^2)`` by Newton's method in the primal
    (Chapelle, 2007). Each step solves a ridge regression on the examples that violate the margin,
    until that active set stops changing.
    """
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([*np.ones(features.shape[1]), 1e-6])

    def objective(weights: np.ndarray) -> float:
        slack = np.maximum(0, 1 - labels * (design @ weights))
        return weights @ penalty @ weights + costs @ slack**2

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        is_active = labels * (design @ weights) < 1
        weighted = design[is_active].T * costs[is_active]
        target = np.linalg.solve(
            weighted @ design[is_active] + penalty, weighted @ labels[is_active]
        )
        if np.allclose(target, weights):
            break
        candidates = (
            weights + (target - weights) / 2**halvings for halvings in range(8)
        )
        weights = min(candidates, key=objective)
    return weights[:-1], float(weights[-1])
