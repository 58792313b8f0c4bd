"""Bounded samples of labelled documents, and the logistic curve fitted on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """crc32 of the id as text, modulo ``buckets`` (a null id counts as empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % buckets


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                    limit: int) -> DataFrame:
    """``text, label, part`` of at most ``limit`` labelled documents.

    ``usable`` is a condition on the label rows.  The rows are chosen by a hash
    of their id, so the choice is the same on every run.  An id labelled twice
    has the higher label.  ``part`` (0 to 3) splits the sample for fitting and
    calibration.  The chosen ids are bounded by ``limit`` and so broadcast.
    """
    picked = (
        labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(limit)
    )
    texts = docs.select(F.col("doc_id").alias("_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked), "_id").select(
        "text", "label", F.pmod(F.xxhash64("_id", F.lit("part")), F.lit(4)).cast("int").alias("part"))


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights (intercept first) of a lightly regularised logistic regression.

    Without both classes the curve is flat at the share of label 1.
    """
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    if len(set(labels.tolist())) < 2:
        w[0] = 4.0 if len(labels) and labels[0] == 1 else -4.0
        return w
    penalty = np.full(x.shape[1], 1e-2)
    penalty[0] = 1e-6
    for _ in range(50):
        p = logistic(x @ w)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-9)
        step = np.linalg.solve(curve, x.T @ (labels - p) - penalty * w)
        w += step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


def logistic(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -35.0, 35.0)))
