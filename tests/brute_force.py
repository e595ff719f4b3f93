"""Brute-force reference implementations used to verify the numerical Spark jobs."""

import numpy as np
import pandas as pd

from gatewatch.schemas import CONTINUOUS_INPUTS, MODEL_INPUTS


def sigmoid(values):
    return 1 / (1 + np.exp(-values))


def fit_logistic(features, targets, penalty: float = 1.0) -> np.ndarray:
    """Return the intercept and coefficients, fitted by full-batch Newton steps of size 0.5."""
    design = np.column_stack([np.ones(len(targets)), features])
    ridge = np.diag([0.0] + [penalty] * (design.shape[1] - 1))
    weights = np.zeros(design.shape[1])
    for _ in range(200):
        p = sigmoid(design @ weights)
        gradient = design.T @ (p - np.asarray(targets, dtype=float)) + ridge @ weights
        weights -= (
            np.linalg.solve(design.T * (p * (1 - p)) @ design + ridge, gradient) / 2
        )
    return weights


def standardize(
    df: pd.DataFrame, reference_df: pd.DataFrame | None = None
) -> np.ndarray:
    """Return the feature matrix of ``df``, standardized against ``reference_df`` if given."""
    columns = list(CONTINUOUS_INPUTS)
    fit_df = (df if reference_df is None else reference_df)[columns].astype(float)
    scaled_df = (df[columns] - fit_df.mean()) / fit_df.std(ddof=0).where(
        fit_df.nunique() > 1, 1.0
    )
    return scaled_df.assign(is_international=df.is_international)[
        list(MODEL_INPUTS)
    ].to_numpy(float)


def fit_platt_scaling(margins, labels) -> np.ndarray:
    """Return the intercept and slope of a sigmoid fitted to smoothed labels."""
    labels = np.asarray(labels, dtype=bool)
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    return fit_logistic(margins, targets, penalty=0.0)


def roc_auc(scores, labels) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels, dtype=bool)
    return (np.sign(scores[labels][:, None] - scores[~labels][None, :]).mean() + 1) / 2


def lowess(x, y) -> dict[float, float]:
    """Return the robust LOWESS fit at each distinct ``x``, weighting all rows for each fit."""
    x, y = np.asarray(x, dtype=float), np.asarray(y, dtype=float)
    robust_weights = np.ones(len(x))
    for refits_left in (3, 2, 1, 0):
        fits = {
            knot: _fit_local_regression(x, y, robust_weights, knot)
            for knot in np.unique(x).tolist()
        }
        residuals = np.abs(y - np.array([fits[value] for value in x.tolist()]))
        median = np.median(residuals)
        if not refits_left or median < 1e-9:
            return fits
        robust_weights = np.where(
            residuals < 6 * median, (1 - (residuals / (6 * median)) ** 2) ** 2, 0
        )


def _fit_local_regression(x, y, robust_weights, knot) -> float:
    distance = np.abs(x - knot)
    bandwidth = np.sort(distance)[len(x) // 5 - 1]
    kernel_weights = (
        (1 - np.minimum(distance / bandwidth, 1) ** 3) ** 3
        if bandwidth
        else distance == 0
    )
    weights = kernel_weights * robust_weights
    num_weighted_knots = len(np.unique(x[weights > 0]))
    if num_weighted_knots == 0:
        return y[x == knot].mean()
    mean_offset = np.average(x - knot, weights=weights)
    mean_y = np.average(y, weights=weights)
    if num_weighted_knots == 1:
        return mean_y
    centered_x = x - knot - mean_offset
    return mean_y - mean_offset * np.sum(weights * centered_x * (y - mean_y)) / np.sum(
        weights * centered_x**2
    )
