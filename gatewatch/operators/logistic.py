"""Fit many logistic regressions together in a few passes over the data.

MLlib fits one model per call, so five folds with their calibrators, or a model per airport,
would scan the data hundreds of times. Here a single aggregation sums the loss, gradient and
Hessian of every model, and Newton's method needs about five such passes. The sums are partially
aggregated before the shuffle, so skew between models does not slow the fit, and only a fixed
number of sums per model is collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from gatewatch.operators.frames import lookup_matrix_row

# Limits the data collected to the driver and sent to tasks. Callers must batch any more models.
MAX_MODELS = 1_000
MAX_PASSES = 200

# Tolerances for floating-point error in very long sums: the relative increase in loss, and the
# predicted per-row decrease in loss from a step.
_LOSS_TOLERANCE = 1e-8
_GAIN_TOLERANCE = 1e-22


@dataclass(frozen=True)
class LogisticFits:
    """Fitted models, indexed by model number. The intercept is the first term."""

    rows: np.ndarray
    target_sums: np.ndarray
    #: NaN for a model with no rows or only one class.
    coefficients: np.ndarray
    #: False for a constant feature, whose coefficient is exactly 0.
    free_terms: np.ndarray
    #: Hessian of the unpenalised loss in the last pass.
    information: np.ndarray


def margin(coefficients_col: str, feature_cols: Sequence[str]) -> Column:
    """Return the log-odds given the array column ``coefficients_col`` (intercept first)."""
    products = (
        f"get({coefficients_col}, {i}) * `{name}`"
        for i, name in enumerate(feature_cols, start=1)
    )
    return expr(" + ".join([f"get({coefficients_col}, 0)", *products]))


def fit_logistic_models(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    target: Column,
    *,
    model: Column | None = None,
    models: int = 1,
    penalty: float = 1.0,
    tolerance: float = 1e-4,
) -> LogisticFits:
    """Minimise each model's total log loss plus an L2 penalty that excludes the intercept.

    The penalty term is ``penalty / 2`` times the sum of squared coefficients. ``model`` gives each
    row's model index, from 0 to ``models - 1``. Features must be finite; targets may be
    fractional. Fitting stops after a step smaller than ``tolerance`` standard errors, which
    leaves an error of about its square.
    """
    if models > MAX_MODELS:
        raise ValueError(
            f"At most {MAX_MODELS} models can be fitted together, got {models}"
        )
    if model is None:
        # A literal 0 would constant-fold the coefficients into codegen, recompiling on every pass.
        model = target.cast("int") * 0
    aggregator = _LossAggregator(train_df, feature_cols, target, model, models)
    sums, row_counts, target_sums, free_terms = aggregator.first()
    ridge = np.array([0.0] + [penalty] * len(feature_cols))

    has_both_classes = (0 < target_sums) & (target_sums < row_counts)
    active = has_both_classes.copy()
    base_rate = np.where(has_both_classes, target_sums / np.maximum(row_counts, 1), 0.5)
    coefs = np.zeros((models, len(ridge)))
    coefs[:, 0] = np.log(base_rate / (1 - base_rate))
    sums = sums.moved_to(base_rate)
    best_coefs = coefs.copy()
    best_loss = np.full(models, np.inf)
    information = np.zeros_like(sums.hessian)

    for _ in range(MAX_PASSES):
        loss = sums.loss + (ridge * coefs**2).sum(axis=1) / 2
        gradient = sums.gradient + ridge * coefs
        step = _newton_step(sums.hessian + np.diag(ridge), gradient, free_terms)

        # Backtrack by halving the last step if it increased the loss; otherwise take the next one.
        accepted = active & (loss <= best_loss * (1 + _LOSS_TOLERANCE))
        rejected = active & ~accepted
        coefs[rejected] = (coefs[rejected] + best_coefs[rejected]) / 2
        best_coefs[accepted], best_loss[accepted] = coefs[accepted], loss[accepted]
        information[accepted] = sums.hessian[accepted]
        coefs[accepted] -= step[accepted]

        active &= rejected | (
            (step * gradient).sum(axis=1) > tolerance**2 + _GAIN_TOLERANCE * row_counts
        )
        if not active.any():
            coefs[~has_both_classes] = np.nan
            return LogisticFits(row_counts, target_sums, coefs, free_terms, information)
        sums = aggregator.at(coefs)
    raise ArithmeticError(
        f"Logistic regression did not converge in {MAX_PASSES} passes"
    )


def _newton_step(
    hessian: np.ndarray, gradient: np.ndarray, free_terms: np.ndarray
) -> np.ndarray:
    """Solve for the free terms, normalising the Hessian to a unit diagonal for scale invariance."""
    diagonal = np.diagonal(hessian, axis1=1, axis2=2)
    scale = np.where(free_terms & (diagonal > 0), diagonal, np.inf) ** -0.5
    inverse = np.linalg.pinv(
        hessian * scale[:, :, None] * scale[:, None, :], hermitian=True
    )
    return scale * np.einsum("mij,mj->mi", inverse, scale * gradient)


@dataclass(frozen=True)
class _Sums:
    loss: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray

    def moved_to(self, base_rate: np.ndarray) -> "_Sums":
        """Convert the sums at zero coefficients to those of the intercept-only model.

        ``base_rate`` is each model's mean target. Starting there saves one pass and needs no extra
        scan, because all of a model's rows still have the same predicted probability.
        """
        gram = 4 * self.hessian
        entropy = -base_rate * np.log(base_rate) - (1 - base_rate) * np.log(
            1 - base_rate
        )
        return _Sums(
            gram[:, 0, 0] * entropy,
            self.gradient + (base_rate - 0.5)[:, None] * gram[:, 0],
            (base_rate * (1 - base_rate))[:, None, None] * gram,
        )


class _LossAggregator:
    """Aggregates each model's loss, gradient and Hessian for a given set of coefficients."""

    def __init__(
        self,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        target: Column,
        model: Column,
        models: int,
    ):
        self._inputs = feature_cols
        self._shape = (models, len(feature_cols) + 1)
        self._examples = train_df.select(
            model.alias("_model"), target.cast("double").alias("_y"), *feature_cols
        )
        self._margin = margin("_coefficients", feature_cols)
        self._upper = np.triu_indices(len(feature_cols) + 1)
        terms = ["1", *(f"`{name}`" for name in feature_cols)]
        summands = [
            "nvl(greatest(_margin, 0) + log1p(exp(-abs(_margin))) - _y * _margin, double('nan'))",
            *(f"(_p - _y) * {term}" for term in terms),
            *(f"_p * (1 - _p) * {terms[i]} * {terms[j]}" for i, j in zip(*self._upper)),
        ]
        self._sums = expr(f"array({', '.join(f'sum({s})' for s in summands)}) AS sums")

    def first(self) -> tuple[_Sums, np.ndarray, np.ndarray, np.ndarray]:
        """Return each model's sums at zero coefficients, row count, target sum and free terms."""
        non_constant_sql = ", ".join(
            f"min(`{name}`) < max(`{name}`)" for name in self._inputs
        )
        stat_exprs = [
            "count(*) AS rows",
            "sum(_y) AS target_sum",
            f"array(true, {non_constant_sql}) AS free",
        ]
        totals_by_model = self._aggregate(np.zeros(self._shape), *map(expr, stat_exprs))
        row_counts = np.zeros(self._shape[0], dtype=int)
        target_sums = np.zeros(self._shape[0])
        free_terms = np.zeros(self._shape, dtype=bool)
        for index, row in totals_by_model.items():
            row_counts[index], target_sums[index], free_terms[index] = (
                row.rows,
                row.target_sum,
                row.free,
            )
        return self._unpack(totals_by_model), row_counts, target_sums, free_terms

    def at(self, coefficients: np.ndarray) -> _Sums:
        return self._unpack(self._aggregate(coefficients))

    def _aggregate(self, coefficients: np.ndarray, *extra_aggs: Column) -> dict:
        totals = (
            self._examples.withColumn(
                "_coefficients", lookup_matrix_row(coefficients, col("_model"))
            )
            .withColumn("_margin", self._margin)
            .withColumn("_p", expr("1 / (1 + exp(-_margin))"))
            .groupBy("_model")
            .agg(self._sums, *extra_aggs)
        )
        return {row["_model"]: row for row in totals.collect()}

    def _unpack(self, totals_by_model: dict) -> _Sums:
        num_models, num_terms = self._shape
        flat_sums = np.zeros((num_models, 1 + num_terms + len(self._upper[0])))
        for index, row in totals_by_model.items():
            flat_sums[index] = row.sums
        if not np.isfinite(flat_sums).all():
            raise ValueError(
                "Logistic regression needs inputs that are finite and not null"
            )
        hessian = np.zeros((num_models, num_terms, num_terms))
        row_idx, col_idx = self._upper
        hessian[:, row_idx, col_idx] = hessian[:, col_idx, row_idx] = flat_sums[
            :, 1 + num_terms :
        ]
        return _Sums(flat_sums[:, 0], flat_sums[:, 1 : 1 + num_terms], hessian)
