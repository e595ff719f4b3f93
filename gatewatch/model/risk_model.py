"""The trained risk model: per-fold parameters, saved as a table and applied as one expression."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from gatewatch.folders import FolderPath, exists
from gatewatch.operators.frames import create_local_table, require_columns
from gatewatch.schemas import (
    CONTINUOUS_INPUTS,
    MODEL_INPUTS,
    MODEL_PARAMETERS,
    TABLE_TYPES,
    to_ddl,
)
from gatewatch.sources.tables import table_path, write_table

MODEL_TABLE = "saved_model"

_IMPUTATION_TYPES = {f"filler_{name}": "double" for name in CONTINUOUS_INPUTS}


@dataclass(frozen=True)
class RiskModel:
    """An ensemble of per-fold logistic models, each calibrated with Platt scaling."""

    #: Maps each fold id to its ``MODEL_PARAMETERS`` values. A scale of 0 is treated as 1.
    folds: Mapping[int, Mapping[str, float]]
    #: Training medians used to impute null, NaN and infinite inputs. Models saved without them
    #: fall back to the mean of the folds' centers.
    fillers: Mapping[str, float] = field(default_factory=dict)

    def __post_init__(self):
        if not self.folds:
            raise ValueError("The model has no folds")
        for fold_id, parameters in self.folds.items():
            for name in MODEL_PARAMETERS:
                if parameters.get(name) is None or not math.isfinite(parameters[name]):
                    raise ValueError(
                        f"Fold {fold_id} of the model has no finite {name}"
                    )

    def score(self, features: DataFrame, output_col: str = "risk_score") -> DataFrame:
        """Add each flight's probability of a late departure, averaged over the calibrated folds."""
        require_columns(features, MODEL_INPUTS)
        total_sql = _sum_sql(self._probabilities_sql())
        return features.withColumn(output_col, expr(f"{total_sql} / {len(self.folds)}"))

    def completed(self, features: DataFrame) -> DataFrame:
        """Cast and impute the inputs as in scoring, adding a per-row ``imputed_values`` count."""
        require_columns(features, MODEL_INPUTS)
        missing_count_sql = " + ".join(
            f"int({_finite_sql(name)} IS NULL)" for name in CONTINUOUS_INPUTS
        )
        column_exprs = {**self._inputs_sql(), "imputed_values": missing_count_sql}
        return features.withColumns(
            {name: expr(sql) for name, sql in column_exprs.items()}
        )

    def margins(self) -> Column:
        """Return an array column of each fold's uncalibrated log-odds, ordered by fold id."""
        return expr(f"array({', '.join(self._margins_sql())})")

    def fold_probabilities(self) -> Column:
        """Return an array column of each fold's calibrated probability, ordered by fold id."""
        return expr(f"array({', '.join(self._probabilities_sql())})")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per fold, using the ``saved_model`` table schema."""
        rows = (
            (fold_id, *(parameters[name] for name in MODEL_PARAMETERS))
            for fold_id, parameters in sorted(self.folds.items())
        )
        return create_local_table(spark, rows, to_ddl(TABLE_TYPES[MODEL_TABLE]))

    def importance(self, spark: SparkSession) -> DataFrame:
        """Rank inputs by the magnitude of their mean weight, so opposite-signed folds cancel."""
        importances = {}
        for name in MODEL_INPUTS:
            prefix = "num" if name in CONTINUOUS_INPUTS else "bin"
            importances[f"{prefix}__{name}"] = abs(
                self.by_fold(f"weight_{name}").mean()
            )
        ranked = sorted(
            importances, key=lambda feature: (-importances[feature], feature)
        )
        return create_local_table(
            spark,
            (
                (feature, importances[feature], rank)
                for rank, feature in enumerate(ranked, start=1)
            ),
            "feature string, abs_coef double, importance_rank int",
        )

    def save(self, spark: SparkSession, folder: FolderPath) -> None:
        """Write the ``saved_model`` table to ``folder``, overwriting any existing model."""
        imputation_columns = {
            f"filler_{name}": lit(value) for name, value in self.fillers.items()
        }
        write_table(
            self.to_frame(spark).withColumns(imputation_columns).coalesce(1),
            folder,
            MODEL_TABLE,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: FolderPath) -> "RiskModel":
        """Load the ``saved_model`` table from ``folder``; raise if it is missing or empty."""
        path = table_path(folder, MODEL_TABLE)
        if not exists(spark, path):
            raise FileNotFoundError(f"No saved model at {path}")
        model_df = spark.read.schema(
            to_ddl(TABLE_TYPES[MODEL_TABLE] | _IMPUTATION_TYPES)
        ).parquet(path)
        if not (rows := model_df.collect()):
            raise ValueError(f"The model at {path} has no folds")
        imputation_values = {
            name: rows[0][f"filler_{name}"] for name in CONTINUOUS_INPUTS
        }
        return cls(
            {
                row.fold_id: {name: row[name] for name in MODEL_PARAMETERS}
                for row in rows
            },
            {
                name: value
                for name, value in imputation_values.items()
                if value is not None
            },
        )

    def by_fold(self, parameter: str, default: float | None = None) -> np.ndarray:
        """Return a parameter's values ordered by fold id, using ``default`` where it is missing."""
        return np.array(
            [fold.get(parameter, default) for _, fold in sorted(self.folds.items())]
        )

    def log_odds_coefficients(self) -> np.ndarray:
        """Return each fold's calibrated log-odds as an intercept and slopes on unscaled inputs."""
        intercept, slopes = self.by_fold("intercept"), []
        for name in MODEL_INPUTS:
            scale = self.by_fold(f"scale_{name}", 1.0)
            slopes.append(
                self.by_fold(f"weight_{name}") / np.where(scale == 0, 1.0, scale)
            )
            intercept = intercept - slopes[-1] * self.by_fold(f"center_{name}", 0.0)
        coefficients = (
            np.column_stack([intercept, *slopes]) * self.by_fold("calib_slope")[:, None]
        )
        coefficients[:, 0] += self.by_fold("calib_offset")
        return coefficients

    # Expressions are built as SQL strings because a model has about 250 operations, and the Column
    # API would make a JVM call for each one.

    def _inputs_sql(self) -> dict[str, str]:
        imputation_values = {
            name: self.by_fold(f"center_{name}").mean() for name in CONTINUOUS_INPUTS
        } | self.fillers
        input_exprs = {
            name: f"coalesce({_finite_sql(name)}, {_double_literal_sql(imputation_values[name])})"
            for name in CONTINUOUS_INPUTS
        }
        return input_exprs | {
            "is_international": "if(try_cast(is_international AS int) > 0, 1, 0)"
        }

    def _margins_sql(self) -> list[str]:
        input_exprs = self._inputs_sql()

        def build_term_sql(fold: Mapping[str, float], name: str) -> str:
            center = fold[f"center_{name}"]
            scale = fold[f"scale_{name}"] or 1
            return f"{_double_literal_sql(fold[f'weight_{name}'])} * ({input_exprs[name]} - {_double_literal_sql(center)}) / {_double_literal_sql(scale)}"

        return [
            f"{_double_literal_sql(fold['intercept'])} + {' + '.join(build_term_sql(fold, name) for name in CONTINUOUS_INPUTS)}"
            f" + {_double_literal_sql(fold['weight_is_international'])} * {input_exprs['is_international']}"
            for _, fold in sorted(self.folds.items())
        ]

    def _probabilities_sql(self) -> list[str]:
        fold_terms = zip(
            self.by_fold("calib_slope"),
            self._margins_sql(),
            self.by_fold("calib_offset"),
        )
        return [
            f"1 / (1 + exp(-({_double_literal_sql(slope)} * ({margin}) + {_double_literal_sql(offset)})))"
            for slope, margin, offset in fold_terms
        ]


def _finite_sql(name: str) -> str:
    return f"if(abs(try_cast({name} AS double)) < double('inf'), try_cast({name} AS double), NULL)"


def _sum_sql(terms: list[str], chunk_size: int = 8) -> str:
    """Build a SQL sum in nested chunks to keep the expression tree shallow."""
    partial_sums = [
        f"({' + '.join(terms[i : i + chunk_size])})"
        for i in range(0, len(terms), chunk_size)
    ]
    return partial_sums[0] if len(partial_sums) == 1 else _sum_sql(partial_sums)


def _double_literal_sql(value: float) -> str:
    """Format a value as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"
