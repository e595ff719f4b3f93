"""Model monitoring: per-flight score explanations and input drift detection."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    count,
    element_at,
    lit,
    struct,
    when,
)

from gatewatch.model.risk_model import RiskModel
from gatewatch.operators.frames import named, explode_structs
from gatewatch.schemas import CONTINUOUS_INPUTS, MODEL_INPUTS

# An input has drifted when its daily mean differs from the training mean by more than this many
# training standard deviations.
DRIFT_THRESHOLD = 0.5


def explain_scores(model: RiskModel, features: DataFrame) -> DataFrame:
    """Return each flight's score and the inputs that raise and lower its risk the most.

    An input's effect is its contribution to the calibrated log-odds relative to an average
    domestic flight, averaged over the folds. The ``raising_*`` or ``lowering_*`` columns are null
    if no input has an effect in that direction.
    """
    slopes = model.log_odds_coefficients()[:, 1:]
    centers = np.array(
        [model.by_fold(f"center_{name}", 0.0) for name in MODEL_INPUTS]
    ).T
    offsets = (slopes * centers).mean(axis=0)
    linear_terms = zip(MODEL_INPUTS, slopes.mean(axis=0).tolist(), offsets.tolist())
    effects = {
        name: col(name).cast("double") * slope - offset
        for name, slope, offset in linear_terms
    }

    def build_effect_columns(
        prefix: str, effect: Column, condition: Column
    ) -> list[Column]:
        position = array_position("effects", effect).cast("int")
        return [
            when(condition, element_at(lit(list(effects)), position)).alias(
                f"{prefix}_feature"
            ),
            when(condition, effect).alias(f"{prefix}_effect"),
        ]

    max_effect = array_max("effects")
    min_effect = array_min("effects")
    scored_df = model.completed(model.score(features))
    scored_df = scored_df.withColumn("effects", array(*effects.values()))
    return scored_df.select(
        "flight_row",
        "dep_date",
        "risk_score",
        *build_effect_columns("raising", max_effect, max_effect > 0),
        *build_effect_columns("lowering", min_effect, min_effect < 0),
    )


def input_drift(
    model: RiskModel, features: DataFrame, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Compute the standardized shift from the training mean per date and continuous input.

    This needs no labels, so it can detect a broken feed before the day's first departure.
    """

    def build_drift_struct(name: str) -> Column:
        center = float(np.mean(model.by_fold(f"center_{name}")))
        scale = float(
            np.mean([value or 1.0 for value in model.by_fold(f"scale_{name}")])
        )
        mean = avg(name)
        return struct(
            *named(feature=lit(name), mean_value=mean, shift=(mean - center) / scale)
        )

    return (
        features.groupBy("dep_date")
        .agg(
            count("*").alias("flight_count"),
            explode_structs(map(build_drift_struct, CONTINUOUS_INPUTS)),
        )
        .withColumn("drifted", F.abs("shift") > threshold)
    )
