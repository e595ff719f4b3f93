"""Train models in batches: one per airport, or one per day on a trailing window.

Neither job imputes missing values; both require non-null inputs, as in the feature table.
"""

from collections.abc import Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, expr, lit, nanvl, unix_date

from gatewatch.model.matrix import (
    DEFAULT_SEED,
    NUM_FOLDS,
    Scaling,
    select_model_inputs,
    shuffled,
)
from gatewatch.model.training import MIN_CLASS_SIZE, TERMS, train_group_models
from gatewatch.operators.frames import (
    create_local_table,
    pages,
    lookup_matrix_row,
    stack,
)
from gatewatch.operators.logistic import MAX_MODELS, fit_logistic_models, margin
from gatewatch.operators.ordering import with_row_number
from gatewatch.operators.scratch import checkpoint
from gatewatch.schemas import MODEL_INPUTS, ORIGIN

WINDOW_DAYS = 14

_STATION_SCHEMA = (
    f"{ORIGIN} string, term string, flight_count bigint, coefficient double"
)


def station_models(
    features: DataFrame, stations_per_turn: int = MAX_MODELS
) -> DataFrame:
    """Fit a separately scaled logistic model for each airport with enough flights per class.

    Airports are fitted in batches of up to ``stations_per_turn``. A batch shares its passes over
    the data, so a hub with most of the flights is spread across all tasks.
    """
    spark = features.sparkSession
    inputs_df = checkpoint(
        select_model_inputs(features, [ORIGIN]).filter(col(ORIGIN).isNotNull())
    )
    eligible_df = (
        inputs_df.groupBy(ORIGIN)
        .agg(expr("least(count_if(target = 0), count_if(target = 1)) AS smaller_class"))
        .filter(col("smaller_class") >= MIN_CLASS_SIZE)
    )
    batch_dfs = [
        checkpoint(_fit_station_batch(inputs_df, [row[ORIGIN] for row in page]))
        for page in pages(eligible_df, ORIGIN, stations_per_turn)
    ]
    return stack([create_local_table(spark, [], _STATION_SCHEMA), *batch_dfs])


def _fit_station_batch(inputs_df: DataFrame, stations: Sequence[str]) -> DataFrame:
    """Fit one batch of airports. The batch size is bounded, so their ids are safe to broadcast."""
    spark = inputs_df.sparkSession
    station_ids_df = create_local_table(
        spark, enumerate(stations), f"station int, {ORIGIN} string"
    )
    batch_df = inputs_df.join(broadcast(station_ids_df), ORIGIN)
    scaling = Scaling.of(batch_df, col("station"), len(stations))
    fits = fit_logistic_models(
        checkpoint(scaling.apply(batch_df).drop(ORIGIN)),
        MODEL_INPUTS,
        col("target"),
        model=col("station"),
        models=len(stations),
    )
    return create_local_table(
        spark,
        (
            (station, term, flight_count, coefficient)
            for station, flight_count, coefficients in zip(
                stations, fits.rows, fits.coefficients
            )
            for term, coefficient in zip(TERMS, coefficients)
        ),
        _STATION_SCHEMA,
    )


def rolling_scores(
    features: DataFrame,
    window_days: int = WINDOW_DAYS,
    seed: int = DEFAULT_SEED,
    days_per_turn: int = MAX_MODELS // NUM_FOLDS,
) -> DataFrame:
    """Score each date with a calibrated model trained only on the preceding ``window_days``.

    Dates without a full window are omitted; the score is null if a window has too few flights of
    either class. All windows in a batch of ``days_per_turn`` days share their training passes.
    Flights are exploded into their windows on the fly, so the overlap is never materialized or
    shuffled.
    """
    inputs_df = select_model_inputs(features, ["flight_row", "dep_date"])
    # Number the rows of each class by date so that all windows assign folds from a single sort.
    sort_keys = ["dep_date", *shuffled(seed, "flight_row")]
    numbered_df = with_row_number(inputs_df, "place", sort_keys, by=["target"])
    inputs_df = checkpoint(numbered_df.withColumn("day", unix_date("dep_date")))
    daily_counts_df = inputs_df.groupBy("day").agg(
        expr("count_if(target = 0)"), F.sum("target")
    )
    daily_counts = np.array(
        sorted(map(tuple, daily_counts_df.collect())), dtype=np.int64
    ).reshape(-1, 3)
    days = [
        int(day)
        for day in daily_counts[:, 0]
        if day >= daily_counts[0, 0] + window_days
    ]

    empty_df = inputs_df.filter(lit(False)).selectExpr(
        "*", "bigint(NULL) AS training_flights", "double(NULL) AS risk_score"
    )
    batches = (
        list(batch)
        for _, batch in groupby(days, lambda day: (day - days[0]) // days_per_turn)
    )
    scored_dfs = (
        _score_days(inputs_df, daily_counts, batch[0], batch[-1], window_days)
        for batch in batches
    )
    return stack([empty_df, *scored_dfs]).selectExpr(
        "flight_row",
        "dep_date",
        "target = 1 AS is_high_delay",
        "training_flights",
        "risk_score",
    )


def _score_days(
    inputs_df: DataFrame,
    daily_counts: np.ndarray,
    first_day: int,
    last_day: int,
    window_days: int,
) -> DataFrame:
    """Train and score ``first_day`` through ``last_day``, indexing their windows from 0.

    ``daily_counts`` has one row per day with flights: (day, negative count, positive count).
    """
    window_starts = np.arange(first_day, last_day + 1) - window_days
    prior_counts = [
        daily_counts[daily_counts[:, 0] < start, 1:].sum(axis=0)
        for start in window_starts
    ]
    index_in_window = (
        col("place") - 1 - lookup_matrix_row(prior_counts, col("window"))[col("target")]
    )
    scoring_days_sql = f"sequence(greatest(day + 1, {first_day}), least(day + {window_days}, {last_day}))"
    windows_df = (
        inputs_df.filter(col("day").between(first_day - window_days, last_day - 1))
        .withColumn("window", expr(f"explode({scoring_days_sql})"))
        .withColumn("window", col("window") - first_day)
        .withColumn("fold_id", index_in_window.cast("bigint") % NUM_FOLDS)
    )
    scaling = Scaling.of(windows_df, col("window"), len(window_starts))
    models = train_group_models(windows_df, scaling)

    window_id = col("day") - first_day
    batch_df = inputs_df.filter(col("day").between(first_day, last_day)).withColumn(
        "training_flights",
        lookup_matrix_row(scaling.flights[:, None], window_id)[0].cast("bigint"),
    )
    nan_coefficients = np.full((NUM_FOLDS, len(TERMS)), np.nan)
    coefficients = np.array(
        [
            model.log_odds_coefficients() if model else nan_coefficients
            for model in models
        ]
    )
    fold_columns = {
        f"_fold_{i}": lookup_matrix_row(coefficients[:, i], window_id)
        for i in range(NUM_FOLDS)
    }
    score = (
        sum(1 / (1 + exp(-margin(fold_col, MODEL_INPUTS))) for fold_col in fold_columns)
        / NUM_FOLDS
    )
    scored_df = batch_df.withColumns(fold_columns).withColumn(
        "risk_score", nanvl(score, lit(None))
    )
    return scored_df.drop(*fold_columns)
