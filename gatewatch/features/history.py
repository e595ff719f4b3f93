"""Build model inputs from any flat flight table, such as the legacy history schema."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    hour,
    lit,
    month,
    struct,
    weekday,
    weekofyear,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, StructField

from gatewatch.aliases import find_present_columns
from gatewatch.functions import coercion
from gatewatch.functions.coercion import quoted_col
from gatewatch.operators.frames import create_local_table, explode_structs
from gatewatch.schemas import LATE_THRESHOLD_MINUTES

# Column names recognised in a flat table, in priority order.
DELAY_FLAG_COLUMN = "is_high_delay"
DELAY_ALIASES = (
    DELAY_FLAG_COLUMN,
    "dep_delay",
    "departure_delay",
    "departure_delay_minutes",
)
DATE_ALIASES = (
    "scheduled_departure_date_local",
    "flight_date",
    "fl_date",
    "date",
    "scheduled_departure_datetime_local",
)
CLOCK_TIME_ALIASES = (
    "crs_dep_time",
    "scheduled_departure",
    "dep_time",
    "scheduled_departure_datetime_local",
)
CONTEXT_COLUMNS = (
    "scheduled_departure_date_local",
    "flight_date",
    "fl_date",
    "date",
    "flight_number",
    "flight_num",
    "tail_number",
    "tail_num",
    "carrier",
    "mkt_carrier",
    "mkt_unique_carrier",
    "airline",
    "origin",
    "dest",
    "destination",
    "scheduled_departure_station_code",
    "scheduled_arrival_station_code",
    "scheduled_departure_datetime_local",
)


@dataclass(frozen=True)
class FeatureBundle:
    """A DataFrame of ``target``, context and feature columns, with the names in each group."""

    rows: DataFrame
    context_columns: list[str]
    feature_columns: list[str]
    date_column: str | None

    def role(self, column_name: str) -> str:
        """Classify a column as ``numeric`` (including booleans), ``categorical`` or ``neither``."""
        data_type = self.rows.schema[column_name].dataType
        if isinstance(data_type, coercion.NUMERIC_TYPES):
            return "numeric"
        return "categorical" if isinstance(data_type, StringType) else "neither"

    @property
    def numeric_columns(self) -> list[str]:
        return [name for name in self.feature_columns if self.role(name) == "numeric"]

    @property
    def categorical_columns(self) -> list[str]:
        return [
            name for name in self.feature_columns if self.role(name) == "categorical"
        ]


def build_feature_bundle(
    flights: DataFrame, late_threshold_minutes: float = LATE_THRESHOLD_MINUTES
) -> FeatureBundle:
    """Derive the target, calendar and time-of-day features of a flat table in one projection.

    The target's source column is dropped to prevent target leakage. Raises ``ValueError`` if
    the table has no delay column.
    """
    column_types = {field.name: field.dataType for field in flights.schema}
    delay_column = next(iter(find_present_columns(DELAY_ALIASES, column_types)), None)
    if delay_column is None:
        raise ValueError(f"No delay column; expected one of {', '.join(DELAY_ALIASES)}")
    date_column = next(iter(find_present_columns(DATE_ALIASES, column_types)), None)
    time_columns = [
        name
        for name in find_present_columns(CLOCK_TIME_ALIASES, column_types)
        if name != date_column
    ]
    context_columns = find_present_columns(CONTEXT_COLUMNS, column_types)

    derived_columns = {}
    if date_column is not None:
        # Use a temporary column so the date is parsed once, not once per calendar feature.
        timestamp = coercion.to_wall_clock(col(date_column), column_types[date_column])
        flights = flights.withColumn("_time", timestamp)
        derived_columns |= _calendar_features(col("_time"))
    for name in time_columns:
        derived_columns[f"{name}_minutes"] = coercion.to_clock_minutes(
            col(name), column_types[name]
        )

    excluded_columns = {
        "target",
        delay_column,
        date_column,
        *time_columns,
        *derived_columns,
    }
    passthrough_columns = [
        name for name in column_types if name not in excluded_columns
    ]
    features_df = flights.select(
        _build_target_label(
            delay_column, column_types[delay_column], late_threshold_minutes
        ).alias("target"),
        *context_columns,
        *(
            quoted_col(name)
            for name in passthrough_columns
            if name not in context_columns
        ),
        *(value.alias(name) for name, value in derived_columns.items()),
    )
    return FeatureBundle(
        features_df,
        context_columns,
        [*passthrough_columns, *derived_columns],
        date_column,
    )


def _build_target_label(
    delay_column: str, data_type: DataType, late_threshold_minutes: float
) -> Column:
    if delay_column == DELAY_FLAG_COLUMN:
        is_late = coercion.to_amount(col(delay_column), data_type) > 0
    else:
        is_late = (
            coercion.to_number(col(delay_column), data_type) >= late_threshold_minutes
        )
    return when(is_late, 1).otherwise(0)


def _calendar_features(timestamp: Column) -> dict[str, Column]:
    return {
        "day_of_week": weekday(timestamp),
        "month": month(timestamp),
        "weekofyear": weekofyear(timestamp),
        "is_weekend": when(weekday(timestamp) >= 5, 1).otherwise(0),
        "hour_of_day": hour(timestamp),
    }


def delay_rates_by_calendar(
    bundle: FeatureBundle, scheduled_minutes_column: str = "crs_dep_time_minutes"
) -> DataFrame:
    """Compute the late departure rate by month, week, weekday, weekend flag and scheduled hour."""
    features = ["month", "weekofyear", "day_of_week", "is_weekend", "planned_hour"]
    # Pre-aggregate to the few distinct combinations so the unpivot does not multiply input rows.
    return (
        bundle.rows.withColumn(
            "planned_hour", expr(f"`{scheduled_minutes_column}` DIV 60")
        )
        .groupBy(*features)
        .agg(count("*").alias("flights"), F.sum("target").alias("late"))
        .unpivot(["flights", "late"], features, "feature", "feature_value")
        .groupBy("feature", "feature_value")
        .agg(
            F.sum("flights").alias("flight_count"), F.sum("late").alias("late_flights")
        )
        .withColumn("late_share", expr("late_flights / flight_count"))
    )


def profile_feature_columns(bundle: FeatureBundle) -> DataFrame:
    """Report each feature's role, non-missing count and distinct count."""
    schema = bundle.rows.schema
    value_structs = (
        struct(
            lit(index).alias("number"),
            _to_canonical_string(schema[name]).alias("value"),
        )
        for index, name in enumerate(bundle.feature_columns)
    )
    counts = (
        bundle.rows.select(explode_structs(value_structs))
        .filter("value IS NOT NULL")
        .groupBy("number")
        .agg(
            count("*").alias("filled_rows"),
            count_distinct("value").alias("distinct_values"),
        )
    )
    roles = create_local_table(
        bundle.rows.sparkSession,
        (
            (index, name, bundle.role(name), name in bundle.context_columns)
            for index, name in enumerate(bundle.feature_columns)
        ),
        "number int, column_name string, column_role string, is_context boolean",
    )
    return roles.join(counts, "number", "left").drop("number").fillna(0)


def _to_canonical_string(field: StructField) -> Column:
    """Cast to a string that preserves value equality.

    NaN becomes null, and adding zero normalises -0.0 to 0.0.
    """
    value = quoted_col(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        value = when(~value.isNaN(), value + 0.0)
    return value.cast("string")
