"""Features derived from the flight record and its destination airport."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, hour, lit, min_by, weekday

from gatewatch.features.fields import FieldSource, as_field_resolver
from gatewatch.functions.arithmetic import seconds_between
from gatewatch.functions.parsing import matches_any_word
from gatewatch.operators.frames import named
from gatewatch.schemas import (
    ACTUAL_TIME,
    DESTINATION,
    FLIGHT_KEY,
    LATE_THRESHOLD_MINUTES,
    ORIGIN,
)

# Country codes of domestic stations, matched case-insensitively.
DOMESTIC_COUNTRIES = ("US", "USA")


def prepare_flights(flights: FieldSource, keep: Sequence[str] = ()) -> DataFrame:
    """Filter to flights with a scheduled time and derive calendar, turn slack and delay features.

    Rows are not deduplicated. Missing measures default to 0, as does the delay of a flight with
    no actual time. Calendar features use local time; the delay accounts for a change in UTC
    offset when both timestamps have one. ``keep`` lists additional columns to pass through.
    """
    fields = as_field_resolver(flights, "flights")
    scheduled = fields.wall_clock("scheduled_time")
    offset_diff = fields.utc_offset(ACTUAL_TIME) - fields.utc_offset("scheduled_time")
    seconds = seconds_between(scheduled, fields.wall_clock(ACTUAL_TIME))
    delay_minutes = coalesce(
        (seconds - 60 * coalesce(offset_diff, lit(0))) / 60, lit(0.0)
    )
    turn_sched = fields.amount("turn_sched")
    turn_min = fields.amount("turn_min")
    return fields.rows.filter(scheduled.isNotNull()).select(
        fields.row_id,
        *fields.scope,
        fields.text("company_id").alias("company_id"),
        fields.whole_number("flight_number").alias("flight_number"),
        fields.text(ORIGIN).alias(ORIGIN),
        fields.text(DESTINATION).alias(DESTINATION),
        *named(
            dep_date=scheduled.cast("date"),
            dep_hour=hour(scheduled),
            dow=weekday(scheduled),
            turn_sched=turn_sched,
            turn_min=turn_min,
            sched_turn_slack=turn_sched - turn_min,
            total_seats=greatest(fields.amount("total_seats"), lit(0.0)),
            dep_delay_min=delay_minutes,
            is_high_delay=delay_minutes >= LATE_THRESHOLD_MINUTES,
        ),
        *keep,
    )


def select_flight_keys(prepared_flights: DataFrame) -> DataFrame:
    """Select the flight key columns, renamed to match the side tables."""
    return prepared_flights.select("company_id", "flight_number", "dep_date").toDF(
        *FLIGHT_KEY
    )


def is_tight_turn() -> Column:
    """Return whether the scheduled ground time is at or below the minimum turn time."""
    return col("turn_sched") <= col("turn_min")


def build_destination_flags(airports: FieldSource) -> DataFrame:
    """Build a lookup table with one ``is_international`` flag per station.

    Stations are deduplicated by keeping the first row. A null country counts as international,
    but an input with no country column or no station column produces no rows.
    """
    fields = as_field_resolver(airports, "airports")
    has_required_columns = (
        fields.source("station_code").isNotNull() & fields.source("country").isNotNull()
    )
    is_international = ~coalesce(
        matches_any_word(fields.text("country"), DOMESTIC_COUNTRIES), lit(False)
    )
    return (
        fields.rows.filter(has_required_columns)
        .groupBy(*fields.scope, fields.text("station_code").alias(DESTINATION))
        .agg(min_by(is_international, fields.row_id).alias("is_international"))
    )
