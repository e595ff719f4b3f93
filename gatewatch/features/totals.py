"""Aggregate bookings, service requests and bags to one row per flight key.

These are the largest inputs. Each is scanned once and partially aggregated before the shuffle,
so even a hot key with a third of the rows shuffles only one row per task. Undated rows are
dropped; a null company or flight number is a valid key value.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit, when

from gatewatch.aliases import TRANSFER_FLAG_ALIASES
from gatewatch.features.fields import FieldResolver, FieldSource, as_field_resolver
from gatewatch.operators.frames import named, stack, sum_columns
from gatewatch.operators.joins import join_null_safe
from gatewatch.operators.scratch import checkpoint
from gatewatch.schemas import FLIGHT_KEY, PASSENGER_FLAGS


def booking_amounts(fields: FieldResolver) -> dict[str, Column]:
    """Return the amounts to sum per booking: one passenger and the value of each flag."""
    return {
        "total_pax": lit(1),
        **{flag: fields.amount(flag) for flag in PASSENGER_FLAGS},
    }


def request_amounts(_: FieldResolver) -> dict[str, Column]:
    """Return the amounts to sum per remark: one service request, regardless of type."""
    return {"ssr_count": lit(1)}


def bag_amounts(fields: FieldResolver) -> dict[str, Column]:
    """Return the amounts to sum per bag record. Without a count column, each row is one bag."""
    bag_count = when(fields.source("bags_total").isNull(), 1.0).otherwise(
        fields.amount("bags_total")
    )
    is_flag_column = fields.source("bags_transfer").isin(*TRANSFER_FLAG_ALIASES)
    transfer_count = fields.amount("bags_transfer") * when(
        is_flag_column, bag_count
    ).otherwise(1.0)
    return {"bags_total": bag_count, "bags_transfer": transfer_count}


def passenger_mix(bookings: FieldSource) -> DataFrame:
    """Sum passengers, basic economy fares, children, lap infants and strollers per flight key."""
    fields = as_field_resolver(bookings, "pnr_flight")
    return _sum_by_flight_key(fields, booking_amounts(fields))


def bag_totals(bags: FieldSource) -> DataFrame:
    """Sum total and transfer bags per flight key, without rounding or clipping."""
    fields = as_field_resolver(bags, "bag_records")
    return _sum_by_flight_key(fields, bag_amounts(fields))


def request_counts(
    remarks: FieldSource, booked_keys: DataFrame | None = None
) -> DataFrame:
    """Count service requests per flight key.

    If a remarks table has no dated rows, dates are backfilled from ``booked_keys``, as in
    :func:`backfill_request_days`. If it has any dated row, the undated rows are dropped.
    """
    fields = as_field_resolver(remarks, "pnr_remarks")
    needs_backfill = None if booked_keys is None else fields.dateless()
    if needs_backfill is None:
        return _sum_by_flight_key(fields, request_amounts(fields))
    counts = checkpoint(_count_remarks(fields, needs_backfill.alias("dateless")))
    dated_counts = counts.filter("flight_day IS NOT NULL").drop("dateless")
    return dated_counts.unionByName(
        _join_counts_to_booked_days(fields, counts.filter("dateless"), booked_keys)
    )


def backfill_request_days(remarks: FieldSource, booked_keys: DataFrame) -> DataFrame:
    """Count each remark on every day that has bookings for its company and flight number.

    ``booked_keys`` has one row per booked flight key, like the output of :func:`passenger_mix`.
    """
    fields = as_field_resolver(remarks, "pnr_remarks")
    return _join_counts_to_booked_days(fields, _count_remarks(fields), booked_keys)


def merge_totals(
    aggregates: Iterable[DataFrame], scope: Sequence[str] = ()
) -> DataFrame:
    """Combine aggregates into one row per key, so that flights need one join instead of three."""
    union_df = stack(aggregates)
    key_columns = [*scope, *FLIGHT_KEY]
    return union_df.groupBy(*key_columns).agg(
        *sum_columns(name for name in union_df.columns if name not in key_columns)
    )


def _sum_by_flight_key(fields: FieldResolver, amounts: dict[str, Column]) -> DataFrame:
    return (
        fields.rows.select(*fields.flight_key(), *named(**amounts))
        .filter("flight_day IS NOT NULL")
        .groupBy(*fields.scope, *FLIGHT_KEY)
        .agg(*sum_columns(amounts))
    )


def _count_remarks(fields: FieldResolver, *extra_keys: Column) -> DataFrame:
    return fields.rows.groupBy(*fields.flight_key(), *extra_keys).agg(
        count("*").alias("ssr_count")
    )


def _join_counts_to_booked_days(
    fields: FieldResolver, counts: DataFrame, booked_keys: DataFrame
) -> DataFrame:
    """Join counts to booked days, aggregating first to avoid fanning out individual remarks."""
    join_key = [*fields.scope, "company_id", "flight_number"]
    counts_by_key = counts.groupBy(*join_key).agg(*sum_columns(["ssr_count"]))
    return join_null_safe(
        booked_keys.select(*join_key, "flight_day"), counts_by_key, join_key, "inner"
    )
