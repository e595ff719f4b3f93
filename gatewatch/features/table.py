"""Build the feature table: load, passenger mix, service requests and bags per scheduled flight."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, lit

from gatewatch.features.fields import FieldSource
from gatewatch.features.flights import build_destination_flags, prepare_flights
from gatewatch.features.totals import (
    bag_totals,
    merge_totals,
    passenger_mix,
    request_counts,
)
from gatewatch.functions.arithmetic import ratio, share, whole_count
from gatewatch.operators.frames import ensure_columns
from gatewatch.operators.joins import join_salted, join_lookup
from gatewatch.schemas import COUNT_COLUMNS, DESTINATION, FEATURE_COLUMNS

# Maps each ratio to its (numerator, denominator) columns.
RATIO_DEFINITIONS = {
    "load_factor": ("total_pax", "total_seats"),
    "pct_basic_econ": ("basic_economy_pax", "total_pax"),
    "pct_children": ("is_child_count", "total_pax"),
    "stroller_rate": ("stroller_users", "total_pax"),
    "ssr_rate": ("ssr_count", "total_pax"),
    "transfer_bag_ratio": ("bags_transfer", "bags_total"),
}


def build_feature_table(
    flights: FieldSource,
    pnr_flight: FieldSource | None = None,
    pnr_remarks: FieldSource | None = None,
    bag_records: FieldSource | None = None,
    airports: FieldSource | None = None,
) -> DataFrame:
    """Build the feature table from DataFrames or ``TableFieldResolver`` inputs with custom aliases.

    An omitted side table is treated as empty. Side tables never add or remove flights, and
    flights with a duplicate key each receive that key's full totals.
    """
    return join_features(
        prepare_flights(flights),
        aggregate_side_tables(pnr_flight, pnr_remarks, bag_records),
        None if airports is None else build_destination_flags(airports),
    )


def aggregate_side_tables(
    pnr_flight: FieldSource | None,
    pnr_remarks: FieldSource | None,
    bag_records: FieldSource | None,
) -> DataFrame | None:
    """Aggregate the side tables to one row per flight key; return ``None`` if none is given."""
    passengers = None if pnr_flight is None else passenger_mix(pnr_flight)
    requests = None if pnr_remarks is None else request_counts(pnr_remarks, passengers)
    bags = None if bag_records is None else bag_totals(bag_records)
    aggregates = [df for df in (passengers, requests, bags) if df is not None]
    return merge_totals(aggregates) if aggregates else None


def join_features(
    flights: DataFrame,
    totals: DataFrame | None,
    destinations: DataFrame | None,
    *,
    row_id: str = "flight_row",
    scope: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join prepared flights to their totals and destination flags, then derive the ratios.

    Counts are rounded half to even before the ratios are computed. Unmatched counts default to 0
    and unmatched destinations to domestic. ``keep`` lists additional columns to pass through
    from either side.
    """
    df = flights
    if totals is not None:
        # Put the highest-cardinality column first so the join's sort rarely compares the others.
        join_key = ["flight_number", "dep_date", "company_id", *scope]
        df = join_salted(
            df, totals.withColumnRenamed("flight_day", "dep_date"), join_key, [row_id]
        )
    if destinations is not None:
        df = join_lookup(df, destinations, [*scope, DESTINATION], spread_by=[row_id])
    df = ensure_columns(
        df, {**dict.fromkeys(COUNT_COLUMNS, "double"), "is_international": "boolean"}
    )
    # A passenger can make several requests, so ssr_rate is the only ratio not capped at 1.
    derived_columns = {
        name: (ratio if name == "ssr_rate" else share)(numerator, denominator)
        for name, (numerator, denominator) in RATIO_DEFINITIONS.items()
    }
    derived_columns["is_international"] = coalesce("is_international", lit(False))
    return (
        df.withColumns({name: whole_count(name) for name in COUNT_COLUMNS})
        .withColumns(derived_columns)
        .select(row_id, *scope, *FEATURE_COLUMNS, *keep)
    )


def sort_by_flight_key(features: DataFrame, row_id: str = "flight_row") -> DataFrame:
    """Sort by company, date and flight number. The row ID spreads a hot key over many tasks."""
    sort_columns = ("company_id", "dep_date", "flight_number", row_id)
    return features.orderBy(*map(asc_nulls_last, sort_columns))
