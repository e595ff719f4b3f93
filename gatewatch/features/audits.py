"""Data quality audits for the feature table's inputs and joins.

The feature table fills missing and unmatched values with zero. These reports show how often
that happens, so that problems are caught before they silently affect model training.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from gatewatch.features.fields import as_field_resolver
from gatewatch.features.flights import build_destination_flags, select_flight_keys
from gatewatch.features.store import to_ledger_entries
from gatewatch.functions import parsing
from gatewatch.functions.coercion import quoted_col, is_missing
from gatewatch.operators.frames import named, explode_structs, stack
from gatewatch.operators.joins import join_null_safe
from gatewatch.schemas import (
    BOOKING_FLAG_COLUMNS,
    DESTINATION,
    FLIGHT_IDENTITY,
    FLIGHT_KEY,
    ORIGIN,
)

# Absolute tolerance for comparing a feature's model and warehouse values.
EQUALITY_TOLERANCE = 1e-9


def column_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report missing and blank counts and the fill rate for every column of every table."""
    return stack(_compute_column_coverage(name, df) for name, df in tables.items())


def _compute_column_coverage(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = []
    for field in df.schema:
        value = quoted_col(field.name)
        is_string = isinstance(field.dataType, StringType)
        counts = named(
            column_name=lit(field.name),
            row_count=count("*"),
            missing_rows=count_if(is_missing(value, field.dataType)),
            blank_rows=(
                count_if(parsing.is_blank(value)) if is_string else lit(0).cast("long")
            ),
        )
        column_stats.append(struct(*counts))
    return (
        df.agg(array(*column_stats).alias("columns"))
        .select(lit(table_name).alias("table_name"), inline("columns"))
        .withColumn(
            "filled_share",
            expr("try_divide(row_count - missing_rows - blank_rows, row_count)"),
        )
    )


def indicator_spellings(bookings: DataFrame) -> DataFrame:
    """Report each distinct raw value in the booking flag columns, its count and how it parses."""
    raw_value = col("raw_value")
    read_as = (
        when(raw_value.isNull(), "missing")
        .when(parsing.as_number(raw_value).isNotNull(), "number")
        .when(
            parsing.matches_any_word(
                raw_value, parsing.TRUE_STRINGS + parsing.FALSE_STRINGS
            ),
            "word",
        )
        .otherwise("junk")
    )
    return (
        bookings.unpivot([], list(BOOKING_FLAG_COLUMNS), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"))
        .withColumns({"amount": parsing.as_amount(raw_value), "read_as": read_as})
    )


def audit_international_flags(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Report each destination's flight count, airport lookup match and international flag."""
    flight_counts = flights.groupBy(DESTINATION).agg(count("*").alias("flight_count"))
    flag = col("is_international")
    return join_null_safe(
        flight_counts, build_destination_flags(airports), [DESTINATION], "left"
    ).select(
        DESTINATION,
        "flight_count",
        *named(listed=flag.isNotNull(), is_international=coalesce(flag, lit(False))),
    )


def join_coverage(
    flights: DataFrame, side_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count matched rows, unmatched rows and unmatched flights for each side table.

    ``flights`` must be the output of :func:`prepare_flights`. All tables are unioned and counted
    by key in a single aggregation, which avoids a join.
    """
    keys_by_table = {"flights": select_flight_keys(flights)}
    for name, df in side_tables.items():
        keys_by_table[name] = df.select(*as_field_resolver(df, name).flight_key())
    tagged_keys = (
        df.withColumn("source", lit(i)) for i, df in enumerate(keys_by_table.values())
    )
    counts_by_key = (
        stack(tagged_keys)
        .groupBy(*FLIGHT_KEY)
        .agg(
            *(
                expr(f"count_if(source = {i}) AS {name}")
                for i, name in enumerate(keys_by_table)
            )
        )
    )

    def sum_where(measure: str, condition: str) -> Column:
        return expr(f"coalesce(sum({measure}) FILTER (WHERE {condition}), 0)")

    is_unmatched = "flight_day IS NOT NULL AND flights = 0"
    table_stats = (
        named(
            table_name=lit(name),
            row_count=sum_where(name, "true"),
            undated_rows=sum_where(name, "flight_day IS NULL"),
            matched_rows=sum_where(name, "flights > 0"),
            unmatched_rows=sum_where(name, is_unmatched),
            unmatched_keys=sum_where("1", f"{is_unmatched} AND {name} > 0"),
            flights_without=sum_where("flights", f"{name} = 0"),
        )
        for name in side_tables
    )
    return counts_by_key.select(
        explode_structs(struct(*stats) for stats in table_stats)
    )


def feed_lateness(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count each feed's dated rows by ingestion lag, in days after the flight date.

    Early rows have a lag of 0. ``landed_share`` is the cumulative fraction of rows received,
    which shows how complete a day's features are after that many days.
    """
    days_late = expr(
        "greatest(datediff(date(received_at), flight_day), 0) AS days_late"
    )
    lags = (
        df.select(lit(name).alias("table_name"), days_late)
        for name, df in to_ledger_entries(feeds).items()
    )
    window = Window.partitionBy("table_name")
    cumulative_share = F.sum("row_count").over(window.orderBy("days_late")) / F.sum(
        "row_count"
    ).over(window)
    return (
        stack(lags)
        .groupBy("table_name", "days_late")
        .agg(count("*").alias("row_count"))
        .withColumn("landed_share", cumulative_share)
    )


def repeated_flight_keys(flights: DataFrame, passengers: DataFrame) -> DataFrame:
    """Report duplicate keys among prepared flights and the resulting passenger overcount."""
    duplicate_keys = (
        flights.withColumnRenamed("dep_date", "flight_day")
        .groupBy(*FLIGHT_KEY)
        .agg(
            count("*").alias("flight_count"),
            F.min("flight_row").alias("first_flight_row"),
            count_distinct(struct(ORIGIN, DESTINATION)).alias("route_count"),
        )
        .filter("flight_count > 1")
    )
    return (
        join_null_safe(
            duplicate_keys,
            passengers.select(*FLIGHT_KEY, "total_pax"),
            FLIGHT_KEY,
            "left",
        )
        .fillna({"total_pax": 0})
        .withColumn(
            "overcounted_pax", expr("try_multiply(total_pax, flight_count - 1)")
        )
    )


def feature_variant_diff(features: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Count the flights whose model and warehouse values differ, for each shared feature column."""
    excluded_columns = {"flight_row", *FLIGHT_IDENTITY}
    shared_columns = sorted(
        set(features.columns) & set(warehouse.columns) - excluded_columns
    )
    joined_df = features.alias("model").join(warehouse.alias("warehouse"), "flight_row")
    column_stats = (expr(f"""struct(
                '{name}' AS column_name,
                count(*) AS compared_rows,
                count_if(warehouse.{name} IS NULL) AS null_rows,
                count_if(abs(double(model.{name}) - double(warehouse.{name}))
                         > {EQUALITY_TOLERANCE}) AS different_rows
            )""") for name in shared_columns)
    return joined_df.select(explode_structs(column_stats)).withColumn(
        "equal_rows", expr("compared_rows - null_rows - different_rows")
    )
