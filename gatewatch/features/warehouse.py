"""The warehouse variant of the feature table, with standard SQL semantics.

It reports the source data as is, whereas the model variant cleans it for modelling. All flights
are kept, unknown values stay null, ratios are not clipped, null join keys never match, and each
pair of flag or count columns is coalesced per row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    hour,
    lit,
    min_by,
    when,
)

from gatewatch.features.table import RATIO_DEFINITIONS
from gatewatch.features.totals import merge_totals
from gatewatch.functions.arithmetic import finite, seconds_between
from gatewatch.operators.frames import ensure_columns, named
from gatewatch.operators.joins import join_salted, join_lookup
from gatewatch.schemas import (
    ACTUAL_TIME,
    DESTINATION,
    FLIGHT_KEY,
    LATE_THRESHOLD_MINUTES,
    ORIGIN,
    SCHEDULED_TIME,
    TABLE_TYPES,
)

# Flag values treated as true, matched exactly.
TRUTHY_VALUES = ("1", "Y", "YES", "TRUE")

# Maps each total to its (primary, fallback) columns; the fallback applies if the primary is null.
FLAG_COLUMN_PAIRS = {
    "basic_economy_pax": ("basic_economy_flag", "basic_economy_pax"),
    "is_child_count": ("is_child", "child_flag"),
    "lap_child_count": ("lap_child", "lap_child_flag"),
    "stroller_users": ("stroller_flag", "stroller_indicator"),
}
BAG_COLUMN_PAIRS = {
    "bags_total": ("bag_count", "bags"),
    "bags_transfer": ("transfer_bag_count", "transfer_bags"),
}

WAREHOUSE_COLUMNS = (
    "flight_row",
    *FLIGHT_KEY,
    ORIGIN,
    DESTINATION,
    SCHEDULED_TIME,
    ACTUAL_TIME,
    "turn_sched",
    "turn_min",
    "sched_turn_slack",
    "total_seats",
    "total_pax",
    *FLAG_COLUMN_PAIRS,
    "load_factor",
    "pct_basic_econ",
    "pct_children",
    "stroller_rate",
    *BAG_COLUMN_PAIRS,
    "transfer_bag_ratio",
    "ssr_count",
    "ssr_rate",
    "is_international",
    "dep_hour",
    "dep_delay_min",
    "is_high_delay",
)

_COLUMN_RENAMES = {
    "scheduled_departure_date_local": "flight_day",
    "scheduled_ground_time_minutes": "turn_sched",
    "minimum_turn_minutes": "turn_min",
    "station_code": DESTINATION,
}


def build_warehouse_table(
    flights: DataFrame,
    pnr_flight: DataFrame,
    pnr_remarks: DataFrame,
    bag_records: DataFrame,
    airports: DataFrame,
) -> DataFrame:
    """Build the warehouse feature table from five inputs with the standard schemas."""
    flag_counts = {
        name: count_if(coalesce(*pair).isin(*TRUTHY_VALUES))
        for name, pair in FLAG_COLUMN_PAIRS.items()
    }
    bag_sums = {
        name: F.sum(coalesce(*pair, lit(0.0)))
        for name, pair in BAG_COLUMN_PAIRS.items()
    }
    totals = merge_totals(
        [
            _aggregate_by_flight_key(
                _standardize_columns(pnr_flight, "pnr_flight"),
                total_pax=count("*"),
                **flag_counts,
            ),
            _aggregate_by_flight_key(
                _standardize_columns(pnr_remarks, "pnr_remarks"), ssr_count=count("*")
            ),
            _aggregate_by_flight_key(
                _standardize_columns(bag_records, "bag_records"), **bag_sums
            ),
        ]
    )
    is_international = ~coalesce(
        "iso_country_code", "country_iso_code", lit("US")
    ).rlike(r"(?i)\AUS\z")
    stations = (
        _standardize_columns(airports, "airports")
        .dropna(subset=DESTINATION)
        .groupBy(DESTINATION)
        .agg(
            min_by(is_international, "airport_row")
            .cast("int")
            .alias("is_international")
        )
    )
    delay_minutes = seconds_between(col(SCHEDULED_TIME), col(ACTUAL_TIME)) / 60
    derived_columns = {
        **{
            name: expr(f"try_divide(nvl({a}, 0), {b})")
            for name, (a, b) in RATIO_DEFINITIONS.items()
        },
        "sched_turn_slack": expr("nvl(turn_sched, 0) - nvl(turn_min, 0)"),
        "dep_hour": hour(SCHEDULED_TIME),
        "dep_delay_min": delay_minutes,
        "is_high_delay": when(delay_minutes >= LATE_THRESHOLD_MINUTES, 1).otherwise(0),
    }
    df = join_salted(
        _standardize_columns(flights, "flights"),
        totals,
        FLIGHT_KEY,
        spread_by=["flight_row"],
    )
    df = join_lookup(df, stations, [DESTINATION], spread_by=["flight_row"])
    return df.withColumns(derived_columns).select(*WAREHOUSE_COLUMNS)


def _standardize_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Select and rename the standard columns, using null for absent columns, NaN and infinities."""
    column_types = TABLE_TYPES[table_name]
    return ensure_columns(df, column_types).select(
        *(
            (finite(col(column)) if data_type == "double" else col(column)).alias(
                _COLUMN_RENAMES.get(column, column)
            )
            for column, data_type in column_types.items()
        )
    )


def _aggregate_by_flight_key(df: DataFrame, **aggregations: Column) -> DataFrame:
    """Aggregate by flight key, dropping rows with a null key column since they can never match."""
    has_complete_key = " AND ".join(f"{column} IS NOT NULL" for column in FLIGHT_KEY)
    return df.filter(has_complete_key).groupBy(*FLIGHT_KEY).agg(*named(**aggregations))
