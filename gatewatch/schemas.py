"""Table schemas and column groups shared across jobs."""

ORIGIN = "scheduled_departure_station_code"
DESTINATION = "scheduled_arrival_station_code"
SCHEDULED_TIME = "scheduled_departure_datetime_local"
ACTUAL_TIME = "actual_departure_datetime_local"

# A departure is late if it is delayed by at least this many minutes.
LATE_THRESHOLD_MINUTES = 15

# Join key from bookings, service requests and bags to flights. It does not include stations.
FLIGHT_KEY = ("company_id", "flight_number", "flight_day")
FLIGHT_IDENTITY = ("company_id", "flight_number", ORIGIN, DESTINATION)

PASSENGER_FLAGS = (
    "basic_economy_pax",
    "is_child_count",
    "lap_child_count",
    "stroller_users",
)
COUNT_COLUMNS = (
    "total_pax",
    *PASSENGER_FLAGS,
    "ssr_count",
    "bags_total",
    "bags_transfer",
)

SCHEDULE_COLUMNS = (
    "dep_date",
    "dep_hour",
    "dow",
    "turn_sched",
    "turn_min",
    "sched_turn_slack",
)

FEATURE_COLUMNS = (
    *FLIGHT_IDENTITY,
    *SCHEDULE_COLUMNS,
    "total_pax",
    *PASSENGER_FLAGS,
    "load_factor",
    "pct_basic_econ",
    "pct_children",
    "stroller_rate",
    "ssr_count",
    "ssr_rate",
    "bags_total",
    "bags_transfer",
    "transfer_bag_ratio",
    "is_international",
    "dep_delay_min",
    "is_high_delay",
)

CONTINUOUS_INPUTS = (
    "sched_turn_slack",
    "transfer_bag_ratio",
    "load_factor",
    "ssr_rate",
    "pct_children",
    "pct_basic_econ",
    "stroller_rate",
    "dep_hour",
)
MODEL_INPUTS = (*CONTINUOUS_INPUTS, "is_international")

MODEL_PARAMETERS = (
    "intercept",
    "calib_slope",
    "calib_offset",
    *(f"weight_{name}" for name in MODEL_INPUTS),
    *(f"center_{name}" for name in CONTINUOUS_INPUTS),
    *(f"scale_{name}" for name in CONTINUOUS_INPUTS),
)

EXPORT_TYPES = {
    "company_id": "string",
    "flight_number": "bigint",
    ORIGIN: "string",
    DESTINATION: "string",
    "dep_date": "date",
    "dep_hour": "int",
    "dow": "int",
    "turn_sched": "double",
    "turn_min": "double",
    "sched_turn_slack": "double",
    "transfer_bag_ratio": "double",
    "load_factor": "double",
    "ssr_rate": "double",
    "pct_children": "double",
    "pct_basic_econ": "double",
    "stroller_rate": "double",
    "dep_delay_min": "double",
    "is_high_delay": "boolean",
    "is_international": "boolean",
    "risk_score": "double",
    "risk_z": "double",
    "daily_rank": "bigint",
    "daily_class": "string",
}
EXPORT_COLUMNS = tuple(EXPORT_TYPES)

# Each booking flag has two columns; a legacy system populates only the second of each pair.
BOOKING_FLAG_COLUMNS = (
    "basic_economy_flag",
    "basic_economy_pax",
    "is_child",
    "child_flag",
    "lap_child",
    "lap_child_flag",
    "stroller_flag",
    "stroller_indicator",
)

# Columns present in every loaded flights table; null-filled if missing from the source file.
FLIGHT_KEY_TYPES = {
    "company_id": "string",
    "flight_number": "bigint",
    "scheduled_departure_date_local": "date",
    ORIGIN: "string",
    DESTINATION: "string",
}

SIDE_TABLES = ("pnr_flight", "pnr_remarks", "bag_records")
FEEDS = ("flights", *SIDE_TABLES)
INPUT_TABLES = (*FEEDS, "airports")

# Maps each order-sensitive table to the column that holds its row position.
ROW_IDS = {"flights": "flight_row", "airports": "airport_row"}

TABLE_TYPES = {
    "flights": {
        "flight_row": "bigint",
        **FLIGHT_KEY_TYPES,
        SCHEDULED_TIME: "timestamp_ntz",
        ACTUAL_TIME: "timestamp_ntz",
        "scheduled_ground_time_minutes": "double",
        "minimum_turn_minutes": "double",
        "total_seats": "double",
        "received_at": "timestamp_ntz",
    },
    "pnr_flight": {
        "record_locator": "string",
        "company_id": "string",
        "flight_number": "bigint",
        "scheduled_departure_date_local": "date",
        **dict.fromkeys(BOOKING_FLAG_COLUMNS, "string"),
        "received_at": "timestamp_ntz",
    },
    "pnr_remarks": {
        "record_locator": "string",
        "company_id": "string",
        "flight_number": "bigint",
        "flight_day": "date",
        "special_service_request": "string",
        "received_at": "timestamp_ntz",
    },
    "bag_records": {
        "bag_tag": "string",
        "company_id": "string",
        "flight_number": "bigint",
        "scheduled_departure_date_local": "date",
        "bag_count": "double",
        "bags": "double",
        "transfer_bag_count": "double",
        "transfer_bags": "double",
        "received_at": "timestamp_ntz",
    },
    "airports": {
        "airport_row": "bigint",
        "station_code": "string",
        "iso_country_code": "string",
        "country_iso_code": "string",
        "airport_name": "string",
    },
    "extract_files": {
        "file_id": "bigint",
        "delivery": "string",
        "dataset": "string",
        "header_line": "string",
    },
    "extract_lines": {"line_id": "bigint", "file_id": "bigint", "line_text": "string"},
    "flight_history": {
        "fl_date": "string",
        "carrier": "string",
        "flight_num": "bigint",
        "tail_num": "string",
        "origin": "string",
        "dest": "string",
        "crs_dep_time": "string",
        "dep_time": "string",
        "dep_delay": "string",
        "route_miles": "double",
        "cancelled": "boolean",
        "received_at": "timestamp_ntz",
    },
    "saved_model": {"fold_id": "bigint", **dict.fromkeys(MODEL_PARAMETERS, "double")},
    "score_exports": {
        "export_name": "string",
        "modified_at": "timestamp_ntz",
        **EXPORT_TYPES,
    },
}


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a mapping of column names to data types into a Spark DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


def offset_column(time_column: str) -> str:
    """Return the name of the optional UTC offset column for a local timestamp column."""
    return f"{time_column}_utc_offset"
