"""Source column aliases for each canonical field, after header normalisation."""

from collections.abc import Collection, Iterable

from gatewatch.schemas import (
    ACTUAL_TIME,
    BOOKING_FLAG_COLUMNS,
    DESTINATION,
    FLIGHT_IDENTITY,
    ORIGIN,
    SCHEDULED_TIME,
)

FLIGHT_DAY_ALIASES = (
    "flight_day",
    "scheduled_departure_datetime_local",
    "scheduled_departure_date_local",
    "dep_date",
    "departure_date",
    "flight_date",
)

# A transfer column is either a bag count or a flag that applies to all bags in the row.
TRANSFER_COUNT_ALIASES = ("bags_transfer", "transfer_bag_count", "transfer_bags")
TRANSFER_FLAG_ALIASES = ("transfer_indicator", "is_transfer", "is_transfer_bag")

# Accepted column names per dataset and field, in priority order.
ALIASED_FIELDS = {
    "flights": {
        "scheduled_time": (
            SCHEDULED_TIME,
            "scheduled_departure_date_local",
            "flight_date",
        ),
        "turn_sched": (
            "scheduled_ground_time_minutes",
            "scheduled_ground_minutes",
            "scheduled_turn_time_minutes",
            "scheduled_turn_minutes",
        ),
        "turn_min": (
            "minimum_turn_minutes",
            "minimum_turn_time_minutes",
            "min_turn_minutes",
        ),
        "total_seats": (
            "total_seats",
            "seats_total",
            "seat_capacity",
            "seat_count",
            "available_seats",
            "seats_available",
            "capacity",
        ),
    },
    "pnr_flight": {
        "flight_day": FLIGHT_DAY_ALIASES,
        "basic_economy_pax": (
            "basic_economy_pax",
            "basic_economy_flag",
            "is_basic_economy",
            "basic_economy_indicator",
        ),
        "is_child_count": ("is_child", "child_flag", "is_child_indicator"),
        "lap_child_count": ("lap_child", "lap_child_flag", "lap_infant"),
        "stroller_users": (
            "stroller_users",
            "stroller_flag",
            "stroller",
            "stroller_indicator",
        ),
    },
    "pnr_remarks": {"flight_day": ("flight_day",)},
    "bag_records": {
        "flight_day": FLIGHT_DAY_ALIASES,
        "bags_total": ("bag_count", "bags", "bag_quantity", "bag_total"),
        "bags_transfer": (*TRANSFER_COUNT_ALIASES, *TRANSFER_FLAG_ALIASES),
    },
    "airports": {
        "station_code": ("station_code", "airport_code", "iata_code", "iata", "code"),
        "country": ("iso_country_code", "country_iso_code", "country_code", "country"),
    },
}

# Key columns that identify the flight a row belongs to.
KEY_COLUMNS = {
    "flights": FLIGHT_IDENTITY,
    "pnr_flight": ("company_id", "flight_number"),
    "pnr_remarks": ("company_id", "flight_number"),
    "bag_records": ("company_id", "flight_number"),
    "airports": (),
}

# Fields that are matched by their canonical name only.
UNALIASED_FIELDS = {**KEY_COLUMNS, "flights": (*FLIGHT_IDENTITY, ACTUAL_TIME)}

ACCEPTED_COLUMN_NAMES = {
    dataset: {**{name: (name,) for name in UNALIASED_FIELDS[dataset]}, **fields}
    for dataset, fields in ALIASED_FIELDS.items()
}

# Columns that are reported when missing, even if another alias is present.
EXPECTED_COLUMNS = {
    "flights": (
        SCHEDULED_TIME,
        ACTUAL_TIME,
        ORIGIN,
        DESTINATION,
        "scheduled_ground_time_minutes",
        "minimum_turn_minutes",
        "total_seats",
    ),
    "pnr_flight": BOOKING_FLAG_COLUMNS,
    "pnr_remarks": (),
    "bag_records": ("bag_count", "bags", "transfer_bag_count", "transfer_bags"),
    "airports": ("station_code", "iso_country_code", "country_iso_code"),
}


def find_present_columns(
    candidates: Iterable[str], columns: Collection[str]
) -> list[str]:
    """Return the ``candidates`` that are present in ``columns``, preserving candidate order."""
    return [name for name in candidates if name in columns]
