"""Generate a full set of test tables made up mostly of edge cases. All values are synthetic."""

import math
import random
from datetime import date, datetime, timedelta

from gatewatch.schemas import (
    ACTUAL_TIME,
    BOOKING_FLAG_COLUMNS,
    DESTINATION,
    EXPORT_TYPES,
    MODEL_INPUTS,
    ORIGIN,
    SCHEDULED_TIME,
)
from tests.tables import make_fold_parameters, append_table_file

# The days around a change to daylight-saving time, which skips 02:00 to 03:00 on March 9.
DAYS = [date(2025, 3, 7) + timedelta(days=n) for n in range(5)]
COMPANIES = ["AX", "AX", "AX", "ax", "AX ", "É\U0001f6eb", None]
NUMBERS = [1, 2, 3, 4, 0, None]
STATIONS = ["AAA", "AAA", "BBB", "CCC", "aaa", " AAA", 'Q,"Q', "ZZZ", None]
FLAGS = [
    "1",
    "0",
    "N",
    "Y",
    "YES",
    "TRUE",
    " yes\t",
    "t",
    "F",
    "2",
    "0.5",
    "-1",
    ".5",
    "1.",
    "1e1",
]
INVALID_VALUES = [
    "",
    " ",
    "NaN",
    "inf",
    "1e999",
    "1f",
    "0x1",
    "1,5",
    "١",
    "1 ",
    " 1",
    None,
]
MEASURES = [0.0, 0.5, 1.0, 1.5, 2.0, 3.0, -1.0, math.nan, math.inf, -math.inf, None]
VALID_TIMESTAMPS = [
    "2025-03-09",
    "3/9/2025",
    "03/09/2025 02:30",
    " 2025-03-09T02:45:30Z\t",
    "2025-03-09 01:50:00-07:00",
    "2025-03-09 03:10-06:00",
    "2025-03-10T23:59+05:30",
]
INVALID_TIMESTAMPS = [
    "2025-02-30",
    "13/1/2025",
    "2025-03-09 24:00",
    "2025-3-9",
    "2025-03-09Z",
    "1234",
    "",
]


def write_tables(data_dir) -> None:
    rng = random.Random(11)
    tables = {
        "flights": _flights(rng),
        "pnr_flight": _make_side_rows(
            rng, 900, dict.fromkeys(BOOKING_FLAG_COLUMNS, FLAGS + INVALID_VALUES)
        ),
        # Remarks have no date, so their dates are all derived from the bookings.
        "pnr_remarks": _make_side_rows(
            rng, 30, {"special_service_request": ["a\nb", "\t", None]}
        ),
        "bag_records": _make_side_rows(
            rng,
            500,
            dict.fromkeys(
                ("bag_count", "bags", "transfer_bag_count", "transfer_bags"), MEASURES
            ),
        ),
        "airports": _make_airports(),
        "saved_model": _model(rng),
        "flight_history": _make_history(rng),
        "score_exports": _make_exports(),
        **_extracts(rng),
    }
    for name, rows in tables.items():
        append_table_file(data_dir, name, rows[::2])
        append_table_file(data_dir, name, rows[1::2])


def _random_received_at(rng) -> datetime:
    return datetime(2025, 3, 9, 2, 30) + timedelta(hours=rng.randrange(48))


def _flights(rng) -> list[dict]:
    rows = []
    for i in range(260):
        day = rng.choice(DAYS)
        scheduled = datetime(
            day.year, day.month, day.day, rng.choice([0, 1, 2, 9, 23]), 30
        )
        delay = timedelta(seconds=rng.choice([-300, 0, 0, 899.5, 900, 2400, 80_000]))
        rows.append(
            {
                "flight_row": 1000 - 3 * i,
                "company_id": rng.choice(COMPANIES),
                "flight_number": rng.choice(NUMBERS),
                "scheduled_departure_date_local": rng.choice([day, day, DAYS[0], None]),
                ORIGIN: rng.choice(STATIONS),
                DESTINATION: rng.choice(STATIONS),
                SCHEDULED_TIME: None if i % 19 == 0 else scheduled,
                ACTUAL_TIME: None if i % 13 == 0 else scheduled + delay,
                "scheduled_ground_time_minutes": rng.choice(
                    [15.0, 40.0, 55.0, *MEASURES]
                ),
                "minimum_turn_minutes": rng.choice([40.0, *MEASURES]),
                "total_seats": rng.choice([7.0, 20.0, 33.5, *MEASURES]),
                "received_at": _random_received_at(rng),
            }
        )
    base_row = {
        **rows[1],
        "company_id": "AX",
        "flight_number": 9,
        ORIGIN: "AAA",
        DESTINATION: "BBB",
    }
    # Add one day with a single flight and one whose flights differ only in row ID.
    rows.append({**base_row, "flight_row": 1, SCHEDULED_TIME: datetime(2025, 3, 20, 8)})
    duplicate_row = {**base_row, SCHEDULED_TIME: datetime(2025, 3, 21, 9)}
    return rows + [{**duplicate_row, "flight_row": -i} for i in range(7)]


def _make_side_rows(rng, count: int, column_values: dict[str, list]) -> list[dict]:
    rows = [
        {
            "company_id": rng.choice(COMPANIES),
            "flight_number": rng.choice([*NUMBERS, 77]),
            "scheduled_departure_date_local": rng.choice([*DAYS, None]),
            "received_at": _random_received_at(rng),
            **{name: rng.choice(options) for name, options in column_values.items()},
        }
        for _ in range(count)
    ]
    return rows + rows[: count // 10]


def _make_airports() -> list[dict]:
    columns = ("airport_row", "station_code", "iso_country_code", "country_iso_code")
    rows = [
        (9, "AAA", "MX", None),
        (2, "AAA", " usa\t", "MX"),
        (3, "BBB", None, "us"),
        (8, "BBB", "US", None),
        (4, "CCC", "", None),
        (5, None, "CA", None),
        (6, "aaa", None, None),
    ]
    return [dict(zip(columns, row)) for row in rows]


def _model(rng) -> list[dict]:
    return [
        {
            "fold_id": fold_id,
            **make_fold_parameters(
                intercept=-1.0,
                calib_slope=rng.uniform(0.7, 1.2),
                scale_sched_turn_slack=30.0,
                scale_dep_hour=5.0,
                center_dep_hour=12.0,
                scale_ssr_rate=0.0,
                **{f"weight_{name}": rng.uniform(-0.4, 0.4) for name in MODEL_INPUTS},
            ),
        }
        for fold_id in (7, 2, 40)
    ]


def _make_history(rng) -> list[dict]:
    time_strings = [
        "930",
        "0930",
        "9:5",
        " 5 ",
        "2400",
        "12345",
        "930.0",
        "09:30:00",
        ":30",
        "-130",
    ]
    column_values = {
        "fl_date": [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS, "2021-01-03", None],
        "carrier": COMPANIES,
        "flight_num": NUMBERS,
        "tail_num": ["", " ", "n1", "N1", None],
        "crs_dep_time": time_strings + INVALID_VALUES,
        "dep_time": time_strings + INVALID_VALUES,
        "dep_delay": ["15", " 15 ", "1.5e1", "14.99", "20d", "-3", *INVALID_VALUES],
        "route_miles": MEASURES,
        "cancelled": [True, False, None],
    }
    return [
        {
            "received_at": _random_received_at(rng),
            **{name: rng.choice(v) for name, v in column_values.items()},
        }
        for _ in range(300)
    ]


def _make_exports() -> list[dict]:
    type_defaults = {"string": "X", "date": DAYS[0], "boolean": False}
    valid_row = {
        name: type_defaults.get(dtype, 0) for name, dtype in EXPORT_TYPES.items()
    }

    def make_export(
        name: str, day: int, sizes=(4, 10, 6), **first_row_overrides
    ) -> list[dict]:
        classes = ["Difficult"] * sizes[0] + ["Medium"] * sizes[1] + ["Easy"] * sizes[2]
        base_row = {
            **valid_row,
            "export_name": name,
            "modified_at": datetime(2025, 3, day, 2, 30),
        }
        rows = [
            {**base_row, "daily_rank": n, "daily_class": c}
            for n, c in enumerate(classes, 1)
        ]
        return [rows[0] | first_row_overrides, *rows[1:]]

    return [
        *make_export(
            "test_on_tolerance.csv",
            9,
            sizes=(5, 10, 5),
            risk_z=math.inf,
            company_id=" ",
        ),
        *make_export("test_beyond_tolerance.csv", 9, sizes=(6, 9, 5)),
        *make_export(
            "test_gaps.csv",
            1,
            risk_z=math.nan,
            company_id="",
            daily_class="",
            dep_date=None,
        ),
        *make_export("test_null_rank.csv", 2, daily_rank=None),
        *make_export(
            "test_repeated_rank.csv", 3, daily_rank=2, modified_at=datetime(2025, 3, 4)
        ),
        *make_export(
            "test_slack.csv", 4, sched_turn_slack=0.1, daily_class="difficult"
        ),
        *make_export("test_nan_turn.csv", 5, turn_min=math.nan, sched_turn_slack=5.0),
        *make_export("test_nan_slack.csv", 6, sched_turn_slack=math.nan),
        *make_export("testing.csv", 20, sizes=(0, 1, 0), daily_class=None),
        *make_export("test_newer.txt", 21),
    ]


def _extracts(rng) -> dict[str, list[dict]]:
    companies = ["AX", "AX", '"AX"', " AX", '""', ""]
    flight_numbers = ["1", "01", "1.0", "2", "2.5", "x"]
    stations = ["AAA", "BBB", '"Q,""Q"', ""]
    text_values = ["Y", "n", " True", "3", '"1,5"', ""]
    numeric_values = ["0", "1", "2", "0.5"] * 9 + ["t"]
    dates = VALID_TIMESTAMPS * 2 + INVALID_TIMESTAMPS
    key_columns = {"company_id": companies, "flight_number": flight_numbers}
    files = {
        ("north/east 1", "flights"): {
            "Company Id": companies,
            "flightNumber": flight_numbers,
            ORIGIN: ["AAA"],
            DESTINATION: stations,
            SCHEDULED_TIME: dates,
            ACTUAL_TIME: dates,
            '"Min, ""Turn"" Minutes"': [str(n) for n in range(60)],
            "capacity": ["-4", "9", "30", "y"],
            "delivery": text_values,
        },
        ("north/east 1", "pnr_flight"): {
            **key_columns,
            "flight_day": INVALID_TIMESTAMPS,
            "flight_date": dates,
            "is_child": numeric_values,
            "lap_child": [""],
            "lap_infant": text_values,
            "stroller": text_values,
        },
        ("north/east 1", "pnr_remarks"): {**key_columns, "dep_date": dates},
        ("north/east 1", "bag_records"): {
            **key_columns,
            "dep_date": dates,
            "is_transfer": text_values,
        },
        ("north/east 1", "airports"): {
            "iata": stations,
            "country": ["US", " usa ", "CA", ""],
        },
        ("007", "flights"): {
            **key_columns,
            "flight_date": dates,
            **dict.fromkeys(["a b", "a+b", "a_b_0"], text_values),
        },
        ("007", "pnr_remarks"): {
            **key_columns,
            "flight_day": dates,
            "": text_values,
            "?": text_values,
        },
        ("007", "bag_records"): {
            **key_columns,
            "dep_date": dates,
            "bags": numeric_values,
            "is_transfer": text_values,
        },
        ("007", "airports"): {"country": ["CA"]},
        ("", "flights"): {"flight_date": dates},
        ("no flights", "bag_records"): {
            "dep_date": dates,
            "transfer_bags": text_values,
        },
    }
    headers = [(*file_key, ",".join(columns)) for file_key, columns in files.items()]
    headers += [("no lines", "flights", "flight_date"), ("no lines", "airports", "")]
    file_lines = [(99, "a line of an unknown file")]
    for file_id, columns in enumerate(files.values()):
        lines = [",".join(map(rng.choice, columns.values())) for _ in range(120)]
        edge_case_lines = [
            "",
            " ",
            '"open',
            'a"b',
            '"a"b',
            ' "a"',
            "," * 30,
            "AX",
            ",".join(columns),
            lines[0],
        ]
        file_lines += [(file_id, text) for text in lines + edge_case_lines]
    return {
        "extract_files": [
            {
                "file_id": file_id,
                "delivery": delivery,
                "dataset": dataset,
                "header_line": header,
            }
            for file_id, (delivery, dataset, header) in enumerate(headers)
        ],
        "extract_lines": [
            {"line_id": 2 * i, "file_id": file_id, "line_text": text}
            for i, (file_id, text) in enumerate(file_lines)
        ],
    }
