"""Build small tables for tests."""

from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from gatewatch.schemas import (
    ACTUAL_TIME,
    CONTINUOUS_INPUTS,
    DESTINATION,
    MODEL_PARAMETERS,
    ORIGIN,
    SCHEDULED_TIME,
    TABLE_TYPES,
)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

MONDAY = date(2024, 1, 1)

# Disable coalescing and auto-broadcast so small shuffles keep eight partitions, as at full scale.
MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration values."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def make_df(spark, schema: str, rows):
    """Create a DataFrame from tuples. Unlike in a parameter table, NaN values are preserved."""
    types = dict(column.split() for column in schema.split(", "))
    return spark.createDataFrame(
        arrow_table(types, [dict(zip(types, row)) for row in rows])
    )


def make_standard_table(spark, name: str, rows):
    """Create a standard table from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(arrow_table(TABLE_TYPES[name], rows))


def append_table_file(directory, name: str, rows) -> None:
    """Append dictionaries or an Arrow table to a standard table as one Parquet file."""
    table = rows if isinstance(rows, pa.Table) else arrow_table(TABLE_TYPES[name], rows)
    table_dir = Path(directory, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def read(directory, name: str) -> pa.Table:
    return pq.read_table(Path(directory, f"{name}.parquet"))


def read_csv_parts(directory) -> pd.DataFrame:
    """Read a directory's CSV part files in filename order, with all columns as strings."""
    parts = sorted(Path(directory).glob("part-*.csv"))
    return pd.concat(
        pd.read_csv(part, dtype=str, keep_default_na=False) for part in parts
    )


def read_text_parts(directory) -> list[str]:
    parts = sorted(Path(directory).glob("part-*.txt"))
    return [line for part in parts for line in part.read_text().splitlines()]


def flight(
    row: int, number: int | None = 1, day: int = 0, hour: int = 8, delay=0, **changes
):
    """Build a synthetic flight record scheduled ``day`` days after ``MONDAY``."""
    scheduled = datetime(2024, 1, 1, hour) + timedelta(days=day)
    return {
        "flight_row": row,
        "company_id": "AX",
        "flight_number": number,
        "scheduled_departure_date_local": scheduled.date(),
        ORIGIN: "AAA",
        DESTINATION: "BBB",
        SCHEDULED_TIME: scheduled,
        ACTUAL_TIME: scheduled + timedelta(minutes=delay),
        "scheduled_ground_time_minutes": 60,
        "minimum_turn_minutes": 40,
        "total_seats": 10,
        "received_at": scheduled,
        **changes,
    }


def side_row(number: int | None = 1, day: int | None = 0, **changes):
    """Build a synthetic booking, remark or bag record for :func:`flight`."""
    flight_day = None if day is None else MONDAY + timedelta(days=day)
    return {
        "company_id": "AX",
        "flight_number": number,
        "scheduled_departure_date_local": flight_day,
        "flight_day": flight_day,
        "received_at": datetime(2024, 1, 1),
        **changes,
    }


def make_fold_parameters(**changes) -> dict[str, float]:
    """Build fold parameters with zero weights and identity calibration, then apply ``changes``."""
    unit_parameters = ("calib_slope", *(f"scale_{name}" for name in CONTINUOUS_INPUTS))
    return {
        **dict.fromkeys(MODEL_PARAMETERS, 0.0),
        **dict.fromkeys(unit_parameters, 1.0),
        **changes,
    }


def random_features(num_rows: int, seed: int = 0, days: int = 5) -> pd.DataFrame:
    """Generate features where later departure hours and less turn slack make delays more likely."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        {name: rng.random(num_rows).round(2) for name in CONTINUOUS_INPUTS}
    )
    pdf["sched_turn_slack"] = rng.normal(30, 25, num_rows).round()
    pdf["dep_hour"] = rng.integers(5, 23, num_rows)
    pdf["is_international"] = rng.random(num_rows) < 0.2
    log_odds = -2.4 + 0.15 * pdf.dep_hour - 0.02 * pdf.sched_turn_slack
    pdf["is_high_delay"] = rng.random(num_rows) < 1 / (1 + np.exp(-log_odds))
    pdf["flight_row"] = np.arange(num_rows) * 3
    pdf["dep_date"] = [
        MONDAY + timedelta(int(day)) for day in rng.integers(0, days, num_rows)
    ]
    return pdf


def from_pandas(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def arrow_table(types, rows) -> pa.Table:
    schema = pa.schema(
        {name: ARROW_TYPES[type_name] for name, type_name in types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)
