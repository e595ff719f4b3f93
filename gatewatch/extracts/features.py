"""Map raw CSV lines to canonical fields and build the feature table from them.

The source column for a field varies by file. The mapping is resolved once per file in a small
layout table, which is joined to the lines. The feature jobs then run unchanged over all
deliveries at once. Every key is prefixed with the delivery to keep deliveries isolated.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, get

from gatewatch.aliases import ACCEPTED_COLUMN_NAMES, ALIASED_FIELDS
from gatewatch.extracts.scan import Extracts
from gatewatch.features import totals
from gatewatch.features.fields import FieldResolver
from gatewatch.features.flights import build_destination_flags, prepare_flights
from gatewatch.features.table import join_features
from gatewatch.functions import parsing
from gatewatch.functions.csv_text import unquote
from gatewatch.operators.frames import with_pushdown_barrier, run_concurrently
from gatewatch.operators.scratch import checkpoint

SCOPE_COLUMNS = ("delivery",)

_ALIAS_COLUMNS = {
    n for fields in ALIASED_FIELDS.values() for names in fields.values() for n in names
}
_SOURCE_COLUMNS = {
    n
    for fields in ACCEPTED_COLUMN_NAMES.values()
    for names in fields.values()
    for n in names
}


def _source_column_sql(dataset: str, field: str) -> str:
    """Build SQL over the layout table that picks the field's first alias present in the file.

    For ``flight_day``, the column must also contain at least one parseable timestamp.
    """
    available_col = "dated_columns" if field == "flight_day" else "column_names"
    aliases_sql = ", ".join(
        f"'{name}'" for name in ACCEPTED_COLUMN_NAMES[dataset][field]
    )
    return f"get(filter(array({aliases_sql}), name -> array_contains({available_col}, name)), 0)"


def _layouts(extracts: Extracts, profile_df: DataFrame, *agg_exprs: str) -> DataFrame:
    """Return each file's header with the names of its timestamp-bearing and numeric columns."""
    agg_exprs += (
        "collect_list(column_name) FILTER (WHERE time_count > 0) AS dated_columns",
        "collect_list(column_name) FILTER (WHERE inferred_type = 'number') AS number_columns",
    )
    file_stats_df = profile_df.groupBy("file_id").agg(*map(expr, agg_exprs))
    return file_stats_df.join(extracts.headers, "file_id", "right")


def resolve_aliases(extracts: Extracts) -> DataFrame:
    """Return the source column and its non-null row count for each file and canonical field."""
    layouts_df = _layouts(
        extracts,
        extracts.profile(),
        "max(row_count) AS row_count",
        "collect_list(struct(column_name AS name, filled_rows)) AS fill",
    )
    when_clauses = (
        f"WHEN '{dataset}' THEN map("
        + ", ".join(
            f"'{field}', {_source_column_sql(dataset, field)}" for field in fields
        )
        + ")"
        for dataset, fields in ALIASED_FIELDS.items()
    )
    field_sources = explode(expr(f"CASE dataset {' '.join(when_clauses)} END"))
    return layouts_df.select(
        "*", field_sources.alias("field_name", "source_column")
    ).selectExpr(
        "file_id",
        "field_name",
        "source_column",
        "nvl(row_count, 0) AS row_count",
        "nvl(get(filter(fill, c -> c.name = source_column), 0).filled_rows, 0) AS filled_rows",
    )


class ExtractFields(FieldResolver):
    """Resolve one dataset's canonical fields from the accepted lines of all its files."""

    scope = SCOPE_COLUMNS
    row_id = "line_id"

    def __init__(self, extracts: Extracts, layouts_df: DataFrame, dataset: str):
        fields = list(ACCEPTED_COLUMN_NAMES[dataset])
        source_exprs = (
            f"{_source_column_sql(dataset, f)} AS {f}_source" for f in fields
        )
        layouts_df = layouts_df.selectExpr("*", *source_exprs).selectExpr(
            "*",
            *(
                f"int(array_position(column_names, {f}_source)) - 1 AS {f}_at"
                for f in fields
            ),
            *(
                f"array_contains(number_columns, {f}_source) AS {f}_numeric"
                for f in fields
            ),
        )
        self.rows = (
            extracts.split(layouts_df, dataset)
            .filter("accepted")
            .withColumns(
                {field: unquote(get("pieces", f"{field}_at")) for field in fields}
            )
        )
        # Rows are filtered on these timestamps; block predicate pushdown to avoid parsing twice.
        self._times = [
            field for field in fields if field in ("scheduled_time", "flight_day")
        ]
        for field in self._times:
            parsed_time = with_pushdown_barrier(parsing.as_wall_clock(col(field)))
            self.rows = self.rows.withColumn(f"{field}_parsed", parsed_time)

    def source(self, field: str) -> Column:
        return col(f"{field}_source")

    def text(self, field: str) -> Column:
        return col(field)

    def whole_number(self, field: str) -> Column:
        return parsing.as_whole_number(col(field))

    def amount(self, field: str) -> Column:
        return parsing.as_amount(col(field), words_count=~col(f"{field}_numeric"))

    def wall_clock(self, field: str) -> Column:
        if field in self._times:
            return col(f"{field}_parsed")
        return parsing.as_wall_clock(col(field))

    def utc_offset(self, field: str) -> Column:
        return parsing.utc_offset_minutes(col(field))

    def flight_day(self) -> Column:
        return self.wall_clock("flight_day").cast("date")

    def dateless(self) -> Column:
        return self.source("flight_day").isNull()


class DeliveryFeatures:
    """Feature jobs for raw deliveries. The constructor profiles the lines once for all jobs."""

    def __init__(self, extracts: Extracts):
        self._extracts = extracts
        self._layouts = checkpoint(_layouts(extracts, extracts.profile(_ALIAS_COLUMNS)))

    def flights(self) -> DataFrame:
        """Return one typed row per flight line that has a scheduled time."""
        return prepare_flights(self._fields("flights"))

    def passenger_mix(self) -> DataFrame:
        """Aggregate passenger counts and passenger mix per delivery and flight key."""
        return totals.passenger_mix(self._fields("pnr_flight"))

    def request_counts(self, booking_keys: DataFrame | None = None) -> DataFrame:
        """Count service requests per delivery and flight key; undated files use booking dates."""
        booking_keys = self.passenger_mix() if booking_keys is None else booking_keys
        return totals.request_counts(self._fields("pnr_remarks"), booking_keys)

    def bag_totals(self) -> DataFrame:
        """Aggregate total and transfer bag counts per delivery and flight key."""
        return totals.bag_totals(self._fields("bag_records"))

    def feature_table(self) -> DataFrame:
        """Build the feature table, keyed by ``line_id``, for every delivery that has flights."""
        passengers, flights, destinations, remark_fields, bags = run_concurrently(
            self._layouts.sparkSession,
            [
                lambda: checkpoint(self.passenger_mix()),
                lambda: checkpoint(self.flights()),
                lambda: checkpoint(build_destination_flags(self._fields("airports"))),
                lambda: self._fields("pnr_remarks"),
                self.bag_totals,
            ],
        )
        aggregates = [
            passengers,
            totals.request_counts(remark_fields, passengers),
            bags,
        ]
        totals_df = totals.merge_totals(aggregates, SCOPE_COLUMNS)
        return join_features(
            flights, totals_df, destinations, row_id="line_id", scope=SCOPE_COLUMNS
        )

    def _fields(self, dataset: str) -> ExtractFields:
        return ExtractFields(self._extracts, self._layouts, dataset)


@contextmanager
def delivered_features(extracts: Extracts) -> Iterator[DataFrame]:
    """Yield the feature table for all deliveries, built from a single scan of their lines.

    Materialise the result inside the ``with`` block, as it reads from a temporary staging table.
    """
    with extracts.split_once(_SOURCE_COLUMNS) as staged_extracts:
        yield DeliveryFeatures(staged_extracts).feature_table()
