"""Resolve canonical fields from inputs with varying column names and types.

Feature jobs request fields such as ``total_seats`` instead of referencing source columns. Each
field resolves to the first of its aliases present in the table. Resolution is per table: a null
in the resolved column does not fall back to a lower-priority alias.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import DataType, StringType

from gatewatch.aliases import ACCEPTED_COLUMN_NAMES, find_present_columns
from gatewatch.functions import coercion, parsing
from gatewatch.operators.scratch import checkpoint
from gatewatch.schemas import ROW_IDS, offset_column


class FieldResolver(ABC):
    """Expose a dataset's rows and the column expressions for its canonical fields."""

    rows: DataFrame
    #: Columns that isolate data from unrelated providers. Every key is prefixed with them.
    scope: tuple[str, ...] = ()
    #: Name of the unique row ID column, which increases in input order.
    row_id: str

    @abstractmethod
    def source(self, field: str) -> Column:
        """Return the name of the field's source column, or null if there is none."""

    @abstractmethod
    def text(self, field: str) -> Column:
        """Return the field's raw value as a string."""

    @abstractmethod
    def whole_number(self, field: str) -> Column:
        """Return the field as a ``bigint``, or null."""

    @abstractmethod
    def amount(self, field: str) -> Column:
        """Return the field as a numeric flag or count; never null."""

    @abstractmethod
    def wall_clock(self, field: str) -> Column:
        """Return the field as a local timestamp, or null."""

    @abstractmethod
    def utc_offset(self, field: str) -> Column:
        """Return a timestamp field's UTC offset in minutes, or null."""

    @abstractmethod
    def flight_day(self) -> Column:
        """Return the flight key's date, from the first alias column with a valid timestamp."""

    @abstractmethod
    def dateless(self) -> Column | None:
        """Return a predicate for rows from tables with no valid flight day.

        Returns ``None`` if there are no such tables.
        """

    def flight_key(self) -> list[Column]:
        """Return the key columns: scope, company, flight number and flight day."""
        return [
            *map(col, self.scope),
            self.text("company_id").alias("company_id"),
            self.whole_number("flight_number").alias("flight_number"),
            self.flight_day().alias("flight_day"),
        ]


class TableFieldResolver(FieldResolver):
    """Resolve fields from a DataFrame's schema while the query plan is built.

    ``aliases`` overrides the accepted column names per field, for providers with custom names.
    """

    def __init__(
        self,
        table: DataFrame,
        dataset: str,
        aliases: Mapping[str, Sequence[str]] | None = None,
    ):
        self.rows = table
        self._accepted = {**ACCEPTED_COLUMN_NAMES[dataset], **(aliases or {})}
        self._types = {field.name: field.dataType for field in table.schema}
        if dataset in ROW_IDS:
            self.row_id = ROW_IDS[dataset]
            if self.row_id not in self._types:
                # Checkpoint so that the generated IDs are stable for all downstream reads.
                self.rows = checkpoint(
                    table.withColumn(self.row_id, monotonically_increasing_id())
                )

    def source(self, field: str) -> Column:
        return lit(self._column(field)).cast("string")

    def text(self, field: str) -> Column:
        return self._read(self._column(field), lambda value, _: value.cast("string"))

    def whole_number(self, field: str) -> Column:
        return self._read(self._column(field), coercion.to_whole_number)

    def amount(self, field: str) -> Column:
        return self._read(self._column(field), coercion.to_amount)

    def wall_clock(self, field: str) -> Column:
        return self._read(self._column(field), coercion.to_wall_clock)

    def utc_offset(self, field: str) -> Column:
        column_name = self._column(field)
        if self._types.get(column_name) == StringType():
            return parsing.utc_offset_minutes(col(column_name))
        if column_name is not None and offset_column(column_name) in self._types:
            return col(offset_column(column_name))
        return lit(None).cast("int")

    def flight_day(self) -> Column:
        return self._read(self._day_column, coercion.to_day)

    def dateless(self) -> Column | None:
        return None if self._holds_a_day(self._day_column) else lit(True)

    @cached_property
    def _day_column(self) -> str | None:
        """Return the first candidate column with a valid date, falling back to the last.

        The fallback needs no scan: if it has no valid date either, no candidate does.
        """
        *preferred, fallback = find_present_columns(
            self._accepted["flight_day"], self._types
        ) or [None]
        return next(filter(self._holds_a_day, preferred), fallback)

    def _holds_a_day(self, column_name: str | None) -> bool:
        return not self.rows.filter(
            self._read(column_name, coercion.to_day).isNotNull()
        ).isEmpty()

    def _column(self, field: str) -> str | None:
        return next(
            iter(find_present_columns(self._accepted[field], self._types)), None
        )

    def _read(
        self, column_name: str | None, convert: Callable[[Column, DataType], Column]
    ) -> Column:
        if column_name is None:
            return convert(lit(None).cast("string"), StringType())
        return convert(col(column_name), self._types[column_name])


FieldSource = DataFrame | FieldResolver


def as_field_resolver(source: FieldSource, dataset: str) -> FieldResolver:
    """Wrap a DataFrame in a :class:`TableFieldResolver`; return an existing resolver unchanged."""
    return (
        source
        if isinstance(source, FieldResolver)
        else TableFieldResolver(source, dataset)
    )
