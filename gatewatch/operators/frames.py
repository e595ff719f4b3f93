"""Utilities for creating, validating and reshaping DataFrames."""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    explode,
    from_json,
    inline,
    lit,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a settings or parameter table that the planner knows is small. NaN becomes null.

    Converting through Arrow produces a local relation; a Python list would need Python workers.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    columns = list(zip(*rows, strict=True)) or [()] * len(arrow_schema)
    arrays = [
        pa.array(values, field.type, from_pandas=True)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return spark.createDataFrame(pa.table(arrays, schema=arrow_schema), spark_schema)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any columns in ``names`` that are missing from ``df``."""
    columns = set(df.columns)
    if missing := [name for name in names if name not in columns]:
        raise ValueError(f"Required columns are absent: {', '.join(missing)}")


def ensure_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add each missing column in ``column_types`` as a typed null."""
    columns = set(df.columns)
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in column_types.items()
        if name not in columns
    }
    return df.withColumns(missing) if missing else df


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def named(**columns: Column) -> list[Column]:
    """Alias each column with its keyword."""
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.expr(f"sum(`{name}`) AS `{name}`") for name in names]


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode structs that share a schema into one row each."""
    return inline(array(*structs))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Catalyst pushes a filter through a projection by inlining the projected expressions, but it
    cannot push a filter on a generator's output below that generator.
    """
    return explode(array(expr))


def lookup_matrix_row(matrix: ArrayLike, index: Column) -> Column:
    """Look up ``matrix[index]`` in a small matrix embedded in the query plan.

    The matrix is a single literal, so plans that differ only in its values share generated code.
    """
    matrix_json = json.dumps(np.asarray(matrix, dtype=float).tolist())
    return element_at(
        from_json(lit(matrix_json), "array<array<double>>"), index.cast("int") + 1
    )


def pages(df: DataFrame, key: str, size: int = 1_000) -> Iterator[list[Row]]:
    """Yield pages of at most ``size`` rows, using keyset pagination on the unique ``key``."""
    page = df.orderBy(key).take(size)
    while page:
        yield page
        remaining_df = df.where(col(key) > page[-1][key])
        page = remaining_df.orderBy(key).take(size) if len(page) == size else []


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs don't leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
