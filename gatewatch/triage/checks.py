"""The four data quality checks for exports: completeness, ranks, class shares and slack.

Each check takes ``by``, the columns that identify an export, and returns a DataFrame instead of
raising, so a whole archive can be checked at once. A missing column is treated as all null.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from gatewatch.operators.frames import ensure_columns, named, explode_structs
from gatewatch.operators.quantiles import as_fraction
from gatewatch.schemas import EXPORT_COLUMNS, EXPORT_TYPES
from gatewatch.triage.bands import CLASSES, EXPORT_RULE, BandRule

SHARE_TOLERANCE = 0.05
SLACK_TOLERANCE = 1e-6

# Maps each check to its failure count column, in reporting order.
FAILURE_COUNT_COLUMNS = {
    "completeness": "missing_values",
    "ranks": "bad_rank_dates",
    "shares": "bad_class_shares",
    "slack": "slack_violations",
}

# Spark treats NaN as greater than any number, so convert it to null before comparing.
_TIGHT_TURN_SQL = "turn_sched <= nanvl(turn_min, NULL)"
_SLACK_VIOLATION_SQL = (
    f"{_TIGHT_TURN_SQL} AND nanvl(sched_turn_slack, NULL) > {SLACK_TOLERANCE}"
)
_RANKS_VALID_SQL = (
    "distinct_ranks = row_count AND min_rank = 1 AND max_rank = row_count"
)


class InvalidExport(ValueError):
    """Raised when an export fails a check."""


def check_completeness(
    df: DataFrame, by: Sequence[str] = (), required: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Count null, NaN and empty string values per export and required column."""
    df, missing_predicates = _build_missing_predicates(df, required)
    column_stats = (
        expr(f"struct('{name}' AS column_name, count_if({predicate}) AS missing_rows)")
        for name, predicate in missing_predicates.items()
    )
    return (
        df.groupBy(*by)
        .agg(*named(row_count=count("*"), columns=array(*column_stats)))
        .select(*by, "row_count", inline("columns"))
        .selectExpr(
            *by,
            "column_name",
            "row_count",
            "missing_rows",
            "missing_rows = 0 AS passed",
        )
    )


def check_daily_ranks(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Check that ranks run from 1 to n per export and date, using aggregates to avoid a sort."""
    daily_df = (
        ensure_columns(df, EXPORT_TYPES).groupBy(*by, "dep_date").agg(*_rank_counts())
    )
    return daily_df.withColumn("passed", expr(_RANKS_VALID_SQL))


def check_class_shares(
    df: DataFrame,
    by: Sequence[str] = (),
    rule: BandRule = EXPORT_RULE,
    tolerance: float = SHARE_TOLERANCE,
) -> DataFrame:
    """Check per export that each class's share of labelled rows is within tolerance of ``rule``."""
    counts_df = (
        ensure_columns(df, EXPORT_TYPES).groupBy(*by).agg(*named(**_class_counts()))
    )
    class_results = (
        named(
            daily_class=lit(name),
            row_count=col(name),
            expected_share=lit(float(expected)),
            actual_share=expr(f"{name} / greatest(labelled, 1)"),
            passed=_share_within_tolerance(name, expected, tolerance),
        )
        for name, expected in rule.shares.items()
    )
    return counts_df.select(
        *by, explode_structs(struct(*fields) for fields in class_results)
    )


def check_slack(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each export's tight turns and how many of them report positive slack."""
    return (
        ensure_columns(df, EXPORT_TYPES)
        .groupBy(*by)
        .agg(
            expr(f"count_if({_TIGHT_TURN_SQL}) AS tight_turns"),
            expr(f"count_if({_SLACK_VIOLATION_SQL}) AS slack_violations"),
        )
        .withColumn("passed", col("slack_violations") == 0)
    )


def run_all_checks(
    df: DataFrame,
    by: Sequence[str] = (),
    rule: BandRule = EXPORT_RULE,
    *,
    tolerance: float = SHARE_TOLERANCE,
    required: Sequence[str] = EXPORT_COLUMNS,
    greatest: Sequence[str] = (),
) -> DataFrame:
    """Run all four checks in one scan, returning one summary row per export.

    Each row has the failure counts, the first failed check and a PASS or FAIL verdict. An export
    with no rows fails as ``empty``. ``greatest`` lists columns whose maximum is also reported.
    """
    df, missing_predicates = _build_missing_predicates(
        ensure_columns(df, EXPORT_TYPES), required
    )
    count_exprs = {
        "missing_values": expr(
            f"sum({' + '.join(f'int({predicate})' for predicate in missing_predicates.values())})"
        ),
        "slack_violations": expr(f"count_if({_SLACK_VIOLATION_SQL})"),
        **_class_counts(),
    }
    max_exprs = [F.max(name).alias(name) for name in greatest]
    daily_df = df.groupBy(*by, "dep_date").agg(
        *_rank_counts(), *named(**count_exprs), *max_exprs
    )
    summary_df = daily_df.groupBy(*by).agg(
        expr(f"count_if(NOT ({_RANKS_VALID_SQL})) AS bad_rank_dates"),
        *(
            expr(f"nvl(sum({name}), 0) AS {name}")
            for name in ("row_count", *count_exprs)
        ),
        *max_exprs,
    )
    share_violations = sum(
        (~_share_within_tolerance(*class_share, tolerance)).cast("bigint")
        for class_share in rule.shares.items()
    )
    when_clauses = (
        f"WHEN {column} > 0 THEN '{check}'"
        for check, column in FAILURE_COUNT_COLUMNS.items()
    )
    first_failure = expr(
        f"CASE WHEN row_count = 0 THEN 'empty' {' '.join(when_clauses)} END"
    )
    return (
        summary_df.withColumn("bad_class_shares", share_violations)
        .select(*by, *greatest, "row_count", *FAILURE_COUNT_COLUMNS.values())
        .withColumn("first_failure", first_failure)
        .withColumn("verdict", expr("if(first_failure IS NULL, 'PASS', 'FAIL')"))
    )


def validate_export(
    df: DataFrame,
    rule: BandRule = EXPORT_RULE,
    *,
    tolerance: float = SHARE_TOLERANCE,
    required: Sequence[str] = EXPORT_COLUMNS,
) -> None:
    """Raise :class:`InvalidExport` unless ``df`` passes all four checks."""
    result = run_all_checks(
        df, rule=rule, tolerance=tolerance, required=required
    ).first()
    if result.verdict != "PASS":
        raise InvalidExport(
            f"The export fails on {result.first_failure}: {result.asDict()}"
        )


def _build_missing_predicates(
    df: DataFrame, required: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return ``df`` with all required columns, and a missing-value SQL predicate for each."""
    df = ensure_columns(df, dict.fromkeys(required, "string"))
    templates = {"string": "nvl(`{}`, '') = ''", "double": "nanvl(`{}`, NULL) IS NULL"}
    dtypes = dict(df.dtypes)
    return df, {
        name: templates.get(dtypes[name], "`{}` IS NULL").format(name)
        for name in required
    }


def _rank_counts() -> list[Column]:
    return named(
        row_count=count("*"),
        distinct_ranks=count_distinct("daily_rank"),
        min_rank=F.min("daily_rank"),
        max_rank=F.max("daily_rank"),
    )


def _class_counts() -> dict[str, Column]:
    label = col("daily_class")
    return {
        "labelled": count_if(label != ""),
        **{c: count_if(label == c) for c in CLASSES},
    }


def _share_within_tolerance(
    class_name: str, expected: Fraction, tolerance: float
) -> Column:
    """Check a class's share using integer arithmetic, so a share exactly on a bound passes."""
    min_share = expected - as_fraction(tolerance)
    max_share = expected + as_fraction(tolerance)
    class_count = col(class_name).cast("decimal(19)")
    labelled_count = expr("greatest(labelled, 1)")
    labelled_count = labelled_count.cast("decimal(19)")
    return (
        class_count * min_share.denominator >= labelled_count * min_share.numerator
    ) & (class_count * max_share.denominator <= labelled_count * max_share.numerator)
