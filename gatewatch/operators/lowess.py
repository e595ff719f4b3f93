"""Exact robust locally weighted regression (LOWESS, Cleveland 1979) without a pairwise self-join.

The fit at a knot (a distinct x value) uses a fixed fraction of all rows, so joining knots to
their neighbours would be quadratic. However, on either side of the knot the tricube weight is a
polynomial in x, so the weighted sums over a range of knots can be derived from that range's
moments. The knots are therefore indexed and grouped into aligned cells of 1, 2, 4, ... knots, as
in a segment tree. Every neighbourhood is the union of O(log n) cells, and each fit is an
equi-join to the moments of those cells.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, expr, least, lit

from gatewatch.operators.frames import stack
from gatewatch.operators.joins import join_group_summary
from gatewatch.operators.ordering import with_running_maxima, with_running_sums
from gatewatch.operators.quantiles import exact_quantiles
from gatewatch.operators.scratch import checkpoint

SPAN = Fraction(1, 5)
ROBUSTNESS_ITERATIONS = 3
MIN_ROWS = 11

# A median residual up to this size is floating-point error, so the fit is treated as exact.
NEGLIGIBLE_RESIDUAL = 1e-9

# The tricube has degree 9, and a linear fit needs weighted sums of powers of x up to 2.
_NUM_MOMENTS = 12
_CELL_KEY = ("level", "cell")


def robust_weight(residual: Column, median_residual: float) -> Column:
    """Return Tukey's bisquare weight, which is 0 for residuals of six times the median or more."""
    scaled = least(residual / (6 * median_residual), lit(1.0))
    return F.pow(1 - scaled * scaled, 2)


def lowess(
    df: DataFrame,
    x: str,
    y: str,
    span: Fraction = SPAN,
    iterations: int = ROBUSTNESS_ITERATIONS,
) -> DataFrame:
    """Return the ``count`` and ``fit`` per distinct ``x``; empty for fewer than ``MIN_ROWS`` rows."""
    points = checkpoint(
        df.select(col(x).alias("x"), col(y).alias("y"))
        .dropna()
        .groupBy("x", "y")
        .count()
    )
    knots = with_running_sums(
        points.groupBy("x").agg(F.sum("count").alias("count")),
        {"number": lit(1), "end": col("count")},
        ["x"],
    )
    totals = knots.select("number_total", "end_total").first()
    if totals is None or totals.end_total < MIN_ROWS:
        return knots.selectExpr("x", "count", "x AS fit").filter(lit(False))

    knots = checkpoint(
        knots.selectExpr("x", "count", "number - 1 AS knot", "end - count AS start")
    )
    num_levels = totals.number_total.bit_length()
    num_neighbours = max(int(totals.end_total * span), 1)
    cell_members, cells = _build_cells(knots, num_levels)
    neighbourhoods = _find_neighbourhoods(knots, totals.end_total, num_neighbours)
    tiles = checkpoint(
        _with_tricube(_tile_neighbourhoods(neighbourhoods, cells, num_levels))
    )

    fitted = join_group_summary(
        points,
        _fit_local_regressions(
            points.withColumn("weight", lit(1.0)), cell_members, tiles
        ),
        ["x"],
    )
    residual = F.abs(col("y") - col("fit"))
    for _ in range(iterations):
        median_residual = (
            exact_quantiles(fitted, residual, {"m": 0.5}, weight=col("count")).first().m
        )
        if median_residual <= NEGLIGIBLE_RESIDUAL:
            break
        weighted = fitted.withColumn("weight", robust_weight(residual, median_residual))
        fitted = join_group_summary(
            points, _fit_local_regressions(weighted, cell_members, tiles), ["x"]
        )
    return fitted.groupBy("x").agg(
        F.sum("count").alias("count"), F.max("fit").alias("fit")
    )


def _build_cells(knots: DataFrame, num_levels: int) -> tuple[DataFrame, DataFrame]:
    """Return each knot's position ``t`` in [-1, 1] within its cell at every level, and the cells."""
    cell_members = knots.selectExpr(
        "x", "knot", f"explode(sequence(0, {num_levels - 1})) AS level"
    )
    cell_members = cell_members.selectExpr(
        "x", "level", "shiftright(knot, level) AS cell"
    )
    cells = cell_members.groupBy(*_CELL_KEY).agg(
        expr("(max(x) + min(x)) / 2 AS middle"), expr("(max(x) - min(x)) / 2 AS reach")
    )
    position_sql = "nvl(try_divide(x - middle, reach), 0) AS t"
    return (
        checkpoint(
            join_group_summary(cell_members, cells, _CELL_KEY).selectExpr(
                "x", *_CELL_KEY, position_sql
            )
        ),
        cells,
    )


def _find_neighbourhoods(
    knots: DataFrame, num_rows: int, num_neighbours: int
) -> DataFrame:
    """Return each knot's ``radius`` and the ``first`` and ``last`` knot within that radius.

    In sorted order, a knot's nearest neighbours form a fixed-length sliding window. The window
    advances one row when x passes the midpoint between the outgoing and incoming rows. Its bounds
    change at only three start positions per knot, so those windows are listed with their
    midpoints, and each knot takes the last window that applies at or before it (an as-of join).
    """
    # Start positions where a knot becomes the window's lower bound, upper bound and outgoing value.
    breakpoints = stack(
        [
            knots.selectExpr("start", "x AS low", "knot AS first"),
            knots.selectExpr(
                f"greatest(start - {num_neighbours - 1}, 0) start",
                "x high",
                "knot last",
            ),
            knots.selectExpr("start + 1 AS start", "x AS gone"),
        ]
    ).filter(col("start") <= num_rows - num_neighbours)
    bound_cols = {name: col(name) for name in ("low", "first", "high", "last")}
    fill_cols = {**bound_cols, "gone": col("gone")}
    breakpoints = breakpoints.groupBy("start").agg(
        *(F.max(name).alias(name) for name in fill_cols)
    )
    windows = with_running_maxima(breakpoints, fill_cols, ["start"]).selectExpr(
        "nvl((gone + high) / 2, low) AS x", *bound_cols
    )
    windows_and_knots = stack([windows, knots.select("x", "knot")])
    return (
        with_running_maxima(
            windows_and_knots, bound_cols, ["x", asc_nulls_first("knot")]
        )
        .filter("knot IS NOT NULL")
        .withColumn("radius", expr("greatest(x - low, high - x)"))
        .selectExpr(
            "x",
            "knot",
            "radius",
            "least(first + int(x - low >= radius), knot) AS first",
            "greatest(last - int(high - x >= radius), knot) AS last",
        )
    )


def _tile_neighbourhoods(
    neighbourhoods: DataFrame, cells: DataFrame, num_levels: int
) -> DataFrame:
    """Decompose each neighbourhood into cells, where position ``t`` is ``a + b * t`` radii away.

    No cell spans both sides of the knot. The outermost knots get their own cells, since their
    weight may be smaller than the rounding error of a larger cell.
    """
    intervals = neighbourhoods.selectExpr(
        "x",
        "radius",
        """inline(array(
            (first AS low, least(first + 1, knot) AS high),
            (first + 1 AS low, knot AS high),
            (knot AS low, knot + 1 AS high),
            (knot + 1 AS low, last AS high),
            (greatest(last, knot + 1) AS low, last + 1 AS high)
        ))""",
    ).filter("low < high")
    # At each level, an interval uses the cells it fully contains whose sibling it does not.
    unpaired_cells_sql = (
        "array(if(begin % 2 = 1, begin, NULL), if(end % 2 = 1, end - 1, NULL))"
    )
    tiles = (
        intervals.selectExpr("*", f"explode(sequence(0, {num_levels - 1})) AS level")
        .selectExpr(
            "*", "-shiftright(-low, level) AS begin", "shiftright(high, level) AS end"
        )
        .filter("begin < end")
        .selectExpr("x", "radius", "level", f"explode({unpaired_cells_sql}) AS cell")
        .filter("cell IS NOT NULL")
    )
    return join_group_summary(tiles, cells, _CELL_KEY).selectExpr(
        "x",
        *_CELL_KEY,
        "nvl(try_divide(middle - x, radius), 0) AS a",
        "nvl(try_divide(reach, radius), 0) AS b",
    )


def _fit_local_regressions(
    points: DataFrame, cell_members: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Evaluate the local linear fit at each knot, given each point's robustness ``weight``.

    If only one knot has a non-zero weight, the fit is that knot's weighted mean. If none does, it
    falls back to the unweighted mean.
    """

    def weighted_sum_sql(moment: str, power: int) -> str:
        return "(" + " + ".join(f"k{j} * {moment}{j + power}" for j in range(10)) + ")"

    w0, w1, w2 = (weighted_sum_sql("w", power) for power in range(3))
    wy0, wy1 = (weighted_sum_sql("wy", power) for power in range(2))
    normal_equations = (
        "sum(weighted_knots) AS weighted_knots",
        "max(plain_mean) FILTER (WHERE a = 0) AS plain_mean",
        f"sum({w0}) AS s0",
        f"sum(a * {w0} + b * {w1}) AS s1",
        f"sum(a * a * {w0} + 2 * a * b * {w1} + b * b * {w2}) AS s2",
        f"sum({wy0}) AS t0",
        f"sum(a * {wy0} + b * {wy1}) AS t1",
    )
    fit_sql = """CASE
        WHEN weighted_knots = 0 OR s0 <= 0 THEN plain_mean
        WHEN weighted_knots = 1 OR s0 * s2 - s1 * s1 <= 1e-13 * abs(s0 * s2) THEN t0 / s0
        ELSE (s2 * t0 - s1 * t1) / (s0 * s2 - s1 * s1)
    END AS fit"""
    tile_moments = join_group_summary(
        tiles, _cell_moments(points, cell_members), _CELL_KEY
    )
    return (
        tile_moments.groupBy("x")
        .agg(*map(expr, normal_equations))
        .selectExpr("x", fit_sql)
    )


def _cell_moments(points: DataFrame, cell_members: DataFrame) -> DataFrame:
    """Sum ``weight * t ** j`` as ``w<j>`` and ``weight * y * t ** j`` as ``wy<j>`` for each cell."""
    knot_totals = points.groupBy("x").agg(
        expr("sum(count * weight) AS w"),
        expr("sum(count * weight * y) AS wy"),
        expr("sum(count * y) / sum(count) AS plain_mean"),
    )
    agg_exprs = (
        "count_if(w > 0) AS weighted_knots",
        "max(plain_mean) AS plain_mean",
        *(
            f"sum({m}{' * t' * j}) AS {m}{j}"
            for m in ("w", "wy")
            for j in range(_NUM_MOMENTS)
        ),
    )
    return (
        cell_members.join(knot_totals, "x")
        .groupBy(*_CELL_KEY)
        .agg(*map(expr, agg_exprs))
    )


def _with_tricube(tiles: DataFrame) -> DataFrame:
    """Add ``k0`` to ``k9``, the coefficients in t of the weight ``(1 - |a + b t| ** 3) ** 3``.

    Applying the outer cube last keeps small weights accurate; expanding it first would not.
    """
    cubic_coefs = (
        "1 - abs(a) * a * a",
        "-3 * abs(a) * a * b",
        "-3 * abs(a) * b * b",
        "-sign(a) * b * b * b",
    )
    tiles = tiles.withColumns(
        {f"{p}{i}": expr(c) for p in "ck" for i, c in enumerate(cubic_coefs)}
    )
    for degree in (3, 6):
        product_coefs = {
            f"k{n}": " + ".join(
                f"c{i} * k{n - i}" for i in range(4) if 0 <= n - i <= degree
            )
            for n in range(degree + 4)
        }
        tiles = tiles.withColumns(
            {name: expr(sql) for name, sql in product_coefs.items()}
        )
    return tiles.drop("c0", "c1", "c2", "c3")
