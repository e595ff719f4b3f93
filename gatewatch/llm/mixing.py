"""Mix sources to target sizes by entropy balancing (Hainmueller 2012), in built-in expressions.

Each document gets a *rate*, its expected number of copies. Of all rates that meet every source's
target and stay under the cap, those nearest in relative entropy to taking each document once are

    rate = min(cap, exp(tilt * size))

with one tilt per source: the solution of the convex dual, which Newton's method finds. The tilt
moves long documents most, since they change a source's size with the fewest documents touched.
A source that grows keeps all its documents, and one that shrinks repeats none.

Documents of one source and size share a rate, so both the iterations and the rounding run on a
table of counts by source and size. However hot a source is, it has one row per distinct size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    signum,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from gatewatch.llm.columns import pack_row_struct, word_count
from gatewatch.operators.joins import join_group_summary, fits_broadcast, join_null_safe
from gatewatch.operators.ordering import with_row_number
from gatewatch.operators.scratch import checkpoint

# Newton's method stops this near a target, relatively; rounding makes up for the rest.
TOLERANCE = 1e-6
MAX_ITERATIONS = 100
ROWS_PER_TASK = 500_000

# Each repair changes documents up to so many times as long as the gap that is left. The middle
# one may overshoot, so that the later ones can come back with other documents.
REPAIR_SEARCH_RANGES = (1, 1, 2, 1, 1)

_DOCUMENT_KEY = ["doc_id", "source", "draw"]


def compute_document_sizes(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The one pass over the texts: ``doc_id``, ``source``, a random ``draw`` and ``size`` in words.

    Null and empty texts have size 0. The draw is a hash of the row, so reruns agree.
    """
    size = word_count(col("text")).alias("size")
    return checkpoint(documents.select("doc_id", "source", _sampling_hash(seed), size))


def assign_cyclic_weights(measured: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Deal out ``cycle`` as the ``weight`` of each ``source``, in code point order, null last."""
    sources = measured.select("source").distinct()
    numbered = with_row_number(sources, "number", [asc_nulls_last("source")])
    weight = lit([float(weight) for weight in cycle])[(col("number") - 1) % len(cycle)]
    return numbered.select("source", weight.alias("weight"))


def compute_source_targets(
    measured: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Share ``total_share`` times all words by weight: ``source``, ``source_size`` and ``target``.

    A target stops at ``max_copies`` times its source, and the excess goes to the others by weight.
    Null is a source like any other, and a source without a weight gets nothing.
    """
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = join_null_safe(sizes, weights, ["source"], "left").fillna({"weight": 0.0})
    sources = _compact_partitions(checkpoint(sources))
    weight = col("weight")
    most = col("source_size") * float(max_copies)

    # The words per unit of weight only rise as sources fill up, and stay once no further one does.
    level, raised = -1.0, 0.0
    while raised is not None and raised > level:
        level, full = raised, weight * raised >= most
        to_share = F.sum("source_size") * total_share - F.sum(
            when(full, most).otherwise(0)
        )
        (raised,) = sources.agg(
            try_divide(to_share, F.sum(when(~full, weight)))
        ).first()
    return sources.select(
        "source", "source_size", least(weight * level, most).alias("target")
    )


def plan_mix(measured: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Add ``source_size``, ``target``, ``rate`` and the whole number of ``copies`` to every row.

    Copies are the rate rounded down or up, in such a way that each source's words come as near
    its target as its shortest documents allow. Documents of size 0 get none. Repeated rows and
    rows with null ids count like any other, and ties go by the draw. No rows give none.
    """
    counts = (
        measured.filter("size > 0")
        .groupBy("source", "size")
        .agg(count("*").alias("rows"))
    )
    counts = _compact_partitions(checkpoint(counts))
    tilts = _solve_tilts(counts, targets.filter("source_size > 0"), max_copies)
    quotas = _round_systematically(
        join_group_summary(counts, tilts, ["source"]).withColumn(
            "rate", _sampling_rate(max_copies)
        )
    )

    ranked = with_row_number(measured, "rank", ["draw"], by=["source", "size"])
    ranked = join_group_summary(
        join_group_summary(ranked, quotas, ["source", "size"]), targets, ["source"]
    )
    return ranked.selectExpr(
        *_DOCUMENT_KEY,
        "size",
        "source_size",
        "target",
        "nvl(rate, 0) AS rate",
        "int(nvl(floor(rate) + int(rank <= rounded_up), 0)) AS copies",
    )


def apply_mix(documents: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Return each row, with all its columns, as many times as the plan made with ``seed`` says."""
    sums = F.sum("copies").alias("copies"), count("*").alias("rows")
    totals = plan.groupBy(*_DOCUMENT_KEY).agg(*sums)
    rows = documents.select(
        "doc_id", "source", _sampling_hash(seed), pack_row_struct(documents)
    )
    rows = join_group_summary(
        rows, totals.filter("copies > 0"), _DOCUMENT_KEY, spread_by=["draw"]
    )
    # The plan cannot tell repeated rows apart, so one of them stands for the copies of all.
    rows = rows.filter("rows = 1").unionByName(
        rows.filter("rows > 1").dropDuplicates(_DOCUMENT_KEY)
    )
    return rows.withColumn("copy", explode(sequence(lit(1), "copies"))).select("row.*")


def _solve_tilts(counts: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Newton's method on the dual, whose Hessian is diagonal: one aggregation serves all sources.

    The cap puts kinks into the dual, so each tilt is kept in a bracket, which is halved whenever
    a step would leave it. The first bracket holds because sizes are at least 1.
    """
    ratio = col("target") / col("source_size")
    state = targets.withColumns(
        {
            "tilt": lit(0.0),
            "low": least(log(ratio), lit(0.0)),
            "high": lit(math.log(max_copies)),
        }
    )
    small = fits_broadcast(state)
    kept = state.columns
    tasks = _target_partition_count(counts)
    words = col("rows") * col("size") * col("rate")
    gradient = F.sum(words) - col("target")
    curvature = F.sum(when(col("rate") < max_copies, words * col("size")))
    newton = col("tilt") - try_divide("gradient", "curvature")
    solved = (F.abs("gradient") <= TOLERANCE * col("target")) | (ratio >= max_copies)
    for _ in range(MAX_ITERATIONS):
        sums = checkpoint(
            join_null_safe(
                counts, broadcast(state) if small else state, ["source"], "inner"
            )
            .withColumn("rate", _sampling_rate(max_copies))
            .groupBy(*kept)
            .agg(gradient.alias("gradient"), curvature.alias("curvature"))
            .coalesce(tasks)
        )
        if sums.filter(~solved).isEmpty():
            break
        state = (
            sums.withColumn("low", expr("if(gradient < 0, tilt, low)"))
            .withColumn("high", expr("if(gradient > 0, tilt, high)"))
            .withColumn(
                "tilt",
                when(solved, col("tilt"))
                .when((newton > col("low")) & (newton < col("high")), newton)
                .otherwise((col("low") + col("high")) / 2),
            )
            .select(*kept)
        )
    return sums.select("source", "source_size", "target", "tilt")


def _sampling_rate(max_copies: int) -> Column:
    """The tilted rate, and its limits for targets of nothing and of all that the cap allows."""
    cap = lit(float(max_copies))
    return (
        when(col("target") <= 0, 0.0)
        .when(col("target") >= cap * col("source_size"), cap)
        .otherwise(least(exp(col("tilt") * col("size")), cap))
    )


def _round_systematically(counts: DataFrame) -> DataFrame:
    """Decide how many documents of each source and size have their rate ``rounded_up``.

    Systematic rounding along the sizes leaves a source less than its longest document off target.
    Repairs then round the longest documents that fit into that gap the other way.
    """
    by_size = Window.partitionBy("source").orderBy(desc("size"))
    so_far = by_size.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_size.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows, size, rate, up, gap = map(col, ("rows", "size", "rate", "rounded_up", "gap"))

    expected = rows * (rate - floor(rate))
    reached, earlier = (
        F.round(zeroifnull(F.sum(expected).over(w))) for w in (so_far, before)
    )
    counts = counts.withColumn("rounded_up", (reached - earlier).cast("long"))
    for reach in REPAIR_SEARCH_RANGES:
        taken = F.sum(size * (rows * floor(rate) + up)).over(whole)
        counts = counts.withColumn("gap", col("target") - taken)
        eligible = (rate > floor(rate)) & (size <= reach * F.abs(gap))
        spare = when(~eligible, 0).when(gap > 0, rows - up).otherwise(up)
        left = reach * F.abs(gap) - zeroifnull(F.sum(spare * size).over(before))
        changed = greatest(least(floor(left / size), spare), lit(0))
        counts = counts.withColumn(
            "rounded_up", up + signum(gap).cast("long") * changed
        )
    return counts.select("source", "size", "rate", "rounded_up")


def _compact_partitions(table: DataFrame) -> DataFrame:
    """A table that is read over and over, in no more tasks than its rows are worth."""
    return table.coalesce(_target_partition_count(table))


def _target_partition_count(table: DataFrame) -> int:
    return table.count() // ROWS_PER_TASK + 1


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text").alias("draw")
