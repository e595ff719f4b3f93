"""Label flights Difficult, Medium or Easy by quantiles of their risk score."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, struct, when

from gatewatch.operators.frames import named, explode_structs
from gatewatch.operators.joins import join_group_summary
from gatewatch.operators.quantiles import (
    approximate_quantiles,
    as_fraction,
    exact_quantiles,
)

CLASSES = ("Difficult", "Medium", "Easy")


@dataclass(frozen=True)
class BandRule:
    """Rule that labels a fraction ``low`` of flights Difficult and a fraction ``1 - high`` Easy.

    Note that by default the *lowest* scores are Difficult, for compatibility with existing exports
    and their downstream consumers. Set ``riskiest_first`` to label the highest scores Difficult,
    as operational triage does.
    """

    low: float = 0.2
    high: float = 0.7
    riskiest_first: bool = False

    def __post_init__(self):
        if not 0 < self.low < self.high < 1:
            raise ValueError(
                f"Quantiles must satisfy 0 < low < high < 1: {self.low}, {self.high}"
            )

    @property
    def shares(self) -> dict[str, Fraction]:
        """The expected share of flights in each class."""
        low = as_fraction(self.low)
        high = as_fraction(self.high)
        return dict(zip(CLASSES, (low, high - low, 1 - high)))

    @property
    def cut_quantiles(self) -> dict[str, Fraction]:
        """The score quantiles that define the class boundaries."""
        low = as_fraction(self.low)
        high = as_fraction(self.high)
        if self.riskiest_first:
            low, high = 1 - high, 1 - low
        return {"low_cut": low, "high_cut": high}

    def label(self, score: Column, low_cut: Column, high_cut: Column) -> Column:
        """Return the class label for a score. If the cutoffs are equal, every flight is Medium."""
        if self.riskiest_first:
            is_difficult = score >= high_cut
            is_easy = score < low_cut
        else:
            is_difficult = score <= low_cut
            is_easy = score > high_cut
        return (
            when(low_cut == high_cut, "Medium")
            .when(is_difficult, "Difficult")
            .when(is_easy, "Easy")
            .otherwise("Medium")
        )


EXPORT_RULE = BandRule()
TRIAGE_RULE = BandRule(riskiest_first=True)


def with_classes(
    scored_df: DataFrame,
    rule: BandRule,
    by: Sequence[str] = (),
    approximate: bool = False,
) -> DataFrame:
    """Add each group's ``low_cut`` and ``high_cut``, and each flight's ``daily_class``.

    ``scored_df`` is read twice, so checkpoint it if it is expensive to compute.
    """
    compute_quantiles = approximate_quantiles if approximate else exact_quantiles
    score = col("risk_score")
    cutoffs_df = compute_quantiles(scored_df, score, rule.cut_quantiles, by)
    label = rule.label(score, col("low_cut"), col("high_cut"))
    return join_group_summary(scored_df, cutoffs_df, by).withColumn(
        "daily_class", label
    )


def class_shares(labelled_df: DataFrame) -> DataFrame:
    """Return the flight count, share and observed delay rate per class, including empty classes."""
    class_stats = (expr(f"""struct(
                '{name}' AS daily_class,
                count_if(daily_class = '{name}') AS flight_count,
                nvl(avg(int(daily_class = '{name}')), 0) AS class_share,
                avg(int(is_high_delay)) FILTER (WHERE daily_class = '{name}') AS late_share
            )""") for name in CLASSES)
    return labelled_df.select(explode_structs(class_stats))


def quantile_sweep(
    scored_df: DataFrame,
    low_percents: Sequence[int] = (10, 20, 30),
    high_percents: Sequence[int] = (60, 70, 80),
) -> DataFrame:
    """Return the cutoffs and class sizes under the export rule for every pair of quantiles.

    All cutoffs are computed with one sort, and all class counts with one additional pass.
    """
    score = col("risk_score")
    quantiles = {
        str(percent): percent / 100 for percent in (*low_percents, *high_percents)
    }
    cutoffs = exact_quantiles(scored_df, score, quantiles).first()

    def build_stats(low: int, high: int) -> Column:
        low_cut, high_cut = (
            lit(cutoffs[str(percent)]).cast("double") for percent in (low, high)
        )
        label = BandRule(low / 100, high / 100).label(score, low_cut, high_cut)
        return struct(
            *named(low_percent=lit(low), high_percent=lit(high)),
            *named(low_cut=low_cut, high_cut=high_cut),
            *(
                count_if(label == name).alias(f"{name.lower()}_flights")
                for name in CLASSES
            ),
        )

    return scored_df.select(
        explode_structs(
            build_stats(low, high) for low in low_percents for high in high_percents
        )
    )
