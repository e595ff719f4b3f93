"""Recommended ground staff actions and risk class summaries by flight, route and hour."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    try_divide,
)

from gatewatch.operators.frames import named, explode_structs
from gatewatch.schemas import DESTINATION, FLIGHT_IDENTITY, ORIGIN
from gatewatch.triage.ranking import with_ranks

WATCH_PERCENTS = range(10, 101, 10)


@dataclass(frozen=True)
class Playbook:
    """Thresholds for ground staff actions. A value equal to a threshold does not trigger one."""

    short_slack_minutes: float = 15
    heavy_request_rate: float = 0.15
    bag_runner_ratio: float = 0.3
    heavy_transfer_ratio: float = 0.4

    def actions(self) -> dict[str, Column]:
        """Return the trigger condition for each action, keyed by action name."""
        return {
            "pad_turn": col("sched_turn_slack") < self.short_slack_minutes,
            "gate_support": col("ssr_rate") > self.heavy_request_rate,
            "bag_runners": _is_difficult()
            & (col("transfer_bag_ratio") > self.bag_runner_ratio),
        }


DEFAULT_PLAYBOOK = Playbook()


def action_list(
    ranked_df: DataFrame, playbook: Playbook = DEFAULT_PLAYBOOK
) -> DataFrame:
    """Return the flights that need a padded turn, extra gate support or bag runners."""
    actions = playbook.actions()
    return ranked_df.select(
        "flight_row",
        *FLIGHT_IDENTITY,
        "dep_date",
        "daily_rank",
        "daily_class",
        *named(**actions),
    ).filter(" OR ".join(actions))


def route_summary(
    banded_df: DataFrame, playbook: Playbook = DEFAULT_PLAYBOOK
) -> DataFrame:
    """Count difficult, short-turn, transfer-heavy and request-heavy flights per route."""
    actions = playbook.actions()
    return banded_df.groupBy(ORIGIN, DESTINATION).agg(
        *named(
            flight_count=count("*"),
            difficult_flights=count_if(_is_difficult()),
            short_turns=count_if(actions["pad_turn"]),
            heavy_transfers=count_if(
                col("transfer_bag_ratio") > playbook.heavy_transfer_ratio
            ),
            bag_runner_flights=count_if(actions["bag_runners"]),
            request_heavy_flights=count_if(actions["gate_support"]),
            mean_score=avg("risk_score"),
        )
    )


def class_profile(banded_df: DataFrame) -> DataFrame:
    """Return each class's share of flights and mean risk features per departure hour."""
    mean_aggs = {
        "mean_slack": avg("sched_turn_slack"),
        "mean_transfer_ratio": avg("transfer_bag_ratio"),
        "mean_load_factor": avg("load_factor"),
        "mean_ssr_rate": avg("ssr_rate"),
        "late_share": avg(col("is_high_delay").cast("int")),
    }
    class_hour_df = banded_df.groupBy("daily_class", "dep_hour").agg(
        *named(flight_count=count("*"), **mean_aggs)
    )
    hour_share = col("flight_count") / F.sum("flight_count").over(
        Window.partitionBy("dep_hour")
    )
    return class_hour_df.select(
        "daily_class",
        "dep_hour",
        "flight_count",
        hour_share.alias("hour_share"),
        *mean_aggs,
    )


def watch_list_capture(
    scored_df: DataFrame, percents: Sequence[int] = WATCH_PERCENTS
) -> DataFrame:
    """Measure how many late departures the top of each day's ranking captures.

    For each percent of a day's flights, rounded down, report the share of watched flights that
    left late (precision) and the share of all late flights that were watched (recall).
    """

    def build_metrics(percent: int) -> Column:
        is_watched = expr(f"100 * daily_rank <= {percent} * day_size")
        captured_count = count_if(is_watched & col("is_high_delay"))
        metrics = named(
            top_percent=lit(percent),
            watched_flights=count_if(is_watched),
            late_flights=captured_count,
            late_share=try_divide(captured_count, count_if(is_watched)),
            captured_share=try_divide(captured_count, count_if("is_high_delay")),
        )
        return struct(*metrics)

    return with_ranks(scored_df, size="day_size").select(
        explode_structs(map(build_metrics, percents))
    )


def _is_difficult() -> Column:
    return col("daily_class") == "Difficult"
