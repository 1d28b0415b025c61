"""Closing and attainment metrics, defined once and shared by every mart,
analysis and report that shows them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotaflow.functions.numbers import rounded_mean, rounded_pct


def _sum_when(cond: Column, value: str) -> Column:
    return F.sum(F.when(cond, F.col(value)))


def _count_when(cond: Column, value: str) -> Column:
    return F.count(F.when(cond, F.col(value)))


def closing_aggregates() -> list[Column]:
    """Partial aggregates over a cohort of deals: counts by outcome and the
    totals behind the averages. Finish with closing_metrics()."""
    won, closed = F.col("is_won"), F.col("is_closed")
    return [
        F.count_if(closed).alias("closed_deals"),
        F.count_if(won).alias("won_deals"),
        F.count_if(F.col("status") == "lost").alias("lost_deals"),
        _sum_when(won, "arr").alias("_won_arr_total"),
        _count_when(won, "arr").alias("_won_arr_n"),
        _sum_when(won, "sales_cycle_days").alias("_won_cycle_total"),
        _count_when(won, "sales_cycle_days").alias("_won_cycle_n"),
        _sum_when(closed, "total_activities").alias("_closed_act_total"),
        _count_when(closed, "total_activities").alias("_closed_act_n"),
    ]


def closing_metrics() -> dict[str, Column]:
    """Win rate (1 place), mean won deal size (0 places), mean won sales cycle
    and mean lifetime activities per closed deal (1 place), rounded half away
    from zero; NULL where the cohort has no qualifying deal."""
    return {
        "win_rate_pct": rounded_pct("won_deals", "closed_deals", 1),
        "avg_won_deal_size": rounded_mean("_won_arr_total", "_won_arr_n", 0),
        "avg_sales_cycle_days": rounded_mean("_won_cycle_total", "_won_cycle_n", 1),
        "avg_activities_per_closed_deal": rounded_mean("_closed_act_total", "_closed_act_n", 1),
    }


def attainment_metrics(won: str | Column, target: str | Column) -> dict[str, Column]:
    """Gap, attainment percentage (1 place) and met flag of won ARR against a
    target. The flag compares unrounded amounts; a zero target gives a NULL
    percentage; a NULL target gives NULL for all three."""
    w = F.col(won) if isinstance(won, str) else won
    t = F.col(target) if isinstance(target, str) else target
    return {
        "gap_to_target": (w - t).cast("long"),
        "attainment_pct": rounded_pct(w, t, 1),
        "is_target_met": w >= t,
    }
