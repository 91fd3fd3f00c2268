"""Drift of values between deliveries, judged from small stored summaries.

Each delivery's values of a measure are kept as a quantile sketch of bounded size.  Sketches merge, so what
came before a delivery is known without reading old rows again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values a sketch keeps for each level; ranks are then off by less than 0.002 nearly always.
SKETCH_SIZE = 2000
# The two distributions are compared at so many quantiles of each.
COMPARED_QUANTILES = 1000


def value_summaries(rows: DataFrame, group: str, measures: Mapping[str, Column]) -> DataFrame:
    """``group``, ``measure``, ``n_values`` and ``sketch`` for each measure that has values in a group.

    ``measures`` are integer columns by name; NULLs are skipped.  All are summarised in one aggregation,
    before the shuffle too, so a very large group sends one sketch a task.
    """
    names = list(measures)
    plain = rows.select(group, *[measures[m].cast("long").alias(f"m{i}") for i, m in enumerate(names)])
    found = plain.groupBy(group).agg(
        *[F.struct(F.lit(m).alias("measure"), F.count(f"m{i}").alias("n_values"), F.kll_sketch_agg_bigint(f"m{i}", SKETCH_SIZE).alias("sketch")).alias(f"s{i}") for i, m in enumerate(names)]
    )
    return found.select(group, F.inline(F.array(*[f"s{i}" for i in range(len(names))]))).where("n_values > 0")


def greatest_difference(first: Column, second: Column) -> Column:
    """The greatest difference between two distributions' shares of values up to a value, in steps, each
    given by as many evenly spaced quantiles."""

    def steps(values: Column, sign: int) -> Column:
        return F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(sign).alias("step")))

    def pass_value(state: Column, point: Column) -> Column:
        # The difference counts once all points of one value have passed.
        greatest = F.when(point["value"] == state["value"], state["greatest"]).otherwise(F.greatest(state["greatest"], F.abs(state["now"])))
        return F.struct(point["value"].alias("value"), (state["now"] + point["step"]).alias("now"), greatest.alias("greatest"))

    start = F.struct(F.lit(None).cast("long").alias("value"), F.lit(0).alias("now"), F.lit(0).alias("greatest"))
    # Behind the last value both shares are whole.
    return F.aggregate(F.array_sort(F.concat(steps(first, 1), steps(second, -1))), start, pass_value, lambda state: state["greatest"])


def drift_from_earlier(summaries: DataFrame, order: list[str]) -> DataFrame:
    """Add ``n_before`` and ``distance`` to each summary with values in earlier ones of its measure.

    ``distance`` is the greatest difference, over all values, between the share of values up to it here
    and in all earlier summaries together, taken in ``order``.  A task merges the sketches of one measure
    one after another; it handles one small row per delivery, never their values.
    """
    earlier = Window.partitionBy("measure").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    both = summaries.withColumn("n_before", F.sum("n_values").over(earlier)).withColumn("before", F.kll_merge_agg_bigint("sketch").over(earlier))
    ranks = F.array(*[F.lit(i / COMPARED_QUANTILES) for i in range(1, COMPARED_QUANTILES + 1)])
    quantiles = [F.kll_sketch_get_quantile_bigint(s, ranks) for s in ("sketch", "before")]
    return both.where("n_before > 0").withColumn("distance", greatest_difference(*quantiles) / COMPARED_QUANTILES).drop("before")
