"""Ordered conversion funnel, time to convert and dropout profiles.

A user's funnel is decided from first-ever times only: step ``i`` is reached
when step ``i-1`` was reached and the first time of step ``i`` is strictly
later than the first time of step ``i-1``.  There is no conversion window.
Everything starts from one per-user aggregate (:func:`funnel_base`), which
Spark computes with a map-side partial hash aggregation, so a user holding a
large share of all events costs a few rows per partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.config import DIMENSIONS, FUNNEL_STEPS
from funnelcast.functions.exprs import band, flag, mean_of_rounded, pct, round_ratio, seconds_between
from funnelcast.functions.grouping import Part, group_with_text_minima, quantile_from_counts
from funnelcast.session import stored

# Short names of the default steps, used to name the time-to-convert gaps.
STEP_SHORT_NAMES = {
    "session_start": "session",
    "signup": "signup",
    "profile_complete": "profile",
    "job_search": "search",
    "job_apply": "apply",
    "interview_invite": "invite",
}


def _ts(step: str) -> str:
    return f"ts_{step}"


def step_first_times(
    steps: Sequence[str] = FUNNEL_STEPS, type_col: str = "event_type", ts_col: str = "created_at"
) -> list[Part]:
    """Aggregates giving the earliest non-NULL time of each step (merged by ``min``)."""
    return [(_ts(s), F.min(F.when(F.col(type_col) == F.lit(s), F.col(ts_col))), F.min) for s in steps]


def funnel_base(
    ev: DataFrame,
    steps: Sequence[str] = FUNNEL_STEPS,
    dims: Sequence[str] = DIMENSIONS,
    extra: Sequence[Part] = (),
) -> DataFrame:
    """Per user: the smallest value of each dimension and the first time of each step."""
    return group_with_text_minima(ev, "user_id", dims, [*step_first_times(steps), *extra])


def reached_flags(steps: Sequence[str] = FUNNEL_STEPS) -> list[Column]:
    """Pairwise order flags: step 1 present; step i strictly after step i-1."""
    flags = [flag(F.col(_ts(steps[0])).isNotNull()).alias(f"reached_{steps[0]}")]
    for prev, cur in zip(steps, steps[1:]):
        flags.append(flag(F.col(_ts(cur)) > F.col(_ts(prev))).alias(f"reached_{cur}"))
    return flags


def funnel_ordered(base: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Per user, whether each step came strictly after the one before it."""
    return base.select("user_id", *reached_flags(steps))


def strict_flags(steps: Sequence[str] = FUNNEL_STEPS, prefix: str = "reached_") -> list[Column]:
    """``s_k`` is 1 when the first ``k`` order flags are all 1."""
    out = []
    for k in range(1, len(steps) + 1):
        out.append(F.least(*[F.col(f"{prefix}{s}") for s in steps[:k]]).alias(f"s{k}") if k > 1 else F.col(f"{prefix}{steps[0]}").alias("s1"))
    return out


def funnel_strict(ordered: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Per user, the strict funnel: a step counts only if every earlier step was reached in order."""
    return ordered.select("user_id", *strict_flags(steps))


def strict_from_base(base: DataFrame, steps: Sequence[str] = FUNNEL_STEPS, keep: Sequence[str] = ()) -> DataFrame:
    """Strict flags straight from first times, keeping the columns ``keep``."""
    return base.select(*keep, *reached_flags(steps)).select(*keep, *strict_flags(steps))


def expand_steps(totals: DataFrame, keep: Sequence[str], steps: Sequence[str] = FUNNEL_STEPS, prefix: str = "r") -> DataFrame:
    """Turn one row of per-step reach counts (``<prefix>1`` .. ``<prefix>n``) into one row per step.

    Step 1 is its own predecessor; rates are NULL when the predecessor count is 0 or NULL.
    """
    n = len(steps)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(k).cast("int").alias("step_num"),
                    F.lit(steps[k - 1]).alias("step_name"),
                    F.col(f"{prefix}{k}").cast("long").alias("users_reached"),
                    F.col(f"{prefix}{max(k - 1, 1)}").cast("long").alias("users_at_prev_step"),
                )
                for k in range(1, n + 1)
            ]
        )
    )
    dropped = F.col("users_at_prev_step") - F.col("users_reached")
    return totals.select(*keep, rows).select(
        *keep,
        "step_num",
        "step_name",
        "users_reached",
        "users_at_prev_step",
        pct(F.col("users_reached"), F.col("users_at_prev_step")).alias("conversion_rate_pct"),
        pct(dropped, F.col("users_at_prev_step")).alias("drop_off_rate_pct"),
        dropped.alias("users_dropped"),
    )


def funnel_metrics(strict: DataFrame, steps: Sequence[str] = FUNNEL_STEPS, by: Sequence[str] = ()) -> DataFrame:
    """Users reaching each step, with conversion and drop-off rates.

    With ``by`` the funnel is computed per group.  Without it the result always
    has one row per step; with no users the counts and rates are NULL.  The
    global form is a partial aggregation per partition followed by a one-row
    merge, so it never gathers users in one task.
    """
    sums = [F.sum(F.col(f"s{k}")).alias(f"r{k}") for k in range(1, len(steps) + 1)]
    totals = strict.groupBy(*by).agg(*sums) if by else strict.agg(*sums)
    return expand_steps(totals, by, steps)


def user_filter(device: str | None = None, source: str | None = None) -> Column:
    """Predicate selecting users whose device and/or source equal the given values.

    A NULL attribute never matches; with no value given every user matches.
    """
    cond = F.lit(True)
    if device is not None:
        cond = cond & (F.col("device") == F.lit(device))
    if source is not None:
        cond = cond & (F.col("source") == F.lit(source))
    return F.coalesce(cond, F.lit(False))


def filtered_funnel(
    base: DataFrame, device: str | None = None, source: str | None = None, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """The funnel over users matching the chosen attributes, all their events counting.

    ``base`` carries each user's device and source (their smallest values), so
    the user filter is a predicate on the per-user rows, not on events.
    """
    return funnel_metrics(strict_from_base(base.where(user_filter(device, source)), steps), steps)


def biggest_dropoff(metrics: DataFrame) -> DataFrame:
    """The step after the first with the highest drop-off rate; earliest step wins ties."""
    return (
        metrics.where((F.col("step_num") > 1) & F.col("drop_off_rate_pct").isNotNull())
        .orderBy(F.desc("drop_off_rate_pct"), F.asc("step_num"))
        .limit(1)
        .select("step_num", "step_name", "drop_off_rate_pct", "users_dropped")
    )


def dropoff_waterfall(metrics: DataFrame) -> DataFrame:
    """Losses at each transition with the table and chart severity bands."""
    rate = F.col("drop_off_rate_pct")
    table_band = band(rate, [(100.0, "dark_red"), (50.0, "orange"), (25.0, "yellow")], "green")
    chart_band = F.coalesce(band(rate, [(40.0, "red"), (20.0, "yellow")], "green"), F.lit("green"))
    return metrics.where(F.col("step_num") > 1).select(
        "step_num", "step_name", "users_dropped", "drop_off_rate_pct", table_band.alias("table_band"), chart_band.alias("chart_band")
    )


def transition_names(steps: Sequence[str] = FUNNEL_STEPS) -> list[str]:
    """Names of the step-to-step gaps: minutes for all but the last, days for the last."""
    short = [STEP_SHORT_NAMES.get(s, s) for s in steps]
    names = []
    for i, (a, b) in enumerate(zip(short, short[1:])):
        unit = "days" if i == len(steps) - 2 else "mins"
        names.append(f"{unit}_{a}_to_{b}")
    return names


def time_to_convert(base: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Per user with a first step: the gap between consecutive first times.

    Gaps are in minutes, the last in days, rounded half away from zero to one
    place; zero and negative gaps are kept.
    """
    cols = []
    for i, name in enumerate(transition_names(steps)):
        secs = seconds_between(_ts(steps[i]), _ts(steps[i + 1]))
        unit = 86400 if name.startswith("days_") else 60
        cols.append(round_ratio(secs, unit, 1).alias(name))
    return base.where(F.col(_ts(steps[0])).isNotNull()).select("user_id", *cols)


def avg_time_to_convert(ttc: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Mean of each rounded gap over its positive values, one place; NULL if none."""
    aggs = []
    for name in transition_names(steps):
        label = "avg_" + name.split("_", 1)[1]
        positive = F.when(F.col(name) > 0, F.col(name))
        aggs.append(mean_of_rounded(positive, 1, 1).alias(label))
    return ttc.agg(*aggs)


def _approx_trimmed_histograms(long: DataFrame, q: float, bins: int, accuracy: int) -> DataFrame:
    """Histograms of ``(transition, v)`` rows, each trimmed at its approximate ``q`` quantile.

    ``percentile_approx`` keeps a sketch of at most about ``accuracy``
    entries per transition, whatever the value range.  The per-transition cut
    and range frames have one row per transition and are broadcast.
    """
    cut = F.percentile_approx("v", q, accuracy).cast("double")
    cuts = long.groupBy("transition").agg(cut.alias("cut"))
    kept = long.join(F.broadcast(cuts), "transition").where(F.col("v") <= F.col("cut"))
    stats = kept.groupBy("transition").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    binned = kept.join(F.broadcast(stats), "transition").select(
        "transition",
        F.when(F.col("hi") == F.col("lo"), F.lit(0))
        .otherwise(F.least(F.floor((F.col("v") - F.col("lo")) / width).cast("int"), F.lit(bins - 1)))
        .alias("bin"),
    )
    counts = binned.groupBy("transition", "bin").agg(F.count("*").alias("users"))
    single = F.array(F.lit(0))
    grid = stats.join(F.broadcast(cuts), "transition").select(
        "transition",
        "lo",
        "hi",
        "cut",
        F.explode(F.when(F.col("hi") == F.col("lo"), single).otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))).alias("bin"),
    )
    same = F.col("hi") == F.col("lo")
    return grid.join(counts, ["transition", "bin"], "left").select(
        "transition",
        F.col("bin").cast("int").alias("bin"),
        F.when(same, F.col("lo")).otherwise(F.col("lo") + F.col("bin") * width).alias("bin_start"),
        F.when(same, F.col("lo")).otherwise(F.col("lo") + (F.col("bin") + 1) * width).alias("bin_end"),
        F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"),
        "cut",
    )


def _exact_trimmed_histograms(long: DataFrame, q: float, bins: int) -> DataFrame:
    """Exact trimmed histograms of ``(transition, v)`` rows in one pass over them.

    Rows are first counted per distinct value (a map-side partial count;
    gaps are rounded to a tenth, so this is bounded by the value range, the
    same bound as the state of an exact percentile).  Over those counts, one
    window per transition gives the running count, from which the linearly
    interpolated quantile follows as in Spark's ``percentile`` (position
    ``(n - 1) * q`` between the values at its floor and ceiling ranks); the
    trimmed range and the bins follow from it.  Empty bins are filled from a
    per-transition list of at most ``bins`` entries, so no input is read twice.
    """
    counted = long.groupBy("transition", "v").agg(F.count(F.lit(1)).alias("n"))
    part = Window.partitionBy("transition")
    upto = part.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.select("*", F.sum("n").over(upto).alias("cum"), F.sum("n").over(part).alias("total"))
    cut = quantile_from_counts("v", "cum", "total", part, q)
    kept = ranked.withColumn("cut", cut).where(F.col("v") <= F.col("cut"))
    ranged = kept.select("*", F.min("v").over(part).alias("lo"), F.max("v").over(part).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    same = F.col("hi") == F.col("lo")
    binned = ranged.withColumn(
        "bin", F.when(same, F.lit(0)).otherwise(F.least(F.floor((F.col("v") - F.col("lo")) / width).cast("int"), F.lit(bins - 1)))
    )
    per_bin = binned.groupBy("transition", "bin").agg(
        F.sum("n").alias("users"), F.first("lo").alias("lo"), F.first("hi").alias("hi")
    )
    per_transition = per_bin.groupBy("transition").agg(
        F.first("lo").alias("lo"), F.first("hi").alias("hi"), F.map_from_entries(F.collect_list(F.struct("bin", "users"))).alias("_users")
    )
    grid = per_transition.select(
        "transition",
        "lo",
        "hi",
        "_users",
        F.explode(F.when(same, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))).alias("bin"),
    )
    return grid.select(
        "transition",
        F.col("bin").cast("int").alias("bin"),
        F.when(same, F.col("lo")).otherwise(F.col("lo") + F.col("bin") * width).alias("bin_start"),
        F.when(same, F.col("lo")).otherwise(F.col("lo") + (F.col("bin") + 1) * width).alias("bin_end"),
        F.coalesce(F.element_at("_users", F.col("bin")), F.lit(0)).cast("long").alias("users"),
    )


def _transition_values(ttc: DataFrame, names: Sequence[str], first: str) -> DataFrame:
    """Unpivot the chosen gaps of users whose first gap is positive into (transition, v) rows."""
    return (
        ttc.where(F.col(first) > 0)
        .select(F.inline(F.array(*[F.struct(F.lit(n).alias("transition"), F.col(n).alias("v")) for n in names])))
        .where(F.col("v").isNotNull())
    )


def time_to_convert_histogram(
    ttc: DataFrame,
    transition: str | None = None,
    q: float = 0.95,
    bins: int = 40,
    approx: bool = False,
    accuracy: int = 10_000,
    steps: Sequence[str] = FUNNEL_STEPS,
) -> DataFrame:
    """Distribution of one conversion gap, trimmed at its ``q`` quantile, in equal-width bins.

    Population: users whose first gap is positive and whose ``transition`` gap
    is present (negative values stay).  The cut is the exact linearly
    interpolated quantile, or with ``approx`` a value of the population whose
    rank is within about ``1/accuracy`` of ``q`` (then a ``cut`` column is added).
    """
    names = transition_names(steps)
    transition = transition or names[0]
    if transition not in names:
        raise ValueError(f"unknown transition {transition!r}")
    values = _transition_values(ttc, [transition], names[0])
    if approx:
        return _approx_trimmed_histograms(values, q, bins, accuracy)
    return _exact_trimmed_histograms(values, q, bins)


def time_to_convert_histograms(
    ttc: DataFrame, q: float = 0.95, bins: int = 40, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """The trimmed histogram of every minute transition in one job.

    All transitions are unpivoted into (transition, value) rows, so one grouped
    percentile, one grouped range and one grouped count serve all of them.
    """
    names = transition_names(steps)
    minutes = [n for n in names if n.startswith("mins_")]
    return _exact_trimmed_histograms(_transition_values(ttc, minutes, names[0]), q, bins)


def dropout_stages(steps: Sequence[str] = FUNNEL_STEPS) -> list[tuple[str, str, str]]:
    """(stage, present step, missing step) of the dropout stages that a funnel of these steps has."""
    pairs = (("signup_dropout", 0), ("profile_dropout", 1), ("apply_dropout", 3))
    return [(stage, steps[i], steps[i + 1]) for stage, i in pairs if i + 1 < len(steps)]


def _lost_between(has: str, lacks: str) -> Column:
    return F.col(_ts(has)).isNotNull() & F.col(_ts(lacks)).isNull()


def dropout_profiles(base: DataFrame, steps: Sequence[str] = FUNNEL_STEPS, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Users per dropout stage, device and source, with the share of the stage.

    Stages test presence of first times only, so a user can be in several.
    """
    tags = F.array(
        *[
            F.when(_lost_between(has, lacks), F.lit(stage))
            for stage, has, lacks in dropout_stages(steps)
        ]
    )
    exploded = base.select(*dims, F.explode(tags).alias("dropout_stage")).where(F.col("dropout_stage").isNotNull())
    counts = exploded.groupBy("dropout_stage", *dims).agg(F.count("*").alias("users"))
    stage_total = F.sum("users").over(Window.partitionBy("dropout_stage"))
    return counts.select("dropout_stage", *dims, "users", pct(F.col("users"), stage_total).alias("pct"))


def dropout_by_cohort_week(base: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Users per dropout stage for each weekly signup cohort, beside the size of the cohort.

    ``base`` holds a user's first step times and ``cohort_week``.  All counts of a
    week come from one aggregate; stages without users have no row.
    """
    stages = dropout_stages(steps)
    counts = base.where(F.col("cohort_week").isNotNull()).groupBy("cohort_week").agg(
        F.count(F.lit(1)).alias("cohort_size"), *[F.count_if(_lost_between(has, lacks)).alias(stage) for stage, has, lacks in stages]
    )
    rows = F.inline(F.array(*[F.struct(F.lit(stage).alias("dropout_stage"), F.col(stage).alias("users")) for stage, _, _ in stages]))
    return counts.select("cohort_week", rows, "cohort_size").where(F.col("users") > 0)


def dropout_breakdown(
    profiles: DataFrame, stage: str | None = None, dimension: str | None = None, dims: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Each stage's dropouts summed by each dimension's value; NULL values are left out.

    ``stage`` and ``dimension`` pick a single chart's rows.
    """
    if stage is not None:
        profiles = profiles.where(F.col("dropout_stage") == F.lit(stage))
    if dimension is not None:
        if dimension not in dims:
            raise ValueError(f"unknown dimension {dimension!r}")
        dims = (dimension,)
    long = profiles.select(
        "dropout_stage",
        F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"), F.col("users").alias("users")) for d in dims])),
    )
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("dropout_stage", "dimension", "value")
        .agg(F.sum("users").cast("long").alias("users"))
    )


def funnel_by_dimension(base: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """The filtered funnel for every device choice crossed with every source choice.

    One ``cube`` over the per-user strict flags gives the counts of every
    combination that has users, and also lists every device and source value
    (its single-dimension cells).  It is stored, as the choice grid, each value
    plus "absent" on both sides, is the product of those two lists.  Choices
    without users keep a row per step with NULL counts.
    """
    strict = strict_from_base(base, steps, keep=("device", "source"))
    n = len(steps)
    cubed = strict.cube("device", "source").agg(
        *[F.sum(f"s{k}").alias(f"c{k}") for k in range(1, n + 1)],
        F.grouping("device").alias("gd"),
        F.grouping("source").alias("gs"),
    )
    # A NULL attribute is not a choice: drop cube cells grouped on a NULL value.
    cells = cubed.where(
        ~((F.col("gd") == 0) & F.col("device").isNull()) & ~((F.col("gs") == 0) & F.col("source").isNull())
    )
    cells = stored(cells)
    absent = base.sparkSession.range(1).select(F.lit(None).cast("string"))
    devices = cells.where("gd = 0 and gs = 1").select(F.col("device").alias("device_filter")).union(absent)
    sources = cells.where("gd = 1 and gs = 0").select(F.col("source").alias("source_filter")).union(absent)
    grid = devices.crossJoin(sources)
    counts = cells.select(
        F.when(F.col("gd") == 0, F.col("device")).alias("d"),
        F.when(F.col("gs") == 0, F.col("source")).alias("s"),
        *[F.col(f"c{k}") for k in range(1, n + 1)],
    )
    joined = grid.join(
        counts, grid.device_filter.eqNullSafe(counts.d) & grid.source_filter.eqNullSafe(counts.s), "left"
    ).select("device_filter", "source_filter", *[F.col(f"c{k}").alias(f"s{k}") for k in range(1, n + 1)])
    return expand_steps(joined, ("device_filter", "source_filter"), steps, prefix="s")
