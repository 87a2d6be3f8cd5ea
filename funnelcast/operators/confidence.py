"""How certain the headline KPIs are, by drawing users anew many times (bootstrap).

KPIs only depend on a few short fields of each user, so users with the same
ones are interchangeable.  Spark counts the users of each kind, and a draw of as many
users as there are is one multinomial draw of kinds.  Its cost depends on the number
of kinds, not of users.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.config import HealthConfig, UserConfig
from funnelcast.functions.exprs import flag
from funnelcast.operators import kpis

RATES = ("activation_rate_pct", "ghosting_rate_pct", "churn_rate_pct", "avg_relevance_score")
METRICS = (*RATES, "health_score")


def kpi_confidence(users: DataFrame, cfg: UserConfig = UserConfig(), health: HealthConfig = HealthConfig(), draws: int = 4000, level: float = 0.95, seed: int = 1) -> DataFrame:
    """Each KPI rate and the health score with the bounds of its central ``level`` interval over ``draws`` draws.

    Draws in which a metric is undefined don't count; bounds are NULL where the value is.
    """
    fields = {
        "activated": F.col("is_activated"),
        "ghosted": F.col("is_ghosted"),
        "applied": F.col("did_apply"),
        "churned": F.col("is_churned"),
        "eligible": flag(F.col("days_since_signup") >= cfg.min_tenure_days),
        "relevance": F.col("relevance_score"),
    }
    kinds = users.groupBy(*[c.alias(name) for name, c in fields.items()]).agg(F.count(F.lit(1)).alias("users")).orderBy(*fields).toPandas()
    count = kinds["users"].to_numpy()
    rated = kinds["relevance"].notna().to_numpy()
    columns = [kinds[name].to_numpy(float) for name in list(fields)[:-1]] + [kinds["relevance"].fillna(0).to_numpy(float), rated.astype(float)]
    values = np.stack(columns, axis=1)
    weights = (health.activation_weight, health.non_ghosting_weight, health.non_churn_weight, health.relevance_weight)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.full((batch.num_rows, len(METRICS)), np.nan)
            for i, number in enumerate(batch.column(0).to_pylist()):
                drawn = np.random.default_rng([seed, number]).multinomial(count.sum(), count / count.sum())
                activated, ghosted, applied, churned, eligible, relevance, with_relevance = drawn @ values
                with np.errstate(divide="ignore", invalid="ignore"):
                    rates = np.array([100 * activated, 100 * ghosted, 100 * churned, relevance]) / np.array([count.sum(), applied, eligible, with_relevance])
                out[i] = [*rates, weights @ np.array([rates[0], 100 - rates[1], 100 - rates[2], rates[3]])]
            yield pa.RecordBatch.from_arrays([pa.array(c, from_pandas=True) for c in out.T], names=list(METRICS))

    session = users.sparkSession
    drawn = session.range(draws if len(kinds) else 0).mapInArrow(draw, ", ".join(f"{m} double" for m in METRICS))
    tails = [(1 - level) / 2, (1 + level) / 2]
    bounds = drawn.agg(*[F.percentile(m, F.array(*[F.lit(t) for t in tails])).alias(m) for m in METRICS])
    figures = kpis.health_score(kpis.kpi_summary(users, cfg), health).select(*[F.col(m).alias(f"{m}_value") for m in METRICS])
    rows = [F.struct(F.lit(m).alias("metric"), F.col(f"{m}_value").alias("value"), F.col(m)[0].alias("lower"), F.col(m)[1].alias("upper")) for m in METRICS]
    return figures.crossJoin(F.broadcast(bounds)).select(F.inline(F.array(*rows)))  # one row on each side
