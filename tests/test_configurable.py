"""The operators take their steps and columns from parameters, not from the marketplace defaults."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from funnelcast.config import FunnelConfig, UserConfig
from funnelcast.operators import funnel
from funnelcast.plans import reports
from funnelcast.sources.tables import read_table


def test_funnel_over_another_event_log(spark, sf001):
    steps = FunnelConfig(("view", "click", "purchase")).steps
    ev = read_table(spark, sf001, "events").select("user_id", "event_type", F.col("ts").alias("created_at"))
    base = funnel.funnel_base(ev, steps, dims=())
    out = funnel.funnel_metrics(funnel.strict_from_base(base, steps), steps).orderBy("step_num").collect()
    assert [r["step_name"] for r in out] == ["view", "click", "purchase"]
    assert [r["users_reached"] for r in out] == [150, 81, 33]
    assert base.schema["user_id"].dataType.typeName() == "long"


def test_gap_names_follow_the_steps(spark):
    assert funnel.transition_names(("view", "click", "purchase")) == ["mins_view_to_click", "days_click_to_purchase"]


def test_invalid_configuration_is_rejected():
    with pytest.raises(ValueError):
        FunnelConfig(("view",))
    with pytest.raises(ValueError):
        UserConfig(high_events=3, medium_events=5)


def test_report_rows_keep_null_fields(spark):
    rows = reports.combine([("a", spark.sql("SELECT 1 AS x, CAST(NULL AS INT) AS y")), ("b", spark.sql("SELECT 'z' AS w"))]).collect()
    assert [tuple(r) for r in rows] == [("a", '{"x":1,"y":null}'), ("b", '{"w":"z"}')]
