"""Physical plans: no Python evaluation, no cartesian products, top-k without a full sort,
and filters and column selections that reach the parquet scan."""

from __future__ import annotations

import pytest

from crashlens.catalog import ANALYSES
from crashlens.operators.merge import upsert
from crashlens.plans import questions
from tests.conftest import sf_dir
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]
TOP_K = [
    "top_makes_fatal_no_airbag", "top_state_non_female", "top_alcohol_zips", "top_speeding_states",
    "top_vehicle_colors", "top_makes_speeding", "alcohol_factor_zips", "top_makes_speeding_vehicle_state",
    "top_factors_in_fatal_crashes", "makes_by_injury_rank",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TOP_K)
def test_top_k_keeps_k_rows_per_task(spark, name):
    assert "TakeOrderedAndProject" in plan_of(ANALYSES[name](spark, sf_dir("sf0.001")))


def test_column_pruning_and_pushdown(spark):
    plan = plan_of(questions.two_wheeler_count_job(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<VEH_BODY_STYL_ID:string>" in plan
    assert "PushedFilters: [IsNotNull(VEH_BODY_STYL_ID), StringContains(VEH_BODY_STYL_ID,MOTORCYCLE)]" in plan
    plan = plan_of(questions.top_alcohol_zips_job(spark, sf_dir("sf0.001")))
    assert "EqualTo(PRSN_ALC_RSLT_ID,Positive)" in plan
    assert "ReadSchema: struct<PRSN_ALC_RSLT_ID:string,DRVR_ZIP:string>" in plan


def test_pairs_are_never_built(spark):
    # The ethnicity answer joins persons to per-crash unit counts, never raw persons to raw units.
    plan = plan_of(questions.top_ethnicity_by_body_style_job(spark, sf_dir("sf0.001")))
    join_at = plan.index("Join")
    assert "HashAggregate" in plan[join_at:]


def test_merge_does_not_sort_the_base_table(spark):
    base, winners = (spark.range(n).selectExpr("cast(id as string) CRASH_ID", "id UNIT_NBR", "id * 2 colour") for n in (50, 9))
    plan = plan_of(upsert(base, winners, ["CRASH_ID", "UNIT_NBR"]))
    assert "ShuffledHashJoin" in plan and "Sort [" not in plan
