"""The combined report carries exactly the rows of each individual answer."""

from __future__ import annotations

import json

from crashlens.plans import questions as q
from crashlens.plans.report import crash_analysis_report_job
from tests.conftest import sf_dir


def test_report_matches_individual_answers(spark):
    d = sf_dir("sf0.01")
    rows = crash_analysis_report_job(spark, d).collect()
    by_answer = {}
    for r in rows:
        by_answer.setdefault(r.answer, []).append(r)
    assert len(by_answer) == 13
    (male,) = q.male_fatality_crashes_job(spark, d).collect()
    assert by_answer["male_fatality_crashes"][0].value == male.crash_count
    colors = q.top_vehicle_colors_job(spark, d).collect()
    got = sorted((r.position, json.loads(r.item)["VEH_COLOR_ID"], r.value) for r in by_answer["top_vehicle_colors"])
    assert [(c.VEH_COLOR_ID, c["count"]) for c in colors] == [(g[1], g[2]) for g in got]
    assert [g[0] for g in got] == list(range(1, len(colors) + 1))
    speeders = q.speeding_persons_job(spark, d).count()
    assert len(by_answer["speeding_persons"]) == speeders
    makes = q.top_makes_speeding_job(spark, d).collect()
    assert sorted(r.value for r in by_answer["top_makes_speeding"]) == sorted(m["count"] for m in makes)
