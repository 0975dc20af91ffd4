"""The command line runs analyses, writes results and applies a feed."""

from __future__ import annotations

import tempfile

from crashlens.__main__ import main
from crashlens.plans import questions
from crashlens.sources.schemas import UNITS
from crashlens.sources.tables import crash_tables
from tests.conftest import as_bag, sf_dir


def test_list_and_run(spark, capsys):
    assert main(["list"]) == 0
    assert "top_makes_speeding" in capsys.readouterr().out.split()
    out = tempfile.mkdtemp(prefix="crashlens-cli-") + "/colors"
    assert main(["run", "top_vehicle_colors", sf_dir("sf0.001"), "--out", out]) == 0
    written = [tuple(r) for r in spark.read.parquet(out).collect()]
    expected = [tuple(r) for r in questions.top_vehicle_colors_job(spark, sf_dir("sf0.001")).collect()]
    assert as_bag(written) == as_bag(expected)


def test_apply_feed(spark):
    d = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="crashlens-cli-apply-")
    crash_tables(spark, d).units.write.parquet(f"{work}/units/v=0")
    assert main(["apply-feed", "units", f"{work}/units", f"{d}/feed_lines.parquet", f"{work}/quarantine"]) == 0
    assert spark.read.schema(UNITS).parquet(f"{work}/units/v=1").count() > 0
