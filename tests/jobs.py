"""Analyses under test, by name, as functions of (spark, data_dir)."""

from __future__ import annotations

from crashlens.catalog import ANALYSES

JOBS = dict(ANALYSES)
