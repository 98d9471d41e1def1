"""The command-line runner finds every job and writes results without replacing folders."""

from __future__ import annotations

import os

import pytest

from martlens.__main__ import available_jobs, main
from martlens.plans import jobs
from tests.conftest import table_dir


def test_registry_holds_batch_pipeline_and_streaming_jobs():
    names = set(available_jobs())
    assert {"executive_kpis", "load_raw_layer", "stream_monthly_revenue", "category_pareto"} <= names
    assert "read_raw_inputs" not in names and "state_root" not in names


def test_run_writes_a_new_folder_and_refuses_an_existing_one(spark, scratch_dir):
    out = os.path.join(scratch_dir, "growth")
    main(["run", "monthly_growth", table_dir("sf0.001"), "--output", out, "--format", "csv"])
    expected = jobs.monthly_growth(spark, table_dir("sf0.001")).count()
    assert spark.read.option("header", True).csv(out).count() == expected
    with pytest.raises(Exception):
        main(["run", "monthly_growth", table_dir("sf0.001"), "--output", out, "--format", "csv"])
