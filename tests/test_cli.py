"""The command-line runner's exit status follows the quality gate."""

import os

from cartwheel.__main__ import main
from cartwheel.sources.schemas import BRONZE_SCHEMA


def test_quality_check_fails_on_dirty_silver(spark, tmp_path, sf001):
    silver = os.path.join(sf001, "silver_events.parquet")
    assert main(["quality-check", "--silver", silver, "--report", str(tmp_path / "report")]) == 1
    assert spark.read.parquet(str(tmp_path / "report")).count() == 4


def test_quality_verdict_is_recorded_before_the_job_fails(spark, tmp_path, sf001):
    silver = os.path.join(sf001, "silver_events.parquet")
    assert main(["quality-verdict", "--silver", silver, "--verdict", str(tmp_path / "verdict")]) == 1
    assert [r.success for r in spark.read.parquet(str(tmp_path / "verdict")).collect()] == [False]


def test_gated_refresh_passes_on_clean_bronze(spark, tmp_path):
    rows = [("e1", "2026-04-03T10:00:00Z", "u", "s", "purchase", "P", "C", 5.0, "web"),
            ("e2", "2026-04-03T11:00:00.5Z", "u", "s", "view_item", "P", "C", None, "web")]
    bronze = str(tmp_path / "bronze")
    spark.createDataFrame(rows, BRONZE_SCHEMA).write.parquet(bronze)
    args = ["gated-refresh", "--bronze", bronze, "--silver", str(tmp_path / "silver"),
            "--gold", str(tmp_path / "gold"), "--report", str(tmp_path / "report")]
    assert main(args) == 0
    assert spark.read.parquet(str(tmp_path / "gold" / "gold_category_sales")).count() == 1
