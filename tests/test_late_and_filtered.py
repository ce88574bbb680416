"""Late account extracts, filters that do not apply, and cohorts past the as-of month."""

import datetime as dt

import pytest

from questline.plans.history import account_status_history, account_status_history_all
from questline import jobs

DDL = "player_id string, account_status string, last_login_at timestamp_ntz, extracted_at timestamp_ntz"


def test_late_extract_takes_its_place_in_time(spark, tmp_path):
    day = [dt.datetime(2026, 1, d) for d in (1, 8, 15)]
    first = [("a", "active", None, day[0]), ("a", "active", None, day[2])]
    late = [("a", "dormant", None, day[1]), ("b", "active", None, day[1])]
    root = str(tmp_path / "history")
    account_status_history(spark, spark.createDataFrame(first, DDL), root)
    everything = spark.createDataFrame(first + late, DDL)
    extended = account_status_history(spark, everything, root)
    assert sorted(extended.collect()) == sorted(account_status_history_all(everything).select(extended.columns).collect())
    assert extended.count() == 4


def test_filter_on_a_missing_column_is_refused(spark, small_dir):
    with pytest.raises(ValueError, match="filter columns"):
        jobs.metric_query(spark, small_dir, names=["net_revenue"], group_by=["title_id"], where={"titel_id": ["x"]})
