import pytest

from sqlcheck import assert_same
from tonepulse.plans import history_jobs


@pytest.mark.parametrize("module,name", [(history_jobs, "topic_daily_positive_share_change")])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_added_job_matches_sql(spark, data_root, folder, module, name):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(module, name)(spark, data_dir), data_dir, name)
