"""Log jobs give the same rows from the ingested table as from raw lines, and open only what they need."""

import os
import re

import pytest

from compare import normalized
from fleetlens.plans import logs, system
from fleetlens.session import new_work_dir

JOBS = [logs.failed_login_counts, logs.filter_logs, logs.recent_failed_logins, logs.pick_log_source,
        logs.mail_subjects, logs.log_volume_daily, logs.late_log_arrivals, logs.web_status_summary,
        logs.mail_volume_by_domain, logs.failed_login_bursts, logs.attack_sources, logs.unblocked_attackers,
        logs.login_sources, logs.login_after_failures, logs.missing_web_files, logs.php_warning_hotspots,
        logs.cron_activity, logs.web_attackers, logs.mail_senders, logs.new_log_messages, system.health_report]


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def ingested(spark, root):
    return logs.write_ingested(spark, root, new_work_dir(spark, "ingested-table"))["entries"]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_same_rows(spark, root, ingested, job):
    raw, written = job(spark, root), job(spark, root, ingested=ingested)
    assert written.columns == raw.columns
    assert normalized(written.collect()) == normalized(raw.collect())


def test_a_day_of_one_source_opens_its_folder_only(spark, root, ingested):
    found = logs.filter_logs(spark, root, source="auth", ingested=ingested)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*date[^\]]*2025-11-20", plan) and "source" in plan.split("PartitionFilters")[1] and found.count() > 0
    everything = logs.filter_logs(spark, root, source="auth", since=None, until=None, tag=None, text=None, ingested=ingested)
    assert everything.count() > found.count()
