"""Jobs pass their options on to the operators."""

from conftest import data_root
from fleetlens.plans import files, logs, system


def test_options_reach_the_operators(spark):
    root = data_root("sf0.001")
    assert {r.rank for r in system.top_cpu_processes(spark, root, k=2).select("rank").collect()} == {1, 2}
    paths = files.scan_files(spark, root, "/root/.sh").select("path").collect()
    assert paths and all(r.path.startswith("/root/.sh/") for r in paths)
    everything = files.grep_lines(spark, root, pattern="").count()
    assert 0 < files.grep_lines(spark, root, pattern="^root:").count() < everything
    newest = logs.recent_failed_logins(spark, root, n=1)
    assert newest.count() == newest.select("host").distinct().count()
