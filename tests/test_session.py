"""Work folders live under the session's shared checkpoint folder."""

from __future__ import annotations

from logsift.session import shared_dir, work_dir


def test_work_dirs_are_fresh_and_under_the_checkpoint_dir(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert shared_dir(spark) == base.rstrip("/")
    assert a.startswith(f"{base.rstrip('/')}/logsift/job/") and b.startswith(f"{base.rstrip('/')}/logsift/job/")
    assert a != b
