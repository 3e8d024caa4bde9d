"""Plan shape: no Python in the hot path, no row-level single-partition step,
and results that do not depend on how many shuffle partitions there are."""

from __future__ import annotations

from editstream.operators.running import window_user_running_total
from editstream.operators.windows import window_counts
from editstream.plans import archive, feed, topics


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_stays_in_the_jvm(spark, sf001_dir):
    df = window_user_running_total(window_counts(feed.ok_window_edits(spark, sf001_dir)))
    df.collect()
    plan = plan_text(df)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    # Only the coarsest bucket totals (per hour) pass through a single partition.
    lines = plan.splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles
    for i in singles:
        assert "HashAggregate(keys=[_b0" in lines[i + 1], lines[i + 1]


def test_scans_read_only_needed_columns(spark, sf001_dir):
    df = archive.top_users_per_window(spark, sf001_dir)
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert scan and all("summary" not in line and "raw" not in line for line in scan)


def test_results_do_not_depend_on_partition_count(spark, odd_dir):
    jobs = [feed.edit_running_total, feed.message_running_count, topics.late_messages, archive.user_edit_sessions]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results[n] = [sorted(map(tuple, job(spark, odd_dir).collect()), key=repr) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results["3"] == results["11"]
