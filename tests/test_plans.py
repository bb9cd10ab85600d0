"""Physical plans: map-only jobs do not shuffle, scans read only the needed
columns, literal lookups prune parts, and sorts shuffle once."""

from __future__ import annotations

from pyspark.sql import functions as F

from kvbatch.plans import dumps, pairs
from tests.plans import plan_text


def test_scans_read_only_needed_columns(spark, small):
    plan = plan_text(dumps.kv_split(spark, small))
    read = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "landed" not in read and "line" in read


def test_secondary_sort_shuffles_once(spark, small):
    plan = plan_text(pairs.secondary_sort(spark, small))
    assert plan.count("Arguments: hashpartitioning(") == 1
    assert plan.count("Sort (") == 1


def test_key_counts_combine_before_the_shuffle(spark, small):
    plan = plan_text(dumps.key_counts(spark, small))
    assert "partial_count" in plan


def test_hot_key_lookup_reads_one_part(spark, small):
    plan = plan_text(dumps.hot_key_lookup(spark, small))
    assert "PartitionFilters: [isnotnull(part" in plan and "= 0)]" in plan
    assert "PushedFilters: [IsNotNull(key), EqualTo(key,0)]" in plan


def test_probe_lookup_reads_only_reached_parts(spark, tmp_path):
    from kvbatch.plans import dumps

    base = str(tmp_path / "tables")
    # Made-up dump lines and probes for the test: every probe key is in part 1.
    lines = [("/d/a.tsv", i * 10, f"{k}\tv{k}") for i, k in enumerate(range(-4, 8))]
    spark.createDataFrame(lines, "path string, offset long, line string").write.parquet(f"{base}/kv_lines.parquet")
    spark.createDataFrame([(1, "7"), (2, "-1"), (3, "x")], "probe_id long, probe string").write.parquet(
        f"{base}/key_probes.parquet"
    )
    hits = dumps.partial_sort_lookup(spark, base)
    assert sorted((r.probe_id, r.key, r.part) for r in hits.collect()) == [(1, 7, 1), (2, -1, 1)]
    filters = [line for line in plan_text(hits).splitlines() if "PartitionFilters" in line]
    assert filters and all(" = 1)" in line for line in filters)


def test_a_frequent_key_is_looked_up_by_several_tasks(spark, tmp_path):
    base = str(tmp_path / "tables")
    # Made up for the test: a tenth of the records has the key 0, which every probe asks for.
    line = "concat(if(id % 10 = 0, 0, id), '\\t', id) AS line"
    spark.range(5_000).selectExpr("'/d/a.tsv' AS path", "id * 10 AS offset", line).write.parquet(f"{base}/kv_lines.parquet")
    spark.range(3).selectExpr("id AS probe_id", "'0' AS probe").write.parquet(f"{base}/key_probes.parquet")
    hits = dumps.partial_sort_lookup(spark, base)
    per_task = [r["count"] for r in hits.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 1_500 and len(per_task) == 8 and max(per_task) < 400
