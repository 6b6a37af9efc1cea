"""Tests for the physical plan properties that let the jobs scale to large tables."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from slatehouse.catalog import discover_queries
from slatehouse.operators.intervals import join_and_repartition, join_valid_versions
from slatehouse.operators.keyed import skew_join
from slatehouse.operators.layout import repartition_for_write
from slatehouse.operators.merge import merge
from slatehouse.operators.ordering import with_row_number_per_key, with_neighbours
from slatehouse.plans.reports import queries as reports
from slatehouse.session import temporary_settings
from slatehouse.sources.datasets import create_working_copy
from slatehouse.sources.scratch import get_shared_root
from slatehouse.sources.table import Table
from slatehouse.streaming.backfill import run_in_slices
from slatehouse.streaming.increments import for_each_micro_batch
from tests.support import to_multiset

ROW_COUNT = 60_000

# Lower Spark's size thresholds so that small test data is planned like a large table.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "48",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}

READ_ONLY_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__.split(".")[-2] in ("reports", "quality", "models")
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_share(df, group_expr=None):
    """Return the fraction of rows in the largest Spark partition, or ``group_expr`` group if given."""
    tagged_df = df.withColumn(
        "part", F.spark_partition_id() if group_expr is None else group_expr
    )
    return tagged_df.toArrow().to_pandas()["part"].value_counts(normalize=True).max()


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on one hot key, under large-table settings."""
    row_id = F.col("id")
    time = F.lit("2023-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=row_id)
    df = spark.range(ROW_COUNT, numPartitions=16).select(
        F.when(row_id % 3 == 0, "hot")
        .otherwise((row_id % 5000).cast("string"))
        .alias("key"),
        time.alias("time_stamp"),
        F.sha2(row_id.cast("string"), 256).alias("value"),
    )
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        yield df


def test_skew_join_splits_hot_key_when_joined_to_an_aggregate(skewed):
    counts_df = skewed.groupBy("key").count()
    assert max_partition_share(skewed.join(counts_df, "key")) > 1 / 3
    assert max_partition_share(skew_join(skewed, counts_df, ["key"])) < 0.1


def test_merge_distributes_hot_key_across_partitions(skewed):
    source_df = skewed.groupBy("key").agg(
        *(F.max(name).alias(name) for name in skewed.columns[1:])
    )
    assert max_partition_share(merge(skewed, source_df, ["key"])) < 0.1


def test_point_in_time_join_distributes_hot_key_with_one_version_per_event(skewed):
    versions_df = skewed.selectExpr(
        "key", "time_stamp effective_date", "time_stamp expiration_date"
    )
    assert max_partition_share(join_valid_versions(skewed, versions_df, "key")) < 0.1


@pytest.mark.parametrize("seconds", [0, 30])
@pytest.mark.parametrize("keys", [["key"], ["key", "day"]])
def test_join_and_repartition_matches_range_join_and_balances_partitions(
    skewed, keys, seconds
):
    offset = "timestampdiff(SECOND, TIMESTAMP_NTZ '2023-01-01', time_stamp)"
    day = f"CASE {offset} % 7 WHEN 0 THEN NULL WHEN 1 THEN 'quiet' ELSE 'hot' END"
    # Shift the timestamps so that the events and one interval of the hot key span midnight.
    time = "time_stamp + INTERVAL '20:00:50' HOUR TO SECOND time_stamp"
    events_df = skewed.where(f"{offset} < 30000").selectExpr(
        f"if({offset} % 11 = 5, NULL, key) key", f"{day} day", time, f"{offset} no"
    )
    end = f"time_stamp + INTERVAL {seconds} SECONDS expiration_date"
    intervals_df = events_df.where("no % 60 = 10 OR no % 60 = 0")
    intervals_df = intervals_df.selectExpr(
        *keys, "time_stamp effective_date", end, "no version"
    )
    events_df = events_df.union(events_df.where("no % 100 = 0"))
    join_condition = F.expr("time_stamp BETWEEN effective_date AND expiration_date")
    if "day" in keys:
        join_condition &= F.expr("day <=> their_day")
    right_df = intervals_df.withColumnRenamed("day", "their_day")
    expected_df = skew_join(events_df, right_df, ["key"], "left", join_condition)

    result_df = join_and_repartition(
        events_df, intervals_df, "key", "day", task_rows=1000
    )
    assert to_multiset(result_df) == to_multiset(
        expected_df, *events_df.columns, "version"
    )
    assert max_partition_share(result_df) < 0.1
    output_files = to_multiset(result_df.select(F.spark_partition_id(), "day"))
    assert len(output_files) <= len({task for task, _ in output_files}) + 2


def test_ordering_operators_split_hot_key_across_tasks(skewed):
    assert (
        max_partition_share(with_neighbours(skewed, ["key"], ["time_stamp"], ["value"]))
        < 0.25
    )
    assert (
        max_partition_share(
            with_row_number_per_key(skewed, ["key"], ["time_stamp"], "no")
        )
        < 0.1
    )


def test_streaming_write_splits_hot_partition_across_tasks(spark, skewed, tmp_path):
    df = skewed.withColumn(
        "key", F.when(F.col("key") == "hot", "hot").otherwise("rest")
    )
    table = Table(spark, str(tmp_path / "table"), df.schema, partition_by="key")

    def write_stream(stream):
        return for_each_micro_batch(stream, str(tmp_path / "progress"), table.append)

    run_in_slices(df, write_stream, "time_stamp", slices=1)
    assert max_partition_share(table.read(), F.input_file_name()) < 0.25


def test_hot_partition_of_any_size_is_written_without_shuffle(spark, tmp_path):
    day = F.expr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 7) END"
    )
    df = spark.range(2100, numPartitions=5).withColumn("day", day)
    table = Table(spark, str(tmp_path / "table"), df.schema, partition_by="day")
    table.overwrite(df, table.sizes_of(df))
    file_counts = {
        day: len(table.read([day]).inputFiles()) for day in table.partitions()
    }
    assert file_counts == {"hot": 5, None: 1} | dict.fromkeys("123456", 1)
    assert "Exchange" not in get_executed_plan(
        repartition_for_write(df, "day", {"hot": 700})
    )
    for sizes in (table.sizes_of(df), {"hot": 700}, {"absent": 90, None: 90, "1": 1}):
        assert sorted(repartition_for_write(df, "day", sizes).collect()) == df.collect()


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_query_plan_has_no_cross_join_or_python_udf(spark, messy_dir, name):
    plan = get_executed_plan(READ_ONLY_QUERIES[name](spark, messy_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_weekly_report_prunes_partitions_and_columns(spark, messy_dir):
    warehouse = create_working_copy(
        spark, messy_dir, "fact_events", "dim_product", partition_exports=True
    )
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        report = reports.active_users_by_product(spark, warehouse.location)
        plan = get_executed_plan(report)
    assert (
        min(re.findall("event_day=([^/]+)", " ".join(report.inputFiles())))
        == "2023-01-25"
    )
    assert "GreaterThanOrEqual(time_stamp,2023-01-25T00:00)" in plan
    assert (
        "ReadSchema: struct<user_id:string,product:string,time_stamp:timestamp_ntz>"
        in plan
    )


def test_top_users_applies_window_group_limit_before_shuffle(spark, messy_dir):
    plan = get_executed_plan(reports.top_users_by_product(spark, messy_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def fake_cluster_session(conf):
    """Return a stub of a cluster SparkSession. The paths used with it are placeholders."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_root(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(fake_cluster_session({}))
