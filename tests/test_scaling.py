"""Test that splitting hot keys preserves results and distributes their rows across slices."""

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitchledger.scaling import joins, limits, scratch, windows
from pitchledger.scaling.components import connected_components, shrink_links
from pitchledger.scaling.parallel import run_in_parallel
from pitchledger.scaling.slices import SLICE, plan_slices
from tests.support import (
    assert_same_rows,
    configured,
    make_df,
    get_physical_plan,
    collect_rows,
    stored_plans,
)

ROWS, ORDER = 3000, ("day", "id")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where half the rows share one key, most of them on one day."""
    key_expr = "IF(id % 2 = 0, 'hot', 'key' || id % 101) AS key"
    day_expr = (
        "DATE '2019-12-01' + CAST(IF(id % 3 > 0, 200, id * 7 % 900) AS INT) AS day"
    )
    df = spark.range(ROWS, numPartitions=3).selectExpr(
        "id", key_expr, day_expr, "id * id % 17 AS value"
    )
    return scratch.materialize(df)


def test_slices_are_consecutive_and_balanced(skewed):
    sliced_rows = collect_rows(
        plan_slices(skewed, ["key"], ORDER, slice_rows=150).assign(skewed)
    )
    hot_rows = sorted(
        (row["day"], row["id"], row[SLICE])
        for row in sliced_rows
        if row["key"] == "hot"
    )
    slice_ids = [slice_id for *_, slice_id in hot_rows]
    assert len(sliced_rows) == ROWS
    assert slice_ids == sorted(slice_ids)
    assert set(slice_ids) == set(range(slice_ids[-1] + 1))
    assert max(Counter(slice_ids).values()) <= 2 * 150
    assert {row[SLICE] for row in sliced_rows if row["key"] != "hot"} == {0}


def test_plan_slices_returns_none_without_hot_keys(skewed):
    assert (
        plan_slices(skewed.filter("key != 'hot'"), ["key"], ORDER, slice_rows=150)
        is None
    )


@pytest.mark.usefixtures("tiny_limits")
class TestWithHotKeysSplit:
    @property
    def by_key(self):
        return Window.partitionBy("key")

    @pytest.mark.parametrize("depth", [1, 6, 200])
    def test_lookback_crosses_slice_boundaries(self, skewed, depth):
        def build_columns(window):
            return {"total": F.sum("value").over(window.rowsBetween(-depth, -1))}

        actual_df = windows.with_lookback_columns(
            skewed, ["key"], ORDER, depth, build_columns
        )
        expected_df = skewed.withColumns(build_columns(self.by_key.orderBy(*ORDER)))
        assert SLICE in get_physical_plan(actual_df)
        assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))

    def test_prior_day_aggregates_exclude_current_day_across_slices(self, skewed):
        aggregates = {
            "total": windows.running_sum("value"),
            "top": windows.running_max("id"),
        }
        actual_df = windows.with_prior_day_aggregates(
            skewed, ["key"], ORDER, aggregates
        )
        prior_days = self.by_key.orderBy(F.unix_date("day")).rangeBetween(
            Window.unboundedPreceding, -1
        )
        expected_columns = {
            "total": F.sum("value").over(prior_days),
            "top": F.max("id").over(prior_days),
        }
        assert SLICE in get_physical_plan(actual_df)
        assert_same_rows(
            collect_rows(actual_df), collect_rows(skewed.withColumns(expected_columns))
        )

    def test_row_numbers_continue_across_slices(self, skewed):
        actual_df = windows.with_row_number(skewed, ["key"], ORDER, "place")
        expected_df = skewed.withColumn(
            "place", F.row_number().over(self.by_key.orderBy(*ORDER))
        )
        assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))

    @pytest.mark.parametrize("how", ["inner", "left", "full", "left_semi", "left_anti"])
    def test_salted_join_matches_unsalted_join(self, spark, skewed, how):
        lookup_rows = [
            {"key": key, "name": key.upper()} for key in ("hot", "key1", "unused")
        ]
        lookup_df = make_df(spark, lookup_rows, {"key": "string", "name": "string"})
        salted_df = joins.salted_join(skewed, lookup_df, ["key"], how)
        assert SLICE in get_physical_plan(salted_df)
        assert_same_rows(
            collect_rows(salted_df), collect_rows(skewed.join(lookup_df, "key", how))
        )


def test_fits_broadcast_checks_in_memory_size(spark):
    # Repeated text compresses well on disk but takes its full size in memory.
    df = scratch.materialize(
        spark.range(100).withColumn("text", F.repeat(F.lit("x"), 1000))
    )
    with configured(spark, {limits.BROADCAST_BYTES.key: "50000"}):
        assert joins.fits_broadcast(df.select("id"))
        assert not joins.fits_broadcast(df)


def test_one_to_one_join_avoids_hash_join(skewed):
    joined_df = joins.join_one_to_one(
        skewed, [skewed.selectExpr("id", "-id AS minus")], "id"
    )
    assert "HashJoin" not in get_physical_plan(joined_df)
    assert joined_df.filter("minus = -id").count() == ROWS


@pytest.mark.parametrize("task_links", ["1000000", "60"])
def test_connected_components_handles_long_chains_and_hubs(spark, task_links):
    rng = random.Random(3)
    chain = [f"chain{n}" for n in rng.sample(range(400), 400)]
    expected_components = [set(chain), {"hub", *(f"spoke{n}" for n in range(200))}]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", spoke) for spoke in expected_components[1]),
    ]
    for n in range(30):
        expected_components.append({f"a{n}", f"b{n}"})
        edges += [(f"a{n}", f"b{n}")] * 2
    rows = [{"one": src, "other": dst} for src, dst in rng.sample(edges, len(edges))]
    edges_df = make_df(spark, rows, {"one": "string", "other": "string"}).repartition(4)
    with configured(spark, {limits.MAX_EDGES_PER_TASK.key: task_links}):
        components_df = (
            connected_components(edges_df)
            .groupBy("component")
            .agg(F.collect_list("node"))
        )
        actual_components = [sorted(row[1]) for row in components_df.collect()]
    assert sorted(actual_components) == sorted(map(sorted, expected_components))


def test_run_in_parallel_waits_for_all_steps_before_raising(spark):
    completed = []

    def fail():
        raise KeyError("first")

    with pytest.raises(KeyError):
        run_in_parallel(spark, fail, lambda: completed.append(spark.range(5).count()))
    assert completed == [5]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_first_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_file(scratch.materialize(spark.range(1)))
    with scratch.scratch_scope(spark):
        [scoped_file] = run_in_parallel(
            spark, lambda: get_first_file(scratch.materialize(spark.range(1)))
        )
        assert scoped_file.exists()
    assert outer_file.exists() and not scoped_file.exists()
    assert outer_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shrink_links_does_not_copy_node_names():
    names = [f"{n:0100}" for n in range(10)]
    batches = [pa.record_batch([names[:5] * 200, names[5:] * 200], ["a", "b"])] * 50
    default_pool = pa.default_memory_pool()
    tracking_pool = pa.proxy_memory_pool(default_pool)
    pa.set_memory_pool(tracking_pool)
    try:
        components = pa.Table.from_batches(
            shrink_links(iter(batches), 50_000)
        ).to_pydict()
    finally:
        pa.set_memory_pool(default_pool)
    assert components == {"node": names, "component": names[:5] * 2}
    assert 0 < tracking_pool.max_memory() < sum(batch.nbytes for batch in batches) / 4


def test_numeric_nodes_are_merged_without_sort_aggregate(spark):
    chain_df = spark.range(0, 150, numPartitions=2).selectExpr("id", "id + 1 AS next")
    with configured(
        spark, {limits.MAX_EDGES_PER_TASK.key: "100"}
    ), stored_plans() as plans:
        sizes_df = connected_components(chain_df).groupBy("component").count()
    assert [row["count"] for row in sizes_df.collect()] == [151]
    assert any("xxhash64" in plan for plan in plans)
    assert not any("SortAggregate" in plan for plan in plans)
