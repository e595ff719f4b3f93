"""Test ordering, quantile and join operators on skewed data."""

import random
from collections import Counter
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from gatewatch.operators import joins
from gatewatch.operators.frames import pages
from gatewatch.operators.ordering import (
    is_sorted_by,
    with_row_number,
    with_running_maxima,
    with_running_sums,
)
from gatewatch.operators.quantiles import exact_quantiles
from gatewatch.operators.scratch import new_scratch_folder, get_shared_folder, staged
from gatewatch.sources import tables
from tests.tables import make_df

pytestmark = pytest.mark.usefixtures("many_tasks")

_rng = random.Random(3)
# Most rows share one key, and half of all rows share one value.
SKEWED_ROWS = [
    (row_id, _rng.choice(["hot"] * 8 + ["a", None]), _rng.choice([0.5, _rng.random()]))
    for row_id in range(4000)
] + [(4000, "single", 0.25)]


@pytest.fixture
def skewed(spark):
    return make_df(spark, "id bigint, key string, value double", SKEWED_ROWS)


def group(key) -> list[tuple]:
    return sorted(
        (row for row in SKEWED_ROWS if row[1] == key), key=lambda row: (-row[2], row[0])
    )


def largest_partition_share(df) -> float:
    partition_sizes = Counter(
        row[-1] for row in df.select("*", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


def test_row_numbers_match_sort_order(skewed):
    numbered_df = with_row_number(
        skewed, "n", [desc("value"), "id"], by=["key"], size="of"
    )
    actual = {row.id: (row.n, row.of) for row in numbered_df.collect()}
    for key in ("hot", "a", None, "single"):
        rows = group(key)
        assert [actual[row[0]] for row in rows] == [
            (n + 1, len(rows)) for n in range(len(rows))
        ]
    assert largest_partition_share(numbered_df) < 0.2


def test_running_sums_carry_across_partitions(skewed):
    df = with_running_sums(
        skewed, {"sum": col("id")}, [desc("value"), "id"], by=["key"]
    )
    actual = {row.id: (row.sum, row.sum_total) for row in df.collect()}
    for key in ("hot", None):
        ids = [row[0] for row in group(key)]
        assert [actual[i] for i in ids] == [
            (total, sum(ids)) for total in accumulate(ids)
        ]


def test_partitions_are_stable_after_shuffle_output_loss(spark, skewed):
    df = with_running_sums(skewed, {"sum": col("id")}, ["value", "id"], by=["key"])
    expected = sorted(df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(df.select("*").collect()) == expected


def test_running_maxima_carry_across_all_null_partitions(skewed):
    sparse_col = when(col("id").isin(700, 3900), col("id"))
    df = with_running_maxima(skewed, {"seen": sparse_col}, ["id"])
    assert Counter(row.seen for row in df.collect()) == {
        None: 700,
        700: 3200,
        3900: 101,
    }


def test_quantiles_interpolate_like_numpy(skewed):
    probabilities = {"least": 0, "low": 0.013, "median": 0.5, "high": 0.95, "most": 1}
    for key, *actual in exact_quantiles(
        skewed, col("value"), probabilities, by=["key"]
    ).collect():
        expected = np.quantile(
            [row[2] for row in group(key)], list(probabilities.values())
        )
        assert actual == pytest.approx(expected, rel=1e-12)


def test_quantiles_interpolate_across_partition_boundaries(spark):
    values = [float(n * n) for n in range(12)]
    probabilities = {f"q{n}": n / 22 for n in range(23)}
    actual_df = exact_quantiles(
        make_df(spark, "value double", zip(values)), col("value"), probabilities
    )
    assert list(actual_df.first()) == pytest.approx(
        np.quantile(values, list(probabilities.values()))
    )


def test_quantile_at_integer_position_returns_exact_value(spark):
    values = [n * 0.1 + 1 / 3 for n in range(91)]
    assert 0.7 * 90 != 63
    df = make_df(spark, "value double", zip([*values, None]))
    assert exact_quantiles(df, col("value"), {"cut": 0.7}).first().cut == values[63]


def test_quantiles_handle_weights_and_empty_input(spark):
    df = make_df(spark, "value double, times bigint", [(1.0, 3), (5.0, 1), (9.0, 4)])
    assert exact_quantiles(df, df.value, {"m": 0.5}, weight=df.times).first().m == 7
    assert exact_quantiles(df.limit(0), df.value, {"m": 0.5}).collect() == [(None,)]


def test_salted_join_reduces_skew_without_dropping_or_duplicating_rows(spark, skewed):
    labels = {"hot": 1, None: 2, "unused": 3}
    right_df = make_df(spark, "key string, label int", labels.items())
    joined_df = joins.join_salted(skewed, right_df, ["key"], spread_by=["id"])
    assert sorted(joined_df.collect()) == [
        (*row, labels.get(row[1])) for row in SKEWED_ROWS
    ]
    assert (
        largest_partition_share(joins.join_null_safe(skewed, right_df, ["key"], "left"))
        > 0.75
    )
    assert largest_partition_share(joined_df) < 0.35


@pytest.mark.parametrize("limit", [joins.MAX_BROADCAST_BYTES, 0])
def test_group_summary_is_broadcast_only_within_size_limit(skewed, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    joined_df = joins.join_group_summary(skewed, skewed.groupBy("key").count(), ["key"])
    key_counts = Counter(row[1] for row in SKEWED_ROWS)
    assert sorted(joined_df.collect()) == [
        (*row, key_counts[row[1]]) for row in SKEWED_ROWS
    ]
    assert ("SortMergeJoin" in joined_df._jdf.queryExecution().toString()) == (
        limit == 0
    )


def test_row_numbers_are_correct_when_offsets_use_salted_join(skewed, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    numbered_df = with_row_number(skewed, "number", ["id"], by=["key"]).filter(
        "key = 'hot'"
    )
    row_numbers = [row.number for row in sorted(numbered_df.collect())]
    assert row_numbers == list(range(1, len(row_numbers) + 1))
    assert not is_sorted_by(numbered_df, ["key"], "number")


def test_numbered_rows_are_sorted_until_reordered(skewed):
    numbered_df = with_row_number(skewed.dropna(), "number", ["id"], by=["key"])
    assert is_sorted_by(numbered_df, ["key"], "number")
    keys_reversed_df = numbered_df.orderBy(desc("key"), "number")
    for reordered_df in (numbered_df.sortWithinPartitions("value"), keys_reversed_df):
        assert not is_sorted_by(reordered_df, ["key"], "number")


def test_pagination_returns_each_row_once(spark):
    actual = [[row.id for row in page] for page in pages(spark.range(6), "id", size=3)]
    assert actual == [[0, 1, 2], [3, 4, 5]]


def test_staging_cleanup_deletes_only_its_own_directory(spark):
    with staged(spark.range(3)) as outer_df:
        with staged(spark.range(5)) as inner_df:
            staging_dir = Path(urlparse(inner_df.inputFiles()[0]).path).parent
            assert inner_df.count() == 5 and staging_dir.exists()
        assert not staging_dir.exists() and outer_df.count() == 3


def make_stub_session(master: str, checkpoint_dir: str | None):
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: recorded_dirs[0] if recorded_dirs else None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_dir_uses_configured_checkpoint_dir():
    scratch_dir = new_scratch_folder(
        make_stub_session("yarn", "hdfs://shared/scratch/"), "stage"
    )
    assert scratch_dir.startswith("hdfs://shared/scratch/gatewatch/stage-")


def test_only_local_session_falls_back_to_temp_dir():
    local_session = make_stub_session("local[2]", None)
    assert get_shared_folder(local_session) == get_shared_folder(local_session)
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(make_stub_session(master, None))


def test_repartitions_only_tables_with_few_input_splits(spark, tmp_path, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    if cores < 3:
        pytest.skip("One task already keeps half of the cores busy")

    def write_test_table(num_files: int):
        df = spark.range(1_000, numPartitions=num_files)
        return tables.write_table(df, tmp_path / "100% a folder", f"in_{num_files}")

    single_file_df = write_test_table(1)
    multi_file_df = write_test_table(cores)
    rows = (
        tables.repartition_if_needed(single_file_df)
        .select("id", spark_partition_id())
        .collect()
    )
    assert sorted(row_id for row_id, _ in rows) == list(range(1_000))
    assert len({partition_id for _, partition_id in rows}) == cores
    assert tables.repartition_if_needed(multi_file_df) is multi_file_df

    monkeypatch.setattr(tables, "ROW_GROUP_BYTES", 1)
    assert tables.repartition_if_needed(single_file_df) is single_file_df
