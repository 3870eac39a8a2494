from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from lagline.llm import hash_arrays
from lagline.llm.hash_arrays import (
    RUNS_SCHEMA,
    HashArray,
    build_shard_runs,
    write_hash_arrays,
)
from lagline.llm.tasks import hash_columns
from lagline.session import create_small_df


@pytest.mark.parametrize("tail_bytes", [4, 8])
@pytest.mark.parametrize(("size", "shards"), [(1, 1), (2, 1), (5, 7), (60_000, 3)])
def test_table_stores_summed_counts_in_hash_order(
    spark, tmp_path, size, shards, tail_bytes
):
    rng = np.random.default_rng(size)
    tuples = rng.integers(0, 400, (2, size), np.uint64) * np.array(
        [[1], [1 << 55]], np.uint64
    )
    counts = np.stack([np.ones(size), rng.choice([0, 255, 1 << 40], size)]).astype(
        np.uint64
    )
    expected_sums = Counter()
    for key, key_counts in zip(map(tuple, tuples.T.tolist()), counts.T):
        expected_sums[key] += key_counts
    partitions = np.array_split(np.arange(size), min(size, 3))
    runs = [
        run
        for indices in partitions
        for run in build_shard_runs(tuples[:, indices], counts[:, indices], shards)
    ]
    (table,) = write_hash_arrays(
        create_small_df(spark, runs, RUNS_SCHEMA),
        [HashArray(str(tmp_path), 2, 2, tail_bytes)],
        shards,
    )

    distinct_keys = np.array(list(expected_sums), np.uint64).T
    positions, actual_sums = table.lookup(distinct_keys)
    assert (
        np.array_equal(actual_sums.T, list(expected_sums.values()))
        and table.total == size
    )
    assert np.array_equal(
        positions[np.argsort(hash_columns(distinct_keys, len(expected_sums)))],
        np.arange(len(expected_sums)),
    )
    positions, actual_sums = table.lookup(
        rng.integers(400, 10**9, (2, 50_000), np.uint64)
    )
    assert (positions == -1).all() and not actual_sums.any()
    assert (
        sum(file.stat().st_size for file in tmp_path.iterdir())
        < (tail_bytes + 2) * len(expected_sums) + 1000
    )


def test_ranked_table_assigns_low_ids_to_frequent_tuples(spark, tmp_path):
    tuples = np.arange(1, 1001, dtype=np.uint64)[None]
    runs = create_small_df(spark, build_shard_runs(tuples, tuples, 3), RUNS_SCHEMA)
    (table,) = write_hash_arrays(runs, [HashArray(str(tmp_path), 1, 1, ranked=True)], 3)
    ids, counts = table.lookup(tuples)
    assert np.array_equal(counts, tuples) and len(set(ids)) == 1000
    assert 0 <= ids[-10:].min() and ids[-10:].max() < 30 and ids[:10].min() > 800


def test_lookup_rows_mmaps_each_shard_once_and_shares_count_rows(
    spark, tmp_path, monkeypatch
):
    tuples = np.arange(65_000, 66_000, dtype=np.uint32)[None]
    runs = create_small_df(
        spark, build_shard_runs(tuples, tuples % 5 + 1, 3), RUNS_SCHEMA
    )
    (table,) = write_hash_arrays(runs, [HashArray(str(tmp_path), 1, 1)], 3)
    monkeypatch.setattr(
        hash_arrays, "map_file", map_file_spy := Mock(wraps=hash_arrays.map_file)
    )
    mmap_cache = {}
    for lookup_keys in (tuples, tuples + 500, tuples.repeat(3, axis=1)):
        rows, row_indices = table.lookup_rows(lookup_keys, mmap_cache)
        assert (
            np.array_equal(
                rows[:, row_indices], (lookup_keys % 5 + 1) * (lookup_keys < 66_000)
            )
            and rows.size == 1 + 3 * 5
        )
    assert map_file_spy.call_count == 3
