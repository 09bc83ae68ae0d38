"""Force the code paths for large or skewed inputs on small datasets and check that results are unchanged."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, least, lit, spark_partition_id, when

from ratehouse.history import revisions
from ratehouse.operators import numbering, ordered_groups, similarity
from ratehouse.operators.changes import filter_rate_changes
from ratehouse.operators.components import find_component_roots
from ratehouse.operators.lookups import lookup_join
from ratehouse.operators.ordered_groups import OrderedGroups, has_hot_key
from ratehouse.operators.series import compute_clean_returns
from ratehouse.operators.series_batches import map_series
from ratehouse.operators.similarity import (
    LshConfig,
    find_similar_pairs,
    find_similarity_edges,
)
from ratehouse.operators.vectors import Vectors
from ratehouse.quality.replication import broken_links
from ratehouse.schemas import QUOTE_KEY, RATE_CHANGES, STAGE_RATES
from ratehouse.sources.datasets import read_table
from ratehouse.sql_text import load_sql
from tests.support import (
    assert_same_rows,
    make_change,
    day,
    read_input_rows,
    run_duckdb_query,
    collect_values,
    write_table,
)


@pytest.fixture(scope="module")
def skewed_dir(awkward_dir, tmp_path_factory) -> str:
    """Write a change log where one quote key has over half of the changes and one change has many duplicates."""
    rows = read_input_rows(awkward_dir, RATE_CHANGES)
    rows = [
        row | {"rate_date": day(1), "char_code": "USD"} if row["seq"] % 2 else row
        for row in rows
    ]
    output_dir = tmp_path_factory.mktemp("skewed")
    write_table(output_dir, RATE_CHANGES, rows + rows[:1] * 300)
    return str(output_dir)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (broken_links, "check_change_chain"),
        (revisions.quote_versions, "rate_revision_history"),
        (revisions.last_writes, "compact_changes"),
        (revisions.values_known_after, "rates_known_at_alert_time"),
    ],
)
def test_hot_key_splitting_preserves_results(spark, skewed_dir, job, statement):
    changes = filter_rate_changes(read_table(spark, skewed_dir, RATE_CHANGES))
    assert_same_rows(
        job(changes, hot_rows=10), run_duckdb_query(skewed_dir, load_sql(statement))
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (revisions.quote_versions, "rate_revision_history"),
        (revisions.last_writes, "compact_changes"),
    ],
)
def test_partition_size_stays_bounded_as_change_log_grows(
    spark, tmp_path, monkeypatch, job, statement
):
    monkeypatch.setattr(ordered_groups, "TASK_ROWS", 100, raising=False)
    write_table(
        tmp_path,
        RATE_CHANGES,
        [
            make_change(seq, "u", f"{seq % 500}", seq // 500, 1.0)
            for seq in range(4_000)
        ],
    )
    result = job(read_table(spark, str(tmp_path), RATE_CHANGES), hot_rows=100)
    assert (
        max(collect_values(result.groupBy(spark_partition_id()).count(), "count"))[0]
        < 200
    )
    assert_same_rows(result, run_duckdb_query(str(tmp_path), load_sql(statement)))


def test_groups_are_sliced_only_when_a_hot_key_exists(spark, skewed_dir):
    changes = read_table(spark, skewed_dir, RATE_CHANGES).select(*QUOTE_KEY, "seq")
    assert not has_hot_key(changes, QUOTE_KEY)
    assert not has_hot_key(changes.distinct(), ["seq"], hot_rows=10)
    slice_sizes = (
        OrderedGroups.of(changes, QUOTE_KEY, "seq", hot_rows=10)
        .rows.groupBy(*QUOTE_KEY, "_slice")
        .count()
    )
    assert max(collect_values(slice_sizes, "count"))[0] < changes.distinct().count() / 5


@pytest.mark.parametrize("one_task_rows", [0, 10_000])
def test_ids_are_consecutive_in_code_point_order(spark, one_task_rows, monkeypatch):
    monkeypatch.setattr(numbering, "ONE_TASK_ROWS", one_task_rows)
    codes = [f"{prefix}{i}" for prefix in "aZЁｚ💱" for i in range(200)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.createDataFrame(
        [(code,) for code in codes], "code string"
    ).repartition(5)
    numbered = numbering.assign_sequential_ids(
        df, len(codes), ["code"], "id", after=2**31
    )
    assert collect_values(numbered, "id", "code") == list(
        enumerate(sorted(codes), start=2**31 + 1)
    )


def test_series_are_never_split_across_batches(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    returns = compute_clean_returns(read_table(session, awkward_dir, STAGE_RATES))

    def count_ordered_rows(batch) -> dict:
        ordered_counts = batch.total(
            (batch.steps == 0) | (batch.days > np.roll(batch.days, 1))
        )
        return {"char_code": batch.codes, "count": ordered_counts.astype(np.int64)}

    lengths = map_series(
        returns, count_ordered_rows, "char_code string, count bigint", batch_rows=20
    )
    assert collect_values(lengths, "*") == collect_values(
        returns.groupBy("char_code").count(), "*"
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_connected_components_of_long_chain_star_and_cycle(spark, broadcast_bytes):
    chain = random.Random(0).sample(range(40), 40)
    cycle = [(300, 301), (301, 302), (302, 300), (301, 300)]
    edges = [*zip(chain, chain[1:]), *[(150, n) for n in range(100, 200)], *cycle]
    expected = (
        [(n, 0) for n in range(1, 40)]
        + [(n, 100) for n in range(101, 200)]
        + [(301, 300), (302, 300)]
    )
    roots = find_component_roots(
        spark.createDataFrame(edges, "a int, b int"), broadcast_bytes
    )
    assert collect_values(roots, "node", "root") == expected


@pytest.fixture(scope="module")
def cloud(spark) -> tuple[Vectors, dict]:
    """Return vectors (a third in one dense cluster) and their brute-force pairs with cosine similarity >= 0.9."""
    rng = np.random.default_rng(0)
    centres = np.vstack(
        [
            np.repeat(rng.standard_normal((n, 40)), size, axis=0)
            for n, size in ((1, 100), (50, 4))
        ]
    )
    matrix = (
        centres
        + rng.standard_normal(centres.shape)
        * np.repeat([0.1, 0.3], [100, 200])[:, None]
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = np.triu(unit_vectors @ unit_vectors.T, 1)
    pairs = {
        (f"{i:03}", f"{j:03}"): cosines[i, j] for i, j in np.argwhere(cosines >= 0.9)
    }
    rows = [(f"{i:03}", row.tobytes()) for i, row in enumerate(matrix)]
    return (
        Vectors(
            spark.createDataFrame(rows, "char_code string, vector binary"),
            *matrix.shape,
        ),
        pairs,
    )


@pytest.mark.parametrize(
    "hashing", [LshConfig.cheapest(300, 0.9, 0.001), LshConfig(bits=4, tables=20)]
)
def test_each_similar_pair_is_emitted_once_even_with_oversized_buckets(
    cloud, hashing, monkeypatch
):
    monkeypatch.setattr(similarity, "TILE_VECTORS", 60)
    monkeypatch.setattr(similarity, "STRIP_VECTORS", 16)
    monkeypatch.setattr(similarity, "POOL_VECTORS", 5)
    vectors, expected = cloud
    actual = collect_values(find_similar_pairs(vectors, 0.9, hashing), "*")
    assert len(actual) == len(expected)
    assert {(a, b): cosine for a, b, cosine in actual} == pytest.approx(
        expected, abs=1e-12
    )


def test_dense_cluster_is_connected_without_emitting_all_pairs(cloud):
    vectors, pairs = cloud
    edges = find_similarity_edges(vectors, 0.9, LshConfig(bits=4, tables=4))
    assert edges.count() < len(pairs) / 5
    assert find_component_roots(edges).filter(col("root") == "000").count() == 99


@pytest.mark.parametrize("count", [2, 400, 10**6, 10**9])
@pytest.mark.parametrize("miss_chance", [0.001, 1e-15])
def test_lsh_config_meets_false_negative_bound_at_every_size(count, miss_chance):
    bits, tables = LshConfig.cheapest(count, 0.9, miss_chance)
    assert (
        bits >= 8
        and (1 - (1 - np.arccos(0.9) / np.pi) ** bits) ** tables <= miss_chance
    )


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_lookup_join_matches_left_join_and_avoids_partition_skew(spark, max_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(0, 900, 1, 9).withColumn(
        "key", when(col("id") > 0, least("id", lit(300)))
    )
    lookup_df = session.range(100, 400).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    joined = lookup_join(df, lookup_df, ["key"], "id", max_bytes)
    assert collect_values(joined, "id", "found") == collect_values(
        df.join(lookup_df, "key", "left"), "id", "found"
    )
    assert (
        max(
            count
            for (count,) in collect_values(
                joined.groupBy(spark_partition_id()).count(), "count"
            )
        )
        < 400
    )
