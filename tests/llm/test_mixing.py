import random
from collections import Counter

import pytest
from pyspark.sql.functions import length

from kerbwatch.llm.columns import word_count
from kerbwatch.llm.mixing import (
    MixSettings,
    apportion,
    materialize_mix,
    plan_mix,
    assign_round_robin_weights,
)
from kerbwatch.runtime import checkpoint
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_edge_case_rows_preserved,
    make_documents,
    make_edge_case_documents,
    table,
)
from tests.support import rows, settings

COARSE_SETTINGS = MixSettings(shards=4, blocks_per_source=50)
# Source "a" hits its cap immediately; "b" only does so after the excess from "a" is redistributed.
DOCUMENT_COUNTS = {"a": 2, "b": 31, "c": 150, None: 200}
WEIGHTS = {"a": 4.0, "b": 2.0, "c": 3.0, None: 1.0}


def build_mix_plan(spark, num_partitions):
    rng = random.Random(3)
    sources = [
        source for source, count in DOCUMENT_COUNTS.items() for _ in range(count)
    ]
    records = [
        (doc_id, "w " * rng.randint(1, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    weights_df = spark.createDataFrame(
        list(WEIGHTS.items()), "source string, weight double"
    )
    docs = table(spark, DOCUMENT_SCHEMA, records).repartition(num_partitions)
    return checkpoint(plan_mix(docs, weights_df, word_count("text"), COARSE_SETTINGS))


@pytest.fixture(scope="module")
def plan(spark):
    return build_mix_plan(spark, 2)


def sum_by_source(plan_rows, column):
    totals = Counter()
    for row in plan_rows:
        totals[row.source] += row[column]
    return totals


def test_apportion_matches_sequential_sainte_lague(spark):
    rng = random.Random(2)
    votes = {
        party: rng.choice([1.0, 3.0, 9.0, rng.random() * 200]) for party in range(30)
    }
    seat_totals = [0, 1, 7, 8, 100, 1234]
    votes_df = spark.createDataFrame(
        [*votes.items(), (99, 0.0)], "group int, votes double"
    )
    expected = [brute_force.sainte_lague(votes, num_seats) for num_seats in seat_totals]
    assert rows(apportion(votes_df, seat_totals)) == [
        (p, [seats[p] for seats in expected]) for p in votes
    ]


def test_source_totals_are_within_one_block_of_capped_targets(plan):
    actual = plan.collect()
    sizes = sum_by_source(actual, "size")
    block_tokens = actual[0].block_tokens
    targets = brute_force.compute_mix_targets(sizes, WEIGHTS)
    assert [targets[source] == 3 * sizes[source] for source in "abc"] == [
        True,
        True,
        False,
    ]
    assert {row.source: row.target for row in actual} == pytest.approx(targets)
    assert block_tokens > 1 and sum_by_source(actual, "taken") == pytest.approx(
        targets, abs=block_tokens
    )
    assert all(row.source_size == sizes[row.source] for row in actual)
    assert all(0 <= row.taken <= 3 * row.size for row in actual)
    assert sum(row.taken % row.size > 0 for row in actual) <= len(sizes)


def test_shard_quotas_are_balanced_and_preserve_source_proportions(plan):
    quotas = dict(rows(plan.select("source", "quotas").distinct()))
    blocks_per_shard = [sum(shard_quotas) for shard_quotas in zip(*quotas.values())]
    assert (
        len(blocks_per_shard) == 4
        and max(blocks_per_shard) - min(blocks_per_shard) <= 1
    )
    assert all(
        max(source_quotas) - min(source_quotas) <= 2
        for source_quotas in quotas.values()
    )


def test_materialized_mix_has_whole_documents_in_balanced_shards(plan):
    copies = rows(materialize_mix(plan), "doc_id", "shard", word_count("text"))
    copy_counts = Counter(doc_id for doc_id, *_ in copies)
    shard_sizes = Counter()
    for _, shard, size in copies:
        shard_sizes[shard] += size
    assert all(
        abs(copy_counts[row.doc_id] - row.taken / row.size) <= 0.5
        for row in plan.collect()
    )
    assert shard_sizes == pytest.approx(
        dict.fromkeys(range(4), shard_sizes.total() / 4), rel=0.08
    )


def test_mix_plan_is_independent_of_partitioning(spark, plan):
    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        assert rows(build_mix_plan(spark, 3)) == rows(plan)


def test_mix_plan_handles_edge_case_rows_and_missing_source_weight(spark):
    docs = make_edge_case_documents(spark)
    weights_df = assign_round_robin_weights(docs, (1, 2, 3))
    assert dict(rows(weights_df)) == {"Z": 1, "a": 2, "b": 3, "é": 1, None: 2}
    actual = plan_mix(
        docs, weights_df.filter("source IS DISTINCT FROM 'Z'"), length("text")
    ).collect()
    assert_edge_case_rows_preserved(actual)
    for row in actual:
        if not row.text or row.source == "Z":
            assert (row.taken, row.shards) == (0, [])
        elif row.source != "a":
            assert (
                len(row.shards) == 3
                and 0 <= 3 * len(row.text) - row.taken < row.block_tokens
            )


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_mix_plan_handles_empty_input(spark, texts):
    docs = make_documents(spark, texts)
    plan = plan_mix(docs, assign_round_robin_weights(docs, (1,)), word_count("text"))
    assert rows(plan, "source_size", "target", "taken") == [(0, 0, 0)] * len(texts)
