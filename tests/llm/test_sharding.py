from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from kerbwatch.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    rendezvous_shard,
    write_shards,
)
from tests.llm.corpus import (
    assert_edge_case_rows_preserved,
    make_documents,
    make_edge_case_documents,
)
from tests.support import rows, settings


def shards_under(spark, *weight_maps):
    return rows(
        spark.range(20_000).select(
            *(rendezvous_shard(col("id"), w) for w in weight_maps)
        )
    )


def assert_contiguous_slots(sharded_rows):
    slots_by_shard = defaultdict(list)
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = Counter(
        shard for (shard,) in shards_under(spark, {3: 1, 10: 2.5, 11: 6.5})
    )
    assert counts == pytest.approx({3: 2000, 10: 5000, 11: 13_000}, rel=0.06)


def test_resharding_only_moves_keys_to_or_from_changed_shard(spark):
    weights = uniform_shard_weights(8)
    actual = shards_under(
        spark,
        weights,
        uniform_shard_weights(9),
        uniform_shard_weights(7),
        weights | {2: 3.0},
    )
    assert all(
        grown in (original, 8) and reweighted in (original, 2)
        for original, grown, _, reweighted in actual
    )
    assert all(original in (shrunk, 7) for original, _, shrunk, _ in actual)
    assert sum(original != grown for original, grown, *_ in actual) == pytest.approx(
        20_000 / 9, rel=0.08
    )


def test_slot_assignment_splits_hot_keys_and_is_independent_of_partitioning(spark):
    input_df = spark.range(3000).selectExpr("if(id % 3 > 0, id, NULL) AS doc_id", "id")
    expected = rows(assign_shards(input_df, uniform_shard_weights(2)))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        sharded_df = assign_shards(input_df.repartition(3), uniform_shard_weights(2))
        actual = sharded_df.withColumn("task", spark_partition_id()).collect()
    assert_contiguous_slots(actual)
    assert {row[:4] for row in actual} == set(expected)
    assert max(Counter(row.task for row in actual if row.doc_id is None).values()) < 250


def test_edge_case_rows_get_unique_slots_and_are_sharded_by_key(spark):
    actual = assign_shards(
        make_edge_case_documents(spark).withColumn("Shard", lit("old")),
        uniform_shard_weights(3),
    )
    assert [name.lower() for name in actual.columns].count("shard") == 1
    actual = actual.collect()
    assert_edge_case_rows_preserved(actual)
    assert_contiguous_slots(actual)
    assert len({(row.doc_id, row.shard) for row in actual}) == len(
        {row.doc_id for row in actual}
    )
    assert assign_shards(make_documents(spark, []), uniform_shard_weights(3)).isEmpty()


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(200), uniform_shard_weights(3), "id"),
        str(tmp_path / "out"),
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weight"):
        rendezvous_shard(col("id"), weights)
