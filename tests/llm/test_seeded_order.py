from collections import Counter

from pyspark.sql.functions import coalesce, col, expr, lit, spark_partition_id, struct

from kerbwatch.llm import seeded_order
from kerbwatch.llm.columns import wrap_row
from kerbwatch.llm.seeded_order import SeededOrder
from tests.support import settings


def test_skewed_rows_are_split_across_partitions_without_changing_positions(
    spark, monkeypatch
):
    input_df = spark.range(31_000).selectExpr("if(id < 500, id % 400, NULL) AS doc_id")
    group = struct((col("doc_id") % 2).alias("source"))
    size = coalesce(col("doc_id") % 5 + 1, lit(7))
    wrapped_df = wrap_row(
        input_df.withColumn("tags", expr("map('a', doc_id)")), group=group, size=size
    )

    def collect_positions():
        columns = "group.source", "position", "size", "row.doc_id", "total"
        with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
            order = SeededOrder(wrapped_df, seed=3)
            return (
                order.placed(order.totals())
                .select(*columns, spark_partition_id())
                .collect()
            )

    actual = collect_positions()
    end_offsets = Counter()
    for row in sorted(actual, key=lambda row: row.position):
        assert row.position == end_offsets[row.source]
        end_offsets[row.source] += row.size
    assert len(actual) == 31_000 and end_offsets == {
        row.source: row.total for row in actual
    }
    assert max(Counter(row[-1] for row in actual).values()) < 10_000

    monkeypatch.setattr(seeded_order, "HOT_GROUP_ROWS", 10**6)
    assert {row[:-1] for row in collect_positions()} == {row[:-1] for row in actual}
