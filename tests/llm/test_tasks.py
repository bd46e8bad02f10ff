import operator

from paxledger.llm import tasks


def test_tree_aggregate_merges_partial_results_on_large_cluster(spark, monkeypatch):
    monkeypatch.setattr(tasks, "core_count", lambda df: 40)
    assert (
        tasks.tree_aggregate(spark.range(5000, numPartitions=40), len, operator.add, 0)
        == 5000
    )


def test_map_slices_splits_oversized_batches(spark):
    texts_df = spark.range(12, numPartitions=1).selectExpr(
        "repeat('x', 1000000) AS text"
    )
    sizes = tasks.map_slices(
        texts_df, lambda batch: [[len(batch)]], "size int"
    ).collect()
    assert sum(row.size for row in sizes) == 12 and max(row.size for row in sizes) <= 3
