"""Tests for the skew-resistant join helpers."""

from pyspark.sql import functions as F

from lakemirror.frames import create_local_df
from lakemirror.llm import joins
from lakemirror.llm.joins import (
    keyed,
    bloom_prefilter,
    with_group_aggregates,
    anti_join_documents,
)
from tests.support.compare import collect_sorted_rows


def test_skewed_key_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 16)
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    counts_df = with_group_aggregates(skewed_df, ["key"], "id", F.count("*").alias("n"))
    assert collect_sorted_rows(counts_df.groupBy("n").count()) == [
        (1, 20_000),
        (10_000, 10_000),
    ]
    assert max(
        collect_sorted_rows(counts_df.groupBy(F.spark_partition_id()).count(), "count")
    ) < (3_500,)


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = bloom_prefilter(
        spark.range(100_000), spark.range(0, 100_000, 100), "id"
    )
    assert collect_sorted_rows(
        filtered_df, "count_if(id % 100 = 0)", "count(*) < 1020"
    ) == [(1000, True)]


def test_anti_join_is_exact_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1)
    rows = [(i % 7 or None, str(i), "x") for i in range(600)] * 2
    docs_df = create_local_df(spark, rows, "doc_id long, text string, `a.row` string")
    remaining_df = anti_join_documents(docs_df, keyed(docs_df.filter("int(text) >= 3")))
    assert collect_sorted_rows(remaining_df) == collect_sorted_rows(
        docs_df.filter("int(text) < 3")
    )
