import zlib
from collections import defaultdict

from filmsieve.llm import queries
from filmsieve.llm.sharding import assign_shards, write_shards
from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text


def assert_shards_balanced(rows, num_shards):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    target_size = sum(row.size for row in rows) / num_shards
    tolerance = max(0.001 * target_size, *(row.size for row in rows))
    assert set(rows_by_shard) <= set(range(num_shards))
    for shard_rows in (rows_by_shard[shard] for shard in range(num_shards)):
        assert abs(sum(row.size for row in shard_rows) - target_size) <= tolerance
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))


def test_sample_shards_are_balanced_with_expected_metadata(
    spark, sample_dir, sample_documents
):
    sharded_df = queries.balanced_shards(spark, sample_dir)
    assert_shards_balanced(sharded_df.collect(), 40)
    texts = {row.doc_id: row.text.encode() for row in sample_documents}
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_rows(sharded_df.drop("shard", "slot"), expected)


def test_splits_hot_key_and_colocates_small_duplicate_groups(spark):
    texts = (
        ["same text"] * 1000
        + [random_text(n // 2, 3) for n in range(2000)]
        + [random_text(0, 30)]
    )
    docs = make_documents_df(spark, list(enumerate(texts)))
    rows = assign_shards(docs, 10).collect()
    assert_shards_balanced(rows, 10)
    unskewed_rows = [row for row in rows if row.text != "same text"]
    assert len({(row.text, row.shard) for row in unskewed_rows}) == len(
        {row.text for row in unskewed_rows}
    )
    assert_rows(assign_shards(docs.repartition(7), 10), rows)


def test_shard_can_span_multiple_partitions(spark):
    docs = make_documents_df(
        spark, [(n, random_text(n, 1 + n % 9)) for n in range(500)]
    )
    sharded_df = assign_shards(docs, 3, task_bytes=2000)
    assert_shards_balanced(sharded_df.collect(), 3)
    assert sharded_df.rdd.getNumPartitions() > 9


def test_sharding_uses_single_shuffle(spark):
    sharded_df = assign_shards(
        make_documents_df(spark, [(n, random_text(n, 5)) for n in range(50)]), 4
    )
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_edge_case_rows_are_written_in_slot_order(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        (None, None),
        (3, "one"),
        (9, random_text(1, 50_000)),
    ]
    sharded_df = assign_shards(
        corpus.with_clashing_columns(make_documents_df(spark, rows)), 40
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(stored_df.select("doc_id", "text"), rows)
    stored_rows = stored_df.collect()
    assert_shards_balanced(stored_rows, 40)
    corpus.assert_clashing_columns_preserved(stored_rows)
    for shard in range(40):
        slots = [row.slot for row in stored_rows if row.shard == shard]
        assert slots == sorted(slots)


def test_handles_empty_input_and_single_shard(spark):
    assert assign_shards(make_documents_df(spark, []), 5).collect() == []
    assert_shards_balanced(
        assign_shards(make_documents_df(spark, [(1, "a"), (2, "b")]), 1).collect(), 1
    )
