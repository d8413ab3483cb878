from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from filmsieve.llm import queries
from filmsieve.llm.mixing import MixConfig, named_weights, prose_quality, cyclic_weights
from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    split_words,
)


def reference_targets(sizes):
    """Compute per-source targets, capping each at 3x its source size and redistributing the excess."""
    sources = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights, targets = dict(zip(sources, cycle([5, 2, 1]))), {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 3 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_plan_meets_targets(plan, texts_and_sources):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for text, source in texts_and_sources:
        sizes[source] += len(split_words(text))
    for row in plan:
        rows_by_source[row.source].append(row)
    assert len(plan) == len(texts_and_sources)
    for source, target in reference_targets(sizes).items():
        rows = rows_by_source[source]
        assert (
            {row.source_size for row in rows}
            == {sizes[source]}
            == {sum(r.size for r in rows)}
        )
        assert all(row.target == pytest.approx(target) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        epochs = int(target // sizes[source]) if sizes[source] else 0
        assert {row.copies for row in rows} <= {epochs, min(3, epochs + 1)}


EDGE_CASE_ROWS = [
    *[(n, random_text(n, 5 + n % 40), None, "hot") for n in range(150)],
    *[
        (200 + n, random_text(n, 30), None, ["Z", "é", None, "😀", "\uffff"][n % 5])
        for n in range(40)
    ],
    *[(300 + n, text, None, "") for n, text in enumerate(EDGE_CASE_TEXTS)],
    (None, "no id", None, "hot"),
    (7, "twice", None, "hot"),
    (7, "twice", None, "hot"),
    (400, None, None, "nothing"),
]


def test_sample_mix_meets_source_targets(spark, sample_dir, sample_documents):
    plan = queries.source_mix(spark, sample_dir).collect()
    assert_plan_meets_targets(
        plan, [(row.text, row.source) for row in sample_documents]
    )


def test_mix_handles_edge_cases_and_skew_regardless_of_partitioning(spark, as_if_large):
    docs = corpus.with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    mix = queries.training_mix()
    plan = mix.plan(docs).collect()
    assert_plan_meets_targets(
        plan, [(text, source) for _, text, _, source in EDGE_CASE_ROWS]
    )
    mixed_df = mix.apply(docs.repartition(5))
    rows = mixed_df.collect()
    assert mixed_df.columns == docs.columns
    planned_counts = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in rows) == planned_counts
    corpus.assert_clashing_columns_preserved(rows)


def test_partial_epoch_sampling_is_weighted_by_quality(spark):
    docs = spark.range(9000).select(
        F.col("id").alias("doc_id"),
        F.lit("word").alias("text"),
        F.lit("web").alias("source"),
    )
    unweighted_df = make_documents_df(
        spark, [(-1, random_text(1, 50_000), None, "unnamed")]
    ).drop("lang")
    quality = F.lit([0.0, 1.0, 4.0])[F.pmod("doc_id", F.lit(3)).cast("int")]
    mix = MixConfig(named_weights({"web": 1}), quality, budget=500 / 59_000)
    tier_counts = Counter(
        row.doc_id % 3 for row in mix.apply(docs.union(unweighted_df)).collect()
    )
    assert (
        tier_counts[0] == 0
        and tier_counts.total() == 500
        and 3 < tier_counts[2] / tier_counts[1] < 5
    )


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs = make_documents_df(spark, [(1, "a b", None, "x"), (2, "c", None, "y")])
    plan = MixConfig(cyclic_weights(1), budget=10, max_epochs=2).plan(docs)
    assert_rows(plan.select("doc_id", "target", "copies"), [(1, 4.0, 2), (2, 2.0, 2)])


def test_prose_quality(spark):
    texts = [random_text(1, 60) + '."\n', random_text(1, 60), "Short.", None]
    weights_df = make_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", prose_quality("text")
    )
    assert_rows(weights_df, enumerate([1.0, 0.5, 0.5, 0.25]))


def test_empty_input_returns_no_rows(spark):
    assert queries.training_mix().plan(make_documents_df(spark, [])).collect() == []
