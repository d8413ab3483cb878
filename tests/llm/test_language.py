import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmsieve.llm import language, queries
from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import make_documents_df

# Three synthetic languages.
SYLLABLES = {"aa": "ka ki ko ta to", "bb": "sch ung ein der ö", "cc": "雪 が 降 る の"}


def random_language_text(lang, seed, word_count=30):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(word_count))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, random_language_text(lang, seed), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    edge_cases = [
        (1, None, "xx"),
        (2, "123", "xx"),
        (3, random_language_text("aa", 99), None),
        *[rows[0]] * 50,
    ]
    train_df = corpus.with_clashing_columns(make_documents_df(spark, rows + edge_cases))
    return language.train_language_model(train_df, texts_per_language=15, landmarks=18)


@pytest.fixture(scope="module")
def sample_predictions(spark, sample_dir):
    return queries.predicted_languages(spark, sample_dir).collect()


def test_accuracy_on_held_out_documents(sample_predictions, sample_documents):
    labels = {row.doc_id: row.lang for row in sample_documents}
    for row in sample_predictions:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1
    correct = [
        row.lang_pred == labels[row.doc_id]
        for row in sample_predictions
        if row.held_out
    ]
    assert len(sample_predictions) == len(labels) and np.mean(correct) >= 0.98


def test_held_out_labels_do_not_leak(spark, sample_dir, sample_predictions, tmp_path):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    overrides = {
        "lang": F.when(held_out, "zz").otherwise(F.col("lang")),
        "source": F.lit("other"),
    }
    docs = queries.read_corpus_table(spark, sample_dir).withColumns(overrides)
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    new_predictions = sorted(
        queries.predicted_languages(spark, str(tmp_path)).collect()
    )
    for before, after in zip(sorted(sample_predictions), new_predictions, strict=True):
        assert before[:3] == after[:3] and before.score == pytest.approx(
            after.score, abs=1e-4
        )


def test_presence_kernel_counts_shared_ngrams(monkeypatch):
    monkeypatch.setattr(language, "_BLOCK_CHARS", 4)
    texts = ["banana", "Bandana", "", "雪雪"]
    padded = [f" {text.lower()} " for text in texts]
    ngrams = [
        {text[i : i + n] for n in (1, 2, 3) for i in range(len(text))}
        for text in padded
    ]
    expected = [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngrams] for a in ngrams]
    features = [language.ngram_features(text, 3) for text in texts]
    assert language.presence_kernel(features, features) == pytest.approx(
        np.array(expected)
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows = [
        (None, random_language_text(lang, seed, 3), lang)
        for lang in ("aa", "bb")
        for seed in range(6)
    ]
    trained_model = language.train_language_model(
        make_documents_df(spark, rows), penalty=0.5
    )
    mixed_text = (
        f"{random_language_text('aa', 50, 3)} {random_language_text('bb', 50, 1)}"
    )
    *x_train, x_test = (
        language.ngram_features(text, 4) for text in [*(r[1] for r in rows), mixed_text]
    )
    y_train = np.repeat(np.eye(2), 6, axis=0)
    dual_coefs = np.linalg.solve(
        language.presence_kernel(x_train, x_train) + 0.5 * np.eye(12), y_train
    )
    (scores,) = language.presence_kernel([x_test], x_train) @ dual_coefs
    prediction = language.identify_language(
        make_documents_df(spark, [(1, mixed_text)]), trained_model
    ).first()
    assert prediction.score == pytest.approx(scores.max() / scores.sum(), abs=1e-3)


EDGE_CASES = [
    (None, "und"),
    ("", "und"),
    (" 12 … ½ 🙂 ", "und"),
    (random_language_text("aa", 70).upper(), "aa"),
    (random_language_text("cc", 71, 2), "cc"),
    (random_language_text("cc", 71, 2), "cc"),
    ("1 " * 300_000 + random_language_text("bb", 72), "bb"),
]


def test_identifies_and_filters_edge_case_rows(spark, model):
    assert model.languages == list(SYLLABLES)
    docs = corpus.with_clashing_columns(
        make_documents_df(spark, [(None, text) for text, _ in EDGE_CASES])
    )
    rows = language.identify_language(
        docs.withColumn("score", F.lit("old")), model
    ).collect()
    assert [(row.text, row.lang_pred) for row in rows] == EDGE_CASES
    assert all(
        row.score == 0 if row.lang_pred == "und" else row.score > 0.8 for row in rows
    )
    corpus.assert_clashing_columns_preserved(rows)
    filtered_df = language.filter_by_language(docs, model, ["bb", "cc"])
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("text"), [(text,) for text, _ in EDGE_CASES[4:]])


def test_unknown_script_is_rejected(spark, model):
    docs = make_documents_df(
        spark,
        [(1, "λόγος χωρίς νόημα για δοκιμή"), (2, random_language_text("bb", 80, 2))],
    )
    assert_rows(language.filter_by_language(docs, model).select("doc_id"), [(2,)])


def test_handles_empty_training_and_inference_inputs(spark, model):
    empty_model = language.train_language_model(make_documents_df(spark, []))
    docs = make_documents_df(spark, [(1, "text"), (2, "123")])
    predictions = language.identify_language(docs, empty_model).select(
        "lang_pred", "score"
    )
    assert_rows(predictions, [("und", 0.0)] * 2)
    assert_rows(language.filter_by_language(docs, empty_model).select("doc_id"), [(1,)])
    assert (
        language.identify_language(make_documents_df(spark, []), model).collect() == []
    )
