"""Language identification with a string kernel and kernel ridge regression.

Text similarity is the fraction of shared character n-grams of all lengths up to a limit, i.e.
the normalised blended-spectrum presence kernel (Ionescu, Popescu and Cahill, "Can
characters reveal your native language?", 2014). Each language is fitted one-vs-rest on the
kernel values of a few landmark texts (Williams and Seeger, "Using the Nyström method to speed up
kernel machines", 2001). With presence matrices X for the texts and L for the landmarks, the outputs
are (X Lᵀ) A. The model stores Lᵀ A, so that scoring a batch takes a single matrix product.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmsieve.llm.batches import (
    Kernel,
    map_column,
    lengths_to_offsets,
    is_run_start,
    iter_slices,
)
from filmsieve.llm.columns import null_to_empty, temp_column_name, with_fields
from filmsieve.models.matrices import sum_batch_matrices
from filmsieve.operators.ordered import first_per_group, top_per_group
from filmsieve.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER = r"\p{L}"
_KNOWN_FEATURE_SHARE = 0.25
_FEATURE_BITS = 20
_HASH_FACTOR = np.uint32(0x9E3779B1)
_BLOCK_CHARS = 1 << 18
_BLOCK_FEATURES = 1 << 14


class LanguageModel(NamedTuple):
    """Linear model with ``weights`` (languages by features) over the landmarks' hashed n-grams."""

    languages: list[str]
    longest_ngram: int
    features: np.ndarray
    weights: np.ndarray


def train_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 1000,
    landmarks: int = 512,
    longest_ngram: int = 4,
    penalty: float = 0.01,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train on a hash-based sample of at most ``texts_per_language`` full texts per label.

    Only the text and label columns are read. Rows with a null label or no letters are ignored, and
    texts are deduplicated per label. The ``landmarks`` are split evenly across languages. Returns
    an empty model if there are no valid examples.
    """
    texts_df = labelled_df.select(
        F.col(label_column).cast("string").alias("label"),
        _sanitize_text(text_column).alias("text"),
    )
    valid_df = texts_df.dropna().filter(F.col("text").rlike(_LETTER))
    sample_df, languages = _sample_per_label(valid_df, texts_per_language)
    if not languages:
        return LanguageModel(
            [], longest_ngram, np.empty(0, np.int32), np.empty((0, 0), np.float32)
        )

    def extract_features(texts: pa.Array) -> pa.Array:
        feature_rows = [
            ngram_features(text, longest_ngram) for text in texts.to_pylist()
        ]
        return pa.array(feature_rows, pa.list_(pa.int32()))

    features = map_column(F.col("text"), lambda: extract_features, "array<int>").alias(
        "features"
    )
    examples_df = materialize(
        sample_df.select("label", "draw", features), "language-examples"
    )
    landmarks_df = top_per_group(
        examples_df, ["label"], ["draw"], max(1, landmarks // len(languages))
    )
    sorted_landmarks = landmarks_df.toArrow().sort_by(
        [("label", "ascending"), ("draw", "ascending")]
    )
    landmark_rows = _feature_rows(sorted_landmarks["features"])
    return _build_linear_model(
        languages,
        longest_ngram,
        landmark_rows,
        _solve_coefficients(examples_df, languages, landmark_rows, penalty),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, using the full text as the only input.

    The score, from 0 to 1, is the top language's share of all positive outputs; ties go to the
    language that sorts first. It is scaled towards 0 when fewer than a quarter of the n-grams occur
    in the landmarks, e.g. for an unseen script. Null texts and texts with no letters get ``und``
    with score 0, as do all texts if the model is empty. Rows are scored independently, so
    duplicates get the same prediction.
    """
    return with_fields(
        docs, _predict_language(text_column, model), "lang_pred", "score"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.4,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Texts with no letters are always
    dropped; with an empty model, that is the only filter applied. Rows are not modified.
    """
    if not model.languages:
        return docs.filter(F.col(text_column).rlike(_LETTER))
    pred_column = temp_column_name()
    allowed_languages = model.languages if languages is None else languages
    is_accepted = F.col(pred_column)["lang_pred"].isin(*allowed_languages) & (
        F.col(pred_column)["score"] >= min_score
    )
    return (
        docs.withColumn(pred_column, _predict_language(text_column, model))
        .filter(is_accepted)
        .drop(pred_column)
    )


def ngram_features(text: str, longest_ngram: int) -> np.ndarray:
    """Return the sorted, distinct character n-gram hashes of the lower-cased, space-padded text."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    features = np.empty(0, np.uint32)
    for start in range(0, len(code_points), _BLOCK_CHARS):
        block = code_points[start : start + _BLOCK_CHARS + longest_ngram - 1]
        feature_chunks = [features]
        hashes = np.full(len(block) + 1, _HASH_FACTOR)
        for offset in range(longest_ngram):
            hashes = (hashes[:-1] ^ block[offset:]) * _HASH_FACTOR
            feature_chunks.append(hashes >> (32 - _FEATURE_BITS))
        sorted_features = np.sort(np.concatenate(feature_chunks))
        features = sorted_features[is_run_start(sorted_features)]
    return features.view(np.int32)


def presence_kernel(
    text_rows: Sequence[np.ndarray], landmark_rows: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the cosine similarity of the binary feature vectors for each text-landmark pair."""
    column_index, num_columns = _build_column_index(
        np.unique(np.concatenate(landmark_rows))
    )
    landmark_bitmaps = np.zeros((num_columns, (len(landmark_rows) + 7) // 8), np.uint8)
    for i, landmark in enumerate(landmark_rows):
        landmark_bitmaps[column_index[landmark], i // 8] |= 128 >> i % 8
    shared_counts = np.zeros((len(text_rows), len(landmark_rows)))
    for counts, features in zip(shared_counts, text_rows, strict=True):
        for start in range(0, len(features), _BLOCK_FEATURES):
            block_bitmaps = landmark_bitmaps[
                column_index[features[start : start + _BLOCK_FEATURES]]
            ]
            counts += np.unpackbits(
                block_bitmaps, axis=1, count=len(landmark_rows)
            ).sum(axis=0, dtype=np.uint16)
    return shared_counts / np.outer(_row_norms(text_rows), _row_norms(landmark_rows))


def _sanitize_text(text_column: str) -> Column:
    return F.make_valid_utf8(null_to_empty(text_column))


def _feature_rows(feature_lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [row.values.to_numpy() for row in feature_lists]


def _row_norms(rows: Sequence[np.ndarray]) -> np.ndarray:
    return np.sqrt([len(row) for row in rows])


def _build_column_index(features: np.ndarray) -> tuple[np.ndarray, int]:
    """Return a feature-to-column index and the column count. Unknown features share one extra column."""
    column_index = np.full(1 << _FEATURE_BITS, len(features), np.int32)
    column_index[features] = np.arange(len(features))
    return column_index, len(features) + 1


def _sample_per_label(rows: DataFrame, sample_size: int) -> tuple[DataFrame, list[str]]:
    """Sample the distinct texts with the smallest hashes per label. Only sampled texts are shuffled."""
    hashed_df = rows.withColumn("draw", F.xxhash64("text"))
    distinct_hashes_df = materialize(
        hashed_df.select("label", "draw").distinct(), "language-draws"
    )
    counts_df = materialize(
        distinct_hashes_df.groupBy("label").count(), "language-sizes"
    )
    languages = sorted(row["label"] for row in counts_df.take(MAX_LANGUAGES + 1))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    # Hashes are uniform, so this prefilter leaves about twice the sample size to rank in one task.
    is_candidate = F.col("draw") / 2.0**64 + 0.5 <= (2 * sample_size + 100) / F.col(
        "count"
    )
    candidates_df = distinct_hashes_df.join(F.broadcast(counts_df), "label").filter(
        is_candidate
    )
    sampled_hashes_df = top_per_group(candidates_df, ["label"], ["draw"], sample_size)
    cutoffs_df = sampled_hashes_df.groupBy("label").agg(F.max("draw").alias("limit"))
    sample_df = hashed_df.join(F.broadcast(cutoffs_df), "label").filter(
        F.col("draw") <= F.col("limit")
    )
    return first_per_group(sample_df, ["label", "draw"], ["text"]), languages


def _solve_coefficients(
    examples_df: DataFrame,
    languages: list[str],
    landmark_rows: list[np.ndarray],
    penalty: float,
) -> np.ndarray:
    """Solve (KᵀK + penalty W) A = KᵀY for the coefficients A (landmarks by languages).

    K is the kernel between examples and landmarks, W is the kernel among the landmarks, and Y holds
    the one-hot language labels. KᵀK and KᵀY are aggregated on the executors.
    """
    num_landmarks = len(landmark_rows)

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        total = 0.0
        for chunk in iter_slices(batch, 16 * 1024 * 1024):
            one_hot = np.eye(len(languages))[
                list(map(languages.index, chunk["label"].to_pylist()))
            ]
            augmented = np.hstack(
                [
                    presence_kernel(_feature_rows(chunk["features"]), landmark_rows),
                    one_hot,
                ]
            )
            total = total + augmented.T @ augmented
        return total

    gram = sum_batch_matrices(
        examples_df.select("label", "features"),
        num_landmarks + len(languages),
        compute_gram_matrix,
    )
    # Landmarks may be near-duplicates; diagonal jitter keeps the system non-singular.
    regulariser = presence_kernel(landmark_rows, landmark_rows) + 1e-4 * np.eye(
        num_landmarks
    )
    return np.linalg.solve(
        gram[:num_landmarks, :num_landmarks] + penalty * regulariser,
        gram[:num_landmarks, num_landmarks:],
    )


def _build_linear_model(
    languages: list[str],
    longest_ngram: int,
    landmark_rows: list[np.ndarray],
    coefficients: np.ndarray,
) -> LanguageModel:
    features = np.unique(np.concatenate(landmark_rows))
    weights = np.zeros((len(features), len(languages)))
    for landmark, coefficient_row, norm in zip(
        landmark_rows, coefficients, _row_norms(landmark_rows), strict=True
    ):
        weights[np.searchsorted(features, landmark)] += coefficient_row / norm
    return LanguageModel(
        languages, longest_ngram, features, weights.T.astype(np.float32)
    )


def _predict_language(text_column: str, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )

    def make_classifier() -> Kernel:
        column_index, _ = _build_column_index(model.features)
        # Append a row of ones to count known features and a zero column for unknown features.
        ones_row = np.ones(len(model.features), np.float32)
        weights = np.pad(np.array([*model.weights, ones_row]), ((0, 0), (0, 1)))
        labels = pa.array([*model.languages, UNDETERMINED])

        def classify(batch: pa.Array) -> pa.Array:
            texts = batch.to_pylist()
            rows = [ngram_features(text, model.longest_ngram) for text in texts]
            products = _presence_product(rows, column_index, weights)
            outputs = products[:, :-1]
            known_share = products[:, -1] / _row_norms(rows)
            positive_outputs = np.maximum(outputs, 0)
            scores = positive_outputs.max(axis=1) / np.maximum(
                positive_outputs.sum(axis=1), np.finfo(float).tiny
            )
            scores *= np.minimum(known_share / _KNOWN_FEATURE_SHARE, 1)
            has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
            label_indices = np.where(
                has_letter, outputs.argmax(axis=1), len(model.languages)
            )
            fields = [labels.take(label_indices), pa.array(scores * has_letter)]
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        return classify

    return map_column(
        _sanitize_text(text_column), make_classifier, "lang_pred string, score double"
    )


def _presence_product(
    rows: Sequence[np.ndarray], column_index: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Multiply a batch's sparse, normalised presence matrix by the transpose of ``weights``."""
    columns = column_index[np.concatenate(rows)].astype(np.intp)
    row_offsets = lengths_to_offsets([len(row) for row in rows])[:-1]
    sums = [
        np.add.reduceat(weight_row.take(columns), row_offsets, dtype=np.float64)
        for weight_row in weights
    ]
    return np.column_stack(sums) / _row_norms(rows)[:, None]
