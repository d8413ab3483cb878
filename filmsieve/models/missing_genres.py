"""Imputation of missing genres from the plot summary alone.

The model is naive Bayes, stored as a sparse table of observed (term, genre) pairs so that it scales
to any number of both. Films are scored in blocks to avoid creating a row per film and genre.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmsieve.functions.lists import distinct_genres
from filmsieve.functions.text import terms
from filmsieve.models.blocks import BlockRunner, term_blocks
from filmsieve.models.holdout import (
    EvaluationResult,
    evaluate_predictions,
    is_training,
    subset,
)
from filmsieve.operators.entries import explode_non_null
from filmsieve.operators.skew import size_aware_join
from filmsieve.reports.genres import top_genres
from filmsieve.workspace import materialize

# Smoothing pseudo-count: each term gets this many extra films, distributed by the genre priors.
# This down-weights rare terms instead of dropping them.
_PRIOR_FILMS = 30
# Evidence is summed in fixed point, so identical summaries score the same in any summation order.
_UNITS_PER_NAT = 1_000_000


def infer_missing_genres(movies: DataFrame) -> EvaluationResult:
    """Return a ``predicted_genre`` for every film with a summary, using all of its terms.

    A training film counts toward each of its genres. Summaries with no known terms fall back to the
    most common genre. A prediction is a hit if it is one of the film's listed genres. The
    evaluation compares the hit rate with a baseline that always predicts the most common genre.
    """
    films = materialize(
        movies.filter(F.col("summary") != "").select(
            "movie_id",
            subset(F.size("genres_array") > 0).alias("subset"),
            distinct_genres().alias("genres_array"),
            F.array_distinct(terms("summary")).alias("terms"),
        ),
        "summaries",
    )
    top_genre_row = top_genres(films.filter(is_training()), 1).first()
    most_common = F.lit(top_genre_row and top_genre_row["genre"]).cast("string")

    def compute_hit_rates(test_set: DataFrame, _: DataFrame) -> DataFrame:
        return test_set.agg(
            F.count("*").alias("test_films"),
            _hit_rate(F.col("predicted_genre")).alias("hit_rate"),
            _hit_rate(most_common).alias("baseline_hit_rate"),
        )

    predicted = F.coalesce("genre", most_common).alias("predicted_genre")
    model = _genre_evidence_by_term(films)
    with term_blocks(films, "movie_id") as run_blocks:
        scored = _with_predicted_genre(films, model, run_blocks)
        predictions = scored.select("movie_id", "subset", predicted, "genres_array")
        return evaluate_predictions(
            "genre model", predictions, compute_hit_rates, "genres_array"
        )


def _hit_rate(prediction: Column) -> Column:
    return F.avg(F.array_contains("genres_array", prediction).cast("int"))


def _to_fixed_point(log_odds: Column) -> Column:
    return (log_odds * _UNITS_PER_NAT).cast("long")


def _genre_evidence_by_term(films: DataFrame) -> DataFrame:
    """Return ``hints`` per ``term``: each co-occurring genre with its log prior and evidence."""
    examples = explode_non_null(films.filter(is_training()), "genres_array", "genre")
    genre_counts = materialize(
        examples.groupBy("genre").agg(F.count("*").alias("films")), "genres"
    )
    prior = F.col("films") / (genre_counts.agg(F.sum("films")).first()[0] or 1)
    pair_counts = (
        explode_non_null(examples, "terms", "term").groupBy("term", "genre").count()
    )
    # A genre that never co-occurs with the term has zero evidence, so it needs no entry.
    evidence = _to_fixed_point(F.log1p(F.col("count") / (_PRIOR_FILMS * prior))).alias(
        "evidence"
    )
    genre_entry = F.struct(
        "genre", _to_fixed_point(F.log(prior)).alias("prior"), evidence
    )
    return materialize(
        size_aware_join(pair_counts, genre_counts, ["genre"], spread_by="term")
        .groupBy("term")
        .agg(F.collect_list(genre_entry).alias("hints")),
        "genre-model",
    )


def _with_predicted_genre(
    films: DataFrame, model: DataFrame, run_blocks: BlockRunner
) -> DataFrame:
    """Replace ``terms`` with the highest-posterior ``genre`` among those with positive evidence."""

    def predict(
        block: pa.Table, vocab: pa.Table, rows: np.ndarray, starts: np.ndarray
    ) -> pa.Table:
        genre_entries = vocab["hints"].combine_chunks()
        genres = (
            pa.Table.from_struct_array(genre_entries.flatten())
            .append_column("row", genre_entries.value_parent_indices())
            .group_by(["genre", "prior"], use_threads=False)
            .aggregate([("row", "list"), ("evidence", "list")])
            .sort_by("genre")
        )
        best_score = np.full(len(block), np.iinfo(np.int64).min)
        best_idx = np.full(len(block), -1)
        for genre_idx, prior in enumerate(genres["prior"].to_numpy()):
            evidence = np.zeros(len(vocab) + 1, np.int64)
            term_indices = genres["row_list"][genre_idx].values.to_numpy()
            evidence[term_indices] = genres["evidence_list"][
                genre_idx
            ].values.to_numpy()
            posterior = prior + np.add.reduceat(evidence[rows], starts)
            is_best = (posterior > prior) & (posterior >= best_score)
            best_score[is_best], best_idx[is_best] = posterior[is_best], genre_idx
        genre = genres["genre"].take(pa.array(best_idx, mask=best_idx < 0))
        return block.drop_columns(["block", "terms"]).append_column("genre", genre)

    return run_blocks(
        model, predict, films.drop("terms").schema.toDDL() + ", genre string"
    )
