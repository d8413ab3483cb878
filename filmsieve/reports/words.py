"""Word frequencies in plain text and in plot summaries."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmsieve.functions.lists import distinct_genres, append_total_marker
from filmsieve.functions.text import has_words, words
from filmsieve.operators.ordered import top_per_group
from filmsieve.operators.skew import size_aware_join
from filmsieve.workspace import materialize

# A frequent-items sketch with m counters has an error below 3.5 n / m.
_COUNTERS_PER_REPORTABLE_WORD = 10
_SKETCH_MERGE_GROUPS = 64


def _explode_words(lines: DataFrame, text_col: str) -> DataFrame:
    return lines.select(F.explode(words(text_col)).alias("word"))


def word_counts(lines: DataFrame, text_col: str = "line_text") -> DataFrame:
    """Count the occurrences of each word. Also supports streaming DataFrames."""
    return (
        _explode_words(lines, text_col)
        .groupBy("word")
        .agg(F.count("*").alias("word_count"))
    )


def top_words(lines: DataFrame, text_col: str = "line_text", k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent words in rank order, without sorting the full vocabulary."""
    return word_counts(lines, text_col).orderBy(F.desc("word_count"), "word").limit(k)


def frequent_words(
    lines: DataFrame, text_col: str = "line_text", inverse_support: int = 1000
) -> DataFrame:
    """Find heavy hitters: words with a relative frequency of at least 1 / ``inverse_support``.

    There are no false negatives. Counts are overestimated by less than half the threshold, so words
    just below it may also be returned. Runs in one pass with fixed memory and shuffles only
    sketches, never the vocabulary.
    """
    num_counters = ceil(inverse_support * _COUNTERS_PER_REPORTABLE_WORD)
    # Merge in two stages so the final task does not have to read one sketch per input partition.
    sharded = lines.withColumn("shard", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
    merged = (
        sharded.select("shard", F.explode(words(text_col)).alias("word"))
        .groupBy("shard")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {num_counters})").alias("sketch"),
            F.count("*").alias("total_words"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("total_words").alias("total_words"),
        )
    )
    candidates = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})")
    )
    estimates = merged.select(
        candidates.alias("word", "estimated_count"), "total_words"
    )
    return estimates.filter(
        F.col("estimated_count") * inverse_support >= F.col("total_words")
    )


def genre_summary_words(movies: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most overrepresented words in each genre's plot summaries.

    ``excess`` is the number of the genre's films that use a word, minus the number expected if word
    and genre were independent. Only films with both a genre and a summary are included.
    """
    # A null genre or word marks a subtotal, so one pass over the summaries gives all four counts.
    counts = materialize(
        movies.filter((F.size("genres_array") > 0) & has_words("summary"))
        .select(
            append_total_marker(distinct_genres()).alias("genres"),
            append_total_marker(F.array_distinct(words("summary"))).alias("words"),
        )
        .withColumn("genre", F.explode_outer("genres"))
        .withColumn("word", F.explode_outer("words"))
        .groupBy("genre", "word")
        .agg(F.count("*").alias("genre_films")),
        "word-counts",
    )
    # Each window partition holds only one row per genre.
    overall_count = F.max("genre_films").over(Window.partitionBy("word"))
    genre_sizes = counts.filter(F.isnull("word")).select(
        "genre", F.col("genre_films").alias("genre_size"), overall_count.alias("films")
    )
    doc_freqs = counts.filter(F.isnotnull("word")).withColumn(
        "all_films", overall_count
    )
    total_films, genre_size = (
        F.col(name).cast("decimal(18,0)") for name in ("films", "genre_size")
    )
    scored = size_aware_join(
        doc_freqs.filter(F.isnotnull("genre")), genre_sizes, ["genre"], "word"
    ).withColumn(
        "surplus", F.col("genre_films") * total_films - genre_size * F.col("all_films")
    )
    top_k = top_per_group(scored, ["genre"], [F.desc("surplus"), "word"], k)
    excess = (F.col("surplus").cast("double") / F.col("films")).alias("excess")
    return top_k.select("genre", "place", "word", "genre_films", "all_films", excess)
