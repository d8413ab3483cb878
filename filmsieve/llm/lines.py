"""Removing runs of lines that occurred earlier in the corpus. Built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmsieve.llm.columns import (
    WORD_PATTERN,
    document_key,
    let,
    join_lookup,
    merge_spans,
    temp_column_name,
)
from filmsieve.operators.barriers import with_computed
from filmsieve.operators.skew import size_aware_join
from filmsieve.workspace import materialize

_SPANS_TYPE = "array<struct<start:int,end:int>>"


def remove_repeated_lines(
    docs: DataFrame,
    window_lines: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut every later occurrence of ``window_lines`` consecutive lines out of the texts.

    Lines end at line feeds and are compared as they are, by a 128-bit hash of each overlapping
    window. An occurrence is later if it is in a document with a larger id, or further down in the
    same one. Windows are judged on the input, and all lines that a later one covers go. Adds
    ``n_lines``, ``n_removed`` and ``removed_spans`` (line numbers from 0, ends exclusive).

    A null text stays null and has no lines; an empty text is one line. Texts shorter than a window,
    and windows of blank lines only, are left alone. A text that loses all lines becomes empty. Rows
    equal in id and text count as one document and get the same result; different texts under one id
    are ordered by their hash; null ids come last.
    """
    cut, found, kept = _remove_duplicate_spans(
        docs, window_lines, id_column, text_column
    )
    spans = F.coalesce(found, F.array().cast(_SPANS_TYPE))
    removed = F.aggregate(
        spans, F.lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    results = {
        text_column: F.col(kept),
        "n_lines": F.coalesce(F.array_size(F.split(text_column, "\n")), F.lit(0)).cast(
            "long"
        ),
        "n_removed": removed.cast("long"),
        "removed_spans": spans,
    }
    return cut.withColumns(results).drop(found, kept)


def drop_repeated_lines(
    docs: DataFrame,
    window_lines: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``remove_repeated_lines`` as a filter: adds no column, and drops the rows that it empties.

    A row goes if it loses lines and has no word left; one that never had a word stays.
    """
    cut, found, kept = _remove_duplicate_spans(
        docs, window_lines, id_column, text_column
    )
    remaining = cut.filter(F.isnull(found) | F.col(kept).rlike(WORD_PATTERN))
    return remaining.withColumn(text_column, F.col(kept)).drop(found, kept)


def _remove_duplicate_spans(
    docs: DataFrame, window_lines: int, id_column: str, text_column: str
) -> tuple[DataFrame, str, str]:
    """The rows with two more columns, and their names: the spans, or null, and the text left."""
    if window_lines < 1:
        raise ValueError("a window has at least one line")
    key = document_key(id_column, text_column)
    lines = F.split(text_column, "\n")
    found = temp_column_name()
    kept = temp_column_name()
    removals = _find_duplicate_spans(
        docs.select(key.alias("key"), lines.alias("lines")), window_lines
    )
    marked = join_lookup(docs, key, removals, found)
    shortened = let(lines, lambda known: _text_without_spans(known, F.col(found)))
    text = F.when(F.isnull(found), F.col(text_column)).otherwise(shortened)
    return with_computed(marked, kept, text), found, kept


def _hash_line_windows(texts: DataFrame, window_lines: int) -> DataFrame:
    """The ``place`` of every window that is not blank, with the two halves of its hash."""
    last_start = F.size("lines") - window_lines
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start))

    def hashed(window: Column) -> Column:
        halves = F.xxhash64(F.lit(0), window).alias("high"), F.xxhash64(window).alias(
            "low"
        )
        return F.when(window.rlike(WORD_PATTERN), F.struct(*halves))

    def window_at(start: Column) -> Column:
        return let(
            F.array_join(F.slice("lines", start + 1, window_lines), "\n"), hashed
        )

    return (
        texts.select(
            "key", F.posexplode(F.transform(starts, window_at)).alias("start", "hash")
        )
        .filter(F.isnotnull("hash"))
        .select("hash.high", "hash.low", F.struct("key", "start").alias("place"))
    )


def _find_duplicate_spans(texts: DataFrame, window_lines: int) -> DataFrame:
    """For each ``key`` that loses lines, their merged spans as ``value``."""
    windows = materialize(_hash_line_windows(texts, window_lines), "line-windows")
    repeated = materialize(
        windows.groupBy("high", "low")
        .agg(F.min("place").alias("first"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .drop("occurrences"),
        "repeated-windows",
    )
    starts = F.sort_array(F.collect_set("place.start"))
    return (
        size_aware_join(windows, repeated, ["high", "low"], spread_by="place")
        .filter(F.col("place") != F.col("first"))
        .groupBy(F.col("place.key").alias("key"))
        .agg(starts.alias("starts"))
        .select("key", merge_spans(F.col("starts"), window_lines).alias("value"))
    )


def _text_without_spans(lines: Column, spans: Column) -> Column:
    """The text made of the lines before, between and after the spans."""
    gaps = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.size(lines)),
        lambda start, end: F.slice(lines, start + 1, end - start),
    )
    return F.array_join(F.flatten(gaps), "\n")
