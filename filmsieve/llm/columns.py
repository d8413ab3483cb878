"""Column expressions and joins shared by the corpus operators. All run in the JVM, without Python UDFs."""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmsieve.operators.barriers import with_computed
from filmsieve.operators.skew import size_aware_join
from filmsieve.workspace import materialize

# A word is a run of characters other than ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words without normalising them. Null text yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def document_key(id_column: str, text_column: str) -> Column:
    """Build a struct key that sorts by id, nulls last, and distinguishes duplicate ids by text hash."""
    return F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("doc_id"),
        F.xxhash64(text_column).alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_literal(values: Sequence, array_type: str) -> Column:
    """Build an array literal of any size or depth, sending the values to the JVM in one call."""
    return F.from_json(F.lit(json.dumps(values)), array_type)


def count_at_most(bounds: Sequence[int], value: Column) -> Column:
    """Count the ``bounds`` <= ``value`` using binary search. ``bounds`` must be sorted ascending."""
    bounds_array = array_literal(list(bounds), "array<long>")
    strides = array_literal(
        [1 << n for n in reversed(range(len(bounds).bit_length()))], "array<int>"
    )

    def binary_search(target: Column) -> Column:
        def advance(count: Column, stride: Column) -> Column:
            return count + F.when(
                F.get(bounds_array, count + stride - 1) <= target, stride
            ).otherwise(0)

        return F.aggregate(strides, F.lit(0), advance)

    return let(value, binary_search)


def merge_spans(starts: Column, length: int) -> Column:
    """Merge overlapping or adjacent fixed-length windows into spans.

    ``starts`` must be a sorted array. Each span has a ``start`` and an exclusive ``end``.
    """

    def merge(offsets: Column) -> Column:
        def has_gap(prev_start: Column, next_start: Column) -> Column:
            return F.coalesce(next_start - prev_start > length, F.lit(True))

        return F.zip_with(
            F.filter(offsets, lambda start, i: has_gap(F.get(offsets, i - 1), start)),
            F.filter(offsets, lambda start, i: has_gap(start, F.get(offsets, i + 1))),
            lambda first, last: F.struct(
                first.alias("start"), (last + length).alias("end")
            ),
        )

    return let(starts, merge)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_fields(df: DataFrame, struct_col: Column, *fields: str) -> DataFrame:
    """Add struct fields as columns, evaluating the struct once regardless of downstream filters."""
    temp_column = temp_column_name()
    field_columns = {field: F.col(temp_column)[field] for field in fields}
    return (
        with_computed(df, temp_column, struct_col)
        .withColumns(field_columns)
        .drop(temp_column)
    )


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_column: str
) -> DataFrame:
    """Left join ``lookup_df`` on its ``key`` column and add its ``value`` as ``output_column``.

    The lookup table is materialized and its size checked. A small table is broadcast to avoid a
    shuffle; otherwise hot keys are salted by input partition id, which also spreads duplicate rows.
    Null fields in a struct key compare equal. Input columns are packed into a struct during the
    join to avoid name collisions.
    """
    keyed_df = df.select(F.struct("*"), join_key, F.spark_partition_id()).toDF(
        "row", "key", "spread"
    )
    materialized_df = materialize(lookup_df.select("key", "value"), "lookup")
    joined_df = size_aware_join(
        keyed_df, materialized_df, ["key"], spread_by="spread", how="left"
    )
    return joined_df.select("row.*", F.col("value").alias(output_column))
