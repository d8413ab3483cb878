"""Hash-bucketed Parquet layout for point lookups without a full table scan.

Rows are sorted by the hash bucket of their key and written in small row groups. Filtering on the
buckets of the lookup keys then lets the scan skip row groups that contain none of those buckets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmsieve.functions import as_column

BUCKET = "_bucket"
WRITE_OPTIONS = {"parquet.block.size": str(1024 * 1024)}

_NUM_BUCKETS = 65_536


def sort_by_bucket(
    df: DataFrame, key_col: str, across_files: bool = False
) -> DataFrame:
    """Add the ``BUCKET`` column and sort by it within partitions.

    With ``across_files``, range-partition by bucket first, which requires a shuffle.
    """
    bucketed = df.withColumn(BUCKET, _bucket_id(key_col))
    if across_files:
        bucketed = bucketed.repartitionByRange(
            BUCKET, F.xxhash64(*map(as_column, df.columns))
        )
    return bucketed.sortWithinPartitions(BUCKET)


def filter_matching_buckets(
    df: DataFrame, lookup_keys: DataFrame, key_col: str
) -> DataFrame:
    """Filter ``df`` to the buckets of ``lookup_keys``: all matching rows, plus hash collisions."""
    bucket_ids = [
        row[0] for row in lookup_keys.select(_bucket_id(key_col)).distinct().collect()
    ]
    return df.filter(f"{BUCKET} IN ({', '.join(map(str, bucket_ids or [-1]))})").drop(
        BUCKET
    )


def _bucket_id(key_col: str) -> Column:
    return F.pmod(F.xxhash64(key_col), F.lit(_NUM_BUCKETS)).cast("int")
