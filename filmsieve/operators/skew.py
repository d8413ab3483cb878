"""Join strategies and salting for skewed keys."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from filmsieve.functions import ColumnOrName
from filmsieve.workspace import materialize

SALT = "_salt"
SALT_COUNT = "_salt_count"
_KEY_HASH = "_key_hash"

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT = 20_000
MAX_SALTS = 8192
# Any key outside the 10,000 most frequent has less than 0.01% of the rows and needs no salting.
MAX_HOT_KEYS = 10_000

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)


def _total_bytes(frame: DataFrame) -> Column:
    row_bytes = F.lit(8 * (len(frame.columns) + 1))
    for field in frame.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return F.sum(row_bytes).alias("bytes")


def fits_broadcast(frame: DataFrame) -> bool:
    """Scan ``frame`` and return whether its estimated size is at most ``MAX_BROADCAST_BYTES``."""
    return (frame.agg(_total_bytes(frame)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def hot_keys(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each hot key, limited to ``MAX_HOT_KEYS`` rows.

    Keys are identified by their hash. A collision only salts a key that did not need it.
    """
    salt_count = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS))
    return (
        frame.groupBy(F.xxhash64(*keys).alias(_KEY_HASH))
        .count()
        .filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), _KEY_HASH)
        .limit(MAX_HOT_KEYS)
        .select(_KEY_HASH, salt_count.alias(SALT_COUNT))
    )


def _with_salt_count(
    frame: DataFrame, keys: Sequence[str], hot: DataFrame
) -> DataFrame:
    return (
        frame.withColumn(_KEY_HASH, F.xxhash64(*keys))
        .join(F.broadcast(hot), _KEY_HASH, "left")
        .drop(_KEY_HASH)
        .fillna({SALT_COUNT: 1})
    )


def with_salt(
    frame: DataFrame, keys: Sequence[str], hot: DataFrame, spread_by: ColumnOrName
) -> DataFrame:
    """Add ``SALT_COUNT`` and a ``SALT`` in ``[0, SALT_COUNT)``; keys not in ``hot`` get salt 0."""
    salt = F.pmod(F.xxhash64(spread_by), F.col(SALT_COUNT))
    return _with_salt_count(frame, keys, hot).withColumn(SALT, salt)


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: ColumnOrName,
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Perform a salted inner or left equi-join to handle skewed join keys in ``facts``.

    The rows of a hot key are salted by ``spread_by``, which should vary between them, and its
    ``lookup`` rows are replicated for every salt. Other keys are joined as usual. Pass ``hot`` to
    reuse the result of ``hot_keys`` across joins.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how}")
    if facts.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise ValueError(
            "the keys must have the same types on both sides, or their hashes differ"
        )
    if hot is None:
        hot = hot_keys(facts, keys)
    all_salts = F.explode(F.sequence(F.lit(0), F.col(SALT_COUNT) - 1))
    replicated_lookup = (
        _with_salt_count(lookup, keys, hot).withColumn(SALT, all_salts).drop(SALT_COUNT)
    )
    salted_facts = with_salt(facts, keys, hot, spread_by).drop(SALT_COUNT)
    return salted_facts.join(replicated_lookup, [*keys, SALT], how).drop(SALT)


def _broadcast_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: ColumnOrName,
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    return facts.join(F.broadcast(lookup), list(keys), how)


def choose_join_strategy(lookup: DataFrame) -> Callable[..., DataFrame]:
    """Measure ``lookup`` once and return the join function that ``size_aware_join`` would use."""
    return _broadcast_join if fits_broadcast(lookup) else skew_join


def size_aware_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: ColumnOrName,
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, otherwise ``skew_join``.

    The size check evaluates ``lookup`` an extra time, so use ``MaterializedLookup`` if it is
    expensive to compute.
    """
    return choose_join_strategy(lookup)(facts, lookup, keys, spread_by, how, hot)


class MaterializedLookup:
    """A temporary lookup table for ``size_aware_join`` whose size is measured during the write."""

    def __init__(self, rows: DataFrame, label: str) -> None:
        observation = Observation()
        self.rows = materialize(rows.observe(observation, _total_bytes(rows)), label)
        self.size = observation.get["bytes"] or 0

    def join_to(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        spread_by: ColumnOrName,
        how: str = "inner",
    ) -> DataFrame:
        """Join to ``facts``, broadcasting a small lookup and otherwise using ``skew_join``."""
        join_fn = _broadcast_join if self.size <= MAX_BROADCAST_BYTES else skew_join
        return join_fn(facts, self.rows, keys, spread_by, how)


@contextmanager
def repeated_join(
    facts: DataFrame, sample: DataFrame, key: str, group: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins a lookup to the materialized ``facts`` in each iteration.

    The join strategy is chosen once, assuming lookups of the same size as ``sample``. Hot keys are
    salted by ``group``, the column that each iteration then aggregates by.
    """
    if not fits_broadcast(sample):
        hot = materialize(hot_keys(facts, [key]), "hot-keys")
        yield lambda lookup: skew_join(facts, lookup, [key], spread_by=group, hot=hot)
        return
    # A broadcast join preserves this partitioning, avoiding a shuffle by group in each iteration.
    num_partitions = max(facts.rdd.getNumPartitions(), 2)
    partitioned_facts = (
        facts.repartition(num_partitions, group).sortWithinPartitions(group).cache()
    )
    try:
        yield lambda lookup: partitioned_facts.join(F.broadcast(lookup), key)
    finally:
        partitioned_facts.unpersist()
