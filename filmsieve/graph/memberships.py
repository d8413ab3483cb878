"""Build a graph from member arrays and compute node degrees."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmsieve.operators.skew import MaterializedLookup, size_aware_join
from filmsieve.workspace import materialize

# Controls the granularity of the equivalence classes; does not affect the computed degrees.
_SMALL_GROUP_SIZE = 16


def memberships_of(df: DataFrame, members: Column) -> DataFrame:
    """Build and materialize the membership table from each row's array of distinct ``members``.

    Rows with the same members form one ``group``, with their row count as its ``weight``. Each
    group is exploded into ``size`` rows, one per ``node``.
    """
    groups = (
        df.groupBy(F.sort_array(members).alias("members"))
        .agg(F.count("*").alias("weight"))
        .withColumns(
            {"group": F.monotonically_increasing_id(), "size": F.size("members")}
        )
    )
    memberships = groups.select(
        "group", "weight", "size", F.explode("members").alias("node")
    )
    return materialize(memberships, "memberships")


def linked(memberships: DataFrame) -> DataFrame:
    """Filter out singleton groups, which contribute no edges."""
    return memberships.filter(F.col("size") > 1)


def nodes(memberships: DataFrame) -> DataFrame:
    """Return the distinct ``node`` values."""
    return memberships.select("node").distinct()


def degrees(memberships: DataFrame) -> DataFrame:
    """Return each node's exact number of distinct neighbours as ``degree``.

    Nodes are aggregated into equivalence classes with a node count. In a small group, a class holds
    nodes with the same groups (``twins``). In a large group, it holds nodes with the same large
    groups (``circle``). Two overlapping large groups therefore reduce to three classes, regardless
    of their members' small groups. Neighbours in a node's largest group (``home``) are counted from
    its size, so only the other groups need to be expanded.
    """
    is_large = F.col("size") > _SMALL_GROUP_SIZE
    signatures = MaterializedLookup(
        memberships.groupBy("node").agg(
            _group_set_signature(F.col("size") > 1).alias("twins"),
            _group_set_signature(is_large).alias("circle"),
            F.max(F.struct("size", "group")).alias("home"),
        ),
        "twins",
    )
    classes = materialize(
        signatures.join_to(linked(memberships), ["node"], spread_by="group")
        .withColumn(
            "class", F.when(is_large, F.col("circle")).otherwise(F.col("twins"))
        )
        .groupBy("group", "class", "circle", F.col("home.group").alias("home"))
        .agg(F.count("*").alias("heads")),
        "classes",
    )
    external_counts = MaterializedLookup(_count_external_neighbours(classes), "further")
    node_classes = signatures.rows.withColumn(
        "class", F.explode(F.array_distinct(F.array("twins", "circle")))
    )
    degree = F.max("home.size") - 1 + F.coalesce(F.sum("further"), F.lit(0))
    joined = external_counts.join_to(
        node_classes, ["class"], spread_by="node", how="left"
    )
    return joined.groupBy("node").agg(degree.alias("degree"))


def _group_set_signature(condition: Column) -> Column:
    """Aggregate the groups matching ``condition`` into a 128-bit set hash; null if none match."""
    hashes = [F.when(condition, F.xxhash64("group", F.lit(seed))) for seed in (0, 1)]
    high, low = map(F.bit_xor, hashes)
    return F.when(F.isnotnull(high), F.struct(high.alias("high"), low.alias("low")))


def _count_external_neighbours(classes: DataFrame) -> DataFrame:
    """Count the neighbours of each ``class`` outside its largest group, as ``further``.

    A ``twins`` class excludes neighbours already counted for its ``circle``.
    """
    neighbours = classes.select("group", "class", "circle", "heads")
    neighbours = neighbours.toDF("group", "other", "other_circle", "heads")
    secondary = classes.filter(F.col("group") != F.col("home")).drop("heads")
    pairs = (
        size_aware_join(secondary, neighbours, ["group"], spread_by="class")
        .drop("group")
        .distinct()
    )
    # If a class has a ``circle``, its ``home`` group is large, so members are keyed by ``circle``.
    member_key = F.when(F.isnull("circle"), F.col("other")).otherwise(
        F.col("other_circle")
    )
    members = classes.select("group", "class").toDF("home", "member")
    external = materialize(
        _skew_safe_anti_join(pairs.withColumn("member", member_key), members),
        "meetings",
    )
    is_large_group_class = F.col("class").eqNullSafe(F.col("circle"))
    large = external.filter(is_large_group_class)
    small = external.filter(~is_large_group_class)
    deduped = large.unionByName(
        _skew_safe_anti_join(small, large.select("circle", "other_circle"))
    )
    return deduped.groupBy("class").agg(F.sum("heads").alias("further"))


def _skew_safe_anti_join(pairs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join on all columns of ``keys``, which must be distinct, avoiding skew from hubs."""
    flagged_keys = keys.withColumn("matched", F.lit(True))
    joined = size_aware_join(
        pairs, flagged_keys, keys.columns, F.struct("class", "other"), "left"
    )
    return joined.filter(F.isnull("matched")).drop("matched")
