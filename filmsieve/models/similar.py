"""Approximate nearest-neighbour search for films, by the Jaccard similarity of their tags.

A few tags, such as drama or the 2010s, cover a large share of all films, so a self-join on tag
would be quadratic. Instead, each film's tags are sorted by several global orderings, and every
prefix and suffix is hashed as a subset key. The more similar two films are, the more likely they
share the key of a large subset. Among the films containing a subset, those with the fewest tags
have the highest lower bound on similarity, so each subset shortlists a few of them as candidates,
and each film is scored exactly against the candidates of its own subsets. The number of subsets
per film is linear in its tag count.

Subsets and pairs far outnumber films, so both are generated only within blocks of bounded size.
All profiles with a given rare tag are co-located in one block, which handles the subsets in which
that tag is the rarest. For subsets with only common tags, shortlists are merged across blocks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmsieve.functions.lists import (
    distinct_countries,
    distinct_directors,
    distinct_genres,
)
from filmsieve.models.blocks import block_count
from filmsieve.models.shortlists import (
    SubsetPostings,
    find_top_matches,
    generate_subset_postings,
    shortlist_candidates,
)
from filmsieve.operators import skew
from filmsieve.operators.entries import explode_non_null
from filmsieve.operators.ordered import top_per_group
from filmsieve.operators.skew import size_aware_join
from filmsieve.schema import UNKNOWN
from filmsieve.session import single_row
from filmsieve.workspace import IterationCheckpoint, materialize

INPUT_COLUMNS = ("movie_id", "decade", "genres_array", "countries", "directors")

SUBSETS_PER_BLOCK = 1_500_000

_PAIRS_SCHEMA = "profile long, partner long, similarity double"


def find_similar_films(
    valid_df: DataFrame, k: int = 5, num_orderings: int = 32
) -> DataFrame:
    """Return up to ``k`` other films per film, ranked by exact Jaccard ``similarity``.

    Tags are a film's decade, genres, countries and directors. Increasing ``num_orderings`` improves
    recall. Ties between equally similar films are broken arbitrarily.
    """
    films_df = materialize(
        valid_df.select("movie_id", _tag_hashes().alias("tags")), "tagged-films"
    )
    # Films with identical tags share one profile; k + 1 members give any film enough matches.
    profiles_df = materialize(
        top_per_group(films_df, ["tags"], ["movie_id"], k + 1)
        .groupBy("tags")
        .agg(F.collect_list("movie_id").alias("members"))
        .withColumn("profile", F.monotonically_increasing_id()),
        "profiles",
    )
    pairs_df = IterationCheckpoint("closest").advance_by(
        valid_df.sparkSession,
        lambda: _find_closest_profiles(_shared_tags(profiles_df), k, num_orderings),
    )
    nearest_df = materialize(
        _find_nearest_films(profiles_df, pairs_df, k + 1), "nearest"
    )
    neighbours = F.filter(
        "nearest", lambda film: film["similar_movie_id"] != F.col("movie_id")
    )
    return (
        size_aware_join(films_df, nearest_df, ["tags"], spread_by="movie_id")
        .select(
            "movie_id",
            F.posexplode(F.slice(neighbours, 1, k)).alias("position", "film"),
        )
        .select(
            "movie_id",
            (F.col("position") + 1).alias("place"),
            "film.similar_movie_id",
            (-F.col("film.negated")).alias("similarity"),
        )
    )


def _tag_hashes() -> Column:
    """Return a film's tags as a sorted array of 64-bit hashes."""

    def hash_tags(tag_type: str, entries: Column) -> Column:
        return F.transform(entries, lambda entry: F.xxhash64(F.lit(tag_type), entry))

    return F.sort_array(
        F.concat(
            hash_tags("decade", F.array("decade")),
            hash_tags("genre", F.array_remove(distinct_genres(), UNKNOWN)),
            hash_tags("country", distinct_countries()),
            hash_tags("director", distinct_directors()),
        )
    )


def _shared_tags(profiles_df: DataFrame) -> DataFrame:
    """Return each ``profile``'s ``size``, shared ``tags`` (rarest first) and their ``counts``."""
    tags_df = explode_non_null(profiles_df, "tags", "tag").select(
        "profile", F.size("tags").alias("size"), "tag"
    )
    # A tag unique to one profile cannot be part of a shared subset.
    tag_counts_df = materialize(
        tags_df.groupBy("tag").count().filter(F.col("count") > 1), "shared-tags"
    )
    return materialize(
        size_aware_join(tags_df, tag_counts_df, ["tag"], spread_by="profile")
        .groupBy("profile", "size")
        .agg(F.sort_array(F.collect_list(F.struct("count", "tag"))).alias("shared"))
        .select("profile", "size", "shared.tag", "shared.count")
        .toDF("profile", "size", "tags", "counts"),
        "sharing",
    )


def _find_closest_profiles(
    shared_tags_df: DataFrame, k: int, num_orderings: int
) -> DataFrame:
    """Return each ``profile``'s top ``k`` other profiles as ``partner``, with ``similarity``."""
    spark = shared_tags_df.sparkSession
    num_tags = F.size("tags")
    max_subsets = shared_tags_df.agg(
        F.sum(F.least(F.pow(2.0, num_tags), 2 * num_orderings * num_tags))
    ).first()[0]
    num_blocks = block_count(spark, int(max_subsets or 0), SUBSETS_PER_BLOCK)
    seeds = list(
        single_row(spark, *[F.xxhash64(F.lit(i)) for i in range(num_orderings)]).first()
    )
    rare_pairs_df = _match_by_rare_tags(shared_tags_df, num_blocks, seeds, k)
    common_pairs_df = _match_by_common_tags(shared_tags_df, num_blocks, seeds, k)
    pairs_df = (
        rare_pairs_df.unionByName(common_pairs_df).repartition("profile").distinct()
    )
    return top_per_group(
        pairs_df, ["profile"], [F.desc("similarity"), "partner"], k
    ).drop("place")


def _is_rare(count: Column) -> Column:
    return count <= skew.ROWS_PER_SALT


def _match_by_rare_tags(
    shared_tags_df: DataFrame, num_blocks: int, seeds: list[int], k: int
) -> DataFrame:
    """Find the top ``k`` matches per profile and block, using subsets that contain a rare tag."""

    def search_block(block: pa.Table) -> pa.Table:
        postings = generate_subset_postings(block, seeds)
        return find_top_matches(
            block, postings, block, shortlist_candidates(block, postings, k + 1), k
        )

    def assign_block(tag: Column, count: Column) -> Column:
        return F.when(_is_rare(count), F.pmod(tag, F.lit(num_blocks)).cast("int"))

    block_ids = F.zip_with("tags", "counts", assign_block)
    return (
        explode_non_null(shared_tags_df, F.array_distinct(block_ids), "block")
        .repartitionById(num_blocks, "block")
        .withColumn(
            "anchors",
            F.transform(block_ids, lambda block: block.eqNullSafe(F.col("block"))),
        )
        .groupBy("block")
        .applyInArrow(search_block, _PAIRS_SCHEMA)
    )


def _match_by_common_tags(
    shared_tags_df: DataFrame, num_blocks: int, seeds: list[int], k: int
) -> DataFrame:
    """Find the top ``k`` matches per profile, using subsets that contain only common tags."""

    def select_candidates(block: pa.Table) -> pa.Table:
        shortlist = shortlist_candidates(
            block, generate_subset_postings(block, seeds), k + 1
        )
        profiles = block.select(["block", "profile", "size", "tags"]).take(
            shortlist.rows
        )
        candidates = profiles.append_column("subset", pa.array(shortlist.subsets))
        return pa.Table.from_batches(candidates.to_batches(10_000), candidates.schema)

    def search_block(block: pa.Table, shortlists: pa.Table) -> pa.Table:
        sorted_shortlists = shortlists.sort_by("subset")
        candidate_lists = sorted_shortlists["holders"].combine_chunks()
        candidates = pa.Table.from_struct_array(candidate_lists.flatten())
        _, unique_idx, rows = np.unique(
            candidates["profile"], return_index=True, return_inverse=True
        )
        postings = SubsetPostings(
            rows,
            np.repeat(
                sorted_shortlists["subset"].to_numpy(), candidate_lists.value_lengths()
            ),
        )
        return find_top_matches(
            block,
            generate_subset_postings(block, seeds),
            candidates.take(unique_idx),
            postings,
            k,
        )

    # Profiles with similar common tags share subsets, so co-locating them shuffles fewer shortlists.
    common_tags = F.filter("tags", lambda _, i: ~_is_rare(F.col("counts")[i]))
    partitioned_df = shared_tags_df.filter(F.size(common_tags) > 0).repartitionByRange(
        num_blocks, common_tags, "profile"
    )
    by_block = (
        materialize(
            partitioned_df.withColumn("block", F.spark_partition_id()), "profile-blocks"
        )
        .repartitionById(num_blocks, "block")
        .withColumn("anchors", F.transform("counts", lambda count: ~_is_rare(count)))
        .groupBy("block")
    )
    tie_breaker = F.xxhash64("subset", "profile").alias("lot")
    top_candidates = F.slice(
        F.sort_array(F.collect_list(F.struct("size", tie_breaker, "holder"))), 1, k + 1
    )
    shortlists_df = (
        by_block.applyInArrow(
            select_candidates,
            "block int, profile long, size int, tags array<long>, subset long",
        )
        .repartition(num_blocks, "subset")
        .withColumn("holder", F.struct("profile", "size", "tags"))
        .groupBy("subset")
        .agg(
            top_candidates["holder"].alias("holders"),
            F.collect_set("block").alias("blocks"),
        )
        .filter(F.size("holders") > 1)
        .select(F.explode("blocks").alias("block"), "subset", "holders")
        .repartitionById(num_blocks, "block")
    )
    return by_block.cogroup(shortlists_df.groupBy("block")).applyInArrow(
        search_block, _PAIRS_SCHEMA
    )


def _find_nearest_films(
    profiles_df: DataFrame, pairs_df: DataFrame, n: int
) -> DataFrame:
    """Return each profile's ``tags`` and ``nearest`` films (best first, similarities negated)."""

    def to_sort_key(member: Column) -> Column:
        return F.struct(
            (-F.col("similarity")).alias("negated"), member.alias("similar_movie_id")
        )

    partners_df = profiles_df.select(F.col("profile").alias("partner"), "members")
    matches_df = size_aware_join(
        pairs_df, partners_df, ["partner"], spread_by="profile"
    ).drop("partner")
    candidates = F.flatten(F.collect_list(F.transform("members", to_sort_key)))
    return (
        profiles_df.withColumn("similarity", F.lit(1.0))
        .unionByName(matches_df, allowMissingColumns=True)
        .groupBy("profile")
        .agg(
            F.first("tags", ignorenulls=True).alias("tags"),
            F.slice(F.sort_array(candidates), 1, n).alias("nearest"),
        )
    )
