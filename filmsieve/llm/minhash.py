"""Compact fingerprints that estimate the Jaccard similarity of texts. Built-in functions only.

Each shingle is hashed once; the top bits of the hash choose a bin, and each bin keeps its least
hash (Li, Owen and Zhang, "One permutation hashing", 2012). An empty bin probes other bins in a
pseudo-random order of its own and borrows from the first that is filled (Shrivastava, "Optimal
densification for fast and accurate minwise hashing", 2017). Only the lowest bits of each bin are
stored, and comparisons discount chance agreement (Li and König, "b-bit minwise hashing", 2010).
"""

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmsieve.llm.columns import array_literal, let, null_to_empty, split_words
from filmsieve.operators.skew import size_aware_join
from filmsieve.workspace import materialize

_WORD_BITS = 64


@dataclass(frozen=True)
class MinHash:
    """A fingerprint format. Only fingerprints of the same format can be compared."""

    shingle_words: int = 5
    bins: int = 128
    bits: int = 8

    def __post_init__(self) -> None:
        if self.bins not in (64, 128, 256, 512) or self.bits not in (1, 2, 4, 8, 16):
            raise ValueError(
                "bins are a power of two from 64 to 512, and bits one from 1 to 16"
            )
        if self.shingle_words < 1:
            raise ValueError("a shingle has at least one word")

    def fingerprint(self, text: Column | str) -> Column:
        """The fingerprint of a whole text: ``bins`` times ``bits`` bits, packed into longs.

        It depends on the set of word shingles alone, case included. A text with fewer words than a
        shingle is one shingle; null, empty and blank texts share one fingerprint.
        """
        hashes = let(split_words(text), self._sorted_hashes)
        return let(let(let(hashes, self._minima), self._densified), self._packed)

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """The Jaccard similarity, from 0 to 1, that two fingerprints suggest; null if one is."""
        counts = F.zip_with(
            left, right, lambda a, b: self._differing_bins(a.bitwiseXOR(b))
        )
        agreement = (
            1 - F.aggregate(counts, F.lit(0), lambda total, n: total + n) / self.bins
        )
        chance = 0.5**self.bits
        corrected = (agreement - chance) / (1 - chance)
        return let(corrected, lambda value: F.when(value < 0, 0.0).otherwise(value))

    def _sorted_hashes(self, text_words: Column) -> Column:
        last_start = F.greatest(F.size(text_words) - self.shingle_words + 1, F.lit(1))
        starts = F.sequence(F.lit(1), last_start)
        return F.sort_array(
            F.transform(
                starts,
                lambda at: F.xxhash64(F.slice(text_words, at, self.shingle_words)),
            )
        )

    def _bin(self, shingle_hash: Column) -> Column:
        value_bits = _WORD_BITS - (self.bins - 1).bit_length()
        return F.shiftright(shingle_hash, value_bits).cast("int") + self.bins // 2

    def _minima(self, hashes: Column) -> Column:
        """The least hash of every filled bin: sorted hashes are also sorted by bin."""
        return F.filter(
            hashes,
            lambda one, at: (at == 0)
            | (self._bin(one) != self._bin(F.get(hashes, at - 1))),
        )

    def _densified(self, minima: Column) -> Column:
        orders = [_probe_order(number, self.bins) for number in range(self.bins)]

        def fill(filled: Column) -> Column:
            def least(number: Column) -> Column:
                return F.get(minima, F.array_position(filled, number).cast("int") - 1)

            def value(probes: Column, number: Column) -> Column:
                # Hashing the loan anew keeps bins that share a donor from colliding all at once.
                borrowed = F.xxhash64(
                    least(F.array_intersect(probes, filled)[0]), number
                )
                return F.coalesce(least(number), borrowed)

            return F.transform(array_literal(orders, "array<array<int>>"), value)

        return let(F.transform(minima, lambda one: self._bin(one)), fill)

    def _packed(self, values: Column) -> Column:
        per_word = _WORD_BITS // self.bits

        def push(word: Column, value: Column) -> Column:
            return F.shiftleft(word, self.bits).bitwiseOR(
                value.bitwiseAND((1 << self.bits) - 1)
            )

        return F.transform(
            F.sequence(F.lit(1), F.lit(self.bins), F.lit(per_word)),
            lambda at: F.aggregate(
                F.slice(values, at, per_word), F.lit(0).cast("long"), push
            ),
        )

    def _differing_bins(self, difference: Column) -> Column:
        """Fold each bin's bits onto its lowest one, and count those that are set."""
        for step in range((self.bits - 1).bit_length()):
            difference = difference.bitwiseOR(
                F.shiftrightunsigned(difference, 1 << step)
            )
        lowest_bits = sum(1 << at for at in range(0, _WORD_BITS, self.bits))
        return F.bit_count(
            difference if self.bits == 1 else difference.bitwiseAND(lowest_bits)
        )


def _probe_order(number: int, bins: int) -> list[int]:
    """All bins, in the order in which the probes of bin ``number`` first reach them."""
    # Python keeps the sequence of ``random()`` for a seed the same in every version.
    probes, reached = random.Random(number), {}
    while len(reached) < bins:
        reached.setdefault(int(probes.random() * bins))
    return list(reached)


def as_hex(fingerprint: Column | str) -> Column:
    """A fingerprint as lower-case hexadecimal digits."""
    digits = F.transform(
        fingerprint, lambda word: F.lpad(F.hex(word), _WORD_BITS // 4, "0")
    )
    return F.lower(F.array_join(digits, ""))


def compare_revisions(revisions: DataFrame, scheme: MinHash | None = None) -> DataFrame:
    """How much of each ``text`` is found in its ``edited_text``, and in the document ``next_id``.

    Gives one row per input row: ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints in
    hexadecimal, and the similarities ``near_edited`` and ``near_next``. Every text is fingerprinted
    once, and only fingerprints are shuffled. Null texts are empty. ``near_next`` is null if no row
    has that ``doc_id``; if several have, the least of their fingerprints stands for them.
    """
    scheme = scheme or MinHash()
    prints = materialize(
        revisions.select(
            "doc_id",
            "next_id",
            F.length(null_to_empty("text")).cast("long").alias("n_chars"),
            F.sha2(null_to_empty("edited_text"), 256).alias("edited_sha256"),
            scheme.fingerprint("text").alias("own"),
            scheme.fingerprint("edited_text").alias("edited"),
        ),
        "fingerprints",
    )
    by_id = prints.groupBy("doc_id").agg(F.min("own")).toDF("next_id", "next")
    return size_aware_join(
        prints, by_id, ["next_id"], spread_by="doc_id", how="left"
    ).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_hex("own").alias("fingerprint"),
        as_hex("edited").alias("edited_fingerprint"),
        scheme.similarity("own", "edited").alias("near_edited"),
        scheme.similarity("own", "next").alias("near_next"),
    )
