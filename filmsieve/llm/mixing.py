"""Mixing sources to target weights. Built-in functions only.

A source first gives as many complete epochs as fit into its target. The rest is a weighted sample
without replacement: each document draws an exponential key, divided by its quality weight, and the
smallest keys are taken until their sizes add up to the remaining budget (Efraimidis and Spirakis,
"Weighted random sampling with a reservoir", 2006). The prefix sums run over range slices, so one
source may hold most of the corpus. They end in one cut-off key per source; texts are not sorted.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmsieve.llm.columns import (
    array_literal,
    join_lookup,
    null_to_empty,
    temp_column_name,
    split_words,
)
from filmsieve.operators.ordered import apply_partitioned_window
from filmsieve.workspace import materialize

# Takes one row per ``source``, with its ``source_size``, and adds its ``weight``.
SourceWeights = Callable[[DataFrame], DataFrame]

_SHORT_TEXT_BYTES = 200
_SENTENCE_END = r"""[.!?。！？]["'”»)]*\s*$"""
_UNIFORM_BITS = 52


def named_weights(weights: Mapping[str | None, float]) -> SourceWeights:
    """Weights by the name of the source; a source that is not named is left out of the mix."""

    def weigh(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(n), float(w)) for n, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return weigh


def cyclic_weights(*pattern: float) -> SourceWeights:
    """Weights dealt out in turn to the sources, in code point order with the null source last."""

    def weigh(sources: DataFrame) -> DataFrame:
        order = [F.isnull("source"), "source"]
        numbered = apply_partitioned_window(
            sources, [], order, running={"place": F.lit(1)}
        )
        turn = ((F.col("place") - 1) % len(pattern)).cast("int")
        return numbered.withColumn(
            "weight", array_literal(pattern, "array<double>")[turn]
        ).drop("place")

    return weigh


def prose_quality(text: Column | str) -> Column:
    """A plain quality weight: 1, halved for a very short text and for an unfinished one."""
    text = null_to_empty(text)
    is_short = F.octet_length(text) < _SHORT_TEXT_BYTES
    is_finished = F.right(text, F.lit(16)).rlike(_SENTENCE_END)
    return F.when(is_short, 0.5).otherwise(1.0) * F.when(is_finished, 1.0).otherwise(
        0.5
    )


@dataclass(frozen=True)
class MixConfig:
    """A recipe for a training mix. Sizes are numbers of words.

    The sources share ``budget`` times the size of the corpus by their ``weights``. No target
    exceeds ``max_epochs`` times its source's size; the excess goes to the others, by weight.

    A null source is a source of its own. Null and empty texts have size 0, and a source of nothing
    else gives no rows. A document whose ``quality`` is null or not above 0 only takes part in
    complete epochs. Keys are hashes of the seed, id and text, so reruns agree under any
    partitioning, a null id is no obstacle, and repeated rows are taken or left together.
    """

    weights: SourceWeights
    quality: Column | float = 1.0
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "the budget is not negative, and at least one epoch is allowed"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Per row: ``doc_id, size, source_size, target``, words ``taken``, ``source, copies``.

        Documents are taken whole, so a source misses its target by at most half a document.
        """
        draws = self._draws(docs)
        decided = self._with_quota(draws, F.col("source"), draws, "quota")
        copies = _copy_count(F.col("quota"), F.col("draw"))
        return decided.select(
            "doc_id",
            "size",
            "quota.source_size",
            "quota.target",
            (copies * F.col("size")).alias("taken"),
            "source",
            copies.alias("copies"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """The mix itself: every row, unchanged, as many times as ``plan`` says."""
        quota = temp_column_name()
        epoch = temp_column_name()
        decided = self._with_quota(
            docs, F.col(self.source_column), self._draws(docs), quota
        )
        epochs = F.explode(
            F.array_repeat(F.lit(0), _copy_count(F.col(quota), self._draw()))
        )
        return decided.withColumn(epoch, epochs).drop(quota, epoch)

    def _draw(self) -> Column:
        """The document's exponential key; null if it has no positive quality."""
        noise = F.xxhash64(F.lit(self.seed), self.id_column, self.text_column)
        uniform = (
            F.shiftrightunsigned(noise, 64 - _UNIFORM_BITS) + 0.5
        ) / 2.0**_UNIFORM_BITS
        quality = F.nanvl(F.lit(self.quality).cast("double"), F.lit(0.0))
        return F.when(quality > 0, -F.log(uniform) / quality)

    def _draws(self, docs: DataFrame) -> DataFrame:
        narrow = docs.select(
            F.col(self.id_column).alias("doc_id"),
            F.col(self.source_column).alias("source"),
            F.size(split_words(self.text_column)).cast("long").alias("size"),
            self._draw().alias("draw"),
        )
        return materialize(narrow, "draws")

    def _with_quota(
        self, rows: DataFrame, source: Column, draws: DataFrame, name: str
    ) -> DataFrame:
        """Add each row's source's ``source_size``, ``target``, ``epochs`` and ``cutoff``."""
        targets = self._targets(draws)
        quota = F.struct("source_size", "target", "epochs", "cutoff").alias("value")
        quotas = targets.join(_compute_cutoffs(draws, targets), "key", "left").select(
            "key", quota
        )
        return join_lookup(rows, _source_key(source), quotas, name)

    def _targets(self, draws: DataFrame) -> DataFrame:
        """Share the budget by weight under the ceilings, in closed form.

        Sources reach their ceilings in the order of ceiling per weight. Assuming that those before
        a source are full gives a share per weight for the rest, and the largest such share is the
        true one, since every other assumption hands out too much.
        """
        sizes = draws.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = materialize(
            self.weights(materialize(sizes, "source-sizes")), "sources"
        )
        budget = self.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
        ceiling = F.col("source_size") * self.max_epochs
        weight = F.col("weight")
        filling = apply_partitioned_window(
            sources.filter(weight > 0),
            [],
            [ceiling / weight, "source"],
            running={"ceilings": ceiling, "weights": weight},
            overall={"all_weights": weight},
        )
        budget_left = budget - (F.col("ceilings") - ceiling)
        weight_left = F.col("all_weights") - F.col("weights") + weight
        share = filling.agg(F.max(budget_left / weight_left)).first()[0] or 0.0
        target = F.when(
            weight > 0, F.least(ceiling.cast("double"), weight * share)
        ).otherwise(0.0)
        epochs = F.coalesce(
            F.floor(F.try_divide(target, "source_size")), F.lit(0)
        ).cast("int")
        return sources.select(
            _source_key(F.col("source")).alias("key"),
            "source_size",
            target.alias("target"),
            epochs.alias("epochs"),
        )


def _source_key(source: Column) -> Column:
    return F.struct(source.alias("source"))


def _compute_cutoffs(draws: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the largest key whose document lies more than half within the part epoch."""
    units = (
        draws.dropna(subset="draw")
        .groupBy("source", "draw")
        .agg(F.sum("size").alias("size"))
    )
    summed = apply_partitioned_window(
        units, ["source"], ["draw"], running={"so_far": "size"}
    )
    key = _source_key(F.col("source"))
    rests = targets.withColumn(
        "value", F.col("target") - F.col("epochs") * F.col("source_size")
    )
    return (
        join_lookup(summed, key, rests, "rest")
        .filter(F.col("so_far") - F.col("size") / 2 < F.col("rest"))
        .groupBy(key.alias("key"))
        .agg(F.max("draw").alias("cutoff"))
    )


def _copy_count(quota: Column, draw: Column) -> Column:
    return quota["epochs"] + F.when(draw <= quota["cutoff"], 1).otherwise(0)
