"""Tokenize conversations and build a loss mask over the assistant turns.

A conversation is rendered in full and encoded once, with token offsets. Turns and tokens are both
sorted spans of that text, so two binary searches find the tokens of each turn. The template's
markers are special tokens, so no token crosses the boundary of a turn's text.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from filmsieve.llm.batches import Kernel, map_column
from filmsieve.llm.chat_template import ASSISTANT, ChatTemplate, parse, unescape
from filmsieve.llm.chat_tokenizer import ChatTokenizer, ChatVocabulary
from filmsieve.llm.columns import join_lookup, null_to_empty
from filmsieve.operators.ordered import apply_partitioned_window
from filmsieve.workspace import materialize

_FORMATTED_SCHEMA = (
    "text string, token_ids array<int>, loss_mask array<boolean>,"
    " turns array<struct<role:string, start:int, end:int, token_start:int, token_end:int>>"
)
_AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long, n_tokens long, loss_tokens long"
)
# Per-turn overhead on top of role and text, which also limits the number of empty turns per part.
_TURN_BYTES = 32
_AUDITS_PER_BATCH = 1024


def format_conversations(
    turns: DataFrame,
    vocabulary: ChatVocabulary,
    part_bytes: int = 1024 * 1024,
    learn_to_stop: bool = False,
) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation.

    The result has the rendered ``text``, its ``token_ids``, their ``loss_mask``, and ``turns`` with
    each text's span in code points and in tokens. The mask covers exactly the text of assistant
    turns, plus their closing markers if ``learn_to_stop`` is set.

    A conversation larger than ``part_bytes`` has ``whole`` set to false and is split at turn
    boundaries into rows with increasing ``part`` numbers. The parts are processed in parallel and
    concatenate to the same text and ids as the unsplit conversation.

    Null texts and roles become empty strings. Turns are ordered by number, nulls last, with ties
    broken by role and text; duplicate rows are kept as separate turns. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored.
    """
    role, text = (
        F.make_valid_utf8(null_to_empty(name)).alias(name) for name in ("role", "text")
    )
    turn_struct = F.struct(
        F.isnull("turn").alias("unnumbered"), "turn", role, text
    ).alias("said")
    grouped = (
        _assign_parts(
            turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn_struct),
            part_bytes,
        )
        .groupBy("conv_id", "part", "whole")
        .agg(F.sort_array(F.collect_list("said")).alias("said"))
    )
    arrow_type = to_arrow_type(DataType.fromDDL(_FORMATTED_SCHEMA))

    def make_formatter() -> Kernel:
        tokenizer = ChatTokenizer(vocabulary)
        template = ChatTemplate(vocabulary.special)
        return lambda rows: pa.array(
            [
                _format_turns(tokenizer, template, learn_to_stop, **row)
                for row in rows.to_pylist()
            ],
            arrow_type,
        )

    conversation = F.struct(
        F.col("said.role").alias("roles"),
        F.col("said.text").alias("texts"),
        (F.col("part") == 0).alias("begins"),
    )
    formatted = grouped.withColumn(
        "made", map_column(conversation, make_formatter, _FORMATTED_SCHEMA)
    )
    return formatted.select("conv_id", "part", "whole", "made.*")


def audit_conversations(formatted: DataFrame, vocabulary: ChatVocabulary) -> DataFrame:
    """Decode conversations from only their token ids and masks; return one row of digests for each.

    ``turns_sha256`` hashes every turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text selected by the mask. A digest cannot be computed
    across tasks, so the parts of a long conversation are streamed in order through a single task.
    """
    schema = pa.schema(to_arrow_type(DataType.fromDDL(_AUDIT_SCHEMA)))

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_decode_parts(batches, vocabulary), itemgetter(0))
        audits = (
            (conv_id, *_compute_digests(parts)) for conv_id, parts in conversations
        )
        while rows := list(islice(audits, _AUDITS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), schema=schema
            )

    tokens = formatted.select("conv_id", "part", "whole", "token_ids", "loss_mask")
    split_parts = tokens.filter(~F.col("whole")).repartition("conv_id")
    ordered = tokens.filter("whole").union(
        split_parts.sortWithinPartitions("conv_id", "part")
    )
    return ordered.mapInArrow(audit_partition, _AUDIT_SCHEMA)


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Add the ``part`` and ``whole`` columns. Only oversized conversations need a running sum."""
    size = (
        F.octet_length("said.role").cast("long")
        + F.octet_length("said.text")
        + _TURN_BYTES
    )
    join_key = F.struct("conv_id")
    sizes = (
        turns.groupBy("conv_id")
        .agg(F.sum(size).alias("value"))
        .withColumn("key", join_key)
    )
    oversized = materialize(
        sizes.filter(F.col("value") > part_bytes), "long-conversations"
    )
    unsplit_columns = {"part": F.lit(0).cast("long"), "whole": F.lit(True)}
    if oversized.isEmpty():
        return turns.withColumns(unsplit_columns)
    with_totals = join_lookup(turns, join_key, oversized, "total")
    to_split = with_totals.dropna(subset="total")
    with_offsets = apply_partitioned_window(
        to_split, ["conv_id"], ["said"], running={"end": size}
    )
    part = F.floor((F.col("end") - size) / part_bytes)
    unsplit = (
        with_totals.filter(F.isnull("total")).drop("total").withColumns(unsplit_columns)
    )
    return unsplit.union(with_offsets.select("conv_id", "said", part, F.lit(False)))


def _format_turns(
    tokenizer: ChatTokenizer,
    template: ChatTemplate,
    learn_to_stop: bool,
    roles: list[str],
    texts: list[str],
    begins: bool,
) -> tuple:
    rendered, spans = template.render(zip(roles, texts, strict=True), begins)
    ids, token_starts, token_ends = tokenizer.encode(rendered)
    char_starts, char_ends = np.array(spans).T
    start_indices = np.searchsorted(token_ends, char_starts, side="right")
    end_indices = np.searchsorted(token_starts, char_ends, side="left")
    turns = list(
        zip(roles, char_starts, char_ends, start_indices, end_indices, strict=True)
    )
    mask = np.zeros(len(ids), bool)
    for role, _, _, start, end in turns:
        mask[start : end + learn_to_stop] = role == ASSISTANT
    return rendered, ids, mask, turns


def _decode_parts(
    batches: Iterator[pa.RecordBatch], vocabulary: ChatVocabulary
) -> Iterator[tuple]:
    """Yield each row's conversation id, decoded text, text selected by the loss mask, and mask."""
    tokenizer = None
    for batch in batches:
        tokenizer = tokenizer or ChatTokenizer(vocabulary)
        columns = batch.select(["conv_id", "token_ids", "loss_mask"]).columns
        for conv_id, *list_scalars in zip(*columns, strict=True):
            ids, mask = (
                scalar.values.to_numpy(zero_copy_only=False) for scalar in list_scalars
            )
            yield conv_id.as_py(), tokenizer.decode(ids), tokenizer.decode(
                ids[mask]
            ), mask


def _compute_digests(parts: Iterable[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = np.zeros(5, np.int64)
    for _, rendered, masked, mask in parts:
        turns, loss_text = parse(rendered), unescape(masked)
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        counts += len(turns), len(loss_text), len(rendered), len(mask), mask.sum()
    n_turns, loss_chars, *sizes = counts.tolist()
    return n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), *sizes
