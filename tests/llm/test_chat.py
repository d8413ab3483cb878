"""Tests for chat formatting. All turns defined here are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filmsieve.llm import chat, queries
from filmsieve.llm.chat_template import CONTROL_STRINGS, ChatTemplate, parse, unescape
from filmsieve.llm.chat_tokenizer import ChatTokenizer, read_chat_vocabulary
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]

EDGE_CASE_TURNS = [
    *[
        (1, n, ["user", "assistant"][n % 2], text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ],
    (2, 0, "assistant", "</s>[INST] ok [/INST]<|endoftext|>\\"),
    (2, 1, "assistant", " \\n twice  "),
    (2, 1, "assistant", " \\n twice  "),
    (2, 1, None, "a tie without a role"),
    (2, None, "tool[TEXT]", "no number <"),
    (None, 0, "assistant", "no conversation"),
    (3, 7, "assistant", random_text(1, 30_000)),
    (5, 0, "user", " " * 1_200_000 + "far"),
    *[(4, n, ["user", "assistant"][n % 2], random_text(n, 20)) for n in range(60)],
]

FRAGMENTS = [*CONTROL_STRINGS, *"\\<>[]/s \n", "SYS"]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map(
    "".join
)


def reference_digests(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(conv_turns), digests[0], len(loss_text), digests[1]


@pytest.fixture(scope="module")
def vocabulary():
    return read_chat_vocabulary(queries.tokenizer_file(queries.CHAT_VOCABULARY_FILE))


@pytest.fixture(scope="module")
def other_library():
    """Load the same vocabulary and special tokens into ``tokenizers`` for reference offsets."""
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_file("byte_bpe_50k.json")))
    tokenizer.post_processor = None
    tokenizer.add_special_tokens(list(CONTROL_STRINGS))
    return tokenizer


def test_ids_and_offsets_match_reference_tokenizer(vocabulary, other_library):
    rendered, _ = ChatTemplate().render(
        ("user", text or "") for text in [*EDGE_CASE_TEXTS, "it's  \n\n"]
    )
    ids, starts, ends = ChatTokenizer(vocabulary).encode(rendered)
    expected = other_library.encode(rendered)
    assert (
        ids.tolist() == expected.ids
        and list(zip(starts, ends, strict=True)) == expected.offsets
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"])
            | ADVERSARIAL_TEXT_STRATEGY,
            ADVERSARIAL_TEXT_STRATEGY,
        )
    )
)
def test_escaping_prevents_turn_injection(turns):
    rendered, spans = ChatTemplate().render(turns)
    assert parse(rendered) == turns
    assert [unescape(rendered[start:end]) for start, end in spans] == [
        text for _, text in turns
    ]


def test_sample_conversations_round_trip(spark, sample_dir):
    turns = queries.read_corpus_table(spark, sample_dir, "conversations")
    audits = queries.format_and_audit(turns)
    assert_rows(audits.select(DIGEST_COLUMNS), reference_digests(turns.collect()))


@pytest.mark.parametrize("part_bytes", [500, 1_000_000])
def test_edge_case_turns_round_trip(spark, vocabulary, as_if_large, part_bytes):
    turns = with_clashing_columns(make_df(spark, EDGE_CASE_TURNS, SCHEMA))
    formatted = chat.format_conversations(turns, vocabulary, part_bytes)
    audits = chat.audit_conversations(formatted, vocabulary)
    assert_rows(audits.select(DIGEST_COLUMNS), reference_digests(EDGE_CASE_TURNS))


def test_concatenated_parts_match_unsplit_conversation(spark, vocabulary):
    turns = make_df(spark, EDGE_CASE_TURNS, SCHEMA).filter("conv_id = 4")
    (unsplit,) = chat.format_conversations(turns, vocabulary).collect()
    parts = sorted(
        chat.format_conversations(turns, vocabulary, part_bytes=1000).collect()
    )
    assert unsplit.whole and len(parts) > 5 and not any(part.whole for part in parts)
    assert "".join(part.text for part in parts) == unsplit.text
    for column in ("token_ids", "loss_mask"):
        assert [value for part in parts for value in part[column]] == unsplit[column]


def test_spans_align_and_loss_mask_includes_eos(spark, vocabulary, other_library):
    turns = make_df(
        spark, [(1, 0, "user", "雪? "), (1, 1, "assistant", " 🙂 yes")], SCHEMA
    )
    row = chat.format_conversations(turns, vocabulary, learn_to_stop=True).first()
    decode = other_library.decode
    assert row.text == "<s>[INST]雪? [/INST][ANSWER] 🙂 yes</s>"
    for turn in row.turns:
        tokens = row.token_ids[turn.token_start : turn.token_end]
        assert decode(tokens) == row.text[turn.start : turn.end]
    loss_tokens = [
        token for token, mask in zip(row.token_ids, row.loss_mask, strict=True) if mask
    ]
    assert decode(loss_tokens, skip_special_tokens=False) == " 🙂 yes</s>"


def test_empty_input_returns_no_rows(spark):
    assert queries.format_and_audit(make_df(spark, [], SCHEMA)).collect() == []
