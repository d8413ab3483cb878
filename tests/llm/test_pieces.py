import random
import struct
from itertools import chain, count, islice

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from filmsieve.llm import pieces, queries, viterbi
from filmsieve.llm.piece_model import read_piece_model
from filmsieve.llm.viterbi import Segmenter
from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text

# Serialized trainer settings in the model file: model type (BPE or unigram) and vocab size 32,000.
AS_BPE = b"\x18\x02\x20\x80\xfa\x01"
AS_UNIGRAM = b"\x18\x01\x20\x80\xfa\x01"

FRAGMENTS = [
    *"aeilnrst  \n\r.=-*0é雪🙂\x00",
    "the",
    "ing",
    "tion",
    "    ",
    "====",
    "</s>",
    "<0x41>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map(
    "".join
) | st.text(st.characters(codec="utf-8", exclude_characters="▁"))


@pytest.fixture(scope="module")
def model_file():
    return queries.tokenizer_file(queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def model(model_file):
    return read_piece_model(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


def test_sample_token_ids_match_sentencepiece(
    spark, sample_dir, sample_documents, library
):
    expected_ids = {row.doc_id: library.encode(row.text) for row in sample_documents}
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in expected_ids.items()]
    assert_rows(queries.piece_encoding(spark, sample_dir), expected)


def test_arbitrary_text_matches_sentencepiece_and_round_trips(model, library):
    encoder = pieces.Encoder(model)
    decoder = pieces.Decoder(model)

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
    def check_round_trip(texts):
        ids = encoder(pa.array(texts))
        assert ids.to_pylist() == [library.encode(text) for text in texts]
        assert decoder(ids).to_pylist() == texts

    check_round_trip()


def test_cache_overflow_does_not_change_token_ids(model, library, monkeypatch):
    monkeypatch.setattr(pieces, "_CACHED_STRETCHES", 40)
    monkeypatch.setattr(viterbi, "_CACHED_TRANSITIONS", 7)
    encoder = pieces.Encoder(model)
    for seed in (1, 2, 1, 1, 3, 2):
        texts = [random_text(seed, 30), "", f"{'long' * 20} {random_text(seed + 1, 5)}"]
        assert encoder(pa.array(texts)).to_pylist() == library.encode(texts)


def test_unigram_segmentation_finds_highest_scoring_path(model_file, tmp_path):
    unigram_file = tmp_path / "unigram.model"
    # SentencePiece sums scores in float32, so the -1e9 scores of whitespace runs would lose precision.
    patched_bytes = model_file.read_bytes().replace(
        struct.pack("<f", -1e9), struct.pack("<f", -3e4)
    )
    unigram_file.write_bytes(patched_bytes.replace(AS_BPE, AS_UNIGRAM))
    model = read_piece_model(unigram_file)
    library = SentencePieceProcessor(str(unigram_file))
    assert not model.is_bpe
    segmenter = Segmenter(model)
    rng = random.Random(3)
    for _ in range(200):
        text = "the" + "".join(
            rng.choices([" inter", "nation", "al", "s", "e", " re", "aa"], k=12)
        )
        tokens = list(segmenter.pieces(" " + text))
        assert "".join(tokens) == " " + text
        best_score = sum(map(library.get_score, library.encode(text)))
        assert sum(map(model.scores.get, tokens)) == best_score


def test_segmenter_streams_infinite_input_with_bounded_lookahead(model):
    read_counter = count(1)
    char_stream = chain.from_iterable(
        random_text(seed, 50).replace(" ", "") for seed in count()
    )
    counted_stream = (
        character for character, _ in zip(char_stream, read_counter, strict=False)
    )
    emitted_text = "".join(islice(Segmenter(model).pieces(counted_stream), 5000))
    assert next(read_counter) - len(emitted_text) < 50


def test_edge_case_texts_round_trip(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "a▁b ▁",
        " " * 999,
        "雪が降る" * 9000,
        random_text(1, 60_000),
    ]
    docs = corpus.with_clashing_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    encoded_df = pieces.encode_texts(docs.withColumnRenamed("lang", "token_ids"), model)
    rows = encoded_df.withColumn("decoded", pieces.decode("token_ids", model)).collect()
    corpus.assert_clashing_columns_preserved(rows)
    assert [row.decoded for row in rows] == texts and all(
        row.round_trip for row in rows
    )
    assert (rows[0].token_ids, rows[0].n_tokens, rows[1].token_ids) == (None, 0, [])
    assert all(
        r.token_ids == library.encode(r.text)
        for r in rows
        if r.text and "▁" not in r.text
    )


def test_decoder_handles_control_tokens_and_invalid_sequences(model, library):
    word_ids = library.encode("word")
    ids = [[1, *word_ids, 2], [*word_ids, None, -1, 99_999], [model.byte_ids[0xFF]]]
    decoded = pieces.Decoder(model)(pa.array(ids))
    assert decoded.to_pylist() == ["word", "word" + " ⁇ " * 3, "\ufffd"]


def test_rejects_lossy_model(tmp_path):
    # A model with one piece, "a", and default settings: collapsed whitespace and no byte fallback.
    (tmp_path / "lossy.model").write_bytes(b"\n\x03\n\x01a")
    with pytest.raises(ValueError, match="byte fallback"):
        read_piece_model(tmp_path / "lossy.model")


def test_empty_input_returns_no_rows(spark, model):
    assert pieces.encode_texts(make_documents_df(spark, []), model).collect() == []
