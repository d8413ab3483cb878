"""Run the corpus operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id,
embedding) and ``conversations`` (conv_id, turn, role, text).
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmsieve.llm import (
    chat,
    language,
    lines,
    mixing,
    neighbours,
    pieces,
    sharding,
    simhash,
)
from filmsieve.llm.chat_tokenizer import read_chat_vocabulary
from filmsieve.llm.columns import null_to_empty
from filmsieve.llm.piece_model import read_piece_model
from filmsieve.llm.substrings import remove_repeated_substrings

PIECE_MODEL_FILE = "piece_bpe_32k.model"
CHAT_VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40
NEIGHBOURS = 20
QUERY_STRIDE = 20
FOLDS, HELD_OUT_FOLD = 4, 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir, name)


def training_mix() -> mixing.MixConfig:
    """Configure a corpus-sized mix that favours well-formed prose, capped at three epochs."""
    return mixing.MixConfig(
        mixing.cyclic_weights(*SOURCE_WEIGHTS), mixing.prose_quality("text")
    )


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip``."""
    model = read_piece_model(tokenizer_file(PIECE_MODEL_FILE, tokenizer_dir))
    return pieces.encode_texts(docs, model).select(
        "doc_id", "n_tokens", "token_ids", "round_trip"
    )


def format_and_audit(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations for training and audit the resulting token ids and masks."""
    vocabulary = read_chat_vocabulary(
        tokenizer_file(CHAT_VOCABULARY_FILE, tokenizer_dir)
    )
    return chat.audit_conversations(
        chat.format_conversations(turns, vocabulary), vocabulary
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries, NEIGHBOURS)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate component."""
    components = simhash.near_duplicate_components(read_corpus_table(spark, data_dir))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_documents(read_corpus_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    return training_mix().plan(read_corpus_table(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 size-balanced shards, and add a text checksum."""
    docs = read_corpus_table(spark, data_dir).withColumn(
        "text_crc32", F.crc32(null_to_empty("text"))
    )
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` fold."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    docs = read_corpus_table(spark, data_dir).withColumn(
        "held_out", fold.eqNullSafe(HELD_OUT_FOLD)
    )
    model = language.train_language_model(docs.filter(~F.col("held_out")))
    predictions = language.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def substring_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in an earlier document and report the removals per document."""
    deduplicated_df = remove_repeated_substrings(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen three-line spans removed."""
    deduplicated_df = lines.remove_repeated_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated_df.select("doc_id", "n_lines", "n_removed", "text")
