"""Transform raw documents into the token ids of a training mix.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. An empty input produces an empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmsieve.llm import language, lines, queries, simhash
from filmsieve.session import build_session
from filmsieve.workspace import IterationCheckpoint


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' labels and drop texts that match no language.

    Null texts and texts without letters are dropped. Labels may be null and are never changed.
    """
    return language.filter_by_language(docs, language.train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and recompute ``n_chars``.

    Documents left without any words are dropped. Null and empty texts pass through unchanged.
    """
    return lines.drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per cluster of word-trigram SimHashes within Hamming distance 2.

    Texts without words form a single cluster, and duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that the sources match their target weights.

    A null source is weighted like any other, and a null text contributes no size.
    """
    return queries.training_mix().apply(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode all rows, including duplicates, and verify decoding; null texts get null ids."""
    return queries.encode_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``, which releases
    the previous checkpoint and the stage's intermediate tables.
    """
    docs = queries.read_corpus_table(spark, sf_dir)
    checkpoint = IterationCheckpoint("corpus")
    for _, stage in STAGES:
        docs = checkpoint.advance_by(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line. Set master and resources via ``spark-submit``."""
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args(argv)
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
