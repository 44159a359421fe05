"""Turn raw documents into packed training sequences: filter, deduplicate, then pack.

Every stage takes a SparkSession, the previous stage's output, and the input directory.
All stages but the last only filter rows and preserve the input schema, whatever it is.
See each operator for how it handles null and duplicate ids, null texts and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.cli import main
from rowsmith.llm.exact_dedup import drop_exact_duplicates
from rowsmith.llm.language_id import has_letter, train_language_identifier
from rowsmith.llm.packing import pack_along_curve
from rowsmith.llm.repetition import repetition_of
from rowsmith.llm.simhash import drop_near_duplicates
from rowsmith.llm.tables import WORD_TOKENIZER, read_documents, vocabulary_path
from rowsmith.sources.folders import literal_path
from rowsmith.sources.scratch import scratch_folder

# A text that matches none of the trained languages scores about 0.25 or less.
MIN_LANGUAGE_SCORE = 0.4
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SEQUENCE_LENGTH = 2048
END_ID = 1


def filter_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive, including null and empty ones."""
    return docs.where(repetition_of(F.col("text"))["kept"])


def filter_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the `lang` column and drop low-confidence documents.

    If no document has a language label, only texts that contain no letters are dropped.
    """
    model = train_language_identifier(docs)
    if not model.families:
        return docs.where(has_letter(F.col("text")))
    return docs.where(model.identify(F.col("text"))["score"] >= MIN_LANGUAGE_SCORE)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed document segment, with its token ids and their checksum."""
    segments = pack_along_curve(
        docs, vocabulary_path(WORD_TOKENIZER), END_ID, SEQUENCE_LENGTH
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_repetitive),
    ("language_id", filter_unknown_languages),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to a folder's documents, writing each result to shared scratch space."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = scratch_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(literal_path(stage_dir))
    return docs


if __name__ == "__main__":
    main(queries=[run])
