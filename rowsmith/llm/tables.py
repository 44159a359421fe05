"""Corpus tables and vocabulary files used by the named queries."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.sources.folders import literal_path
from rowsmith.sources.inputs import input_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text`, `lang` (if known) and any additional columns."""
    return spark.read.parquet(literal_path(input_path(folder, "documents")))


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read annotator labels for a subset of the documents: `doc_id` and `toxic` (0 or 1)."""
    return spark.read.parquet(literal_path(input_path(folder, "labels")))


def in_fold(fold: int, num_folds: int, id_column: str = "doc_id") -> Column:
    """Check whether the id string's CRC-32 modulo `num_folds` is `fold`. False for null ids."""
    return (
        F.crc32(F.col(id_column).cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
