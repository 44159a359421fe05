"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Sequence
from importlib import resources
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

SYLLABLES = ("th", "er", "an", "in", "on", "re", "ed", "ly", "sh")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One",
    "  two  words ",
    "a\u00a0b\u2003c \x1f \x00 \x01 d\x01e",
    "Ünï ünï İstanbul ΣΑΣ cafe\u0301 ﬁ ① 漢字かな 🔑🔑",
    "<s> </s> <unk> <0x41> <|endoftext|> x<|startoftext|>y ▁ a▁b ▁▁",
    "line\r\nline\r\n\n\nline\n \n \nline",
    "# * $ % & | < > it's 12,345.67",
    " " * 70 + "a" * 300 + "=" * 100,
]


def generate_text(
    num_words: int, seed: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate lines of random words with very few repeated phrases."""
    rng = Random(seed)
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 5)))
        + rng.choice(" " * 11 + "\n")
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its `doc_id`."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts)).coalesce(2)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal and output columns."""
    names = (
        "id result fields row file record base mask marked rank label order training toxic score "
        "kept fingerprint component_id digest ids start length offset n_tokens license _metadata"
    )
    return docs.select(
        "*", *(F.lit("clash").alias(name) for name in [*names.split(), "a.b c"])
    )


def collect_sorted_by_doc_id(result: DataFrame) -> list[Row]:
    return sorted(result.collect(), key=lambda row: row.doc_id)


def read_documents(data_dir: str) -> dict[int, dict]:
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


def write_documents(
    data_dir: Path, rows: Iterable[tuple], relative_path: str = "documents.parquet"
) -> str:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    (data_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, data_dir / relative_path)
    return str(data_dir)


def run_corpus_sql(data_dir: str, query_name: str) -> pa.Table:
    statement = (
        resources.files("rowsmith.llm").joinpath(f"sql/{query_name}.sql").read_text()
    )
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        return conn.sql(statement).to_arrow_table()
