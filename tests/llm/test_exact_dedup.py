"""Test that streaming deduplication matches batch SQL across restarts, failures and hash collisions."""

from pyspark.errors import StreamingQueryException

from rowsmith.llm.exact_dedup import ExactDeduplicator
from rowsmith.llm.locators import AppendOnlyParquetTable
from rowsmith.llm.queries import exact_duplicate_groups
from rowsmith.sources.store import Store
from tests.helpers import (
    assert_same_result,
    assert_scalable_plan,
    stopped_before_publishing,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, run_corpus_sql, write_documents


def assert_matches_sql(result, data_dir):
    assert_same_result(
        result.drop("file", "row"), run_corpus_sql(data_dir, "exact_duplicate_groups")
    )


def test_sample_corpus_matches_sql_with_scalable_plan(spark, sample_dir):
    result = exact_duplicate_groups(spark, sample_dir)
    assert_matches_sql(result, sample_dir)
    assert_scalable_plan(result)


def test_handles_edge_case_texts_with_null_and_duplicate_ids(spark, tmp_path):
    case_variants = [
        (4, "ONE"),
        (4, "ONE"),
        (20, "É"),
        (21, "é"),
        (22, "Éa"),
        (-5, "ÉA"),
    ]
    null_id_rows = [(None, "one"), (None, "x"), (None, "X"), (None, "y")]
    data_dir = write_documents(
        tmp_path, [*enumerate(EDGE_CASE_TEXTS), *case_variants, *null_id_rows]
    )
    assert_matches_sql(exact_duplicate_groups(spark, data_dir), data_dir)


def test_handles_late_duplicates_and_hash_collisions_after_failure(spark, tmp_path):
    def append_and_reopen(day, keys):
        rows = [(key * 7919 % 1000, f"Text {key % 130}") for key in keys]
        write_documents(tmp_path, rows, f"documents.parquet/day={day}/part.parquet")
        table = AppendOnlyParquetTable.at(spark, str(tmp_path / "documents.parquet"))
        return ExactDeduplicator(
            table, Store(spark, str(tmp_path / "the store")), digest_bytes=1
        )

    assert_matches_sql(append_and_reopen(1, range(60)).ingest().verdicts(), tmp_path)
    with stopped_before_publishing(StreamingQueryException):
        append_and_reopen(2, range(60, 140)).ingest()
    assert_matches_sql(
        append_and_reopen(3, range(140, 170)).ingest().verdicts(), tmp_path
    )
    assert list(tmp_path.glob("the store/checkpoints/state/state/**/*.changelog"))


def test_streams_plain_scans_in_place_and_materializes_other_plans(spark, tmp_path):
    write_documents(tmp_path, [(1, "a"), (2, "b")], "table/part.parquet")
    for path in (tmp_path / "table", tmp_path / "table" / "part.parquet"):
        docs = spark.read.parquet(str(path))
        assert AppendOnlyParquetTable.holding(docs).path.endswith(str(path))
    assert (
        AppendOnlyParquetTable.holding(docs.where("doc_id = 2")).read(spark).count()
        == 1
    )
