"""Test exact deduplication within a batch, across batches and across sessions."""

from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.made_up import make_documents, make_edge_case_documents
from tests.made_up import get_physical_plan
from triplake.llm import jobs
from triplake.llm.digest_index import DigestIndex
from triplake.sources.literals import create_literal_df
from triplake.sql_specs import load_sql_spec


def add_and_get_decisions(index, docs):
    return index.add(docs).select("doc_id", "keep_id", "group_size", "kept")


def test_job_matches_sql_spec(spark, medium_data):
    result_df = jobs.exact_duplicates(spark, medium_data)
    assert_matches_sql(result_df, load_sql_spec("exact_duplicates"), medium_data)


def test_index_persists_after_drop_table_and_replay_is_idempotent(spark, namespace):
    table_name = f"{namespace}.digests"
    first_batch = make_documents(spark, ["ab", "a\v\fb", "a\r\nb", "AB", "a\xa0b"])
    expected = [
        (0, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
    ]
    assert_rows(
        add_and_get_decisions(DigestIndex(spark, table_name, buckets=3), first_batch),
        expected,
    )

    spark.sql(f"DROP TABLE {table_name}")
    index = DigestIndex(spark, table_name, buckets=5)
    second_batch = make_documents(spark, [(-1, "a     b"), (8, "new"), (9, "new")])
    expected = [(-1, 1, 1, False), (8, 8, 2, True), (9, 8, 2, False)]
    for _ in range(2):
        assert_rows(add_and_get_decisions(index, second_batch), expected)
    assert (index.buckets, index.entries().count()) == (3, 4)

    plan = get_physical_plan(
        index.unseen(create_literal_df(spark, [(b"a",), (b"b",)], "digest binary"))
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("hashpartitioning") == 1


def test_handles_edge_case_rows_and_empty_batch(spark, namespace):
    index = DigestIndex(spark, f"{namespace}.digests")
    docs = make_edge_case_documents(spark)
    assert index.add(make_documents(spark, [])).isEmpty()
    deduplicated_df = index.deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id"), [(3,), (4,), (5,), (6,), (6,), (7,), (None,)]
    )
