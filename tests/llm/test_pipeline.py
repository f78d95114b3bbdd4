"""Test that each pipeline stage removes exactly the documents it targets."""

import pytest

import corpus_pipeline
from tests.llm.made_up import make_documents, make_edge_case_documents, random_text
from triplake.sources.dataset import read_table
from triplake.sources.literals import create_literal_df
from triplake.storage.scratch import materialize

QUESTION = random_text(20, seed=999)


def write_data_dir(spark, data_dir, docs, labels):
    tables = {
        "documents": docs,
        "labels": create_literal_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_literal_df(
            spark, [(0, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    texts = {n: random_text(150, seed=n) for n in range(60)}
    texts |= {
        n: random_text(150, seed=n).upper().replace(" ", "!! ") for n in range(60, 90)
    }
    texts[100] = texts[1].replace(" ", "  ", 1)
    texts[101] = texts[2].capitalize()
    texts[102] = f"{random_text(130, seed=102)} {QUESTION}"
    labels = [(n, int(n < 60)) for n in range(0, 90, 2)]
    data_dir = write_data_dir(
        spark, tmp_path, make_documents(spark, texts.items()), labels
    )

    docs, remaining_ids = read_table(spark, data_dir, "documents"), set(texts)
    input_dtypes = docs.dtypes
    removed_ids_by_stage = [range(60, 90), [1], [101], [102], []]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, removed_ids_by_stage, strict=True
    ):
        assert docs.dtypes == input_dtypes
        docs, remaining_ids = materialize(
            stage(spark, docs, data_dir)
        ), remaining_ids - set(removed_ids)
        assert sorted(row.doc_id for row in docs.collect()) == sorted(
            remaining_ids
        ), name


@pytest.mark.parametrize("rows, left", [(10, {3, 4, 5, 6, 7, None}), (0, set())])
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows, left):
    data_dir = write_data_dir(
        spark, tmp_path, make_edge_case_documents(spark).limit(rows), []
    )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    } == left
