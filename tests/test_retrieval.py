"""Tests for embedding, vector search and chat. Notes, questions and model responses are synthetic."""

import hashlib
import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, lit

from tests.comparing import assert_rows, connect_duckdb
from tests.made_up import get_physical_plan
from triplake.operators import nearest
from triplake.plans.retrieval import chat, embedders, jobs, offline_models, store
from triplake.plans.retrieval.embedders import make_model_embedder, word_counts
from triplake.plans.retrieval.index import NoteIndex
from triplake.plans.retrieval.retries import with_retries
from triplake.sources.dataset import read_table
from triplake.sources.literals import create_literal_df
from triplake.sql_specs import load_sql_spec
from triplake.storage.tables import Table

QUESTION_SCHEMA = "question_id bigint, system_message string, prompt string"


def make_notes(spark, *texts):
    return create_literal_df(spark, enumerate(texts), "note_id bigint, text string")


def embed_texts(spark, embedder, *texts):
    return [
        row[0]
        for row in make_notes(spark, *texts).select(embedder(col("text"))).collect()
    ]


def test_word_counts(spark):
    def compute_expected_vector(text):
        vector = [0] * 256
        for word in re.findall("[A-Za-z0-9]+", text or ""):
            vector[hashlib.md5(word.lower().encode()).digest()[0]] += 1
        return vector

    texts = [
        None,
        "",
        " é ",
        "A a\x1fb_c\x00",
        "Kİx größe😀1",
        "word " * 50_000 + "last",
    ]
    assert embed_texts(spark, word_counts, *texts) == [
        compute_expected_vector(text) for text in texts
    ]


def test_model_embedder_embeds_every_passage_of_long_text(spark):
    def load_model():
        def model(passages):
            if len(passages) > 2 or max(map(len, passages)) > 10:
                raise ValueError("more than the model takes")
            return [
                [text.count("a") / len(text), text.count("z") / len(text)]
                for text in passages
            ]

        return model

    embedder = make_model_embedder(load_model, passage_chars=10, batch_size=2)
    vectors = embed_texts(spark, embedder, "aaa " * 10 + "z" * 40, None, " \n ", "b")
    assert vectors == [pytest.approx([0.6, 0.8]), None, None, [0, 0]]


def test_ingest_is_idempotent_and_overwrites_only_when_drop_is_true(spark, namespace):
    table = Table(spark, f"{namespace}.store")
    store.ingest(make_notes(spark, "one"), table, drop=False)
    for _ in range(2):
        store.ingest(make_notes(spark, "one", "two"), table, drop=False)
        assert_rows(table.read().select("text"), [("one",), ("two",)])
    store.ingest(make_notes(spark, "three"), table)
    assert_rows(table.read().select("text"), [("three",)])


def test_search_requires_matching_embedder_and_does_not_modify_store(
    spark, awkward, namespace
):
    def letter_counts():
        return lambda passages: [
            [text.count("a") + 1, text.count("b")] for text in passages
        ]

    options = {"load_model": letter_counts, "namespace": namespace}
    embeddings_df = jobs.model_note_embeddings(spark, awkward, **options)
    table = store.get_store_table(spark, namespace, make_model_embedder(letter_counts))
    vectors = dict(embeddings_df.drop("url").collect())
    initial_files = table.read().inputFiles()
    questions_df = read_table(spark, awkward, "questions")
    prompts = dict(questions_df.select("question_id", "prompt").collect())

    hits = jobs.model_note_search(spark, awkward, limit=1, **options).collect()
    assert len(hits) == sum(bool((prompt or "").strip()) for prompt in prompts.values())
    for hit in hits:
        (query_vector,) = letter_counts()([prompts[hit.question_id]])
        max_dot_product = max(
            math.sumprod(query_vector, vector) for vector in vectors.values() if vector
        )
        assert hit.score == pytest.approx(max_dot_product / math.hypot(*query_vector))

    grounded_df = jobs.grounded_prompts(
        spark, awkward, embedding=letter_counts, namespace=namespace
    )
    nearest_notes_df = grounded_df.selectExpr(
        "question_id", "get(note_ids, 0)"
    ).dropna()
    assert_rows(nearest_notes_df, [(hit.question_id, hit.note_id) for hit in hits])
    jobs.grounded_prompts(spark, awkward, namespace=namespace)
    assert table.read().inputFiles() == initial_files
    with pytest.raises(ValueError, match="filled by letter_counts"):
        store.search(table.read(), questions_df, 1)


@pytest.mark.parametrize("query_block", [100, 4], ids=["one block", "tiles"])
def test_nearest_neighbors_match_brute_force_search(spark, monkeypatch, query_block):
    def cosine_similarity(a, b):
        return (
            math.sumprod(a, b) / (math.hypot(*a) * math.hypot(*b) or 1)
            if a and b
            else 0
        )

    def make_vectors(count):
        random_vectors = [
            [rng.choice([-1, 0, 0, 1, 2]) for _ in range(3)] for _ in range(count)
        ]
        return list(enumerate([*random_vectors, None, [0, 0, 0]]))

    rng = random.Random(6)
    items = make_vectors(300)
    queries = make_vectors(10)
    expected = []
    for query_id, query in queries:
        scored = [(item_id, cosine_similarity(query, item)) for item_id, item in items]
        top_hits = sorted(scored, key=lambda hit: (-round(hit[1], 9), hit[0]))[:5]
        expected += [
            (query_id, rank, *hit) for rank, hit in enumerate(top_hits, 1) if hit[1] > 0
        ]

    monkeypatch.setattr(nearest, "_SHARD_ITEMS", 100)
    monkeypatch.setattr(nearest, "_PRODUCT_ITEMS", 16)
    hits_df = nearest.find_nearest_neighbors(
        create_literal_df(
            spark, rng.sample(items, len(items)), "item_id bigint, vector array<int>"
        ),
        create_literal_df(spark, queries, "query_id bigint, vector array<int>"),
        5,
        query_block,
    )
    assert not re.search(
        "NestedLoop|Cartesian|SortMergeJoin", get_physical_plan(hits_df)
    )
    assert_rows(hits_df, expected)


def test_word_count_working_memory_does_not_scale_with_batch_size():
    def measure_working_memory(copies):
        texts = pa.array(["ab cd " * 2000, None, "", "Ab"] * copies)
        tracemalloc.start()
        try:
            vectors = embedders._count_words(texts)
            peak_bytes = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        assert list(map(sum, vectors.to_pylist())) == [4000, 0, 0, 1] * copies
        return peak_bytes - vectors.nbytes

    baseline_bytes = measure_working_memory(100)
    assert measure_working_memory(1000) < 1.5 * baseline_bytes


@pytest.mark.parametrize("drop", [True, False])
def test_embedder_batch_size_does_not_scale_with_table_size(spark, namespace, drop):
    def batch_sizes(texts: pa.Array) -> pa.Array:
        return pa.array([[len(texts)]] * len(texts), pa.list_(pa.int32()))

    embedder = embedders.Embedder("batch_sizes", arrow_udf(batch_sizes, "array<int>"))
    table = store.get_store_table(spark, namespace, embedder)

    def measure_max_batch_size(row_count):
        ids_df = spark.range(row_count, numPartitions=1).toDF("note_id")
        notes_df = ids_df.withColumn("text", concat("note_id", lit(" ab cd" * 1000)))
        store.ingest(notes_df, table, embedder, drop=drop)
        assert table.read().count() == row_count
        return table.read().agg(F.max(col("vector")[0])).first()[0]

    baseline_size = measure_max_batch_size(500)
    assert measure_max_batch_size(5000) < 1.1 * baseline_size


def test_index_achieves_high_recall_while_scanning_fraction_of_store(
    spark, large_data, namespace
):
    exact_scores = defaultdict(dict)
    with connect_duckdb(large_data) as db:
        for question, note, score in db.sql(
            load_sql_spec("question_note_scores")
        ).fetchall():
            exact_scores[question][note] = score
    top_scores = {
        question: sorted(scores.values())[-10:]
        for question, scores in exact_scores.items()
    }

    hits = jobs.retrieve_notes_approx(
        spark, large_data, probes=12, namespace=namespace
    ).collect()
    assert len({hit[:2] for hit in hits}) == len(hits) <= 10 * len(top_scores)
    assert all(
        score == pytest.approx(exact_scores[question][note])
        for question, note, score in hits
    )
    true_positives = sum(
        score >= top_scores[question][0] - 1e-6 for question, _, score in hits
    )
    assert true_positives >= 0.9 * sum(map(len, top_scores.values()))

    index = NoteIndex(spark, f"{namespace}.note_embeddings_word_counts_index")
    questions_df = read_table(spark, large_data, "questions")
    cell_sizes = Counter(
        row.cell for row in index.vectors.read().select("cell").collect()
    )
    for probe_row in index.probe(questions_df, probes=12).collect():
        assert (
            sum(cell_sizes[cell] for cell in probe_row.cells) < cell_sizes.total() / 3
        )

    initial_files = sorted(index.vectors.read().inputFiles())
    top1_hits = jobs.retrieve_notes_approx(
        spark, large_data, limit=1, namespace=namespace
    ).collect()
    assert sum(
        hit.score >= top_scores[hit.question_id][-1] - 1e-6 for hit in top1_hits
    ) >= 0.9 * len(top_scores)
    assert sorted(index.vectors.read().inputFiles()) == initial_files
    single_hit_df = index.search(
        questions_df.filter(col("question_id") == min(top_scores)), limit=1
    )
    partitions_scanned = (
        re.search(r"PartitionFilters: \[(.*)\]", get_physical_plan(single_hit_df))[
            1
        ].count(",")
        + 1
    )
    assert partitions_scanned < len(index.vectors.partitions())


def test_tiled_search_restricts_queries_to_their_probed_cells(spark):
    items_df = spark.range(90).selectExpr(
        "id item_id", "array(1, id) vector", "int(id % 3) cell"
    )
    queries_df = spark.range(9).selectExpr(
        "id query_id", "array(1, 0) vector", "array(int(id)) cells"
    )
    hits_df = nearest.find_nearest_neighbors(items_df, queries_df, 1, query_block=2)
    assert_rows(hits_df.select("query_id", "item_id"), [(0, 0), (1, 1), (2, 2)])


@pytest.mark.parametrize("texts", [[], [None], ["same"], ["same"] * 9])
def test_index_handles_empty_and_degenerate_stores(spark, namespace, texts):
    table = Table(spark, f"{namespace}.store")
    index = NoteIndex(spark, f"{namespace}.idx")
    store.ingest(make_notes(spark, *texts), table)
    index.build(table.read())
    hits_df = index.search(
        create_literal_df(spark, [(1, None, "same"), (2, None, None)], QUESTION_SCHEMA),
        2,
    )
    assert_rows(
        hits_df,
        [
            (1, note_id + 1, note_id, 1.0)
            for note_id in range(min(texts.count("same"), 2))
        ],
    )


def test_index_stays_in_sync_with_store(spark, namespace, tmp_path):
    questions = [(n, None, word) for n, word in enumerate(["apple", "quince", "zebra"])]

    def ingest_and_search(name, texts, drop):
        data_dir = tmp_path / name
        notes_df = make_notes(spark, *texts).withColumn("url", col("text"))
        notes_df.write.parquet(str(data_dir / "release_notes.parquet"))
        create_literal_df(spark, questions, QUESTION_SCHEMA).write.parquet(
            str(data_dir / "questions.parquet")
        )
        jobs.ingest_note_embeddings(
            spark, str(data_dir), drop=drop, namespace=namespace
        )
        hits_df = jobs.retrieve_notes_approx(spark, str(data_dir), namespace=namespace)
        return sorted(hit[:2] for hit in hits_df.collect())

    index = NoteIndex(spark, f"{namespace}.note_embeddings_word_counts_index")
    initial_texts = ["apple pear", "plum fig"]
    assert ingest_and_search("first", initial_texts, drop=True) == [(0, 0)]
    initial_files = set(index.vectors.read().inputFiles())

    questions[1] = (1, None, "quince fig")
    extended_texts = [*initial_texts, "fig quince", None]
    assert ingest_and_search("grown", extended_texts, drop=False) == [
        (0, 0),
        (1, 1),
        (1, 2),
    ]
    assert initial_files < (extended_files := set(index.vectors.read().inputFiles()))
    index.catch_up(spark.table(f"{namespace}.note_embeddings_word_counts"))
    assert set(index.vectors.read().inputFiles()) == extended_files

    assert ingest_and_search("replaced", ["zebra"], drop=True) == [(2, 0)]


def test_custom_chat_model_receives_full_prompts(spark, namespace):
    def load_model():
        return lambda requests: [f"{len(r.context)}:{r.full_prompt}" for r in requests]

    questions_df = create_literal_df(
        spark, [(1, "S", "Q"), (2, None, "R"), (3, "S", " ")], QUESTION_SCHEMA
    )
    hits_df = create_literal_df(
        spark,
        [(1, 2, 5, "second"), (1, 1, 9, "first")],
        "question_id bigint, rank int, note_id bigint, text string",
    )
    answers_table = Table(spark, f"{namespace}.answers")
    chat.answer(
        chat.assemble_prompts(questions_df, hits_df),
        load_model,
        answers_table,
        clients=2,
    )
    assert_rows(
        answers_table.read().drop("prompt", "model"),
        [(1, [9, 5], "2:S\n\nfirst\n\nsecond\n\nQ"), (2, [], "0:R"), (3, [], None)],
    )


def test_offline_model_quotes_retrieved_notes(spark, small_data):
    texts = dict(
        read_table(spark, small_data, "release_notes")
        .select("note_id", "text")
        .collect()
    )
    rows = jobs.grounded_chat_answers(spark, small_data).collect()
    answered_rows = [
        row for row in rows if row.answer not in (None, offline_models.NO_ANSWER)
    ]
    assert len(rows) == 100 and len(answered_rows) > 50
    for row in answered_rows:
        context = "".join(texts[note_id] for note_id in row.note_ids)
        assert all(sentence in context for sentence in row.answer.split("\n"))


@pytest.mark.parametrize("job", [jobs.plain_chat_answers, jobs.grounded_chat_answers])
def test_chat_jobs_send_full_prompts_to_custom_model(spark, awkward, job):
    def echo():
        return lambda requests: [request.full_prompt for request in requests]

    texts = dict(
        read_table(spark, awkward, "release_notes").select("note_id", "text").collect()
    )
    questions_by_id = {
        row.question_id: row
        for row in read_table(spark, awkward, "questions").collect()
    }
    rows = job(spark, awkward, load_model=echo).collect()
    assert len(rows) == len(questions_by_id) and {row.model for row in rows} == {"echo"}
    for row in rows:
        context = map(texts.get, row.asDict().get("note_ids", []))
        prompt_parts = [
            questions_by_id[row.question_id].system_message,
            *context,
            row.prompt,
        ]
        full_prompt = "\n\n".join(part for part in prompt_parts if part is not None)
        assert row.answer == (full_prompt if (row.prompt or "").strip() else None)


@pytest.mark.parametrize("job", [jobs.plain_chat_answers, jobs.grounded_chat_answers])
def test_default_answers_match_quoting_model_without_model_call(
    spark, small_data, monkeypatch, job
):
    expected = job(spark, small_data, load_model=offline_models.quoting_model).collect()
    monkeypatch.delattr(chat, "answer")
    assert sorted(job(spark, small_data).collect()) == sorted(expected)


def test_model_embeddings_depend_only_on_text(spark, awkward):
    texts = dict(
        read_table(spark, awkward, "release_notes").select("note_id", "text").collect()
    )
    rows = jobs.model_note_embeddings(spark, awkward).collect()
    vectors_by_text = {}
    assert sorted(row.note_id for row in rows) == sorted(texts)
    for note_id, _, vector in rows:
        assert vectors_by_text.setdefault(texts[note_id], vector) == vector
        if (texts[note_id] or "").strip():
            assert math.hypot(*vector) == pytest.approx(1)
        else:
            assert vector is None


def test_model_timeouts_are_retried_up_to_max_attempts():
    def make_flaky_model(failure_count):
        failures = iter(range(failure_count))

        def model(request):
            if next(failures, None) is not None:
                raise TimeoutError
            return request

        return with_retries(model, attempts=3, first_pause=0)

    assert make_flaky_model(2)("reply") == "reply"
    with pytest.raises(TimeoutError):
        make_flaky_model(3)("reply")
