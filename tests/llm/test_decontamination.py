"""Test that winnowing finds the same matches as a brute-force n-gram comparison."""

import random

from tests.comparing import assert_matches_sql
from tests.llm.made_up import (
    make_documents,
    make_edge_case_documents,
    random_text,
    split_words,
)
from triplake.llm import jobs
from triplake.llm.decontamination import drop_contaminated, find_contamination
from triplake.sources.literals import create_literal_df
from triplake.sql_specs import load_sql_spec


def make_benchmark(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def brute_force_contamination(text, items):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
            if item_words
        ]
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(matched_id) for matched_id in matched_ids - {None}),
    )


def check_against_brute_force(spark):
    rng = random.Random(1)

    def generate_text(num_words):
        # A tiny vocabulary produces many ties, near misses and accidental matches.
        return "".join(rng.choice(["a ", "A, ", "b\n", "é-"]) for _ in range(num_words))

    items = list(enumerate(map(generate_text, (0, 5, 6, 7, 8, 9, 10, 11, 12, 25, 40))))
    items += [
        (11, None),
        (None, "Solo"),
        (3, "two words"),
        items[9],
        (100, items[9][1]),
    ]
    texts = [generate_text(rng.randrange(120)) for _ in range(80)]
    texts += [item_text for _, item_text in items] + [
        "x solo. TWO words",
        "É " * 12,
        "two",
    ]
    rows = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, items)
    ).collect()
    assert len(rows) == len(texts)
    assert 10 < sum(row.contaminated for row in rows) < len(texts) - 5
    for row in rows:
        hit_positions = [
            position for span in row.spans for position in range(span.start, span.end)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_contamination(
            texts[row.doc_id], items
        )
        assert (row.n_hit, row.contaminated) == (
            len(hit_positions),
            bool(hit_positions),
        )


def test_matches_brute_force(spark):
    check_against_brute_force(spark)


def test_matches_brute_force_without_broadcast(spark, nothing_fits_a_broadcast):
    check_against_brute_force(spark)


def test_job_matches_sql_spec(spark, small_data):
    result_df = jobs.benchmark_overlap(spark, small_data)
    assert_matches_sql(result_df, load_sql_spec("benchmark_overlap"), small_data)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    items = [
        (1, random_text(100_000, seed=4)[-50:]),
        (2, random_text(10, seed=7)),
        (3, random_text(12, seed=8)),
    ]
    clean_df = drop_contaminated(docs, make_benchmark(spark, items))
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 3, 5, 5, 6, 7]


def test_handles_empty_tables(spark):
    assert find_contamination(
        make_documents(spark, []), make_benchmark(spark, [(1, "a")])
    ).isEmpty()
    (row,) = find_contamination(
        make_documents(spark, ["a b"]), make_benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids) == (2, 0, [])
