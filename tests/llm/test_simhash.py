"""Test SimHash fingerprints, edges and connected components against brute-force references."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.comparing import assert_rows
from tests.llm.made_up import (
    ascii_lower,
    make_documents,
    reference_components,
    make_edge_case_documents,
    random_text,
)
from tests.measuring import measured
from triplake.llm import jobs, simhash
from triplake.llm.components import component_roots
from triplake.session import scoped_settings
from triplake.sources.dataset import read_table
from triplake.sources.literals import create_literal_df


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_near_duplicate_groups_match_brute_force(spark, small_data, tmp_path):
    texts = [row.text for row in read_table(spark, small_data, "documents").collect()]
    texts += [
        f"{text} {random_text(num_words, seed=1)}"
        for text in texts[:40]
        for num_words in (1, 3, 9, 20)
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    roots = reference_components(fingerprints, near_pairs)
    assert any(fingerprints[a] != fingerprints[b] for a, b in near_pairs)
    result_df = jobs.near_duplicate_groups(spark, str(tmp_path)).drop("component_size")
    assert_rows(
        result_df,
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", root, doc_id == root)
            for doc_id, root in roots.items()
        ],
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_meet_in_the_middle_search_preserves_components(spark, radius):
    rng, fingerprints = random.Random(radius), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]:
        for num_flips in (0, radius, radius + 1, rng.randrange(6)):
            fingerprints.add(
                (centre ^ sum(1 << bit for bit in rng.sample(range(64), num_flips)))
                - 2**63
            )
    fingerprints_df = create_literal_df(
        spark, [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = simhash.find_near_duplicate_edges(fingerprints_df, radius).collect()
    near_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]
    assert all(hamming_distance(*edge) <= radius for edge in edges)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, near_pairs
    )


def test_isolated_fingerprints_emit_no_variants(spark):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) - 2**63 for _ in range(2000)]
    near_pairs = [
        (fp, fp ^ sum(1 << bit for bit in rng.sample(range(63), 3)))
        for fp in fingerprints[:20]
    ]
    fingerprints += [neighbour for _, neighbour in near_pairs]
    fingerprints_df = create_literal_df(
        spark, [(fp,) for fp in fingerprints], "fingerprint long"
    )
    with measured(spark) as metrics:
        assert_rows(
            simhash.find_near_duplicate_edges(fingerprints_df),
            [(max(pair), min(pair)) for pair in near_pairs],
        )
    assert 0 < metrics.rows_shuffled < 50 * len(fingerprints)


@pytest.mark.parametrize("count", [0, 10**4, 10**6, 10**8, 10**10])
def test_block_masks_cover_all_three_bit_combinations(count):
    masks = simhash._block_masks(count, max_distance=3, variants_each=600)
    bit_patterns = map(sum, combinations([1 << bit for bit in range(64)], 3))
    assert all(
        any(pattern & mask == pattern for mask in masks) for pattern in bit_patterns
    )


def test_null_and_duplicate_fingerprints_add_no_edges(spark):
    rows = [(None,), (None,), (-1,), (-1,), (0,), (0,), (7,)]
    assert_rows(
        simhash.find_near_duplicate_edges(
            create_literal_df(spark, rows, "fingerprint long")
        ),
        [(7, 0)],
    )


def test_components_of_path_and_star_graphs_across_partitions(spark):
    nodes = random.Random(1).sample(range(-500, 500), 600)
    edges = [
        *zip(nodes[:299], nodes[1:300], strict=True),
        *((n, nodes[-1]) for n in nodes[300:]),
    ]
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        roots_df = component_roots(
            create_literal_df(spark, edges * 2, "a long, b long")
        )
    expected = reference_components(nodes, edges)
    assert_rows(
        roots_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_fingerprints_of_edge_case_texts_match_reference(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\ttwo",
        "a b c d",
        "É İ ß \U0001f600 x",
        "a " * 50,
    ]
    rows = simhash.compute_fingerprints(make_documents(spark, texts)).collect()
    actual = {row.doc_id: row.fingerprint % 2**64 for row in rows}
    assert actual == dict(enumerate(map(fingerprint, texts)))


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id"), [(1,), (4,), (5,), (6,), (6,), (7,), (None,)]
    )
    assert simhash.find_near_duplicates(make_documents(spark, [])).isEmpty()
