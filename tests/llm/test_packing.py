"""Test that token IDs match the tokenizer and that sequence packing is valid and near-optimal."""

import json
import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.made_up import make_documents, make_edge_case_documents
from triplake.llm import jobs
from triplake.llm.packing import assemble_sequences, pack
from triplake.llm.tokenizing import token_pieces
from triplake.session import scoped_settings
from triplake.sources.dataset import read_table
from triplake.sources.literals import create_literal_df


def vocabulary(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def write_whitespace_tokenizer(output_dir):
    """Write the byte-level tokenizer with synthetic whitespace merges and return its path."""
    config = json.loads(Tokenizer.from_file(vocabulary()).to_str())
    for pair in (["Ġ", "Ġ"], ["Ċ", "Ġ"], ["Ġ", "Ċ"]):
        config["model"]["vocab"]["".join(pair)] = len(config["model"]["vocab"])
        config["model"]["merges"].append(pair)
    (output_dir / "spaces.json").write_text(json.dumps(config))
    return str(output_dir / "spaces.json")


def encode_texts(texts, tokenizer_path=None):
    tokenizer = Tokenizer.from_file(tokenizer_path or vocabulary())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def count_valid_sequences(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", None])
def test_concatenated_chunks_match_tokenizer_ids(spark, tmp_path, name):
    tokenizer_path = vocabulary(name) if name else write_whitespace_tokenizer(tmp_path)
    rng = random.Random(1)
    fragments = [
        *"  \n\n\t\r.,'ab1é\xa0\u2003\u3000\x85\x1c漢\U0001f600",
        "'s",
        "word",
        " the",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)]
    texts += [None, "", "one <|endoftext|> two, three  <|endoftext|>"]
    token_ids_by_doc = defaultdict(list)
    for row in sorted(
        token_pieces(make_documents(spark, texts), tokenizer_path, 8).collect()
    ):
        assert row.start == len(token_ids_by_doc[row.doc_id]) and 4 * row.length == len(
            row.ids
        )
        assert row.length == 8 or (row.piece == 0 and 0 < row.length < 8)
        token_ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert list(token_ids_by_doc.values()) == encode_texts(texts, tokenizer_path)


@pytest.mark.parametrize(
    "lengths",
    [
        random.Random(1).choices(range(1, 101), k=3000),
        [51] * 20 + [1] * 3000,
        [34] * 101 + [33] * 50 + [100, 100],
    ],
    ids=["even", "crumbs", "ties"],
)
def test_sequence_count_is_close_to_best_fit_decreasing(spark, lengths):
    chunks_df = create_literal_df(
        spark, [(n, 0, 7) for n in lengths], "length int, size int, offset int"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = pack(chunks_df, 100).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert (
        count_valid_sequences(rows, 100) <= 1.01 * best_fit_decreasing(lengths, 100) + 1
    )


def test_job_packs_every_token(spark, small_data):
    docs = read_table(spark, small_data, "documents").collect()
    token_ids_by_doc = dict(
        zip(
            (row.doc_id for row in docs),
            encode_texts(row.text for row in docs),
            strict=True,
        )
    )
    rows = jobs.packed_documents(spark, small_data).collect()
    for row in rows:
        expected_ids = np.array(
            token_ids_by_doc[row.doc_id][row.start :][: row.length], "<u4"
        )
        assert row.ids_crc32 == zlib.crc32(expected_ids)
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(row.length for row in rows) == total_tokens
    assert count_valid_sequences(rows, 2048) <= total_tokens / 2048 + 2


def test_assembled_sequences_preserve_tokens_of_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    sequences = assemble_sequences(token_pieces(docs, vocabulary())).collect()
    assert all(len(row.ids) == 4 * sum(row.lengths) <= 4 * 2048 for row in sequences)
    packed_ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4")
    expected = encode_texts(row.text for row in docs.collect())
    assert Counter(packed_ids.tolist()) == Counter(
        token_id for ids in expected for token_id in ids
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert jobs.sequence_layout(make_documents(spark, [])).isEmpty()
    assert token_pieces(
        make_documents(spark, [None]), vocabulary()
    ).first().ids == bytes(4)
    for length in (None, 0, 9):
        with pytest.raises(ValueError, match="from 1 to 8"):
            pack(create_literal_df(spark, [(length,)], "length int"), 8)
