"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from triplake.llm import corpus
from triplake.llm.words import (
    lengths_to_offsets,
    to_list_array,
    map_texts,
    to_binary_array,
    to_utf8_buffer,
)

# Larger chunks have a higher share of repeated words, which are encoded only once.
_CHUNK_BYTES = 16 * 2**20
_WORDS_PER_CALL = 200
# A Python worker clears its word cache when it exceeds this size (about two million words).
_CACHE_BYTES = 32 * 2**20


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_seq_length: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id`` and split only if over ``max_seq_length`` tokens.

    Returns one row per piece, with ``doc_id``, ``piece`` (zero-based index), ``start`` (token
    offset in the document), ``length`` and ``ids`` (packed little-endian uint32). Every piece
    except the first is full. An empty text yields only the EOS token, and duplicate rows each get
    their own pieces.

    ``tokenizer_file`` is a JSON file in the ``tokenizers`` library format. It is read on the
    driver and broadcast, so executors do not need a local copy.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_cls = (
        _WordEncoder if _is_plain_byte_level_bpe(json.loads(definition)) else _Encoder
    )
    # Workers reuse a broadcast value across tasks, so an encoder cached in it is reused too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        if "encoder" not in broadcast_state.value:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast_state.value["encoder"] = encoder_cls(
                broadcast_state.value["definition"]
            )
        ids, offsets = broadcast_state.value["encoder"].encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_token_id).astype("<u4", copy=False)

        num_full_pieces, remainder = np.divmod(np.diff(offsets), max_seq_length)
        row_indices = np.repeat(np.arange(batch.num_rows), num_full_pieces + 1)
        piece_indices = (
            np.arange(len(row_indices))
            - lengths_to_offsets(num_full_pieces + 1)[row_indices]
        )
        ends = remainder[row_indices] + 1 + piece_indices * max_seq_length
        lengths = np.minimum(ends, max_seq_length)
        packed_ids = to_binary_array(ids, 4 * lengths_to_offsets(lengths)).cast(
            pa.binary()
        )
        return [
            batch["doc_id"].take(row_indices),
            piece_indices.astype(np.int32),
            ends - lengths,
            lengths,
            packed_ids,
        ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(
        docs.select(corpus.doc_id(), corpus.text()),
        tokenize_batch,
        schema,
        _CHUNK_BYTES,
    )


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Return whether this is plain byte-level BPE, whose tokens match the input byte for byte."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] for token in definition["added_tokens"]
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )


class _Encoder:
    """Encodes texts into a flat array of token ids and each text's offsets into that array."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        encoded = [
            np.array(encode([text])[0].ids, np.uint32) for text in texts.to_pylist()
        ]
        ids = np.concatenate([np.zeros(0, np.uint32), *encoded])
        return ids, lengths_to_offsets(list(map(len, encoded)))


class _WordEncoder(_Encoder):
    """Caching encoder for byte-level BPE: gives the same ids, encoding each distinct word once."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        self.added = {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        id_to_token = {
            i: token for token, i in self.tokenizer.get_vocab().items()
        } | self.added
        self.token_bytes = np.array(
            [len(id_to_token.get(i, "")) for i in range(max(id_to_token) + 1)]
        )
        self.words = pa.array([], pa.large_binary())
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_utf8_buffer(texts)
        word_offsets = self._cuts(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        if self.words.nbytes > _CACHE_BYTES:
            self.words, self.ids = self.words[:0], self.ids[:0]
        cache_indices = np.array(
            pc.index_in(words.dictionary, self.words).fill_null(-1)
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self.words) + np.arange(len(cache_misses))
        self._learn(words.dictionary.take(cache_misses))

        ids_by_word = self.ids.take(cache_indices).take(words.indices)
        token_offsets = ids_by_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return ids_by_word.values.to_numpy(), token_offsets

    def _learn(self, new_words: pa.Array) -> None:
        """Encode and cache words in concatenated batches, split where two words could merge."""
        data, offsets = to_utf8_buffer(new_words.cast(pa.large_string()))
        is_batch_boundary = ~_token_starts(data, offsets)[offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        ids, _ = super().encode(
            to_binary_array(data, offsets[is_batch_boundary]).cast(pa.large_string())
        )
        ids_by_word = to_list_array(
            np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets), ids
        )
        self.words = pa.concat_arrays([self.words, new_words])
        self.ids = pa.concat_arrays([self.ids, ids_by_word])

    def _cuts(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return the word boundary offsets. A text containing an added token is not split."""
        is_boundary = _token_starts(data, offsets)
        byte_values = np.frombuffer(data, np.uint8)
        # A newline also starts a token if it follows a visible ASCII character.
        newlines = np.flatnonzero(byte_values[1:] == ord("\n")) + 1
        is_boundary[newlines] = (byte_values[newlines - 1] > ord(" ")) & (
            byte_values[newlines - 1] < 0x7F
        )
        # So does a period or comma that follows a lowercase ASCII letter.
        punctuation = (
            np.flatnonzero(
                (byte_values[1:] == ord(".")) | (byte_values[1:] == ord(","))
            )
            + 1
        )
        is_boundary[punctuation] = (byte_values[punctuation - 1] >= ord("a")) & (
            byte_values[punctuation - 1] <= ord("z")
        )
        for token in (token for token in self.added.values() if token in data):
            for start, end in pairwise(offsets):
                if data.find(token, start, end) >= 0:
                    is_boundary[start:end] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)


def _token_starts(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level regex starts a token, whatever precedes them.

    These are the spaces followed by a visible character within the same ``offsets`` segment.
    """
    # Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
    whitespace_lead_bytes = (0xC2, 0xE1, 0xE2, 0xE3)
    is_visible = bytes(
        byte > ord(" ") and byte not in whitespace_lead_bytes for byte in range(256)
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_space = np.frombuffer(data, np.uint8)[:-1] == ord(" ")
    is_start[: len(is_space)] = (
        is_space & np.frombuffer(data.translate(is_visible), bool)[1:]
    )
    is_start[offsets - 1] = False
    return is_start
