"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from dockcast.llm.batches import hash_texts, slice_by_text_size, utf8_bytes
from dockcast.llm.corpus import prepare_document_texts

PIECES = "doc_id long, piece int, start long, length long, ids binary"

# A worker clears its cache of encoded words once it exceeds this size.
REMEMBERED_WORDS = 1_000_000
WORDS_PER_CALL = 256

# Words that match this pattern can be concatenated without changing their tokenization.
_CLOSED_WORD = r"(?s)^[ \n]\pL(.*[\pL\pN\pP\pS])?$"


def default_tokenizer_path() -> str:
    """Return the path of the 50k byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Pass a tokenizer file, or name the folder that holds it in TOKENIZER_DIR"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_into_pieces(
    docs: DataFrame, capacity: int, tokenizer_path: str | None = None, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of at most ``capacity`` ids.

    Only longer documents are split, and only their first piece may be short. ``start`` is the
    piece's token offset in the document, and ``ids`` holds its token ids as little-endian uint32
    values. A null or empty text yields one piece containing only ``end_id``. The tokenizer file is
    read on the driver and broadcast to the executors.
    """
    definition = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    encode_per_word = _supports_per_word_encoding(json.loads(definition))
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Workers reuse broadcast values across tasks, so an encoder stored there keeps its cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = _Encoder(tokenizer_bc.value["definition"])
        encoder = tokenizer_bc.value["encoder"]
        encode = encoder.by_word if encode_per_word else encoder.whole
        for batch in slice_by_text_size(batches):
            ids, offsets = encode(batch["text"])
            yield _build_piece_batch(
                batch["doc_id"], np.insert(ids, offsets[1:], end_id), offsets, capacity
            )

    return prepare_document_texts(docs).mapInArrow(tokenize_partition, PIECES)


def _supports_per_word_encoding(definition: dict) -> bool:
    """Return whether words encode independently of context and tokens map directly to bytes."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )


def _build_byte_boundary_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that the byte-level pre-tokenizer always splits."""
    letters = list(string.ascii_letters.encode())
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[0x21:0x7F, list(b" \n")] = True
    is_boundary[np.ix_(letters, list(b".,;:!?"))] = True
    return is_boundary


class _Encoder:
    """Tokenizer wrapper with a word cache.

    ``whole`` and ``by_word`` both return the concatenated token ids and each text's offsets.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._separates = _build_byte_boundary_table().ravel()
        self._forget()

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids(text) for text in texts.to_pylist()]
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        return ids, np.cumsum([0, *map(len, encoded)])

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the same ids as ``whole``, tokenizing each distinct word only once."""
        data, offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separates[data[:-1].astype(np.uint16) << 8 | data[1:]]
        # A word also begins at the space before a letter, whatever precedes it.
        is_boundary[:-2] |= (data[:-1] == 0x20) & ((data[1:] | 0x20) - ord("a") < 26)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        encoded = self._look_up(words)
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[boundaries.searchsorted(offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        """Return each word's token ids from a direct-mapped cache, encoding any misses.

        Each slot holds the row index of the last word that hashed to it.
        """
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        dict_encoded = words.dictionary_encode()
        slots = hash_texts(dict_encoded.dictionary) % len(self._rows)
        rows = self._rows[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(rows), dict_encoded.dictionary)
        )
        rows[misses] = len(self._words) + np.arange(len(misses))
        new_words = dict_encoded.dictionary.take(misses)
        self._word_ids = pa.concat_arrays([self._word_ids, self._encode_new(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        self._rows[slots[misses]] = rows[misses]
        return self._word_ids.take(rows).take(dict_encoded.indices)

    def _encode_new(self, words: pa.Array) -> pa.LargeListArray:
        """Encode uncached words, batching those that are safe to concatenate.

        Byte offsets are used to split the batched token ids back into words.
        """
        is_batchable = pc.match_substring_regex(words, _CLOSED_WORD).to_numpy(
            zero_copy_only=False
        )
        data, offsets = utf8_bytes(words.filter(is_batchable))
        chunks = np.split(data, offsets[WORDS_PER_CALL::WORDS_PER_CALL])
        ids = np.concatenate(
            [np.array(self._ids(c.tobytes().decode()), np.uint32) for c in chunks]
        )
        starts = np.cumsum(self._token_bytes[ids]).searchsorted(offsets, side="right")
        unbatched_ids, unbatched_starts = self.whole(words.filter(~is_batchable))
        encoded = pa.concat_arrays(
            [
                pa.LargeListArray.from_arrays(starts, ids),
                pa.LargeListArray.from_arrays(unbatched_starts, unbatched_ids),
            ]
        )
        return encoded.take(np.argsort(np.argsort(~is_batchable, kind="stable")))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _forget(self) -> None:
        self._rows = np.zeros(4 * REMEMBERED_WORDS, np.int32)
        self._words = pa.array([""], pa.large_string())
        self._word_ids = pa.array([[]], pa.large_list(pa.uint32()))


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Build a batch with one row per piece. ``ids`` includes the end ids; ``offsets`` does not."""
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    byte_offsets = np.cumsum([0, *(4 * (ends - starts))], dtype=np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )
