"""Tokenize text into token ids.

Each text's ids are packed into one binary value of little-endian unsigned 32-bit integers, which
is much cheaper to store and shuffle than an array. Use :func:`unpack_token_ids` to unpack it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from tidemark.llm.support.words import (
    byte_class,
    read_uint64,
    splitmix64_mix,
    concat_ranges,
    sizes_to_offsets,
)
from tidemark.llm.support.workers import to_list_array, map_texts

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# UTF-8 leading bytes that never start whitespace. C2 and E1 to E3 can, so they are excluded.
_VISIBLE_BYTE_MASK = np.frombuffer(byte_class(rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]"), bool)
_CACHE_SLOTS = 1 << 22
_CACHE_IDS = 1 << 24
_MAX_CACHED_WORD_BYTES = 23
_WORDS_PER_CALL = 64


class Encoder:
    """Encodes text using a ``tokenizers`` vocabulary file and an end-of-document id.

    The file defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR`` and is only needed on the
    driver. A special token that appears literally in a text is encoded as that token's id.
    """

    def __init__(self, path: str | None = None, end_id: int = 0) -> None:
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
        tokenizer_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self.definition = tokenizer_path.read_text(encoding="utf-8")
        self.end_id = end_id

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "end_id": self.end_id}

    @property
    def id_bytes(self) -> int:
        """The number of bytes (2 or 4) needed to store the largest token id."""
        return (
            2
            if max(self.end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else 4
        )

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each UTF-8 text as packed ids, without truncation, and append ``end_id``."""
        # Added tokens change how surrounding text is split, so these texts bypass the word cache.
        has_added_token = [
            any(token in text for token in self._added_tokens) for text in texts
        ]
        uncached_ids = _pack_ids(
            *_encode_uncached(self._tokenizer, list(compress(texts, has_added_token)))
        )
        cacheable_ids = _pack_ids(
            *self._encode(
                [text for text, bypass in zip(texts, has_added_token) if not bypass]
            )
        )
        packed_end_id = self.end_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
        return [
            next(uncached_ids if bypass else cacheable_ids) + packed_end_id
            for bypass in has_added_token
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _added_tokens(self) -> list[bytes]:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return [token.content.encode() for token in added_tokens]

    @cached_property
    def _encode(self):
        if _supports_word_cache(self._tokenizer):
            return _WordCache(self._tokenizer).encode
        return partial(_encode_uncached, self._tokenizer)


def token_ids(text: Column, encoder: Encoder) -> Column:
    """Return the packed ids of the full text plus ``end_id``. Null text yields only ``end_id``."""
    broadcast_encoder = SparkSession.active().sparkContext.broadcast(encoder)
    return map_texts(partial(_tokenize, encoder=broadcast_encoder), pa.binary(), text)


def unpack_token_ids(ids: Column) -> Column:
    """Unpack token ids into an integer array. Null input yields an empty array."""
    return map_texts(_unpack, pa.list_(pa.int32()), ids)


def _tokenize(texts: Sequence[bytes], encoder: Broadcast) -> list[bytes]:
    return encoder.value.encode(texts)


def _unpack(packed: Sequence[bytes]) -> pa.ListArray:
    offsets = sizes_to_offsets([len(ids) // TOKEN_ID_DTYPE.itemsize for ids in packed])
    return to_list_array(np.frombuffer(b"".join(packed), "<i4"), offsets)


def _pack_ids(ids: np.ndarray, bounds: np.ndarray) -> Iterator[bytes]:
    return (ids[start:stop].tobytes() for start, stop in zip(bounds, bounds[1:]))


def _encode_uncached(
    tokenizer: Tokenizer, texts: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text."""
    decoded = [text.decode(errors="replace") for text in texts]
    encoded = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE), sizes_to_offsets(
        list(map(len, encoded))
    )


def _supports_word_cache(tokenizer: Tokenizer) -> bool:
    """Return whether a space before a visible character starts a new token in every context."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(token.special and " " not in token.content for token in added_tokens)
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
    )


class _WordCache:
    """A per-word token id cache that calls a byte-level tokenizer only on cache misses.

    About 90% of words are repeats, so this is several times faster than tokenizing directly.
    Entries are keyed by the word's bytes, and the cache has a fixed size of under 200 MB.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._clear(_CACHE_IDS)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        texts = [text.decode(errors="replace").encode() for text in texts]
        text_offsets = sizes_to_offsets(list(map(len, texts)))
        if self._used + text_offsets[-1] > len(self._ids):
            self._clear(max(_CACHE_IDS, text_offsets[-1]))
        data = b"".join([*texts, bytes(_MAX_CACHED_WORD_BYTES + 1)])
        word_offsets = self._word_bounds(data, text_offsets)
        starts = word_offsets[:-1]
        sizes = np.diff(word_offsets)
        first_word_indices = np.searchsorted(word_offsets, text_offsets)

        # An entry is a three-integer key (the word's bytes and size) plus the location of its ids.
        keys = [
            read_uint64(data, starts + offset, sizes - offset) for offset in (0, 8, 16)
        ]
        keys[2] |= sizes.view(np.uint64) << np.uint64(56)
        slots = splitmix64_mix(splitmix64_mix(keys[0]) + keys[1] + keys[2]).view(
            np.int64
        ) & (_CACHE_SLOTS - 1)
        entries = self._entries.take(slots, axis=0)
        is_miss = sizes > _MAX_CACHED_WORD_BYTES
        for i, key in enumerate(keys):
            is_miss |= entries[:, i] != key
        misses = np.flatnonzero(is_miss)
        locations = self._learn(
            data, starts[misses], sizes[misses], np.isin(misses, first_word_indices)
        )
        entries[misses] = np.stack([*[key[misses] for key in keys], locations], axis=1)
        cacheable = misses[sizes[misses] <= _MAX_CACHED_WORD_BYTES]
        self._entries[slots[cacheable]] = entries[cacheable]

        locations = entries[:, 3].astype(np.int64)
        counts = locations & 0xFFFFFFFF
        return (
            self._ids.take(concat_ranges(locations >> 32, counts)),
            sizes_to_offsets(counts)[first_word_indices],
        )

    def _clear(self, capacity: int) -> None:
        self._entries = np.zeros((_CACHE_SLOTS, 4), np.uint64)
        self._ids = np.empty(capacity, TOKEN_ID_DTYPE)
        self._used = 0

    @staticmethod
    def _word_bounds(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = byte_values == ord(" ")
        space_indices = np.flatnonzero(is_boundary)
        is_boundary[
            space_indices[~_VISIBLE_BYTE_MASK[byte_values[space_indices + 1]]]
        ] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(
        self,
        data: bytes,
        starts: np.ndarray,
        sizes: np.ndarray,
        is_first_word: np.ndarray,
    ) -> np.ndarray:
        """Tokenize words, store their ids and return each location as ``offset << 32 | count``."""
        word_bytes = np.frombuffer(data, np.uint8)[
            concat_ranges(starts, sizes)
        ].tobytes()
        word_offsets = sizes_to_offsets(sizes)
        # Words are encoded in chunks. A text's first word has no leading space to delimit it, so
        # it must start a new chunk.
        is_chunk_start = is_first_word | (np.arange(len(starts)) % _WORDS_PER_CALL == 0)
        chunk_offsets = [*word_offsets[:-1][is_chunk_start].tolist(), len(word_bytes)]
        chunks = [
            word_bytes[start:end]
            for start, end in zip(chunk_offsets, chunk_offsets[1:])
        ]
        ids, _ = _encode_uncached(self._tokenizer, chunks)
        id_offsets = self._used + np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), word_offsets
        )
        self._ids[self._used : id_offsets[-1]] = ids
        self._used = id_offsets[-1]
        return (id_offsets[:-1] << 32 | np.diff(id_offsets)).view(np.uint64)
