"""Byte-pair encoding and decoding with a published ``tokenizer.json`` vocabulary.

Merges are applied once per distinct word in a batch, using the segment trees in
:mod:`turfworks.llm.merging`. Only normalisation and pre-tokenization are delegated to the
``tokenizers`` package, because the vocabulary was built with its Unicode tables.

No shuffle is needed. A null or empty text has no tokens and decodes to the empty string.
"""

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from turfworks.llm.batches import to_list_array, map_texts
from turfworks.llm.merging import BpeMerger

_CHUNK_BYTES = 1024**2
_MAX_CACHED_CHUNKS = 200_000
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")


class Codec:
    """BPE encoder and decoder for a single vocabulary."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        _validate_tokenizer_spec(spec)
        vocab = self._ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merger = BpeMerger(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._byte_level = spec["decoder"] is not None

        tokenizer = Tokenizer.from_str(
            json.dumps({**spec, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalise: Callable[[str], str] = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self._drops_spaces = not self._cut(" ")
        self._seen = pa.array([], pa.string())
        self._seen_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs. Special tokens that appear in the text map to their own IDs."""
        split_texts = [self._added_pattern.split(text) for text in texts.to_pylist()]
        plain_ids = iter(
            self._encode_plain([part for parts in split_texts for part in parts[::2]])
        )
        encoded = [
            np.concatenate(
                [
                    [self._added[part]] if i % 2 else next(plain_ids).values
                    for i, part in enumerate(parts)
                ]
            )
            for parts in split_texts
        ]
        return to_list_array(
            np.concatenate(encoded).astype(np.int32), [len(ids) for ids in encoded]
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text, skipping null and out-of-vocabulary IDs."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self._spellings))
        token_bytes = to_list_array(
            self._spellings.take(ids[in_vocab]), _sum_per_list(in_vocab, token_ids)
        )
        joined = pc.binary_join(token_bytes, b"" if self._byte_level else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_plain(self, texts: list[str]) -> pa.ListArray:
        """Encode texts in chunks, split before each run of spaces because no word crosses that boundary."""
        if self._drops_spaces:
            chunks = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        else:
            chunks = pa.array(map(_BEFORE_SPACE.split, texts), pa.list_(pa.string()))
        return _encode_distinct(chunks, self._encode_chunks)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode distinct chunks, reusing results across batches through a compact, bounded cache."""
        cache_indices = pc.index_in(chunks, self._seen).fill_null(-1).to_numpy()
        is_new = cache_indices < 0
        cache_indices = np.where(
            is_new, len(self._seen) + np.cumsum(is_new) - 1, cache_indices
        )
        new_chunks = chunks.filter(is_new)
        self._seen = pa.concat_arrays([self._seen, new_chunks])
        self._seen_ids = pa.concat_arrays(
            [self._seen_ids, self._encode_new_chunks(new_chunks)]
        )
        encoded = self._seen_ids.take(cache_indices)
        if len(self._seen) > _MAX_CACHED_CHUNKS:
            self._seen, self._seen_ids = chunks, encoded
        return encoded

    def _encode_new_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words, word_counts = [], []
        for pre_tokens in map(
            self._cut, map(self._normalise, chunks.to_numpy(zero_copy_only=False))
        ):
            words += [word for word, _ in pre_tokens]
            word_counts.append(len(pre_tokens))
        return _encode_distinct(
            to_list_array(pa.array(words, pa.string()), word_counts), self._encode_words
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        sizes = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(
            "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
        )
        chars = pa.array(code_points).dictionary_encode()
        char_variants = (
            (chr(code), chr(code) + self._word_end)
            for code in chars.dictionary.to_pylist()
        )
        ids = np.array(
            [
                self._ids.get(token, -1)
                for variants in char_variants
                for token in variants
            ],
            np.int32,
        )
        variant_indices = 2 * chars.indices.to_numpy()
        variant_indices[np.cumsum(sizes) - 1] += 1
        symbols = ids[variant_indices]
        in_vocab = symbols >= 0
        merged, merged_sizes = self._merger.merge(
            symbols[in_vocab], _sum_per_list(in_vocab, to_list_array(symbols, sizes))
        )
        return to_list_array(merged.astype(np.int32), merged_sizes)

    @cached_property
    def _spellings(self) -> pa.Array:
        byte_decoder = _build_byte_decoder()
        bytes_by_id = {
            token_id: (
                bytes(map(byte_decoder.get, token))
                if self._byte_level
                else token.encode()
            )
            for token, token_id in self._ids.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        return pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 1)
            ],
            pa.binary(),
        )


class BytePairEncoding:
    """A BPE tokenizer whose vocabulary is broadcast to the executors. Each task builds its own :class:`Codec`."""

    def __init__(self, definition: Broadcast):
        self._definition = definition

    @classmethod
    def load(
        cls, spark: SparkSession, filename: str, directory: str | None = None
    ) -> "BytePairEncoding":
        """Load a ``tokenizer.json`` file from a local directory, by default ``$TOKENIZER_DIR``."""
        definition = Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
            encoding="utf-8"
        )
        _validate_tokenizer_spec(json.loads(definition))
        return cls(spark.sparkContext.broadcast(definition))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode each text, returning ``doc_id`` and ``token_ids``. No special tokens are added."""
        output_ddl = "token_ids ARRAY<INT>"
        return map_texts(
            docs,
            lambda texts: [self._codec.encode(texts)],
            output_ddl,
            piece_bytes=_CHUNK_BYTES,
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode each row's ``token_ids``, including special tokens, and return ``doc_id`` and ``text``.

        If the vocabulary defines no decoder, the raw token strings are joined with spaces.
        """

        def decode_batch(token_ids: pa.Array) -> pa.Array:
            return self._codec.decode(token_ids)

        return encoded.select(
            "doc_id", arrow_udf(decode_batch, "string")("token_ids").alias("text")
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in one pass.

        Returns ``doc_id``, ``packed_ids`` (little-endian 32-bit integers, the layout data loaders
        memory-map) and the ``decoded`` text.
        """

        def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
            token_ids = self._codec.encode(texts)
            packed = [
                ids.values.to_numpy().astype("<u4").tobytes() for ids in token_ids
            ]
            return [pa.array(packed, pa.binary()), self._codec.decode(token_ids)]

        return map_texts(
            docs,
            encode_and_decode,
            "packed_ids BINARY, decoded STRING",
            piece_bytes=_CHUNK_BYTES,
        )

    @cached_property
    def _codec(self) -> Codec:
        return Codec(self._definition.value)


def _encode_distinct(
    lists: pa.ListArray, encode_fn: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct element once, then concatenate the token IDs of each list's elements in order."""
    elements = lists.flatten().dictionary_encode()
    encoded = encode_fn(elements.dictionary).take(elements.indices)
    return to_list_array(
        encoded.flatten(), _sum_per_list(encoded.value_lengths().to_numpy(), lists)
    )


def _sum_per_list(values: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Sum ``values`` per list, given one value for each element of the flattened ``lists``."""
    ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
    return np.diff(
        np.cumulative_sum(values, dtype=np.int32, include_initial=True)[ends], prepend=0
    )


def _build_byte_decoder() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"]
    decoder = spec["decoder"]
    options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [option for option in options if model.get(option)]
    unsupported += [
        flag for flag in flags if any(token[flag] for token in spec["added_tokens"])
    ]
    if model["type"] != "BPE":
        unsupported.append(model["type"])
    if pre_tokenizer is None or pre_tokenizer.get("add_prefix_space"):
        unsupported.append("this pre-tokenizer")
    if decoder is not None and decoder["type"] != "ByteLevel":
        unsupported.append("this decoder")
    if unsupported:
        raise ValueError(
            f"Only plain byte-level BPE is supported, not {', '.join(unsupported)}."
        )
