"""Test byte-pair encoding against a naive merge implementation and the tokenizers package."""

import json
import os
import struct
from functools import cache
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_with_conflicting_columns,
    make_corpus,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    read_records,
    rows,
)
from turfworks.llm.bpe import BytePairEncoding, Codec
from turfworks.llm.merging import BpeMerger
from turfworks.llm.queries import VOCABULARY, bpe_round_trip

parametrize_vocabularies = pytest.mark.parametrize(
    "name", [VOCABULARY, "byte_bpe_50k.json"]
)


@cache
def both_codecs(name: str) -> tuple[Codec, Tokenizer]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Codec(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def expected(name: str, text: str | None) -> tuple[list[int], str]:
    _, tokenizer = both_codecs(name)
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("copies", [1, 64])
@settings(max_examples=150, deadline=None, database=None)
@given(
    words=st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=4),
    results=st.dictionaries(
        st.tuples(st.integers(0, 4), st.integers(0, 4)), st.integers(0, 4), min_size=1
    ),
)
def test_merges_leftmost_lowest_rank_pair_first(copies, words, results):
    ranks = {pair: rank for rank, pair in enumerate(results)}

    def naive_merge(word: list[int]) -> list[int]:
        while candidates := [
            (ranks[pair], pos, pair)
            for pos, pair in enumerate(pairwise(word))
            if pair in ranks
        ]:
            _, pos, pair = min(candidates)
            word = [*word[:pos], results[pair], *word[pos + 2 :]]
        return word

    merger = BpeMerger([(*pair, merged_id) for pair, merged_id in results.items()])
    symbols, sizes = merger.merge(
        np.concatenate(words * copies), np.array([*map(len, words)] * copies)
    )
    assert [ids.tolist() for ids in np.split(symbols, np.cumsum(sizes)[:-1])] == [
        *map(naive_merge, words)
    ] * copies


@parametrize_vocabularies
@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(
            st.text(max_size=5)
            | st.sampled_from(
                [*" \n\x0b\x1c\x85\xa0́Σİ7", "'S", "'ll", "<|endoftext|>"]
            )
        ).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_codec_matches_tokenizers_package(name, texts):
    codec, _ = both_codecs(name)
    ids = codec.encode(pa.array(texts))
    assert [*zip(ids.to_pylist(), codec.decode(ids).to_pylist())] == [
        expected(name, text) for text in texts
    ]


@parametrize_vocabularies
def test_encodes_and_decodes_edge_case_rows_without_shuffle(spark, name):
    encoding = BytePairEncoding.load(spark, name)
    encoded_df = encoding.encode(
        make_corpus_with_conflicting_columns(spark, EDGE_CASE_ROWS)
    )
    assert "Exchange" not in get_executed_plan(encoded_df)
    assert_same_rows(
        encoded_df.collect(),
        [(doc_id, expected(name, text)[0]) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert_same_rows(
        encoding.decode(encoded_df).collect(),
        [(doc_id, expected(name, text)[1]) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert encoding.round_trip(make_corpus(spark, [])).collect() == []


def test_decode_skips_null_and_unknown_ids(spark):
    encoded_df = make_df(
        spark,
        "doc_id BIGINT, token_ids ARRAY<INT>",
        [(1, None), (2, [None, -1, 10**6, 64])],
    )
    assert rows(
        BytePairEncoding.load(spark, VOCABULARY).decode(encoded_df.coalesce(1))
    ) == [(1, ""), (2, "a")]


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(both_codecs(VOCABULARY)[1].to_str())
    spec["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        Codec(json.dumps(spec))


def test_query_returns_digests_of_token_ids_and_decoded_text(spark, small_folder):
    def compute_digests(text: str) -> tuple:
        ids, decoded = expected(VOCABULARY, text)
        return (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )

    expected_rows = [
        (doc["doc_id"], *compute_digests(doc["text"]))
        for doc in read_records(small_folder, "documents")
    ]
    assert_same_rows(bpe_round_trip(spark, small_folder).collect(), expected_rows)
