"""Tests comparing PPM and unigram scores with pure-Python reference implementations."""

import math
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_with_conflicting_columns,
    make_corpus,
    fold,
    split_on_whitespace,
)
from tests.support import assert_same_rows, make_df, read_records, rows
from turfworks.llm.ppm import PpmModel
from turfworks.llm.queries import language_model_scores
from turfworks.llm.unigrams import UnigramModel

TRAINING_TEXTS = [
    "abracadabra",
    "The same words, the SAME  order",
    "word1 word22 abab",
    None,
    "東京 é",
]


class ReferencePpm:
    """Byte-level reference implementation of PPM (escape method C, with exclusion)."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.steps(text):
                for start in range(order + 1):
                    self.followers[context[start:]][symbol] += 1

    def steps(self, text: str | None) -> list[tuple[bytes, int]]:
        padded = (
            b"\xff" * self.order
            + " ".join(split_on_whitespace(text)).encode()
            + b"\xff"
        )
        return [
            (padded[i - self.order : i], padded[i])
            for i in range(self.order, len(padded))
        ]

    def probability(self, context: bytes, symbol: int) -> float:
        probability, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                s: n
                for s, n in self.followers[context[start:]].items()
                if s not in excluded
            }
            denominator = sum(counts.values()) + len(counts)
            if symbol in counts:
                return probability * counts[symbol] / denominator
            probability *= len(counts) / denominator if counts else 1
            excluded.update(counts)
        return probability / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(
            n * math.log10(self.probability(*step))
            for step, n in Counter(self.steps(text)).items()
        )


def compute_unigram_scores(
    training_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    counts = Counter(
        token for text in training_texts for token in [*split_on_whitespace(text), None]
    )
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    freqs_per_doc = (
        [counts[token] for token in [*split_on_whitespace(text), None]]
        for text in texts
    )
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((n + 0.1) / denominator) for n in freqs),
        )
        for freqs in freqs_per_doc
    ]


@pytest.mark.parametrize(
    ("training", "order", "head_bytes"),
    [(TRAINING_TEXTS, 6, 10**6), (TRAINING_TEXTS, 2, 0), ([], 0, 99)],
)
def test_ppm_edge_case_scores_match_reference_across_broadcast_limits(
    spark, training, order, head_bytes
):
    scores_df = PpmModel.train(make_corpus(spark, training), order).score(
        make_corpus_with_conflicting_columns(spark, EDGE_CASE_ROWS), head_bytes
    )
    reference = ReferencePpm(training, order)
    assert_same_rows(
        rows(scores_df, "doc_id", "n_symbols", "log10_probability"),
        [
            (doc_id, len(reference.steps(text)), reference.score(text))
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )


def test_ppm_probabilities_sum_to_one_per_context(spark, as_if_large):
    model = PpmModel.train(
        make_corpus_with_conflicting_columns(spark, EDGE_CASE_ROWS), order=2
    )
    contexts = [b"ab", b"zb", b"??"]
    ngrams = [
        (int.from_bytes(b"\x01" + context + bytes([symbol])),)
        for context in contexts
        for symbol in range(256)
    ]
    totals = Counter()
    for ngram, log_prob in model.price(make_df(spark, "gram BIGINT", ngrams)).collect():
        totals[ngram >> 8] += 10**log_prob
    assert list(totals.values()) == pytest.approx([1, 1, 1])
    assert model.score(make_corpus(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("training", "head_bytes"),
    [(TRAINING_TEXTS, 10**6), (TRAINING_TEXTS, 120), (TRAINING_TEXTS, 0), ([], 99)],
)
def test_unigram_edge_case_scores_match_reference_across_broadcast_limits(
    spark, training, head_bytes
):
    model = UnigramModel.train(make_corpus(spark, training))
    expected = compute_unigram_scores(training, [text for _, text in EDGE_CASE_ROWS])
    scores_df = model.score(
        make_corpus_with_conflicting_columns(spark, EDGE_CASE_ROWS),
        head_bytes=head_bytes,
    ).drop("text_key")
    assert_same_rows(
        scores_df.collect(),
        [(doc_id, *scores) for (doc_id, _), scores in zip(EDGE_CASE_ROWS, expected)],
    )
    assert model.score(make_corpus(spark, [])).collect() == []


def test_query_trains_on_nine_of_ten_folds_and_scores_all_documents(
    spark, small_folder
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_records(small_folder, "documents")
    }
    training_texts = [text for doc_id, text in texts.items() if fold(doc_id, 10)]
    total_tokens = sum(len(split_on_whitespace(text)) + 1 for text in training_texts)
    reference = ReferencePpm(training_texts, 4)
    expected = [
        (
            doc_id,
            fold(doc_id, 10) == 0,
            n_tokens,
            n_known,
            total_tokens,
            unigram_score,
            reference.score(texts[doc_id]),
        )
        for doc_id, (n_tokens, n_known, unigram_score) in zip(
            texts, compute_unigram_scores(training_texts, [*texts.values()])
        )
    ]
    assert_same_rows(
        language_model_scores(spark, small_folder).drop("bits_per_symbol").collect(),
        expected,
    )
