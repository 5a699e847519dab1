"""Test the Kneser-Ney model against a dictionary-based reference implementation."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from blotter.llm.ngrams.blocks import MAPPED_BYTES
from blotter.llm.ngrams.hash_arrays import ShardedHashTable
from blotter.llm.ngrams.kneser_ney import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    load_language_model,
    score_texts,
    train_language_model,
)
from blotter.llm.ngrams.parcels import pack, unpack
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)

START, END = ("start",), ("end",)
TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_prose(150, seed) for seed in range(60)),
    generate_prose(150, 0),
    "one",
    "one",
]
SCORING_TEXTS = [*TRAINING_TEXTS[:20], generate_prose(80, 100), "wholly unseen words"]


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts = [Counter() for _ in range(order + 1)]
        self.words = Counter(token for text in texts for token in self.tokens(text)[1:])
        for tokens in map(self.tokens, texts):
            for end in range(2, len(tokens) + 1):
                ngram = tokens[max(0, end - order) : end]
                self.counts[len(ngram)][ngram] += 1
        for length in range(order, 1, -1):
            self.counts[length - 1].update(ngram[1:] for ngram in self.counts[length])
        self.discounts = [
            [
                0,
                *estimate_discounts(
                    *map(Counter(counts.values()).__getitem__, (1, 2, 3, 4))
                ),
            ]
            for counts in self.counts
        ]
        self.total = Counter()
        self.freed = defaultdict(float)
        for ngram, count in (item for counts in self.counts for item in counts.items()):
            self.total[ngram[:-1]] += count
            self.freed[ngram[:-1]] += self.discounts[len(ngram)][min(count, 3)]

    @staticmethod
    def tokens(text):
        return (START, *split_words(text, lower=True), END)

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        count = self.counts[len(ngram)][ngram]
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if not self.total[context]:
            return lower_order_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.freed[context] * lower_order_prob
        ) / self.total[context]

    def row(self, doc_id, text):
        tokens = self.tokens(text)
        ngrams = [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        unigram_counts = [self.words[token] for token in tokens[1:]]
        smoothed_total = self.words.total() + len(self.words) + 1
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in unigram_counts
        )
        return (
            doc_id,
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            base_score,
            score,
            10 ** (-score / len(unigram_counts)),
        )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceLanguageModel(TRAINING_TEXTS, 3)
    for context in [
        (START,),
        (START, "one"),
        ("a", "a"),
        ("unseen", "a"),
        ("unseen", "unseen"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, "new"]
        ) == pytest.approx(1)


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts(100, 50, 0, 10)
        == estimate_discounts(100, 1, 50, 1)
        == list(FALLBACK_DISCOUNTS)
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, order):
    model = train_language_model(
        documents(spark, enumerate(TRAINING_TEXTS)), order=order, block_bytes=10_000
    )
    reference = ReferenceLanguageModel(TRAINING_TEXTS, order)
    assert (model.train_tokens, model.vocabulary_size) == (
        reference.words.total(),
        len(reference.words),
    )
    assert_rows_equal(
        score_texts(documents(spark, enumerate(SCORING_TEXTS)), model),
        [reference.row(*row) for row in enumerate(SCORING_TEXTS)],
    )


def test_memory_mapped_and_sharded_scoring_agree_on_edge_cases(
    spark, configure, tmp_path
):
    rows = [
        *enumerate([*TRAINING_TEXTS, LONG_TEXT]),
        (None, "one"),
        (3, "one"),
        (3, "one"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "score", "tokens", "block"
    )
    train_language_model(docs_df, str(tmp_path / "a model"))
    model = load_language_model(spark, str(tmp_path / "a model"))
    reference = ReferenceLanguageModel([row[1] for row in rows], 3)
    expected = [reference.row(*row) for row in rows]
    assert_rows_equal(score_texts(docs_df, model), expected)
    configure(MAPPED_BYTES.key, 0)
    assert_rows_equal(score_texts(docs_df, model), expected)
    with pytest.raises(FileExistsError):
        train_language_model(docs_df, model.folder.replace("%20", " "))


def test_handles_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    assert_rows_equal(
        score_texts(documents(spark, [(1, "a b")]), model), [(1, 3, 0, 0.0, 0.0, 1.0)]
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 2**64 - 1), st.integers(0, 300), st.booleans()),
        min_size=1,
    )
)
def test_pack_unpack_round_trip(rows):
    large_values, small_values, split_flags = (
        np.array(column, np.uint64) for column in zip(*rows, strict=True)
    )
    packed = pack(
        [large_values, small_values, small_values * 0],
        np.union1d([0], np.flatnonzero(split_flags)),
    )
    assert [column.tolist() for column in unpack(packed, 3)] == [
        large_values.tolist(),
        small_values.tolist(),
        [0] * len(rows),
    ]


@pytest.mark.parametrize("exact", [False, True])
def test_hash_table_returns_stored_counts_and_zero_for_missing_keys(tmp_path, exact):
    table = ShardedHashTable(tmp_path.as_uri(), shards=3, width=1, exact=exact)
    random_hashes = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    hashes = np.unique(
        np.concatenate([random_hashes, np.array([0, 2**64 - 1], np.uint64)])
    )
    counts = np.where(np.arange(len(hashes)) % 3 == 1, 0, hashes % 2**40 + 1)
    for shard in range(3):
        shard_mask = table.shard_of(hashes) == shard
        table.write(
            shard,
            hashes[shard_mask & (counts > 0)],
            [counts[shard_mask & (counts > 0)]],
        )
        arrays = table.open(shard)
        assert not arrays["hashes"].flags.owndata
        assert (
            table.search(shard, arrays, hashes[shard_mask])[:, 0] == counts[shard_mask]
        ).all()
