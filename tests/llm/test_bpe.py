"""Test the BPE encoder against naive merging and the tokenizers and tiktoken libraries."""

import base64
import json
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm import tables
from blotter.llm.backtracking import BacktrackingEncoder
from blotter.llm.bpe import (
    decode_token_ids,
    encode_and_decode,
    make_text_encoder,
    with_token_ids,
)
from blotter.llm.vocabulary import load_vocabulary
from blotter.plans.literals import create_literal_table
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)

# Pre-tokenization regex used by byte-level tokenizers.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
TRICKY = [
    "it's I'M we'll  'tis ''s   x \n\n y \t\n",
    "<|endoftext|>a <|startoftext|> b<|endoftext|><|endoftext|> <|ENDOFTEXT|>",
    "é ́e a\x1c b \x1c\x1c c᠎ d  e",
    "</w> a</w>b 3.14159 ½ Ⅳ ﬁ ẞ",
    "ab" * 3_000 + "!" * 3_000 + " " * 3_000,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    vocabulary = load_vocabulary(request.param)
    reference = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], request.param))
    )
    return vocabulary, make_text_encoder(vocabulary), reference


def apply_merges_sequentially(tokens, merges):
    merge_ranks = {pair: token for token, pair in enumerate(merges, 3)}
    while candidates := [
        (merge_ranks[pair], index)
        for index, pair in enumerate(pairwise(tokens))
        if pair in merge_ranks
    ]:
        token, index = min(candidates)
        tokens[index : index + 2] = [token]
    return tokens


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), max_size=14),
    st.text("abc", max_size=40),
)
def test_backtracking_matches_sequential_merges_for_any_vocabulary(raw_pairs, word):
    merges = []
    for raw_pair in raw_pairs:
        if (
            pair := tuple(token % (3 + len(merges)) for token in raw_pair)
        ) not in merges:
            merges.append(pair)
    assert BacktrackingEncoder("abc", merges).encode(word) == apply_merges_sequentially(
        [*map("abc".index, word)], merges
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text() | st.text(" \n\t\r\x1c\x85\xa0's1.éΣ́"), max_size=3))
def test_encoding_matches_reference_for_arbitrary_text(tokenizer, texts):
    _, encode, reference = tokenizer
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids
        for batch in encode(pa.array(texts, pa.string()))
        for ids in batch.to_pylist()
    ] == expected


def test_encoding_and_decoding_match_reference_for_edge_cases(spark, tokenizer):
    vocabulary, _, reference = tokenizer
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *TRICKY, LONG_TEXT]),
        (None, "twice"),
        (None, "twice"),
    ]
    result_df = with_token_ids(
        with_conflicting_columns(documents(spark, rows), "token_ids", "n_tokens"),
        vocabulary,
    )
    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    assert_rows_equal(
        result_df.select(
            "doc_id",
            "token_ids",
            "n_tokens",
            decode_token_ids(F.col("token_ids"), vocabulary),
            "row",
        ),
        [
            (row[0], ids, len(ids), reference.decode(ids, False), "mine")
            for row, ids in zip(rows, expected_ids, strict=True)
        ],
    )


def test_round_trip_matches_separate_encode_and_decode(spark, tokenizer):
    docs_df = with_token_ids(
        documents(spark, enumerate([*EDGE_CASE_TEXTS, *TRICKY] * 20)).coalesce(1),
        tokenizer[0],
    )
    result_df = docs_df.select(
        encode_and_decode(F.col("text"), tokenizer[0]),
        "token_ids",
        decode_token_ids(F.col("token_ids"), tokenizer[0]),
    )
    assert all(
        tuple(round_trip) == (ids, text)
        for round_trip, ids, text in result_df.collect()
    )


def test_decoding_matches_reference_for_invalid_and_random_ids(spark, tokenizer):
    vocabulary, _, reference = tokenizer
    id_lists = [
        [],
        [99_999, 65],
        *np.random.default_rng(0).integers(0, 256, (600, 6)).tolist(),
    ]
    ids_df = create_literal_table(
        spark,
        [(None,), ([None, -1, 65],), *((ids,) for ids in id_lists)],
        "ids array<int>",
    ).coalesce(1)
    expected = ["", reference.decode([65]), *reference.decode_batch(id_lists, False)]
    assert [
        row[0]
        for row in ids_df.select(decode_token_ids(F.col("ids"), vocabulary)).collect()
    ] == expected


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_encoding_matches_tiktoken_and_round_trips(
    spark, sample_folder, name
):
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    all_tokens_text = "".join(token.decode(errors="ignore") for token in ranks)
    edge_case_df = documents(
        spark, enumerate([*EDGE_CASE_TEXTS, *TRICKY, all_tokens_text])
    )
    docs_df = (
        edge_case_df.select("text")
        .union(tables.documents(spark, sample_folder).select("text"))
        .coalesce(2)
    )
    for text, round_trip in docs_df.select(
        "text", encode_and_decode(F.col("text"), load_vocabulary(name))
    ).collect():
        assert tuple(round_trip) == (reference.encode_ordinary(text or ""), text or "")


def test_rejects_rank_file_with_token_unreachable_by_merges(tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    lines = (
        b"%s %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    )
    (tmp_path / "gap.tiktoken").write_bytes(b"".join(lines))
    with pytest.raises(ValueError, match="no merge of two tokens"):
        load_vocabulary("gap.tiktoken", str(tmp_path))


def test_handles_empty_input(spark, tokenizer):
    assert with_token_ids(documents(spark, []), tokenizer[0]).collect() == []


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
            encoding="utf-8"
        )
    )
    (tmp_path / "other.json").write_text(
        json.dumps({**spec, "pre_tokenizer": {"type": "Whitespace"}})
    )
    with pytest.raises(ValueError, match="byte-level pre-tokenizer"):
        load_vocabulary("other.json", str(tmp_path))
