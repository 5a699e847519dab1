"""Encode text to token ids and decode them using the `Vocabulary` of a byte-level BPE tokenizer.

The ``tokenizers`` library handles normalization and pre-tokenization, so its Unicode tables apply.
`BacktrackingEncoder` encodes each word, and decoding copies each token's bytes from one buffer using an offset table.
Neither direction needs a shuffle; each task holds the vocabulary and a bounded cache of encoded words.
"""

import re
from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm.backtracking import BacktrackingEncoder, BoundedCache
from blotter.llm.columns import iter_slices_by_bytes, text_or_empty
from blotter.llm.vocabulary import END_OF_WORD_SYMBOLS, Vocabulary
from blotter.llm.words import build_list_array, counts_to_offsets

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

_ENCODE_BATCH_BYTES = 16 << 20
_WORD_CACHE_SIZE = 500_000
_SMALL_BATCH_ROWS = 256


def encode_text(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode the full text as token ids (empty for null). Special tokens are recognized but never added."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, vocabulary)

    return F.arrow_udf(encode, "array<int>").asNondeterministic()(_sanitize_utf8(text))


def decode_token_ids(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens. Null and unknown ids are skipped; a null array gives "".

    If the tokenizer has no decoder, the token strings are joined with spaces. Invalid UTF-8 bytes, such as
    a truncated multi-byte character, are replaced with U+FFFD.
    """
    token_bytes = vocabulary.spellings
    separator = vocabulary.separator

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _join_token_bytes(id_lists, token_bytes, separator)
            for batch in batches
            for id_lists in _iter_small_batches(batch)
        )

    return F.make_valid_utf8(
        F.arrow_udf(decode, "binary").asNondeterministic()(token_ids).cast("string")
    )


def encode_and_decode(text: Column, vocabulary: Vocabulary) -> Column:
    """Return a struct of encoded ``token_ids`` and their decoded ``text``, using one Python worker instead of two."""

    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in _encode_batches(batches, vocabulary):
            decoded_bytes = _join_token_bytes(
                id_lists, vocabulary.spellings, vocabulary.separator
            )
            yield pa.StructArray.from_arrays(
                [id_lists, decoded_bytes.cast(pa.string())], ["token_ids", "text"]
            )

    return F.arrow_udf(
        round_trip, "token_ids array<int>, text string"
    ).asNondeterministic()(_sanitize_utf8(text))


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each row's ``text`` independently with `encode_text`, adding ``token_ids`` and ``n_tokens``."""
    tokenized_df = docs.withColumn(
        "token_ids", encode_text(text_or_empty(), vocabulary)
    )
    return tokenized_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


def make_text_encoder(
    vocabulary: Vocabulary,
) -> Callable[[pa.Array], Iterator[pa.ListArray]]:
    """Build a function that yields batches of token id lists for its texts, encoding each distinct chunk once."""
    encoder = BacktrackingEncoder(vocabulary.symbols, vocabulary.merges)
    tokenizer = Tokenizer.from_str(vocabulary.splitter)
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    packed_ids = [array("i", [id_]).tobytes() for id_ in vocabulary.ids]
    packed_special_ids = {
        token: array("i", [id_]).tobytes()
        for token, id_ in vocabulary.special_ids.items()
    }
    special_token_pattern = (
        "|".join(map(re.escape, sorted(packed_special_ids, key=len, reverse=True)))
        or "(?!)"
    )
    split_on_special_tokens = re.compile(f"({special_token_pattern})").split

    def encode_word(word: str) -> bytes:
        symbols = (
            word[:-1] + END_OF_WORD_SYMBOLS[word[-1]]
            if vocabulary.marks_word_ends
            else word
        )
        return b"".join([packed_ids[token] for token in encoder.encode(symbols)])

    def encode_ordinary(text: str) -> bytes:
        return b"".join([word_cache[word] for word, _ in pre_tokenize(normalize(text))])

    def encode_chunk(chunk: str) -> bytes:
        if len(parts := split_on_special_tokens(chunk)) == 1:
            return encode_ordinary(chunk)
        return b"".join(
            packed_special_ids.get(part) or encode_ordinary(part) for part in parts
        )

    def encode_texts(texts: pa.Array) -> Iterator[pa.ListArray]:
        distinct_chunks, index_batches = _deduplicate_chunks(texts)
        pa.default_memory_pool().release_unused()
        chunks = (
            chunk
            for batch in _iter_small_batches(distinct_chunks)
            for chunk in batch.to_numpy(zero_copy_only=False)
        )
        encoded_chunks = pa.array(map(encode_chunk, chunks), pa.binary())
        for indices, counts in index_batches:
            encoded_texts = pc.binary_join(
                build_list_array(encoded_chunks.take(indices), counts), b""
            ).to_pylist()
            yield build_list_array(
                np.frombuffer(b"".join(encoded_texts), np.int32),
                [len(encoded) // 4 for encoded in encoded_texts],
            )

    word_cache = BoundedCache(encode_word, _WORD_CACHE_SIZE)
    return encode_texts


def _sanitize_utf8(text: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.ListArray]:
    encode_texts = make_text_encoder(vocabulary)
    for texts in batches:
        for row_slice in iter_slices_by_bytes(texts, _ENCODE_BATCH_BYTES):
            yield from encode_texts(texts[row_slice])


def _iter_small_batches(values: pa.Array) -> Iterator[pa.Array]:
    return (
        values.slice(start, _SMALL_BATCH_ROWS)
        for start in range(0, len(values), _SMALL_BATCH_ROWS)
    )


def _join_token_bytes(
    id_lists: pa.ListArray, token_bytes: pa.BinaryArray, separator: bytes
) -> pa.BinaryArray:
    flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
    row_indices = id_lists.value_parent_indices().to_numpy()
    in_vocabulary = (flat_ids >= 0) & (flat_ids < len(token_bytes))
    counts = np.bincount(row_indices[in_vocabulary], minlength=len(id_lists))
    return pc.binary_join(
        build_list_array(token_bytes.take(flat_ids[in_vocabulary]), counts), separator
    )


def _deduplicate_chunks(
    texts: pa.Array,
) -> tuple[pa.Array, list[tuple[pa.Array, np.ndarray]]]:
    """Return the distinct chunks and, for each batch of texts, its dictionary indices and chunk count per text."""
    batches = [
        _split_into_chunks(texts[row_slice])
        for row_slice in iter_slices_by_bytes(texts)
    ]
    dict_array = (
        pa.chunked_array([batch[0] for batch in batches], pa.string())
        .dictionary_encode()
        .combine_chunks()
    )
    batch_bounds = pairwise(counts_to_offsets([len(batch[0]) for batch in batches]))
    return dict_array.dictionary, [
        (dict_array.indices[slice(*bounds)], batch[1])
        for bounds, batch in zip(batch_bounds, batches, strict=True)
    ]


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space or newline known to follow non-whitespace. Return the chunks and their count per text."""
    data = b"".join(texts.cast(pa.large_binary()).to_pylist())
    text_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    byte_values = np.frombuffer(data, np.uint8)
    space_offsets = np.flatnonzero(
        (byte_values == ord(" ")) | (byte_values == ord("\n"))
    )
    prev_byte, prev2_byte = (
        byte_values.take(space_offsets - lag, mode="clip") for lag in (1, 2)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        space_offsets[
            (prev_byte > ord(" "))
            & ((prev_byte < 0x80) | ~np.isin(prev2_byte, _UNICODE_SPACE_BYTES))
        ]
    ] = True
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return chunks, np.diff(np.searchsorted(chunk_offsets, text_offsets))
