"""Character, word and line counts used as text quality signals."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.columns import with_text_metrics
from blotter.llm.words import (
    WHITE_SPACE,
    Spans,
    Texts,
    hash_rows,
    find_run_starts,
    hash_ngrams,
)

REPEAT_WINDOW = 3

_PUNCTUATION = string.punctuation.encode()
_SENTENCE_ENDS = b".?!\"'"

# Byte values counted for each character class. A UTF-8 code point has exactly one byte outside 0x80 to 0xBF.
_CHARACTER_CLASS_BYTES = {
    "word_chars": bytes(
        byte for byte in range(256) if byte not in WHITE_SPACE and byte >> 6 != 2
    ),
    "n_symbols": b"#*$%&|<>",
    "n_upper": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": _PUNCTUATION,
    "n_exclamations": b"!",
}
_WORD_COUNT_COLUMNS = (
    "n_words",
    "n_repeat_words",
    "n_echo_words",
    "n_marked_words",
    "n_letter_words",
)
_LINE_COUNT_COLUMNS = ("n_lines", "n_dup_lines", "n_dup_line_words", "n_ended_lines")
SIGNAL_COLUMNS = (*_WORD_COUNT_COLUMNS, *_CHARACTER_CLASS_BYTES, *_LINE_COUNT_COLUMNS)


def with_signals(docs: DataFrame) -> DataFrame:
    """Add `SIGNAL_COLUMNS`, computed over the full ``text``. Words are split on ASCII whitespace; null text has none.

    * ``word_chars``: code points in words. ``n_symbols``, ``n_upper``, ``n_digits``, ``n_punctuation`` and
      ``n_exclamations``: characters in ``#*$%&|<>``, A to Z, 0 to 9, all ASCII punctuation, and ``!``, respectively.
    * ``n_repeat_words``: words in a trigram that occurs more than once in the text, including its first occurrence.
    * ``n_echo_words``: words equal to the previous word. ``n_marked_words``: words that end in ASCII punctuation.
      ``n_letter_words``: words that start with neither ASCII punctuation nor a digit.
    * ``n_lines``: non-blank lines. ``n_ended_lines``: lines that end in terminal punctuation or a quote.
      ``n_dup_lines``: duplicates of an earlier line. ``n_dup_line_words``: total words in those duplicates.
    """
    return with_text_metrics(
        docs, _compute_signals, ", ".join(f"{name} bigint" for name in SIGNAL_COLUMNS)
    )


def _compute_signals(strings: pa.Array) -> dict[str, np.ndarray]:
    texts = Texts.of(strings)
    words = texts.words()
    return (
        _compute_character_counts(texts)
        | _compute_word_counts(words)
        | _compute_line_counts(texts, words)
    )


def _compute_character_counts(texts: Texts) -> dict[str, np.ndarray]:
    histograms = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(texts.octets(), texts.offsets[1:-1])
        ]
    )
    return {
        name: histograms[:, list(byte_set)].sum(axis=1)
        for name, byte_set in _CHARACTER_CLASS_BYTES.items()
    }


def _compute_word_counts(words: Spans) -> dict[str, np.ndarray]:
    text_ids, hashes = words.owners(), words.hashes()
    ngram_hashes, is_complete = hash_ngrams(hashes, words.counts, REPEAT_WINDOW)
    keys = hash_rows(text_ids, ngram_hashes)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    in_repeat = np.zeros(len(hashes), bool)
    in_repeat[
        repeat_starts[is_complete[repeat_starts], None] + np.arange(REPEAT_WINDOW)
    ] = True
    equals_prev = (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    byte_values = np.frombuffer(words.data, np.uint8)
    ends_in_punct = _is_in_byte_set(
        byte_values[words.starts + words.lengths - 1], _PUNCTUATION
    )
    starts_with_letter = ~_is_in_byte_set(
        byte_values[words.starts], _PUNCTUATION + string.digits.encode()
    )
    ids_per_signal = (
        text_ids,
        text_ids[in_repeat],
        text_ids[1:][equals_prev],
        text_ids[ends_in_punct],
        text_ids[starts_with_letter],
    )
    return {
        name: np.bincount(ids, minlength=len(words.counts))
        for name, ids in zip(_WORD_COUNT_COLUMNS, ids_per_signal, strict=True)
    }


def _compute_line_counts(texts: Texts, words: Spans) -> dict[str, np.ndarray]:
    lines = texts.lines()
    cumulative_words = np.searchsorted(words.starts, lines.starts + lines.lengths)
    n_words = np.diff(cumulative_words, prepend=0)
    has_words = n_words > 0
    text_ids = lines.owners()[has_words]
    n_words = n_words[has_words]
    last_words = cumulative_words[has_words] - 1
    keys = hash_rows(text_ids, lines.hashes()[has_words])
    order = np.argsort(keys)
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[order[find_run_starts(keys[order])]] = False
    ends_sentence = _is_in_byte_set(
        texts.octets()[words.starts[last_words] + words.lengths[last_words] - 1],
        _SENTENCE_ENDS,
    )
    weights_per_signal = (None, is_duplicate, is_duplicate * n_words, ends_sentence)
    return {
        name: np.bincount(text_ids, weights, minlength=len(words.counts)).astype(
            np.int64
        )
        for name, weights in zip(_LINE_COUNT_COLUMNS, weights_per_signal, strict=True)
    }


def _is_in_byte_set(byte_values: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_set))[byte_values]
