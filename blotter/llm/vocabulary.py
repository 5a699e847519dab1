"""Load byte-level BPE vocabularies from ``tokenizers`` JSON files and ``tiktoken`` rank files."""

import base64
import json
import os
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import pyarrow as pa

# Bytes that map to themselves in byte-level vocabularies. The others map to U+0100, U+0101 and so on.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_UNPRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + n): byte for n, byte in enumerate(_UNPRINTABLE_BYTES)
}
# Vocabularies with an end-of-word suffix have a separate word-final variant of each symbol.
END_OF_WORD_SYMBOLS = {symbol: chr(ord(symbol) + 0x400) for symbol in _CHAR_TO_BYTE}

# The only supported split pattern besides the byte-level pre-tokenizer's default. Neither matches across the boundary
# from a visible character to whitespace, so text can be split at those boundaries and encoded independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


@dataclass(frozen=True)
class Vocabulary:
    """A parsed tokenizer file, ready for the encoder.

    ``ids`` maps the encoder's token indices to token ids, and ``spellings`` maps token ids to decoded bytes, stored
    by Arrow as one buffer plus offsets. ``splitter`` is the tokenizer JSON without its vocabulary.
    """

    symbols: Sequence[str]
    merges: Sequence[tuple[int, int]]
    ids: Sequence[int]
    marks_word_ends: bool
    special_ids: Mapping[str, int]
    splitter: str
    spellings: pa.BinaryArray
    separator: bytes


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load a tokenizer file from ``folder`` (default ``$TOKENIZER_DIR``). Executors do not need access to the file.

    A ``.tiktoken`` file contains only ranks. It is loaded with no special tokens and the byte-level pre-tokenizer's
    split pattern, so it must have been trained with that pattern.
    """
    content = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )
    spec = (
        _parse_tiktoken_spec(content)
        if name.endswith(".tiktoken")
        else json.loads(content)
    )
    _validate_spec(spec)
    token_to_id = spec["model"]["vocab"]
    suffix = spec["model"].get("end_of_word_suffix")
    symbols = {symbol: symbol for symbol in _CHAR_TO_BYTE}
    if suffix:
        symbols |= {
            symbol + suffix: end_symbol
            for symbol, end_symbol in END_OF_WORD_SYMBOLS.items()
        }
    token_to_index = {token: index for index, token in enumerate(symbols)}
    merges = []
    for merge in spec["model"]["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if (
            left + right in token_to_index
            or left not in token_to_index
            or right not in token_to_index
        ):
            raise ValueError(
                f"The merge of {left!r} and {right!r} does not make a new token from earlier ones."
            )
        merges.append((token_to_index[left], token_to_index[right]))
        token_to_index[left + right] = len(token_to_index)

    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    has_decoder = spec["decoder"] is not None
    id_to_bytes = {
        id_: bytes(map(_CHAR_TO_BYTE.get, token)) if has_decoder else token.encode()
        for token, id_ in token_to_id.items()
    }
    id_to_bytes |= {id_: token.encode() for token, id_ in special_ids.items()}
    return Vocabulary(
        symbols=list(symbols.values()),
        merges=merges,
        ids=[token_to_id[token] for token in token_to_index],
        marks_word_ends=bool(suffix),
        special_ids=special_ids,
        splitter=json.dumps(
            {
                **spec,
                "added_tokens": [],
                "model": {"type": "BPE", "vocab": {}, "merges": []},
            }
        ),
        spellings=pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        ).fill_null(b""),
        separator=b"" if has_decoder else b" ",
    )


def _parse_tiktoken_spec(content: str) -> dict:
    """Convert a rank file to a ``tokenizers`` spec. Each line has a base64 token and its rank, which is also its id."""
    byte_to_char = {byte: symbol for symbol, byte in _CHAR_TO_BYTE.items()}
    lines = (line.split() for line in content.splitlines() if line)
    ranks = {
        "".join(map(byte_to_char.get, base64.b64decode(token))): int(rank)
        for token, rank in lines
    }
    merges = [
        _find_merge_pair(token, ranks)
        for token in sorted(ranks, key=ranks.get)
        if len(token) > 1
    ]
    byte_level = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": False,
        "use_regex": True,
    }
    model = {"type": "BPE", "vocab": ranks, "merges": merges}
    return {
        "model": model,
        "normalizer": None,
        "pre_tokenizer": byte_level,
        "decoder": byte_level,
        "added_tokens": [],
    }


def _find_merge_pair(token: str, ranks: Mapping[str, int]) -> list[str]:
    """Recover the pair that merges into ``token`` by applying all merges of lower rank to its symbols."""
    parts, token_rank = list(token), ranks[token]
    while len(parts) > 2:
        rank, index = min(
            (ranks.get(left + right, token_rank), index)
            for index, (left, right) in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            raise ValueError(
                f"The token {token!r} is no merge of two tokens of lower rank."
            )
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


def _validate_spec(spec: dict) -> None:
    def get_steps(component: dict | None, key: str) -> list[dict]:
        return component.get(key, [component]) if component else []

    def is_supported_normalizer(step: dict) -> bool:
        collapses_spaces = step == {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        return collapses_spaces or step["type"] in ("NFC", "NFD", "Lowercase")

    model = spec["model"]
    *split_steps, last_step = get_steps(spec["pre_tokenizer"], "pretokenizers") or [
        {"type": None}
    ]
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    unsupported_flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *["normalized"] * bool(spec["normalizer"]),
    )
    requirements = {
        "a plain BPE model": model.get("type") == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "a normalizer of NFC, NFD, lower case and collapsed white space": all(
            map(is_supported_normalizer, get_steps(spec["normalizer"], "normalizers"))
        ),
        "a byte-level pre-tokenizer with a known split pattern and no added space": last_step[
            "type"
        ]
        == "ByteLevel"
        and not last_step["add_prefix_space"]
        and split_steps == ([] if last_step.get("use_regex", True) else [word_split]),
        "added tokens without white space that are matched literally": not any(
            re.search(r"\s", token["content"]) or any(map(token.get, unsupported_flags))
            for token in spec["added_tokens"]
        ),
        "a byte-level decoder or none": spec["decoder"] is None
        or spec["decoder"]["type"] == "ByteLevel",
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The tokenizer must have {'; '.join(unmet)}.")
