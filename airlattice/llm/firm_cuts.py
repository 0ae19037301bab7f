"""Safe split points: positions where splitting a text never changes its tokens, regardless of context.

The supported pre-tokenizer patterns match runs of letters, digits, other symbols or whitespace, plus a few
contractions. No match continues from a visible character into whitespace, or from a letter or digit into
punctuation. There is no lookbehind, and only whitespace uses lookahead. A match therefore always ends between two
such characters, and since BPE merges never cross matches, `encode(a + b) == encode(a) + encode(b)` holds there.
"""

import string
from collections.abc import Iterable
from itertools import pairwise

import numpy as np

# Patterns for which the guarantee above holds: byte-level BPE, and BPE with end-of-word markers.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WORD_END_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

_MAX_WHITESPACE_CODE_POINT = 0x3000
_CONTINUATION_BYTES = range(0x80, 0xC0)
_SPLIT_SAFE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


class SafeSplitFinder:
    """Finds safe split points in UTF-8 bytes, never inside `protected_tokens`. Finds none unless `enabled`."""

    def __init__(self, protected_tokens: Iterable[str] = (), enabled: bool = True):
        alphanumeric = (string.ascii_letters + string.digits).encode()
        punctuation = string.punctuation.encode()
        self._pairs = np.zeros((256, 256), bool)
        self._pairs[
            np.ix_(
                [*alphanumeric, *punctuation, *_CONTINUATION_BYTES], list(b" \t\n\r")
            )
        ] = enabled
        self._pairs[np.ix_(list(alphanumeric), list(punctuation))] = enabled
        for token in protected_tokens:
            for pair in pairwise(token.encode()):
                self._pairs[pair] = False
        self._ends_wide_space = np.zeros((256, 256), bool)
        for space in filter(
            str.isspace, map(chr, range(0x80, _MAX_WHITESPACE_CODE_POINT + 1))
        ):
            self._ends_wide_space[tuple(space.encode()[-2:])] = True

    def between(self, before: bytes, after: bytes) -> bool:
        """Return whether the boundary is safe to split. `before` needs at least two bytes unless it starts the text."""
        last = before[-1]
        second_last = before[-2] if len(before) > 1 else 0
        return (
            self._pairs[last, after[0]] and not self._ends_wide_space[second_last, last]
        )

    def within(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of whether it is safe to split before each byte, with one extra entry for the end."""
        pairs = (data[:-1].astype(np.uint16) << 8) | data[1:]
        is_safe = np.zeros(len(data) + 1, bool)
        is_safe[1:-1] = self._pairs.ravel()[pairs]
        multibyte_indices = np.flatnonzero(is_safe[2:-1] & (data[1:-1] >= 0x80))
        is_safe[multibyte_indices + 2] = ~self._ends_wide_space.ravel()[
            pairs[multibyte_indices]
        ]
        return is_safe


def build_split_finder(tokenizer: dict) -> SafeSplitFinder:
    """Build a split finder from a parsed `tokenizers` config. Unsupported configs yield no split points."""

    def get_steps(stage_key: str, sequence_key: str) -> list[dict]:
        step = tokenizer.get(stage_key)
        return step.get(sequence_key, [step]) if step else []

    def is_supported_splitter(step: dict) -> bool:
        word_split = {
            "type": "Split",
            "pattern": {"Regex": WORD_END_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        return step == word_split or (
            is_plain_byte_level(step) and step.get("use_regex", True)
        )

    def is_plain_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    added_tokens = tokenizer.get("added_tokens", [])
    is_supported = (
        all(
            step in _SPLIT_SAFE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and any(map(is_supported_splitter, pre_tokenizers[:1]))
        and all(map(is_plain_byte_level, pre_tokenizers[1:]))
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
    )
    return SafeSplitFinder((token["content"] for token in added_tokens), is_supported)
