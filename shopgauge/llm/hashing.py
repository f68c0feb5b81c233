"""Vectorized substring and token hashing."""

import re
from functools import cache, lru_cache

import numpy as np

HASH_BASE = 0x9E3779B97F4A7C15
SPACE, LETTER, IDEOGRAPH, PUNCTUATION = range(4)

# Kana and Han are written without spaces, so each character counts as one word.
_IDEOGRAPHS = "[\u3040-\u30ff\u3400-\u9fff]+"
_NUM_CODE_POINTS = 0x110000
# Split long texts into segments at token boundaries to keep intermediate arrays small.
_SEGMENT_PATTERN = re.compile(r".{1,65536}\S*", re.DOTALL)


@lru_cache(maxsize=4)
def _build_power_tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    bases = (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
    return tuple(np.cumprod(np.full(1 << bits, base, np.uint64)) for base in bases)


def hash_substrings(
    symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute polynomial substring hashes modulo 2^64. Only the high bits are well distributed."""
    powers, inverses = _build_power_tables(max(17, len(symbols).bit_length()))
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers[1 : len(prefix_sums)], out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * inverses[: len(prefix_sums)][
        starts
    ]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Mix the high bits of each hash into the low bits so that all bits are well distributed."""
    return (hashes ^ hashes >> 32) * np.uint64(HASH_BASE)


@cache
def _build_character_classes() -> np.ndarray:
    all_chars = (
        np.arange(_NUM_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.full(_NUM_CODE_POINTS, PUNCTUATION, np.uint8)
    for char_class, pattern in (
        (SPACE, r"\s+"),
        (LETTER, r"[^\W_]+"),
        (IDEOGRAPH, _IDEOGRAPHS),
    ):
        for match in re.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    return classes


def _hash_segment_tokens(text: str, punctuation: bool) -> np.ndarray:
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    classes = _build_character_classes().take(code_points)
    boundaries = (
        np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] == IDEOGRAPH)) + 1
    )
    span_classes = classes[boundaries[:-1]]
    token_indices = np.flatnonzero(
        (span_classes != SPACE) & (punctuation | (span_classes != PUNCTUATION))
    )
    return mixed(
        hash_substrings(
            code_points, boundaries[token_indices], boundaries[token_indices + 1]
        )
    )


def hash_tokens(text: str, punctuation: bool) -> np.ndarray:
    """Hash each alphanumeric token, each ideograph and, optionally, each punctuation sequence."""
    segments = _SEGMENT_PATTERN.findall(text) or [""]
    return np.concatenate(
        [_hash_segment_tokens(segment, punctuation) for segment in segments]
    )
