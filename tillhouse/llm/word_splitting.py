"""Pre-tokenization: split texts into the words that a byte-level tokenizer encodes independently."""

import re
import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import regex

# The pre-tokenization pattern used by common byte-level tokenizers.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


def split_words(texts: Sequence[str], pattern: str = WORD_PATTERN) -> pa.ListArray:
    """Return the matches of `pattern` in each text. `texts` must not be empty.

    `WORD_PATTERN` has a vectorized fast path that derives word boundaries from adjacent character classes and
    slices the UTF-8 bytes of the whole batch. This is several times faster than creating a Python string per word.
    """
    if pattern != WORD_PATTERN:
        return pa.concat_arrays(
            [
                pa.array([regex.findall(pattern, text)], pa.list_(pa.string()))
                for text in texts
            ]
        )
    joined_text = "".join(texts)
    text_bounds = np.cumsum([0, *map(len, texts)])
    word_bounds = _find_word_boundaries(joined_text, text_bounds)
    utf8_bytes = joined_text.encode()
    is_char_start = np.r_[np.frombuffer(utf8_bytes, np.uint8) >> 6 != 0b10, True]
    offsets = np.flatnonzero(is_char_start)[word_bounds].astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(utf8_bytes)
    )
    return pa.ListArray.from_arrays(
        word_bounds.searchsorted(text_bounds).astype(np.int32), words
    )


def _find_word_boundaries(joined_text: str, text_bounds: np.ndarray) -> np.ndarray:
    """Return the character offset of each `WORD_PATTERN` match, plus the end offset of the last one."""
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
    char_classes = _build_char_class_table()[code_points]
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_bounds] = True
    is_word_start = is_text_start.copy()
    # Split the last whitespace character before a word from its run. If it is a space, it becomes the word's prefix.
    is_last_whitespace = (
        (char_classes[:-1] == _BLANK)
        & (char_classes[1:] != _BLANK)
        & ~is_text_start[1:-1]
    )
    is_word_start[:-2] |= is_last_whitespace
    is_word_start[1:-1] |= (char_classes[:-1] != char_classes[1:]) & ~(
        is_last_whitespace & (code_points[:-1] == ord(" "))
    )
    for start, end in map(re.Match.span, _CONTRACTION.finditer(joined_text)):
        if is_word_start[start] and not (
            is_text_start[start + 1] or is_text_start[end - 1]
        ):
            is_word_start[start + 1], is_word_start[end] = False, True
    return np.flatnonzero(is_word_start)


@cache
def _build_char_class_table() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_BLANK, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    return char_classes
