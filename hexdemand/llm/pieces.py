"""Vectorized pre-tokenization for byte-level BPE over batches of texts.

Pre-token boundaries match the regex
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

import sys

import numpy as np

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_SURROGATES = range(0xD800, 0xE000)
_CHARACTERS_PER_BATCH = 1 << 15


def build_character_classes() -> np.ndarray:
    """Map every code point to its character class using the ``tokenizers`` Unicode tables.

    Python's own tables may use a different Unicode version. Only the driver needs the library.
    """
    from tokenizers import Regex
    from tokenizers.normalizers import Replace

    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for batch in np.array_split(code_points, len(code_points) // _CHARACTERS_PER_BATCH):
        characters = batch.tobytes().decode("utf-32-le")
        for char_class, exclude_pattern in (
            (_LETTER, r"\P{L}+"),
            (_NUMBER, r"\P{N}+"),
            (_SPACE, r"\S+"),
        ):
            char_classes[
                _code_points(
                    Replace(Regex(exclude_pattern), "").normalize_str(characters)
                )
            ] = char_class
    return char_classes


def find_pretoken_starts(
    data: np.ndarray, text_starts: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return a mask of the bytes that start a pre-token in `data`, which must be valid UTF-8.

    `text_starts` marks the first byte of each text. Both masks end with an extra True sentinel.
    """
    byte_classes = _classify_bytes(data, char_classes)
    starts = text_starts.copy()
    starts[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before a word. An ASCII space becomes its prefix.
    is_space = byte_classes == _SPACE
    last_space_idx = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~text_starts[1:-1])
    starts[last_space_idx + 1] = data[last_space_idx] != ord(" ")
    while (is_continuation_byte := data[last_space_idx] >> 6 == 0b10).any():
        last_space_idx -= is_continuation_byte
    starts[last_space_idx] = True

    apostrophes = np.flatnonzero((data == ord("'")) & starts[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~text_starts[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True
    return starts


def _classify_bytes(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(char_classes[:256].tobytes()), np.uint8
    )
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_idx]
    code_points = _code_points(non_ascii_bytes.tobytes().decode())
    byte_classes[non_ascii_idx] = char_classes[code_points][
        np.cumsum(non_ascii_bytes >= 0xC0) - 1
    ]
    return byte_classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
