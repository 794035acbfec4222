"""Pre-tokenize texts for byte-pair encoding, splitting at exactly the same boundaries as tiktoken.

The ``regex`` package may have newer Unicode tables than tiktoken, so it can classify a character as a letter when
tiktoken treats it as unassigned. Such characters are masked during splitting. tiktoken is used only to detect which
characters it supports.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from barloom.llm.arrays import find_run_starts

# No version of Unicode will assign this character.
_UNASSIGNED_CODE_POINT = "\U0010ffff"
_LETTERS_AND_DIGITS = r"[\p{L}\p{N}]+"


class Splitter:
    """Regex pre-tokenizer. The pattern must not have capturing groups."""

    def __init__(self, pattern: str) -> None:
        self.pattern = regex.compile(pattern)
        self.too_new = _build_unsupported_chars_pattern()
        if self.pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")

    def words(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield the pre-tokens of each text. Texts must not be null."""
        for scalar, needs_mask in zip(
            texts, pc.match_substring_regex(texts, self.too_new.pattern).to_pylist()
        ):
            text = scalar.as_py()
            if needs_mask:
                yield [
                    text[slice(*match.span())]
                    for match in self.pattern.finditer(
                        self.too_new.sub(_UNASSIGNED_CODE_POINT, text)
                    )
                ]
            else:
                yield self.pattern.findall(text, concurrent=False)


@cache
def _build_unsupported_chars_pattern() -> regex.Pattern:
    """Build a character class of the letters and digits that tiktoken does not recognize.

    The class includes the mask character, so it is never empty.
    """
    characters = "".join(
        regex.findall(_LETTERS_AND_DIGITS, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe_encoding = tiktoken.Encoding(
        "sieve",
        pat_str=_LETTERS_AND_DIGITS,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    unsupported = set(characters + _UNASSIGNED_CODE_POINT) - set(
        probe_encoding.decode(probe_encoding.encode_ordinary(characters))
    )
    code_points = np.array(sorted(map(ord, unsupported)))
    runs = np.split(
        code_points, find_run_starts(code_points - np.arange(len(code_points)))
    )[1:]
    return regex.compile(
        "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"
    )
