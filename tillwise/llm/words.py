"""Tokenize texts into size-bounded arrays of word hashes."""

import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOW_CHARACTERS = 2**20
_UNSEEN = 2**32 - 1
_KANA_AND_IDEOGRAPHS = range(0x3040, 0xA000)

SpanHash = Callable[[np.ndarray | slice, np.ndarray | slice], np.ndarray]


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to unsigned 64-bit values so that all bits are well distributed."""
    mixed = (values ^ (values >> np.uint64(32))) * np.uint64(_HASH_BASE)
    return mixed ^ (mixed >> np.uint64(29))


@dataclass
class WordBatch:
    """Words from several texts, or from a window of one. Offsets are character indices into the newline-joined texts."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_no: np.ndarray
    text_offsets: np.ndarray
    # Index of the first word of each text and of each line, followed by the total word count.
    text_bounds: np.ndarray
    line_bounds: np.ndarray
    folded: np.ndarray
    hash_characters: SpanHash
    # Row index of each text in the input batch, and the window's word and character offsets within a long text.
    rows: np.ndarray
    words_before: int = 0
    characters_before: int = 0

    def in_one_text(self, start_positions: np.ndarray, length: int) -> np.ndarray:
        """Return the start positions whose span of ``length`` words doesn't cross a text boundary."""
        return start_positions[
            start_positions + length
            <= self.text_bounds[self.text_no[start_positions] + 1]
        ]

    def place_in_text(self, positions: np.ndarray) -> np.ndarray:
        return (
            positions - self.text_bounds[self.text_no[positions]] + self.words_before
        ).astype(np.int32)

    def speller(self) -> Callable[[int, int], str]:
        """Return a function that decodes the words in ``[start, end)`` as lowercase, single-spaced text."""
        delimited = np.insert(self.folded, self.ends, ord(" "))
        normalized_text = delimited[delimited != 0].tobytes().decode("utf-32-le")
        word_offsets = np.append(0, np.cumsum(self.ends - self.starts + 1))
        return lambda start, end: normalized_text[
            word_offsets[start] : word_offsets[end] - 1
        ]


class WordSplitter:
    """Case-insensitive tokenizer for runs of letters, marks and digits. Each kana or ideograph is a separate word.

    A splitter caches lookup tables that are expensive to build, so create one per task and reuse it across batches.
    """

    def __init__(self) -> None:
        self._folding = np.full(sys.maxunicode + 1, _UNSEEN, np.uint32)
        self._powers = self._inverses = np.empty(0, np.uint64)

    def windows(self, texts: Sequence[bytes], overlap: int = 0) -> Iterator[WordBatch]:
        """Yield one batch for all short texts, then each long text in windows that overlap by ``overlap`` words."""
        short_rows = [
            row for row, text in enumerate(texts) if len(text) <= _WINDOW_CHARACTERS
        ]
        if short_rows:
            yield self.split(
                [texts[row].decode(errors="replace") for row in short_rows], short_rows
            )
        for row in sorted(set(range(len(texts))) - set(short_rows)):
            yield from self._windows_of(
                texts[row].decode(errors="replace"), row, overlap
            )

    def _windows_of(self, text: str, row: int, overlap: int) -> Iterator[WordBatch]:
        char_offset = 0
        word_offset = 0
        window_size = _WINDOW_CHARACTERS
        while True:
            words = self.split([text[char_offset : char_offset + window_size]], [row])
            words.words_before, words.characters_before = word_offset, char_offset
            if char_offset + window_size >= len(text):
                yield words
                return
            # The last word may be truncated, so defer it to the next window.
            num_complete = len(words.hashes) - 1
            if num_complete <= overlap:
                window_size *= 2
                continue
            yield replace(
                words,
                **{
                    name: getattr(words, name)[:num_complete]
                    for name in ("hashes", "starts", "ends", "text_no")
                },
                **{
                    name: getattr(words, name).clip(max=num_complete)
                    for name in ("text_bounds", "line_bounds")
                },
            )
            char_offset += int(words.starts[num_complete - overlap]) - 1
            word_offset = word_offset + num_complete - overlap
            window_size = _WINDOW_CHARACTERS

    def split(self, texts: Sequence[str], rows: Sequence[int]) -> WordBatch:
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        folded = self._fold(code_points)
        is_word_char = folded != 0
        is_joinable = is_word_char & (
            (folded < _KANA_AND_IDEOGRAPHS.start)
            | (folded >= _KANA_AND_IDEOGRAPHS.stop)
        )
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
        ends = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1

        text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        text_bounds = np.searchsorted(starts, text_offsets)
        hash_characters = self.span_hash(folded)
        return WordBatch(
            hashes=hash_characters(starts, ends),
            starts=starts,
            ends=ends,
            text_no=np.repeat(np.arange(len(texts)), np.diff(text_bounds)),
            text_offsets=text_offsets,
            text_bounds=text_bounds,
            line_bounds=np.searchsorted(
                starts, np.flatnonzero(code_points == ord("\n"))
            ),
            folded=folded,
            hash_characters=hash_characters,
            rows=np.array(rows),
        )

    def span_hash(self, values: np.ndarray) -> SpanHash:
        """Return a vectorized function that computes a polynomial hash of ``values[start:end]`` in O(1) per span."""
        if len(values) >= len(self._powers):
            self._powers, self._inverses = (
                np.cumprod(
                    np.full(
                        len(values) * 5 // 4 + 1,
                        pow(_HASH_BASE, exponent, 2**64),
                        np.uint64,
                    )
                )
                for exponent in (1, -1)
            )
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, self._powers[: len(values)], out=prefix_sums[1:])
        np.cumsum(prefix_sums, out=prefix_sums)
        inverses = self._inverses[: len(prefix_sums)]
        return lambda starts, ends: mix_hash(
            (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]
        )

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        """Lowercase each code point, mapping word separators to zero."""
        folded = self._folding.take(code_points)
        if folded.max() < _UNSEEN:
            return folded
        for code_point in np.unique(code_points[folded == _UNSEEN]).tolist():
            is_word_char = unicodedata.category(chr(code_point))[0] in "LMN"
            self._folding[code_point] = (
                ord(chr(code_point).lower()[0]) if is_word_char else 0
            )
        return self._folding.take(code_points)
