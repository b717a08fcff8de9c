"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillwise.llm.corpus import split_batches

ID_BYTES = 4

_BATCH_BYTES = 2**25
_LATIN_LETTERS = "".join(
    letter for letter in map(chr, range(0x180)) if letter.lower().isalpha()
)
_PUNCTUATION = ".,;:!?"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder`` (default ``$TOKENIZER_DIR``). It must exist on every executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def unpack_token_ids(packed: pa.Array) -> pa.Array:
    """Unpack binary token ids into integer arrays."""
    offsets = np.append(0, pc.binary_length(packed)).cumsum() // ID_BYTES
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.frombuffer(b"".join(packed.to_pylist()), "<i4")
    )


class TokenEncoder:
    """Encodes each text as its token ids followed by ``eos_id``, packed as little-endian uint32.

    A tokenizer that ignores case and whitespace gives a word the same ids regardless of context, so each distinct word
    in a batch is encoded only once, which is many times faster. A probe string checks for this property and sets
    ``goes_by_words``; if the check fails, the encoder falls back to tokenizing full texts.
    """

    def __init__(self, tokenizer_path: str, eos_id: int) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = eos_id.to_bytes(ID_BYTES, "little")
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LATIN_LETTERS
        }
        probe_words = " ".join(
            f"{letter}n{letter}{_PUNCTUATION[ord(letter) % len(_PUNCTUATION)]}"
            for letter in _LATIN_LETTERS
        )
        probe = pa.array(
            [f" It's  12\t\v\f\r\n{_LATIN_LETTERS}{_PUNCTUATION} {probe_words}\n"]
        )
        self.goes_by_words = self._word_by_word(probe) == self._whole(probe)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode UTF-8 texts as packed token ids. Invalid bytes are decoded as the replacement character."""
        try:
            texts = texts.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )
        packed = self._word_by_word(texts) if self.goes_by_words else self._whole(texts)
        return pc.binary_join_element_wise(packed, self._end, b"")

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches with the ``text`` column replaced by packed ``ids``."""
        for batch in split_batches(batches, _BATCH_BYTES, max_rows=_BATCH_BYTES):
            yield batch.drop_columns("text").append_column(
                "ids", self.encode(batch["text"])
            )

    def _whole(self, texts: pa.Array) -> pa.Array:
        return _pack_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        encoded_words, text_offsets = _dictionary_encode_words(texts)
        unique_words = encoded_words.dictionary
        pa.default_memory_pool().release_unused()
        # Lowercasing and stripping trailing punctuation leaves fewer distinct words to tokenize.
        is_latin_word = pc.match_substring_regex(
            unique_words, f"^[{_LATIN_LETTERS}]+[{_PUNCTUATION}]*$"
        )
        stems = pc.if_else(
            is_latin_word,
            pc.ascii_lower(pc.ascii_rtrim(unique_words, _PUNCTUATION)),
            "",
        ).dictionary_encode()
        remainders = pc.if_else(
            is_latin_word, pc.utf8_ltrim(unique_words, _LATIN_LETTERS), unique_words
        ).dictionary_encode()
        ids = pc.binary_join_element_wise(
            self._letters(stems.dictionary).take(stems.indices),
            self._whole(remainders.dictionary).take(remainders.indices),
            b"",
        )
        _, word_offsets, packed = ids.take(encoded_words.indices).buffers()
        return _build_binary_array(
            np.frombuffer(word_offsets, np.int32)[text_offsets], packed
        )

    def _letters(self, stems: pa.Array) -> pa.Array:
        """Encode runs of Latin letters directly with the tokenizer's model, since they need no splitting."""
        normalized = (
            stem if stem.isascii() else stem.translate(self._spelling)
            for stem in stems.to_pylist()
        )
        return _pack_token_ids(
            [token.id for token in tokens]
            for tokens in map(self._tokenizer.model.tokenize, normalized)
        )

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            letter
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
        )


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words as a flat, dictionary-encoded array, and each text's offset into it."""
    words = pc.ascii_split_whitespace(texts)
    return words.flatten().dictionary_encode(), np.array(words.offsets)


def _pack_token_ids(id_lists: Iterator[list[int]]) -> pa.Array:
    ids, offsets = array("I"), array("i", [0])
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return _build_binary_array(
        np.array(offsets, np.int32) * ID_BYTES, pa.py_buffer(np.array(ids, "<u4"))
    )


def _build_binary_array(offsets: np.ndarray, data: pa.Buffer) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), data]
    )
