"""Tokenizers that map each token to its bytes, so that tokens from different vocabularies can be aligned.

Both tokenizer types encode text with a leading space and treat special token strings as plain text.
"""

import itertools
import re
from collections.abc import Callable, Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillwise.llm.corpus import iter_slices

_SPACE = 0x20
# Include newline so that scripts written without spaces are still split, one line per word.
_WORD_DELIMITERS = b" \n"
_BATCH_BYTES = 2**17
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(_SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)
_PROBE_TEXT = (
    "  It's 12\t a\n\n b  (c) é  d 漢字 's . e.\nf\r\ng\n\n\n漢。\n12\t\n's \nh "
)

_EncodeFn = Callable[[list[str]], list[list[int]]]


class ByteTokenizer:
    """Wraps a SentencePiece ``.model`` or a byte-level ``.json`` tokenizer from the ``tokenizers`` library.

    When ``pretokenize`` splits on the delimiters in ``word_openers``, each piece has the same tokens in isolation as
    in context. Each distinct word then needs encoding only once, which is many times faster and avoids encoding a long
    text in one piece.
    """

    def __init__(self, path: str) -> None:
        vocab_bytes, self._encode = (
            _load_sentencepiece_tokenizer
            if path.endswith(".model")
            else _load_byte_level_tokenizer
        )(path)
        self._spellings = pa.array(vocab_bytes, pa.binary())
        self.token_bytes = np.array([len(token) for token in vocab_bytes])
        self.word_openers = {
            delimiter
            for delimiter in _WORD_DELIMITERS
            if self._cuts_before(delimiter, vocab_bytes)
        }

    def encode(self, pieces: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return the token ids of each piece from ``pretokenize``, and whether they round-trip to its exact bytes."""
        id_batches = [pa.array([], pa.list_(pa.int32()))]
        for row_slice in iter_slices(pieces, _BATCH_BYTES):
            texts = pieces[row_slice].to_numpy(zero_copy_only=False)
            id_batches.append(
                pa.array(
                    self._encode([text.decode(errors="replace") for text in texts]),
                    id_batches[0].type,
                )
            )
        ids = pa.concat_arrays(id_batches)
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, self._spellings.take(ids.values)), b""
        )
        return ids, pc.equal(decoded, pieces).to_numpy(zero_copy_only=False)

    def _cuts_before(self, delimiter: int, vocab_bytes: list[bytes]) -> bool:
        probes = (
            pretokenize(pa.array([_PROBE_TEXT.encode()]), delimiters)[0]
            for delimiters in ([], [delimiter])
        )
        unsplit_ids, split_ids = (self.encode(probe)[0].values for probe in probes)
        return unsplit_ids == split_ids and not any(
            map(re.compile(b"[!-~]%c" % delimiter).search, vocab_bytes)
        )


def pretokenize(
    texts: pa.Array, delimiters: Collection[int]
) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to each text and split it before every isolated delimiter byte that starts a word.

    Returns the pieces and the index of each piece's source text. Empty texts produce no pieces.
    """
    prefixed_texts = pc.binary_join_element_wise(
        pc.if_else(pc.equal(texts, b""), b"", b" "), texts, b""
    )
    text_ends = np.cumsum(pc.binary_length(prefixed_texts).to_numpy(), dtype=np.int32)
    data = np.frombuffer(prefixed_texts.buffers()[2], np.uint8)[: text_ends[-1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[0] = is_boundary[text_ends] = True
    can_start_word = (data[:-2] != _SPACE) & ~_IS_WHITESPACE_LEAD_BYTE[data[2:]]
    for delimiter in delimiters:
        is_boundary[1:-2] |= can_start_word & (data[1:-1] == delimiter)
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), prefixed_texts.buffers()[2]],
    )
    return pieces, np.repeat(
        np.arange(len(texts), dtype=np.int32),
        np.diff(np.searchsorted(offsets, text_ends), prepend=0),
    )


def _load_byte_level_tokenizer(path: str) -> tuple[list[bytes], _EncodeFn]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Visible Latin-1 characters map to their own byte. Code points from 256 up map to the remaining bytes in order.
    extra_code_points = itertools.count(256)
    code_point_to_byte = {
        (
            byte
            if chr(byte).isprintable() and byte != _SPACE
            else next(extra_code_points)
        ): byte
        for byte in range(256)
    }
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return (
        [
            token.translate(code_point_to_byte).encode("latin-1", "replace")
            for token in tokens
        ],
        lambda texts: [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ],
    )


def _load_sentencepiece_tokenizer(path: str) -> tuple[list[bytes], _EncodeFn]:
    model = SentencePieceProcessor(model_file=path)

    def get_token_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def encode(texts: list[str]) -> list[list[int]]:
        # SentencePiece adds its own leading space. Before a newline, that space is an extra token and must be dropped.
        encoded = model.encode(
            [text.removeprefix(" ") for text in texts], num_threads=1
        )
        return [
            ids if text.startswith(" ") else ids[1:]
            for text, ids in zip(texts, encoded)
        ]

    return list(map(get_token_bytes, range(len(model)))), encode
