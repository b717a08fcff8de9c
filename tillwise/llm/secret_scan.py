"""Scan text for passwords, keys and tokens, evaluating all rules in a single pass over the bytes.

A combined automaton marks where matches end. From those few offsets, each rule's own automaton scans backward to find
match starts, then forward to select the leftmost-longest match. There is no backtracking.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillwise.llm.automata import SEPARATOR, Automaton, compile_patterns
from tillwise.llm.corpus import iter_slices, to_utf8_bytes

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
        }
    )
)
_WINDOW_BYTES = 2**21


@dataclass(frozen=True)
class SecretRule:
    """A rule for one ``kind`` of secret: a prefix (``lead``) followed by a ``value`` of at least ``min_length`` bytes.

    A match with a shorter value is discarded but still consumes its input. Checking the length after matching keeps
    the automaton small, so use counted repetition only if short matches are common. The value must not be empty.
    """

    kind: str
    lead: str
    value: str
    min_length: int = 0


_TOKEN = "[A-Za-z0-9+/_.=-]+"

# Credential assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        """(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        _TOKEN,
        6,
    ),
    SecretRule("access", "", "AKIA[A-Z0-9]+", 20),
    SecretRule("hex", "", "[0-9a-f]{24,}"),
)
# The base rules plus the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule("bearer", "[Bb]earer +", _TOKEN, 20),
    SecretRule(
        "prefixed_token",
        "",
        "(?:gh[pousr]_|glpat-|xox[abps]-|[rs]k_live_|AIza|eyJhbG)[A-Za-z0-9_.-]+",
        24,
    ),
    SecretRule("url_password", "://[A-Za-z0-9_.%-]+:", r"[^\x00-\x20/:@]+@", 4),
    SecretRule(
        "private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", r"[A-Za-z0-9+/=\r\n]+", 32
    ),
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a ``secrets`` column listing all matches in ``text``, ordered by start offset and then by rule.

    Each match has its rule's ``kind`` and the zero-based character offsets ``start``, ``end`` and ``value_start``.
    Each rule yields non-overlapping, leftmost-longest matches. Matches from different rules may overlap.

    Rows are scanned independently with no shuffle, so ids, ties and duplicates have no effect. Null and empty texts
    have no secrets. Scanning a text uses about eight times its size in memory. Other columns pass through, but an
    existing ``secrets`` column is overwritten. Empty input returns an empty result.
    """
    return docs.withColumn("secrets", secret_spans("text", rules))


def secret_spans(text_column: str, rules: Sequence[SecretRule] = RULES) -> Column:
    """Return the secret spans in any text column, in the format described in ``find_secrets``."""
    combined_automaton = compile_patterns(
        [f"(?:{rule.lead})(?:{rule.value})" for rule in rules], anywhere=True
    )
    matchers = [_Matcher(rule) for rule in rules]

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts):
                yield pa.array(
                    _find_spans(
                        texts[row_slice].to_pylist(), combined_automaton, matchers
                    ),
                    _SPANS_TYPE,
                )

    return F.arrow_udf(scan, from_arrow_type(_SPANS_TYPE))(to_utf8_bytes(text_column))


class _TransitionTable:
    """An automaton stored as plain lists for byte-by-byte traversal. Transitions to a dead state are -1."""

    def __init__(self, automaton: Automaton) -> None:
        is_dead = (automaton.moves.T == np.arange(len(automaton.moves))).all(axis=0) & (
            automaton.accepts == 0
        )
        self.moves = np.where(is_dead[automaton.moves], -1, automaton.moves)[
            :, automaton.classes
        ].tolist()
        self.accepting = set(np.flatnonzero(automaton.accepts).tolist())

    def accepted(self, data: bytes, offsets: range) -> Iterator[int]:
        """Consume the bytes at ``offsets`` in order, yielding each offset that reaches an accepting state."""
        transitions = self.moves
        accepting = self.accepting
        state = 0
        for offset in offsets:
            if (state := transitions[state][data[offset]]) < 0:
                return
            if state in accepting:
                yield offset


class _Matcher:
    """Finds match boundaries for a single rule."""

    def __init__(self, rule: SecretRule) -> None:
        self.rule = rule
        pattern = f"(?:{rule.lead})(?:{rule.value})"
        self._forwards, self._backwards = (
            _TransitionTable(compile_patterns([pattern], backwards=reverse))
            for reverse in (False, True)
        )
        self._past_lead = _TransitionTable(
            compile_patterns([f"(?:{rule.lead})(?:.|\n)"])
        )
        self._value_backwards = _TransitionTable(
            compile_patterns([rule.value], backwards=True)
        )

    def matches(self, data: bytes, end_mask: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, value_start)`` for each match. ``end_mask`` is 1 at every byte that can end a match."""
        start_mask = self._first_bytes(data, end_mask)
        end = 0
        while (start := start_mask.find(1, end)) >= 0:
            end = max(self._forwards.accepted(data, range(start, len(data)))) + 1
            if end - start >= self.rule.min_length:
                value_start = self._value_start(data, range(start, end))
                if end - value_start >= self.rule.min_length:
                    yield start, end, value_start

    def _first_bytes(self, data: bytes, end_mask: bytes) -> bytearray:
        """Mark match starts in one backward scan from all match ends, so overlapping matches cause no rescanning."""
        transitions = self._backwards.moves
        accepting = self._backwards.accepting
        start_mask, states, offset = bytearray(len(data)), set(), len(data)
        while (offset := offset - 1 if states else end_mask.rfind(1, 0, offset)) >= 0:
            if end_mask[offset]:
                states.add(0)
            states = {transitions[state][data[offset]] for state in states}
            states.discard(-1)
            start_mask[offset] = not accepting.isdisjoint(states)
        return start_mask

    def _value_start(self, data: bytes, match_range: range) -> int:
        """Return the end offset of the longest prefix for which the rest of the match is a valid value."""
        prefix_ends = set(self._past_lead.accepted(data, match_range))
        return next(
            offset
            for offset in self._value_backwards.accepted(data, match_range[::-1])
            if offset in prefix_ends
        )


def _find_spans(
    texts: list[bytes], combined_automaton: Automaton, matchers: Sequence[_Matcher]
) -> list[list[tuple]]:
    data = bytes([SEPARATOR]).join([*texts, b""])
    accept_masks = np.empty(len(data), combined_automaton.accepts.dtype)
    state = 0
    for window_start in range(0, len(data), _WINDOW_BYTES):
        window = slice(window_start, window_start + _WINDOW_BYTES)
        states = combined_automaton.states_after(
            np.frombuffer(data, np.uint8)[window], state
        )
        accept_masks[window], state = combined_automaton.accepts.take(states), int(
            states[-1]
        )

    matched_rules_mask = int(np.bitwise_or.reduce(accept_masks))
    matches = sorted(
        (start, rule_index, end, value_start)
        for rule_index, matcher in enumerate(matchers)
        if matched_rules_mask >> rule_index & 1
        for start, end, value_start in matcher.matches(
            data, ((accept_masks & (1 << rule_index)) != 0).tobytes()
        )
    )

    def count_chars(start: int, end: int) -> int:
        return len(data[start:end].decode(errors="replace"))

    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    text_indices = (
        np.searchsorted(text_starts, [start for start, *_ in matches], "right") - 1
    )
    spans = [[] for _ in texts]
    byte_offset = 0
    char_offset = 0
    for text_index, (start, rule_index, end, value_start) in zip(text_indices, matches):
        if not spans[text_index]:
            byte_offset = text_starts[text_index]
            char_offset = 0
        byte_offset, char_offset = start, char_offset + count_chars(byte_offset, start)
        kind = matchers[rule_index].rule.kind
        spans[text_index].append(
            (
                kind,
                char_offset,
                char_offset + count_chars(start, end),
                char_offset + count_chars(start, value_start),
            )
        )
    return spans
