"""Compile byte-level regular expressions into one minimal, array-backed deterministic finite automaton (DFA)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from re import _parser
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can safely delimit texts.
SEPARATOR = 0xFF
MAX_PATTERNS = 64
MAX_STATES = 2**15

_BYTES = frozenset(range(SEPARATOR))
_LANE_BYTES = 500


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0 and transition table ``moves[state, classes[byte]]``.

    ``accepts[state]`` is a bitmask of the patterns accepted in that state.
    """

    classes: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray

    def states_after(self, data: np.ndarray, state: int = 0) -> np.ndarray:
        """Run the DFA from ``state`` and return the state after each byte.

        The input is split into lanes that run in lockstep, each speculatively starting in state 0. Each lane is then
        replayed from the previous lane's actual end state until both runs converge, usually within a byte or two.
        """
        symbols = np.zeros((-(-len(data) // _LANE_BYTES), _LANE_BYTES), np.uint8)
        symbols.ravel()[: len(data)] = self.classes.take(data)
        steps = np.empty(symbols.shape[::-1], np.int32)
        lane_states = np.zeros(len(symbols), np.int32)
        transitions = self.moves.ravel()
        class_count = self.moves.shape[1]
        for step, column in zip(steps, np.ascontiguousarray(symbols.T)):
            lane_states = transitions.take(
                lane_states * class_count + column, out=step, mode="clip"
            )

        states = steps.T.ravel()
        states_view = memoryview(states)
        symbols_view = memoryview(symbols.ravel())
        transitions_view = memoryview(transitions)
        for lane_start in range(0, len(states), _LANE_BYTES):
            for offset in range(lane_start, lane_start + _LANE_BYTES):
                state = transitions_view[state * class_count + symbols_view[offset]]
                if state == states_view[offset]:
                    break
                states_view[offset] = state
            state = states_view[lane_start + _LANE_BYTES - 1]
        return states[: len(data)]


def compile_patterns(
    patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """Compile ``patterns`` into a DFA that accepts wherever a match ends.

    Matches are anchored at the first byte read unless ``anywhere`` is set. With ``backwards``, the DFA expects input
    from the last byte to the first. Patterns use Python syntax, limited to literals, explicit character classes,
    groups, alternation, greedy quantifiers and ``(?i:...)`` for ASCII letters. Other constructs raise ``ValueError``.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"One automaton takes at most {MAX_PATTERNS} patterns.")
    nfa = _GlushkovNFA(backwards)
    fragments = [nfa.of_pattern(pattern) for pattern in patterns]
    classes, transitions, subsets = _subset_construction(
        nfa, sum(fragment.first for fragment in fragments), anywhere
    )
    accepts = [
        sum(1 << i for i, fragment in enumerate(fragments) if fragment.last & subset)
        for subset in subsets
    ]
    return _minimize_dfa(
        Automaton(
            classes,
            transitions,
            np.array(accepts, np.min_scalar_type(2 ** len(patterns) - 1)),
        )
    )


class _Fragment(NamedTuple):
    """A subexpression's first and last position sets, as bitmasks, and whether it matches the empty string."""

    first: int = 0
    last: int = 0
    is_optional: bool = True


class _GlushkovNFA:
    """A position automaton: an NFA with one state per symbol occurrence in the patterns (Glushkov, 1961)."""

    def __init__(self, backwards: bool) -> None:
        self.backwards = backwards
        # Position 0 is the start state, before any byte is read.
        self.matches: list[frozenset[int]] = [frozenset()]
        self.follows = [0]

    def of_pattern(self, pattern: str) -> _Fragment:
        parsed = _parser.parse(pattern.encode())
        fragment = self._sequence(
            parsed, bool(parsed.state.flags & _parser.SRE_FLAG_IGNORECASE)
        )
        if fragment.is_optional:
            raise ValueError(f"{pattern} matches the empty text.")
        return fragment

    def _sequence(self, nodes: Sequence, ignore_case: bool) -> _Fragment:
        fragments = [
            self._node(str(opcode), argument, ignore_case) for opcode, argument in nodes
        ]
        return self._chain(fragments[::-1] if self.backwards else fragments)

    def _node(self, opcode: str, argument, ignore_case: bool) -> _Fragment:
        if opcode == "SUBPATTERN":
            _, add_flags, del_flags, nodes = argument
            flag = _parser.SRE_FLAG_IGNORECASE
            return self._sequence(
                nodes, bool(add_flags & flag or ignore_case and not del_flags & flag)
            )
        if opcode == "BRANCH":
            first_sets, last_sets, nullable = zip(
                *(self._sequence(nodes, ignore_case) for nodes in argument[1])
            )
            return _Fragment(sum(first_sets), sum(last_sets), any(nullable))
        if opcode == "MAX_REPEAT":
            min_count, max_count, nodes = argument
            is_unbounded = max_count == _parser.MAXREPEAT
            copies = [
                self._sequence(nodes, ignore_case)
                for _ in range(max(min_count, 1) if is_unbounded else max_count)
            ]
            if is_unbounded:
                self._link(copies[-1].last, copies[-1].first)
            return self._chain(
                [
                    *copies[:min_count],
                    *(copy._replace(is_optional=True) for copy in copies[min_count:]),
                ]
            )
        self.matches.append(_matched_bytes(opcode, argument, ignore_case))
        self.follows.append(0)
        position_bit = 1 << (len(self.matches) - 1)
        return _Fragment(position_bit, position_bit, False)

    def _chain(self, fragments: Sequence[_Fragment]) -> _Fragment:
        combined = _Fragment()
        for fragment in fragments:
            self._link(combined.last, fragment.first)
            combined = _Fragment(
                combined.first | fragment.first * combined.is_optional,
                fragment.last | combined.last * fragment.is_optional,
                combined.is_optional and fragment.is_optional,
            )
        return combined

    def _link(self, last_set: int, first_set: int) -> None:
        for position in _iter_set_bits(last_set):
            self.follows[position] |= first_set


def _matched_bytes(opcode: str, argument, ignore_case: bool) -> frozenset[int]:
    shorthands = {
        "ANY": [("NEGATE", None), ("LITERAL", 10)],
        "NOT_LITERAL": [("NEGATE", None), ("LITERAL", argument)],
    }
    byte_set, is_negated = set(), False
    for item_opcode, value in (
        argument if opcode == "IN" else shorthands.get(opcode, [(opcode, argument)])
    ):
        match str(item_opcode):
            case "NEGATE":
                is_negated = True
            case "LITERAL":
                byte_set.add(value)
            case "RANGE":
                byte_set.update(range(value[0], value[1] + 1))
            case other:
                raise ValueError(
                    f"An automaton can't be built from a pattern with {other}."
                )
    if ignore_case:
        byte_set.update(bytes(byte_set).swapcase())
    return _BYTES - byte_set if is_negated else _BYTES & byte_set


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (position := mask.bit_length() - 1)
        mask ^= 1 << position


def _subset_construction(
    nfa: _GlushkovNFA, first_set: int, anywhere: bool
) -> tuple[np.ndarray, np.ndarray, list]:
    """Determinize the NFA, returning the byte classes, the transition table and each DFA state's position set."""
    byte_masks = [
        sum(1 << i for i, byte_set in enumerate(nfa.matches) if byte in byte_set)
        for byte in range(256)
    ]
    class_masks = list(dict.fromkeys(byte_masks))
    follow_sets = [first_set, *nfa.follows[1:]]
    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        successors = first_set if anywhere else 0
        for position in _iter_set_bits(subset):
            successors |= follow_sets[position]
        for class_mask in class_masks:
            transitions.append(
                state_ids.setdefault(successors & class_mask, len(state_ids))
            )
            if len(state_ids) > len(subsets):
                subsets.append(successors & class_mask)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need over {MAX_STATES} states; counted repeats multiply them."
            )
    classes = np.array(
        [class_masks.index(byte_mask) for byte_mask in byte_masks], np.uint8
    )
    return classes, np.array(transitions, np.int32).reshape(len(subsets), -1), subsets


def _minimize_dfa(dfa: Automaton) -> Automaton:
    """Merge equivalent states by partition refinement (Moore, 1956)."""

    def assign_block_ids(signatures: np.ndarray) -> np.ndarray:
        seen = {}
        return np.array(
            [
                seen.setdefault(signature.tobytes(), len(seen))
                for signature in signatures
            ],
            np.int32,
        )

    blocks = assign_block_ids(dfa.accepts)
    block_count = 0
    while block_count < (block_count := blocks.max() + 1):
        blocks = assign_block_ids(np.column_stack([blocks, blocks[dfa.moves]]))
    _, representatives = np.unique(blocks, return_index=True)
    return Automaton(
        dfa.classes, blocks[dfa.moves[representatives]], dfa.accepts[representatives]
    )
