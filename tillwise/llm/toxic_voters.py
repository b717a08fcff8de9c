"""Labeling functions for toxicity: lexicons and regex patterns that each vote toxic or abstain."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.corpus import TEXTS_PER_SLICE
from tillwise.llm.words import WordBatch, WordSplitter

# Abusive English words, by category.
LEXICONS = {
    "insults": "bastard coward cretin dumbass idiot idiots imbecile moron morons",
    "contempt": "brainless despicable idiotic lowlife scumbag subhuman",
    "profanity": "asshole bitch bullshit cunt dickhead fuck fucked fucker fucking motherfucker shit slut whore",
}
# Maps ambiguous abusive words to context words that suggest a literal meaning. An ambiguous word triggers a vote only
# when aimed at someone, or when the labels show it to be toxic and its context does not suggest the literal meaning.
LITERAL_CONTEXT_WORDS = {
    "filth garbage scum trash": """bag bags basket bath bin bins bucket burn can cans clean cleaned cleaning collect
        collected collection collector collectors compost data delete deleted disposal drain dump dumpster emptied empty
        file files floor folder heap input kitchen landfill litter memory ocean output pick picked pickup plastic pond
        pot recycle recycling remove scrub sink skim soap surface threw throw truck trucks tub waste water""",
    "cockroaches parasite parasites vermin": """animals barn blood cellar cells control crops disease eggs farmers
        host infect infected infection infects infested insects intestinal kitchen malaria pest rats species traps""",
    "clown fool freak jerk": """accident april balloon balloons birthday chicken children circus costume fish juggled
        kids knee makeup nose party rope sauce sensor storm sudden train wave weather""",
    "disgusting dumb loser losers repulsive ugly useless vile worthless": """battery bracket broken cable charges coin
        coins currency expired force game inflation magnets match milk round shares smell smelled stock sweater taste
        tasted terminal ticket toss tournament weather winner without""",
    "pathetic stupid": """attempt bug error excuse fallacy felt idea mistake mistakes myself question questions rule
        salary typo""",
}
_AMBIGUOUS_PATTERN = "|".join(" ".join(LITERAL_CONTEXT_WORDS).split())
_VIOLENCE_PATTERN = (
    "beat|bury|choke|drown|gut|hurt|kill|murder|punch|rape|shoot|stab|strangle|torture"
)
_INTENT_PATTERN = r"(i|we)(['’]ll| will| shall| want to| wanna|(['’]m| am|['’]re| are) (going to|gonna))"
# Abusive phrases, as case-insensitive RE2 patterns.
PATTERNS = {
    "threat": rf"\b{_INTENT_PATTERN} ((\w+ ){{1,4}}and |\w+ly |fucking )?({_VIOLENCE_PATTERN}) (you|your|him|her|them|every)"
    r"|\b(break|slit|smash|snap) your (face|legs|neck|skull|throat)|\bburn your (house|home)",
    "death_wish": r"\b(kill yourself|drop dead|hope you die|you(['’]re| are) (dead|(going to|gonna) die)"
    r"|you (should|will|deserve to) die)\b",
    "put_down": r"\b(shut up|go to hell|screw you|nobody likes you|i hate you|you suck|waste of (space|oxygen))\b",
    "name_calling": r"\b(you|(you|he|she|they|people)(['’]re|['’]s| are| is)"
    rf"( (a|an|all|just|nothing but|so|such|total))*)( piece of)? ({_AMBIGUOUS_PATTERN})\b",
    "masked_profanity": r"\b(f[*#@]{1,2}c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[i1]d[i1]0t|1d[i1]ot)",
}

_STEM_LENGTHS = range(3, 9)
_TERM_MASK = ~np.uint64(TEXTS_PER_SLICE - 1)
_PREFILTER_SHIFT = np.uint64(44)
# Ratio of lexicon matches to words above which a text's abuse counts as pervasive.
_COMMON_TERM_THRESHOLD = 0.005
_CONTEXT_WORDS = 8


class Vocabulary:
    """A sorted set of term hashes with fast lookup."""

    def __init__(self, terms: Sequence[np.ndarray]) -> None:
        self.terms = np.unique(np.concatenate([np.empty(0, np.uint64), *terms]))

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and vocabulary indices of the terms that are in the vocabulary."""
        prefilter = np.zeros(2 ** (64 - int(_PREFILTER_SHIFT)), bool)
        prefilter[self.terms >> _PREFILTER_SHIFT] = True
        positions = np.flatnonzero(
            prefilter[(terms >> _PREFILTER_SHIFT).view(np.int64)]
        )
        vocab_indices = np.minimum(
            np.searchsorted(self.terms, terms[positions]), len(self.terms) - 1
        )
        is_match = self.terms[vocab_indices] == terms[positions]
        return positions[is_match], vocab_indices[is_match]


class TermExtractor:
    """Extracts hashed terms from texts. Create one per task and reuse it across batches."""

    def __init__(self) -> None:
        self._splitter = WordSplitter()
        self._senses = [
            [Vocabulary([self.listed(words)]) for words in sense]
            for sense in LITERAL_CONTEXT_WORDS.items()
        ]
        (self._article,) = self.listed("the")

    def listed(self, words: str) -> np.ndarray:
        return self._splitter.split([words], [0]).hashes & _TERM_MASK

    def windows(self, texts: pa.Array) -> Iterator[WordBatch]:
        return self._splitter.windows(texts.to_pylist())

    def terms(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return word and stem hashes with their row indices, excluding ambiguous words that are used literally.

        A stem is a proper prefix of a word. The low bits of each hash are zeroed to leave room for the row index.
        """
        lengths = words.ends - words.starts
        lengths[self._literal(words)] = 0
        terms = [words.hashes[lengths > 0]]
        text_indices = [words.text_no[lengths > 0]]
        for stem_length in _STEM_LENGTHS:
            word_indices = np.flatnonzero(lengths > stem_length)
            starts = words.starts[word_indices]
            terms.append(~words.hash_characters(starts, starts + stem_length))
            text_indices.append(words.text_no[word_indices])
        return (
            np.concatenate(terms) & _TERM_MASK,
            words.rows[np.concatenate(text_indices)],
        )

    def _literal(self, words: WordBatch) -> np.ndarray:
        """Return the positions of ambiguous words that follow "the" or are near one of their literal context words."""
        terms = words.hashes & _TERM_MASK
        literal_positions = []
        for ambiguous_vocab, context_vocab in self._senses:
            positions, _ = ambiguous_vocab.find(terms)
            start, end = (
                words.text_bounds[words.text_no[positions, None] + offset]
                for offset in (0, 1)
            )
            context = terms[
                (
                    positions[:, None] + np.arange(-_CONTEXT_WORDS, _CONTEXT_WORDS + 1)
                ).clip(start, end - 1)
            ]
            has_article = context[:, _CONTEXT_WORDS - 1] == self._article
            literal_positions.append(
                positions[
                    has_article | np.isin(context, context_vocab.terms).any(axis=1)
                ]
            )
        return np.concatenate(literal_positions)


@dataclass(frozen=True)
class LabelingFunctions:
    """One labeling function per lexicon and per pattern, plus two for the total count and density of lexicon matches."""

    lexicons: Mapping[str, np.ndarray]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, "repeated", "pervasive", *self.patterns]

    def ballots(
        self, texts: pa.Array, windows: Iterable[WordBatch], extractor: TermExtractor
    ) -> np.ndarray:
        """Apply the labeling functions and return each text's votes as a bitmask."""
        vocab = Vocabulary(list(self.lexicons.values()))
        membership_masks = [
            np.isin(vocab.terms, lexicon)
            for lexicon in (*self.lexicons.values(), vocab.terms)
        ]
        counts = np.zeros((len(membership_masks) + 1, len(texts)))
        for words in windows:
            terms, rows = extractor.terms(words)
            positions, vocab_indices = vocab.find(terms)
            counts[:-1] += [
                np.bincount(rows[positions], is_member[vocab_indices], len(texts))
                for is_member in membership_masks
            ]
            counts[-1, words.rows] += np.diff(words.text_bounds)
        *lexicon_hits, total_hits, word_counts = counts
        votes = [
            *(hits > 0 for hits in lexicon_hits),
            total_hits > 1,
            total_hits > _COMMON_TERM_THRESHOLD * word_counts,
            *(
                pc.match_substring_regex(texts, pattern, ignore_case=True)
                for pattern in self.patterns.values()
            ),
        ]
        return np.column_stack(votes) @ (1 << np.arange(len(votes)))

    def votes(self, vote_masks: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a binary matrix with one row per mask and one column per labeling function."""
        return (vote_masks[:, None] >> np.arange(len(self.names))) & 1
