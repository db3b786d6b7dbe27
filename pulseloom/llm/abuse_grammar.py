"""A weighted finite-state grammar for detecting abusive clauses.

A lexicon maps tokens to symbols, which pass through five small transducers that each emit a symbol
and a weight. Two detect attacks (insults, threats) and three adjust for context (target, negation,
reported speech). They are composed into a single automaton by multiplying their weights. A clause
is scored from the attacks emitted within it, so "you are an idiot" scores high, while "you are not
an idiot" and "she said you are an idiot" score low.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from enum import IntEnum
from functools import cache, cached_property, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd

from pulseloom.llm import arrays

# A term ending in this wildcard matches all longer words with the same prefix.
STEM_WILDCARD = "*"


class Symbol(IntEnum):
    WORD = 0
    INSULT = 1
    INTENSIFIER = 2
    INTENT = 3
    VIOLENCE = 4
    TARGET = 5
    NEGATION = 6
    REPORT = 7
    OPENING_QUOTE = 8
    CLOSING_QUOTE = 9
    PAUSE = 10
    CLAUSE_END = 11
    LINE_END = 12
    ATTACK = 13


# Built-in tokens for each symbol: English first, then a few German, French and Spanish ones.
# Words are split on apostrophes, so "t" comes from "isn't" and "ll" from "I'll".
_TOKENS = {
    Symbol.INSULT: """asshole bastard bitch clown cretin disgusting dumbass idiot idiots imbecile
        jerk loser losers moron morons pathetic scum scumbag stupid trash vermin worthless
        abschaum arschloch dummkopf connard crétin imbécile estúpido idiota imbécil""",
    Symbol.INTENSIFIER: "absolute complete damn fucking total utter",
    Symbol.INTENT: "gonna ll shall will werde vais voy",
    Symbol.VIOLENCE: "choke hurt kill murder punch shoot stab strangle töte töten",
    Symbol.TARGET: "u you your yourself yourselves dich du toi tu vous eres tú usted",
    Symbol.NEGATION: "hardly never no nobody not t kein keine nicht jamais pas nunca",
    Symbol.REPORT: """alleged called claimed quoted reported said says shouted wrote
        nannte sagte disait dijo""",
    Symbol.OPENING_QUOTE: "“ „ «",
    Symbol.CLOSING_QUOTE: "” »",
    Symbol.PAUSE: ", :",
    Symbol.CLAUSE_END: ". ! ? ; but",
}

# Number of subsequent words affected by an intent, target or negation cue.
_CUE_WINDOW = 4
_END_SYMBOLS = (Symbol.CLAUSE_END, Symbol.LINE_END)

Arc = tuple[Hashable, Symbol, float]


class Transducer(NamedTuple):
    """A deterministic weighted transducer whose `arc` returns (next state, output, weight)."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], Arc]

    def then(self, other: Transducer) -> Transducer:
        """Compose two transducers, feeding this one's output into `other`."""

        def arc(states: tuple, symbol: Symbol) -> Arc:
            self_state, intermediate_symbol, self_weight = self.arc(states[0], symbol)
            other_state, output, other_weight = other.arc(
                states[1], intermediate_symbol
            )
            return (self_state, other_state), output, self_weight * other_weight

        return Transducer((self.start, other.start), arc)


def _insult_transition(is_intensified: bool, symbol: Symbol) -> Arc:
    """Emit an attack for an insult, weighted higher right after an intensifier or insult."""
    if symbol == Symbol.INSULT:
        return True, Symbol.ATTACK, 1.5 if is_intensified else 1.0
    return symbol == Symbol.INTENSIFIER, symbol, 1.0


def _threat_transition(state: tuple[int, bool], symbol: Symbol) -> Arc:
    """Emit an attack for violence aimed at the reader, weighted higher after an intent cue."""
    intent_window, after_violence = state
    if symbol == Symbol.TARGET and after_violence:
        return (0, False), Symbol.ATTACK, 3.0 if intent_window else 2.0
    return (
        (
            _update_cue_window(intent_window, symbol, Symbol.INTENT),
            symbol == Symbol.VIOLENCE,
        ),
        symbol,
        1.0,
    )


def _make_cue_transducer(cue: Symbol, factor: float) -> Transducer:
    """Build a transducer that scales attack weights by `factor` within the window after `cue`."""

    def arc(remaining: int, symbol: Symbol) -> Arc:
        weight = factor if remaining and symbol == Symbol.ATTACK else 1.0
        return _update_cue_window(remaining, symbol, cue), symbol, weight

    return Transducer(0, arc)


def _reported_speech_transition(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    """Down-weight attacks after a reporting verb in the same clause, or quoted on the same line."""
    is_reported, is_quoted = state
    weight = 0.1 if symbol == Symbol.ATTACK and (is_reported or is_quoted) else 1.0
    is_reported = symbol == Symbol.REPORT or (
        is_reported and symbol not in _END_SYMBOLS
    )
    is_quote_end = symbol in (Symbol.CLOSING_QUOTE, Symbol.LINE_END)
    is_quoted = symbol == Symbol.OPENING_QUOTE or (is_quoted and not is_quote_end)
    return (is_reported, is_quoted), symbol, weight


def _update_cue_window(remaining: int, symbol: Symbol, cue: Symbol) -> int:
    if symbol == cue:
        return _CUE_WINDOW
    return 0 if symbol in (Symbol.PAUSE, *_END_SYMBOLS) else max(remaining - 1, 0)


GRAMMAR = (
    Transducer(False, _insult_transition),
    Transducer((0, False), _threat_transition),
    _make_cue_transducer(Symbol.TARGET, 2.0),
    _make_cue_transducer(Symbol.NEGATION, 0.1),
    Transducer((False, False), _reported_speech_transition),
)


@cache
def composed_grammar() -> tuple[list[list[int]], np.ndarray]:
    """Compile the grammar into transition and weight tables indexed by reachable state and symbol.

    Transitions that emit no attack have weight 0.
    """
    composed = reduce(Transducer.then, GRAMMAR)
    states = [composed.start]
    state_ids = {composed.start: 0}
    transitions, weights = [], []
    for state in states:
        arcs = [composed.arc(state, symbol) for symbol in Symbol]
        for next_state, _, _ in arcs:
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
        transitions.append([state_ids[next_state] for next_state, _, _ in arcs])
        weights.append(
            [weight * (output == Symbol.ATTACK) for _, output, weight in arcs]
        )
    return transitions, np.array(weights)


class Clauses(NamedTuple):
    """Matched clauses for a batch of texts, with the total token count of each text."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scores: np.ndarray
    text_tokens: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """The built-in tokens plus custom `insults`, which map lowercase words or stems to weights."""

    insults: Mapping[str, float] = field(default_factory=dict)

    def match(self, texts: Sequence[str]) -> Clauses:
        """Return the text index, code point span and score (below 1) of clauses with an attack."""
        # The dotted capital I is the only character that expands when lowercased, shifting offsets.
        characters = arrays.code_points(
            [text.replace("İ", "i").lower() for text in texts]
        )
        starts, ends = _find_token_spans(characters.values)
        tokens = arrays.hash_tokens(characters, starts, ends)
        symbols, token_weights = self._look_up(
            characters.values, starts, ends, tokens.values
        )

        # Each text's trailing newline resets the automaton, so non-candidate texts can be skipped.
        is_trigger = (symbols == Symbol.INSULT) | (symbols == Symbol.VIOLENCE)
        is_candidate = (tokens.row_sums(is_trigger) > 0)[tokens.owners]
        attack_weights = np.zeros(len(symbols))
        attack_weights[is_candidate] = (
            _compute_attack_weights(symbols[is_candidate]) * token_weights[is_candidate]
        )

        last_indices = np.flatnonzero(np.isin(symbols, _END_SYMBOLS))
        first_indices = np.concatenate([[0], last_indices[:-1] + 1])
        weights = np.add.reduceat(attack_weights, first_indices)
        text_indices = tokens.owners[last_indices]
        matched = np.flatnonzero(weights)
        text_offsets = characters.bounds[text_indices[matched]]
        spans = (
            starts[first_indices[matched]] - text_offsets,
            ends[last_indices[matched] - 1] - text_offsets,
        )
        return Clauses(
            text_indices[matched], *spans, -np.expm1(-weights[matched]), tokens.lengths
        )

    def _look_up(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        hashes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and weight, preferring exact matches, then longer stems."""
        symbols = np.full(len(starts), Symbol.WORD, np.uint8)
        token_weights = np.ones(len(starts))
        token_lengths = ends - starts
        for length, entries in self._entries.items():
            if length is None:
                candidates, keys = np.arange(len(starts)), hashes
            else:
                candidates = np.flatnonzero(
                    (token_lengths > length) & (symbols == Symbol.WORD)
                )
                keys = arrays.hash_spans(
                    codes, starts[candidates], starts[candidates] + length
                )
            entry_indices = entries.index.get_indexer(keys)
            hits = candidates[entry_indices >= 0]
            entry_indices = entry_indices[entry_indices >= 0]
            symbols[hits] = entries["symbol"].to_numpy()[entry_indices]
            token_weights[hits] = entries["weight"].to_numpy()[entry_indices]

        symbols[codes[starts] == ord("\n")] = Symbol.LINE_END
        quote_indices = np.flatnonzero(codes[starts] == ord('"'))
        is_opening = _token_classes().take(codes[ends[quote_indices]]) == _IN_WORD
        symbols[quote_indices] = np.where(
            is_opening, Symbol.OPENING_QUOTE, Symbol.CLOSING_QUOTE
        )
        return symbols, token_weights

    @cached_property
    def _entries(self) -> dict[int | None, pd.DataFrame]:
        """Hash-indexed symbol and weight tables: one for whole tokens, then one per stem length."""
        terms = {term: (Symbol.INSULT, weight) for term, weight in self.insults.items()}
        for symbol, tokens in _TOKENS.items():
            terms |= dict.fromkeys(tokens.split(), (symbol, 1.0))
        by_length: dict[int | None, dict] = {None: {}}
        for term in sorted(terms, key=len, reverse=True):
            stem = term.removesuffix(STEM_WILDCARD)
            by_length.setdefault(None if stem == term else len(stem), {})[stem] = terms[
                term
            ]
        return {
            length: pd.DataFrame(
                list(group.values()),
                arrays.word_hashes(list(group)).values,
                ["symbol", "weight"],
            )
            for length, group in by_length.items()
        }


_SKIPPED, _IN_WORD, _MARK = range(3)


@cache
def _token_classes() -> np.ndarray:
    classes = np.where(arrays.unicode_classes() <= arrays.DIGIT, _IN_WORD, _SKIPPED)
    punctuation = [
        token for token in " ".join(_TOKENS.values()).split() if not token.isalpha()
    ]
    classes[[ord(char) for char in (*punctuation, '"', "\n")]] = _MARK
    return classes.astype(np.uint8)


def _find_token_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans of alphanumeric runs and single punctuation marks used by the grammar."""
    classes = _token_classes().take(codes)
    boundaries = np.flatnonzero(arrays.changes(classes) | (classes == _MARK))
    is_token = classes[boundaries] != _SKIPPED
    return boundaries[is_token], np.append(boundaries[1:], len(codes))[is_token]


def _compute_attack_weights(symbols: np.ndarray) -> np.ndarray:
    transitions, weights = composed_grammar()
    states = accumulate(
        symbols.tolist(), lambda state, symbol: transitions[state][symbol], initial=0
    )
    return weights[np.fromiter(states, np.intp, len(symbols)), symbols]
