"""Word-level suffix automaton (Blumer et al., 1985) that tracks the earliest document containing each substring."""

import pickle
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np

from ampatlas.llm.arrays import compress_matrix, unpack

# Terminates each passage. Words are never empty, so a match cannot cross a passage boundary.
_SEPARATOR = b""


def build_automaton(passages: Iterable[tuple[int, Sequence[bytes]]]) -> bytes:
    """Build and serialise a suffix automaton from (doc_id, words) pairs, which must be in ascending id order.

    For n words it has fewer than 2n states and 3n transitions.
    """
    symbols: dict[bytes, int] = {}
    transitions = [{}]
    suffix_link = [-1]
    length = [0]
    min_doc_id = [0]
    last = 0
    for doc_id, words in passages:
        for word in (*words, _SEPARATOR):
            symbol = symbols.setdefault(word, len(symbols))
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            length.append(length[state] + 1)
            min_doc_id.append(doc_id)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_link[state]
            if state < 0:
                continue
            target = suffix_link[last] = transitions[state][symbol]
            if length[target] == length[state] + 1:
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_link.append(suffix_link[target])
            length.append(length[state] + 1)
            min_doc_id.append(min_doc_id[target])
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]

    transition_arrays = [
        np.repeat(
            np.arange(len(transitions)), np.fromiter(map(len, transitions), np.int64)
        ),
        np.fromiter(chain.from_iterable(transitions), np.int64),
        np.fromiter(chain.from_iterable(map(dict.values, transitions)), np.int64),
    ]
    return pickle.dumps(
        (
            b" ".join(symbols),
            compress_matrix(np.array([suffix_link, length, min_doc_id])),
            compress_matrix(np.stack(transition_arrays)),
        )
    )


class SuffixAutomaton:
    """Substring matcher deserialised from the output of `build_automaton`."""

    def __init__(self, serialised: bytes):
        vocabulary, states, transitions = pickle.loads(serialised)
        self._link, self._length, self._earliest = unpack(states).tolist()
        self._symbols = {
            word: symbol * len(self._link)
            for symbol, word in enumerate(vocabulary.split(b" "))
        }
        sources, symbols, targets = unpack(transitions)
        self._moves = dict(
            zip(
                (symbols * len(self._link) + sources).tolist(),
                targets.tolist(),
                strict=True,
            )
        )

    def matching_statistics(
        self, words: Iterable[bytes], before_doc_id: int
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among documents with ids below `before_doc_id`."""
        get_transition = self._moves.get
        suffix_link = self._link
        length = self._length
        min_doc_id = self._earliest
        state = match_length = 0
        for symbol in map(self._symbols.get, words):
            if symbol is None:
                state = match_length = 0
            while symbol is not None:
                target = get_transition(symbol + state)
                if target is not None and min_doc_id[target] < before_doc_id:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = suffix_link[state]
                match_length = length[state]
            yield match_length

    def matched_spans(
        self, words: Iterable[bytes], before_doc_id: int, min_words: int
    ) -> list[list[int]]:
        """Return the maximal [start, end) spans of `words` covered by matches of at least `min_words` words."""
        spans = []
        for end, match_length in enumerate(
            self.matching_statistics(words, before_doc_id), 1
        ):
            if match_length >= min_words:
                if spans and end - match_length <= spans[-1][1]:
                    spans[-1][1] = end
                else:
                    spans.append([end - match_length, end])
        return spans
