"""Suffix automata and vectorised greedy longest-match parsing of many texts.

Greedy parsing is sequential, but parses that start at different offsets converge quickly. Texts are therefore split
into sections that are parsed speculatively in parallel, each from a start state predicted by a short warm-up. If the
prediction differs from the previous section's end state, the section is reparsed, so counts match a sequential parse.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from wakeline.llm.batches import iter_active_starts, lengths_to_offsets, concat_ranges

SECTION_BYTES = 1024
WARMUP_BYTES = 64


class Sections(NamedTuple):
    """Texts split into sections and laid out so that one array operation reads a byte from every section.

    ``bounds`` delimits the sections in ``data``, and ``offsets`` delimits each text's sections. ``steps[i]`` holds
    byte ``i`` of every section that is long enough, in ``longest_first`` order. ``lead_ins`` holds the warm-up bytes
    preceding each section that ``continues`` a text.
    """

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    continues: np.ndarray
    longest_first: np.ndarray
    steps: Sequence[np.ndarray]
    lead_ins: Sequence[np.ndarray]

    @classmethod
    def of(
        cls, data: np.ndarray, offsets: np.ndarray, section_bytes: int = SECTION_BYTES
    ) -> "Sections":
        """Split the texts delimited by ``offsets`` into sections. The section size does not affect parse results."""
        counts = -(-np.diff(offsets) // section_bytes)
        section_idx = concat_ranges(np.zeros_like(counts), counts)
        bounds = np.append(
            offsets[:-1].repeat(counts) + section_idx * section_bytes, offsets[-1]
        )
        starts = bounds[:-1]
        lengths = np.diff(bounds)
        is_continuation = section_idx > 0
        steps = [
            data[active_starts + step]
            for step, active_starts in iter_active_starts(starts, lengths)
        ]
        warmup_steps = [
            data[starts[is_continuation] - lag]
            for lag in range(min(WARMUP_BYTES, section_bytes), 0, -1)
        ]
        return cls(
            data,
            bounds,
            lengths_to_offsets(counts),
            is_continuation,
            np.argsort(-lengths, kind="stable"),
            steps,
            warmup_steps,
        )


class SuffixAutomaton(NamedTuple):
    """A text's minimal suffix automaton, stored as transitions. Paths from state 0 match exactly its substrings."""

    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> "SuffixAutomaton":
        """Build the automaton online (Blumer et al., 1985), with at most two states and three transitions per byte."""
        transitions = [{}]
        suffix_link = [None]
        max_length = [0]
        last = 0
        for byte in text:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            max_length.append(max_length[state] + 1)
            while state is not None and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_link[state]
            if state is None:
                continue
            target = suffix_link[last] = transitions[state][byte]
            if max_length[target] > max_length[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_link.append(suffix_link[target])
                max_length.append(max_length[state] + 1)
                suffix_link[target] = suffix_link[last] = clone
                while state is not None and transitions[state][byte] == target:
                    transitions[state][byte] = clone
                    state = suffix_link[state]
        arcs = (
            (state, byte, target)
            for state, outgoing in enumerate(transitions)
            for byte, target in outgoing.items()
        )
        return cls(*np.fromiter(arcs, np.dtype((np.int32, 3))).T.copy())

    def count_phrases(self, sections: Sections) -> np.ndarray:
        """Greedily parse each text into its longest matching substrings and return the phrase count per text.

        A byte outside the automaton's alphabet counts as its own phrase.
        """
        parser = _Parser.of(self)
        is_continuation = sections.continues
        order = sections.longest_first
        start_states = np.full(len(order), parser.between_phrases, np.int32)
        start_states[is_continuation], _ = parser.run_together(
            start_states[is_continuation], sections.lead_ins
        )
        end_states, phrase_counts = np.empty((2, len(order)), np.int32)
        end_states[order], phrase_counts[order] = parser.run_together(
            start_states[order], sections.steps
        )
        for section in np.flatnonzero(
            is_continuation & (start_states != np.roll(end_states, 1))
        ):
            while (
                section < len(order)
                and is_continuation[section]
                and start_states[section] != end_states[section - 1]
            ):
                start_states[section] = end_states[section - 1]
                text = sections.data[
                    sections.bounds[section] : sections.bounds[section + 1]
                ]
                end_states[section], phrase_counts[section] = parser.run_alone(
                    int(start_states[section]), text
                )
                section += 1
        return np.diff(lengths_to_offsets(phrase_counts)[sections.offsets])


class _Parser(NamedTuple):
    """A byte-to-column lookup and a dense transition table, ``moves``, in which a mismatch starts the next phrase.

    A state is represented by its row offset. Each entry is twice the next state, plus 1 if a new phrase starts.
    Column 0 handles all unknown bytes, and the last row is a state with no outgoing arcs.
    """

    columns: np.ndarray
    moves: np.ndarray
    between_phrases: int

    @classmethod
    def of(cls, automaton: SuffixAutomaton) -> "_Parser":
        sources, symbols, targets = automaton
        alphabet = np.flatnonzero(np.bincount(symbols))
        columns = np.zeros(256, np.int32)
        columns[alphabet] = np.arange(1, len(alphabet) + 1)
        width = len(alphabet) + 1
        boundary_state = targets.max(initial=0) + 1
        restart_states = np.full(width, boundary_state, np.int32)
        restart_states[columns[symbols[sources == 0]]] = targets[sources == 0]
        transitions = np.tile(restart_states * width << 1 | 1, (boundary_state + 1, 1))
        transitions[sources, columns[symbols]] = targets * width << 1
        return cls(columns, transitions.ravel(), boundary_state * width)

    def run_together(
        self, states: np.ndarray, steps: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end states and phrase counts of many parses. Each step advances the first ``len(step)`` states."""
        states, phrase_counts = states.copy(), np.zeros_like(states)
        for step in steps:
            entries = self.moves.take(states[: len(step)] + self.columns.take(step))
            np.right_shift(entries, 1, out=states[: len(step)])
            phrase_counts[: len(step)] += entries & 1
        return states, phrase_counts

    def run_alone(self, state: int, text: np.ndarray) -> tuple[int, int]:
        """Parse a single text from ``state`` and return the end state and the number of phrases started."""
        transitions = memoryview(self.moves)
        phrase_count = 0
        for column in self.columns[text].tolist():
            state, starts_phrase = divmod(transitions[state + column], 2)
            phrase_count += starts_phrase
        return state, phrase_count
