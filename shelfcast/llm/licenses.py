"""Licence detection by matching templates with optional and replaceable regions.

Templates use SPDX markup. `<<beginOptional>>` and `<<endOptional>>` enclose optional text and may be
nested. `<<var;match="...">>` is a replaceable region. It matches one of the alternatives if its pattern
is a literal alternation such as `a|b c`, up to as many words as can fit a length limit such as `.{0,20}`,
and any number of words otherwise. All other words are mandatory and must match exactly, ignoring ASCII
case, punctuation and whitespace.
"""

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.llm import arrays, license_templates
from shelfcast.llm.corpus import map_text_batches, select_texts

WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORD_BYTE_CLASSES = arrays.build_byte_class_table(WORD_PATTERN.pattern)
MARKUP_PATTERN = re.compile(r'<<(beginOptional|endOptional|var)((?:"[^"]*"|[^">])*)>>')
LITERAL_ALTERNATION_PATTERN = re.compile(r"(?:[\w ,|/-]|\\\W)+")
ANY_WORD = b""

MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "label": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "is_name": pa.bool_(),
        }
    )
)
SCAN_SCHEMA = """doc_id long, n_words long, coverage double,
    matches array<struct<label: string, start: long, end: long, is_name: boolean>>"""

Templates = Sequence[tuple[str, str]]


class TemplateAutomaton:
    """A template compiled to a non-deterministic finite automaton (NFA) over words, with one state per template word."""

    def __init__(self, template: str) -> None:
        self.moves: list[dict[bytes, set[int]]] = [{}]
        self.mandatory: set[bytes] = set()
        self.loops: set[int] = set()
        states, optional_stack = {0}, []
        parts = [*MARKUP_PATTERN.split(template), None, None]
        for literal, tag, attributes in zip(parts[::3], parts[1::3], parts[2::3]):
            states = self._append(states, _tokenize(literal))
            if not optional_stack:
                self.mandatory.update(_tokenize(literal))
            if tag == "var":
                states = self._replaceable(states, attributes)
            elif tag == "beginOptional":
                optional_stack.append(states)
            elif (tag == "endOptional") != bool(optional_stack):
                raise ValueError(
                    f"Unbalanced optional region in the template {template!r}"
                )
            elif tag:
                states = states | optional_stack.pop()
        if 0 in states:
            raise ValueError(f"The template {template!r} would match an empty text")
        self.accepting = states

    def matches(self, words: Sequence[bytes | None]) -> Iterator[tuple[int, int]]:
        """Yield the `(start, end)` word offsets of the longest match at each position where the template matches.

        An unbounded region stops consuming words once the rest of the template has matched, so a match
        does not extend into the next notice. If no mandatory text follows it, it consumes the rest of the
        input. Partial matches that reach the same state set are merged, so the input is scanned only once.
        """
        starts_by_states: dict[frozenset[int], list[int]] = {}
        end_by_start: dict[int, int] = {}
        initial_transitions = self.moves[0]
        for position, word in enumerate(words):
            if word in initial_transitions or ANY_WORD in initial_transitions:
                starts_by_states[frozenset({0})] = [position]
            elif not starts_by_states:
                continue
            previous, starts_by_states, symbols = starts_by_states, {}, (word, ANY_WORD)
            for states, starts in previous.items():
                states = {
                    target
                    for state in states
                    for symbol in symbols
                    for target in self.moves[state].get(symbol, ())
                }
                accepted = states & self.accepting
                if accepted & self.loops:
                    end_by_start.update(dict.fromkeys(starts, len(words)))
                    continue
                if accepted:
                    end_by_start.update(dict.fromkeys(starts, position + 1))
                    # States are numbered in template order.
                    last_loop = max(
                        (loop for loop in self.loops if loop < max(accepted)), default=0
                    )
                    states = {state for state in states if state > last_loop}
                if (
                    states
                    and (
                        merged_starts := starts_by_states.setdefault(
                            frozenset(states), starts
                        )
                    )
                    is not starts
                ):
                    merged_starts.extend(starts)
        yield from sorted(end_by_start.items())

    def _append(self, states: set[int], words: Iterable[bytes]) -> set[int]:
        for word in words:
            for state in states:
                self.moves[state].setdefault(word, set()).add(len(self.moves))
            states = {len(self.moves)}
            self.moves.append({})
        return states

    def _replaceable(self, states: set[int], attributes: str) -> set[int]:
        pattern = dict(re.findall(r'(\w+)="([^"]*)"', attributes)).get("match", ".+")
        if LITERAL_ALTERNATION_PATTERN.fullmatch(pattern):
            return set().union(
                *(
                    self._append(states, _tokenize(alternative))
                    for alternative in pattern.split("|")
                )
            )
        exit_states = set(states) if re.fullmatch(pattern, "") else set()
        length_limit = re.fullmatch(r"\.\{\d*,(\d+)\}", pattern)
        if not length_limit:
            (loop,) = self._append(states, [ANY_WORD])
            self.moves[loop][ANY_WORD] = {loop}
            self.loops.add(loop)
            return exit_states | {loop}
        for _ in range((int(length_limit[1]) + 1) // 2):
            states = self._append(states, [ANY_WORD])
            exit_states |= states
        return exit_states


def scan_licenses(
    docs: DataFrame,
    names: Templates = license_templates.NAME_TEMPLATES,
    notices: Templates = license_templates.NOTICE_TEMPLATES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `matches` in text order, and fraction of words matched (`coverage`).

    `names` and `notices` are (label, template) pairs. Each match has the template's label, zero-based
    `start` and exclusive `end` word offsets, and `is_name` set if the template is in `names`. Matches may
    overlap. A null or empty text has no words, no matches and a coverage of 0.
    """
    automata = [(label, TemplateAutomaton(template), True) for label, template in names]
    automata += [
        (label, TemplateAutomaton(template), False) for label, template in notices
    ]
    vocabulary = sorted(
        {
            word
            for _, automaton, _ in automata
            for transitions in automaton.moves
            for word in transitions
        }
    )
    id_to_word = np.array([*vocabulary, None], object)

    def scan_text(word_ids: np.ndarray) -> tuple[float, list[tuple]]:
        words = id_to_word[word_ids].tolist()
        distinct_words = set(words)
        is_covered = np.zeros(len(words), bool)
        matches = []
        for label, automaton, is_name in automata:
            if automaton.mandatory <= distinct_words and not distinct_words.union(
                [ANY_WORD]
            ).isdisjoint(automaton.moves[0]):
                for start, end in automaton.matches(words):
                    is_covered[start:end] = True
                    matches.append((label, start, end, is_name))
        return is_covered.mean() if matches else 0.0, sorted(
            matches, key=lambda match: match[1]
        )

    def scan_batch(batch: pa.RecordBatch) -> dict:
        words, offsets = arrays.split_tokens(
            pc.ascii_lower(batch["text"]), WORD_BYTE_CLASSES
        )
        word_ids = (
            pc.index_in(words, pa.array(vocabulary, pa.binary()))
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        coverage, matches = zip(*map(scan_text, np.split(word_ids, offsets[1:-1])))
        return {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(offsets),
            "coverage": np.array(coverage),
            "matches": pa.array(matches, MATCHES_TYPE),
        }

    return map_text_batches(select_texts(docs), scan_batch, SCAN_SCHEMA)


def _tokenize(text: str) -> list[bytes]:
    return WORD_PATTERN.findall(text.encode().lower())
