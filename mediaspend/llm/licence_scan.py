"""Licences in documents, found by their likeness to licence templates.

Texts and templates are reduced to lower-case words of letters and digits. A
passage matches a template when the Dice coefficient of their word pairs, with
repetitions, is at least ``LIKENESS``. A template is only tried on a document
that holds enough of its word pairs for any passage to reach that (the size
bound), and only passages between such pairs and of a fitting size are compared.
Whole documents are searched, so a notice inside a long text is found.

Some licences differ in a word or two. A passage must also name the version of
the template and have the same of the words that tell such licences apart.

Overlaps of all passages with a template are counted together: a word pair adds to a
passage as long as the passage has no more of it than the template. The work grows
with the text, also where many notices nearly match.

Where passages overlap, the one that is most alike stays; among equals the
longer template, then the earlier template. Null, empty and one-word texts have
no licence.
"""

import re
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaspend.llm.corpus import map_batches, texts
from mediaspend.llm.licence_texts import TEMPLATES

LIKENESS = 0.85
CELLS = 1 << 20  # passages compared at once

_WORD = re.compile(r"[^\W_]+")
_PLUS = re.compile(r"(gpl[ -]?v?[0-9](?:\.[0-9])?)\+")
_VERSION = re.compile(r"(?:[al]?gpl)?v?([0-9]{1,2})")
# Words that tell a licence from its neighbours, by what they say.
_TELLING = {
    "lesser": "lesser", "library": "lesser", "lgpl": "lesser", "affero": "affero", "agpl": "affero", "later": "later",
    "noncommercial": "nc", "commercial": "nc", "nc": "nc", "sharealike": "sa", "alike": "sa", "sa": "sa",
    "noderivatives": "nd", "noderivs": "nd", "derivatives": "nd", "derivs": "nd", "nd": "nd",
}


def words(text: str | None) -> list[str]:
    """The words of a text; the plus of GPL-2.0+ reads "or later"."""
    return _WORD.findall(_PLUS.sub(r"\1 or later ", (text or "").lower()))


def versions(tokens: list[str]) -> set[str]:
    """The version numbers among words; 2 and 2.0 are the same."""
    found, parts = set(), []
    for token in [*tokens, ""]:
        number = _VERSION.fullmatch(token)
        if parts and not (number and token.isdigit()):
            found.add(".".join(parts).removesuffix(".0"))
            parts = []
        if number:
            parts.append(number[1])
    return found


def telling(tokens: list[str], start: int, end: int) -> set[str]:
    """What the telling words of a passage say, with one right before it and
    an "or later" right after it."""
    said = {_TELLING.get(re.sub("v[0-9]+$", "", t)) for t in tokens[max(0, start - 1) : end]} - {None}
    end += tokens[end : end + 1] == ["0"]  # of 2.0, where the template has 2
    return said | ({"later"} if tokens[end : end + 1] == ["or"] and "later" in tokens[end : end + 6] else set())


class Marks:
    """Where a text has version numbers and telling words, counted from its start,
    so that any passage is known at once."""

    def __init__(self, tokens: list[str]):
        self.tokens = tokens
        numbers = [(i, m[1]) for i, m in enumerate(map(_VERSION.fullmatch, tokens)) if m]
        self.numbers = {n: self._counts([i for i, m in numbers if m == n]) for n in {m for _, m in numbers}}
        self.all_numbers = self._counts([i for i, _ in numbers])
        said = [(i, next(iter(telling([t], 0, 1)))) for i, t in enumerate(tokens) if telling([t], 0, 1)]
        self.said = {k: self._counts([i for i, s in said if s == k]) for k in set(_TELLING.values())}
        self.later_follows = np.zeros(len(tokens) + 1, bool)
        for i, token in enumerate(tokens):
            if token in ("or", "0"):
                self.later_follows[i] = "later" in telling(["", *tokens[i : i + 7]], 1, 1)

    def _counts(self, places: list[int]) -> np.ndarray:
        found = np.zeros(len(self.tokens) + 1, np.int64)
        found[np.array(places, np.int64) + 1] = 1
        return found.cumsum()

    def may_agree(self, start: np.ndarray, end: np.ndarray, said: set[str], numbers: set[str]) -> np.ndarray:
        """Which passages say the same as a template and have only its numbers. Their
        versions may still differ in the order of the numbers."""
        good = np.ones(len(start), bool)
        for kind, counts in self.said.items():
            has = counts[end] > counts[np.maximum(start - 1, 0)]
            good &= (has | self.later_follows[end] if kind == "later" else has) == (kind in said)
        if numbers:
            parts = {part for number in numbers for part in number.split(".")}
            none = np.zeros(len(self.tokens) + 1, np.int64)
            inside = {n: (c := self.numbers.get(n, none))[end] - c[start] for n in parts | {"0"}}
            good &= sum(inside.values()) == self.all_numbers[end] - self.all_numbers[start]
            for part in parts:
                good &= inside[part] > 0
        return good


@dataclass(frozen=True)
class Match:
    licence: str
    likeness: float
    start: int  # in words of the document
    end: int


class Scanner:
    def __init__(self, templates: list[tuple[str, str]] = TEMPLATES, likeness: float = LIKENESS):
        self.likeness = likeness
        self.templates = [(name, Counter(pairwise(words(text)))) for name, text in templates]
        self.number = {w: i for i, w in enumerate(sorted({w for _, t in self.templates for pair in t for w in pair}))}
        n = len(self.number)
        all_pairs = sorted({pair for _, t in self.templates for pair in t})
        self.pair = np.zeros(n * n, np.int32)  # row in ``holds``; the first is for pairs in no template
        self.pair[[self.number[a] * n + self.number[b] for a, b in all_pairs]] = range(1, len(all_pairs) + 1)
        self.holds = np.array([[False] * len(templates), *([p in t for _, t in self.templates] for p in all_pairs)])
        self.times = np.array([[0, *(t[p] for p in all_pairs)] for _, t in self.templates])
        self.least = np.array([likeness * t.total() / (2 - likeness) for _, t in self.templates])
        # Numbers that only count the clauses of a licence are no versions.
        self.marks = [
            (telling(w := words(text), 0, len(w)), set() if "\n1. " in text else versions(w), w[-1]) for _, text in templates
        ]

    def find(self, text: str | None) -> list[Match]:
        tokens = words(text)
        at = np.fromiter(map(self.number.get, tokens, repeat(-1)), np.int64, len(tokens))
        places = np.flatnonzero((at[:-1] >= 0) & (at[1:] >= 0))
        if not len(places):
            return []
        pair = self.pair[at[places] * len(self.number) + at[places + 1]]
        places, pair = places[pair > 0], pair[pair > 0]
        holds = self.holds[pair]
        found, marks = [], None
        # A passage with m of a template's pairs has at least m pairs itself.
        for i in np.flatnonzero(holds.sum(0) >= self.least):
            hits = places[holds[:, i]]
            starts, ends, alike = self._alike(hits, pair[holds[:, i]], i)
            if len(starts):
                marks = marks or Marks(tokens)
                for match in self._passages(marks, hits[starts], hits[ends] + 2, alike, i):
                    found.append((-match.likeness, -self.templates[i][1].total(), i, match))
        taken: list[Match] = []
        free = np.ones(len(tokens), bool)
        for *_, match in sorted(found, key=lambda f: f[:3]):
            if free[match.start : match.end].all():
                free[match.start : match.end] = False
                taken.append(match)
        return sorted(taken, key=lambda m: m.start)

    def _alike(self, hits: np.ndarray, pair: np.ndarray, template: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first and last hit of all passages like a template, and how alike they
        are. ``hits`` are the places of its word pairs, ``pair`` says which pairs."""
        size = self.templates[template][1].total()
        longest = int(size * (2 - self.likeness) / self.likeness)
        # A hit counts in a passage that begins after the hit it is one too many with.
        too_many = np.full(len(hits), -1)
        order = np.argsort(pair, kind="stable")
        times = self.times[template][pair[order]]
        before = np.arange(len(hits)) - times
        same = (before >= 0) & (pair[order[np.maximum(before, 0)]] == pair[order])
        too_many[order[same]] = order[before[same]]
        reach = np.searchsorted(hits, hits + longest) - np.arange(len(hits))
        starts = np.flatnonzero(reach >= self.least[template])
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        rows = max(1, CELLS // longest)
        for first in range(0, len(starts), rows):
            start = starts[first : first + rows, None]
            end = start + np.arange(longest)
            inside = end < len(hits)
            end = np.minimum(end, len(hits) - 1)
            common = np.cumsum(inside & (too_many[end] < start), axis=1)
            alike = 2 * common / (hits[end] - hits[start] + 1 + size)
            i, j = np.nonzero(inside & (alike >= self.likeness))
            found.append((start[i, 0], start[i, 0] + j, alike[i, j]))
        return tuple(map(np.concatenate, zip(*found)))

    def _passages(self, marks: Marks, starts: np.ndarray, ends: np.ndarray, alike: np.ndarray, template: int) -> list[Match]:
        """From the start of the text, the passage most like the template among those
        that begin first, then the next one behind it."""
        name, _ = self.templates[template]
        said, numbers, last = self.marks[template]
        good = marks.may_agree(starts, ends, said, numbers)
        starts, ends, alike = starts[good], ends[good], alike[good]
        found, free = [], 0
        for i in np.lexsort((ends, -alike, starts)):
            start, end = int(starts[i]), int(ends[i])
            # A version at the end must be whole: 2.1 is not 2.0.
            whole = last != "0" or marks.tokens[end - 1] == last
            if start >= free and (not numbers or whole and numbers == versions(marks.tokens[start:end])):
                found.append(Match(name, float(alike[i]), start, end))
                free = end - 1
        return found


def licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, likeness: float = LIKENESS) -> DataFrame:
    """One row per document: ``doc_id`` and ``licences``, an array of (``licence``,
    ``likeness``, ``start``, ``end``) with positions in words."""

    def step(batches):
        scanner = Scanner(templates, likeness)
        for b in batches:
            yield {"doc_id": b["doc_id"], "licences": [[vars(m) for m in scanner.find(t)] for t in b["text"]]}

    schema = "doc_id long, licences array<struct<licence: string, likeness: double, start: long, end: long>>"
    return map_batches(texts(docs), step, schema).select("doc_id", F.col("licences"))
