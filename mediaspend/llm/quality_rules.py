"""Quality rules kept as a ledger of failure bits.

Each document is measured once and every rule is evaluated once. The ledger
stores the measurements and one bit per failed rule. A policy is a named,
versioned set of rules; whether it keeps a document, and what any rule adds to
it, are bitwise operations on the ledger that never read a text again.

Null and empty texts have no words: all their counts are 0 and they fail
``few_words``.

Words are what stands between blanks. Chinese, Japanese, Thai and some other
scripts have none between words, so prose rules count their characters too.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaspend.llm.corpus import map_batches, texts

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words",
    "n_letters", "n_capitals", "n_letter_words", "n_unspaced",
)
REPEAT_WINDOW = 5
DISTINCT_WINDOW = 5000  # distinct words are counted anew after so many words

# The rules in bit order; new ones go to the end, so that old ledgers stay readable.
# Each is the condition under which a document fails.
RULES: dict[str, str] = {
    "few_words": "n_words + n_unspaced < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words + n_unspaced",
    "repeated_lines": "n_dup_lines >= 3 AND 10 * n_dup_lines > 4 * n_lines",
    "capitals": "n_words >= 10 AND 10 * n_capitals > 4 * n_letters",
    "few_distinct_words": "n_words >= 50 AND 10 * n_distinct_words < 2 * n_words",
    "no_letters": "10 * n_letter_words < 6 * n_words",
    "word_length": "word_chars - 2 * n_unspaced > 15 * n_words OR word_chars + n_unspaced < 2 * n_words",
    "few_parts": "n_words < 10",
}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document that fails any of them goes."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE_POLICY = Policy("base", 1, ("few_parts", "repeated_words"))
CLEAN_PROSE = Policy("clean_prose", 2, tuple(rule for rule in RULES if rule != "few_parts"))

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYMBOLS = "#*$%&|<>"
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Thai, Lao and Tibetan; Burmese; Khmer; Chinese and Japanese with their signs; wide forms; rare ideographs.
_UNSPACED = (
    (0x0E00, 0x1000), (0x1000, 0x10A0), (0x1780, 0x1800), (0x2E80, 0x3130), (0x31C0, 0xA000), (0xF900, 0xFB00),
    (0xFF00, 0xFFA0), (0x20000, 0x323B0),
)


@lru_cache(maxsize=1)
def _scripts() -> tuple[np.ndarray, np.ndarray]:
    """For every code point, whether it is a letter, and whether it belongs to
    a script without blanks between words."""
    letter = np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)
    unspaced = np.zeros(0x110000, bool)
    for first, end in _UNSPACED:
        unspaced[first:end] = True
    return letter, unspaced


def repeated_words(words: list[str], window: int = REPEAT_WINDOW) -> int:
    """How many words lie in a window of words that occurs twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = hashes[:n].copy()
    for i in range(1, window):
        mixed = mixed * _MIX + hashes[i : n + i]
    mixed.sort()
    if not (mixed[1:] == mixed[:-1]).any():  # equal windows have equal hashes
        return 0
    windows = list(zip(*(words[i:] for i in range(window))))
    seen = Counter(windows)
    repeated = covered = 0  # words before the place ``covered`` are counted
    for i, w in enumerate(windows):
        if seen[w] > 1:
            repeated += i + window - max(i, covered)
            covered = i + window
    return repeated


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text."""
    text = text or ""
    words = _WORD.findall(text)
    if not words:
        return (0,) * len(MEASURES)
    lower = text.lower()
    if len(lower) != len(text):  # the small form of a rare capital is longer
        lower = "".join(c if len(x := c.lower()) != 1 else x for c in text)
    plain, small = map(_code_points, (text, lower))
    letters, unspaced = _scripts()
    letter = letters[plain]
    space = (plain == 32) | ((plain >= 9) & (plain <= 13))
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    return (
        len(words), len(text) - int(space.sum()), sum(map(text.count, _SYMBOLS)), len(lines),
        len(lines) - len(set(lines)), repeated_words(words),
        sum(len(set(words[i : i + DISTINCT_WINDOW])) for i in range(0, len(words), DISTINCT_WINDOW)), int(letter.sum()),
        int((letter & (plain != small)).sum()), int(np.logical_or.reduceat(letter, starts).sum()),
        int(unspaced[plain].sum()),
    )


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the ``MEASURES`` and ``failed``, with
    the bit of every rule that the document fails."""

    def step(batches):
        for batch in batches:
            rows = [measure(text) for text in batch["text"]]
            yield {"doc_id": batch["doc_id"], **dict(zip(MEASURES, zip(*rows) if rows else [[]] * len(MEASURES)))}

    measured = map_batches(texts(docs), step, "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0].cast("long")
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit.cast("long"))
    return measured.withColumn("failed", failed)


def passes(policy: Policy) -> Column:
    """Whether a row of the ledger passes ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(kept: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of ``policy`` does: ``rule``, ``n_failed`` documents, and
    ``n_only`` that fail no other rule and would stay without it."""
    masks = [(rule, 1 << list(RULES).index(rule)) for rule in policy.rules]
    within = F.col("failed").bitwiseAND(F.lit(policy.mask))
    counts = kept.groupBy(within.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(m).cast("long").alias("mask")) for r, m in masks]))
    return (
        counts.select("bits", "n", rules.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.mask")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.mask"), F.col("n")).otherwise(0)).alias("n_only"),
        )
    )
