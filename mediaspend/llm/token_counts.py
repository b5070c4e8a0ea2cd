"""Exact token counts of texts under a byte-pair sentencepiece model.

The model's vocabulary gives a table of mergeable pairs and their ranks. Texts
are normalised by the model and cut into words with the blanks before them,
which no piece of the vocabulary crosses. All new words of a group of texts then
stand in one ragged array of symbols, and each step merges the pair of lowest
rank in every word at once, until no word has a pair left. What counts is the
number of symbols that survive; a character outside the vocabulary counts as
its UTF-8 bytes.

Null and empty texts have no tokens. Repeated rows are counted each.
"""

import heapq
import os
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from mediaspend.llm.corpus import map_batches, texts

BLANK = "▁"
_WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
_BREAK = re.compile(f"(?<=[^{BLANK}]){BLANK}")
CHARS_AT_ONCE = 1_000_000  # characters whose words are held together
CACHED_WORDS = 1_000_000
LONG_WORD = 500  # symbols; longer words are merged through a heap
NO_RANK = np.iinfo(np.int64).max


class Counter:
    """Counts the tokens of words and texts by one model."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        outside = (model.is_control, model.is_unknown, model.is_byte)
        score = {model.id_to_piece(i): model.get_score(i) for i in ids if not any(kind(i) for kind in outside)}
        if not any(map(model.is_byte, ids)) or any(_BREAK.search(piece) for piece in score):
            raise ValueError(f"{path}: needs a byte for each unknown character, and blanks only before words")
        symbols = dict.fromkeys(score)  # single characters that stand only inside pieces are symbols too
        symbols.update(dict.fromkeys(c for piece in score for c in piece))
        number = {symbol: i for i, symbol in enumerate(symbols)}
        self.size = len(number) + 1  # the last one stands for all other characters
        self.of_char = np.full(0x110000, self.size - 1, np.int64)
        for symbol, i in number.items():
            if len(symbol) == 1:
                self.of_char[ord(symbol)] = i
        self.known = np.array([symbol in score for symbol in number] + [False])
        rank = {s: i for i, s in enumerate(sorted(set(score.values()), reverse=True))}
        pairs = sorted(
            (number[piece[:cut]] * self.size + number[piece[cut:]], rank[s], number[piece])
            for piece, s in score.items() for cut in range(1, len(piece))
            if piece[:cut] in number and piece[cut:] in number
        )
        self.pairs, self.ranks, self.merged = np.array(pairs or [(-1, 0, 0)], np.int64).T.copy()
        self.cache: dict[str, int] = {}

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair, and the symbol that it becomes."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NO_RANK), self.merged[at]

    def of_words(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each word; no word is empty."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self.of_char[chars]
        word = np.repeat(np.arange(len(words)), length)
        # A character that is no piece of its own counts as its bytes, if it survives.
        weight = np.where(self.known[symbols], 1, 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF))
        counts = np.zeros(len(words), np.int64)
        for i in np.flatnonzero(length > LONG_WORD):
            own = slice(*np.searchsorted(word, [i, i + 1]))
            counts[i] = self._long(symbols[own].tolist(), weight[own].tolist())
        short = length[word] <= LONG_WORD
        symbols, word, weight = symbols[short], word[short], weight[short]
        rank, merged = self._pair(symbols, np.append(symbols[1:], 0))
        rank[np.append(word[1:] != word[:-1], True)[: len(word)]] = NO_RANK
        while len(word):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            size = np.diff(np.append(first, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), size)
            done = lowest == NO_RANK
            counts += np.bincount(word[done], weight[done], len(words)).astype(np.int64)
            at = np.flatnonzero((rank == lowest) & ~done)
            at = at[np.append(True, word[at][1:] != word[at][:-1])[: len(at)]]  # the leftmost of each word
            symbols[at], weight[at] = merged[at], 1
            keep = ~done
            keep[at + 1] = False
            last = np.append(word[1:] != word[:-1], True)
            last[at] = last[at + 1]
            place = np.cumsum(keep) - 1
            symbols, word, weight, last = symbols[keep], word[keep], weight[keep], last[keep]
            rank, merged = rank[keep], merged[keep]
            changed = np.concatenate((place[at], place[at] - 1))
            changed = changed[changed >= 0]
            rank[changed], merged[changed] = self._pair(symbols[changed], symbols[np.minimum(changed + 1, len(symbols) - 1)])
            rank[last] = NO_RANK
        return counts

    def _long(self, symbols: list[int], weight: list[int]) -> int:
        """The same merges in the same order for one long word, in time that
        grows with its length and not with the square of it."""
        n = len(symbols)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        ranks, merged = self._pair(np.array(symbols[:-1]), np.array(symbols[1:]))
        waiting = [(r, i, symbols[i], symbols[i + 1], m) for i, (r, m) in enumerate(zip(ranks.tolist(), merged.tolist())) if r != NO_RANK]
        heapq.heapify(waiting)
        table = self.table
        while waiting:
            _, i, left, right, new = heapq.heappop(waiting)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue
            symbols[i], symbols[j], weight[i], weight[j] = new, -1, 1, 0
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (found := table.get(symbols[a] * self.size + symbols[b])):
                    heapq.heappush(waiting, (found[0], a, symbols[a], symbols[b], found[1]))
        return sum(weight)

    @property
    def table(self) -> dict[int, tuple[int, int]]:
        if not hasattr(self, "_table"):
            self._table = dict(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist())))
        return self._table

    def of_texts(self, batch: Iterable[str | None]) -> list[int]:
        """Number of tokens of each text."""
        counts: list[int] = []
        held: list[tuple[int, list[str]]] = []
        chars = 0
        for i, text in enumerate(batch):
            counts.append(0)
            text = self.model.normalize(text) if text else ""
            start = 0
            while start < len(text):
                cut = _BREAK.search(text, start + CHARS_AT_ONCE)
                end = cut.start() if cut else len(text)
                held.append((i, _WORD.findall(text, start, end)))
                chars += end - start
                start = end
                if chars >= CHARS_AT_ONCE:
                    self._add(counts, held)
                    held, chars = [], 0
        self._add(counts, held)
        return counts

    def _add(self, counts: list[int], held: list[tuple[int, list[str]]]) -> None:
        new = set().union(*(words for _, words in held)).difference(self.cache)
        if len(self.cache) + len(new) > CACHED_WORDS:
            self.cache.clear()
            new = set().union(*(words for _, words in held))
        if new:
            self.cache.update(zip(new, self.of_words(list(new)).tolist()))
        for i, words in held:
            counts[i] += sum(map(self.cache.__getitem__, words))


@lru_cache(maxsize=1)
def counter(path: str) -> Counter:
    """Kept by each Python worker for its next tasks."""
    return Counter(path)


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` of its text in UTF-8 and
    ``n_tokens``.

    ``tokenizer`` is the path of a sentencepiece model; a relative one is looked
    up in the folder that ``TOKENIZER_DIR`` names on each machine.
    """

    def step(batches):
        tokens = counter(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer))
        for batch in batches:
            n_bytes = [len((text or "").encode()) for text in batch["text"]]
            yield {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": tokens.of_texts(batch["text"])}

    return map_batches(texts(docs), step, "doc_id long, n_bytes long, n_tokens long")
