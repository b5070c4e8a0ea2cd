import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from mediaspend.llm import token_counts

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def made_up_texts(parts, most, n):
    draw = random.Random(most)
    return ["".join(draw.choices(parts, k=draw.randint(0, most))) for _ in range(n)]


def test_counts_equal_the_models_own(path):
    parts = ["a", "b", "th", "e", "ing", " ", "  ", "\t", "\n", "中", "é", "ÿ", "𝄞", "\x00", "▁", "<s>", "<0x41>", "1", "ð", "Z"]
    texts = made_up_texts(parts, 40, 5_000) + made_up_texts([p for p in parts if " " not in p], 3_000, 10)
    texts += ["a" * 5_000, " " * 5_000, "the" * 2_000, "", " "]
    expected = [len(ids) for ids in SentencePieceProcessor(model_file=path).encode(texts)]
    assert token_counts.Counter(path).of_texts(texts) == expected


def test_long_words_and_long_texts_have_no_rules_of_their_own(path, monkeypatch):
    texts = made_up_texts(["th", "e", "a", "s", "n", "aa", "é", " "], 900, 40)
    expected = token_counts.Counter(path).of_texts(texts)
    monkeypatch.setattr(token_counts, "LONG_WORD", 3)
    monkeypatch.setattr(token_counts, "CHARS_AT_ONCE", 10)
    monkeypatch.setattr(token_counts, "CACHED_WORDS", 20)
    assert token_counts.Counter(path).of_texts(texts) == expected


def test_counts_of_a_table(corpus, path):
    rows = [(1, None), (2, ""), (3, "a cat"), (3, "a cat"), (None, "é"), (5, "word " * 50_000)]
    found = {(r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in token_counts.token_counts(corpus(rows), MODEL).collect()}
    model = SentencePieceProcessor(model_file=path)
    assert found == {(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in rows}
    assert token_counts.token_counts(corpus([]), MODEL).count() == 0
