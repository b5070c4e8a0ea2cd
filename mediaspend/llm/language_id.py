"""Language identification with a string kernel.

A text is the set of its letter n-grams of one to three characters (a blended
spectrum; presence, not counts). The kernel of two texts is the number of
n-grams they share over the geometric mean of their own numbers. A bounded
number of landmark texts per language spans the Nyström feature space, in which
one ridge regression per language is fitted against all others. Scoring a batch
is two matrix products.

The classifier is fitted on ``per_language`` labelled rows of each language,
chosen by a hash of ``doc_id``. Prediction reads whole texts and nothing else. A
text that is null or has no letter is ``und`` with score 0, as is any text when
no labelled row has letters. The score is 1 for a text that looks fully like its
language and 0.5 for one on the border to the others.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaspend.llm.corpus import map_batches
from mediaspend.operators.topk import top_k
from mediaspend.session import ship_package

UNKNOWN = "und"
PER_LANGUAGE = 400  # labelled rows of each language that the fit reads
LANDMARKS = 32  # of them, the rows that span the feature space
RIDGE = 1e-2

SYMBOLS = 64  # 0 for anything between words, a-z, the rest by remainder
N_GRAMS = SYMBOLS + SYMBOLS**2 + SYMBOLS**3


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """The symbol of each code point."""
    letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    symbol = np.where(letter, 27 + np.arange(0x110000) % (SYMBOLS - 27), 0).astype(np.uint8)
    symbol[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return symbol


def n_grams(text: str | None) -> np.ndarray:
    """The sorted numbers of the n-grams present in ``text``."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    s = _symbols()[points]
    if not s.any():
        return np.empty(0, np.int32)
    s = np.concatenate(([0], s, [0])).astype(np.int32)
    s = s[(s > 0) | np.concatenate(([True], s[:-1] > 0))]  # one mark between words
    present = np.zeros(N_GRAMS, bool)
    present[s] = True
    pairs = s[:-1] * SYMBOLS + s[1:]
    present[SYMBOLS + pairs] = True
    present[SYMBOLS + SYMBOLS**2 + pairs[:-1] * SYMBOLS + s[2:]] = True
    return np.flatnonzero(present).astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    column: np.ndarray  # of each n-gram in ``landmarks``, or -1
    landmarks: np.ndarray  # n-gram x landmark, scaled by the landmark's own number of n-grams
    weights: np.ndarray  # landmark x language

    def kernel(self, texts: list[np.ndarray]) -> np.ndarray:
        present = np.zeros((len(texts), len(self.landmarks)), np.float32)
        for row, grams in zip(present, texts):
            columns = self.column[grams]
            row[columns[columns >= 0]] = 1
        size = np.array([max(1, len(g)) for g in texts], np.float32)
        return (present @ self.landmarks) / np.sqrt(size)[:, None]

    def predict(self, texts: list[str | None], batch: int = 256) -> tuple[list[str], np.ndarray]:
        names, scores = [], []
        for start in range(0, len(texts), batch):
            grams = [n_grams(t) for t in texts[start : start + batch]]
            if not self.languages:
                names += [UNKNOWN] * len(grams)
                scores.append(np.zeros(len(grams)))
                continue
            fit = self.kernel(grams) @ self.weights
            best = fit.argmax(1)
            known = np.array([len(g) > 0 for g in grams])
            names += [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            scores.append(np.where(known, np.clip((fit.max(1) + 1) / 2, 0, 1), 0))
        return names, np.concatenate(scores) if scores else np.empty(0)


def fit_rows(rows: list[tuple[str, np.ndarray]], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """The model of labelled n-gram sets; the first ``landmarks`` of each
    language are its landmarks."""
    languages = sorted({lang for lang, _ in rows})
    if not languages:
        return LanguageModel([], np.empty(0), np.empty((0, 0)), np.empty((0, 0)))
    marks = [g for lang in languages for g in [g for name, g in rows if name == lang][:landmarks]]
    seen = np.unique(np.concatenate(marks))
    column = np.full(N_GRAMS, -1, np.int32)
    column[seen] = np.arange(len(seen))
    matrix = np.zeros((len(seen), len(marks)), np.float32)
    for i, g in enumerate(marks):
        matrix[column[g], i] = 1 / np.sqrt(len(g))
    bare = LanguageModel(languages, column, matrix, np.empty((0, 0)))
    values, vectors = np.linalg.eigh(bare.kernel(marks).astype(float))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])  # landmark kernel to orthonormal features
    features = bare.kernel([g for _, g in rows]).astype(float) @ root
    target = np.array([[1.0 if lang == name else -1.0 for name in languages] for lang, _ in rows])
    # Each language weighs the same, however many rows it has.
    share = np.array([sum(name == lang for name, _ in rows) for lang in languages])
    weight = np.array([1 / share[languages.index(lang)] for lang, _ in rows])[:, None]
    square = features.T @ (features * weight) + ridge * np.eye(features.shape[1])
    solved = np.linalg.solve(square, features.T @ (target * weight))
    return LanguageModel(languages, column, matrix, (root @ solved).astype(np.float32))


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE, landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit on rows of (``doc_id``, ``text``, ``lang``); rows without a language
    or a letter teach nothing."""
    usable = labelled.where("lang IS NOT NULL AND text RLIKE '[^\\\\x00-@]'").select("doc_id", "lang")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = top_k(usable, ["lang"], order, per_language, "doc_id", "place").select("doc_id", "place")

    def step(batches):
        for b in batches:
            yield {"lang": b["lang"], "place": b["place"], "grams": [n_grams(t).tobytes() for t in b["text"]]}

    # At most ``per_language`` ids of each language: small enough for every task.
    sample = labelled.where("lang IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("text", "lang", "place")
    rows = map_batches(sample, step, "lang string, place int, grams binary").where(F.length("grams") > 0).collect()
    rows.sort(key=lambda r: (r["lang"], r["place"], r["grams"]))
    return fit_rows([(r["lang"], np.frombuffer(r["grams"], np.int32)) for r in rows], landmarks)


def language_of(model: LanguageModel, text: Column) -> Column:
    """``lang`` and ``score`` of each text, as a struct."""
    spark = SparkSession.active()
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lang, score = shared.value.predict([t if isinstance(t, str) else None for t in batch])
            yield pd.DataFrame({"lang": pd.Series(lang, dtype=object), "score": score})

    return predict(text)
