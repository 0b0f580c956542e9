"""Toxicity by compression.

One zstandard dictionary is learned from ordinary texts, another from toxic ones: the same
ordinary text, and then passages that are typical of toxic texts. A text is cut into windows of a
few words, and each is compressed with both: where the second dictionary saves bytes, the window
holds something that toxic texts say and others don't. What such savings mean is calibrated on
labelled texts that gave nothing to the dictionaries.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.llm.common import with_columns
from stockwise.llm.language import id_remainder, letters

WINDOW_WORDS = 16
PASSAGE_LENGTHS = range(5, 9)
# A passage is typical if its share of toxic texts lies this many standard errors above its share
# of ordinary ones; so many are looked at that a few errors are not enough.
STANDARD_ERRORS = 9
ORDINARY_BYTES = 1 << 17
SAVINGS = (2, 3, 4)  # bytes saved in a window from which it counts as telling


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents, and the weights of what :func:`savings` finds."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def passages(text: bytes) -> set[bytes]:
    """Short runs of bytes within words, each word with a blank on both sides."""
    found = set()
    for word in set(text.split()):
        word = b" " + word + b" "
        for length in PASSAGE_LENGTHS:
            found.update(word[i:i + length] for i in range(len(word) - length + 1))
    return found


def typical_passages(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Passages that a dictionary of toxic text should hold, the most useful first.

    Useful means many bytes saved in toxic texts and few in ordinary ones. Passages that share
    four bytes with a better one are left out.
    """
    inside, outside = (Counter(p for text in texts for p in passages(text))
                       for texts in (toxic, ordinary))
    n, m, gains = len(toxic), len(ordinary), []
    for passage, count in inside.items():
        lead = count / n - outside[passage] / m
        mean = (count + outside[passage]) / (n + m)
        if lead > STANDARD_ERRORS * math.sqrt(mean * (1 - mean) * (1 / n + 1 / m)):
            gains.append((-lead * (len(passage) - 3), passage))
    kept, seen = [], set()
    for _, passage in sorted(gains):
        parts = {passage[i:i + 4] for i in range(len(passage) - 3)}
        if not parts & seen:
            kept.append(passage)
            seen |= parts
    return kept


@lru_cache(maxsize=4)
def _compressor(raw: bytes) -> zstandard.ZstdCompressor:
    how = zstandard.ZstdCompressionParameters(
        window_log=20, hash_log=17, chain_log=17, search_log=5, min_match=4, target_length=32,
        strategy=zstandard.STRATEGY_LAZY2, write_content_size=False)
    known = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=how)


def savings(text: bytes, toxic: bytes, ordinary: bytes) -> list[float]:
    """1, the mean number of bytes that the toxic dictionary saves in the text's windows, and the
    shares of windows that reach each of ``SAVINGS``; zeros without words. None of this grows with
    the text's length."""
    words, first, second = text.split(), _compressor(toxic), _compressor(ordinary)
    windows = [b" ".join(words[i:i + WINDOW_WORDS]) for i in range(0, len(words), WINDOW_WORDS)]
    saved = [len(second.compress(w)) - len(first.compress(w)) for w in windows] or [0]
    return [1, sum(saved) / len(saved),
            *[sum(s >= least for s in saved) / len(saved) for least in SAVINGS]]


def calibrated(found: np.ndarray, toxic: np.ndarray, toxic_share: float) -> tuple[float, ...]:
    """Weights of the likeliest logistic curve where ``toxic_share`` of all texts are toxic; a
    slight pull to zero keeps them finite."""
    counts = np.where(toxic == 1, toxic_share / toxic.mean(), (1 - toxic_share) / (1 - toxic.mean()))
    weights = np.zeros(found.shape[1])
    for _ in range(50):
        share = 1 / (1 + np.exp(-np.clip(found @ weights, -30, 30)))
        slope = found.T @ (counts * (toxic - share)) - 0.01 * weights
        bend = (found.T * (counts * share * (1 - share))) @ found + 0.01 * np.eye(len(weights))
        weights += np.clip(np.linalg.solve(bend, slope), -2, 2)
    return tuple(weights.tolist())


def fit_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic",
                 texts_per_label: int = 2000, characters: int = 4000) -> ToxicityModel | None:
    """Learn from rows with a text and a label of 0 or 1.

    Fitted on a bounded sample: about ``texts_per_label`` different texts of each label, chosen
    by hash, and at most ``characters`` characters of each. Half of them fill the dictionaries,
    the others calibrate. Without texts of both labels there is no model.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic"))
    known = known.where("text is not null and toxic in (0, 1)")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    shares = [texts_per_label / counts[label] for label in (0, 1)]
    # The first filter needs the text alone, so it spares a join with the labels all other texts.
    sample = (known.where(place < max(shares))
              .where(place < F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0]))
              .select("toxic", F.substring("text", 1, characters).alias("text"),
                      F.xxhash64("text", F.lit(1)).alias("order"))
              .distinct().limit(4 * texts_per_label).collect())
    texts = {label: [letters(r["text"]) for r in sorted(sample, key=lambda r: r["order"])
                     if r["toxic"] == label] for label in (0, 1)}
    if min(map(len, texts.values())) < 2:
        return None
    shown = {label: t[::2] for label, t in texts.items()}
    part = ORDINARY_BYTES // len(shown[0]) + 1
    base = b" ".join(t[:part] for t in shown[0])[:ORDINARY_BYTES]
    typical = b"\n".join(reversed(typical_passages(shown[1], shown[0])))
    # Blanks make up for the passages, so the shared text lies equally far from a window's start.
    first, second = base + b"\n" + typical, base + b"\n" + b" " * len(typical)
    rest = [(savings(t, first, second), label) for label in (0, 1) for t in texts[label][1::2]]
    found, toxic_texts = np.array([s for s, _ in rest], float), np.array([x for _, x in rest], float)
    return ToxicityModel(first, second, calibrated(found, toxic_texts,
                                                   counts[1] / (counts[0] + counts[1])))


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each text; null counts as empty."""
    @F.pandas_udf("double")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            found = np.array([savings(letters(t or ""), model.toxic, model.ordinary) for t in texts],
                             float).reshape(-1, len(model.weights))
            yield pd.Series(1 / (1 + np.exp(-np.clip(found @ model.weights, -500, 500))))

    # Without this the function would run again wherever its result is used.
    return of.asNondeterministic()(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from 0.5
    on). Null, empty and letterless texts get the score of a text without any toxic passage.
    Without a model every score is 0. Input columns with those names are replaced."""
    score = toxicity_of(F.col(text), model) if model else F.lit(0.0)
    return with_columns(with_columns(docs, score=score),
                        predicted=(F.col("score") >= 0.5).cast("int"))


def predicted_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labelled documents."""
    held_out = id_remainder(5) == 0
    shown = docs.where(~held_out).select("doc_id", "text")
    model = fit_toxicity(shown.join(labels.select("doc_id", "toxic"), "doc_id"))
    found = score_toxicity(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
