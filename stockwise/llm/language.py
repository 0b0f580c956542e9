"""Language identification by compression.

A text is compressed once for each language with a dictionary of raw text in that
language; the smallest result names the language. Only letters count, in lower case.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.llm.common import with_columns

UNDETERMINED = "und"
RESULT = "language string, score double, accepted boolean"
# Share of the smallest size by which it must lead. Nearly all texts in a learned language lead
# by more, and nearly all in a language without a dictionary by less.
MARGIN = 0.05
NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    return NOT_LETTERS.sub(" ", text.lower()).strip().encode("utf-8", "replace")


def language_dictionaries(labelled: DataFrame, text: str = "text", language: str = "lang",
                          texts_per_language: int = 1000,
                          dictionary_bytes: int = 256 * 1024) -> dict[str, bytes]:
    """Raw text of each language, the commonest language first.

    Fitted on a bounded sample: about ``texts_per_language`` texts of each language,
    chosen by hash, of which at most ``dictionary_bytes`` bytes in all and a hundredth of
    that from one text are kept. Rows without text or language are left out.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(language).alias("language"))
    known = known.where("text is not null and language is not null")
    counts = {r["language"]: r["count"] for r in known.groupBy("language").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for name, n in counts.items()
                           for x in (name, min(1.0, texts_per_language / n))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30) < share[F.col("language")]
    part = dictionary_bytes // 100
    # Of equal texts one is enough, so a much copied text cannot fill the sample.
    sample = (known.where(drawn).select("language", F.substring("text", 1, part).alias("text"))
              .distinct().limit(2 * texts_per_language * len(counts)).collect())
    held: dict[str, list[bytes]] = {name: [] for name in sorted(counts, key=lambda x: (-counts[x], x))}
    # In no order of their content, so that the kept part stands for the whole sample.
    for row in sorted(sample, key=lambda r: zlib.crc32(r["text"].encode("utf-8", "replace"))):
        held[row["language"]].append(letters(row["text"])[:part])
    joined = {name: b" ".join(parts)[:dictionary_bytes] for name, parts in held.items()}
    return {name: raw for name, raw in joined.items() if len(raw) >= 8}


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list:
    made = []
    for name, raw in dictionaries:
        # Short matches, searched thoroughly: words and syllables tell languages apart.
        how = zstandard.ZstdCompressionParameters(
            window_log=20, hash_log=17, chain_log=17, search_log=5, min_match=4,
            target_length=32, strategy=zstandard.STRATEGY_LAZY2, write_content_size=False)
        known = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(compression_params=how)
        made.append((name, zstandard.ZstdCompressor(dict_data=known, compression_params=how)))
    return made


def identify(text: str | None, dictionaries: tuple[tuple[str, bytes], ...],
             margin: float = MARGIN) -> tuple[str, float, bool]:
    """Language, score and whether the text is accepted: the smallest size must be
    ahead of all others by more than the share ``margin`` of itself.

    The score is the leader's share when each byte more makes a language 1.2 times less
    likely. Ties go to the language learned first. Without a letter: undetermined, 0.
    """
    raw = letters(text or "")
    if not raw or not dictionaries or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, False
    sizes = [(len(c.compress(raw)), i, name)
             for i, (name, c) in enumerate(_compressors(dictionaries))]
    least, _, name = min(sizes)
    behind = [size - least for size, _, other in sizes if other != name]
    return (name, 1 / (1 + sum(1.2 ** -min(d, 1000) for d in behind)),
            all(d > margin * least for d in behind))


def language_of(text: Column, dictionaries: dict[str, bytes], margin: float = MARGIN) -> Column:
    """A struct of language, score (0 to 1) and accepted for each text."""
    learned = tuple(dictionaries.items())

    @F.pandas_udf(RESULT)
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            yield pd.DataFrame([identify(t, learned, margin) for t in texts],
                               columns=["language", "score", "accepted"])

    # Without this the function would run again in each filter on its result.
    return of.asNondeterministic()(text)


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text",
                       margin: float = MARGIN) -> DataFrame:
    """``docs`` with ``language``, ``score`` and ``accepted`` (false where the margin is
    narrow or nothing can be told). Null, empty and letterless texts get ``und``. Input
    columns with those names are replaced."""
    found = docs.withColumn("_found", language_of(F.col(text), dictionaries, margin))
    return with_columns(found, language=F.col("_found.language"), score=F.col("_found.score"),
                        accepted=F.col("_found.accepted")).drop("_found")


def in_known_languages(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """The documents whose language is told clearly, learned from all labelled ones. Texts
    without letters go. Without any labelled text nothing can be told, and all stay."""
    learned = language_dictionaries(docs, text, language)
    return docs.where(language_of(F.col(text), learned)["accepted"]) if learned else docs


def id_remainder(parts: int) -> Column:
    """Remainder of the checksum of a document's id, which fixes who is held out; a
    missing id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled documents."""
    held_out = id_remainder(4) == 2
    learned = language_dictionaries(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), learned)
    return found.select("doc_id", held_out.alias("held_out"),
                        F.col("language").alias("lang_pred"), "score", "accepted")
