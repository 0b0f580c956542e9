"""Secrets in texts: known forms, and strings that pass a battery of randomness tests.

A long token is held to be encoded random bytes if it is close to uniform over the alphabet
of its inferred encoding (chi-squared), switches between the alphabet's halves as often as
chance would (runs), and has no serial correlation. Evenness is tested against the null
hypothesis that the token prefers some letters as much as text does, so longer tokens give
stronger evidence; switches or correlation beyond chance take away from it. The combined p-values of all tokens in the corpus go
through false-discovery control, which sets the level at which tokens count as random. It does so
among tokens of similar length, so that many short ordinary tokens cannot hide a long key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.llm.common import let, matches, with_columns

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
WORTH_A_LOOK = r"(?i:password|passwd|secret|token|api_?key)|[A-Za-z0-9+/_-]{20}"
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<start: bigint, end: bigint, kind: string>>"
# Encodings by the letters that occur; all alphabets have an even number of letters.
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = ((r"^[0-9a-f]+$", DIGITS + "abcdef"), (r"^[0-9A-F]+$", DIGITS + "ABCDEF"),
             (r"^[A-Z2-7]+$", UPPER + "234567"), (r"^[A-Za-z0-9]+$", UPPER + LOWER + DIGITS),
             (r"^[A-Za-z0-9+/]+$", UPPER + LOWER + DIGITS + "+/"))
URL_SAFE = UPPER + LOWER + DIGITS + "-_"
# How much likelier than under uniform letters two letters of a text-like token are equal, at
# least. English letters, digits and mixed-case identifiers all lie above it.
SAME_LETTER = 1 / 40
CHANCE = 2.0  # standard deviations of switches or correlation that chance explains
CELLS = 20  # cells for each power of ten in which p-values are counted
MOST = 300  # powers of ten told apart
LENGTH_CLASSES = 40  # two for each doubling of the length


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def evidence(token: Column) -> Column:
    """-log10 of the p-value of the hypothesis that a token is not random; large for random ones."""
    alphabet = F.lit(URL_SAFE)
    for form, letters in reversed(ALPHABETS):
        alphabet = F.when(token.rlike(form), F.lit(letters)).otherwise(alphabet)

    def battery(t: Column) -> Column:
        n, k = F.size(t.codes).cast("double"), F.length(t.alphabet).cast("double")
        squares = _sum(F.transform(F.split(t.alphabet, ""), lambda letter: F.pow(
            F.length(t.token) - F.length(F.replace(t.token, letter, F.lit(""))), F.lit(2.0))))
        shift = SAME_LETTER * k * n
        even = (k / n * squares - n - (k - 1 + shift)) / F.sqrt(2 * (k - 1 + 2 * shift))
        after = F.slice(t.codes, F.lit(2), F.size(t.codes) - 1)
        pairs = F.slice(t.codes, F.lit(1), F.size(t.codes) - 1)
        switches = _sum(F.zip_with(pairs, after, lambda a, b: F.when(
            (a > k / 2) != (b > k / 2), 1.0).otherwise(0.0)))
        product = _sum(F.zip_with(pairs, after, lambda a, b: (a - (k + 1) / 2) * (b - (k + 1) / 2)))
        runs = F.abs(2 * switches - (n - 1)) / F.sqrt(n - 1)
        serial = F.abs(product) * 12 / (k * k - 1) / F.sqrt(n - 1)
        z = even + F.greatest(runs - CHANCE, F.lit(0.0)) + F.greatest(serial - CHANCE, F.lit(0.0))
        # A close upper bound of the normal distribution's tail, in logarithms.
        x = F.greatest(-z, F.lit(0.0))
        return (x * x / 2 + F.log((x + F.sqrt(x * x + 8 / math.pi)) * math.sqrt(math.pi / 2))
                ) / math.log(10)

    coded = let(F.struct(token.alias("token"), alphabet.alias("alphabet")), lambda t: F.struct(
        t.token.alias("token"), t.alphabet.alias("alphabet"),
        F.transform(F.split(t.token, ""), lambda c: F.instr(t.alphabet, c)).alias("codes")))
    return let(coded, battery)


def tested_tokens(text: Column) -> Column:
    """Long tokens with a digit and a letter: their places, length classes and the cells of their
    p-values. A higher cell holds smaller ones."""
    mixed = F.filter(matches(text, F.lit(TOKEN)), lambda m: m.value.rlike("[0-9]") & m.value.rlike(
        "[A-Za-z]"))
    return F.transform(mixed, lambda m: F.struct(
        m.start.alias("start"), m.end.alias("end"),
        F.least(F.floor(2 * F.log2(m.end - m.start)).cast("int"), F.lit(LENGTH_CLASSES))
        .alias("length_class"),
        F.floor(F.least(evidence(m.value), F.lit(float(MOST))) * CELLS).cast("int").alias("cell")))


def discovery_levels(docs: DataFrame, text: str = "text", rate: float = 0.05) -> list[int]:
    """For each length class the lowest cell at which at most ``rate`` of the discoveries are
    expected to be false, over all tokens of the corpus (Benjamini and Hochberg).

    Only the counts per class and cell leave the tasks, a few thousand at most. A class without
    discoveries has a level that no token reaches.
    """
    body = F.col(text)
    counts = (docs.where(body.rlike(WORTH_A_LOOK))
              .select(F.explode(tested_tokens(body)).alias("t"))
              .groupBy("t.length_class", "t.cell").agg(F.count("*").alias("n")))
    one_class = Window.partitionBy("length_class")
    from_here = one_class.orderBy(F.desc("cell"))
    share = F.sum("n").over(from_here) / F.sum("n").over(one_class)
    found = (counts.withColumn("share", share)
             .where(F.pow(F.lit(10.0), -F.col("cell") / CELLS) <= rate * F.col("share"))
             .groupBy("length_class").agg(F.min("cell").alias("level")))
    levels = {r.length_class: r.level for r in found.collect()}
    return [levels.get(n, MOST * CELLS + 1) for n in range(LENGTH_CLASSES + 1)]


def secret_spans(text: Column, levels: list[int]) -> Column:
    """Spans (start, end, kind) of one text, by start and then in the order of KINDS. Random
    tokens are reported where no known form overlaps them."""
    def kind(found: Column, name: str) -> Column:
        return F.transform(found, lambda m: F.struct(
            m.start.alias("start"), m.end.alias("end"), F.lit(name).alias("kind")))

    known = F.concat(
        kind(F.filter(matches(text, F.lit(ASSIGN), 1), lambda m: F.length(m.value) >= 6), "assign"),
        kind(matches(text, F.lit(ACCESS)), "access"), kind(matches(text, F.lit(HEX)), "hex"))
    least = F.lit(levels)
    random = kind(F.filter(tested_tokens(text), lambda t: t.cell >= least[t.length_class]), "random")
    both = let(F.struct(known.alias("known"), random.alias("random")), lambda s: F.concat(
        s.known, F.filter(s.random, lambda r: ~F.exists(
            s.known, lambda k: (k.start < r.end) & (r.start < k.end)))))
    # Sorting by number of the kind keeps the stated order among equal starts.
    order = F.array(*map(F.lit, KINDS))
    numbered = F.array_sort(F.transform(both, lambda s: F.struct(
        s.start.alias("start"), F.array_position(order, s.kind).alias("number"),
        s.end.alias("end"), s.kind.alias("kind"))))
    spans = F.transform(numbered, lambda s: F.struct(
        s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind")))
    return F.when(text.rlike(WORTH_A_LOOK), spans).otherwise(F.array().cast(SPANS))


def find_secrets(docs: DataFrame, text: str = "text", rate: float = 0.05) -> DataFrame:
    """``docs`` with ``secrets``, an array of spans in code points with exclusive ends.

    Null counts as empty text, which has none. An input column ``secrets`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    return with_columns(docs, secrets=secret_spans(body, discovery_levels(docs, text, rate)))


def without_spans(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span, or stretch of overlapping spans, replaced by a mark."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        between = F.substr(text, (done.at + 1).cast("int"), (s.start - done.at).cast("int"))
        return F.when(s.start >= done.at, F.struct(
            s.end.alias("at"), F.concat(done.out, between, F.lit(mark)).alias("out"))).otherwise(
            F.struct(F.greatest(done.at, s.end).alias("at"), done.out.alias("out")))

    rest = F.aggregate(spans, start, step, lambda done: F.concat(
        done.out, F.substr(text, (done.at + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def redact_secrets(docs: DataFrame, text: str = "text", size: str = "n_chars",
                   rate: float = 0.05) -> DataFrame:
    """``docs`` with secrets in their texts replaced by a mark, and the column ``size``, if
    there is one, set to the new length. Texts without a secret stay as they are."""
    levels, body = discovery_levels(docs, text, rate), F.col(text)
    done = let(F.struct(body.alias("text"), secret_spans(body, levels).alias("spans")),
               lambda s: without_spans(s.text, s.spans))
    done = docs.withColumn(text, F.when(body.rlike(WORTH_A_LOOK), done).otherwise(body))
    return done.withColumn(size, F.length(text).cast(docs.schema[size].dataType)) if (
        size in docs.columns) else done


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def secret_digests(docs: DataFrame) -> DataFrame:
    """Every document's secrets: counts of the known forms, a checksum and all spans.

    A row per input row, repeated ones included. A null text counts as empty and has none.
    """
    found = find_secrets(docs.select("doc_id", "text")).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s.kind != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")

    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(joined(known).cast("binary"), 256)
                        .alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
