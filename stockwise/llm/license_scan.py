"""Licences that texts mention, by ordered signature rules.

A text is searched once for each keyword, with any white space between the keyword's words.
Where one occurs, the licence names and wording that go with it are looked up, and only what was
found is tried with the rules that need it. Of overlapping detections, one that lies inside
another of higher priority, or inside a longer one of equal priority, is dropped.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.llm.common import let, matches, with_columns
from stockwise.llm.license_rules import rules

CONFIDENCE = (0.0, 0.6, 0.9, 0.95, 1.0)  # by priority of the best detection
# Words are runs of ASCII letters and digits and of all characters beyond ASCII. Named classes are
# tested about thirty times faster than the same characters as a negated list of ranges.
WORD, GAP = r"[\p{Alnum}\P{ASCII}]", r"[^\p{Alnum}\P{ASCII}]+"
PHRASES = {"mit": "mit", "apache": "apache", "general": "gpl"}  # first word: label
PHRASE = (rf"(?i)(?<!{WORD})(?:(?:mit|apache){GAP}license|general{GAP}public{GAP}license)"
          rf"(?!{WORD})")


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD + "+")).cast("long")


def detections(text: Column) -> Column:
    """Start, end, label and priority of what the rules find in one text."""
    by_word: dict[str, list] = {}
    for word, sign, group in rules():
        by_word.setdefault(word, []).append({"sign": sign, "rules": [
            dict(zip(("label", "pattern", "priority"), r, strict=True)) for r in group]})
    table = F.from_json(
        F.lit(json.dumps([{"word": w, "signs": signs} for w, signs in by_word.items()])),
        "array<struct<word: string, signs: array<struct<sign: string, rules: "
        "array<struct<label: string, pattern: string, priority: int>>>>>>")

    def apply(t: Column) -> Column:
        signs = F.flatten(F.transform(F.filter(table, lambda w: F.contains(t.flat, w.word)),
                                      lambda w: w.signs))
        tried = F.flatten(F.transform(F.filter(signs, lambda s: F.regexp_like(t.lower, s.sign)),
                                      lambda s: s.rules))
        found = F.flatten(F.transform(tried, lambda r: F.transform(
            matches(t.lower, r.pattern), lambda m: F.struct(
                m.start.alias("start"), m.end.alias("end"), r.label.alias("label"),
                r.priority.alias("priority")))))
        return let(found, lambda all_: F.filter(all_, lambda d: ~F.exists(all_, lambda e: (
            e.start <= d.start) & (e.end >= d.end) & ((e.priority > d.priority) | (
                (e.priority == d.priority) & (e.end - e.start > d.end - d.start))))))

    lower = F.lower(text)
    return let(F.struct(lower.alias("lower"), F.regexp_replace(lower, r"\s+", " ").alias("flat")),
               apply)


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``licenses``, an array of detections (start, end, label, priority).

    Null counts as empty text, which has none. An input column ``licenses`` is replaced.
    """
    return with_columns(docs, licenses=detections(F.coalesce(F.col(text), F.lit(""))))


def license_digests(docs: DataFrame) -> DataFrame:
    """Every document's word count, places of three common licence names, and labels."""
    body = F.coalesce(F.col("text"), F.lit(""))
    named = F.when(body.rlike("(?i)license"), F.struct(
        F.regexp_extract_all(body, F.lit(PHRASE), F.lit(0)).alias("found"),
        F.split(body, PHRASE, -1).alias("gaps")))
    found = find_licenses(docs.select("doc_id", "text")).select(
        "doc_id", word_count(body).alias("n_words"), named.alias("named"), "licenses")
    some = F.size("named.found") > 0
    places = F.when(some, F.size("named.found")).otherwise(0).cast("long")
    last = F.element_at("named.gaps", -1), F.element_at("named.found", -1)
    labels = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])
    base = F.coalesce(F.transform("named.found", lambda m: labels[
        F.regexp_extract(F.lower(m), "^[a-z]+", 0)]), F.array().cast("array<string>"))
    detected = F.transform("licenses", lambda d: d.label)
    best = F.coalesce(F.array_max(F.transform("licenses", lambda d: d.priority)), F.lit(0))
    score = F.greatest(F.element_at(F.array(*map(F.lit, CONFIDENCE)), best + 1),
                       F.when(some, 0.5).otherwise(0.0))

    def joined(names: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")

    return found.select(
        "doc_id", "n_words", places.alias("n_base"),
        F.when(some, word_count(F.element_at("named.gaps", 1))).alias("first_word"),
        F.when(some, F.col("n_words") - word_count(last[0]) - word_count(last[1]))
        .alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, detected)).alias("labels"),
        score.alias("score"))
