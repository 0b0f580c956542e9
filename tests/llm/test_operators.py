"""Corpus operators against plain versions, on small rows made up here."""

import hashlib
import math
import os
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tiktoken
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from stockwise.llm import (bpe, copies, language, license_rules, license_scan,
                           near_copies, nearest, packing, secret_scan, sharding, tokens)

WORDS = {"en": "the house and garden with many old trees near water".split(),
         "fr": "la maison dans le jardin avec beaucoup des vieux arbres".split()}
# A made-up token and password.
SECRET = 'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0ffee1234"'
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, Shard string"


def made_texts():
    draw = random.Random(4)
    rows = []
    for i in range(160):
        lang = ("en", "fr")[i % 2]
        text = " ".join(draw.choice(WORDS[lang]) + draw.choice(["", "", "s", "r", "x"])
                        for _ in range(draw.randint(1, 120)))
        rows.append((i, text, lang))
    near = rows[40][1] + " " + rows[42][1]
    rows += [(200 + i, rows[3][1], "fr") for i in range(20)]
    rows += [(300, near, "en"), (301, near + " end", "en")]
    rows += [(400, None, None), (401, "", "en"), (402, "12 34 !!", None), (403, "É😀 " * 3000, "fr"),
             (404, f"x {SECRET} y", "en"), (405, "secret=token: abcdefgh", "en"),
             (406, "The MIT\n--License; apache license, GENERAL public  License", "en"),
             (None, "a row without id", "en"), (407, "a" * 9000, None), (3, rows[3][1], "fr")]
    return [(i, t, lang, None if i == 7 else f"s{(i or 0) % 3}", len(t or ""), "x")
            for i, t, lang in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_texts(), SCHEMA).repartition(3).cache()


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_shards_are_even_in_size_and_mixture(docs):
    rows = sharding.interleave(docs, 4).collect()
    assert len(rows) == docs.count()
    for source in ("s0", "s1", "s2"):
        per = Counter(r.shard for r in rows if r.source == source)
        assert max(per.values()) - min(per.values()) <= 2
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_exact_copies(docs):
    rows = copies.copy_groups(docs).collect()
    size = Counter(t or "" for _, t, *_ in made_texts())
    digest = {hashlib.sha256(t.encode("utf-8")).hexdigest(): n for t, n in size.items()}
    assert all(r.group_size == digest[r.text_sha256] for r in rows)
    assert Counter(r.text_sha256 for r in rows if r.kept) == Counter(dict.fromkeys(digest, 1))
    assert {r.keep_id for r in rows if r.doc_id == 3} == {219}
    assert copies.drop_copies(docs).count() == len(size)


def test_filters_merge_without_loss():
    values = np.sort(np.random.default_rng(2).integers(0, 1 << 59, 999, np.uint64))
    counts = np.arange(999, dtype=np.uint64)
    back = copies.from_filter(0, *copies.to_filter(values, counts, 5), 5)
    assert (back[0] == values).all() and (back[1] == counts).all()


def test_near_copies_meet_and_others_do_not(docs):
    rows = {r.doc_id: r for r in near_copies.near_copy_classes(docs).collect()}
    assert rows[300].group_id == rows[301].group_id == 300 and rows[301].kept
    assert rows[3].group_size == 22 and rows[10].group_size == 1


def test_near_copies_are_found_beside_a_shared_passage(spark):
    draw = random.Random(8)

    def words(n):
        return [f"w{draw.randrange(10**6)}" for _ in range(n)]

    passage, texts = words(260), []
    for _ in range(150):  # two texts each that share a bit more than the passage
        own = words(12)
        texts += [" ".join(passage + own + words(26)) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    group = {r.doc_id: r.group_id for r in near_copies.near_copy_classes(docs).collect()}
    assert all(group[i] == group[i + 1] for i in range(0, 300, 2))


def test_nearest_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 100)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 3)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 8)
    made = np.random.default_rng(3).normal(size=(400, 6)).astype("float32")
    made[50:90] = made[50]
    odd = [(1000, None), (1050, [1.0, None]), (1100, [math.nan] * 6), (None, [1.0] * 6)]
    frame = spark.createDataFrame([*enumerate(made.tolist()), *odd], "vec_id long, embedding array<float>")
    got = sorted(map(tuple, nearest.nearest_vectors(frame).collect()))
    whole = np.floor(256 * made.astype(float)).astype(int)
    want = []
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:5]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert got == want


def test_encoders_equal_public_libraries():
    draw = random.Random(5)
    letters = "aaaaabcdeé ñÜß  \n\t'sSİΣσ漢👍́\x1c\x85​1½٣.,!?_<|>"
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 60))) for _ in range(3000)]
    texts += ["a" * 5000, "it's <|endoftext|>", "", " \n a  "]
    encoder, known = bpe.byte_encoder(file("byte_bpe_50k.tiktoken"))
    public = tiktoken.Encoding("public", pat_str=r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"""
                               r"""| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""", special_tokens={},
                               mergeable_ranks={token: rank for rank, token in known.items()})
    words = tokenizers.Tokenizer.from_file(file("word_bpe_49k.json"))
    words.encode_special_tokens = True
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == public.encode_ordinary(text)
    for text, ids in zip(texts, bpe.word_encoder(file("word_bpe_49k.json")).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == words.encode(text, add_special_tokens=False).ids


def test_tokens_decode_to_the_text(docs):
    rows = tokens.encode_texts(docs, file("byte_bpe_50k.tiktoken")).collect()
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in rows)


def test_packing_fills_sequences_without_overlap(docs):
    rows = packing.packed_documents(docs).collect()
    sequences: dict = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096
    assert len(sequences) <= math.ceil(sum(r.length for r in rows) / 4096) + 1


def test_languages_on_held_out_texts(docs):
    rows = {r.doc_id: r for r in language.predicted_languages(docs).collect()}
    held = [r for i, r in rows.items() if r.held_out and i < 160]
    right = sum(r.lang_pred == ("en", "fr")[r.doc_id % 2] for r in held)
    assert right >= 0.9 * len(held)
    assert {rows[i].lang_pred for i in (400, 401, 402)} == {"und"}


def test_texts_in_a_language_not_learned_are_rejected():
    draw = random.Random(6)
    other = "der hund und die katze schlafen unter einem grossen baum am wasser".split()
    learned = tuple((lang, " ".join(draw.choices(words, k=2000)).encode())
                    for lang, words in WORDS.items())
    for size in (12, 400):  # short and long texts
        for lang, words in WORDS.items():
            found = language.identify(" ".join(draw.choices(words, k=size)), learned)
            assert (found[0], found[2]) == (lang, True)
        assert not language.identify(" ".join(draw.choices(other, k=size)), learned)[2]


def test_secrets_equal_plain_patterns(docs):
    assign = re.compile(secret_scan.ASSIGN)
    found = {r.doc_id: r for r in secret_scan.secret_digests(docs).collect()}
    for i, text, *_ in made_texts():
        text = text or ""
        spans = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[1]) >= 6]
        spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text)
                  if len(m[0]) >= 24]
        joined = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))
        assert found[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
    hidden = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert hidden[404] == 'x [secret]" y' and hidden[403] == "É😀 " * 3000 and hidden[400] is None


def test_long_random_keys_stand_out_among_many_paths(spark):
    """Ordinary paths, however many, neither hide long keys nor count as keys themselves."""
    draw = random.Random(1)
    words = ("products category item view detail about archive images news articles user profile "
             "settings download release notes index page main static assets").split()
    letters = string.ascii_letters + string.digits
    # Made-up keys and paths.
    keys = {"".join(draw.choice(letters) for _ in range(n)) for n in [64] * 20 + [80, 128] * 10}
    for paths in (2_000, 40_000):
        rows = [(k,) for k in keys] + [
            ("/".join(draw.choice(words) for _ in range(draw.randint(3, 9)))
             + f"-{draw.randint(1, 9999)}",) for _ in range(paths)]
        found = {r.text for r in secret_scan.find_secrets(
            spark.createDataFrame(rows, "text string").repartition(4))
            .where("exists(secrets, s -> s.kind = 'random')").collect()}
        assert len(found & keys) >= 36 and len(found - keys) <= 4


def test_secrets_of_an_empty_table(spark):
    assert secret_scan.secret_digests(spark.createDataFrame(
        [], "doc_id long, text string")).count() == 0


def test_licences(docs):
    rows = {r.doc_id: r for r in license_scan.license_digests(docs).collect()}
    r = rows[406]
    assert (r.n_words, r.n_base, r.first_word, r.last_word) == (8, 3, 1, 5)
    assert r.base_labels == "apache,gpl,mit" and rows[400].n_words == 0 and rows[10].labels == ""


def test_licences_in_wrapped_text_and_by_short_names(spark):
    texts = ["Licensed under the GNU Lesser\n  General Public License, version 2.1",
             "Permission\nis hereby granted, free of charge, to any person obtaining a copy",
             "Attribution-ShareAlike 4.0", "MIT-0", "0BSD"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [d.label for d in r.licenses] for r in license_scan.find_licenses(docs).collect()}
    assert "lgpl-2.1" in found[0] and all(found.values())


def test_licences_by_tag_grant_and_name(spark):
    texts = ["SPDX-License-Identifier: Vim", "Released under the terms of the ISC  licence.",
             "The zlib license", "Submit it by Friday"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(d.label, d.priority) for d in r.licenses]
             for r in license_scan.find_licenses(docs).collect()}
    assert found == {0: [("vim", 4)], 1: [("isc", 3)], 2: [("zlib", 1)], 3: []}


def test_rules_find_nothing_without_the_sign_of_their_group():
    for _, sign, group in license_rules.rules():
        assert all(sign in pattern for _, pattern, _ in group)


def test_words_are_split_at_all_other_ascii_characters(spark):
    text = "".join(f"a{chr(i)}" for i in range(1, 256)) + "\U0001f600\u2028 x"
    counted = spark.createDataFrame([(text,)], "text string").select(
        license_scan.word_count(F.col("text"))).first()[0]
    assert counted == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()))


def test_pipeline_takes_odd_and_empty_tables(spark, docs):
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            before, rows = rows, stage(spark, rows, "")
            if name != "packing":
                assert rows.columns == before.columns
        assert (rows.count() > 0) == (docs is not None and before.count() > 0)


def test_number_signs_are_no_letters():
    known = (("en", b"the house and the garden near the water"), ("fr", b"la maison dans le jardin"))
    for text in ("½ ²", "① Ⅳ", "12 !", "", None):
        assert language.identify(text, known)[::2] == ("und", False)
