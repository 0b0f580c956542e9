"""Texts to token ids and back by the byte-level vocabulary."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.llm.bpe import byte_encoder
from stockwise.llm.common import with_columns


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names, which every executor must have."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``
    (the bytes these ids stand for).

    Null counts as empty text, which has no ids. Input columns with those names are
    replaced. Special tokens in a text are ordinary text.
    """
    @F.pandas_udf("ids binary, decoded binary")
    def encode(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, token = byte_encoder(vocabulary)
        for texts in parts:
            ids = list(encoder.encode(t or "" for t in texts))
            yield pd.DataFrame({"ids": ids, "decoded": [
                b"".join(map(token.__getitem__, np.frombuffer(i, "<u4").tolist())) for i in ids]})

    done = docs.withColumn("_done", encode.asNondeterministic()(F.col(text)))
    return with_columns(done, ids=F.col("_done.ids"), decoded=F.col("_done.decoded")).drop("_done")


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token count and checksums of every document's ids and decoded bytes."""
    done = encode_texts(docs.select("doc_id", "text"),
                        vocabulary or tokenizer_file("byte_bpe_50k.tiktoken"))
    return done.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
