"""Packing documents into training sequences by the sum-of-squares rule.

A document of more tokens than a sequence holds is cut into full pieces and a rest. A
piece goes where the sum over all gap sizes of (open sequences with that gap) squared
becomes smallest, which keeps gaps of many sizes open for the pieces still to come.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.llm.bpe import word_encoder
from stockwise.llm.common import stored
from stockwise.llm.tokens import tokenizer_file

END_ID = 1
PIECES_TOGETHER = 1 << 15
PIECE = "piece int, start bigint, length bigint, ids binary"


def cut(ids: bytes, capacity: int) -> list[tuple[int, int, int, bytes]]:
    """Pieces of at most ``capacity`` ids: number, ids before it, length, ids."""
    return [(n, at // 4, len(part) // 4, part)
            for n, at in enumerate(range(0, len(ids), 4 * capacity))
            if (part := ids[at:at + 4 * capacity])]


def tokenized_pieces(docs: DataFrame, vocabulary: str, capacity: int = 4096,
                     text: str = "text", id_type: str = "<u4") -> DataFrame:
    """The documents' other columns with ``piece``, ``start``, ``length`` and ``ids``, a row
    per piece; ``id_type`` is NumPy's name for how ids are stored. Null counts as empty text,
    which is the end mark alone. Input columns with the new names are replaced."""
    @F.pandas_udf(f"array<struct<{PIECE.replace(' ', ': ').replace(',:', ',')}>>")
    def pieces(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder, end = word_encoder(vocabulary), np.uint32(END_ID).tobytes()
        for texts in parts:
            yield pd.Series([
                [(n, start, length, np.frombuffer(part, "<u4").astype(id_type).tobytes())
                 for n, start, length, part in cut(ids + end, capacity)]
                for ids in encoder.encode(t or "" for t in texts)])

    new = {"piece", "start", "length", "ids", text.lower()}
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in new]
    return (docs.select(*kept, F.explode(pieces.asNondeterministic()(F.col(text))).alias("_piece"))
            .select(*kept, "_piece.*"))


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and place in it for each piece; ``lengths`` in falling order."""
    open_at = np.zeros(capacity + 1, np.int64)  # sequences with a gap of this size
    waiting: dict[int, list[int]] = defaultdict(list)
    sequence, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, length in enumerate(lengths.tolist()):
        gaps = np.flatnonzero(open_at[length:]) + length
        rests = np.append(gaps, capacity) - length
        change = np.where(rests > 0, 2 * open_at[rests] + 1, 0)
        change[:-1] += 1 - 2 * open_at[gaps]
        best = int(change.argmin()) if len(gaps) else len(gaps)
        if best < len(gaps):
            gap = int(gaps[best])
            sequence[i] = waiting[gap].pop()
            open_at[gap] -= 1
        else:
            gap, sequence[i], used = capacity, used, used + 1
        offset[i] = capacity - gap
        if gap > length:
            waiting[gap - length].append(int(sequence[i]))
            open_at[gap - length] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    Pieces are dealt evenly into groups of about ``PIECES_TOGETHER``, which are packed
    apart; a group is large enough that its unfilled sequences hardly count. ``pieces``
    should be a stored table, since it is read twice. An empty table gives an empty one.
    """
    groups = max(1, math.ceil(pieces.count() / PIECES_TOGETHER))
    columns = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]

    def together(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("length", ascending=False, kind="stable")
        sequence, offset = sum_of_squares(part["length"].to_numpy(), capacity)
        group = int(part["_group"].iloc[0])
        return part[columns].assign(sequence_id=sequence * groups + group, offset=offset)

    schema = pieces.select(*columns, F.lit(0).cast("long").alias("sequence_id"),
                           F.lit(0).cast("long").alias("offset")).schema
    dealt = pieces.select(*columns, (F.monotonically_increasing_id() % groups).alias("_group"))
    return dealt.groupBy("_group").applyInPandas(together, schema)


def pack_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Training sequences: each document's pieces with their token ids, ``sequence_id`` and
    ``offset``. Only lengths are packed; the ids join the result afterwards. Ids are unsigned
    16-bit integers, which hold vocabularies of up to 65,536 tokens."""
    pieces = stored(tokenized_pieces(docs, vocabulary or tokenizer_file("word_bpe_49k.json"),
                                     id_type="<u2")
                    .withColumn("_place", F.monotonically_increasing_id()), "pieces")
    places = pack(pieces.select("_place", "length")).drop("length")
    # Hashing the small side spares a sort of all token ids.
    return pieces.join(places.hint("shuffle_hash"), "_place").drop("_place")


def packed_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Every document's pieces with their sequence, place and checksum."""
    pieces = tokenized_pieces(docs.select("doc_id", "text"),
                              vocabulary or tokenizer_file("word_bpe_49k.json"))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(digests, "pieces"))
