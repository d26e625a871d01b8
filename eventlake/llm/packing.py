"""Packing token sequences by first-fit decreasing.

Documents are tokenized and cut into pieces of at most one sequence. Whole
sequences stand alone. The remaining pieces are dealt at random into groups of
bounded size, and each group is packed by itself: longest piece first, each into the
first sequence with room. A tournament tree over the room left finds that sequence
in as many steps as the group has doublings.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.storage import saved
from eventlake.sources.tables import read_table

LENGTH = 1024
#: Pieces packed together, on average. A group's last sequences are its only slack.
GROUP = 2048
END = 0


#: How the vocabulary cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def token_ids(path: str) -> Callable[[str], list[int]]:
    """Encoder of byte-level BPE from a file of ranks. The end marker in a text is one token."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                 special_tokens={END_OF_TEXT: len(ranks)})
    return lambda text: (encoding.encode(text, allowed_special="all") if END_OF_TEXT in text
                         else encoding.encode_ordinary(text))


PIECE = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``length`` tokens of every document, with its end token.

    Columns: ``doc_id``; ``start``, the tokens before the piece; ``length``; a
    checksum of the ids; ``doc_tokens``; and the ``ids`` themselves on request. A
    null text counts as empty and gives one piece, the end token.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {PIECE}" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), END], "<u4")
                for at in range(0, len(ids), length):
                    part = ids[at:at + length]
                    rows.append((doc_id, at, len(part), zlib.crc32(part.tobytes()), len(ids), part.astype("i4")))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
            types = [batch.schema.field(0).type, *[pa.int64()] * 4] + [pa.list_(pa.int32())] * with_ids
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def first_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece, taken in the given order, each in the first bin with room.

    The tree's leaves are the bins, all empty at first; each inner node holds the
    most room below it.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    tree = [room] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    for i, n in enumerate(lengths.tolist()):
        at = 1
        while at < leaves:
            at *= 2
            if tree[at] < n:
                at += 1
        bins[i], offsets[i] = at - leaves, room - tree[at]
        tree[at] -= n
        while at > 1:
            at //= 2
            tree[at] = max(tree[2 * at], tree[2 * at + 1])
    return bins, offsets


def packed(parts: DataFrame, length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; no piece is dropped or cut again.

    A sequence's pieces lie side by side from offset 0. Runs over equal pieces agree.
    """
    parts = saved(parts, "pieces")
    groups = max(1, -(-parts.filter(F.col("length") < length).count() // group))
    key = F.xxhash64("doc_id", "start", "ids_crc32", "length")
    schema = parts.withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")}).schema

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        bins, offsets = first_fit(rows["length"].to_numpy(), length)
        # Groups take turns, so that numbers stay unique whatever a group's size.
        return rows.assign(sequence_id=bins * groups + rows["_group"], offset=offsets).drop(columns="_group")

    short = parts.filter(F.col("length") < length).withColumn("_group", F.pmod(key, F.lit(groups)))
    short = short.groupBy("_group").applyInPandas(fill, schema)
    whole = parts.filter(F.col("length") == length)
    # Whole sequences take the negative numbers: one for each partition and row of the stored table.
    whole = whole.withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint")})
    return short.unionByName(whole)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packed(pieces(read_table(spark, base, "documents"), tokenizer))
