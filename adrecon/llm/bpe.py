"""Byte-level BPE by tree reduction: encode halves, join neighbours, re-encode only around the seam.

The value of a stretch of text is its token list, and two neighbouring lists
are joined into the list of the whole stretch.  Only text near the seam can
tokenise differently: the split pattern never matches across the point where a
non-space character is followed by white space, so tokens beyond the nearest
such point on either side of the seam are final.  The window grows until it
reaches one on each side, or the end of the stretch.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrecon.session import ship_package

#: How the rank files' vocabularies split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_50k.tiktoken"

#: Stretches up to this many characters are encoded in one go.
LEAF_CHARS = 16_384

_FINAL = re.compile(r"(?<=\S)[ \t\r\n]")


class ByteBpe:
    """Encoder and decoder over one rank file's contents."""

    def __init__(self, rank_file: bytes, leaf_chars: int = LEAF_CHARS):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self._plain = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary
        self._leaf = leaf_chars
        self.decimals = list(map(str, range(max(ranks.values()) + 1)))
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token

    def encode(self, text: str) -> list[int]:
        if len(text) <= self._leaf:
            return self._plain(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self._leaf:
            return b"".join(map(self.token_bytes.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _join(self, text: str, seam: int, left: list[int], right: list[int]) -> list[int]:
        start, end = self._window(text, seam)
        if start == end:
            return left + right
        keep = len(left) - self._covering(reversed(left), text[start:seam])
        skip = self._covering(right, text[seam:end])
        return left[:keep] + self._plain(text[start:end]) + right[skip:]

    @staticmethod
    def _window(text: str, seam: int) -> tuple[int, int]:
        """The nearest points at or around the seam that no token spans."""
        reach, points = 64, []
        while not points and reach < 8 * len(text):
            points = [m.start() for m in _FINAL.finditer(text, max(0, seam - reach), seam + 1)]
            reach *= 4
        after = _FINAL.search(text, seam)
        return points[-1] if points else 0, after.start() if after else len(text)

    def _covering(self, ids, stretch: str) -> int:
        """How many tokens from one end make up ``stretch``."""
        left, n = len(stretch.encode()), 0
        for i in ids:
            if left <= 0:
                break
            left -= len(self.token_bytes[i])
            n += 1
        return n


_CODECS: dict[bytes, ByteBpe] = {}


def _codec(rank_file) -> ByteBpe:
    """The worker's codec, built once per broadcast rank file."""
    if rank_file.value not in _CODECS:
        _CODECS[rank_file.value] = ByteBpe(rank_file.value)
    return _CODECS[rank_file.value]


def _rank_file(docs: DataFrame, tokenizer_dir: str | None):
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANK_FILE), "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer_dir: str | None = None) -> DataFrame:
    """One row per row of ``docs``: the id, ``token_ids`` and ``exact``.

    ``token_ids`` are the whole text's, without special tokens; ``exact`` tells
    whether they decode to the text again.  A null text counts as empty and
    has no tokens.  Ids may repeat or be null.
    """
    return _map(docs, id_col, text_col, tokenizer_dir, T.StructType([
        T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("exact", T.BooleanType())]), _ids_batch)


def round_trip(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every text and decode its ids again: ``n_tokens``, ``ids_text`` and ``decoded`` (bytes) per row.

    ``ids_text`` has the decimal ids with single spaces between them.
    """
    return _map(docs, id_col, text_col, tokenizer_dir, T.StructType([
        T.StructField("n_tokens", T.LongType()), T.StructField("ids_text", T.StringType()),
        T.StructField("decoded", T.BinaryType())]), _round_trip_batch)


def _map(docs: DataFrame, id_col: str, text_col: str, tokenizer_dir: str | None, made: T.StructType,
         batch) -> DataFrame:
    ship_package(docs.sparkSession)
    rank_file = _rank_file(docs, tokenizer_dir)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file)
        for rows in batches:
            # Few texts at a time, so a batch of very long ones stays small.
            for at in range(0, rows.num_rows, 256):
                part = rows.slice(at, 256)
                yield pa.RecordBatch.from_arrays([part.column(0), *batch(codec, part.column(1))],
                                                 names=["id", *made.names])

    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), *made.fields])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def _ids_batch(codec: ByteBpe, texts: pa.Array) -> list[pa.Array]:
    plain = [t.as_py() for t in texts]
    encoded = [codec.encode(t) for t in plain]
    exact = [codec.decode(ids) == t.encode("utf-8", "replace") for ids, t in zip(encoded, plain, strict=True)]
    return [pa.array(encoded, pa.list_(pa.int32())), pa.array(exact)]


def _round_trip_batch(codec: ByteBpe, texts: pa.Array) -> list[pa.Array]:
    encoded = [codec.encode(t.as_py()) for t in texts]
    return [pa.array(map(len, encoded), pa.int64()),
            pa.array([" ".join(map(codec.decimals.__getitem__, ids)) for ids in encoded], pa.string()),
            pa.array(map(codec.decode, encoded), pa.binary())]
