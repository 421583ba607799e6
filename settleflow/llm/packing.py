"""Packing documents into fixed-length training sequences: concatenate and cut.

Tasks encode their documents and note each document's place among their own
ids. Running totals over tasks turn that into places in one long stream, which
is cut every ``length`` ids. A document that crosses a cut gives one record for
each sequence it touches, so nothing but the last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settleflow.llm.prefix import with_offsets
from settleflow.llm.tokens import encoder
from settleflow.llm.work import written

_ROWS = 256


def _encode(path: str, end_id: int):
    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, before = TaskContext.get().partitionId(), 0
        for whole in frames:
            for first in range(0, len(whole), _ROWS):
                frame = whole.iloc[first : first + _ROWS]
                coded = [np.append(ids, np.uint32(end_id)) for ids in encoder(path).encode(frame["text"])]
                sizes = np.array([len(ids) for ids in coded], dtype=np.int64)
                yield pd.DataFrame({"id": frame["id"].array, "part": part, "within": before + np.cumsum(sizes) - sizes,
                                    "tokens": sizes, "ids": [ids.astype("<u4").tobytes() for ids in coded]})
                before += int(sizes.sum())
    return encode


def _cut(length: int):
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in frames:
            for first in range(0, len(whole), _ROWS):
                frame = whole.iloc[first : first + _ROWS]
                begin, size = frame["place"].to_numpy(), frame["tokens"].to_numpy()
                pieces = (begin + size - 1) // length - begin // length + 1
                row = np.repeat(np.arange(len(frame)), pieces)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                sequence = begin[row] // length + nth
                start = np.maximum(begin[row], sequence * length)
                stop = np.minimum(begin[row] + size[row], (sequence + 1) * length)
                ids, from_, to = frame["ids"].array, start - begin[row], stop - begin[row]
                yield pd.DataFrame({
                    "id": frame["id"].array[row], "start": from_, "length": stop - start, "doc_tokens": size[row],
                    "sequence_id": sequence, "offset": start - sequence * length,
                    "ids": [ids[r][4 * a : 4 * b] for r, a, b in zip(row, from_, to, strict=True)],
                })
    return cut


def pack_documents(docs: DataFrame, tokenizer: str, *, length: int = 2048, end_id: int = 1, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """The pieces of all documents in sequences of at most ``length`` ids.

    Columns: the id, ``start`` (ids of its document before the piece), ``length``, ``doc_tokens`` (all ids of the
    document), ``sequence_id`` and ``offset`` (the piece's place) and ``ids`` (little-endian 32-bit unsigned).
    Every document ends with ``end_id``; a null or empty text is that id alone. Repeated rows and null ids are
    packed like any others. Sequences are full but for the last one.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    coded = written(source.mapInPandas(_encode(tokenizer, end_id),
                                       "id long, part int, within long, tokens long, ids binary"), "tokens")
    placed = with_offsets(coded, part="part", amount="tokens", within="within", name="place")
    pieces = placed.select("id", "tokens", "ids", "place").mapInPandas(
        _cut(length), "id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
    return pieces.withColumnRenamed("id", id_column)
