"""Token files: documents as Simple-8b coded ids in the order of their document ids.

A token file is a Parquet table of blocks. A block holds whole documents, about
65,536 ids or one longer document, as 64-bit words (see ``simple8b``), with the
ids and lengths of its documents and the number of ids that its file part holds
before it. Any block can be read and decoded alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.llm import simple8b
from settleflow.llm.prefix import with_offsets
from settleflow.llm.tokens import encoder

BLOCK_IDS = 65_536
SCHEMA = "part int, within long, tokens long, doc_ids array<long>, lengths array<long>, words binary"


def _blocks(path: str, end_id: int):
    def block(part: int, before: int, doc_ids: list, coded: list[np.ndarray]) -> dict:
        lengths = [len(x) for x in coded]
        return {"part": part, "within": before, "tokens": sum(lengths), "doc_ids": doc_ids, "lengths": lengths,
                "words": simple8b.encode(np.concatenate(coded))}

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, before = TaskContext.get().partitionId(), 0
        doc_ids: list = []
        coded: list[np.ndarray] = []
        size = 0
        for frame in frames:
            for doc_id, ids in zip(frame["id"].astype(object), encoder(path).encode(frame["text"]), strict=True):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                coded.append(np.append(ids, np.uint32(end_id)))
                size += len(ids) + 1
                if size >= BLOCK_IDS:
                    yield pd.DataFrame([block(part, before, doc_ids, coded)])
                    before, doc_ids, coded, size = before + size, [], [], 0
        if coded:
            yield pd.DataFrame([block(part, before, doc_ids, coded)])
    return blocks


def _documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for row in frame.itertuples(index=False):
            lengths = np.asarray(row.lengths, dtype=np.int64)
            ends = np.cumsum(lengths)
            coded = simple8b.decode(row.words).astype("<u4").tobytes()
            yield pd.DataFrame({
                "id": pd.array([None if pd.isna(x) else int(x) for x in row.doc_ids], dtype="Int64"),
                "start": row.place + ends - lengths, "n_tokens": lengths,
                "ids": [coded[4 * (end - n) : 4 * end] for end, n in zip(ends.tolist(), lengths.tolist(), strict=True)],
            })


def write_token_files(docs: DataFrame, path: str, tokenizer: str, *, end_id: int = 2, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode every document, end it with ``end_id`` and write token files to the new folder ``path``.

    A null or empty text is ``end_id`` alone. Null ids come first; rows that repeat an id are neighbours.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    ordered = source.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInPandas(_blocks(tokenizer, end_id), SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, *, id_column: str = "doc_id") -> DataFrame:
    """The documents of token files: id, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``
    (little-endian 32-bit unsigned)."""
    blocks = with_offsets(spark.read.schema(SCHEMA).parquet(path), part="part", amount="tokens", within="within",
                          name="place")
    return (
        blocks.select("doc_ids", "lengths", "words", "place")
        .mapInPandas(_documents, "id long, start long, n_tokens long, ids binary").withColumnRenamed("id", id_column)
    )
