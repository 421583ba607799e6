"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before kept, and the folder of tables, and returns what it makes of
them; all but the last return documents with all their columns. ``run`` applies
them to the ``documents`` table and stores every step's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.llm.decontaminate import without_contaminated
from settleflow.llm.jobs import default_tokenizer
from settleflow.llm.near_copies import without_near_copies
from settleflow.llm.packing import pack_documents
from settleflow.llm.secrets import without_secrets
from settleflow.llm.toxicity import fit, toxicity
from settleflow.llm.work import read, written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on the labelled ones scores below one half; all, if no labels can teach one.

    Null and empty texts get the score of an ordinary text, and repeated rows the same score.
    """
    model = fit(docs, read(spark, folder, "labels"))
    if not len(model.places):
        return docs
    return docs.where(toxicity(model, F.col("text").cast("string")) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, which share at least four fifths of their five-word shingles.

    Of repeated rows one stays; those with a null id or without words all stay.
    """
    return without_near_copies(docs, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages, null and empty texts among them."""
    return without_contaminated(docs, read(spark, folder, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark; null texts stay null."""
    clean = docs.withColumn("text", without_secrets("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 token ids; a null or empty text is its end mark alone."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` table of a folder."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "stage")
    return docs
