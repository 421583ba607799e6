"""Ready-to-run jobs over a folder of tables: each takes the session and the folder and returns a DataFrame.

They apply the operators of this package to whole tables and turn their outputs
(texts, spans, files) into compact columns such as checksums and counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.llm.decontaminate import contamination
from settleflow.llm.near_copies import near_copies
from settleflow.llm.neighbours import nearest
from settleflow.llm.packing import pack_documents
from settleflow.llm.secrets import secret_spans
from settleflow.llm.shards import interleaved_shards
from settleflow.llm.simhash_groups import simhash_groups
from settleflow.llm.token_files import read_token_files, write_token_files
from settleflow.llm.toxicity import fit, toxicity
from settleflow.llm.url_rules import DEFAULT_RULES, judge_urls, site_rule
from settleflow.llm.warc import read_warc, write_warc
from settleflow.llm.work import read
from settleflow.sources.workspace import new_folder


def default_tokenizer() -> str:
    """The byte-level BPE in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document and whether it is the one to keep."""
    return near_copies(read(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where the pieces of every document lie in sequences of 2048 ids, with a checksum of their ids."""
    pieces = pack_documents(read(spark, folder, "documents"), default_tokenizer())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files of all documents, read them back, and return each document's place and checksum."""
    path = new_folder(spark, "token-files")
    write_token_files(read(spark, folder, "documents"), path, default_tokenizer())
    return read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the ids is held out from training to measure it."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(docs, read(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, all spans, and a digest of the known ones."""
    found = read(spark, folder, "documents").select("doc_id", secret_spans("text").alias("found"))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id",
        *(F.expr(f"size(filter(found, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(F.expr(listed.format("filter(found, s -> s.kind != 'entropy')")), 256).alias("base_sha256"),
        F.expr(listed.format("found")).alias("spans"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in benchmark passages, and a digest of the items found."""
    found = contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every vector whose id is divisible by 20."""
    vectors = read(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))


#: Sites to keep or leave out, by host and start of the path.
SITES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
         ("block", "net/fr/"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by the longest site rule that fits, else by the pattern rules."""
    rules = [*(site_rule(verdict, site) for verdict, site in SITES), *DEFAULT_RULES]
    return judge_urls(read(spark, folder, "pages"), rules)


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A place in one of 24 shards for every document, each shard with the mixture of the whole."""
    dealt = interleaved_shards(read(spark, folder, "documents"), 24)
    return dealt.select("doc_id", (F.col("size") + 8).alias("size"), "text_crc32", F.lit("rows").alias("law"), "shard",
                        "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return what the records say."""
    files = write_warc(read(spark, folder, "pages"), new_folder(spark, "warc"))
    return read_warc(spark, files).drop("payload", "url", "record_id", "refers_to_record")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of documents that near fingerprints connect."""
    return simhash_groups(read(spark, folder, "documents"))
