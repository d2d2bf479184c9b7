"""The corpus operators over the tables of a lake folder, each reduced to a table that is easy to compare."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import archives, contamination, jaccard, licenses, main_text, neighbours, packing, quality, repeats, token_counts, toxicity
from cartwheel.llm.sample_pages import labelled_pages
from cartwheel.session import BATCH_BYTES, new_run_dir


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """A table of a lake folder, in a session that hands long texts to Python in small batches."""
    for key, value in BATCH_BYTES.items():
        spark.conf.set(key, value)
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark, and whether these are a twentieth of it."""
    found = contamination.find_contamination(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 1,024 tokens, with a checksum of each piece's ids."""
    packed = packing.pack_documents(read(spark, sf_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 2,048 tokens."""
    return token_counts.count_tokens(read(spark, sf_dir, "documents"), tokenizer("word_bpe_49k.json"))


def in_held_out_third(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document by a model that has not seen the labels of the held-out third."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read(spark, sf_dir, "labels").where(~in_held_out_third()))
    return toxicity.score_toxicity(docs, model).select("doc_id", in_held_out_third().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def repeats_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that each document has, loses as repeats of earlier ones, and keeps."""
    cut = repeats.remove_repeats(read(spark, sf_dir, "documents"))
    one_spaced = F.trim(F.regexp_replace(F.coalesce("kept", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(one_spaced, 256).alias("kept_sha256"))


def similar_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shingles of each document and the group of near copies that it belongs to."""
    return jaccard.similar_documents(read(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    return neighbours.nearest(read(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pages as they read back from the archives that they were written to."""
    path = new_run_dir(spark, "archives")
    archives.write_archives(read(spark, sf_dir, "pages"), path)
    records = archives.read_archives(spark, path)
    return records.select(F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of each document by two classifiers that have not seen the labels of the held-out third."""
    scored = quality.score_quality(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels").where(~in_held_out_third()))
    return scored.select("doc_id", in_held_out_third().alias("held_out"), "text_score", "page_score", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses named in each document, and the number of notices."""
    found = licenses.find_licenses(read(spark, sf_dir, "documents"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_notices"), F.array_join(F.array_sort(F.array_distinct(F.transform("licenses", lambda x: x["license"]))), ",").alias("licenses"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of each page, by an extractor that learns from the library's labelled pages."""
    pages = read(spark, sf_dir, "pages").select(F.struct("page_id", "url").alias("page"), "html")
    found = main_text.extract_main_text(pages, main_text.fit_extractor(labelled_pages()), id_col="page")
    return found.select("page.*", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
