"""Corpus jobs of ``(spark, data_dir)``: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm import main_text, mixing, packing, personal_data, quality_rules, shingle_join, toxicity, url_rules, warc
from ticklake.session import run_folder
from ticklake.sources.tables import read_table


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document against the prose rules and tell which are kept."""
    judged = quality_rules.judge(read_table(spark, data_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed_rules",
    )


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle-set size and near-copy component of every document."""
    return shingle_join.similar_components(read_table(spark, data_dir, "documents"))


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the basic kinds, a digest of their spans, and all spans as text."""
    spans = personal_data.scan(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")
    joined = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = ("email", "ip", "card", "phone")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return spans.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes of every document."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


#: Hosts and paths with a known verdict.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = main_text.extract_pages(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def page_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every web page as WARC records, read the archives back, and tell what each holds."""
    path = run_folder(spark, "warc")
    warc.write_archive(read_table(spark, data_dir, "pages"), path)
    return warc.payload_digests(warc.read_archive(spark, path))


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page's URL is blocked, by the listed rules or by those mined from them."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labels; the rest are held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
