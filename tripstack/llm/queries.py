"""The training-data operators applied to the tables of one folder, with production settings.

Every function takes a session and a tables folder and returns its result
for all rows.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm.filter_audit import audit_filters
from tripstack.llm.language_id import fit_languages, language_of
from tripstack.llm.merkle import folded, merkle_manifest, record_digest
from tripstack.llm.mixing import mix_sources
from tripstack.llm.packing import pack_documents
from tripstack.llm.passage_dedup import remove_repeated_passages
from tripstack.llm.quality import judge_quality
from tripstack.llm.secret_scan import secret_spans
from tripstack.llm.simhash import near_duplicate_groups
from tripstack.llm.suffix_dedup import remove_repeated_strings
from tripstack.llm.toxicity import fit_toxicity, toxicity
from tripstack.llm.url_filter import UrlRule, filter_urls
from tripstack.llm.vector_search import exact_top_k, quantized
from tripstack.sources.tables import read_table

#: Sources of curated text; all others count as crawled.
CURATED_SOURCES = ("src1", "src2", "src3", "src4", "src5")

#: Weights of domains, and of languages within them. Sources within a language weigh the same.
MIX_WEIGHTS = {
    ("curated",): 2.0, ("crawl",): 3.0,
    ("curated", "en"): 4.0, ("curated", "de"): 2.0, ("curated", "fr"): 2.0, ("curated", "es"): 2.0,
    ("crawl", "en"): 5.0, ("crawl", "de"): 2.0, ("crawl", "fr"): 2.0, ("crawl", "es"): 1.0,
}

URL_RULES = (UrlRule("net/", "block"), UrlRule("example.net/en/", "allow"),
             UrlRule("example.com/de/", "block"), UrlRule("org/fr/", "allow"))


def mix_tree() -> dict[str, Column]:
    """Levels of the mixing tree for documents: domain, language, source."""
    domain = F.when(F.col("source").isin(*CURATED_SOURCES), "curated").otherwise("crawl")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def token_ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=4, radius=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per pattern, a digest of the pattern spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", secret_spans("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s.kind, s.start.cast("string"), s.end.cast("string"))))
    patterns = F.filter("found", lambda s: s.kind != "entropy")
    return docs.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                       count("hex").alias("n_hex"), F.sha2(listed(patterns), 256).alias("base_sha256"),
                       listed(F.col("found")).alias("spans"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents chosen for a mix of half the corpus's tokens, small sources used up to twice."""
    docs = read_table(spark, tables_dir, "documents")
    chosen = mix_sources(docs, mix_tree(), MIX_WEIGHTS, share=0.5, max_epochs=2)
    return chosen.select("doc_id", "epoch", "lang", "source")


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048 tokens, with a checksum of the ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), token_ranks_file(), capacity=2048)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), quantized("embedding", 64).alias("vector"))
    return exact_top_k(vectors.where("id % 20 = 0"), vectors, k=20)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(read_table(spark, tables_dir, "documents"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by URL rules and host reputation; a page's label has its id."""
    outcomes = read_table(spark, tables_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return filter_urls(read_table(spark, tables_dir, "pages"), outcomes, URL_RULES)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages of 20 words that occur earlier, as counts and a digest."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"), passage_words=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without strings of 100 bytes that occur earlier, as counts and a digest."""
    kept = remove_repeated_strings(read_table(spark, tables_dir, "documents"), span=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests and proof of every document, and whether the proof holds for the text at hand.

    To show that changes are noticed, about every fifth document is checked
    with its text in small letters.
    """
    docs = read_table(spark, tables_dir, "documents")
    values = ("doc_id", "source", "lang", "n_chars", "text")
    small = F.translate("text", ascii_uppercase, ascii_lowercase)
    at_hand = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, record_digest(*values[:-1], small))
    proved = merkle_manifest(docs.withColumn("at_hand", at_hand), values, carried=("at_hand",))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step.before, step.after)), "")
    found = proved.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                          folded(F.coalesce("at_hand", "leaf"), "proof").alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each language's documents, step by step in all 120 orders."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
