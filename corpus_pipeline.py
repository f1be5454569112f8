"""From raw documents to packed training sequences, stage by stage.

Each stage reads what its predecessor wrote, so a failed run can go on from
the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm.language_id import UNDETERMINED, fit_languages, language_of
from tripstack.llm.mixing import mix_sources
from tripstack.llm.packing import pack_documents
from tripstack.llm.queries import MIX_WEIGHTS, mix_tree, token_ranks_file
from tripstack.llm.secret_scan import redact_secrets
from tripstack.llm.simhash import one_of_each_group
from tripstack.llm.tables import written
from tripstack.llm.text_arrays import use_small_batches
from tripstack.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; texts without any letters go.

    Without a single labelled document there is nothing to learn from, and
    all documents stay as they are.
    """
    use_small_batches(spark)
    model = fit_languages(docs)
    if not model.languages:
        return docs
    found = docs.withColumn("_found", language_of("text", model)["lang"])
    return found.where(F.col("_found") != UNDETERMINED).withColumn("lang", F.col("_found")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest doc_id if any has one."""
    use_small_batches(spark)
    return one_of_each_group(docs, shingle_words=4, radius=4)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    use_small_batches(spark)
    return (docs.withColumn("text", redact_secrets("text"))
            .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents to bring domains, languages and sources to their target weights.

    Every document stays, whatever the proportions. Sources with little text
    for their weight are used up to eight times, within 1.6 times the tokens
    left; where that is not enough, large sources keep more than their weight.
    """
    return mix_sources(docs, mix_tree(), MIX_WEIGHTS, share=1.6, max_epochs=8, min_epochs=1).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences of 2048 tokens; each piece holds its token ids."""
    use_small_batches(spark)
    return pack_documents(docs, token_ranks_file(), capacity=2048)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
