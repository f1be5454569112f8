import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.llm.rows import documents
from tripstack.llm.language_id import fit_languages, language_of, text_vectors
from tripstack.llm.queries import document_languages


def test_held_out_accuracy(spark):
    truth = spark.read.parquet(os.path.join(tables("sf0.01"), "documents.parquet")).select("doc_id", "lang")
    found = document_languages(spark, tables("sf0.01")).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    assert found.where("score < 0 or score > 1").count() == 0


def test_texts_without_letters_and_untrained_models(spark):
    docs = documents(spark, ["the cat and the dog", None, "", "123 !?", "a", "Ж"])
    model = fit_languages(docs)
    found = [r[0] for r in docs.select(language_of("text", model)["lang"]).collect()]
    assert found == ["en", "und", "und", "und", "en", "en"]
    nothing = fit_languages(docs.limit(0))
    assert {tuple(r[0]) for r in docs.select(language_of("text", nothing)).collect()} == {("und", 0.0)}


def test_texts_do_not_influence_each_other():
    texts = ["one two", None, "drei vier", "x", ""]
    together = text_vectors(texts)
    for row, text in zip(together, texts):
        assert row == pytest.approx(text_vectors([text])[0])
