"""The corpus pipeline over made-up documents."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.rows import PROSE, documents
from tripstack.llm.packing import load_encoder
from tripstack.llm.queries import token_ranks_file


def test_empty_and_unlabelled_documents(spark):
    docs = documents(spark, ["some words here", "123"], lang=None)
    assert corpus_pipeline.identify_language(spark, docs, "").count() == 2
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_one_of_each_group_stays_whatever_its_id(spark):
    copied, alone, other, unnamed = (" ".join(PROSE[i::4] * 3) for i in range(4))
    rows = [(1, copied), (2, copied), (2, alone), (2, other), (None, unnamed), (None, unnamed), (None, copied)]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], documents(spark, [""]).schema)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, copied), (2, alone), (2, other), (0, unnamed)])


def test_mix_reaches_the_weights_and_keeps_every_document(spark):
    sizes = {("src1", "en"): 60, ("src1", "de"): 14, ("src1", "fr"): 16, ("src1", "es"): 10,
             ("web", "en"): 186, ("web", "de"): 46, ("web", "fr"): 43, ("web", "es"): 26}
    rows = [(source, lang) for (source, lang), n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, "one two three", lang, source, 13) for i, (source, lang) in enumerate(rows)],
                                 documents(spark, [""]).schema)
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    curated = [r for r in mixed if r.source == "src1"]
    assert len(curated) / len(mixed) == pytest.approx(0.4, abs=0.02)
    assert sum(r.lang == "en" for r in curated) / len(curated) == pytest.approx(0.4, abs=0.02)
    assert {r.doc_id for r in mixed} == set(range(len(rows)))


def test_mix_keeps_every_document_of_an_outsized_source(spark):
    rows = [("web", 300), ("src1", 3), ("src2", 1)]
    docs = spark.createDataFrame([(i, "one two three", "en", source, 13) for i, source in enumerate(s for s, n in rows for _ in range(n))],
                                 documents(spark, [""]).schema)
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    assert {r.doc_id for r in mixed} == set(range(304)) and 304 < len(mixed) <= 304 * 1.6


def test_pack_writes_the_tokens(spark):
    rows = corpus_pipeline.pack(spark, documents(spark, PROSE), "").collect()
    found = {r.doc_id: load_encoder(token_ranks_file()).decode(np.frombuffer(r.ids, "<u4")[:-1].tolist()) for r in rows}
    assert found == dict(enumerate(PROSE))


def test_stages_hand_on_documents(spark):
    texts = [" ".join(PROSE[i:] + PROSE[:i]) + f" number {i}" for i in range(0, 30, 3)]
    texts += [texts[0], None, "123 456", f"{texts[1]} password = hunter2secret"]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id < 3"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        ids = {r.doc_id for r in docs.collect()}
        if name == "language":
            assert ids == set(range(11)) | {13}
        if name == "near_duplicates":
            assert 0 in ids and 10 not in ids and docs.count() == len(ids)
        if name == "secrets":
            assert all("hunter2secret" not in r.text and len(r.text) == r.n_chars for r in docs.collect())
    assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()} == ids
