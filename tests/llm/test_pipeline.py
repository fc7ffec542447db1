"""The corpus pipeline end to end on a small table."""

import os

import pytest

import corpus_pipeline
from plexus.llm import packing
from tests.llm.rows import COLUMNS, ODD_TEXTS, documents, prose

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.VOCABULARY)


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="no tokenizer files")
def test_stages_on_odd_rows(spark):
    texts = ODD_TEXTS + [prose(i, 60) for i in range(20)] + [prose(3, 60)] * 4
    docs, sizes = documents(spark, texts), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "test")
        assert docs.columns == COLUMNS + ["mix_block", "mix_place"] * (name == "source mixing")
        sizes.append(docs.count())
    readable = sum(any(c.isalpha() for c in t or "") for t in texts)
    # The four copies lose their only line and go with it.
    assert sizes[0] == readable and readable - 8 <= sizes[1] <= readable - 4
    assert sizes[1] - 5 <= sizes[2] <= sizes[1] and sizes[3] == sizes[2]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.select("doc_id").distinct().count() == sizes[2]


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="no tokenizer files")
def test_sequences_follow_the_mix(spark):
    # One source has long texts and the other short ones, which packing by length alone would keep apart.
    rows = [(i, prose(i, 900 if i % 4 else 300), "en", "long" if i % 4 else "short", 0) for i in range(1600)]
    docs = spark.createDataFrame(rows, COLUMNS)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")

    def early_share(packed):
        packed = packed.join(docs.select("doc_id", "source"), "doc_id").toPandas()
        ids = sorted(set(packed.sequence_id))
        assert ids == list(range(len(ids))) and set(packed.doc_id) == set(range(1600))
        early = packed[packed.sequence_id < len(ids) // 3]
        assert (packed.groupby("sequence_id").length.sum() <= 4096).all()
        return (early.source == "short").mean()

    with_mix = early_share(packing.pack_in_mixed_order(mixed, PATH, stretch_blocks=8))
    without = early_share(corpus_pipeline.pack_sequences(spark, docs, ""))
    # By the square root of their sizes, 400 short and 1,200 long texts have 37 % and 63 % of the mix.
    assert abs(with_mix - 0.366) < 0.1 < abs(without - 0.366)
    staged = corpus_pipeline.pack_sequences(spark, mixed, "")
    assert staged.exceptAll(corpus_pipeline.pack_sequences(spark, docs, "")).count() > 0


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="no tokenizer files")
def test_planted_copies_go_and_clean_texts_stay(spark, scratch_dir):
    # Long enough for one line to be a small part of a text.
    clean = [prose(i, 400) for i in range(40)]
    near = [t.replace(t.split()[60], "changed", 1) for t in clean[:10]]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(clean + near + clean[10:20])]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(range(40))
    assert packed.where("length < 2").isEmpty()
