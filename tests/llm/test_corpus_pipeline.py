"""The whole pipeline over a small corpus with odd rows, and over an empty one."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _documents():
    """Made-up documents: good ones, copies, junk, NULLs, repeated rows and a shared passage."""
    passage = " ".join(f"shared{i}" for i in range(60))
    rows = []
    for i in range(40):
        own = " ".join(f"word{i}x{j}" for j in range(80))
        rows.append((i, f"{own}.\n\n{passage}\n\nThe end of {i}.", "en", f"s{i % 3}"))
    rows += [(100 + i, *rows[i][1:]) for i in range(5)]
    rows += [(200, None, None, None), (201, "", "en", "s0"), (202, "# $ % " * 40, "en", "s1"), (None, rows[7][1] + " more", "en", None), rows[3]]
    return [(*row, len(row[1] or "")) for row in rows]


def test_every_stage_takes_effect(spark, scratch):
    folder = scratch("corpus")
    docs = spark.createDataFrame(_documents(), SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        kept[name] = docs.collect()
        docs = spark.createDataFrame(kept[name], docs.schema)
    assert {row.doc_id for row in kept["quality rules"]} == {None, *range(40), *range(100, 105)}
    assert sorted(row.doc_id for row in kept["near duplicates"]) == list(range(40))
    texts = {row.doc_id: row.text for row in kept["repeated passages"]}
    assert "shared5" in texts[0] and texts[1].endswith("word1x79.\n\n1.")
    assert all(row.n_chars == len(row.text) for row in kept["repeated passages"])
    assert {row.doc_id for row in kept["source mix"]} <= set(range(40)) and kept["source mix"]
    assert len(kept["tokens"]) == len(kept["source mix"]) and all(row.n_tokens == len(row.ids) for row in kept["tokens"])
    assert corpus_pipeline.run(spark, folder).count() == len(kept["tokens"])


def test_no_documents(spark, scratch):
    folder = scratch("corpus")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
