"""Every stage of the corpus pipeline on stored tables and on odd rows."""

from __future__ import annotations

import corpus_pipeline
from fleetgauge.llm.queries import table


def test_each_stage_returns_the_columns_of_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = table(spark, folder, "documents")
    columns, texts = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    left = corpus_pipeline.run(spark, folder)
    assert left.columns == [*columns, "copy", "words"]
    rows = left.collect()
    assert rows and all(r.n_chars == len(r.text) for r in rows)
    # Every word of the mix comes from its own document, in order.
    for r in rows:
        rest = iter(texts[r.doc_id].split())
        assert all(word in rest for word in r.text.split())


def test_stages_survive_odd_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = table(spark, folder, "documents")
    odd = "cast(null as bigint) doc_id, text, cast(null as string) lang, cast(null as string) source, cast(null as bigint) n_chars"
    odd = docs.limit(20).selectExpr(*odd.split(", ")).union(docs.limit(20)).union(docs.limit(3).selectExpr("doc_id", "null", "lang", "source", "n_chars"))
    clashing = {"copy": "x", "group": "x", "row": "x", "score": "x", "spans": "x", "size": "x", "key": "x"}
    for name, apply in corpus_pipeline.STAGES:
        wide = odd.selectExpr("*", *(f"'{v}' `{c}`" for c, v in clashing.items()))
        found = apply(spark, wide, folder)
        assert set(wide.columns) <= set(found.columns) and found.count() > 0, name
        assert apply(spark, docs.where("false"), folder).count() == 0, name
