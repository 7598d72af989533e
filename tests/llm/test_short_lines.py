"""Repeated lines of few words. All texts are made up."""

from __future__ import annotations

from loamlens.llm import line_dedup


def test_short_lines_and_scripts_without_spaces_are_cut(spark):
    texts = ["all rights reserved.\n\none", "two\n\nAll rights reserved.", "土壤需要氮和磷。\n三", "四\n土壤需要氮和磷。"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_units(docs).collect()}
    assert [got[i] for i in range(4)] == [texts[0], "two\n", texts[2], "四"]
