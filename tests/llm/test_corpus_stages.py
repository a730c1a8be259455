"""What the stages of the corpus pipeline keep."""

from __future__ import annotations

import random

from corpus_pipeline import keep_known_languages, keep_one_of_near_duplicates
from tests.llm.rows import prose


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    r = random.Random(9)
    a, b, c, d, e = (prose(r, 80) for _ in range(5))
    rows = [(None, a), (None, a), (None, b), (1, c), (2, c), (1, d), (None, d), (3, e), (3, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").checkpoint()
    kept = [tuple(x) for x in keep_one_of_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, a), (None, b), (1, c), (1, d), (3, e)], key=str)


def test_texts_in_no_known_language_go(spark):
    r = random.Random(10)
    known = [(n, prose(r, 60), "xx") for n in range(40)]
    other = [(100, "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan", None), (101, "人人生而自由,在尊严和权利上一律平等", None), (102, "12 ..", None), (103, None, "xx")]
    docs = spark.createDataFrame([*known, *other], "doc_id long, text string, lang string").checkpoint()
    assert {x.doc_id for x in keep_known_languages(spark, docs, "").collect()} == set(range(40))
    unlabelled = docs.selectExpr("doc_id", "text", "string(null) as lang").checkpoint()
    assert {x.doc_id for x in keep_known_languages(spark, unlabelled, "").collect()} == {*range(40), 100, 101}
