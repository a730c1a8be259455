"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from shopstream.llm.lexical_search import TERM, index_documents, search
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain_terms(text: str | None) -> Counter:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return Counter(re.findall(TERM, lower))


def plain_ranking(texts: list[str | None], query: str | None, k: int) -> list[tuple[int, int]]:
    terms = [plain_terms(text) for text in texts]
    n_docs, n_words = sum(map(bool, terms)), sum(x.total() for x in terms)
    scores = Counter()
    for term in plain_terms(query):
        df = sum(term in x for x in terms)
        weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        for doc, x in enumerate(terms):
            if x[term]:
                scores[doc] += weight * (10**9 * x[term] // (1000 * x[term] + 20 * (50 + 50 * x.total() * n_docs // n_words)))
    return sorted(((doc, score) for doc, score in scores.items() if score > 0), key=lambda x: (-x[1], x[0]))[:k]


@pytest.mark.parametrize("shard, block", [(1 << 24, 512), (3000, 4)], ids=["one shard", "many shards and blocks"])
def test_results_match_scoring_every_document(spark, shard, block):
    r = random.Random(6)
    texts = ODD_TEXTS + [prose(r, r.choice([2, 20, 200])).replace("ba ", r.choice(["Ba, ", "ba\n"])) for _ in range(150)]
    texts += texts[20:40] + ["ko " * 70000]
    queries = [None, "", "?!", "unheard-of", "ba", "BA ko ba", "日本語 ²", *texts[30:36], prose(r, 60)]
    index = index_documents(documents(spark, texts), shard_bytes=shard, block=block)
    found = search(index, documents(spark, queries), k=7).collect()
    by_query = {n: [] for n in range(len(queries))}
    for x in sorted(found, key=lambda x: x["rank"]):
        by_query[n := queries.index(x.text)].append((x.doc_id, x.score))
        assert x["rank"] == len(by_query[n]) and x.n_words == "kept"
    for n, query in enumerate(queries):
        assert by_query[n] == plain_ranking(texts, query, 7), query


def test_ids_may_be_missing_or_repeat(spark):
    docs = spark.createDataFrame([(None, "a b"), (5, "a c"), (5, "a c"), (None, None)], "doc_id long, text string").repartition(2).checkpoint()
    queries = spark.createDataFrame([(1, "c"), (1, "b"), (None, "b")], "item_id long, text string")
    found = search(index_documents(docs), queries).select("item_id", "text", "rank", "doc_id").collect()
    assert sorted(map(tuple, found), key=str) == [(1, "b", 1, None), (1, "c", 1, 5), (1, "c", 2, 5), (None, "b", 1, None)]


def test_empty_tables(spark):
    some, none = documents(spark, ["a b", "a"]), documents(spark, [])
    assert search(index_documents(none), some).count() == 0
    assert search(index_documents(some), none).count() == 0
