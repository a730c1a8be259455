"""Both removals of repeated passages, against plain versions of their rules."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopstream.llm import repeats
from shopstream.llm.jobs import repeated_passages_removed
from shopstream.llm.substring_dedup import FmIndex, remove_repeated_passages
from shopstream.llm.suffix_dedup import RunLengthIndex, remove_repeated_strings
from tests.llm.rows import ODD_TEXTS, documents, prose


def corpus() -> list[str | None]:
    r = random.Random(3)
    passage, long = prose(r, 120), prose(r, 900)
    texts = [*ODD_TEXTS, long, long, long.replace(" ", "\n", 400), "ab" * 700, "word " * 300]
    for _ in range(25):
        words = long.split()
        words[r.randrange(900)] = "edited"
        start = r.randrange(60)
        texts += [" ".join(words), prose(r, r.randint(0, 90)) + " " + passage[start:] + " " + prose(r, 30), prose(r, 70)]
    return texts


def without_passages(texts: list[str | None]) -> dict[int, tuple[str, int, int]]:
    first: dict[tuple, int] = {}
    split = [(text or "").encode().split() for text in texts]
    for doc, words in enumerate(split):
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at : at + 50]), doc)
    found = {}
    for doc, words in enumerate(split):
        gone = {i for at in range(len(words) - 49) if first[tuple(words[at : at + 50])] < doc for i in range(at, at + 50)}
        found[doc] = (b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone))
    return found


def without_strings(texts: list[str | None]) -> dict[int, tuple[bytes, int]]:
    data = [(text or "").encode() for text in texts]
    seen = Counter(x[at : at + 400] for x in data for at in range(len(x) - 399))
    found = {}
    for doc, x in enumerate(data):
        gone = np.zeros(len(x), bool)
        for at in range(len(x) - 399):
            if seen[x[at : at + 400]] > 1:
                gone[at : at + 400] = True
        found[doc] = (bytes(b for b, cut in zip(x, gone) if not cut), sum(1 for i in range(len(x)) if gone[i] and not (i and gone[i - 1])))
    return found


@pytest.fixture(params=[False, True], ids=["one index", "split anchors"])
def small_shards(request, monkeypatch):
    """Also with indices so small that one anchor's stretches need several."""
    if request.param:
        from shopstream.llm import substring_dedup, suffix_dedup

        for module, name, shard in ((substring_dedup, "PASSAGES", 600), (suffix_dedup, "STRINGS", 6000)):
            monkeypatch.setattr(module, name, repeats.Repeats(**{**vars(getattr(module, name)), "shard": shard}))


def test_passages_match_plain_version(spark, small_shards):
    texts = corpus()
    result = remove_repeated_passages(documents(spark, texts))
    assert result.columns == ["doc_id", "row", "text", "n_words", "n_removed"]
    found = {x.doc_id: x for x in result.collect()}
    joined = {n: (b" ".join(x.text.encode().split()).decode(), x.n_words, x.n_removed) for n, x in found.items()}
    assert joined == without_passages(texts)
    assert all(x.text == (texts[n] or "") for n, x in found.items() if not x.n_removed)


def test_kept_text_keeps_its_layout(spark):
    r = random.Random(6)
    passage, own = prose(r, 60), [f"Title\n\n\tfirst  line\nline {n}" for n in range(6)]
    texts = [passage, f"{own[1]}\n\n{passage}\n\nnext", f"{own[2]} {passage}\n\nlast", f" {passage}\n{own[3]}\n", f"{own[4]}\n\n{passage}\n", f"\n{passage} ", own[5]]
    found = {x.doc_id: x.text for x in remove_repeated_passages(documents(spark, texts)).collect()}
    assert found == dict(enumerate([passage, f"{own[1]}\n\nnext", f"{own[2]}\n\nlast", f" {own[3]}\n", f"{own[4]}\n", "", own[5]]))


def test_digests_are_of_words_joined_by_one_space(spark, tmp_path):
    texts = corpus()
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    found = {x.doc_id: (x.kept_sha256, x.n_words, x.n_removed) for x in repeated_passages_removed(spark, str(tmp_path)).collect()}
    assert found == {n: (hashlib.sha256(text.encode()).hexdigest(), *counts) for n, (text, *counts) in without_passages(texts).items()}


def test_strings_match_plain_version(spark, small_shards):
    texts = corpus()
    result = remove_repeated_strings(documents(spark, texts)).collect()
    assert {x.doc_id: (bytes(x.kept), x.n_spans) for x in result} == without_strings(texts)
    assert all(x.n_removed == x.n_bytes - len(x.kept) for x in result)


def test_equal_and_null_ids(spark):
    text = prose(random.Random(1), 60)
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id long, text string").checkpoint()
    removed = sorted((x.doc_id or 0, x.n_removed) for x in remove_repeated_passages(docs).collect())
    assert removed == [(0, 60), (1, 0), (1, 0), (2, 0)]


def test_empty_table(spark):
    docs = documents(spark, [])
    assert remove_repeated_passages(docs).count() == remove_repeated_strings(docs).count() == 0


@pytest.mark.parametrize("length", [5, 8, 12])
def test_indices_match_plain_counts(length):
    r = random.Random(length)
    for _ in range(40):
        base = [r.randint(0, 3) for _ in range(60)]
        starts = [r.randint(0, 30) for _ in range(r.randint(1, 8))]
        texts = [np.array(base[at : at + r.randint(0, 30)] + [r.randint(0, 3) for _ in range(r.randint(0, 9))], np.int64) for at in starts]
        owners = np.array([r.randint(0, 5) for _ in texts])
        places = defaultdict(list)
        for owner, text in zip(owners, texts):
            for at in range(len(text) - length + 1):
                places[tuple(text[at : at + length])].append(owner)
        firsts, matches = FmIndex(texts, owners, length).first_owners(), RunLengthIndex(texts).matches()
        for text, first, match in zip(texts, firsts, matches):
            own = [places[tuple(text[at : at + length])] for at in range(len(text) - length + 1)]
            assert first.tolist() == list(map(min, own))
            assert (match[: len(own)] >= length).tolist() == [len(x) > 1 for x in own]
