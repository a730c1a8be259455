"""BPE encoding against the tokenizer library, its round trip, and packing's promises."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopstream.llm import bpe
from shopstream.llm.jobs import bpe_round_trip
from shopstream.llm.packing import pack_documents
from shopstream.llm.pieces import SPLIT_PATTERN, TextEncoder, tokenizer_file
from tests.llm.rows import ODD_TEXTS, documents, prose


def odd_texts(n: int) -> list[str | None]:
    r = random.Random(5)
    letters = "aeth ing\n\t.,'s  1é日 -_ \x85\x1f<|\xa0"
    return ODD_TEXTS + ["".join(r.choices(letters, k=r.randint(1, 60))) for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def test_encoder_gives_the_librarys_ids(name):
    with open(tokenizer_file(name)) as file:
        ranks = bpe.read_ranks(file.read())
    library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    merger = bpe.LinearBpe(ranks)
    encoder = TextEncoder(lambda piece: merger.encode(piece.encode()))
    for text in [*odd_texts(3000), "a \xa0 \xa0 b", "a\n \n b", " \xa0 a", "a \xa0"]:
        assert np.frombuffer(encoder.encode(text or ""), "<u4").tolist() == library.encode_ordinary(text or "")


def test_decoding_gives_back_the_text(spark):
    texts, ranks = odd_texts(50), tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = documents(spark, texts).select("doc_id", bpe.encode(F.col("text"), ranks).alias("ids"))
    decoded = {x.doc_id: bytes(x.text) for x in coded.select("doc_id", bpe.decode(F.col("ids"), ranks).alias("text")).collect()}
    assert decoded == {n: (text or "").encode() for n, text in enumerate(texts)}


def test_packing_places_every_token_once(spark):
    r = random.Random(2)
    texts = odd_texts(60) + [prose(r, r.choice([3, 40, 200, 900])) for _ in range(80)]
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    ids = {n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for n, text in enumerate(texts)}
    pieces = pack_documents(documents(spark, texts), tokenizer_file("byte_bpe_50k.tiktoken")).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for x in pieces:
        own = ids[x.doc_id]
        assert x.doc_tokens == len(own)
        assert x.ids_crc32 == zlib.crc32(np.array(own[x.start : x.start + x.length], "<u4").tobytes())
        by_document[x.doc_id].append((x.start, x.length))
        by_sequence[x.sequence_id].append((x.offset, x.length))
    for places, sizes in ((by_document, {n: len(own) for n, own in ids.items()}), (by_sequence, None)):
        for key, spans in places.items():
            at = 0
            for start, length in sorted(spans):
                assert start == at and length > 0
                at += length
            assert at == sizes[key] if sizes else at <= 1024
    assert set(by_document) == set(ids)
    assert len(by_sequence) <= -(-sum(map(len, ids.values())) // 1024) + 1


def test_empty_table(spark):
    docs, ranks = documents(spark, []), tokenizer_file("byte_bpe_50k.tiktoken")
    assert pack_documents(docs, ranks).count() == docs.select(bpe.encode(F.col("text"), ranks)).count() == 0


def test_texts_are_encoded_once(spark, tmp_path):
    texts = odd_texts(30)
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    found = bpe_round_trip(spark, str(tmp_path))
    evaluations = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "ArrowEvalPython" in line]
    assert len(evaluations) == 1 and evaluations[0].count("coded(") == 1
    assert {x.doc_id: x.decoded_sha256 for x in found.collect()} == {n: hashlib.sha256((text or "").encode()).hexdigest() for n, text in enumerate(texts)}
