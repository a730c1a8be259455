"""Packs documents into token sequences of a fixed size, with hardly any padding.

Each partition keeps a few open windows. A piece goes where it leaves least room; where
it fits nowhere, its head fills the fullest window, which is emitted, and the rest is
placed anew. What is still open at a partition's end is joined into full windows and
one last one, and these last windows of all partitions are finally merged.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.bpe import LinearBpe, read_ranks
from shopstream.llm.pieces import SPLIT_PATTERN, TextEncoder
from shopstream.llm.tables import kept_by_worker, release_memory, settled

SEQUENCE_TOKENS = 1024
OPEN_WINDOWS = 16
#: Partitions whose last windows are merged together.
MERGED_PARTITIONS = 1000
#: Characters from which a piece, such as a run of spaces, is too long for the library's split.
LONG_PIECE = 1000
END_OF_DOCUMENT = (0).to_bytes(4, "little")
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Places pieces (doc_id, start, ids, doc_tokens), ids being 4 bytes each, in windows of SEQUENCE_TOKENS."""

    def __init__(self, first_sequence: int):
        self.sequence = first_sequence
        self.open: list[list] = []  # each [tokens, pieces]
        self.rows: list[tuple] = []

    def place(self, piece: tuple, windows: int = OPEN_WINDOWS) -> None:
        doc_id, start, ids, doc_tokens = piece
        while ids:
            length = len(ids) // 4
            fitting = [window for window in self.open if window[0] + length <= SEQUENCE_TOKENS]
            if not fitting and (length >= SEQUENCE_TOKENS or len(self.open) < windows):
                fitting = [[0, []]]
                self.open += fitting
            window = max(fitting or self.open, key=lambda window: window[0])
            taken = min(length, SEQUENCE_TOKENS - window[0])
            window[0] += taken
            window[1].append((doc_id, start, ids[: taken * 4], doc_tokens))
            start, ids = start + taken, ids[taken * 4 :]
            if window[0] == SEQUENCE_TOKENS:
                self.open = [other for other in self.open if other is not window]
                self._emit(window)

    def _emit(self, window: list) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in window[1]:
            self.rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), doc_tokens, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence += 1

    def close(self) -> None:
        """Joins the open windows' pieces into full windows and one last."""
        left, self.open = self.open, []
        for window in left:
            for piece in window[1]:
                self.place(piece, windows=1)
        for window in self.open:
            self._emit(window)
        self.open = []


@kept_by_worker
def _encoder(content: str) -> TextEncoder:
    ranks = read_ranks(content)
    library, linear = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), LinearBpe(ranks)

    def encode(piece: str) -> bytes:
        if len(piece) > LONG_PIECE:
            return linear.encode(piece.encode())
        return b"".join(token.to_bytes(4, "little") for token in library.encode_ordinary(piece))

    return TextEncoder(encode)


def _merge_windows(windows: pd.DataFrame) -> pd.DataFrame:
    """New (sequence, base) for unfilled windows: the largest first, each where it leaves least room."""
    rows, joint = [], []  # joint: [tokens, sequence_id]
    for sequence, tokens in windows.sort_values("tokens", ascending=False)[["sequence_id", "tokens"]].itertuples(index=False):
        fitting = [window for window in joint if window[0] + tokens <= SEQUENCE_TOKENS]
        window = max(fitting) if fitting else [0, sequence]
        if not fitting:
            joint.append(window)
        rows.append((sequence, window[1], window[0]))
        window[0] += tokens
    return pd.DataFrame(rows, columns=["sequence_id", "joint", "base"])


def pack_documents(docs: DataFrame, rank_file: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The pieces of all documents, each with its place in a sequence of at most 1024 tokens.

    A document is the ids of its whole text by the byte-level BPE ranks in ``rank_file``
    and a closing id 0; a null text is empty, so it gives the closing id alone. A piece
    has doc_id, start (the document's ids before it), length, ids_crc32 (of its ids as
    little-endian unsigned 32-bit integers, to check a reader's tokens), doc_tokens,
    sequence_id and offset. Pieces fill a sequence from offset 0 without gaps, and each
    id lies in one piece. Other columns are left out. Rows of equal or null id are packed
    as documents of their own. An empty table gives no piece.
    """
    with open(rank_file) as file:
        content = file.read()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _encoder(content), Packer(TaskContext.get().partitionId() << 32)

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [()] * 7
            packer.rows = []
            names = [field.split()[0] for field in PIECES.split(", ")]
            return pa.record_batch([pa.array(column, pa.int64()) for column in columns], names)

        for batch in batches:
            release_memory(_encoder)
            for identity, whole in zip(batch["id"], batch["text"]):
                ids = encoder.encode(whole.as_py() or "") + END_OF_DOCUMENT
                packer.place((identity.as_py(), 0, ids, len(ids) // 4))
            yield rows()
        packer.close()
        yield rows()

    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    pieces = settled(source.mapInArrow(packed, PIECES))
    unfilled = pieces.groupBy("sequence_id").agg(F.sum("length").alias("tokens")).filter(F.col("tokens") < SEQUENCE_TOKENS)
    group = F.shiftright("sequence_id", 32) % F.ceil(F.lit(max(1, pieces.rdd.getNumPartitions()) / MERGED_PARTITIONS))
    merged = unfilled.groupBy(group.alias("part")).applyInPandas(_merge_windows, "sequence_id long, joint long, base long")
    return pieces.join(merged, "sequence_id", "left").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        F.coalesce("joint", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("base", F.lit(0))).alias("offset"),
    )
