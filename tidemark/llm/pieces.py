"""SentencePiece BPE encoding by a table of last tokens, and decoding.

In a BPE encoding every two neighbouring tokens are what their joined text alone would encode to,
and a sequence with that property is the encoding. So each prefix of a text has exactly one last
token: the one that an automaton finds ending there and that is compatible with the last token of
what comes before it. One pass fills the table; following it backwards gives the ids. The time is
linear in the text, however long its words are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.packing import int_lists
from tidemark.llm.tables import documents, small_batches, vocabulary_folder
from tidemark.session import read_input

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"  # stands for a space
CACHED_CHUNKS, CACHED_CHARS, CACHED_PAIRS = 600_000, 64, 1_000_000


class PieceEncoder(dict):
    """Ids of chunks of text as 32-bit bytes, remembered for short chunks.

    Holds for BPE models without text normalisation that put a mark before the text and spell
    unknown characters in bytes. A chunk is a word with the marks before it: where no piece has a
    mark after another character, no merge crosses chunks.
    """

    def __init__(self, model: bytes):
        super().__init__()
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        names = [library.id_to_piece(i) for i in ids]
        self.byte_ids = {int(names[i][1:-1], 16): i for i in ids if library.is_byte(i)}
        plain = [i for i in ids if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self.ids = {names[i]: i for i in plain}
        self.scores = {names[i]: library.get_score(i) for i in plain}
        self.surface = [b""] * len(names)
        for byte, i in self.byte_ids.items():
            self.surface[i] = bytes([byte])
        for i in plain:
            self.surface[i] = names[i].replace(MARK, " ").encode()
        self.surface[library.unk_id()] = " ⁇ ".encode()
        self.automaton = ahocorasick.Automaton()
        for name in self.ids:
            self.automaton.add_word(name, name)
        self.automaton.make_automaton()
        crossing = any(MARK in name.lstrip(MARK) for name in self.ids)
        self.chunks = re.compile("(?s).+" if crossing else f"{MARK}*[^{MARK}]+|{MARK}+").findall
        self.pairs: dict[tuple[str, str], bool] = {}

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the characters of both by score ends with just these two tokens."""
        known = self.pairs.get((left, right))
        if known is None:
            parts, scores = [*left, *right], self.scores
            while len(parts) > 1:
                joined = [scores.get(a + b, -np.inf) for a, b in zip(parts[:-1], parts[1:], strict=True)]
                best = max(joined)
                if best == -np.inf:
                    break
                at = joined.index(best)
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = parts == [left, right]
        return known

    def __missing__(self, chunk: str) -> bytes:
        last = [""] * (len(chunk) + 1)  # of each prefix by length; empty after a character in no piece
        for end, name in self.automaton.iter(chunk):
            if not last[end + 1]:
                before = last[end + 1 - len(name)]
                if not before or self.compatible(before, name):
                    last[end + 1] = name
        ids, at = [], len(chunk)
        while at:
            name = last[at]
            if name:
                ids.append(self.ids[name])
            else:
                name = chunk[at - 1]
                ids += [self.byte_ids[b] for b in reversed(name.encode())]
            at -= len(name)
        found = np.array(ids[::-1], "<i4").tobytes()
        if len(chunk) <= CACHED_CHARS:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[chunk] = found
        return found

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.chunks(MARK + text.replace(" ", MARK)))) if text else b""

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _encode(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(model.value)
    for batch in small_batches(batches):
        yield pa.record_batch([batch["id"], int_lists([encoder.encode(t.as_py()) for t in batch["text"]])], ["id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(model.value)
    for batch in small_batches(batches):
        texts = [encoder.decode(ids.values.to_numpy().tolist()) for ids in batch["ids"]]
        yield pa.record_batch([batch["id"], batch["ids"], pa.array(texts, pa.string())], ["id", "ids", "text"])


def _model(spark: SparkSession, path: str) -> Broadcast:
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``id`` and ``ids``, without begin or end ids; null and empty texts have none.

    Rows without an id are left out; a repeated row is encoded again.
    """
    return documents(docs, id_col, text_col).mapInArrow(
        partial(_encode, model=_model(docs.sparkSession, model_path)), "id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Adds ``text``, decoded from ``ids``, to the result of ``encode_pieces``."""
    return encoded.select("id", "ids").mapInArrow(
        partial(_decode, model=_model(encoded.sparkSession, model_path)), "id long, ids array<int>, text string")


def document_pieces(spark: SparkSession, base_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = f"{vocabulary_dir or vocabulary_folder()}/{MODEL_FILE}"
    decoded = decode_pieces(encode_pieces(read_input(spark, base_dir, "documents"), path), path)
    return decoded.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
