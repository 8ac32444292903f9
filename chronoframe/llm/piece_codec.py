"""Encode texts into SentencePiece ids with the source bytes of every piece, and decode ids.

A model normalises text before it cuts it into pieces: its compiled character
map replaces the longest prefix it knows at every place, and spaces become a
visible mark.  Recording where each normalised byte came from lets every piece
be projected back to bytes of the original text.
"""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from chronoframe.llm.arrow import list_array, lists, with_arrow_columns
from chronoframe.session import ship_package

SPACE = "▁"
MODEL = "piece_bpe_32k.model"


def character_map(compiled: bytes) -> dict[str, str]:
    """Replacements held by a compiled character map.

    The map is a byte count, a double-array trie of 32-bit cells over UTF-8
    bytes, and zero-ended replacement texts that the trie's leaves point to.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    cells = np.frombuffer(compiled[4 : 4 + size], "<u4").astype(np.int64)
    texts = compiled[4 + size :]
    jump = (cells >> 10) << ((cells & 0x200) >> 6)
    letters = np.arange(1, 256)
    found, waiting = {}, [(0, b"")]
    while waiting:
        cell, prefix = waiting.pop()
        base = cell ^ jump[cell]
        if prefix and cells[cell] >> 8 & 1:
            start = int(cells[base] & 0x7FFFFFFF)
            found[prefix.decode()] = texts[start : texts.index(b"\0", start)].decode()
        near = base ^ letters
        near_ok = near < len(cells)
        for c in letters[near_ok][(cells[near[near_ok]] & 0x800000FF) == letters[near_ok]]:
            waiting.append((int(base ^ c), prefix + bytes([c])))
    return found


class PieceCodec:
    """A SentencePiece model with alignment to source bytes."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model).normalizer_spec
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.replace = character_map(spec.precompiled_charsmap)
        self.longest = max(map(len, self.replace), default=0)
        starts = "".join(sorted({re.escape(k[0]) for k in self.replace}))
        self.starts = re.compile(f"[{starts}]") if starts else None
        ids = range(self.model.get_piece_size())
        self.width = np.array([0 if self.model.is_control(i) else 1 if self.model.is_byte(i) else len(self.model.id_to_piece(i).encode()) for i in ids])

    def normalize(self, text: str) -> tuple[bytes, np.ndarray]:
        """Normalised text, spaces marked, and for each of its bytes and its end the source byte it came from."""
        raw = np.frombuffer(text.encode(), np.uint8)
        source = np.arange(len(raw))
        if self.starts:
            out, origin, done, at = [], [], 0, 0
            for m in self.starts.finditer(text):
                if m.start() < done:
                    continue
                size = next((n for n in range(self.longest, 0, -1) if text[m.start() : m.start() + n] in self.replace), 0)
                if not size:
                    continue
                same = text[done : m.start()].encode()
                new = self.replace[text[m.start() : m.start() + size]].encode()
                out += [same, new]
                origin += [np.arange(at, at + len(same)), np.full(len(new), at + len(same))]
                done = m.start() + size
                at += len(same) + len(text[m.start() : done].encode())
            rest = text[done:].encode()
            raw = np.frombuffer(b"".join([*out, rest]), np.uint8)
            source = np.concatenate([*origin, np.arange(at, at + len(rest))])
        end = len(text.encode())
        if self.squeeze:
            space = raw == 32
            kept = np.flatnonzero(~space)
            keep = ~(space & np.concatenate([[True], space[:-1]]))[: len(raw)]
            if len(kept):
                end = int(source[kept[-1] + 1]) if kept[-1] + 1 < len(raw) else end
                keep[kept[-1] + 1 :] = False
            else:
                end = 0
            raw, source = raw[keep], source[keep]
        source = np.repeat(source, np.where(raw == 32, len(SPACE.encode()), 1))
        marked = raw.tobytes().replace(b" ", SPACE.encode())
        if self.prefix and marked:
            marked, source = SPACE.encode() + marked, np.concatenate([np.full(3, source[0]), source])
        return marked, np.append(source, end)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with an end id, and the first and past-the-end source byte of each."""
        ids = self.model.encode_as_numpy(text, add_eos=True)
        width = self.width[ids]
        if (ids == self.model.unk_id()).any():  # an unknown piece is as wide as the text it stands for
            pieces = self.model.encode(text, out_type="immutable_proto").pieces
            width = np.array([1 if self.model.is_byte(p.id) else len(p.piece.encode()) for p in pieces] + [0])
        ends = np.cumsum(width)
        _, source = self.normalize(text)
        return ids, source[ends - width], source[ends]


@cache
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(path: str | None = None) -> bytes:
    """The model file's content; by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, text: str = "text", model: bytes | None = None) -> DataFrame:
    """Add ``ids``, ``starts`` and ``ends`` to every row: piece ids and the source bytes of each piece.

    The ids are those of the library, followed by the end id, whose span is
    empty.  Null and empty texts hold only the end id.  Equal rows get equal ids.
    """
    model = model or read_model()

    def encode(texts: pa.Array) -> list[pa.Array]:
        codec = _codec(model)
        found = [codec.encode(t.as_py()) for t in texts]
        return [list_array([f[k] for f in found], pa.int32()) for k in range(3)]

    ship_package(docs.sparkSession)
    new = {"ids": "array<int>", "starts": "array<int>", "ends": "array<int>"}
    return with_arrow_columns(docs, [F.coalesce(F.col(text), F.lit(""))], new, encode)


def decode_documents(docs: DataFrame, ids: str = "ids", model: bytes | None = None) -> DataFrame:
    """Add ``decoded``, the library's text for each list of ids; null ids count as none."""
    model = model or read_model()

    def decode(found: pa.Array) -> list[pa.Array]:
        codec = _codec(model).model
        return [pa.array([codec.decode(x.tolist()) for x in lists(found)], pa.string())]

    ship_package(docs.sparkSession)
    return with_arrow_columns(docs, [F.coalesce(F.col(ids), F.array().cast("array<int>"))], {"decoded": "string"}, decode)


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests for every document: of the ids, of the text decoded from them and of each piece's source bytes.

    The last is the digest of ``start:end`` for every id, joined by one space.
    """
    model = read_model()
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    span = F.zip_with("starts", "ends", lambda a, b: F.concat_ws(":", a.cast("string"), b.cast("string")))
    spans = F.sha2(F.array_join(span, " "), 256).alias("spans_sha256")
    pieces = encode_documents(docs, model=model).select("doc_id", "ids", spans)
    return decode_documents(pieces, model=model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "spans_sha256",
    )
