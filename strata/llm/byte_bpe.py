"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of every prefix of a piece ends in exactly one token. An automaton over all vocabulary entries
lists the tokens that end at each position; the one that is compatible with the last token of the prefix
before it is stored, and following these back-pointers from the end gives the ids. Time is linear in the
length of a piece, also for a piece of a megabyte without any space.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from strata.llm.texts import doc_batches, held_by_worker, id_and_text, small_batches, table_at
from strata.llm.tokenizer_files import KnownIds, vocabulary_text

VOCABULARY = "byte_bpe_50k.json"
# How the byte-level tokenizers of this family split a text before merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
DOUBLE_SPACE = regex.compile(r"\p{White_Space} ")
LAST_RANK = 1 << 40
KNOWN_CHUNKS, KNOWN_PAIRS = 400_000, 500_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def token_ids(spec: dict) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of the ordinary tokens by their bytes, and of the special ones by their text."""
    letters = byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
            if token not in special}, special


class Decoder:
    """Turns ids back into text."""

    def __init__(self, vocabulary: str):
        ordinary, special = token_ids(json.loads(vocabulary))
        self.bytes_of = {i: token for token, i in ordinary.items()} | {i: text.encode() for text, i in special.items()}

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


class Encoder:
    """Turns text into ids by one vocabulary file of the byte-level kind."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids, self.special = token_ids(spec)
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = (as_bytes(part) for part in (merge if isinstance(merge, list) else merge.split(" ")))
            pair = self.ids[left], self.ids[right]
            self.rank[pair] = rank
            self.parts.setdefault(self.ids[left + right], (*pair, rank))
        self.suffixes = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.suffixes.add_word(token.decode("latin-1"), (i, len(token)))
        self.suffixes.make_automaton()
        self.compatible: dict[int, bool] = {}
        self.split_special = regex.compile("|".join(
            regex.escape(s) for s in sorted(self.special, key=len, reverse=True))) if self.special else None
        self.pieces = KnownIds(self._piece, KNOWN_CHUNKS)
        self.spaced = KnownIds(lambda chunk: self.pieces.of(PIECES.findall(" " + chunk)), KNOWN_CHUNKS)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one edge while ``token`` is built, each with the rank that absorbs it."""
        edge, until = [(token, LAST_RANK)], LAST_RANK
        while token in self.parts:
            until = self.parts[token][2]
            token = self.parts[token][side]
            edge.append((token, until))
        return edge

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives just these two.

        A merge across the border happens if its pair stands there when its turn comes. At equal rank the
        leftmost merge goes first, so the left token's own merge wins a tie and the right token's loses it.
        """
        for x, x_until in self._edge(left, 1):
            for y, y_until in self._edge(right, 0):
                rank = self.rank.get((x, y))
                if rank is not None and rank < x_until and rank <= y_until:
                    return False
        return True

    def _piece(self, text: str) -> bytes:
        piece = text.encode()
        size = len(piece)
        last, start = [-1] * (size + 1), [0] * (size + 1)
        known, done = self.compatible, 0
        for end, (token, length) in self.suffixes.iter(piece.decode("latin-1")):
            end += 1
            if end == done:
                continue
            begin = end - length
            if begin:
                pair = last[begin] << 32 | token
                fits = known.get(pair)
                if fits is None:
                    if len(known) > KNOWN_PAIRS:
                        known.clear()
                    fits = known[pair] = self._stay_apart(last[begin], token)
                if not fits:
                    continue
            last[end], start[end], done = token, begin, end
        ids = []
        while size:
            ids.append(last[size])
            size = start[size]
        return pack(f"<{len(ids)}I", *ids[::-1])

    def _plain(self, text: str) -> bytes:
        # A piece holds white space only at its start, so a text can be cut before any space that follows a
        # word; runs of white space are rare and take the general way.
        if not text:
            return b""
        if text[0] == " " or DOUBLE_SPACE.search(text):
            return self.pieces.of(PIECES.findall(text))
        first, *rest = text.split(" ")
        if rest and not rest[-1]:
            rest[-1:] = []
            return self.pieces.of(PIECES.findall(first)) + self.spaced.of(rest) + self.pieces.of([" "])
        return self.pieces.of(PIECES.findall(first)) + self.spaced.of(rest)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; special tokens' strings get their ids."""
        if self.split_special is None or "<" not in text:
            return self._plain(text)
        out, at = [], 0
        for match in self.split_special.finditer(text):
            out += [self._plain(text[at:match.start()]), self.special[match.group()].to_bytes(4, "little")]
            at = match.end()
        return b"".join([*out, self._plain(text[at:])])


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

    Null and empty texts give no tokens. Rows are independent: repeated rows are encoded each.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = held_by_worker((Encoder, sent.value), lambda: Encoder(sent.value))
        for batch in small_batches(batches):
            ids = [bpe.encode(text) for _, text in doc_batches([batch])]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "n_tokens", "ids"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``text``, decoded from ``ids``, to rows of ``encode_documents``; no ids give an empty text."""
    sent = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = held_by_worker((Decoder, sent.value), lambda: Decoder(sent.value))
        for batch in small_batches(batches):
            texts = [bpe.decode(ids.as_py()) for ids in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             ["doc_id", "n_tokens", "ids", "text"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, text string")


def encode_and_decode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``encode_documents`` with ``text``, decoded from the ids.

    Both steps share a Python worker, which takes half the memory of two workers in a row.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = held_by_worker((Encoder, Decoder, sent.value), lambda: (Encoder(sent.value), Decoder(sent.value)))
        for batch in small_batches(batches):
            ids = [encoder.encode(text) for _, text in doc_batches([batch])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                 pa.array([decoder.decode(x) for x in ids], pa.string())], ["doc_id", "n_tokens", "ids", "text"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, n_tokens long, ids binary, text string")


def token_digests_at(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of its ids and of the decoded text."""
    vocabulary = vocabulary_text(VOCABULARY)
    decoded = encode_and_decode(table_at(spark, base, "documents"), vocabulary)
    return decoded.selectExpr("doc_id", "n_tokens", "sha2(ids, 256) AS ids_sha256",
                              "sha2(CAST(text AS BINARY), 256) AS decoded_sha256")
