"""Reading tokenizer vocabulary files, and remembering the ids of text chunks that recur."""

from __future__ import annotations

import os
from collections.abc import Callable

LONGEST_KEPT_CHUNK = 64


def vocabulary_text(file_name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names.

    It is read where the job is started and sent to the executors, which need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as source:
        return source.read()


class ChunkIds:
    """Ids of text chunks as bytes; chunks not seen before are encoded together, each once.

    Words recur so often that looking them up is several times faster than encoding whole texts. The memory
    is bounded: the table is emptied when it holds ``limit`` chunks, and long chunks are never kept.
    """

    def __init__(self, encode_many: Callable[[list[str]], list[bytes]], limit: int = 800_000):
        self.encode_many, self.limit = encode_many, limit
        self.known: dict[str, bytes] = {}

    def of(self, chunks: list[str]) -> bytes:
        found = list(map(self.known.get, chunks))
        if None in found:
            new = list({chunk for chunk, ids in zip(chunks, found, strict=True) if ids is None})
            fresh = dict(zip(new, self.encode_many(new), strict=True))
            found = [fresh[chunk] if ids is None else ids for chunk, ids in zip(chunks, found, strict=True)]
            if len(self.known) > self.limit:
                self.known.clear()
            self.known.update((chunk, ids) for chunk, ids in fresh.items() if len(chunk) <= LONGEST_KEPT_CHUNK)
        return b"".join(found)


class KnownIds(dict):
    """Ids of text chunks as bytes, each encoded alone when it is first seen; bounded like ``ChunkIds``."""

    def __init__(self, encode: Callable[[str], bytes], limit: int):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, chunk: str) -> bytes:
        ids = self.encode(chunk)
        if len(chunk) <= LONGEST_KEPT_CHUNK:
            if len(self) >= self.limit:
                self.clear()
            self[chunk] = ids
        return ids

    def of(self, chunks: list[str]) -> bytes:
        return b"".join(map(self.__getitem__, chunks))
