"""Pack tokenised documents into windows of a fixed size with best-fit decreasing.

Each task packs its own documents, so no token is shuffled. A document is first cut into full
windows; its remainder waits in a block of remainders. A block is packed longest first: each
remainder goes to the open window with the least room that still takes it, found in a segment
tree over remaining capacities. Pieces of windows that stay loosely filled wait for the next
block; at the end of a task, or when they are many, they are laid end to end over new windows
and cut where one is full. So at most one window of a task is far from full.

Windows are numbered within a task and the task's partition number leads, so a lost task that
runs again gives the same rows.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Runs of white space that the fast encoder's pattern may run out of memory on.
LONG_BLANK = 100_000
_long_blank = re.compile(rf"\s{{{LONG_BLANK}}}")
#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TASK_SHIFT = 40


@cache
def byte_bpe_encoder(path: str, special_tokens: bool = True) -> Callable[[str], list[int]]:
    """Encoder for the vocabulary of a byte-level BPE ``tokenizer.json``.

    It gives the ids that the tokenizer file itself gives, at several times the speed. A
    special token's string in a text becomes that token, or without ``special_tokens``
    ordinary text. The few texts with very long runs of white space go to the file's own tokenizer.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"] if token["special"]}
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in printable)
    to_byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    ranks = {bytes(to_byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    allowed = "all" if special_tokens else set()
    own = Tokenizer.from_file(path)
    own.encode_special_tokens = not special_tokens

    def encode(text: str) -> list[int]:
        if len(text) >= LONG_BLANK and _long_blank.search(text):
            return own.encode(text, add_special_tokens=False).ids
        return encoding.encode(text, allowed_special=allowed, disallowed_special=())

    return encode


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree that finds the tightest fit."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(self.leaves)]

    def _add(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.by_room[room].append(window)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return a window with the least room of at least ``length``, and its room."""
        node = length + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.by_room[room].pop(), room


def best_fit_decreasing(lengths: list[int], size: int) -> list[list[int]]:
    """Indexes of ``lengths`` (each at most ``size``) by window; longest first, tightest fit."""
    open_windows, windows = OpenWindows(size), []
    for k in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        window, room = open_windows.take(lengths[k]) or (len(windows), size)
        if window == len(windows):
            windows.append([])
        windows[window].append(k)
        if room > lengths[k]:
            open_windows.put(window, room - lengths[k])
    return windows


def pack_documents(
    docs: DataFrame,
    encoder: Callable[[], Callable[[str], list[int]]],
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 1024,
    end_id: int = 0,
    block: int = 8192,
    loose: float = 0.02,
) -> DataFrame:
    """Pieces of documents by window: ``(id_col, start, length, token_ids, doc_tokens, sequence_id, offset)``.

    ``encoder`` is called once in each task and returns the function from text to ids; a
    document's tokens are its text's ids and then ``end_id``, so a null or empty text is one
    token. ``token_ids`` holds little-endian unsigned 32-bit ids. ``start`` counts the
    document's tokens before the piece, ``offset`` the window's. A task holds ``block``
    remainders at a time, and windows with more than the share ``loose`` left over wait for
    later blocks.
    """
    schema = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    fields = [id_col, "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder()
        sequence = TaskContext.get().partitionId() << TASK_SHIFT
        rows: list[tuple] = []
        rest: list[tuple] = []  # (id, start, tokens, document's tokens)
        id_type = None

        def lay(pieces: list[tuple]) -> None:
            """Write one window."""
            nonlocal sequence
            offset = 0
            for name, start, tokens, total in pieces:
                rows.append((name, start, len(tokens), tokens.tobytes(), total, sequence, offset))
                offset += len(tokens)
            sequence += 1

        def settle(last: bool) -> None:
            """Pack the waiting remainders; keep those of loose windows."""
            nonlocal rest
            windows = [[rest[k] for k in ks] for ks in best_fit_decreasing([len(p[2]) for p in rest], size)]
            rest = []
            for window in windows:
                if size - sum(len(p[2]) for p in window) <= loose * size:
                    lay(window)
                else:
                    rest += window
            if last or len(rest) > block // 2:
                row, room = [], size
                for name, start, tokens, total in rest:
                    while len(tokens):
                        row.append((name, start, tokens[:room], total))
                        start, tokens, room = start + len(row[-1][2]), tokens[room:], room - len(row[-1][2])
                        if not room:
                            lay(row)
                            row, room = [], size
                rest = []
                if last and row:
                    lay(row)
                elif row:
                    rest = row

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            rows.clear()
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=fields)

        waiting = block
        for batch in batches:
            id_type = batch.schema.field(0).type
            for name, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                tokens = np.array([*encode(text or ""), end_id], dtype="<u4")
                full = len(tokens) - len(tokens) % size
                for a in range(0, full, size):
                    lay([(name, a, tokens[a : a + size], len(tokens))])
                if full < len(tokens):
                    rest.append((name, full, tokens[full:].copy(), len(tokens)))
                if len(rest) >= waiting:
                    settle(last=False)
                    waiting = len(rest) + block
                if len(rows) >= 2048:
                    yield flush()
        settle(last=True)
        if rows:
            yield flush()

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pack, schema)
