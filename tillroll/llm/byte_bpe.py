"""Encode texts into byte-level BPE token ids and decode them again.

A text is split by a pattern, and each distinct piece is merged once per batch. Pieces of similar
length are the rows of one padded matrix of token ids; each round merges, in every row at once, the
leftmost of the adjacent pairs that have the row's lowest rank, and closes the gaps. Pairs are
looked up in a hash table held in two arrays. Rows without a pair left are done."""

from __future__ import annotations

import base64
import heapq
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import whole

# How the rank files named below expect texts to be split.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces of up to so many bytes share a matrix. In longer ones a round that merges one pair would
# move the whole row, so they keep their pairs in a heap; the merges are the same.
WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128)
# Characters whose pieces are merged together, and distinct pieces that a worker remembers.
BLOCK_CHARS = 2_000_000
REMEMBERED = 300_000
SLICE_ROWS = 1000
_NO_RANK = np.int32(2**31 - 1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class BytePairs:
    """The tokens of a rank file (lines of base64 and rank) and their merges."""

    def __init__(self, rank_lines: bytes):
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self._hash_pairs()
        self._known: dict[str, bytes] = {}

    def _hash_pairs(self) -> None:
        """An open-addressing table from a pair of ids to the id of the merged token."""
        found = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        self._bits = max(4, (4 * len(found)).bit_length())
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._merged = np.full(1 << self._bits, _NO_RANK, np.int32)
        keys, ranks = np.array(list(found), np.int64), np.array(list(found.values()), np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = self._keys[slots] == -1
            self._keys[slots[free]] = keys[free]  # of several in one slot, the last stays
            placed = self._keys[slots] == keys
            self._merged[slots[placed]] = ranks[placed]
            keys, ranks, slots = keys[~placed], ranks[~placed], (slots[~placed] + 1) & (len(self._keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _SPREAD) >> np.uint64(64 - self._bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair; a large number where the pair is no token or has an end of -1."""
        keys = ((left.astype(np.int64) << 32) | right).ravel()
        keys[(left < 0).ravel() | (right < 0).ravel()] = -2
        slots = self._slots(keys)
        ranks = np.full(len(keys), _NO_RANK, np.int32)
        open_ = np.arange(len(keys))
        while len(open_):
            held = self._keys[slots[open_]]
            hit = held == keys[open_]
            ranks[open_[hit]] = self._merged[slots[open_[hit]]]
            open_ = open_[~hit & (held != -1)]
            slots[open_] = (slots[open_] + 1) & (len(self._keys) - 1)
        return ranks.reshape(left.shape)

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        rows = np.full((len(pieces), width), -1, np.int32)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        inside = np.arange(width) < lengths[:, None]
        rows[inside] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.pair_ranks(rows[:, :-1], rows[:, 1:])
        out = [b""] * len(pieces)
        at = np.arange(len(pieces))
        while len(at):
            place = ranks.argmin(axis=1)
            best = ranks[np.arange(len(at)), place]
            done = best == _NO_RANK
            ready = rows[done]
            starts = np.arange(len(ready)) * ready.shape[1] * 4
            ends_at, packed = starts + (ready >= 0).sum(axis=1) * 4, ready.tobytes()
            for i, start, end in zip(at[done].tolist(), starts.tolist(), ends_at.tolist(), strict=True):
                out[i] = packed[start:end]
            going = ~done
            at, rows, ranks, place, best = at[going], rows[going], ranks[going], place[going], best[going]
            if not len(at):
                break
            n = np.arange(len(at))
            rows[n, place] = best
            ends = np.full((len(at), 1), -1, np.int32)
            column = np.arange(rows.shape[1])
            rows = np.where(column > place[:, None], np.hstack([rows[:, 1:], ends]), rows)
            ranks = np.where(
                column[:-1] > place[:, None], np.hstack([ranks[:, 1:], np.full_like(ends, _NO_RANK)]), ranks
            )
            after = np.minimum(place + 1, rows.shape[1] - 1)
            right = np.where(place + 1 < rows.shape[1], rows[n, after], -1)
            ranks[n, np.minimum(place, ranks.shape[1] - 1)] = self.pair_ranks(best, right)
            has_left = np.flatnonzero(place > 0)
            left = place[has_left] - 1
            ranks[has_left, left] = self.pair_ranks(rows[has_left, left], best[has_left])
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        ids = self._byte_ids[np.frombuffer(piece, np.uint8)]
        first = self.pair_ranks(ids[:-1], ids[1:])
        ids = ids.tolist()
        before, after = list(range(-1, len(ids) - 1)), [*range(1, len(ids)), -1]
        heap = [(int(first[i]), int(i), ids[i], ids[i + 1]) for i in np.flatnonzero(first != _NO_RANK)]
        heapq.heapify(heap)
        starts, ends = list(range(len(ids))), list(range(1, len(ids) + 1))
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j], ends[i], after[i] = rank, -1, ends[j], after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0:
                    found = self.ranks.get(piece[starts[a] : ends[b]])
                    if found is not None:
                        heapq.heappush(heap, (found, a, ids[a], ids[b]))
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    def encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of each of the distinct ``pieces``, as the bytes of 32-bit numbers."""
        found, by_width = {}, {}
        for text in pieces:
            piece = text.encode()
            if (rank := self.ranks.get(piece)) is not None:
                found[text] = np.int32(rank).tobytes()
            else:
                by_width.setdefault(bisect_left(WIDTHS, len(piece)), []).append((text, piece))
        for bucket, group in by_width.items():
            width = WIDTHS[bucket] if bucket < len(WIDTHS) else None
            for start in range(0, len(group), 20_000):
                part = group[start : start + 20_000]
                raw = [piece for _, piece in part]
                ids = self._merge_rows(raw, width) if width else map(self._merge_long, raw)
                found.update(zip((text for text, _ in part), ids, strict=True))
        return found

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text. Texts go in blocks, so that many pieces share a matrix."""
        block, chars = [], 0
        for text in texts:
            block.append(text)
            chars += len(text)
            if chars >= BLOCK_CHARS:
                yield from self._encode_block(block)
                block, chars = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, texts: list[str]) -> Iterator[np.ndarray]:
        split = regex.compile(SPLIT_PATTERN).findall
        pieces = [split(text) for text in texts]
        distinct = set().union(*pieces)
        if len(self._known) > REMEMBERED:
            self._known = {}
        self._known.update(self.encode_pieces([p for p in distinct if p not in self._known]))
        for of_text in pieces:
            yield np.frombuffer(b"".join(map(self._known.__getitem__, of_text)), np.int32)

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Short stretches of the batches, so that few rows exist as Python objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch[start : start + SLICE_ROWS]


@lru_cache(maxsize=1)
def _byte_pairs(rank_lines: bytes) -> BytePairs:
    """The tokens of a rank file, prepared once per worker process."""
    return BytePairs(rank_lines)


def _rank_bytes(docs: DataFrame, rank_file: str):
    """The rank file, read once and sent to the workers. Its size is the vocabulary's."""
    return docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the list ``ids`` of each whole text's token ids, without special tokens: names
    of such tokens in a text are ordinary text. Null and empty texts have an empty list."""
    ranks = _rank_bytes(docs, rank_file)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = _byte_pairs(ranks.value)
        for texts in _slices(batches):
            yield pa.array(list(pairs.encode(texts.to_pylist())), pa.list_(pa.int32()))

    return docs.withColumn(ids, encode(whole(text)))


def decode_ids(docs: DataFrame, rank_file: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes ``decoded`` that each list of token ids stands for; null gives no
    bytes, an id outside the vocabulary an error."""
    ranks = _rank_bytes(docs, rank_file)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = _byte_pairs(ranks.value)
        for lists in _slices(batches):
            ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
            flat, start, texts = lists.flatten().to_numpy(zero_copy_only=False).tolist(), 0, []
            for end in ends.tolist():
                texts.append(pairs.decode(flat[start:end]))
                start = end
            yield pa.array(texts, pa.binary())

    return docs.withColumn(decoded, decode(F.col(ids)))
