"""Token sequences of fixed length, cut at document or sentence ends.

Documents stay in order.  Their tokens form one stream per task, and dynamic
programming chooses where to cut it: the cost of a cut is the padding of the
sequence it ends plus a penalty for splitting a document.  The best earlier
cut is the smallest of a sliding window, kept by a monotone queue.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from contrail.llm.bpe import WordEncoder
from contrail.llm.words import chunks

LENGTH = 2048
#: Costs of a cut, in tokens of padding: every sequence, inside a document, inside a sentence.
SEQUENCE_COST, SENTENCE_COST, BREAK_COST = 4, 8, 200
#: Tokens that are cut together; the last sequence goes on into the next ones.
BLOCK_TOKENS = 1 << 19


class _Tokens(WordEncoder):
    """Ids by the tokenizer library's model, and the tokens that end a sentence."""

    def __init__(self, spec: str):
        super().__init__(spec)
        self.model = self.library.model
        tokens = (self.library.id_to_token(i) or "" for i in range(len(self.id_bytes)))
        self.sentence_end = np.array([t.endswith("</w>") and t[:-4].rstrip("\"')")[-1:] in (".", "!", "?") for t in tokens])

    def encode_piece(self, piece: str) -> bytes:
        return b"".join([self.id_bytes[t.id] for t in self.model.tokenize(piece)])


@lru_cache(maxsize=1)
def _tokens(spec: str) -> _Tokens:
    return _Tokens(spec)


def padding(length: int) -> int:
    """Tokens added to a sequence: none at a power of two, else up to the full length."""
    return 0 if length & (length - 1) == 0 else LENGTH - length


def _unpadded(places: np.ndarray) -> tuple[list[int], list[int]]:
    """Pairs of places a power of two apart, as indexes (end, start), by end and then by distance."""
    ends, starts = [], []
    for k in range(LENGTH.bit_length() - 1):
        start = np.searchsorted(places, places - (1 << k))
        end = np.flatnonzero(places[start] == places - (1 << k))
        ends.append(end)
        starts.append(start[end])
    order = np.argsort(np.concatenate(ends), kind="stable")
    return np.concatenate(ends)[order].tolist(), np.concatenate(starts)[order].tolist()


def best_cuts(places: list[int], costs: list[int]) -> list[int]:
    """Cuts with the least total cost among ``places``.

    ``places`` are rising positions from 0 to the end of the stream, never
    over ``LENGTH`` apart, and ``costs`` the penalties for a cut there.
    Returns the chosen positions, the first and last included.
    """
    total, came, reach = [0] * len(places), [0] * len(places), [0] * len(places)
    queue: deque[int] = deque()  # rising cost and place: the front is the best start
    exact_ends, exact_starts = _unpadded(np.array(places))
    exact_ends.append(len(places))
    at = 0
    for i in range(1, len(places)):
        place = places[i]
        ready = reach[i - 1]
        while queue and reach[queue[-1]] >= ready:
            queue.pop()
        queue.append(i - 1)
        while places[queue[0]] < place - LENGTH:
            queue.popleft()
        start = queue[0]
        best = reach[start] + LENGTH - place  # padded to the full length
        while exact_ends[at] == i:
            other = exact_starts[at]
            if total[other] < best:
                start, best = other, total[other]
            at += 1
        total[i], came[i] = best + costs[i] + SEQUENCE_COST, start
        reach[i] = total[i] + place
    cuts, i = [places[-1]], len(places) - 1
    while i:
        i = came[i]
        cuts.append(places[i])
    return cuts[::-1]


def candidate_cuts(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray) -> tuple[list[int], list[int]]:
    """Where a stream may be cut, and the cost: document ends, sentence ends, and breaks where both are too far."""
    cost = np.full(len(ids) + 1, -1, dtype=np.int64)
    cost[1:][sentence_end[ids]] = SENTENCE_COST
    cost[doc_ends] = 0
    cost[[0, len(ids)]] = 0
    places = np.flatnonzero(cost >= 0)
    for far in np.flatnonzero(np.diff(places) > LENGTH):
        cost[places[far] + LENGTH : places[far + 1] : LENGTH] = BREAK_COST
        cost[places[far + 1] - LENGTH : places[far] : -LENGTH] = BREAK_COST
    places = np.flatnonzero(cost >= 0)
    return places.tolist(), cost[places].tolist()


def pack_documents(docs: DataFrame, tokenizer: str, separator: int = 1) -> DataFrame:
    """Pack the tokens of all documents, each closed by ``separator``, into sequences.

    ``tokenizer`` is the path of a tokenizer file.  Returns one row per piece
    of a document: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence.  Null and empty texts are a separator alone, and repeated rows
    are packed each.  Sequences never span tasks, so nothing is shuffled.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        words = _tokens(spec.value)
        close = np.array([separator], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        held: list[tuple[int, int, int, bytes]] = []  # doc_id, start, all tokens, ids from start

        def cut(last: bool):
            nonlocal held, sequence
            stream = b"".join(h[3] for h in held)
            ends = np.cumsum([len(h[3]) // 4 for h in held])
            cuts = best_cuts(*candidate_cuts(np.frombuffer(stream, dtype="<u4"), ends, words.sentence_end))
            if not last:
                cuts.pop()
            begins = [0, *ends[:-1].tolist()]
            edges = sorted({*cuts, *(e for e in ends.tolist() if e < cuts[-1])})
            rows, doc, first = [], 0, 0
            for a, b in zip(edges, edges[1:]):
                while ends[doc] <= a:
                    doc += 1
                if a >= cuts[first + 1]:
                    first, sequence = first + 1, sequence + 1
                doc_id, start, tokens, _ = held[doc]
                ids = stream[4 * a : 4 * b]
                rows.append((doc_id, start + a - begins[doc], b - a, ids, zlib.crc32(ids), tokens, sequence, a - cuts[first]))
            sequence += 1
            doc = bisect_left(ends.tolist(), cuts[-1] + 1)
            if doc < len(held):
                doc_id, start, tokens, ids = held[doc]
                done = cuts[-1] - begins[doc]
                held = [(doc_id, start + done, tokens, ids[4 * done :]), *held[doc + 1 :]]
            else:
                held = []
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], _PIECE)

        size = 0
        for batch, texts in chunks(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), words.encode_all([t.decode() for t in texts])):
                ids += close
                held.append((doc_id, 0, len(ids) // 4, ids))
                size += len(ids) // 4
            if size >= BLOCK_TOKENS:
                yield from cut(last=False)
                size = sum(len(h[3]) // 4 for h in held)
        if held:
            yield from cut(last=True)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )


_PIECE = ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
