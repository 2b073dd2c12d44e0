"""Byte-pair encoding of words by dynamic programming over prefixes.

The encoding of a word's prefix ends in exactly one token, and it extends
the encoding of the shorter prefix before that token.  So every prefix
stores its last token: of the vocabulary tokens that end there, found by a
suffix automaton, the one that is compatible with the last token of the
prefix before it.  Two neighbours are compatible if merging by rank never
joins them.  Following the tokens back from the end gives the exact ids in
time proportional to the word's length.

Words are independent of each other and most are frequent, so every worker
keeps the ids of words it has seen, up to a fixed amount of memory.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from contrail.llm.words import chunks

KEPT_PAIRS = 500_000
#: Memory for known words, and as much for known parts of words, in each worker.
KEPT_BYTES = 64 << 20
#: What a word of average length and its ids take, table entry included.
_ENTRY_BYTES = 200
#: From here on ids count by their length: with their word, in both tables, up to four times as much.
_LONG = 80

_END = "</w>"
_NEVER = 1 << 62
#: Added to the code of a word's last character, whose symbol differs from the same one inside a word.
_LAST = 0x1000
#: The parts of a word that merge on their own; a line end closes each word of a list.
_PIECES = regex.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Stands between the ids of two words; no id has these bytes.
_BETWEEN = b"\xff\xff\xff\xff"
#: Up to here every character is assigned and lower-cases without regard to its neighbours.
_EUROPEAN = "\u024f"
_WHITE = regex.compile(r"\p{White_Space}+")
#: Characters that str.split takes for white space though Unicode doesn't.
_NOT_WHITE = "\x1c\x1d\x1e\x1f"


def byte_characters() -> str:
    """The character that stands for each byte: itself if it can be printed, else one from 256 up."""
    printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printed else next(others)) for b in range(256))


_BYTE_CHARACTERS = byte_characters()


def _symbols(token: str) -> str:
    return token.removesuffix(_END)[:-1] + chr(ord(token.removesuffix(_END)[-1]) + _LAST) if token.endswith(_END) else token


def split_words(text: str) -> list[str]:
    """The parts of a text between Unicode white space."""
    return _WHITE.split(text) if any(c in text for c in _NOT_WHITE) else text.split()


class WordEncoder:
    """Ids of texts for a tokenizer file with word ends, lower-cased text and no spaces.

    White space separates words and is dropped, so the ids of a text are
    those of its words in a row.  Each distinct word and each distinct part
    of one is encoded once.  A subclass says how a part is encoded.
    """

    def __init__(self, spec: str):
        file = json.loads(spec)
        self.library = Tokenizer.from_str(spec)
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.id_bytes = [i.to_bytes(4, "little") for i in range(1 + max(*file["model"]["vocab"].values(), *self.special.values()))]
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {"\n": _BETWEEN}
        self.long_bytes = 0  # held by long entries

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one part of a word, given as the characters that stand for its bytes."""
        raise NotImplementedError

    def _learn(self, words: list[str]) -> None:
        """Encode words that are new."""
        plain = [w for w in words if w.isascii() or max(w) <= _EUROPEAN]
        text = "\n".join(plain)
        if any(s in text for s in self.special):
            plain = [w for w in plain if not any(s in w for s in self.special)]
        found = _PIECES.findall(unicodedata.normalize("NFC", "\n".join(plain)).lower())
        for piece in {p for p in found if p not in self.pieces}:
            symbols = piece if piece.isascii() and piece.isprintable() else "".join([_BYTE_CHARACTERS[b] for b in piece.encode()])
            self.pieces[piece] = ids = self.encode_piece(symbols)
            if len(ids) > _LONG:
                self.long_bytes += 4 * len(ids)
        self.words.update(zip(plain, b"".join(map(self.pieces.__getitem__, found)).split(_BETWEEN)))
        for word in words:
            if word not in self.words:
                self.words[word] = ids = self._encode_other(word)
                if len(ids) > _LONG:
                    self.long_bytes += 4 * len(ids)

    def _forget(self) -> None:
        """Start anew when the known words or parts take too much memory."""
        if _ENTRY_BYTES * max(len(self.words), len(self.pieces)) + self.long_bytes > KEPT_BYTES:
            self.words, self.pieces, self.long_bytes = {}, {"\n": _BETWEEN}, 0

    def _encode_other(self, word: str) -> bytes:
        """Ids of a word with special tokens or characters of other scripts.

        Unicode tables differ between libraries, so these are left to the tokenizer's own.
        """
        out = []
        for part in self.split_special(word):
            if part in self.special:
                out.append(self.id_bytes[self.special[part]])
            elif part:
                pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))
                out.extend(self.encode_piece(p) for p, _ in pieces)
        return b"".join(out)

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        self._forget()
        split = [split_words(t) for t in texts]
        known = self.words
        new = {w for w in chain.from_iterable(split) if w not in known}
        if new:
            self._learn(list(new))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]


class WordBpe(WordEncoder):
    """Encoder by dynamic programming over prefixes, and decoder."""

    def __init__(self, spec: str):
        super().__init__(spec)
        model = json.loads(spec)["model"]
        vocab, merges = model["vocab"], model["merges"]
        self.tokens = [""] * len(self.id_bytes)
        for text, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = text
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(merges):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            left, right = vocab[a], vocab[b]
            self.rank[left, right] = rank
            self.halves.setdefault(vocab[a + b], (left, right, rank))
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.automaton = ahocorasick.Automaton()
        for text, i in vocab.items():
            if text not in self.special and text != _END and self._reachable(i):
                self.automaton.add_word(_symbols(text), (i, len(_symbols(text))))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens at one end of ``token`` while it grows, each with the rank of the merge that ends it."""
        found = self.edges.get((token, side))
        if found is None:
            found = [(token, _NEVER)]
            if token in self.halves:
                *halves, rank = self.halves[token]
                inner = self._edge(halves[side], side)
                found = [*inner[:-1], (inner[-1][0], rank), *found]
            self.edges[token, side] = found
        return found

    def _apart(self, left: int, right: int, whole: bool = False) -> bool:
        """Whether no merge joins ``left`` and ``right``; with ``whole``, none before both are complete."""
        ends, begins = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = ends[i], begins[j]
            complete = a_ends == b_ends == _NEVER
            if whole and complete:
                return True
            rank = self.rank.get((a, b), _NEVER)
            if rank < a_ends and rank <= b_ends and rank != _NEVER:  # of equal pairs the left one merges first
                return False
            if complete:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _reachable(self, token: int) -> bool:
        """Whether merging the token's own symbols gives the token."""
        if token not in self.halves:
            return True
        left, right, _ = self.halves[token]
        return self._apart(left, right, whole=True)

    def encode_piece(self, piece: str) -> bytes:
        text = piece[:-1] + chr(ord(piece[-1]) + _LAST)
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        pairs = self.pairs
        for end, found in self.automaton.iter(text):
            if last[end + 1] is None:
                token, length = found
                before = last[end + 1 - length]
                if before is None:
                    fits = length == end + 1
                else:
                    pair = before[0], token
                    fits = pairs.get(pair)
                    if fits is None:
                        if len(pairs) >= KEPT_PAIRS:
                            pairs.clear()
                        fits = pairs[pair] = self._apart(*pair)
                if fits:
                    last[end + 1] = found
        ids, end = [], len(text)
        while end:
            token, length = last[end]
            ids.append(self.id_bytes[token])
            end -= length
        return b"".join(ids[::-1])

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=1)
def encoder(spec: str) -> WordBpe:
    """The worker's encoder for a tokenizer file's content."""
    return WordBpe(spec)


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every whole text and decode it again.

    ``tokenizer`` is the path of a tokenizer file.  Returns ``doc_id``,
    ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (of the decoded text in UTF-8).  Null
    texts are empty and have no tokens; repeated rows each get a result.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        bpe = encoder(spec.value)
        for batch, texts in chunks(batches):
            ids = bpe.encode_all([t.decode() for t in texts])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(i) // 4 for i in ids], pa.int64()),
                    pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                    pa.array([hashlib.sha256(bpe.decode(i).encode()).hexdigest() for i in ids], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
