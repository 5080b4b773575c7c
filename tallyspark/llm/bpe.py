"""Byte-pair encoding as a streaming transducer, and decoding as a byte-to-text machine.

Two neighbouring tokens stay apart exactly when no merge joins their touching
ends before those ends are merged inwards. So a prefix of a piece has one
possible last token, found from shorter prefixes. No token is longer than the
vocabulary's longest, which is the lookahead: once every prefix that ends
within it goes back to a common boundary, all tokens before that boundary are
final. They are emitted and forgotten, so memory does not grow with the text.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What counts as white space, as the inside of a character class.
_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The published split pattern of byte-level vocabularies.
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
#: The same text cut at white space and after plain words only, which is faster; no piece crosses these cuts.
CHUNKS = re.compile(rf" ?[{_LATIN}]+(?=[{_SPACE}.,;:!?%&$#*|]|\Z)| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Chunks whose tokens a worker remembers; twice as many at most.
REMEMBERED = 200_000
#: Pairs of tokens of which a worker remembers whether they stay apart.
REMEMBERED_PAIRS = 250_000
#: Longest chunk that is remembered.
SHORT_CHUNK = 64
_NEVER = 1 << 60


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for
    those from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens and merges of a byte-level vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        known = byte_characters()
        plain = lambda token: bytes(known[c] for c in token)
        self.ids = {plain(t): i for t, i in stored["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in stored.get("added_tokens", [])}
        self.ids = {t: i for t, i in self.ids.items() if i not in set(self.special.values())}
        self.text = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        pairs = [tuple(map(plain, m if isinstance(m, list) else m.split(" "))) for m in stored["model"]["merges"]]
        self.rank = {(self.ids[a], self.ids[b]): n for n, (a, b) in enumerate(pairs)}
        # How each token is made: when, and from which two. Single bytes are there from the start.
        self.made = dict.fromkeys(self.text, -1)
        self.halves: dict[int, tuple[int, int]] = {}
        for n, (a, b) in enumerate(pairs):
            whole = self.ids[a + b]
            if whole not in self.halves:
                self.made[whole], self.halves[whole] = n, (self.ids[a], self.ids[b])
        self.lookahead = max(map(len, self.ids))
        # The longest token for each three last bytes, to look up no longer ones.
        self.reach: dict[bytes, int] = {}
        for token in self.ids:
            self.reach[token[-3:]] = max(self.reach.get(token[-3:], 2), len(token))
        self.known: dict[tuple[int, int], bool] = {}
        # A token whose own bytes merge otherwise can never appear.
        for token, i in list(self.ids.items()):
            if i in self.halves and self._first_merge(*self.halves[i]) != self.made[i]:
                del self.ids[token]

    def _first_merge(self, left: int, right: int) -> int:
        """When a merge first joins the touching ends of two neighbours; _NEVER if none does.

        Goes back in time, undoing the later merge at either end. A merge must
        come before its parts are used up; if one pair is due in several places
        at once, the leftmost goes first.
        """
        first, left_until, right_until = _NEVER, _NEVER, _NEVER
        while True:
            at = self.rank.get((left, right), _NEVER)
            if at < left_until and at <= right_until and at < _NEVER:
                first = at
            if self.made[left] > self.made[right]:
                left_until, left = self.made[left], self.halves[left][1]
            elif self.made[right] >= 0:
                right_until, right = self.made[right], self.halves[right][0]
            else:
                return first

    def apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay as they are."""
        pair = (left, right)
        known = self.known.get(pair)
        if known is None:
            if len(self.known) >= REMEMBERED_PAIRS:
                self.known.clear()
            known = self.known[pair] = self._first_merge(left, right) == _NEVER
        return known


class Transducer:
    """Encodes one piece at a time, in constant memory."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary

    def encode(self, piece: bytes) -> Iterator[int]:
        """The piece's tokens, each as soon as it is final."""
        if len(piece) <= self.vocabulary.lookahead:
            return iter(self._within_lookahead(piece))
        return self._stream(piece)

    def _within_lookahead(self, piece: bytes) -> list[int]:
        """The tokens of a piece of which none is final before its end: found from there, for the prefixes needed only."""
        get, reach, known, apart = self.vocabulary.ids.get, self.vocabulary.reach.get, self.vocabulary.known, self.vocabulary.apart
        last, came = [-1] + [None] * len(piece), [0] * (len(piece) + 1)

        def find(end: int) -> int:
            start = end - reach(piece[end - 3 : end], 2) if end > 2 else 0
            for start in range(start if start > 0 else 0, end):
                token = get(piece[start:end])
                if token is not None:
                    before = last[start]
                    if before is None:
                        before = find(start)
                    fits = before < 0 or known.get((before, token))
                    if fits is None:
                        fits = apart(before, token)
                    if fits:
                        last[end], came[end] = token, start
                        return token
            raise ValueError("the vocabulary lacks a byte")

        found, end = [], len(piece)
        if end:
            find(end)
        while end:
            found.append(last[end])
            end = came[end]
        found.reverse()
        return found

    def _stream(self, piece: bytes) -> Iterator[int]:
        ids, apart, longest = self.vocabulary.ids, self.vocabulary.apart, self.vocabulary.lookahead
        base, last = 0, [-1]  # the last token of each prefix that ends at base, base + 1, ...
        for end in range(1, len(piece) + 1):
            for start in range(max(base, end - longest), end):
                before = last[start - base]
                if before is None:
                    continue
                token = ids.get(piece[start:end])
                if token is not None and (before < 0 or apart(before, token)):
                    last.append(token)
                    break
            else:
                last.append(None)
            if end - base >= 4 * longest:
                stable = self._common_boundary(last, len(last) - longest)
                if stable:
                    yield from self._back(last, stable)
                    # What follows must still fit the token that ends at the boundary.
                    base, last = base + stable, last[stable:]
        yield from self._back(last, len(last) - 1)

    def _back(self, last: list, end: int) -> list[int]:
        """The tokens from the start of ``last`` to a boundary."""
        found = []
        while end > 0:
            found.append(last[end])
            end -= len(self.vocabulary.text[last[end]])
        return found[::-1]

    def _common_boundary(self, last: list, first: int) -> int:
        """The latest boundary that all prefixes ending from ``first`` on go back to."""
        open_ends = {e for e in range(first, len(last)) if last[e] is not None}
        while len(open_ends) > 1:
            end = max(open_ends)
            open_ends.remove(end)
            open_ends.add(end - len(self.vocabulary.text[last[end]]) if end > 0 else 0)
        return max(open_ends.pop(), 0)


class Encoder:
    """Encodes whole texts; remembers short chunks, most recently used first."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.transducer = vocabulary, Transducer(vocabulary)
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def forget(self) -> None:
        """Frees all that was remembered; the vocabulary stays."""
        self.recent, self.older = {}, {}
        self.vocabulary.known.clear()

    def _chunk(self, chunk: str) -> bytes:
        tokens = self.older.get(chunk)
        if tokens is None:
            ids = [t for piece in PIECES.findall(chunk) for t in self.transducer.encode(piece.encode())]
            tokens = np.array(ids, "<u4").tobytes()
        if len(chunk) <= SHORT_CHUNK:
            if len(self.recent) >= REMEMBERED:
                self.older, self.recent = self.recent, {}
            self.recent[chunk] = tokens
        return tokens

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        special = self.vocabulary.special
        parts = self.special.split(text) if self.special and any(s in text for s in special) else [text]
        out = []
        for part in parts:
            if part in special:
                out.append(np.uint32(special[part]).astype("<u4").tobytes())
                continue
            for chunk in CHUNKS.findall(part):
                known = self.recent.get(chunk)
                out.append(self._chunk(chunk) if known is None else known)
        return b"".join(out)


class Decoder:
    """Turns tokens into text as they arrive; holds at most one unfinished character."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.bytes_of = vocabulary.text
        self.machine = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        """The text that is certain after ``ids``; with ``last``, all that remains."""
        return self.machine.decode(b"".join(map(self.bytes_of.__getitem__, ids)), last)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """A worker's encoder for a vocabulary file, made once."""
    return Encoder(Vocabulary(path))


def _coded(vocabulary_path: str, outputs: Callable[[list[bytes], Vocabulary], dict[str, pa.Array]]) -> Callable:
    """Encodes texts and turns a batch's token ids into columns. Workers outlive their tasks, so what they remember is freed."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(vocabulary_path)
        try:
            for batch in batches:
                columns = outputs([coder.encode(text or "") for text in batch.column(1).to_pylist()], coder.vocabulary)
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns.values()], [batch.schema.names[0], *columns])
        finally:
            coder.forget()

    return run


def _decoded(ids: list[bytes], vocabulary: Vocabulary) -> list[str]:
    return [Decoder(vocabulary).feed(np.frombuffer(raw, "<u4").tolist(), True) for raw in ids]


def _token_lists(ids: list[bytes]) -> pa.Array:
    flat = np.frombuffer(b"".join(ids), "<u4").astype(np.int32)
    ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def encode_texts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id and ``tokens``, the text's token ids. A null text counts as empty and has none.

    Strings of special tokens in a text become those tokens. Every executor
    must be able to read ``vocabulary_path``.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        _coded(vocabulary_path, lambda ids, _: {"tokens": _token_lists(ids)}), f"`{id_col}` {kind}, tokens array<int>"
    )


def encode_and_decode(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``tokens`` as of :func:`encode_texts`, and ``text``, decoded from them."""
    kind = docs.schema[id_col].dataType.simpleString()
    both = lambda ids, vocabulary: {"tokens": _token_lists(ids), "text": pa.array(_decoded(ids, vocabulary), pa.string())}
    return docs.select(id_col, text_col).mapInArrow(_coded(vocabulary_path, both), f"`{id_col}` {kind}, tokens array<int>, text string")


def round_trip_digests(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, the number of tokens, and SHA-256 digests of the token ids and of the text decoded from them."""
    kind = docs.schema[id_col].dataType.simpleString()
    digest = lambda data: hashlib.sha256(data).hexdigest()

    def digests(ids: list[bytes], vocabulary: Vocabulary) -> dict[str, pa.Array]:
        texts = [digest(text.encode()) for text in _decoded(ids, vocabulary)]
        return {
            "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
            "ids_sha256": pa.array(map(digest, ids), pa.string()),
            "decoded_sha256": pa.array(texts, pa.string()),
        }

    return docs.select(id_col, text_col).mapInArrow(
        _coded(vocabulary_path, digests), f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def decode_tokens(encoded: DataFrame, vocabulary_path: str, id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """Per row: its id and ``text``, decoded from its token ids; bytes that are no text give U+FFFD. Null gives an empty text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = encoder(vocabulary_path).vocabulary
        for batch in batches:
            texts = [Decoder(vocabulary).feed(ids or [], True) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [batch.schema.names[0], "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(F.col(id_col), tokens_col).mapInArrow(run, f"`{id_col}` {kind}, text string")
