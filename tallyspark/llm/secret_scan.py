"""Finding credentials in texts, also under layers of encoding.

A worklist starts with the text itself. Each layer is scanned; then its URL and
Unicode escapes are replaced (one new layer), and each base64 run or escaped
byte string that holds text, or a compressed stream, gives a layer of its own.
Lines of wrapped base64 are also decoded together. A payload can touch
characters that look like base64 too, as in a path; a run that gives nothing as
it stands is decoded at all four alignments, and what may hold a finding is
kept, text or not. That goes on until no layer gives a new one.

A layer equal to one it came from is not opened again, so self-containing
archives end. Findings in inner layers are mapped to the part of the original
text they came from. A layer can be reached before and after the escapes around
it are replaced; it is opened once for each part of the original text. Long
compressed texts are read in pieces, cut where nothing that is searched for can
lie across.
"""

from __future__ import annotations

import binascii
import bz2
import codecs
import hashlib
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.rows import map_rows

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
SHORTEST_VALUE = 6
#: A run is greedy, so asking for its least length finds the same runs as filtering all of them.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+|\\U[0-9A-Fa-f]{8}|&#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: The next line of wrapped base64, from the line break on.
NEXT_LINE = re.compile(r"\r?\n[\x20\t]*([A-Za-z0-9+/_-]+)(={0,2})")
#: Where no finding, escape or base64 run goes on: after a character that none of them has, or between two plain words.
BREAK = re.compile(r"""[^A-Za-z0-9+/_.=\-"'\x20:%\\&#;\r\n\t]|[A-Za-z0-9]\x20(?=[A-Za-z0-9])|\n(?=\n)""")
VISIBLE = re.compile(r"[!-~]")
#: How gzip, zlib, bzip2 and xz streams begin.
STREAM = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]|\xfd7zXZ\0")
#: Memory that an xz stream may ask for; larger ones are reported as unopened.
MAX_DICTIONARY = 128 << 20
#: Bytes of a compressed stream that are expanded at a time.
MAX_EXPANDED = 64 << 20


@dataclass(frozen=True)
class Layer:
    """A decoded text and where its parts lie in the layer it came from.

    ``starts`` are the parts' first positions in ``text``; ``source`` gives each
    part's start and end in the parent, and ``plain`` whether it was copied unchanged.
    """

    text: str
    parent: Layer | None = None
    starts: tuple[int, ...] = ()
    source: tuple[tuple[int, int], ...] = ()
    plain: tuple[bool, ...] = ()

    def span(self, start: int, end: int) -> tuple[int, int]:
        """The original text's span behind ``start:end`` of this layer."""
        layer = self
        while layer.parent is not None:
            first, last = bisect_right(layer.starts, start) - 1, bisect_right(layer.starts, end - 1) - 1
            (a, _), (b, b_end) = layer.source[first], layer.source[last]
            end = b + end - layer.starts[last] if layer.plain[last] else b_end
            start = a + start - layer.starts[first] if layer.plain[first] else a
            layer = layer.parent
        return start, end

    def inside(self, text: str) -> bool:
        """Whether ``text`` is this layer or one that it came from."""
        layer = self
        while layer is not None:
            if layer.text == text:
                return True
            layer = layer.parent
        return False


def scan(text: str) -> list[tuple[str, int, int]]:
    """Findings in one layer: kind, start, end."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _texts(chunks: Iterator[bytes], errors: str = "strict") -> Iterator[str]:
    """The text in a stream of bytes, without NULs, so that wide characters read like plain ones; a ValueError if it is not text."""
    decoder = codecs.getincrementaldecoder("utf-8")(errors)
    for chunk in chunks:
        yield decoder.decode(chunk).replace("\0", "")
    yield decoder.decode(b"", True)


def _is_text(chunks: Iterator[bytes]) -> bool:
    """Whether bytes are UTF-8 with anything visible in it."""
    visible = False
    try:
        for text in _texts(chunks):
            visible = visible or VISIBLE.search(text) is not None
    except ValueError:
        return False
    return visible


def _is_clean(raw: bytes | None) -> bool:
    """Whether bytes are printable text and nothing else."""
    try:
        text = (raw or b"").decode()
    except UnicodeDecodeError:
        return False
    return bool(text) and (text.isprintable() or all(c.isprintable() or c.isspace() for c in text))


def _may_hold(text: str) -> bool:
    """Whether there is anything to report or to decode in a text."""
    return bool(scan(text) or BASE64.search(text) or ESCAPES.search(text))


def _pieces(texts: Iterator[str], size: int) -> Iterator[str]:
    """A text in pieces of about ``size``, longer where it has no break."""
    kept = ""
    for text in texts:
        kept += text
        window = 1 << 12
        while len(kept) >= size:
            ends = [m.end() for m in BREAK.finditer(kept, max(len(kept) - window, 0), len(kept))]
            if ends:
                yield kept[: ends[-1]]
                kept = kept[ends[-1] :]
            if ends or window >= len(kept):
                break
            window *= 8
    if kept:
        yield kept


def _opener(raw: bytes):
    """A decompressor for a gzip, zlib, bzip2 or xz stream that starts like ``raw``."""
    if raw[:2] == b"\x1f\x8b" or raw[:1] == b"\x78" and len(raw) > 2 and (raw[0] * 256 + raw[1]) % 31 == 0:
        return zlib.decompressobj(47)
    if raw[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    return lzma.LZMADecompressor(memlimit=MAX_DICTIONARY) if raw[:6] == b"\xfd7zXZ\x00" else None


def _expand(chunks: Iterator[bytes], size: int) -> Iterator[bytes]:
    """What all members of a compressed stream hold, at most ``size`` bytes at a time."""
    data, first = b"", True
    while True:
        while len(data) < 6 and (chunk := next(chunks, None)) is not None:
            data = (data + chunk).lstrip(b"\0")
        if (opener := _opener(data)) is None:
            return
        while not opener.eof:
            try:
                out = opener.decompress(data, size)
            except (zlib.error, OSError, lzma.LZMAError):
                if first:
                    raise
                return  # what follows the last member is not one
            data = getattr(opener, "unconsumed_tail", b"")
            if out:
                yield out
            elif not data and not opener.eof and (data := next(chunks, None)) is None:
                return
        data, first = opener.unused_data.lstrip(b"\0"), False


def _unescape(run: str) -> bytes:
    """The bytes behind one run of URL, Unicode or character escapes."""
    if run[0] == "%":
        return bytes.fromhex(run.replace("%", ""))
    if run[:2] == "\\x":
        return bytes.fromhex(run.replace("\\x", ""))
    if run[:2] == "\\u":
        return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace").encode()
    code = int(run[2:], 16) if run[0] == "\\" else int(run[3:-1], 16) if run[2] in "xX" else int(run[2:-1])
    return chr(code).encode() if code < 0x110000 and not 0xD800 <= code < 0xE000 else b""


def _base64(run: str) -> bytes | None:
    """What a run of either base64 alphabet stands for, padded or not."""
    run = run.rstrip("=").replace("-", "+").replace("_", "/")
    return None if len(run) % 4 == 1 else binascii.a2b_base64(run + "=" * (-len(run) % 4))


def _wrapped(text: str, first: re.Match) -> list[tuple[int, int]]:
    """The lines' parts that may continue a base64 run: all of one width, the last one up to that."""
    lines, width, end = [first.span()], len(first[0]), first.end()
    while not first[0].endswith("=") and (line := NEXT_LINE.match(text, end)):
        size = len(line[1])
        if len(lines) > 1 and size > width:
            break
        width, end = max(width, size), line.end()
        lines.append((line.start(1), end))
        if line[2] or size < width:
            break
    return lines


class Unwrapper:
    """Gives a text's layers, each once, the text itself first."""

    def __init__(self, max_expanded: int = MAX_EXPANDED) -> None:
        self.size = max_expanded
        self.unopened = 0

    def layers(self, text: str):
        # Of each layer on the way to the current one, the inner layers still to come.
        work, seen = [iter([Layer(text)])], set()
        while work:
            layer = next(work[-1], None)
            if layer is None:
                work.pop()
                continue
            if not layer.text and layer.parent is not None:
                continue
            if layer.parent is not None:
                place = (hashlib.sha256(layer.text.encode("utf-8", "surrogatepass")).digest(), *layer.span(0, len(layer.text)))
                if place in seen or layer.parent.inside(layer.text):
                    continue
                seen.add(place)
            yield layer
            work.append(self._inner(layer))

    def _blob(self, layer: Layer, raw: bytes, start: int, end: int, loose: bool = False):
        """Layers for readable bytes found at ``start:end``, through any compression around them.

        Bytes that are no text are still searched if they come from a compressed stream, or if ``loose``.
        """
        stream: Callable[[], Iterator[bytes]] = lambda: iter((raw,))
        seen = set()
        try:
            while not _is_text(stream()):
                if _opener(next(stream(), b"")[:6]) is None:
                    self.unopened += bool(seen) and self._is_long(stream())
                    if seen or loose:
                        for text in filter(_may_hold, _pieces(_texts(stream(), "replace"), self.size)):
                            yield Layer(text, layer, (0,), ((start, end),), (False,))
                    return
                digest = hashlib.sha256()
                for chunk in stream():
                    digest.update(chunk)
                if digest.digest() in seen:
                    return
                seen.add(digest.digest())
                stream = lambda outer=stream: _expand(outer(), self.size)
        except (zlib.error, OSError, lzma.LZMAError) as problem:
            self.unopened += "limit" in str(problem)
            return
        for text in _pieces(_texts(stream()), self.size):
            yield Layer(text, layer, (0,), ((start, end),), (False,))

    def _is_long(self, chunks: Iterator[bytes]) -> bool:
        length = 0
        return any((length := length + len(chunk)) > self.size for chunk in chunks)

    def _inner(self, layer: Layer):
        text = layer.text
        if "%" in text or "\\" in text or "&#" in text:
            yield from self._escaped(layer)
        joined = 0
        for m in BASE64.finditer(text):
            understood = False
            if (raw := _base64(m[0])) is not None:
                for inner in self._blob(layer, raw, *m.span()):
                    understood = understood or _is_clean(raw) or _opener(raw[:6]) is not None or _may_hold(inner.text)
                    yield inner
            if not understood:
                yield from self._aligned(layer, m)
            if m.start() >= joined and len(lines := _wrapped(text, m)) > 1:
                joined = lines[-1][0]
                yield from self._joined(layer, lines)

    def _aligned(self, layer: Layer, run: re.Match):
        """Layers for what a base64 run holds at any of the four alignments, mapped to the characters that hold it."""
        letters = run[0].rstrip("=")
        for skipped in range(4):
            length = len(letters) - skipped
            raw = _base64(letters[skipped : skipped + length - (length % 4 == 1)])
            start = run.start() + skipped
            text = raw.decode("latin-1")
            if _may_hold(text):
                # Three bytes stand in four characters.
                source = tuple((at, min(at + 4, run.end())) for at in range(start, start + length, 4))[: -(-len(raw) // 3)]
                yield Layer(text, layer, tuple(range(0, len(raw), 3)), source, (False,) * len(source))
            elif "\0" in text and _may_hold(wide := text.replace("\0", "")):
                yield Layer(wide, layer, (0,), ((start, run.end()),), (False,))
            for stream in STREAM.finditer(raw):
                if skipped or stream.start():
                    yield from self._blob(layer, raw[stream.start() :], start + stream.start() * 4 // 3, run.end())

    def _joined(self, layer: Layer, lines: list[tuple[int, int]]):
        """A layer for wrapped base64. A word on the line before or after it can look like a part of it."""
        for part in (lines, lines[:-1], lines[1:], lines[1:-1]):
            raw = _base64("".join(layer.text[a:b] for a, b in part)) if len(part) > 1 else None
            if raw is not None and (found := list(self._blob(layer, raw, part[0][0], part[-1][1]))):
                yield from found
                return

    def _escaped(self, layer: Layer):
        """One layer with all readable escapes replaced, and a layer for each escaped compressed stream."""
        pieces: list[str] = []
        starts, source, plain = [], [], []
        at = length = 0

        def put(piece: str, a: int, b: int, same: bool) -> None:
            nonlocal length
            if piece:
                pieces.append(piece)
                starts.append(length)
                source.append((a, b))
                plain.append(same)
                length += len(piece)

        for m in ESCAPES.finditer(layer.text):
            raw = _unescape(m[0])
            try:
                piece = raw.decode()
            except UnicodeDecodeError:
                yield from self._blob(layer, raw, *m.span(), loose=True)
                continue
            put(layer.text[at : m.start()], at, m.start(), True)
            put(piece, *m.span(), False)
            at = m.end()
        if at:
            put(layer.text[at:], at, len(layer.text), True)
            yield Layer("".join(pieces), layer, tuple(starts), tuple(source), tuple(plain))


def find_secrets(text: str, max_expanded: int = MAX_EXPANDED) -> tuple[list, list, int]:
    """Findings of the text as it stands, all findings with those of inner layers, and the number of long streams without text.

    A finding is (kind, start, end) in code points of ``text``; both lists are
    in order of start, kind and end.
    """
    opener = Unwrapper(max_expanded)
    order = lambda f: (f[1], KINDS.index(f[0]), f[2])
    base: list = []
    found: set = set()
    for layer in opener.layers(text):
        here = scan(layer.text)
        if layer.parent is None:
            base = sorted(here, key=order)
        found.update((kind, *layer.span(start, end)) for kind, start, end in here)
    return base, sorted(found, key=order), opener.unopened


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_expanded: int = MAX_EXPANDED) -> DataFrame:
    """Per row: its id, ``base`` and ``spans`` (arrays of kind, start, end) and ``unopened`` streams.

    ``base`` holds what the text shows as it stands, ``spans`` that and what its
    encoded layers hold. A null text counts as empty and gives empty arrays.
    Compressed layers are read whole, ``max_expanded`` bytes at a time;
    ``unopened`` counts those longer than that which hold no text.
    """
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    kind = docs.schema[id_col].dataType.simpleString()
    spans = "array<struct<kind:string,start:int,end:int>>"

    def row(text: str) -> tuple[list, list, int]:
        named = lambda found: [dict(zip(("kind", "start", "end"), f, strict=True)) for f in found]
        base, found, unopened = find_secrets(text, max_expanded)
        return named(base), named(found), unopened

    return map_rows(
        docs.select(F.col(id_col), F.coalesce(text_col, F.lit(""))), row,
        f"`{id_col}` {kind}, base {spans}, spans {spans}, unopened int",
        ["base", "spans", "unopened"], [pa.list_(item), pa.list_(item), pa.int32()],
    )
