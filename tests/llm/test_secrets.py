"""Secrets in plain and encoded form. All credentials here are made up for the tests."""

from __future__ import annotations

import base64
import bz2
import gzip
import lzma
import random
import re
import zlib
from urllib.parse import quote

from tallyspark.llm import secret_scan

SECRET = "password=hunter2abc"


def plain(text: str) -> list[tuple[str, int, int]]:
    """The rules written out: match greedily, then drop what is too short."""
    rules = [
        ("assign", r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]
    found = [(k, *m.span()) for k, rule, fits in rules for m in re.finditer(rule, text) if fits(m)]
    return sorted(found, key=lambda f: (f[1], secret_scan.KINDS.index(f[0]), f[2]))


def test_plain_findings_match_the_rules():
    rng = random.Random(2)
    parts = ["token", "Secret", "api_key", "APIKEY", "passwd", " ", "=", ":", '"', "'", "abc", "0123456789abcdef", "AKIA", "ABCDEFGH12345678", "é", "\n", "K", "ſ"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert secret_scan.find_secrets(text)[0] == plain(text)


def hidden(blob: str) -> tuple:
    text = f"see {blob} there"
    base, spans, _ = secret_scan.find_secrets(text)
    assert set(base) <= set(spans)
    return [(k, text[a:b]) for k, a, b in spans if (k, a, b) not in base]


def test_layers():
    b64 = lambda raw: base64.b64encode(raw).decode()
    once = b64(SECRET.encode())
    assert hidden(once) == [("assign", once)]
    assert hidden(b64(once.encode())) == [("assign", b64(once.encode()))]
    for packed in (gzip.compress(SECRET.encode()), zlib.compress(SECRET.encode()), zlib.compress(gzip.compress(SECRET.encode()))):
        assert hidden(b64(packed)) == [("assign", b64(packed))]
    assert hidden("password%3Dhunter2abc") == [("assign", "password%3Dhunter2abc")]
    assert hidden("password%253Dhunter2abc") == [("assign", "password%253Dhunter2abc")]
    assert hidden("pass\\u0077ord\\u003dhunter2abc") == [("assign", "pass\\u0077ord\\u003dhunter2abc")]
    inner = quote(b64(SECRET.encode()), safe="")
    assert ("assign", inner) in hidden(inner)


def test_wrapped_base64_is_decoded_as_a_whole():
    """Plain and compressed, at the widths of MIME and PEM, between lines that look like base64 themselves."""
    rng = random.Random(9)
    text = " ".join("".join(rng.choices("ghijklmn", k=7)) for _ in range(40))
    for width, end in ((76, "\n"), (64, "\r\n"), (64, "\n  ")):
        for cut in range(30, 60, 3):
            for raw in (f"{text[:cut]} {SECRET} {text}".encode(), gzip.compress(f"{text} {SECRET}".encode())):
                once = base64.b64encode(raw).decode()
                run = end.join(once[i : i + width] for i in range(0, len(once), width))
                for before, after in (("see ", " there"), ("-----BEGIN CERTIFICATE-----\n", "\n-----END"), ("x\n", "\nthere")):
                    whole = before + run + after
                    found = [whole[a:b] for k, a, b in secret_scan.find_secrets(whole)[1] if k == "assign"]
                    assert any(f.startswith(run[:width]) and run.rstrip("=") in f for f in found)


def test_nested_wrapped_base64_stays_cheap():
    for lines in (2, 3, 10):
        text = SECRET * 3
        for _ in range(20):
            text = base64.b64encode(text.encode()).decode()
            width = max(-(-len(text) // lines // 4) * 4, 16)
            text = "\n".join(text[i : i + width] for i in range(0, len(text), width))
        assert len(list(secret_scan.Unwrapper().layers(text))) < 2000
        assert ("assign", 0, len(text)) in secret_scan.find_secrets(text)[1]


def test_layers_reached_in_several_ways_are_opened_once():
    """Each layer can be entered before and after its escapes are replaced, which doubles the ways at every level."""
    text = SECRET
    for _ in range(24):
        text = base64.b64encode(text.encode()).decode() + " %41"
    opened = list(secret_scan.Unwrapper().layers(text))
    assert len(opened) <= 2 * 24 + 2
    assert secret_scan.find_secrets(text)[1] == [("assign", 0, len(text) - 4)]


def test_escapes_that_stand_for_nothing():
    assert secret_scan.find_secrets("&#xD800;") == ([], [], 0)


def test_a_stream_beyond_the_room_is_reported():
    bomb = base64.b64encode(zlib.compress(b"\0" * 10_000_000)).decode()
    assert secret_scan.find_secrets(bomb, max_expanded=1 << 20)[2] == 1


def test_long_streams_are_read_to_the_end():
    """In pieces that cut no secret and no inner layer, with nothing taken from the streams after them."""
    rng = random.Random(10)
    word = lambda: "".join(rng.choices("ghijklmn", k=rng.randint(1, 9)))
    for pack in (gzip.compress, zlib.compress, bz2.compress, lzma.compress, lambda raw: bz2.compress(gzip.compress(raw))):
        for _ in range(20):
            inner = base64.b64encode(f"{word()} {SECRET} {word() * 9}".encode()).decode()
            for secret in (SECRET, "password = 'hunter2abc", inner, "\n".join(inner[i : i + 40] for i in range(0, len(inner), 40))):
                text = " ".join(word() for _ in range(rng.randint(100, 200))) + f" {secret} é " + word()
                blobs = [base64.b64encode(pack(x.encode())).decode() for x in (text, SECRET)]
                whole = " , ".join(blobs)
                found = secret_scan.find_secrets(whole, max_expanded=64)
                assert found[1:] == (secret_scan.find_secrets(whole)[1], 0)
                assert {whole[a:b] for k, a, b in found[1] if k == "assign"} >= set(blobs)


def test_all_members_of_a_stream_are_read():
    for pack in (gzip.compress, bz2.compress, lzma.compress):
        blob = base64.b64encode(pack(b"first ") + pack(SECRET.encode()) + b"\0\0").decode()
        assert hidden(blob) == [("assign", blob)]


def test_payloads_with_unprintable_characters():
    """A byte-order mark, a joined emoji, a soft hyphen, a colour code, a NUL, a bad byte, and UTF-16."""
    b64 = lambda raw: base64.b64encode(raw).decode()
    for odd in ("\ufeff", "👩\u200d🔬", "\u00ad", "\x1b[31m", "\0", None):
        raw = b"\xff\xfe " + SECRET.encode() if odd is None else f"{odd} {SECRET} {odd}".encode()
        for packed in (raw, gzip.compress(raw), bz2.compress(raw), lzma.compress(raw)):
            assert [k for k, _ in hidden(b64(packed))] == ["assign"], (odd, packed)
    for raw in (SECRET.encode("utf-16"), SECRET.encode("utf-16-le"), SECRET.encode("utf-16-be")):
        assert [k for k, _ in hidden(b64(raw))] == [k for k, _ in hidden(b64(gzip.compress(raw)))] == ["assign"]


def test_payloads_that_touch_other_characters():
    rng = random.Random(12)
    for _ in range(40):
        words = "".join(rng.choices("ghijk ", k=rng.randint(0, 9)))
        for raw in (f"{words} {SECRET} {words}".encode(), gzip.compress(SECRET.encode()), bz2.compress(SECRET.encode()), lzma.compress(SECRET.encode())):
            payload = base64.b64encode(raw).decode().rstrip("=")
            for before, after in (("https://h.example/cb/", ""), ("a/", ""), ("id_", ""), ("", "/x"), ("x-", "/yz"), ("ab/cd/e/", "_")):
                text = before + payload + after
                found = [text[a:b] for k, a, b in secret_scan.find_secrets(text)[1] if k == "assign"]
                assert found and all(f in text[max(len(before) - 4, 0) :] for f in found), text


def test_greedy_xz_dictionary_is_reported():
    filters = [{"id": lzma.FILTER_LZMA2, "dict_size": 512 << 20, "mode": lzma.MODE_FAST, "mf": lzma.MF_HC3, "nice_len": 8}]
    header = lzma.compress(SECRET.encode(), filters=[{"id": lzma.FILTER_LZMA2, "dict_size": 4096}])
    small = base64.b64encode(header).decode()
    assert secret_scan.find_secrets(small)[2] == 0
    try:
        blob = base64.b64encode(lzma.compress(SECRET.encode(), filters=filters)).decode()
    except MemoryError:
        return
    assert secret_scan.find_secrets(blob)[2] == 1


def test_odd_rows(docs, no_docs, texts):
    got = {r.doc_id: r for r in secret_scan.secret_spans(docs).collect()}
    assert len(got) == len(texts)
    assert all([tuple(s) for s in got[i].base] == plain(t or "") for i, t in enumerate(texts))
    assert secret_scan.secret_spans(no_docs).count() == 0
