"""Repeated passages against a count of every string of the given length."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from tallyspark.llm import repeated_text
from tallyspark.llm.queries import repeated_text_digests


def plain_spans(texts: list[str | None], length: int) -> list[list[tuple[int, int]]]:
    bodies = [(t or "").encode() for t in texts]
    counts = Counter(b[i : i + length] for b in bodies for i in range(len(b) - length + 1))
    return [repeated_text.merged_spans((i, i + length) for i in range(len(b) - length + 1) if counts[b[i : i + length]] > 1) for b in bodies]


@pytest.fixture(scope="module")
def passages() -> list[str | None]:
    """Made-up texts that share passages of many lengths, with small changes, at edges and within one text."""
    rng = random.Random(8)
    plain = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    shared = [plain(n) for n in (150, 198, 199, 200, 201, 230, 420, 900)]
    made: list[str | None] = [None, "", "short", plain(199), plain(200), "x" * 700, "ab" * 300, plain(150) * 4]
    for passage in shared:
        made += [passage, plain(30) + passage, passage + plain(90), plain(rng.randint(1, 300)) + passage + plain(rng.randint(1, 300))]
        at = rng.randrange(len(passage))
        made.append(plain(5) + passage[:at] + "#" + passage[at + 1 :] + plain(7))
    made += [shared[-1][k : k + 333] + plain(20) for k in (0, 7, 111, 300, 500)]
    made += [plain(500) for _ in range(20)] + [plain(40) + shared[5] + shared[6][:210] for _ in range(12)]
    return made + made[40:46]


@pytest.mark.parametrize(("length", "crowd", "merged"), [(200, 40_000, 40_000), (200, 3, 9), (50, 5, 200)])
def test_spans_equal_count_of_all_strings(spark, passages, monkeypatch, length, crowd, merged):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    monkeypatch.setattr(repeated_text, "MERGED_AT_ONCE", merged)
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(passages)], "doc_id long, text string, key string, start int").repartition(5)
    found = {r.doc_id: r for r in repeated_text.remove_repeats(docs, length=length).collect()}
    assert len(found) == len(passages)
    for i, (text, spans) in enumerate(zip(passages, plain_spans(passages, length), strict=True)):
        assert [tuple(s) for s in found[i].spans] == spans, (i, text)
        body = (text or "").encode()
        assert bytes(found[i].kept) == b"".join(body[j : j + 1] for j in range(len(body)) if not any(a <= j < b for a, b in spans))


def test_runs_merge_in_order():
    rng = random.Random(2)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 30))) for _ in range(7)]
    coded = [repeated_text.front_code(r) if r else ([], [], b"") for r in runs]
    at, merged, shared = [0] * len(runs), [], []
    for run, same in repeated_text.merge_runs([repeated_text.decode(*c) for c in coded]):
        merged.append(runs[run][at[run]])
        shared.append(same)
        at[run] += 1
    assert merged == sorted(s for r in runs for s in r)
    assert shared == [0, *map(repeated_text.shared_bytes, merged, merged[1:])]


def test_query_columns(spark, passages, tmp_path):
    spark.createDataFrame(list(enumerate(passages)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in repeated_text_digests(spark, str(tmp_path)).collect()}
    for i, (text, spans) in enumerate(zip(passages, plain_spans(passages, 200), strict=True)):
        body = (text or "").encode()
        kept = b"".join(body[a:b] for a, b in zip([0, *(e for _, e in spans)], [*(s for s, _ in spans), len(body)], strict=True))
        assert tuple(found[i])[1:] == (len(body), len(body) - len(kept), len(spans), hashlib.sha256(kept).hexdigest())


def test_no_texts(spark, no_docs):
    assert repeated_text.remove_repeats(no_docs).count() == 0
