"""Grouping words with the misspellings of them.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Such words have almost the same letters: counted by groups of
letters, one has at most one too many and one too few. Words are arranged as a
trie by these counts, group after group, and two tries are searched together,
depth first, with a budget of one surplus and one deficit. Whole branches drop
out early; only words at the leaves are compared letter by letter.

The first levels of the trie are counts of two large letter groups. They
divide the words among the tasks: a branch meets the few branches within the
budget, and a branch with many words is cut into blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.rows import body
from tallyspark.plans.storage import cut_lineage, run_folder

#: Letters of words, A-Z lower-cased: all of them are one byte in Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
#: Distinct words that a task counts before it hands them on, which bounds its memory.
COUNTED_AT_ONCE = 1 << 17
#: Words of one branch that are searched at once.
BLOCK = 50_000
#: Letters by how often they occur in the languages of the alphabet; those whose counts tell most come first.
_COMMON = "etaoinrshldcumfpgwybvkxjqz"
_TRIE_GROUPS = 20
#: Pairs of branches or words that are looked at together.
_PAIRS = 1 << 15
#: Differences of the two large groups' counts between near words: each unordered pair of branches once.
_STEPS = [(0, 0), (1, 0), (0, 1), (1, -1)]


def _letter_groups() -> tuple[np.ndarray, np.ndarray]:
    """For each Latin-1 letter its large group and its group in the trie."""
    large, small = np.zeros(256, np.int64), np.full(256, _TRIE_GROUPS - 1)
    for i, letter in enumerate(_COMMON):
        large[ord(letter)], small[ord(letter)] = i % 2, min(i, _TRIE_GROUPS - 2)
    large[0xC0:] = np.arange(64) % 2
    return large, small


def word_counts(docs: DataFrame, text_col: str, least_letters: int) -> DataFrame:
    """Words of at least that many letters, in lower case (A-Z only), with their number of occurrences."""
    words = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def listed(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                # Bytes are lower-cased from A to Z only.
                counts.update(words.findall(text.as_py().lower().decode()))
                if len(counts) >= COUNTED_AT_ONCE:
                    yield listed(counts)
                    counts = Counter()
        yield listed(counts)

    return docs.select(body(text_col)).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Trie:
    """Words of one length, arranged by their counts of successive letter groups.

    ``start[d]`` are the first children of the nodes at depth d, ``value[d]``
    the counts that lead to the nodes at depth d + 1. Leaves list their words.
    """

    def __init__(self, letters: np.ndarray) -> None:
        group = _letter_groups()[1][letters]
        counts = np.stack([(group == g).sum(1) for g in range(_TRIE_GROUPS)], 1)
        self.order = np.lexsort(counts.T[::-1])
        counts = counts[self.order]
        new = np.ones(len(counts), bool)
        new[1:] = False
        node, self.start, self.value = np.zeros(len(counts), np.int64), [], []
        for d in range(_TRIE_GROUPS):
            new[1:] |= counts[1:, d] != counts[:-1, d]
            first = np.flatnonzero(new)
            self.value.append(counts[first, d])
            self.start.append(np.searchsorted(node[first], np.arange(node[-1] + 2)))
            node = np.cumsum(new) - 1
        self.start.append(np.searchsorted(node, np.arange(node[-1] + 2)))


def _crossed(a: np.ndarray, b: np.ndarray, start_a: np.ndarray, start_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All children of a[i] with all children of b[i]: i and the two children."""
    n_a, n_b = start_a[a + 1] - start_a[a], start_b[b + 1] - start_b[b]
    n = n_a * n_b
    i = np.repeat(np.arange(len(a)), n)
    at = np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n)
    return i, start_a[a][i] + at // n_b[i], start_b[b][i] + at % n_b[i]


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by exactly one edit; ``b`` has as many letters or one more."""
    length = a.shape[1]
    differs = a != b[:, :length]
    if b.shape[1] == length:
        return differs.sum(1) == 1
    # The equal letters from the front and from the back must cover the shorter word.
    front = np.where(differs.any(1), differs.argmax(1), length)
    shifted = a[:, ::-1] != b[:, :0:-1]
    return front + np.where(shifted.any(1), shifted.argmax(1), length) >= length


def near_pairs(a: np.ndarray, b: np.ndarray, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of near words, as row numbers of two tables of letters; with ``same``, ``a`` is ``b`` and each pair comes once.

    The rows of ``b`` have as many letters as those of ``a``, or one more.
    """
    left = Trie(a)
    right = left if same else Trie(b)
    deficits = 1 if a.shape[1] == b.shape[1] else 0  # an inserted letter leaves no deficit
    zero = np.zeros(1, np.int64)
    open_branches = [(0, zero, zero, zero + 1, zero + deficits)]
    while open_branches:
        depth, u, v, surplus, deficit = open_branches.pop()
        if len(u) > _PAIRS:
            half = len(u) // 2
            open_branches += [(depth, *(x[part] for x in (u, v, surplus, deficit))) for part in (slice(half), slice(half, None))]
            continue
        i, u, v = _crossed(u, v, left.start[depth], right.start[depth])
        if depth == _TRIE_GROUPS:
            if same:
                u, v = u[u < v], v[u < v]
            for start in range(0, len(u), _PAIRS):
                p, q = left.order[u[start : start + _PAIRS]], right.order[v[start : start + _PAIRS]]
                near = _one_edit(a[p], b[q])
                yield p[near], q[near]
            continue
        more = right.value[depth][v] - left.value[depth][u]
        surplus, deficit = surplus[i] - np.maximum(more, 0), deficit[i] + np.minimum(more, 0)
        fits = (surplus >= 0) & (deficit >= 0)
        if same:
            fits &= u <= v  # the mirrored pair of branches holds the same pairs of words
        if fits.any():
            open_branches.append((depth + 1, u[fits], v[fits], surplus[fits], deficit[fits]))


def _search(found: pa.Table) -> pa.Table:
    """Near words within two branches: per word their number, and the most frequent one."""
    found = found.sort_by("word")
    words, n = found["word"].to_pylist(), found["n"].to_numpy()
    indexed, same = found["indexed"].to_numpy(), found["same"][0].as_py()
    letters = lambda at: np.frombuffer("".join(words[i] for i in at).encode("latin-1"), np.uint8).reshape(len(at), -1)
    b = np.flatnonzero(indexed)
    a = b if same else np.flatnonzero(~indexed)
    word, other = [], []
    if len(a) and len(b):
        for p, q in near_pairs(letters(a), letters(b), same):
            word += [a[p], b[q]]
            other += [b[q], a[p]]
    word, other = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (word, other))
    # Words are in code-point order, so of equally frequent ones the smallest comes first.
    order = np.lexsort((other, -n[other], word))
    word, other = word[order], other[order]
    distinct, first, near = np.unique(word, return_index=True, return_counts=True)
    best = other[first]
    columns = {"word": pa.array([words[i] for i in distinct], pa.string()), "n_near": pa.array(near, pa.int64())}
    return pa.table(columns | {"best": pa.array([words[i] for i in best], pa.string()), "best_n": pa.array(n[best], pa.int64())})


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """Per word with near ones: their number n_near, the most frequent of them (``best``) and its count. ``words``: word, n; distinct."""
    large = _letter_groups()[0]
    members = ["".join(chr(c) for c in range(256) if large[c] == g and (chr(c) in _COMMON or c >= 0xC0)) for g in range(2)]
    # Characters of the group are removed; what is missing is its count.
    held = [F.length("word") - F.length(F.translate("word", m, "")) for m in members]
    words = words.select("word", "n", F.array(*held).alias("branch"))
    sizes = words.groupBy("branch").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    sizes = cut_lineage(words.sparkSession, sizes, f"{folder}/branches")
    block = lambda blocks: F.pmod(F.xxhash64("word"), blocks).cast("int")
    steps = F.explode(F.array(*(F.array(*map(F.lit, s)) for s in _STEPS)))
    moved = lambda branch, sign: F.zip_with(branch, "step", lambda x, y: x + sign * y)
    own = words.join(sizes, "branch").withColumn("mine", block(F.col("blocks")))
    # Every block of a branch meets every block of the branches that it may hold near words of.
    index = own.select("word", "n", F.col("branch").alias("at"), "mine", steps.alias("step")).withColumn("branch", moved("at", -1))
    index = index.join(sizes, "branch").select("word", "n", "at", "step", "mine", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("theirs"), F.lit(True).alias("indexed"))
    query = own.select("word", "n", "mine", F.col("branch").alias("from"), steps.alias("step")).withColumn("branch", moved("from", 1))
    query = query.join(sizes, "branch").select(
        "word", "n", F.col("branch").alias("at"), "step", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("mine"), F.col("mine").alias("theirs"), F.lit(False).alias("indexed")
    )
    still = F.forall("step", lambda s: s == 0)
    # Within one branch, the words of a block are there once, and two blocks meet once.
    query = query.filter(~still | (F.col("theirs") < F.col("mine")))
    index = index.filter(~still | (F.col("theirs") <= F.col("mine")))
    both = index.unionByName(query).withColumn("same", still & (F.col("mine") == F.col("theirs")))
    found = both.groupBy("at", "step", "mine", "theirs").applyInArrow(_search, "word string, n_near long, best string, best_n long")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select("word", "n_near", F.col("b.word").alias("best"), (-F.col("b.less")).alias("best_n"))


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """Follows forms to their last: word, root. Each pass doubles the steps; a form is far more frequent than its word, so chains are short."""
    spark = forms.sparkSession
    now = cut_lineage(spark, forms.select("word", F.col("form").alias("root")), f"{folder}/roots0")
    for step in range(1, 64):
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = cut_lineage(spark, now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"{folder}/roots{step}")
        if not now.filter("moved").limit(1).count():
            break
        now = now.drop("moved")
    return now.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Per word: word, form, root, n (occurrences), n_near (near words) and form_n (occurrences of the form).

    Words are maximal runs of Latin letters, A-Z lower-cased, of at least
    ``least_letters`` that occur at least ``least_count`` times in all texts. A
    word's form is the most frequent near word, the smallest of equals, if it
    occurs at least ``ratio`` times as often; else null. The root is where the
    forms lead in the end, or the word itself. Null texts have no words; a
    table without words gives an empty result.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "spelling_variants")
    words = cut_lineage(spark, word_counts(docs, text_col, least_letters).filter(F.col("n") >= least_count), f"{folder}/words")
    near = words.join(near_words(words, folder), "word", "left")
    frequent = F.col("best_n") >= ratio * F.col("n")
    forms = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best")).alias("form"), F.when(frequent, F.col("best_n")).alias("form_n"))
    forms = cut_lineage(spark, forms, f"{folder}/forms")
    roots = _roots(forms.filter("form is not null"), folder)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
