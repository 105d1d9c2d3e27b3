"""Spelling variants: words that differ from a more frequent word by one letter.

Every word is described by how many letters it has of each of twelve groups.
One inserted, deleted or replaced letter adds at most one to one count and
takes at most one from another.  The counts, one after the other, are the path
of a word in a trie; a depth-first search follows all paths that spend a
surplus and a deficit of at most one each, and the words at their ends are
compared letter by letter.

The trie is cut at a depth where every branch fits into one task.  A word is
sent to its own branch, and as a visitor to the branches near it.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.storage import Scratch

GROUPS = 12  # by code point modulo 12, which keeps the commonest letters apart
MOST = 9  # higher counts of a group are taken as this one
BRANCH_WORDS = 30_000
HELD_WORDS = 200_000  # counted words a task keeps before it passes them on
BLOCK = 1 << 16


def count_words(docs: DataFrame, least_letters: int = 5, slip_one_in: int = 97) -> DataFrame:
    """``(word, n)`` for the runs of letters in all texts, A-Z in lower case.

    So that variants occur at a known rate, one in ``slip_one_in`` of the pairs
    of document and run loses a letter, chosen by a checksum; 0 leaves all as
    they are.  Only results of ``least_letters`` or more letters are counted.
    """
    runs = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def held() -> pa.RecordBatch:
            batch = pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                lowered = (text or "").encode().lower().decode()  # bytes change in A-Z only
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for run, n in Counter(runs.findall(lowered)).items():
                    if slip_one_in:
                        drawn = zlib.crc32(run.encode(), start)
                        if drawn % slip_one_in == 0:
                            at = drawn % len(run)
                            run = run[:at] + run[at + 1 :]
                            if len(run) < least_letters:
                                continue
                    counts[run] += n
                if len(counts) > HELD_WORDS:
                    yield held()
        yield held()

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all words in a row, where each starts, their lengths, and their counts by group.

    Words hold Latin-1 letters only, so a letter is a byte.
    """
    data = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    size = np.fromiter(map(len, words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), size)
    counts = np.bincount(owner * GROUPS + data % GROUPS, minlength=len(words) * GROUPS).reshape(-1, GROUPS)
    return data, np.cumsum(size) - size, size, np.minimum(counts, MOST)


def with_path(words: DataFrame) -> DataFrame:
    """Add ``path``: the counts of the letter groups, a digit each."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = letter_counts(np.array(batch.column(0).to_pylist(), object))[3]
            digits = (counts + ord("0")).astype(np.uint8).view(f"S{GROUPS}").ravel().astype(str)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(digits)], ["word", "n", "path"])

    return words.select("word", "n").mapInArrow(describe, "word string, n bigint, path string")


class Trie:
    """Paths of letter-group counts, searched for all that exceed a given one by a small budget."""

    def __init__(self, counts: np.ndarray):
        order = np.lexsort(counts.T[::-1])
        self.order, counts = order, counts[order]
        node = np.zeros(len(counts), np.int64)
        self.steps = []  # at each depth, the known pairs of node and count in order; their places are the next nodes
        for depth in range(GROUPS):
            step, node = np.unique(node * (MOST + 2) + counts[:, depth], return_inverse=True)
            self.steps.append(step)
        self.first = np.searchsorted(node, np.arange(len(self.steps[-1]) + 1))

    def search(self, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a row of ``counts`` and a word of the trie with the same counts, or with
        one more in a group and then at most one less in a later group."""
        n = len(counts)
        stack = [(0, np.arange(n), np.zeros(n, np.int64), np.zeros(n, np.int8))]
        while stack:
            depth, row, node, spent = stack.pop()
            if len(row) > BLOCK:
                stack += [(depth, *(x[i : i + BLOCK] for x in (row, node, spent))) for i in range(0, len(row), BLOCK)]
            elif depth == GROUPS:
                times = self.first[node + 1] - self.first[node]
                # Many words may share their counts, so the pairs come in blocks too.
                cuts = np.flatnonzero(np.diff(np.cumsum(times) // BLOCK)) + 1
                for row, node, times in zip(*(np.split(x, cuts) for x in (row, node, times))):
                    shift = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    yield np.repeat(row, times), self.order[np.repeat(self.first[node], times) + shift]
            elif len(row):
                # Nothing spent yet allows a surplus, a surplus spent allows a deficit.
                moves = [(slice(None), 0, 0), (spent == 0, 1, 1), (spent == 1, -1, 1)]
                found = []
                for able, change, cost in moves:
                    wanted = counts[row[able], depth] + change
                    step = node[able] * (MOST + 2) + wanted
                    place = np.searchsorted(self.steps[depth], step)
                    known = (wanted >= 0) & (self.steps[depth][np.minimum(place, len(self.steps[depth]) - 1)] == step)
                    found.append((row[able][known], place[known], spent[able][known] + np.int8(cost)))
                stack.append((depth + 1, *map(np.concatenate, zip(*found))))


def one_letter_apart(data: np.ndarray, start: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words ``a`` become the words ``b``, none of them shorter, by one letter inserted or replaced."""
    good = np.zeros(len(a), bool)
    order = np.argsort(size[b], kind="stable")
    sizes = size[b[order]]
    lo = 0
    while lo < len(order):
        # Pairs of similar length, about a million letters at a time.
        width = int(sizes[lo]) + 8
        hi = min(lo + max(1, (1 << 20) // width), int(np.searchsorted(sizes, width, "right")))
        pair, width = order[lo:hi], int(sizes[hi - 1])
        at = np.arange(width)
        left = data[np.minimum(start[a[pair], None] + at, len(data) - 1)]
        right = data[np.minimum(start[b[pair], None] + at, len(data) - 1)]
        inside = at < size[a[pair], None]
        differs = (left != right) & inside
        shifted = np.zeros_like(differs)
        shifted[:, :-1] = (left[:, :-1] != right[:, 1:]) & inside[:, :-1]
        same_size = size[a[pair]] == size[b[pair]]
        until = np.where(differs.any(1), differs.argmax(1), size[a[pair]])  # letters in common at the front
        late = (shifted & (at >= until[:, None])).any(1)
        good[pair] = np.where(same_size, differs.sum(1) == 1, (size[b[pair]] == size[a[pair]] + 1) & ~late)
        lo = hi
    return good


def near_words(words: pd.DataFrame) -> pd.DataFrame:
    """Near words within one branch of the trie: how many each word has, and the most frequent.

    ``words`` has a row for each word of the branch (``home``) and each visitor.
    """
    word, n, home = words["word"].to_numpy(), words["n"].to_numpy(), np.flatnonzero(words["home"])
    order = np.lexsort((word, -n))  # the most frequent first, then in code-point order
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    n_near, best = np.zeros(len(word), np.int64), np.full(len(word), len(word))
    if len(home):
        data, start, size, counts = letter_counts(word)
        for a, b in Trie(counts[home]).search(counts):
            b = home[b]
            # Words with the same counts find each other twice, and themselves.
            once = (a < b) | (counts[a] != counts[b]).any(1)
            a, b = a[once & (abs(size[a] - size[b]) <= 1)], b[once & (abs(size[a] - size[b]) <= 1)]
            a, b = np.where(size[a] <= size[b], a, b), np.where(size[a] <= size[b], b, a)
            apart = one_letter_apart(data, start, size, a, b)
            for one, other in ((a[apart], b[apart]), (b[apart], a[apart])):
                n_near += np.bincount(one, minlength=len(word))
                np.minimum.at(best, one, place[other])
    held = np.flatnonzero(n_near)
    near = order[best[held]]
    return pd.DataFrame({"word": word[held], "n_near": n_near[held], "near": word[near], "near_count": n[near]})


def _changed(path: Column, at: int, by: int) -> Column:
    """The path with one count changed; null if there is no such count."""
    count = F.substring(path, at + 1, 1).cast("int") + by
    changed = F.concat(F.substring(path, 1, at), count.cast("string"), F.substring(path, at + 2, GROUPS))
    return F.when(count.between(0, MOST), changed)


def _branches(words: DataFrame, branch_words: int) -> DataFrame:
    """Every word in its own branch of the trie, and as a visitor in those that it may have near words in."""
    depths = words.select(F.explode(F.sequence(F.lit(1), F.lit(GROUPS))).alias("depth"), "path")
    sizes = depths.groupBy("depth", F.expr("substring(path, 1, depth)").alias("branch")).count()
    fits = sizes.groupBy("depth").agg(F.max("count").alias("most")).filter(F.col("most") <= branch_words)
    depth = fits.agg(F.min("depth")).first()[0] or GROUPS
    own = words.select("word", "n", F.substring("path", 1, depth).alias("branch"))
    more = [_changed(F.col("branch"), i, 1) for i in range(depth)]
    moved = [_changed(more[i], j, -1) for i in range(depth) for j in range(i + 1, depth)]
    visitors = own.select("word", "n", F.explode(F.array(*more, *moved)).alias("branch"))
    visitors = visitors.join(own.select("branch").distinct(), "branch", "left_semi").select("word", "n", "branch")
    return own.withColumn("home", F.lit(True)).unionByName(visitors.withColumn("home", F.lit(False)))


def _follow(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """``(word, root)``: where the chain from each word to its form, and on to that one's form, ends."""
    roots = scratch.keep(forms.select("word", F.col("form").alias("root")))
    while True:
        # Each round doubles the steps taken; a step at least doubles the frequency, so rounds are few.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        longer = scratch.keep(roots.join(further, "root", "left"))
        if not longer.filter("beyond is not null").limit(1).count():
            return roots
        roots = scratch.keep(longer.select("word", F.coalesce("beyond", "root").alias("root")))


def spelling_variants(
    docs: DataFrame, least_letters: int = 5, least_count: int = 3, slip_one_in: int = 97, branch_words: int = BRANCH_WORDS
) -> DataFrame:
    """Group the words of all texts with the more frequent word that they differ from by one letter.

    Returns, for each word of ``least_letters`` letters and ``least_count``
    occurrences or more: ``word, form, root, n, n_near, form_n``.  ``form`` is
    the most frequent of the ``n_near`` near words (ties: the first in
    code-point order) if it occurs at least twice as often, else null; ``root``
    is where following forms ends.  Null and empty texts hold no words; repeated
    rows count each time; other columns are ignored.  For ``slip_one_in`` see
    :func:`count_words`.
    """
    scratch = Scratch(docs.sparkSession, "spelling")
    words = count_words(docs, least_letters, slip_one_in).filter(F.col("n") >= least_count)
    words = scratch.keep(with_path(words))
    near = _branches(words, branch_words).groupBy("branch").applyInPandas(
        near_words, "word string, n_near bigint, near string, near_count bigint"
    )
    near = near.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_count")).alias("minus_n"), "near")).alias("best")
    )
    frequent = -F.col("best.minus_n") >= 2 * F.col("n")
    found = scratch.keep(words.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.minus_n")).alias("form_n"),
    ))
    roots = _follow(found.filter("form is not null"), scratch)
    found = found.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
