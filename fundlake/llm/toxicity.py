"""Toxicity of whole texts, also where the words are disguised.

Terms that mark toxic documents are learned from labels: whole words and word
beginnings, so that inflected forms count.  Disguised words are restored first
by a noisy channel: each character of a suspicious word stands for itself or
for the letters it imitates, repeated letters may be one or two, spaced-out
letters are joined with word breaks where they fit, and a Viterbi pass through
that lattice finds the most likely words under a character language model.  A text is scored by the terms in
its own and its restored words.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.components import connected_components
from fundlake.llm.storage import Scratch
from fundlake.llm.words import mix, shingles, words_of

# Letters that a character may stand for in disguised words.
IMITATED = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "+": "t", "|": "il", "(": "c", "€": "e", "*": "aeiou",
}
DISGUISE_COST = 1.0
SPACED = re.compile(r"(?<![^\s])(?:[^\W_][ .*_-]){2,}[^\W_](?![^\s.,!?])")
DISGUISED = re.compile(r"[0-9@$!+|(€*]|[^\W\d_][.\-_]+[^\W\d_]|([^\W\d_])\1")
NUMBER = re.compile(r"[$€+(-]*\d[\d.,:/+()%$€!-]*")
SHORTEST, LONGEST = 4, 8
COPY_BANDS, COPY_BAND_ROWS = 10, 3
PUNCTUATION = ".,;:!?\"'()[]{}<>|*#$%&-_=+~`/\\"
TEXTS_AT_ONCE = 1000
REMEMBERED = 300_000  # words a task keeps the terms of


def terms_of(word: str) -> list[str]:
    """The word as a whole and its beginnings, marked by a trailing ``~``."""
    return [word, *(word[:n] + "~" for n in range(SHORTEST, min(len(word), LONGEST) + 1))]


def plain(word: str) -> str:
    """The word in lower case without punctuation around it."""
    return word.strip(PUNCTUATION)


@dataclass
class CharacterModel:
    """Log-probabilities of a letter after the two before it."""

    counts: dict[str, Counter] = field(default_factory=lambda: defaultdict(Counter))
    costs: dict[tuple[str, str], float] = field(default_factory=dict)

    def add(self, words: dict[str, int]) -> None:
        for word, n in words.items():
            text = f"  {word} "
            for i in range(2, len(text)):
                self.counts[text[i - 2 : i]][text[i]] += n
                self.counts[text[i - 1]][text[i]] += n

    def learn(self, words: dict[str, int]) -> CharacterModel:
        self.add(words)
        self.counts = dict(self.counts)
        return self

    def cost(self, before: str, letter: str) -> float:
        if (known := self.costs.get((before, letter))) is not None:
            return known
        if len(self.costs) > 300_000:
            self.costs.clear()
        near = self.counts.get(before[1], {})
        chance = (near.get(letter, 0) + 0.1) / (sum(near.values()) + 10)
        full = self.counts.get(before, {})
        found = -math.log((full.get(letter, 0) + 5 * chance) / (sum(full.values()) + 5))
        self.costs[before, letter] = found
        return found

    def restore(self, word: str, breaks: bool = False) -> str:
        """The most likely word behind a disguised one, by Viterbi over its lattice.

        With ``breaks``, several words may be found, with a blank between them.
        """
        # Each state has its cost and its letters, the last one first, as nested pairs.
        best: dict[str, tuple[float, tuple | None]] = {"  ": (0.0, None)}
        for character, run in groupby(word):
            letters = [(c, 0.0 if c == character else DISGUISE_COST) for c in IMITATED.get(character, "") + character if c.isalpha()]
            if not letters:
                continue  # punctuation inside a word only separates letters
            several = len(list(run)) > 1
            if breaks and best.keys() != {"  "}:
                ended = min(((cost + self.cost(state, " "), text) for state, (cost, text) in best.items()), key=itemgetter(0))
                best["  "] = (ended[0], (" ", ended[1]))
            step: dict[str, tuple[float, tuple | None]] = {}
            for state, (cost, text) in best.items():
                for letter, price in letters:
                    once = state[1] + letter
                    total = cost + price + self.cost(state, letter)
                    options = [(total, once, (letter, text))]
                    if several:
                        options.append((total + self.cost(once, letter), letter * 2, (letter, (letter, text))))
                        if breaks:
                            ended = total + self.cost(once, " ") + self.cost("  ", letter)
                            options.append((ended, " " + letter, (letter, (" ", (letter, text)))))
                    for whole, after, longer in options:
                        if after not in step or whole < step[after][0]:
                            step[after] = (whole, longer)
            best = step
        text = min(((cost + self.cost(state, " "), text) for state, (cost, text) in best.items()), key=itemgetter(0))[1]
        found = []
        while text:
            found.append(text[0])
            text = text[1]
        return "".join(reversed(found))


@dataclass
class ToxicTerms:
    """What ``train`` learned: a weight for each term, and how common toxicity is without any."""

    weights: dict[str, float]
    rest: float
    letters: CharacterModel
    known: dict[str, float] = field(default_factory=dict)

    def weight(self, word: str) -> float:
        """The evidence of one word of a text, restored if it looks disguised."""
        bare = plain(word)
        found = self._known(bare)
        if not found and DISGUISED.search(word) and not NUMBER.fullmatch(word):
            # Symbols at either end are punctuation or stand for letters.
            start = word.find(bare) if bare else 0
            forms = {word, word[start:], word[: start + len(bare)], bare} if bare else {word}
            found = max(self._known(self.letters.restore(form)) for form in forms if DISGUISED.search(form))
        return found

    def _known(self, word: str) -> float:
        return max(self.weights.get(term, 0.0) for term in terms_of(word))

    def score(self, text: str | None) -> float:
        text = (text or "").lower()
        known = self.known
        words = set(text.split())
        if len(known) > 300_000:
            known.clear()
        for word in words.difference(known):
            known[word] = self.weight(word)
        evidence = sum(map(known.__getitem__, words))
        for spaced in SPACED.finditer(text):
            letters = re.sub(r"[ .*_-]", "", spaced[0])
            evidence += sum(map(self._known, set(self.letters.restore(letters, breaks=True).split())))
        return 1 - (1 - self.rest) * math.exp(-evidence)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id``, ``number`` and the bands of the MinHash of the text's word triples."""
    for batch in batches:
        for words in words_of(batch.column(2)):
            triples = [shingles(words.hash[own], 3) for _, own in words.rows()]
            sizes = np.array([len(t) for t in triples])
            lowest = np.zeros((len(triples), COPY_BANDS * COPY_BAND_ROWS), np.uint64)
            if sizes.any():
                joined, starts = np.concatenate(triples), (np.cumsum(sizes) - sizes)[sizes > 0]
                for i in range(lowest.shape[1]):
                    lowest[sizes > 0, i] = np.minimum.reduceat(mix(joined, 10 + i), starts)
            bands = shingles(lowest.reshape(-1), COPY_BAND_ROWS)[::COPY_BAND_ROWS].view(np.int64)
            ends = np.arange(len(triples) + 1, dtype=np.int32) * COPY_BANDS
            own = batch.slice(words.row0, len(triples))
            yield pa.record_batch([*own.columns[:2], pa.ListArray.from_arrays(ends, bands)], names=["doc_id", "number", "bands"])


def _without_near_copies(signed: DataFrame, scratch: Scratch) -> DataFrame:
    """``signed`` (``number``, ``toxic``, ``bands``) with one text of each group of near copies with the same label.

    Texts that agree in a band are near copies, and so are those that a chain of such pairs connects.
    """
    signed = signed.withColumn("node", F.xxhash64("number", "toxic"))
    held = signed.select("node", "toxic", F.posexplode("bands")).select("node", F.xxhash64("toxic", "pos", "col").alias("band"))
    first = held.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("last")).filter("last > b")
    links = held.join(first.select("band", "b"), "band").select(F.col("node").alias("a"), "b")
    others = connected_components(links, scratch).filter("node <> component").select("node")
    return signed.join(others, "node", "left_anti")


def labelled_texts(docs: DataFrame, labels: DataFrame, sample: int | None = None, near_copies: bool = True) -> DataFrame:
    """``text`` and ``toxic`` of all labelled rows, each text once for each label
    (rows repeated with their ``doc_id`` stay).

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic`` (0 or 1); rows with a null in these are left out.  With ``sample``,
    about so many rows are drawn by a hash of their text.  Without ``near_copies``,
    one text stands for each group of near copies, and no row is repeated.
    Hashes meet the labels first, so each text moves once at most.
    """
    scratch = Scratch(docs.sparkSession, "labelled-texts")
    numbered = docs.select("doc_id", F.xxhash64("text").alias("number"), "text").dropna()
    marks = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    if near_copies:
        known = scratch.keep(numbered.select("doc_id", "number").join(marks, "doc_id"))
    else:
        signed = numbered.mapInArrow(_sign, "doc_id bigint, number bigint, bands array<bigint>")
        known = _without_near_copies(scratch.keep(signed.join(marks, "doc_id")), scratch)
    if sample is not None:
        share = min(1.0, sample / max(1, known.count()))
        known = known.filter(F.pmod("number", F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    chosen = scratch.keep(known.groupBy("toxic", "number").agg(F.min("doc_id").alias("doc_id")))
    texts = scratch.keep(numbered.join(chosen, ["doc_id", "number"]).select("text", "toxic"))
    if not near_copies and texts.count() > chosen.count():
        texts = scratch.keep(texts.distinct())
    return texts


class _TermsOf(dict):
    """The ``wanted`` terms of each word met so far."""

    def __init__(self, wanted: frozenset[str]):
        self.wanted = wanted

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) > REMEMBERED:
            self.clear()
        bare = plain(word)
        found = self[word] = tuple(self.wanted.intersection(terms_of(bare))) if bare else ()
        return found


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts with each label hold a term; the term ``""`` counts the texts.

    The same terms as those of ``terms_of``, made once for each word of some texts.
    """
    none = pa.scalar(None, pa.string())
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            own = [set(text.lower().split()) for text in part.column(0).to_pylist()]
            toxic = part.column(1).to_numpy() == 1
            words = pc.utf8_trim(pa.array(list(chain.from_iterable(own)), pa.string()), PUNCTUATION).dictionary_encode()
            known, size = words.dictionary, pc.utf8_length(words.dictionary)
            forms = [pc.if_else(pc.greater(size, 0), known, none)]
            for n in range(SHORTEST, LONGEST + 1):
                start = pc.binary_join_element_wise(pc.utf8_slice_codeunits(known, 0, n), "~", "")
                forms.append(pc.if_else(pc.greater_equal(size, n), start, none))
            terms = pa.concat_arrays(forms).dictionary_encode()
            count = len(terms.dictionary)
            codes = terms.indices.cast(pa.int64()).fill_null(-1).to_numpy().reshape(len(forms), -1)[:, words.indices.to_numpy()]
            text = np.repeat(np.arange(len(own)), [len(w) for w in own])
            held = np.sort((codes + text * count)[codes >= 0])
            held = held[np.diff(held, prepend=-1) > 0]  # each term once for each text
            text = np.repeat(np.arange(len(own)), np.diff(np.searchsorted(held, np.arange(len(own) + 1) * count)))
            term = held - text * count
            in_toxic = np.bincount(term[toxic[text]], minlength=count)
            in_clean = np.bincount(term, minlength=count) - in_toxic
            columns = [np.r_[in_clean, (~toxic).sum()], np.r_[in_toxic, toxic.sum()]]
            names = pa.concat_arrays([terms.dictionary, pa.array([""])])
            yield pa.record_batch([names, *(pa.array(c, pa.int64()) for c in columns)], names=["term", "in_clean", "in_toxic"])


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of a character model of words (``term``, ``seen``), one row each."""
    model = CharacterModel()
    for batch in batches:
        model.add(dict(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())))
    rows = [(before, letter, n) for before, after in model.counts.items() for letter, n in after.items()]
    columns = list(zip(*rows)) or [(), (), ()]
    types = [pa.string(), pa.string(), pa.int64()]
    yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["before", "letter", "n"])


def train(docs: DataFrame, labels: DataFrame | None = None, fewest: int = 3) -> ToxicTerms:
    """Learn terms and letters from all rows with a ``text`` and a label.

    The label ``toxic`` (0 or 1) is a column of ``docs`` or, found by ``doc_id``,
    of ``labels``; rows with a null are left out.  Near copies count once.  A term
    needs ``fewest`` different surroundings in toxic texts, so that a passage
    pasted into several texts does not make its words toxic.  The driver gets the
    toxic terms and the counts of letters, never the other words.
    """
    if labels is None:
        docs = docs.select(F.xxhash64("text", "toxic").alias("doc_id"), "text", "toxic")
        labels = docs.select("doc_id", "toxic").distinct()
    scratch = Scratch(docs.sparkSession, "toxic-terms")
    texts = labelled_texts(docs, labels, near_copies=False)
    counted = texts.mapInArrow(_count_terms, "term string, in_clean bigint, in_toxic bigint").groupBy("term").agg(
        F.sum("in_clean").alias("in_clean"), F.sum("in_toxic").alias("in_toxic")
    )
    counted = scratch.keep(counted)
    clean, bad = next(((r["in_clean"], r["in_toxic"]) for r in counted.filter("term = ''").collect()), (0, 0))

    # Different surroundings can only lower a term's share of toxic texts, so few terms need them counted.
    likely = counted.filter("term <> '' and in_toxic > 0.6D * (in_toxic + in_clean + 1)").filter(
        F.col("in_toxic") * (clean + 1) > F.col("in_clean") * 20 * (bad + 1)
    )
    seen = {r["term"]: (r["in_clean"], r["in_toxic"]) for r in likely.toLocalIterator()}
    shared = docs.sparkSession.sparkContext.broadcast(frozenset(seen))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = _TermsOf(shared.value)
        for batch in batches:
            found = set()
            for text in batch.column(0).to_pylist():
                words = ["", *text.lower().split(), ""]
                for i in range(1, len(words) - 1):
                    if own := terms[words[i]]:
                        before, after = plain(words[i - 1]), plain(words[i + 1])
                        found.update((term, before, after) for term in own)
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.record_batch([pa.array(c, pa.string()) for c in columns], names=["term", "before", "after"])

    toxic = texts.filter("toxic = 1").select("text").mapInArrow(surroundings, "term string, before string, after string")
    places = toxic.groupBy("term").agg(
        F.least(F.countDistinct("before"), F.countDistinct("after")).alias("places")
    ).filter(F.col("places") >= fewest)
    weights = {}
    for r in places.toLocalIterator():
        in_clean, in_toxic = seen[r["term"]]
        # The share of toxic texts among those with the term, were pasted passages counted once.
        certain = min(in_toxic, r["places"])
        precision = certain / (certain + in_clean + 1)
        if precision > 0.6:
            weights[r["term"]] = -math.log(1 - precision)

    words = counted.filter(F.col("term").rlike(r"^\p{L}+$")).select("term", (F.col("in_clean") + F.col("in_toxic")).alias("seen"))
    letters = words.filter(F.col("seen") >= fewest).mapInArrow(_count_letters, "before string, letter string, n bigint")
    model = CharacterModel()
    for r in letters.groupBy("before", "letter").agg(F.sum("n").alias("n")).toLocalIterator():
        model.counts[r["before"]][r["letter"]] += r["n"]
    # Toxic words are what a disguise is for, so they count as more frequent than they are.
    more = max(50, (clean + bad) // 800)
    model.learn(Counter({term: more for term in weights if term.isalpha()}))
    return ToxicTerms(weights, min(0.2, bad / (clean + bad + 20) / 2), model)


def score(docs: DataFrame, terms: ToxicTerms) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null and
    empty texts get the score of texts without any known term.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = [model.score(text.as_py()) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rate, "doc_id bigint, score double")
