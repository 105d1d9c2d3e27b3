"""Log-probabilities of whole texts under smoothed n-grams.

The model predicts each byte of a text from the bytes before it.  Its n-grams
form a weighted automaton: a state is the run of bytes just read, an arc adds a
log-probability, and where a state has no arc for the next byte, its failure arc
leads to the next shorter state at a price.  The failure arcs of each distinct
state and byte are followed once for the whole corpus, not at every place.

Neither the automaton nor the vocabulary of the plain word model beside it is
ever held in one place, as both grow with the corpus.  Arcs and words above a
fixed share of all places (which bounds their number) are looked up in every
task; the others meet their weights in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.storage import Scratch
from fundlake.llm.words import SPACE, Words, mix, words_of

END = ord("\n")  # ends a text, and fills the places before its start
END_WORD = mix(np.array([0], np.uint64), 9)[0]
DISCOUNT = 0.6
MERGED_AT = 3_000_000
SHORT = 3  # bytes in the runs that every task holds: at most 256^3 of them
WORD, RUN = 0, 1


def _grams(words: Words, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The last ``order`` bytes at every place of every text, packed into a
    number, and how many places each text has.

    White space counts as one blank, A-Z as a-z, and each text has an end.
    """
    data = words.data
    blank = SPACE[data]
    keep = ~blank
    begins = words.start[~np.isin(words.start, words.text)]
    keep[begins - 1] |= blank[begins - 1]  # one blank before each further word
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    low[blank] = 32
    low[low == 0] = 1
    kept = np.concatenate([[0], np.cumsum(keep)])[words.text]
    sizes = np.diff(kept)
    pad = order - 1
    # Each text is laid out as: padding, its bytes, its end.
    out = np.full(int(kept[-1]) + len(sizes) * (pad + 1), END, np.uint64)
    first = kept[:-1] + np.arange(len(sizes)) * (pad + 1) + pad
    places = np.arange(int(kept[-1])) + np.repeat(first - kept[:-1], sizes)
    out[places] = low[keep]
    packed = np.zeros(len(out) - pad, np.uint64)
    for j in range(order):
        packed = (packed << np.uint64(8)) | out[j : len(out) - pad + j]
    real = np.ones(len(packed), bool)
    if pad:
        starts = first[1:] - pad  # the packed runs that end in the padding of a further text
        real[(starts[:, None] - pad + np.arange(pad)).ravel()] = False
    return packed[real], sizes + 1


def follow_arcs(runs: np.ndarray, seen: np.ndarray, chance: np.ndarray, lengths: range) -> np.ndarray:
    """The probability of each run's last byte, given the bytes before it.

    ``runs`` are distinct and packed into numbers, ``seen`` counts them (0 for
    runs that only need a probability), and ``chance`` is the probability under
    the longest context shorter than those of ``lengths``.  By absolute
    discounting, what is spare at a state is spread over the shorter state's
    arcs, so the probabilities at a state sum to one.  A state that was never
    seen passes on to the shorter one for free.
    """
    for n in lengths:
        arcs, arc = np.unique(runs & np.uint64((1 << 8 * n) - 1), return_inverse=True)
        often = np.bincount(arc, seen, len(arcs))
        state = np.unique(arcs >> np.uint64(8), return_inverse=True)[1]
        total = np.maximum(np.bincount(state, often), 1)
        known = np.bincount(state, often) > 0
        spare = np.where(known, DISCOUNT * np.bincount(state, often > 0) / total, 1.0)
        direct = np.maximum(often - DISCOUNT, 0) / total[state]
        chance = direct[arc] + spare[state][arc] * chance
    return chance


def short_arcs(runs: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The probabilities of runs of ``SHORT`` bytes; every byte is possible."""
    last = (runs & np.uint64(255)).astype(int)
    single = 1 + np.bincount(last, seen, 256)
    return follow_arcs(runs, seen, (single / single.sum())[last], range(2, SHORT + 1))


def count_corpus(docs: DataFrame, learn: Column, scratch: Scratch, order: int) -> DataFrame:
    """``(kind, key, seen, places)``: all words to learn from, and all byte runs.

    ``seen`` counts occurrences in the rows of ``learn``, ``places`` in all rows.
    """

    def summed(kind: int, keys: np.ndarray, often: np.ndarray) -> pa.RecordBatch:
        seen = often
        if kind == RUN:  # the lowest bit tells whether to learn from the run
            seen, runs = often * (keys & np.uint64(1)).astype(np.int64), keys >> np.uint64(1)
            first = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
            keys, seen, often = runs[first], np.add.reduceat(seen, first), np.add.reduceat(often, first)
        kinds = np.full(len(keys), kind, np.int32)
        return pa.record_batch([kinds, keys.view(np.int64), seen, often], names=["kind", "key", "seen", "places"])

    def merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        values, at = np.unique(np.concatenate([keys for keys, _ in held]), return_inverse=True)
        return values, np.bincount(at, np.concatenate([often for _, often in held])).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list] = ([], [])
        for batch in batches:
            flags = batch.column(1).to_numpy(zero_copy_only=False)
            for words in words_of(batch.column(0)):
                own = flags[words.row0 : words.row0 + len(words.first) - 1]
                learned = words.hash[np.repeat(own, np.diff(words.first))]
                runs, sizes = _grams(words, order)
                runs = runs << np.uint64(1) | np.repeat(own, sizes).astype(np.uint64)
                for kind, keys in ((WORD, np.concatenate([learned, np.full(own.sum(), END_WORD)])), (RUN, runs)):
                    held[kind].append(np.unique(keys, return_counts=True))
                    if sum(len(keys) for keys, _ in held[kind]) > MERGED_AT:
                        held[kind][:] = [merged(held[kind])]
                        if len(held[kind][0][0]) > MERGED_AT // 2:
                            yield summed(kind, *held[kind].pop())
        for kind in (WORD, RUN):
            if sum(len(keys) for keys, _ in held[kind]):
                yield summed(kind, *merged(held[kind]))

    counted = docs.select("text", F.coalesce(learn, F.lit(False)).alias("learn")).mapInArrow(
        count, "kind int, key bigint, seen bigint, places bigint"
    )
    return scratch.keep(counted.groupBy("kind", "key").agg(F.sum("seen").alias("seen"), F.sum("places").alias("places")))


def weigh_runs(runs: DataFrame, order: int) -> DataFrame:
    """``runs`` (``key, seen, places``) as ``(key, weight, places)``, with the log10 probability of each.

    All runs with the same last bytes before their end are weighed together:
    these hold every state and arc that a run can fall back to, down to the
    short runs that all tasks hold.  One such group has at most
    256^(``order`` - SHORT) runs: 16.8 million for an order of 6.
    """
    short = runs.groupBy(F.col("key").bitwiseAND((1 << 8 * SHORT) - 1).alias("run")).agg(F.sum("seen").alias("seen")).toArrow()
    keys = short["run"].to_numpy().view(np.uint64)
    sort = np.argsort(keys)
    keys = keys[sort]
    shared = runs.sparkSession.sparkContext.broadcast((keys, short_arcs(keys, short["seen"].to_numpy()[sort])))

    def weighed(table: pa.Table) -> pa.RecordBatch:
        keys = table["key"].to_numpy().view(np.uint64)
        short, chance = shared.value
        start = chance[np.searchsorted(short, keys & np.uint64((1 << 8 * SHORT) - 1))]
        chance = follow_arcs(keys, table["seen"].to_numpy(), start, range(SHORT + 1, order + 1))
        return pa.record_batch([table["key"].combine_chunks(), np.log10(chance), table["places"].combine_chunks()], names=["key", "weight", "places"])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, least = [], 0, MERGED_AT // 3
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= least:
                table = pa.Table.from_batches(held)
                state = table["state"].to_numpy()
                whole = int(np.searchsorted(state, state[-1]))  # the last group may go on
                if whole:
                    yield weighed(table.slice(0, whole))
                held, rows = table.slice(whole).to_batches(), rows - whole
                least = max(MERGED_AT // 3, 2 * rows)
        if rows:
            yield weighed(pa.Table.from_batches(held))

    state = F.shiftright("key", 8).bitwiseAND((1 << 8 * SHORT) - 1)
    return runs.select("key", "seen", "places", state.alias("state")).repartition("state").sortWithinPartitions("state").mapInArrow(
        weigh, "key bigint, weight double, places bigint"
    )


def _look_up(
    keys: np.ndarray, text: np.ndarray, n: int, known: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """For each of ``n`` texts: how many of its keys are known, their summed weights, and the other keys."""
    values, weight = known
    hit = np.zeros(len(keys), bool)
    total = np.zeros(n)
    if len(values):
        place = np.minimum(np.searchsorted(values, keys), len(values) - 1)
        hit = values[place] == keys
        total += np.bincount(text[hit], weight[place[hit]], n)
    rest = np.flatnonzero(~hit)
    bounds = np.concatenate([[0], np.cumsum(np.bincount(text[rest], minlength=n))]).astype(np.int32)
    others = keys[rest[np.argsort(text[rest], kind="stable")]].view(np.int64)
    return np.bincount(text[hit], minlength=n), total, pa.ListArray.from_arrays(pa.array(bounds), pa.array(others))


def score_texts(
    docs: DataFrame, learn: Column | str, order: int = 6, least_share: float = 1e-6, least_run_share: float = 2e-7,
) -> DataFrame:
    """The log10 probability of every text of ``docs`` under models of the rows where ``learn`` holds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, unless
    ``learn`` uses them.  Returns ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (those that occur in training), ``train_tokens``, ``base_score``
    (words alone, add-one smoothing) and ``score`` (the automaton, over bytes up
    to the end, with contexts of ``order`` - 1 bytes; ``order`` is 4 to 7).

    All words and byte runs count, however rare.  Those with ``least_share`` of
    all tokens and ``least_run_share`` of all places are looked up directly, the
    others in a join: the shares change the work, not the result.  Null and empty
    texts consist of their end.  Without any text to learn from, the words' score
    is 0 for want of tokens, and all bytes are equally likely.
    """
    learn = F.expr(learn) if isinstance(learn, str) else learn
    scratch = Scratch(docs.sparkSession, "score-texts")
    counted = count_corpus(docs, learn, scratch, order)
    words = counted.filter(F.col("kind") == WORD)
    tokens, distinct = words.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count("*")).first()
    runs = scratch.keep(weigh_runs(counted.filter(F.col("kind") == RUN), order))
    places = runs.agg(F.coalesce(F.sum("places"), F.lit(0))).first()[0]
    weights = words.select("kind", "key", F.log10(F.col("seen") + 1).alias("weight"), (F.col("seen") >= tokens * least_share).alias("direct")).union(
        runs.select(F.lit(RUN), "key", "weight", F.col("places") >= places * least_run_share)
    )

    def direct(kind: int) -> tuple[np.ndarray, np.ndarray]:
        found = weights.filter(F.col("direct") & (F.col("kind") == kind)).select("key", "weight").toArrow()
        keys = found["key"].to_numpy().view(np.uint64)
        sort = np.argsort(keys)
        return keys[sort], found["weight"].to_numpy()[sort]

    shared = docs.sparkSession.sparkContext.broadcast((direct(WORD), direct(RUN)))

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words, known_runs = shared.value
        for batch in batches:
            for words in words_of(batch.column(1)):
                n = len(words.first) - 1
                runs, sizes = _grams(words, order)
                _, score, rare_runs = _look_up(runs, np.repeat(np.arange(n), sizes), n, known_runs)
                text = np.concatenate([np.repeat(np.arange(n), np.diff(words.first)), np.arange(n)])
                hashes = np.concatenate([words.hash, np.full(n, END_WORD)])
                frequent, base, rare_words = _look_up(hashes, text, n, known_words)
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(words.row0, n),
                    "n_tokens": np.diff(words.first).astype(np.int64) + 1,
                    "n_frequent": frequent, "base": base, "score": score, "words": rare_words, "runs": rare_runs,
                })

    scored = scratch.keep(docs.select("doc_id", "text").mapInArrow(
        traverse,
        "doc_id bigint, n_tokens bigint, n_frequent bigint, base double, score double, words array<bigint>, runs array<bigint>",
    ).withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.lit(WORD).alias("kind"), F.explode("words").alias("key")).union(
        scored.select("row", F.lit(RUN), F.explode("runs"))
    )
    of_word = F.col("kind") == WORD
    found = rare.join(weights.filter(~F.col("direct")), ["kind", "key"]).groupBy("row").agg(
        F.count(F.when(of_word, 1)).alias("n_rare"),
        F.sum(F.when(of_word, F.col("weight")).otherwise(0.0)).alias("rare_base"),
        F.sum(F.when(of_word, 0.0).otherwise(F.col("weight"))).alias("rare_score"),
    )
    spread = float(np.log10(max(1, tokens + distinct + 1)))
    return scored.join(found, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * spread).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )
