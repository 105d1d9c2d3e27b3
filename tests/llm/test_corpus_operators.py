"""Corpus operators against brute force, exact round trips and hand-made rows.

All texts, names, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import functools
import os
import random
import re
import time
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundlake.llm import jaccard, language, multiset, packing, passages, pii, scoring, subwords, toxicity, vectors
from fundlake.llm.components import connected_components
from fundlake.llm.storage import Scratch

DOCS = "doc_id bigint, text string, lang string, row string, node bigint"  # extra columns named like inner ones


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_words(n: int, seed: int, syllables: str = "ka lo mi tu re sa no vi du pe") -> list[str]:
    draw = random.Random(seed)
    parts = syllables.split()
    return ["".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(n)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None, "x", 7) for i, t in rows], DOCS).repartition(3)


@pytest.fixture(scope="module")
def odd_docs():
    """Copies, edited copies, nulls, repeated ids, one very long text and one long word."""
    base = made_up_words(120, 1)
    rows = [(1, " ".join(base)), (2, " ".join(base)), (2, "  ".join(base).upper()), (None, " ".join(base))]
    for i in range(3, 40):
        draw = random.Random(i)
        edited = list(base)
        for _ in range(draw.randint(1, 12)):
            edited[draw.randrange(len(edited))] = "new" + str(draw.randrange(1000))
        rows.append((i, " ".join(edited)))
    rows += [(i, " ".join(made_up_words(60, i))) for i in range(40, 60)]
    rows += [(60, None), (61, ""), (62, " \n\t "), (63, "one two"), (64, "One  two"), (65, "x" * 50_000)]
    rows += [(66, " ".join(made_up_words(30_000, 66))), (67, "日本語   é 1 2"), (68, "... 12 !")]
    return rows


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (5, 5), (None, 3)], "a bigint, b bigint")
    found = dict(connected_components(links, Scratch(spark, "test")).collect())
    assert found == {**dict.fromkeys(range(301), 0), 900: 900, 901: 900}


def shingle_set(text, k=4):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def test_similar_documents_match_all_pairs(spark, odd_docs):
    sets = [shingle_set(t) for _, t in odd_docs]
    label = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = label[b], label[a]
            label = [new if x == old else x for x in label]
    lowest = {x: min((i for (i, _), y in zip(odd_docs, label) if x == y and i is not None), default=None) for x in label}
    expected = [(i, len(s), lowest[x]) for (i, _), s, x in zip(odd_docs, sets, label)]
    found = [tuple(r) for r in jaccard.similar_documents(frame(spark, odd_docs)).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_similar_documents_leave_few_tables_behind(spark, odd_docs, monkeypatch):
    made = []
    monkeypatch.setattr(jaccard, "Scratch", lambda *of: made.append(Scratch(*of)) or made[-1])
    jaccard.similar_documents(frame(spark, odd_docs)).count()
    assert len(made) == 1 and len(made[0].paths) <= 6


def test_one_document_of_each_component_stays(spark, odd_docs):
    kept = jaccard.one_of_each(frame(spark, odd_docs), words=4, percent=85)
    classes = jaccard.similar_documents(frame(spark, odd_docs).withColumn("doc_id", F.xxhash64("doc_id", "text")))
    assert kept.columns == ["doc_id", "text", "lang", "row", "node"]
    assert kept.count() == classes.select("component_id").distinct().count()


def test_packing_keeps_all_tokens_without_gaps(spark, odd_docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    odd_docs = odd_docs + [(77, "a <|endoftext|>b  <|endoftext|> c <|endoftext"), (78, "<|endoftext|>")]
    found = packing.pack(frame(spark, odd_docs), tokenizer_file("byte_bpe_50k.tiktoken"), capacity=64).collect()
    expected = []
    for doc_id, text in odd_docs:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        starts = [0, *range(len(ids) % 64 or 64, len(ids), 64)]
        for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            expected.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
    assert sorted([tuple(r)[:5] for r in found], key=repr) == sorted(expected, key=repr)
    sequences: dict[int, list] = {}
    for r in found:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == list(np.cumsum([0] + [p[1] for p in places])[:-1])
        assert sum(p[1] for p in places) <= 64


def test_best_fit_plan_fills_sequences():
    plan = packing.best_fit_plan({6: 3, 4: 5, 3: 2}, 10)
    rooms: dict[int, int] = {}
    for length, first, last, sequence, offset in plan:
        for k in range(last - first + 1):
            assert rooms.get(sequence + k, 0) == offset
            rooms[sequence + k] = offset + length
    assert sum(rooms.values()) == 44 and len(rooms) == 5 and max(rooms.values()) <= 10


def test_repeated_passage_stays_in_its_first_document_only(spark):
    passage = " ".join(made_up_words(70, 5))
    own = {i: made_up_words(90, 100 + i) for i in range(1, 8)}
    short = " ".join(made_up_words(30, 6))
    rows = [(i, " ".join([*w[:40], passage, *w[40:]])) for i, w in own.items() if i < 6]
    rows += [(6, " ".join([*own[6], short])), (7, " ".join([short, *own[7]])), (8, None), (9, "")]
    found = {r["doc_id"]: r for r in passages.without_repeats(frame(spark, rows)).collect()}
    assert len(found) == len(rows)
    assert passage in found[1]["text"] and found[1]["removed_bytes"] == 0
    for i in range(2, 6):
        assert found[i]["text"] == " ".join(own[i]) and found[i]["source_ids"] == [1]
    for i in (6, 7, 8, 9):
        assert found[i]["text"] == dict(rows)[i]


def test_passages_are_found_behind_a_first_document_with_a_part_of_them(spark):
    passage = made_up_words(60, 7)
    own = {i: made_up_words(80, 200 + i) for i in range(1, 12)}
    rows = [(i, " ".join([*own[i], *passage[8:52], *own[i]])) for i in range(1, 6)]  # 44 words alone are no repeat
    rows += [(i, " ".join([*own[i], *passage, *own[i]])) for i in (6, 7, 8)]
    # Each copies the one before with one more word changed, so the last is not similar to the first.
    chain = made_up_words(50, 8)
    for i, place in ((9, 12), (10, 25), (11, 37)):
        rows.append((i, " ".join([*own[i], *chain, *own[i]])))
        chain = [*chain[:place], f"changed{i}", *chain[place + 1 :]]
    found = {r["doc_id"]: r for r in passages.without_repeats(frame(spark, rows)).collect()}
    for i in (1, 2, 3, 4, 5, 6, 9):
        assert found[i]["text"] == dict(rows)[i]
    for i, source in ((7, 6), (8, 6), (10, 9), (11, 9)):
        assert found[i]["text"] == " ".join(own[i] * 2) and found[i]["source_ids"] == [source]


def test_removed_copies_are_linked_without_meeting_every_passage(spark):
    # Forty passages of row 50 overlap, and forty later rows have copies in them; row 99 has one outside.
    passage = [(50, i, i, 100 + i, 500, i) for i in range(40)]
    copies = [(60 + i, 50, 0, 80, 40 + i, 100 + i) for i in range(39)] + [(99, 50, 0, 80, 300, 200)]
    found = spark.createDataFrame(passage + copies, "row bigint, source bigint, start bigint, end bigint, at bigint, node bigint")
    links = passages._links(found).collect()
    assert len(links) <= len(passage) + len(copies)
    assert {r["a"] for r in links} == {*range(40), *range(100, 139)} and len({r["b"] for r in links}) == 1
    assert {r["a"] for r in links if r["again"]} == set(range(100, 139))


def test_edited_passages_always_have_a_band_in_common():
    draw = np.random.default_rng(4)
    similar = met = 0
    for _ in range(2000):
        size = int(draw.integers(50, 101))
        text = draw.integers(0, 1 << 63, size, np.uint64)
        edited = text.copy()
        edited[draw.integers(0, size, draw.integers(1, 4))] += np.uint64(1)
        around = draw.integers(0, 1 << 63, (4, 60), np.uint64)
        one, two = np.concatenate([around[0], text, around[1]]), np.concatenate([around[2], edited, around[3]])
        if passages._repeated(passages._shared(two, one)[0], 50, 0.8):
            similar += 1
            met += bool(np.isin(passages._bands(one, 50)[0], passages._bands(two, 50)[0]).any())
    assert similar > 500 and met == similar


def test_personal_data_spans_and_mask(spark):
    secret = "password=" + "3f9a" * 5
    rows = [
        (1, "é mail ana.b+c@mail.example.org, ip 10.0.255.1 and 10.0.256.1"),
        (2, "card 4111 1111 1111 1111 not 4111 1111 1111 1112, call +1 (555) 010-2030"),
        (3, "nothing here, version 1.2.3 of 2021"), (4, None), (5, ""), (6, secret), (6, secret),
    ]
    found = pii.span_report(pii.find_personal_data(frame(spark, rows))).collect()
    by_id = {r["doc_id"]: r for r in found}
    assert len(found) == len(rows)

    def place(row: int, kind: str, part: str) -> str:
        start = rows[row][1].index(part)
        return f"{kind}:{start}:{start + len(part)}"

    both = f"{place(0, 'email', 'ana.b+c@mail.example.org')},{place(0, 'ip', '10.0.255.1')}"
    assert by_id[1]["spans"] == both and (by_id[1]["n_email"], by_id[1]["n_ip"]) == (1, 1)
    assert by_id[2]["spans"] == f"{place(1, 'card', '4111 1111 1111 1111')},{place(1, 'phone', '+1 (555) 010-2030')}"
    assert by_id[3]["spans"] == by_id[4]["spans"] == by_id[5]["spans"] == ""
    masked = {r["doc_id"]: r["text"] for r in pii.mask(frame(spark, rows)).collect()}
    assert masked[1] == "é mail <EMAIL>, ip <IP> and 10.0.256.1"
    assert masked[3] == rows[2][1] and masked[4] is None


def test_personal_data_places_equal_the_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    spelled = re.compile(r"\b[\w.+-]+ ?[\[(]at[\])] ?[\w-]+(?: ?[\[(]dot[\])] ?[\w-]+)+", re.I)
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    card = re.compile(r"[0-9]([\x20-]?[0-9])+")
    draw = random.Random(4)
    parts = ["a", "B", "7", "12", "é", ".", ".", "@", "@", "-", "_", "+", " ", "(at)", "[AT]", " (dot) ", "[dot]", "\n"]
    matched = 0
    for _ in range(30_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 25)))
        for pattern, found in (
            (email, pii._addresses(text)), (spelled, pii._spelled_addresses(text)),
            (ip, (m.span() for m in pii.IP.finditer(text))), (card, (m.span() for m in pii.CARD.finditer(text))),
        ):
            expected = [m.span() for m in pattern.finditer(text)]
            assert list(found) == expected, text
            matched += len(expected)
    assert matched > 10_000


@pytest.mark.parametrize("unit", ["a", "7", "a.", "@a", "a@", "1.", "+1 ", "a (at) ", "A7b/", "a@b.c ", "@a.b ", "(at)a(dot)b ", "1 ", "555-010-2030 x@y.z "])
def test_personal_data_of_long_texts_takes_linear_time(unit):
    text = unit * (1_000_000 // len(unit)) + "@ at"
    began = time.process_time()
    pii._candidates(text)
    assert time.process_time() - began < 5


def test_labeler_reliability_finds_the_noisy_labeler():
    draw = np.random.default_rng(1)
    truth = draw.random(5000) < 0.3
    votes = np.stack([np.where(draw.random(5000) < p, truth, ~truth) * 2 - 1 for p in (0.95, 0.9, 0.9, 0.55)], axis=1)
    patterns, seen = np.unique(votes, axis=0, return_counts=True)
    _, table = pii.labeler_reliability(patterns, seen.astype(float))
    right = table[1, :, 2]
    assert right[0] > 0.9 and right[1] > 0.85 and right[3] < 0.65


def test_near_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(30, 24))
    points = np.repeat(centres, 5, axis=0) + draw.normal(scale=0.12, size=(150, 24))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(points)]
    rows += [(500, rows[0][1]), (501, [2 * x for x in rows[0][1]]), (502, None), (503, [0.0] * 24), (504, [])]
    rows += [(505, [float("nan")] * 24), (506, [1.0] * 23 + [None]), (507, [1.0, 2.0])]
    unit = np.array([v for i, v in rows if i < 502])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = {r["vec_id"]: r for r in vectors.near_vectors(
        spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<double>, node int")
    ).collect()}
    assert len(found) == len(rows)
    counted = np.array([found[i]["n_links"] for i, _ in rows if i < 502])
    assert (counted <= links).all() and counted.sum() >= 0.95 * links.sum()
    assert found[501]["component_id"] == 0 and not found[501]["kept"]
    for i in range(502, 508):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)


class PlainBackoff:
    """Byte n-grams with absolute discounting, one dictionary look-up at a time."""

    def __init__(self, texts, order):
        self.order, self.seen, self.total, self.kinds = order, {}, {}, {}
        for text in texts:
            for run in self.runs(text):
                for n in range(1, order + 1):
                    arc, state = run[-n:], run[-n:-1]
                    self.kinds[state] = self.kinds.get(state, 0) + (arc not in self.seen)
                    self.seen[arc] = self.seen.get(arc, 0) + 1
                    self.total[state] = self.total.get(state, 0) + 1

    def runs(self, text):
        words = b" ".join((text or "").encode().lower().split())
        blanks = b" " if text and text[0].isspace() and words else b"", b" " if text and text[-1].isspace() and words else b""
        data = b"\n" * (self.order - 1) + blanks[0] + words + b"\n"
        return [data[i : i + self.order] for i in range(len(data) - self.order + 1)]

    @functools.cache
    def chance(self, run):
        state = run[:-1]
        if not state:
            return (self.seen.get(run, 0) + 1) / (self.total.get(b"", 0) + 256)
        if state not in self.total:
            return self.chance(run[1:])
        spare = scoring.DISCOUNT * self.kinds[state]
        return (max(self.seen.get(run, 0) - scoring.DISCOUNT, 0) + spare * self.chance(run[1:])) / self.total[state]

    def score(self, text):
        return sum(np.log10(self.chance(run)) for run in self.runs(text))


def test_word_and_byte_scores_match_plain_counting(spark, odd_docs):
    docs = frame(spark, odd_docs)
    found = scoring.score_texts(docs, "doc_id < 30", least_share=0.01, least_run_share=0.001).collect()
    tokens = [[*(t or "").encode().lower().split(), None] for _, t in odd_docs]
    seen: dict = {}
    for (i, _), own in zip(odd_docs, tokens):
        if i is not None and i < 30:
            for w in own:
                seen[w] = seen.get(w, 0) + 1
    total = sum(seen.values())
    expected = [
        (i, len(own), sum(w in seen for w in own), total,
         round(sum(np.log10((seen.get(w, 0) + 1) / (total + len(seen) + 1)) for w in own), 6))
        for (i, _), own in zip(odd_docs, tokens)
    ]
    got = [(*tuple(r)[:4], round(r["base_score"], 6)) for r in found]
    assert sorted(got, key=repr) == sorted(expected, key=repr)

    model = PlainBackoff([t for i, t in odd_docs if i is not None and i < 30], 6)
    expected = [(i, round(model.score(t), 4)) for i, t in odd_docs]
    assert sorted([(r["doc_id"], round(r["score"], 4)) for r in found], key=repr) == sorted(expected, key=repr)
    assert sum(model.chance(b"kalom" + bytes([b])) for b in range(256)) == pytest.approx(1)


def test_labelled_texts_are_those_of_a_plain_join(spark, odd_docs):
    marks = [(i, i % 2) for i in range(0, 70, 3)] + [(1, None), (None, 1), (2, 0), (2, 0), (900, 1)]
    labels = spark.createDataFrame([(*m, "x") for m in marks], "doc_id bigint, toxic int, text string")
    expected = {(t, toxic) for i, t in odd_docs for j, toxic in marks if None not in (i, t, toxic) and i == j}
    found = [tuple(r) for r in toxicity.labelled_texts(frame(spark, odd_docs), labels).collect()]
    assert set(found) == expected and len(found) == len(expected)
    few = toxicity.labelled_texts(frame(spark, odd_docs), labels, sample=8).collect()
    assert {tuple(r) for r in few} < expected
    assert toxicity.labelled_texts(frame(spark, odd_docs), labels.limit(0)).count() == 0


def test_pieces_equal_the_library_and_decode(spark, odd_docs):
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = subwords.decode(subwords.encode(frame(spark, odd_docs), model), model).collect()
    expected = [(i, library.encode(t or ""), t or "") for i, t in odd_docs]
    assert sorted([tuple(r) for r in found], key=repr) == sorted(expected, key=repr)


def test_new_words_reuse_the_pieces_of_known_beginnings(monkeypatch):
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    words = made_up_words(20_000, 9, "ing tion ka 日 é lo st 🙂 er th ae 12 X -") + ["ab日" * n for n in range(1, 60)]
    tried, follows = [], subwords.PieceTransducer._may_follow
    monkeypatch.setattr(subwords.PieceTransducer, "_may_follow", lambda *pair: tried.append(1) or follows(*pair))
    transducer = subwords.PieceTransducer(model)
    ids = transducer.encode(" ".join(words))
    assert np.frombuffer(ids, np.int32).tolist() == library.encode(" ".join(words))
    assert len(tried) < sum(map(len, set(words))) / 2


def test_fingerprints_add_up_and_tell_texts_apart(spark, odd_docs):
    rows = {r["doc_id"]: r["v"] for r in multiset.with_lanes(
        frame(spark, [(1, "One.\nTwo.\n"), (2, "Two.\nOne.\n"), (3, "One.\n"), (4, "Two.\n"), (5, None)]), "text", "v"
    ).collect()}
    assert rows[1] == rows[2] == [a + b for a, b in zip(rows[3], rows[4])]
    assert set(rows[5]) == {0}

    found = multiset.compare_edited(frame(spark, odd_docs)).collect()
    assert len(found) == len(odd_docs)
    prints = {(t or ""): set() for _, t in odd_docs}
    sizes = {i: (t or "") for i, t in odd_docs}
    for r in found:
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
        if r["doc_id"] not in (None, 2):
            prints[sizes[r["doc_id"]]].add(r["fingerprint"])
    single = [p for p in prints.values() if p]
    assert all(len(p) == 1 for p in single) and len(set().union(*single)) == len(single)


def test_signs_are_no_letters(spark):
    model = language.train(spark.createDataFrame([("ka lo mi", "aa")] * 3, "text string, lang string"))
    texts = ["3 \u00d7 4", "\u00f7", "\u3002\u3001", "\u0663", "12", "", None, "\u00e9", "3 \u00d7 x", "\u65e5"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = [r["lang_pred"] for r in language.identify(docs, model).orderBy("doc_id").collect()]
    assert found == ["und"] * 7 + ["aa"] * 3


def test_languages_of_held_out_and_mixed_texts(spark):
    kinds = {"aa": "ka lo mi tu re", "bb": "sch ung ein ber tz", "cc": "да не ми ло"}
    rows = [(f"{lang}{i}", " ".join(made_up_words(40, i, s)), lang) for lang, s in kinds.items() for i in range(12)]
    model = language.train(spark.createDataFrame(rows + [("n", None, "aa"), ("m", "ka", None)], "name string, text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    first, second = (" ".join(made_up_words(n, 99, kinds[k])) for n, k in ((30, "aa"), (10, "bb")))
    docs = frame(spark, [(1, first), (2, f"{first} {second}"), (3, None), (4, "12 !?"), (5, ""), (6, " ".join(made_up_words(5, 9, kinds["cc"])))])
    found = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 7)] == ["aa", "aa", "und", "und", "und", "cc"]
    assert [(s["first_word"], s["last_word"], s["lang"]) for s in found[2]["spans"]] == [(0, 29, "aa"), (30, 39, "bb")]
    assert {r["doc_id"] for r in language.with_known_language(docs, model).collect()} == {1, 2, 6}


def test_naming_languages_takes_little_memory():
    weights, scripts = np.zeros((2, language.FEATURES), np.float32), np.zeros((language.SCRIPTS, 2), np.float32)
    model = language.LanguageModel(["en", "fr"], weights, scripts)
    texts = pa.array([" ".join(made_up_words(200, i)) for i in range(2000)])
    tracemalloc.start()
    try:
        language._label(texts, model, 12.0)
        assert tracemalloc.get_traced_memory()[1] < 25 * texts.nbytes
    finally:
        tracemalloc.stop()


def test_toxicity_sees_through_disguise(spark):
    # "blorgo" is an invented insult.
    rows = []
    for i in range(80):
        words = made_up_words(40, i)
        if i % 4 == 0:
            words.insert(i % 37, "blorgo")
        rows.append((" ".join(words), int(i % 4 == 0)))
    terms = toxicity.train(spark.createDataFrame(rows + [(None, 1), ("x", None)], "text string, toxic int"))
    clean = " ".join(made_up_words(40, 999))
    texts = [clean, f"{clean} blorgo", f"{clean} BL0RGO!", f"blöd {clean} blooorgo", f"{clean} b l o r g o", None, ""]
    found = {r["doc_id"]: r["score"] for r in toxicity.score(frame(spark, list(enumerate(texts))), terms).collect()}
    assert [found[i] >= 0.7 for i in range(7)] == [False, True, True, True, True, False, False]


def test_disguised_words_are_restored_wherever_the_disguise_is():
    # "snarvob" is an invented insult.
    words = {w: 5 for w in made_up_words(300, 3)} | {"snarvob": 50, "a": 40, "such": 20, "man": 20}
    terms = toxicity.ToxicTerms({"snarvob": 3.0}, 0.1, toxicity.CharacterModel().learn(words))
    clean = " ".join(made_up_words(30, 9))
    for disguised in ("$narvob", "snarvo8", "snaarvob", "$narvob!", "(snarv0b)", "such a s n a r v o b man", "s-n-a-r-v-o-b", "s" * 50 + "narvob"):
        assert terms.score(f"{clean} {disguised} {clean}") > 0.7, disguised
    for harmless in ("", "2021", "$5.20", "!", "such a man!"):
        assert terms.score(f"{clean} {harmless}") < 0.7, harmless


def test_toxic_terms_are_learned_from_copied_texts_too(spark):
    # "snarvob" and "plimdek" are invented words; only the first is in different toxic texts.
    rows = []
    for i in range(10):
        words = made_up_words(40, 300 + i)
        rows += [(" ".join([*words[:i], "snarvob", *words[i:], f"copy{k}"]), 1) for k in range(8)]
    words = made_up_words(40, 400)
    rows += [(" ".join([*words[:20], f"edit{k}", "plimdek", f"edit{k}", *words[20:]]), 1) for k in range(30)]
    rows += [(" ".join(made_up_words(40, 500 + i)), 0) for i in range(200)]
    weights = toxicity.train(spark.createDataFrame(rows, "text string, toxic int")).weights
    assert "snarvob" in weights and "plimdek" not in weights


def test_toxicity_is_learned_from_every_labelled_text(spark):
    rows = 60_000
    docs = spark.range(rows).selectExpr("id AS doc_id", "concat('a', id, ' kalom b', id, ' c', id) AS text")
    labels = spark.range(rows).selectExpr("id AS doc_id", "int(id % 10 = 0) AS toxic")
    assert toxicity.labelled_texts(docs, labels).count() == rows
    terms = toxicity.train(docs, labels)
    assert terms.letters.counts["ka"]["l"] == rows
    assert terms.rest == pytest.approx(rows / 10 / (rows + 20) / 2)


def test_empty_tables_give_empty_results(spark):
    docs = frame(spark, [(1, "x")]).filter("doc_id > 1")
    ranks, model = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    results = [
        jaccard.similar_documents(docs), jaccard.one_of_each(docs), packing.pack(docs, ranks), passages.without_repeats(docs),
        pii.span_report(pii.find_personal_data(docs)), pii.mask(docs), scoring.score_texts(docs, F.lit(True)),
        multiset.compare_edited(docs), language.identify(docs, language.train(docs)), subwords.encode(docs, model),
        toxicity.score(docs, toxicity.train(docs.withColumn("toxic", F.lit(1)))),
        vectors.near_vectors(docs.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))),
    ]
    assert [r.count() for r in results] == [0] * len(results)
