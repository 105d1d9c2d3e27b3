"""Resampling, sharding and spelling variants against plain versions of the same rules.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundlake.llm import resampling, sharding, spelling

# Extra columns are named like columns of the results and of intermediate tables.
DOCS = "doc_id bigint, text string, lang string, source string, n bigint, word string, shard string, place int"


@pytest.fixture(scope="module")
def texts():
    """Sentences of a small vocabulary, with copies, nulls, white space, and one very long word and text."""
    draw = random.Random(5)
    parts = "ka lo mi tu re sa no vi du pe ßa éo".split()
    words = ["".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(300)]
    rows = [(i, " ".join(draw.choices(words, k=draw.randint(1, 60)))) for i in range(120)]
    rows += [(i + 200, rows[i % 7][1]) for i in range(60)]
    rows += [(300, None), (301, ""), (302, " \n.. "), (303, "Kalo-KALO kalo×kalo 12 kalo"), (304, "x" * 5000 + " x"), (304, "日本 ab")]
    rows += [(305, "kalomi " * 3000), (306, "x" * 4999 + " " + "x" * 4999), (307, "x" * 5000), (308, "x" * 5000 + " y " + "x" * 5000)]
    return rows


def frame(spark, rows):
    langs, sources = ["en", "fr", None], ["a", "b", "c", "c", "c"]
    table = [(i, t, langs[i % 3], sources[i % 5], 7, "w", "s", 1) for i, t in rows]
    return spark.createDataFrame(table, DOCS).repartition(5)


def plain_features(text):
    words = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()) if w]
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def test_resampling_equals_plain_rules(spark, texts):
    target = [(1, "kalo mitu resa"), (2, texts[0][1]), (3, None)]
    ours, theirs = Counter(), Counter()
    for counts, rows in ((ours, texts), (theirs, target)):
        for _, text in rows:
            counts.update(plain_features(text)[1])
    total, target_total = sum(ours.values()), sum(theirs.values())
    expected, eligible = [], []
    for i, text in texts:
        n_words, found = plain_features(text)
        weight = sum(
            math.floor(1000 * math.log((theirs[b] + 1) * (total + 10_000) / ((ours[b] + 1) * (target_total + 10_000))))
            for b in found
        )
        draw = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))
        expected.append([i, len(found), weight, score, None])
        if n_words >= 20:
            eligible.append(expected[-1])
    eligible.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(eligible[: 10 * len(eligible) // 100], 1):
        row[4] = rank
    found = resampling.resample(frame(spark, texts), frame(spark, target), percent=10)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, expected), key=repr)
    whole = resampling.drawn(frame(spark, texts), frame(spark, target), percent=10)
    assert {(r["doc_id"], r["shard"]) for r in whole.collect()} == {(row[0], "s") for row in expected if row[4]}


def test_features_of_a_slice():
    texts = [f"Élan {i} où né " * (i % 5) for i in range(50)]
    column = pa.array(texts).slice(7, 30)
    found = [0] * 10_000
    for _, _, _, features in resampling.features(column, 10_000):
        for each in features:
            for which in each.which:
                found[each.bucket[which]] += 1
    expected = Counter(bucket for text in texts[7:37] for bucket in plain_features(text)[1])
    assert {b: n for b, n in enumerate(found) if n} == expected


def test_hilbert_curve_visits_neighbours(spark):
    for axes, bits in ((2, 3), (3, 2), (4, 1)):
        cells = spark.range(2 ** (axes * bits))
        at = [F.shiftright("id", bits * i).bitwiseAND(F.lit(2**bits - 1)) for i in range(axes)]
        rows = sorted((r[0], r[1]) for r in cells.select(sharding.hilbert_index(at, bits), F.array(*at)).collect())
        assert [place for place, _ in rows] == list(range(2 ** (axes * bits)))
        steps = [sum(abs(x - y) for x, y in zip(a, b)) for (_, a), (_, b) in zip(rows, rows[1:])]
        assert set(steps) == {1}


def test_shards_are_even_and_gapless(spark, texts):
    rows = sharding.assign_shards(frame(spark, texts), shards=4).collect()
    expected = [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts]
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == sorted(expected)
    largest, share = max(size for _, size, _ in expected), sum(size for _, size, _ in expected) / 4
    for shard in range(4):
        held = [r for r in rows if r["shard"] == shard]
        assert sorted(r["slot"] for r in held) == list(range(len(held)))
        assert abs(sum(r["size"] for r in held) - share) <= largest
    curve = [r["curve"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))]
    assert curve == sorted(curve)


def test_filters_skip_written_shards(spark, tmp_path):
    rows = [(i, f"text {i} " * (1 + i % 40), "de en fr it".split()[i % 4], f"site{i // 4 % 10}", 1) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, slot int")
    sharding.write_shards(docs, str(tmp_path / "shards"), shards=16)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(tuple, back.select(docs.columns).collect())) == rows
    spans = back.groupBy("shard").agg(*(f(c) for c in ("lang", "source") for f in (F.min, F.max))).collect()
    read = [sum(low <= "it" <= high for _, low, high, _, _ in spans), sum(low <= "site5" <= high for *_, low, high in spans)]
    assert len(spans) == 16 and read[0] <= 8 and read[1] <= 10


def test_no_rows_give_no_rows(spark):
    none = frame(spark, [(1, "x")]).filter("doc_id > 1")
    assert resampling.resample(none, none).count() == 0
    assert sharding.assign_shards(none).count() == 0
    assert spelling.spelling_variants(none).count() == 0


def plain_variants(texts, least_count):
    counts = Counter()
    for i, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.encode().lower().decode()
            drawn = zlib.crc32(f"{i}:{run}".encode())
            if drawn % 97 == 0:
                run = run[: drawn % len(run)] + run[drawn % len(run) + 1 :]
            counts[run] += len(run) >= 5
    counts = {w: n for w, n in counts.items() if n >= least_count}
    holes = {}  # words by what is left around one letter
    for w in counts:
        for i in range(len(w)):
            holes.setdefault((w[:i], w[i + 1 :]), set()).add(w)
    near = {w: set() for w in counts}
    for (head, tail), group in holes.items():
        for w in group:
            near[w] |= group | ({head + tail} & counts.keys())
            if head + tail in counts:
                near[head + tail].add(w)
    rows = {}
    for w, n in counts.items():
        others = near[w] - {w}
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form = best if best and counts[best] >= 2 * n else None
        rows[w] = [w, form, w, n, len(others), counts.get(form)]
    for row in rows.values():
        while rows[row[2]][1]:
            row[2] = rows[row[2]][1]
    return sorted(map(tuple, rows.values()), key=repr)


@pytest.mark.parametrize("branch_words", [20, 100_000])
def test_spelling_variants_equal_all_pairs(spark, texts, branch_words):
    draw, slips = random.Random(6), []
    for i in range(400):
        word = list(draw.choice(texts[i % 120][1].split()) + "ri")
        at = draw.randrange(len(word))
        word[at : at + draw.randint(0, 1)] = draw.choice(["", "a", "m", "ß"])
        slips.append((1000 + i, " ".join(["".join(word)] * draw.randint(1, 9))))
    texts = texts + slips
    expected = plain_variants(texts, 2)
    assert sum(row[4] for row in expected) > 100 and any(len(row[0]) > 4000 and row[4] for row in expected)
    found = spelling.spelling_variants(frame(spark, texts), least_count=2, branch_words=branch_words)
    assert sorted(map(tuple, found.collect()), key=repr) == expected
