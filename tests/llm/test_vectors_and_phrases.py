"""Vector codes, groups of near copies and phrases against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from meterline.llm.phrases import find_phrases
from meterline.llm.similar_vectors import Search, lowest_connected, similar_vectors
from meterline.llm.vector_codes import compress_vectors, exact_products

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def test_products_of_large_integers_are_exact():
    rng = np.random.default_rng(3)
    x, y = rng.integers(-2 ** 28, 2 ** 28, (50, 6)), rng.integers(-2 ** 28, 2 ** 28, (40, 6))
    expected = [[sum(int(a) * int(b) for a, b in zip(u, v)) for v in y] for u in x]
    assert exact_products(x, y).tolist() == expected


def _vectors(count: int = 300) -> list[tuple]:
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(count, 32)).astype(np.float32)
    rows[50:90] = rows[50] + rng.normal(size=(40, 32)).astype(np.float32) * 0.15  # near copies
    rows[90:120] = rows[90]
    rows[120:125] = rows[90] * 3
    out = [(int(k), [float(x) for x in v], int(k) % 3 if k % 7 else None, "x") for k, v in enumerate(rows)]
    return out + [(900, None, 1, "x"), (901, [float("nan")] * 32, 1, "x"), (902, [None] + [1.0] * 31, 1, "x"),
                  (903, [float("inf")] * 32, 1, "x"), (904, [], 1, "x")]


def test_codes_equal_plain_quantisation(spark, scratch):
    rows = _vectors()
    got = {r.vec_id: r for r in compress_vectors(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5), scratch, parts=8, entries=16).collect()}
    good = rows[:-5]
    x = np.floor(np.array([r[1] for r in good]) * 256).astype(int).reshape(len(good), 8, 4)
    books = x[:16].transpose(1, 0, 2).copy()
    for last in (False, False, True):
        distance = ((x[:, :, None] - books[None]) ** 2).sum(3)
        index = distance.argmin(2)
        for p in range(8) if not last else ():
            for k in set(index[:, p].tolist()):
                own = x[index[:, p] == k, p]
                books[p, k] = own.sum(0) // len(own)
    error, of_label = distance.min(2).sum(1), defaultdict(int)
    for r, e in zip(good, error):
        of_label[r[2]] += int(e)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    assert got.keys() == {r[0] for r in good}
    for r, code, e in zip(good, index, error):
        assert tuple(got[r[0]]) == (r[0], "".join(f"{c:02x}" for c in code), e, of_label[r[2]], digest)


def _groups(rows: list[tuple], cosine: float) -> dict[int, tuple]:
    good = [r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    x = np.array([r[1] for r in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= cosine
    low = lowest_connected(len(good), *np.nonzero(linked))
    out = {r[0]: (0, r[0]) for r in rows}
    return out | {r[0]: (int(n) - 1, good[k][0]) for r, n, k in zip(good, linked.sum(1), low)}


@pytest.mark.parametrize("search", [Search(), Search(block=16, per_pivot=20)])
def test_groups_equal_all_pairs(spark, scratch, search):
    rows = [*_vectors(), (905, [0.0] * 32, 1, "x")]
    got = similar_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), scratch, search).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == _groups(rows, search.cosine)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got) and len(got) == len(rows)


def test_rows_that_repeat_an_id_are_vectors_of_their_own(spark, scratch):
    rows = [(1, [1.0, 0.0], 1, "x"), (1, [0.0, 1.0], 1, "x"), (2, [0.0, 2.0], 1, "x"), (None, [1.0, 0.1], 1, "x")]
    got = similar_vectors(spark.createDataFrame(rows, SCHEMA), scratch).collect()
    assert sorted((r.n_links, r.component_id) for r in got) == [(1, 1)] * 4


def test_tables_without_vectors(spark, scratch):
    for k, rows in enumerate(([], [(1, None, None, None)])):
        table = spark.createDataFrame(rows, SCHEMA)
        assert compress_vectors(table, f"{scratch}/codes-{k}").collect() == []
        assert [tuple(r) for r in similar_vectors(table, f"{scratch}/groups-{k}").collect()] == [(r[0], 0, 1, True) for r in rows]


def _phrases(docs: list[tuple], least: int) -> list[tuple]:
    counts, out = defaultdict(Counter), []
    for text, lang in docs:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            for k in range(5):
                counts[lang or "und"].update(" ".join(words[i:i + k]) for i in range(len(words) - k + 1 - (k == 0)))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if a >= least and " " in p}
        ranked = []
        for p, a in found.items():
            w = p.split(" ")
            if any(100 * b >= 80 * a and len(q.split(" ")) > len(w) and f" {p} " in f" {q} " for q, b in found.items()):
                continue
            cuts = [(f[" ".join(w[:k])], f[" ".join(w[k:])]) for k in range(1, len(w))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            ranked.append((-score, -a, p.encode(), left, right))
        out += [(lang, k, p.decode(), -a, x, y, f[""], -s) for k, (s, a, p, x, y) in enumerate(sorted(ranked)[:50], 1)]
    return sorted(out)


def test_phrases_equal_plain_counting(spark, scratch):
    rng = np.random.default_rng(2)
    words = np.array(["The", "old", "harbour", "É", "wall", "of", "a\x01b", "stone", "und", "A"])
    docs = [(" ".join(rng.choice(words, rng.integers(1, 40), p=[.2, .1, .1, .1, .1, .2, .05, .05, .05, .05])) + rng.choice([".", "\n", ""]) + " north by\tnorth west, again and again",
             [None, "en", "de"][k % 3]) for k in range(400)] + [(None, "en"), ("", None), (" \t.\n", "fr"), ("the old wall " * 3000, "en")]
    table = spark.createDataFrame(docs, "text string, lang string").selectExpr("*", "1 AS n", "'x' AS phrase").repartition(6)
    got = find_phrases(table, scratch, min_count=10, top=50).collect()
    assert sorted(tuple(r)[:8] for r in got) == _phrases(docs, 10)
    assert find_phrases(table.limit(0), f"{scratch}/none").collect() == []


def test_fixed_passages_are_put_together(spark, scratch):
    text = "every visitor signs the book at the gate before noon"
    got = find_phrases(spark.createDataFrame([(text, "en")] * 30 + [("la " * 50, "en")], "text string, lang string"), scratch).collect()
    assert {r.passage for r in got if r.phrase != "la la la la"} == {text} and len(got) == 8
