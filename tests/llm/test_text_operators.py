"""The text operators on small rows made up for these tests, against brute-force versions and round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterline.llm import disclosure, packing, storage, warc
from meterline.llm.decontamination import Items, common_subsequence, encode, find_benchmark_passages, fit_space
from meterline.llm.jaccard_join import (
    Threshold, _Join, _may_be_similar, _sketches, fine_difference, fine_sketch, keep_one_of_each_group, similar_groups,
)
from meterline.llm.language import fit_languages, identify_languages, trigram_counts
from meterline.llm.licenses import scan_licenses
from meterline.llm.packing import best_fit_decreasing, fill_sequences, pack_documents
from meterline.llm.quality_rules import fit_quality_trees, judge_documents, keep_good_documents
from meterline.llm.rule_ensemble import fit_rule_ensemble, score_documents
from meterline.llm.text_statistics import count_text
from meterline.llm.token_files import EliasFano, TokenFile, pack_file, read_token_files, write_token_files
from meterline.llm.trees import fit_forest

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su", "ta", "vo") for b in ("ra", "den", "fi", "gul", "pos", "tem", "")]
SCHEMA = "doc_id long, text string, kind string, name string"  # the last two clash with names used inside


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n)) + "."


def odd_rows() -> list[tuple]:
    base = prose(1, 120)
    rows = [(1, base), (2, base), (2, base), (3, base.replace("ka", "KA", 1)), (4, base + " end of it"), (5, None), (6, ""),
            (7, " \n\t "), (8, "one"), (9, "one"), (None, prose(2, 60)), (10, prose(3, 30000)), (11, "a b c d e f g h " * 8),
            (12, "x" * 70000), (13, "Émile écrit à Zoë \U0001f600"), (14, prose(4, 60) + " " + prose(5, 60)), (15, prose(4, 60) + " " + prose(6, 60))]
    return [(i, t, "k", "n") for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def groups_by_brute_force(rows: list[tuple]) -> Counter:
    sets, part = [shingles(r[1]) for r in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                part = [part[b] if p == part[a] else p for p in part]
    smallest = {p: min((r[0] for r, q in zip(rows, part) if q == p and r[0] is not None), default=None) for p in part}
    return Counter((r[0], len(s), smallest[p]) for r, s, p in zip(rows, sets, part))


def test_similar_groups_equal_brute_force(docs, none, scratch):
    got = Counter(tuple(r) for r in similar_groups(docs, f"{scratch}/a").collect())
    assert got == groups_by_brute_force(odd_rows())
    assert similar_groups(none, f"{scratch}/b").count() == 0


def test_similar_groups_in_a_large_group_with_common_keys(spark, scratch):
    """More near copies than keys are compared for, some just over and some just under the threshold."""
    words, rows = prose(7, 90).split(), []
    for k in range(60):
        own = list(words)
        for at in random.Random(k).sample(range(90), k % 6):
            own[at] = f"w{k}x{at}"
        rows.append((k, " ".join(own)))
    got = Counter(tuple(r) for r in similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), scratch).collect())
    assert got == groups_by_brute_force(rows)


def test_fine_sketches_tell_large_sets_apart_and_keep_similar_ones():
    pick = np.random.default_rng(4)
    pool = pick.integers(0, 2 ** 64, 12_000, np.uint64)
    for size in (1, 30, 700, 5000):
        for other in (size, size * 4 // 3):
            for shift in (0, size // 8, size // 2, size):
                x, y = pool[:size], pool[shift:shift + other]
                same = len(np.intersect1d(x, y))
                differ = fine_difference(fine_sketch(x), fine_sketch(y))
                assert differ <= len(x) + len(y) - 2 * same
                if size >= 700 and shift >= size // 2:
                    assert 175 * differ > 25 * (len(x) + len(y))


def test_sets_with_many_common_keys_meet_few_times(spark, scratch, monkeypatch):
    # Copies of one long passage, each with an ending of its own: different sets that share most of their keys.
    rows = [(i, prose(7, 300) + " " + prose(100 + i, 120)) for i in range(60)]
    met = []
    connect = _Join.connect

    def counted(self, pairs):
        if self.rounds == 2:
            sets = spark.read.parquet(f"{scratch}/rarest")
            x, y = sets.alias("x"), sets.alias("y")
            shared = x.join(y, F.expr("x.key = y.key AND x.ref < y.ref AND x.part <> y.part AND x.ref & y.ref & 1 = 0"))
            firsts = " AND ".join(f"coalesce(x.first{k} <> y.first{k}, true)" for k in range(8))
            met.extend([shared.count(), shared.where(firsts).count(), shared.select("x.ref", "y.ref").distinct().count(),
                        shared.where(firsts).select("x.ref", "y.ref").distinct().count()])
        connect(self, pairs)

    monkeypatch.setattr(_Join, "connect", counted)
    groups = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), scratch).collect()
    assert all(r.doc_id == r.component_id for r in groups)
    every, first, pairs, kept = met
    assert kept == pairs > 0
    assert 4 * first < every


def test_sketches_never_rule_out_similar_sets(spark):
    rng = np.random.default_rng(7)
    sets = []
    for size in (1, 3, 4, 20, 75, 300, 2000):
        whole = rng.integers(0, 2 ** 63, size, dtype=np.uint64)
        sets += [whole, whole[:-(-3 * size // 4)], np.append(whole, rng.integers(0, 2 ** 63, size // 3, dtype=np.uint64))]
    rows = spark.createDataFrame([(k, bytearray(np.sort(s).tobytes())) for k, s in enumerate(sets)], "name long, shingles binary")
    sketches = _sketches(rows)
    passed = {(r.a, r.b) for r in sketches.alias("x").join(sketches.alias("y"), _may_be_similar("x", "y", Threshold(75))).selectExpr(
        "x.name AS a", "y.name AS b").collect()}
    held = [set(s.tolist()) for s in sets]
    similar = {(a, b) for a, x in enumerate(held) for b, y in enumerate(held) if 100 * len(x & y) >= 75 * len(x | y)}
    assert similar <= passed
    assert len(passed) < len(sets) ** 2 / 4


def test_one_document_of_each_group_stays(docs, scratch):
    kept = keep_one_of_each_group(docs, scratch)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.select("doc_id").collect())
    assert ids[1] == 1 and not {2, 3, 4, 9} & ids.keys() and {None, 5, 6, 7, 8, 10, 14, 15} <= ids.keys()


def test_counts_of_odd_texts():
    assert count_text(None)[:5] == count_text(b" \n ")[:5] == (0, 0, 0, 0, 0)
    text = "a b c d e f g h x a b c d e f g h\n#1\n#1\né\n"
    assert count_text(text.encode())[:5] == (20, 22, 2, 1, 16)


def test_quality_models_learn_and_cover_every_row(spark, docs, none):
    rows = [(k, prose(k, 40) if k % 3 else "##$$ %% && " * 12 + prose(k, 20)) for k in range(300)]
    known = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0), 0) for k in range(0, 300, 2)] + [(None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int")
    forest, rules = fit_quality_trees(known, labels), fit_rule_ensemble(known, labels)
    kept = {r.doc_id: r.kept for r in judge_documents(known, forest).collect()}
    scores = {r.doc_id: r.score for r in score_documents(known, rules).collect()}
    assert all(kept[k] == (k % 3 > 0) and (scores[k] > 0.5) == (k % 3 > 0) for k in range(1, 300, 2))
    assert judge_documents(docs, forest).count() == score_documents(docs, rules).count() == docs.count()
    assert {5, 6, 8}.isdisjoint(r.doc_id for r in keep_good_documents(docs, forest).collect())
    assert keep_good_documents(none, forest).count() == 0
    assert judge_documents(docs, fit_quality_trees(docs, labels.limit(0))).count() == docs.count()


def test_trees_respect_monotone_features():
    r = np.random.default_rng(3)
    x = r.normal(size=(2000, 3))
    y = (x[:, 0] + np.sin(3 * x[:, 1]) + r.normal(size=2000) > 0).astype(float)
    forest = fit_forest(x, y, monotone={1: -1})
    line = np.zeros((50, 3))
    line[:, 1] = np.linspace(-3, 3, 50)
    assert (np.diff(forest.score(line)) <= 1e-12).all()


def test_languages(spark, docs, none):
    made = {"aa": "the and with thing", "bb": "der und nicht schön", "cc": "que los para niño"}
    rows = [(k, " ".join(random.Random(k).choices(made[lang].split(), k=20)), lang) for k in range(60) for lang in made]
    names, prototypes = fit_languages(spark.createDataFrame([r for r in rows if r[0] % 2] + [(1, "x", None), (1, None, "aa")], "doc_id long, text string, lang string"))
    assert names == sorted(made)
    held = spark.createDataFrame([(k, t, lang) for k, t, lang in rows if k % 2 == 0], "doc_id long, text string, lang string")
    want = Counter((k, lang) for k, _, lang in rows if k % 2 == 0)
    assert Counter((r.doc_id, r.lang_pred) for r in identify_languages(held, names, prototypes).collect()) == want
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs, names, prototypes).collect()}
    assert got[5] == got[6] == got[7] == "und" and got[8] in made
    learned = fit_languages(none.withColumn("lang", none["text"]))
    assert {r.lang_pred for r in identify_languages(docs, *learned).collect()} == {"und"}


def test_trigram_tables_stay_small_for_long_texts_in_large_alphabets():
    pick = random.Random(3)
    texts = ["".join(chr(pick.randrange(0x4E00, 0x9FA5)) for _ in range(400)) for _ in range(50)] + [None, "ab"]
    blocks = list(trigram_counts(texts, most=100_000))
    assert len(blocks) > 2 and all(counts.size <= 100_000 for _, _, counts in blocks)
    assert [k for part, _, _ in blocks for k in range(part.start, part.stop)] == list(range(len(texts)))
    assert [int(n) for _, _, counts in blocks for n in counts.sum(axis=1)] == [400] * 50 + [0, 2]


def test_identifiers_equal_plain_regular_expressions(spark, scratch):
    """Identifiers are invented; the card number is a public test number."""
    texts = ["mail a.b@c.d.e@f.g, +49 (30) 1234567 x", "4111 1111-1111 1111 and 4111111111111112", "1.2.3.4.5.6.7.8 300.1.1.1 010.0.0.255", "é@é.é x@y.z_q@r.s", None, "", "+1 2"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind: str, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        luhn = sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or max(map(int, found.split("."))) < 256, "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    got = disclosure.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), scratch).collect()
    for row in got:
        want = sorted((m.start(), k, m.end()) for k, kind in enumerate(disclosure.KINDS) for m in re.finditer(patterns[kind], texts[row.doc_id] or "") if valid(kind, m[0]))
        assert [tuple(s) for s in row.pii_spans] == want
    assert got[0].clean_text == "mail [EMAIL]@f.g, [PHONE] x" and got[4].clean_text is None


def test_terms_that_reveal_an_owner_are_removed(spark, scratch):
    """The name and address are invented. The name occurs with one address only; common words stay."""
    rows = [(k, f"{prose(k, 8)} write to Zebulon at zeb@mail.test about {prose(k + 50, 8)}") for k in range(5)]
    rows += [(k, f"{prose(k, 12)} write to them at once about {prose(k + 50, 8)}") for k in range(5, 60)]
    got = {r.doc_id: r.clean_text for r in disclosure.sanitise(spark.createDataFrame(rows, "doc_id int, text string"), scratch).collect()}
    assert all("Zebulon" not in got[k] and "[EMAIL]" in got[k] and "write to" in got[k] for k in range(5))
    assert all(got[k] == text for k, text in rows[5:])


def test_revealing_terms_far_from_the_identifier_are_removed(spark, scratch):
    """The name and address are invented. Copies of one text do not make its rare words revealing."""
    rows = [(k, f"Zebulon {prose(k, 60)} write to zeb@mail.test about {prose(k + 50, 20)}") for k in range(3)] * 2
    rows += [(k, f"Unique {prose(3, 60)} write to one@mail.test") for k in range(3, 8)]
    rows += [(k, f"{prose(k, 60)} write to them about {prose(k + 50, 20)}") for k in range(8, 60)]
    got = disclosure.sanitise(spark.createDataFrame(rows, "doc_id int, text string"), scratch).collect()
    assert len(got) == len(rows) and not any("Zebulon" in r.clean_text for r in got)
    assert all("Unique" in r.clean_text for r in got if 3 <= r.doc_id < 8)


def test_benchmark_passages(spark, docs, none):
    items = spark.createDataFrame([(1, prose(4, 60)), (2, prose(90, 40)), (3, None), (4, "too short")], "item_id long, text string")
    words = prose(90, 40).split()
    words[3], words[20] = "other", "changed"
    extra = spark.createDataFrame([(50, prose(91, 70) + " " + " ".join(words).upper() + " " + prose(92, 70), "k", "n")], SCHEMA)
    got = {(r.doc_id, r.item_id) for r in find_benchmark_passages(docs.unionAll(extra), items, rank=8).collect()}
    assert got == {(14, 1), (15, 1), (50, 2)}
    assert find_benchmark_passages(none, items).count() == find_benchmark_passages(docs, items.limit(0)).count() == 0


def test_short_and_changed_benchmark_items_amid_rare_words(spark):
    """Words that no item has leave an item's copy as findable as it is, however rare they are."""
    items = [(k, prose(200 + k, 6 if k % 2 else 24)) for k in range(20)]
    rows = [(100 + k, prose(300 + k, 12)) for k in range(400)]
    for k, text in items:
        words = text.split()
        if len(words) > 6:
            words[::4] = [f"changed{k}x{j}" for j in range(6)]
        rows.append((k, " ".join([f"before{k}x{j}" for j in range(30)] + words + [f"after{k}x{j}" for j in range(30)])))
    found = find_benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), rank=32)
    assert {(k, k) for k, _ in items} <= {(r.doc_id, r.item_id) for r in found.collect()}


def test_longest_common_subsequence():
    pick = random.Random(1)
    for _ in range(50):
        a, b = ([pick.choice([b"a", b"b", b"c"]) for _ in range(pick.randrange(12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert common_subsequence(a, b) == best[-1][-1]


def test_elias_fano_and_file_round_trip():
    for values in ([], [0], [5, 5, 5], [-3, 0, 2 ** 40], list(range(0, 9000, 7)), [-2 ** 63, 2 ** 63 - 1]):
        made = EliasFano.from_bytes(EliasFano.encode(np.array(values, np.int64)).to_bytes())
        assert made.decode().tolist() == values == [made.select(k) for k in range(len(values))]
    parts = [np.array(p, "<u2").tobytes() for p in ([1, 2], [0], [3, 4, 5])]
    made = TokenFile(pack_file([None, 4, 4], parts, 2))
    assert [(d, s, i.tolist()) for d, s, i in made.documents()] == [(None, 0, [1, 2]), (4, 2, [0]), (4, 3, [3, 4, 5])]
    assert made.document(2).tolist() == [3, 4, 5]


def test_token_files_hold_every_document(docs, none, scratch):
    rows = sorted(((i, t or "") for i, t, *_ in odd_rows()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    encoded = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")).encode_batch([t for _, t in rows], add_special_tokens=False)
    want, at = Counter(), 0
    for (doc, _), e in zip(rows, encoded):
        ids = np.array([*e.ids, 0], "<u4")
        want[doc, at, len(ids), zlib.crc32(ids)] += 1
        at += len(ids)
    write_token_files(docs, f"{scratch}/a", tokenizer("byte_bpe_50k.json"), file_tokens=1000)
    assert Counter(tuple(r) for r in read_token_files(docs.sparkSession, f"{scratch}/a").collect()) == want
    write_token_files(none, f"{scratch}/b", tokenizer("byte_bpe_50k.json"))
    assert read_token_files(docs.sparkSession, f"{scratch}/b").count() == 0


def test_packing_keeps_every_token_and_fills_windows(docs, none):
    pieces = pack_documents(docs, tokenizer("word_bpe_49k.json"))
    encoded = Tokenizer.from_file(tokenizer("word_bpe_49k.json")).encode_batch([r[1] or "" for r in odd_rows()], add_special_tokens=False)
    want = Counter()
    for (doc, *_), e in zip(odd_rows(), encoded):
        ids = [*e.ids, 1]
        want.update((doc, k, np.array(ids[k:k + 2048], "<u4").tobytes(), len(ids)) for k in range(0, len(ids), 2048))
    rows = pieces.collect()
    assert Counter((r.doc_id, r.start, bytes(r.ids), r.doc_tokens) for r in rows) == want
    filled = fill_sequences(pieces).collect()
    assert {len(r.ids) for r in filled} == {8192} and sum(r.n_tokens for r in filled) == sum(r.length for r in rows)
    assert pack_documents(none, tokenizer("word_bpe_49k.json")).count() == 0


def test_best_fit_decreasing_equals_a_plain_search():
    lengths = np.random.default_rng(5).integers(1, 101, 400)
    room: list[int] = []
    for n in sorted(lengths.tolist(), reverse=True):
        fits = [r for r in room if r >= n]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 100) - n)
    window, offset, count = best_fit_decreasing(lengths, 100)
    assert count == len(room)
    for w in range(count):
        own = sorted(zip(offset[window == w], lengths[window == w]))
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist() and sum(n for _, n in own) <= 100


def test_archives_round_trip_with_record_heads_inside_payloads(spark, scratch):
    """One payload is a record of its own; splits are small, so chains run over many of them."""
    trap = warc.record(99, "u", b"p" * 50, "0" * 40, None, "2020-01-01T00:00:00Z").decode() * 40
    rows = [(1, "http://a/ b\n", "x" * 1500), (2, None, "x" * 1500), (7, "u", "x" * 1500), (3, "u", trap), (4, "u", None), (5, "u", ""), (6, "u", "é" * 400),
            (None, "u", "x" * 1500), (8, "u", "é" * 400), (9, "u", "y" * 40000), (10, "http://a/?" + "long" * 60000, "z"), (11, "u", "WARC/1.1\r\nA: b\r\n" * 9000)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), scratch)
    got = {r.page_id: r for r in warc.read_archives(spark, scratch, split_bytes=3000).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        data = (html or "").encode()
        revisit = page in (None, 1, 2)
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[page].record_type, got[page].refers_to) == (("revisit", 7) if revisit else ("response", None))
        assert revisit or bytes(got[page].payload) == data
    assert got[10].url == rows[-2][1]


def test_archive_records_carry_the_fields_that_the_format_asks_for():
    head = warc.parse_head(warc.record(1, "u", b"x", "0" * 40, 2, "2020-01-01T00:00:00Z"), 0)[0]
    assert head[b"WARC-Date"] == b"2020-01-01T00:00:00Z" and head[b"WARC-Profile"].endswith(b"/identical-payload-digest")
    assert b"WARC-Profile" not in warc.parse_head(warc.record(1, "u", b"x", "0" * 40, None, "2020-01-01T00:00:00Z"), 0)[0]


def test_license_notices(spark, docs, none):
    apache = "licensed under the apache license, version 2.0"
    program = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
               "as published by the Free Software Foundation, either version 3 of the License, or any later one")
    rows = [(1, f"{prose(1, 50)}\n{apache}\n{prose(2, 50)}"), (2, prose(3, 333) + " " + program), (3, "licensed under the apache oak"), (4, "Released under the MIT License.")]
    got = {(r.doc_id, r.license) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, "Apache-2.0"), (2, "GPL-3.0"), (4, "MIT")}
    assert scan_licenses(docs).count() == scan_licenses(none).count() == 0


def test_licenses_with_nearly_the_same_notice_are_told_apart(spark):
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
              "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    short = "licensed under the GNU {}General Public License, version {}"
    kinds = [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.0", "Library ", "2"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"),
             ("AGPL-3.0", "Affero ", "3"), (None, "", "1"), (None, "Affero ", "1")]
    cases = [(text.format(kind, version), {name} - {None}) for text in (header, short) for name, kind, version in kinds]
    cases += [(f"{short.format('', '2')} {short.format('', '3')}", {"GPL-2.0", "GPL-3.0"}),
              (header.format("", "3").replace("either ", ""), {"GPL-3.0"})]
    rows = [(k, f"{prose(k, 40)} {text} {prose(k + 50, 40)}") for k, (text, _) in enumerate(cases)]
    got = {(r.doc_id, r.license) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(k, name) for k, (_, names) in enumerate(cases) for name in names}


def test_benchmark_space_is_fitted_on_every_text(spark):
    words = ["ash", "birch", "cedar", "elm", "fir", "oak"]
    items = Items.of([Row(item_id=1, text=" ".join(words).encode(), answer=None)])
    # Made up for the test: the last texts alone hold "fir" and "oak" together.
    texts = [b"ash birch birch"] * 3000 + [b"cedar elm ash"] * 2000 + [b"fir oak"] * 1000
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text binary")
    weights = np.ones(len(words) + 1, np.float32)
    space = fit_space(encode(docs, items), items, weights, 2).astype(float)
    rows = np.array([[t.split().count(w.encode()) for w in words] for t in texts], float)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    gram = rows.T @ rows + np.full((6, 6), len(texts) / 6)
    want = np.linalg.eigh(gram)[1][:, -2:]
    assert np.allclose(space @ space.T, want @ want.T, atol=1e-3)


def test_benchmark_space_counts_the_last_words_of_texts(spark):
    words = ["ash", "birch", "cedar", "elm", "fir", "oak"]
    items = Items.of([Row(item_id=1, text=" ".join(words).encode(), answer=None)])
    # Made up for the test: "fir" and "oak" occur only after the 64 words of a first passage.
    texts = ["ash birch " * 32 + "fir oak " * 10] * 300 + ["cedar " * 64 + "elm " * 40] * 200
    space = fit_space(encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("doc_id", "CAST(text AS BINARY)"), items),
                      items, np.ones(len(words) + 1, np.float32), 2).astype(float)
    rows = np.array([[32, 32, 0, 0, 10, 10]] * 300 + [[0, 0, 64, 0, 0, 0], [0, 0, 0, 40, 0, 0]] * 200, float)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    want = np.linalg.eigh(rows.T @ rows + np.full((6, 6), len(rows) / 6))[1][:, -2:]
    assert np.allclose(space @ space.T, want @ want.T, atol=1e-3)


def test_workers_return_memory_after_a_task(monkeypatch):
    calls = []
    monkeypatch.setattr(storage.pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: calls.append("released")))
    rows = storage.tidy(lambda batches: (2 * b for b in batches))(iter([1, 2]))
    assert next(rows) == 2 and not calls
    assert list(rows) == [4] and calls == ["released"]


def test_workers_return_what_the_c_library_holds(monkeypatch):
    calls = []
    monkeypatch.setattr(storage.pa, "system_memory_pool", lambda: SimpleNamespace(release_unused=lambda: calls.append("released")))
    assert list(storage.tidy(lambda batches: batches)(iter([1]))) == [1] and calls == ["released"]


def test_ids_of_a_packed_group_are_widened_in_portions():
    piece = np.arange(500, dtype="<u2").tobytes()
    before, most, lengths = pa.total_allocated_bytes(), 0, []
    places = np.arange(20_000)
    for batch in packing._placed([(k, 0, 500, piece) for k in range(20_000)], places, places, np.dtype("<u2")):
        most = max(most, pa.total_allocated_bytes() - before)
        lengths += batch.column("length").to_pylist()
        assert batch.column("ids")[0].as_py() == np.arange(500, dtype="<u4").tobytes()
    assert lengths == [500] * 20_000 and most < 20_000 * 2000 / 1.5
