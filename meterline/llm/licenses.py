"""Find license notices in documents, whole or slightly changed.

Overlapping windows of a text's word shingles are compared with windows of the templates by
MinHash bands; what shares a band is then checked by how many of the template's shingles really
occur there. Windows come in three widths. A template is looked for with the widest that it
fills, at every quarter of a width, so some window of a found text differs from a window of the
template by an eighth at either end: their similarity is at least 7/9, and eight bands of two
values miss that with a chance of (1 - (7/9)**2)**8, under 0.1 %.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.words import mix, window_hashes, word_hashes

#: Notices of common licenses, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    *[(name, text.format(gnu, version)) for name, gnu, version in [
        ("GPL-2.0", "GNU", "2"), ("LGPL-2.0", "GNU Library", "2"), ("LGPL-2.1", "GNU Lesser", "2.1"),
        ("LGPL-3.0", "GNU Lesser", "3"), ("AGPL-3.0", "GNU Affero", "3")] for text in [
        "licensed under the {} General Public License, version {}",
        "This program is free software: you can redistribute it and/or modify it under the terms of the {} "
        "General Public License as published by the Free Software Foundation, either version {} of the License"]],
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
]
SHINGLE = 5
WIDTHS = (16, 4, 1)
BANDS, ROWS = 8, 2
_FAMILY = re.compile(rb"\b(affero|lesser|library) general\b")
_VERSION = re.compile(rb"\b(?:version|license|v) ?([0-9]+)\b")
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain(text: bytes | None) -> bytes:
    """The text in lower case (A-Z), with spaces for punctuation."""
    return (text or b"").translate(_PLAIN)


def telling_words(words: bytes) -> tuple[set[bytes], set[bytes]]:
    """What tells licenses with nearly the same notice apart: names before "General", and main version numbers."""
    return set(_FAMILY.findall(words)), set(_VERSION.findall(words))


def same_license(notice: bytes, match: bytes) -> bool:
    """True if the match has the notice's telling words; both are plain text."""
    (family, versions), (found, others) = telling_words(notice), telling_words(match)
    return family == found and versions <= others


def plain_shingles(text: bytes | None) -> np.ndarray:
    """Hashes of the plain text's 5-word shingles, in order."""
    return window_hashes(word_hashes(plain(text))[0], SHINGLE)


def band_keys(shingles: np.ndarray, width: int) -> np.ndarray:
    """MinHash band keys of every window of ``width`` (a power of two) shingles: windows x bands."""
    n = len(shingles) - width + 1
    keys = np.zeros((max(n, 0), BANDS), np.uint64)
    for k in range(BANDS * ROWS if n > 0 else 0):
        low, reach = (shingles * np.uint64(2 * k + 0x9E3779B97F4A7C15 | 1)) ^ np.uint64(k), 1
        while reach < width:
            low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
        keys[:, k // ROWS] = mix(keys[:, k // ROWS] + low)
    return keys


class Templates:
    """Templates with the band keys of their windows."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.names = [name for name, _ in notices]
        self.shingles = [plain_shingles(text.encode()) for _, text in notices]
        self.plain = [b" ".join(plain(text.encode()).split()) for _, text in notices]
        self.keys: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for width in WIDTHS:
            parts = [(band_keys(s, width), t) for t, s in enumerate(self.shingles)
                     if len(s) >= width == next((w for w in WIDTHS if w <= len(s)), 0)]
            keys = np.concatenate([(k + np.arange(BANDS, dtype=np.uint64)).ravel() for k, _ in parts]) if parts else np.empty(0, np.uint64)
            owner = np.concatenate([np.full(k.size, t) for k, t in parts]) if parts else np.empty(0, np.int64)
            order = np.argsort(keys)
            self.keys[width] = keys[order], owner[order]

    def agrees(self, t: int, shingles: np.ndarray, words: list[bytes]) -> bool:
        """True if a place in the stretch that is most like template ``t`` also has its telling words."""
        size = len(self.shingles[t])
        hits = np.isin(shingles, self.shingles[t])
        sums = np.concatenate([[0], np.cumsum(hits), np.full(size - 1, hits.sum())])
        counts = sums[size:] - sums[:-size]
        for start in np.flatnonzero(counts == counts.max()):
            own = start + np.flatnonzero(hits[start:start + size])
            # A version after a changed word is in no common shingle, so as many words more are looked at.
            if same_license(self.plain[t], b" ".join(words[own[0]:own[-1] + 2 * SHINGLE - 1])):
                return True
        return False

    def search(self, shingles: np.ndarray) -> set[tuple[int, int]]:
        """(window start, template) of every window that shares a band with a template."""
        found: set[tuple[int, int]] = set()
        for width, (keys, owner) in self.keys.items():
            if not len(keys) or len(shingles) < width:
                continue
            step = max(1, width // 4)
            mine = band_keys(shingles, width)[::step] + np.arange(BANDS, dtype=np.uint64)
            first = np.searchsorted(keys, mine)
            hit = keys[np.minimum(first, len(keys) - 1)] == mine
            for window, band in zip(*np.nonzero(hit)):
                k = int(first[window, band])
                while k < len(keys) and keys[k] == mine[window, band]:
                    found.add((int(window) * step, int(owner[k])))
                    k += 1
        return found


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, min_share: float = 0.75) -> DataFrame:
    """One row per document and license found in it.

    ``containment`` is the share of the notice's 5-word shingles found within a stretch of three
    times its length, ``first_word`` the place of the first such stretch. The notice's version and
    the kind of General Public License must be the same too. Texts that are null or
    hold no notice give no row; repeated documents give repeated rows. ``notices`` must be few
    enough to be held by every task; each needs five words or more.
    """
    notices = NOTICES if notices is None else notices

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(notices)
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            rows = []
            for k in range(0, len(texts), 64):  # some texts at a time, end to end
                parts = [plain_shingles(t) for t in texts[k:k + 64]]
                ends = np.cumsum([len(p) for p in parts])
                joined = np.concatenate(parts)
                best: dict[tuple[int, str], tuple[float, int]] = {}
                for at, t in sorted(templates.search(joined)):
                    size = len(templates.shingles[t])
                    for d in {int(np.searchsorted(ends, at, "right")), int(np.searchsorted(ends, at + size - 1, "right"))} - {len(parts)}:
                        begin = int(ends[d]) - len(parts[d])
                        low, high = max(begin, at - size), min(int(ends[d]), at + 2 * size)
                        share = float(np.isin(templates.shingles[t], joined[low:high]).mean())
                        now = best.get((d, templates.names[t]), (0.0, 0))
                        if share >= min_share and share > now[0] and templates.agrees(
                                t, joined[low:high], plain(texts[k + d]).split()[low - begin:high - begin + 2 * SHINGLE]):
                            best[d, templates.names[t]] = share, max(0, at - begin)
                rows += [(ids[k + d], name, share, at) for (d, name), (share, at) in sorted(best.items())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[c] for r in rows], kind) for c, kind in enumerate((pa.int64(), pa.string(), pa.float64(), pa.int64()))],
                ["doc_id", "license", "containment", "first_word"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(run, "doc_id long, license string, containment double, first_word long"))
