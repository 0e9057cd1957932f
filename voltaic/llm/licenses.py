"""Licence scans: which licence texts and notices a document holds, and where.

Templates are fingerprinted by winnowing, and an inverted index maps each fingerprint
to templates and places.  A document's grams that hit the index point to a template at
an offset; hits at about the same offset are one candidate.  A banded alignment of
the words, which allows for a few added, dropped or changed ones, then says how much of the
template is there and which words of the document it covers.

Licences of one family differ in a word or a number.  Those must be as in the template, and a
match whose words all belong to a fuller match of another licence is part of that one.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from voltaic.functions.shipping import ship_package_code
from voltaic.llm.shingles import mix, word_hashes
from voltaic.sources.tables import read_table

GRAM = 3
WINDOW = 3
BAND = 6
MIN_COVERAGE = 0.8
# Matches are compared with those that share a block of this many words.
BLOCK = 128

# Notices by which texts name their licence, and short licence texts, by SPDX id.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted."),
    ("HPND", "Permission to use, copy, modify, and distribute this software and its documentation for any purpose and "
             "without fee is hereby granted, provided that the above copyright notice appear in all copies and that "
             "both that copyright notice and this permission notice appear in supporting documentation"),
    ("MIT-0", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
              "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
              "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
              "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you "
                "may not use this file except in compliance with the License. You may obtain a copy of the License at "
                "http://www.mozilla.org/MPL/"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License v1.0 which accompanies this distribution, and is available at "
                "http://www.eclipse.org/legal/epl-v10.html"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
    ("CC0-1.0", "This work is licensed under CC0 1.0 Universal."),
    ("CC0-1.0", "This work is dedicated to the public domain under the Creative Commons CC0 1.0 Universal Public "
                "Domain Dedication."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software."),
    *((name, f"{verb} under the {title}.") for name, title in (
        ("Apache-1.1", "Apache Software License, Version 1.1"), ("Apache-2.0", "Apache License, Version 2.0"),
        ("MIT", "MIT License"), ("BSD", "BSD License"), ("BSD", "BSD 2-Clause License"),
        ("BSD", "BSD 3-Clause License"), ("ISC", "ISC License"), ("Zlib", "zlib License"),
        ("Unlicense", "Unlicense"), ("MPL-1.1", "Mozilla Public License, Version 1.1"),
        ("MPL-2.0", "Mozilla Public License, Version 2.0"), ("EPL-1.0", "Eclipse Public License, Version 1.0"),
        ("EPL-2.0", "Eclipse Public License, Version 2.0"), ("BSL-1.0", "Boost Software License, Version 1.0"),
        ("ECL-2.0", "Educational Community License, Version 2.0"), ("Artistic-2.0", "Artistic License 2.0"),
        ("CDDL-1.0", "Common Development and Distribution License, Version 1.0"),
    ) for verb in ("Licensed", "Released")),
    *((name, text.format(title, version)) for name, title, version in (
        ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
        ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
        ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
    ) for text in (
        "This work is licensed under the GNU {} Public License, version {}.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
        "License as published by the Free Software Foundation, either version {} of the License, or (at your option) "
        "any later version.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
        "License version {} as published by the Free Software Foundation.")),
    *((f"CC-BY{short}-{version.split()[0]}", text)
      for short, title in (("", ""), ("-SA", "-ShareAlike"), ("-NC", "-NonCommercial"), ("-ND", "-NoDerivatives"),
                           ("-NC-SA", "-NonCommercial-ShareAlike"), ("-NC-ND", "-NonCommercial-NoDerivatives"))
      for version in ("4.0 International", "3.0 Unported", "2.5 Generic", "2.0 Generic", "1.0 Generic")
      for text in (f"This work is licensed under a Creative Commons Attribution{title} {version} License.",
                   f"Licensed under CC BY{short} {version.split()[0]}.")),
)

# What tells licences apart, each with its other spellings.  A match has those that its template has.
TELLING = (
    ("Apache",), ("MIT", "subject to", "conditions"), ("BSD", "redistribution"), ("ISC", "provided that"), ("zlib", "as is"),
    ("Unlicense", "unencumbered"), ("Mozilla", "MPL"), ("Eclipse Public", "EPL"), ("Boost",), ("Educational",),
    ("Artistic",), ("Common Development", "CDDL"), ("CC0", "waived"),
    ("GNU General", "the General", "GPL"), ("GNU Lesser", "the Lesser", "LGPL"), ("GNU Library", "LGPL"),
    ("GNU Affero", "the Affero", "AGPL"),
    *((f"version {n}", f"v{n}", f"v {n}", f"{n}.0", f"License {n}", f"GPLv{n}") for n in range(1, 5)),
    *((f"{n}", f"v{n}", f"GPLv{n}") for n in ("1.1", "2.1", "2.5")),
)
# Terms of Creative Commons licences.  A match has those of its template and no others.
TERMS = (
    ("NonCommercial", "Non Commercial", "NC"), ("ShareAlike", "Share Alike", "SA"),
    ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivs", "No Derivative", "ND"),
)

_MATCH = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                             ("coverage", pa.float64())]))


_SPACED = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def _starts(data: bytes) -> np.ndarray:
    """Where the words of ``data`` begin."""
    inside = ~np.isin(np.frombuffer(data, np.uint8), np.frombuffer(string.whitespace.encode(), np.uint8))
    return np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))


def _plain(text: str | None) -> str:
    """The text with blanks for punctuation, so that its words compare whatever stands around them."""
    return (text or "").encode().translate(_SPACED).decode()


def _groups(groups: tuple[tuple[str, ...], ...]) -> list[list[bytes]]:
    return [[word_hashes(_plain(phrase)).tobytes() for phrase in group] for group in groups]


def _holds(words: bytes, group: list[bytes]) -> bool:
    return any(phrase in words for phrase in group)


def _grams(words: np.ndarray, size: int) -> np.ndarray:
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total = mix(total + words[j:j + n])
    return total


def winnow(grams: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Places of the smallest gram in each window, the last one of equals; all of a short list's minimum."""
    if not len(grams):
        return np.empty(0, np.int64)
    w = min(window, len(grams))
    views = np.lib.stride_tricks.sliding_window_view(grams, w)[:, ::-1]
    return np.unique(np.arange(len(views)) + w - 1 - views.argmin(axis=1))


def _fingerprint(n: int, min_coverage: float) -> tuple[int, int]:
    """Gram size and window that catch a template of ``n`` words, whichever words the coverage lets miss."""
    missing = int(n * (1 - min_coverage) + 1e-9)
    run = max(1, -(-(n - missing) // (missing + 1)))
    size = min(GRAM, run)
    return size, min(WINDOW, run - size + 1)


def align(template: np.ndarray, words: np.ndarray, offset: int, band: int = BAND) -> int:
    """Longest common subsequence within ``band`` words of the diagonal ``offset``.

    Returns the matched words as bits, counted from word ``offset - band``.
    """
    # For each column of the band: number of words matched, and which.
    row = [(0, 0)] * (2 * band + 1)
    for i, t in enumerate(template):
        new = []
        for k in range(2 * band + 1):
            j = i + offset + k - band
            best = row[k + 1] if k < 2 * band else (0, 0)
            if new and new[-1][0] > best[0]:
                best = new[-1]
            if 0 <= j < len(words) and words[j] == t and row[k][0] + 1 > best[0]:
                best = (row[k][0] + 1, row[k][1] | 1 << (i + k))
            new.append(best)
        row = new
    return max(row, key=lambda x: (x[0], -x[1].bit_length()))[1]


def _scanner(templates: tuple[tuple[str, str], ...],
             min_coverage: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = [word_hashes(_plain(t)) for _, t in templates]
        telling, terms, commons = _groups(TELLING), _groups(TERMS), _groups((("Creative Commons", "CC"),))[0]
        index, needed, barred = defaultdict(lambda: defaultdict(list)), [], []
        for number, words in enumerate(texts):
            size, window = _fingerprint(len(words), min_coverage)
            grams = _grams(words, size)
            for place in winnow(grams, window):
                index[size][int(grams[place])].append((number, int(place)))
            own = words.tobytes()
            of_family = terms if _holds(own, commons) else []
            needed.append([g for g in telling + of_family if _holds(own, g)])
            barred.append([g for g in of_family if not _holds(own, g)])
        known = {size: np.array(sorted(places), np.uint64) for size, places in index.items() if places}

        def of(text: str | None) -> list[dict]:
            plain = _plain(text)
            words = word_hashes(plain)
            offsets = defaultdict(set)
            for size, prints in known.items():
                grams = _grams(words, size)
                spots = np.searchsorted(prints, grams)
                for at in np.flatnonzero(prints[np.minimum(spots, len(prints) - 1)] == grams):
                    for number, place in index[size][int(grams[at])]:
                        offsets[number].add(int(at) - place)
            found = []
            for number, places in offsets.items():
                last = None
                for offset in sorted(places):
                    if last is not None and offset - last <= BAND // 2:
                        continue
                    last = offset
                    near = words[max(0, offset - BAND):offset + len(texts[number]) + BAND].tobytes()
                    if not all(_holds(near, g) for g in needed[number]):
                        continue
                    matched = align(texts[number], words, offset)
                    share = matched.bit_count() / len(texts[number])
                    if share < min_coverage:
                        continue
                    first = offset - BAND
                    start, end = first + (matched & -matched).bit_length() - 1, first + matched.bit_length()
                    inside = words[start:end].tobytes()
                    if (all(_holds(inside, g) for g in needed[number])
                            and not any(_holds(inside, g) for g in barred[number])):
                        found.append((start, end, templates[number][0], share, matched >> (start - first)))
            # The widest of overlapping matches of one licence stays.
            widest, near = [], defaultdict(list)
            for match in sorted(found, key=lambda m: (m[0] - m[1], -m[3], m)):
                blocks = range(match[0] // BLOCK, match[1] // BLOCK + 1)
                if not any(match[0] < k[1] and k[0] < match[1] for b in blocks for k in near[match[2], b]):
                    widest.append(match)
                    for b in blocks:
                        near[match[2], b].append(match)
            # One whose words are all in a fuller match of another licence is part of that one.
            kept, near = [], defaultdict(list)
            for match in sorted(widest, key=lambda m: (-m[4].bit_count(), -m[3], m)):
                if not any(k[0] <= match[0] and not (match[4] << (match[0] - k[0])) & ~k[4]
                           for k in near[match[0] // BLOCK]):
                    kept.append(match)
                    for b in range(match[0] // BLOCK, match[1] // BLOCK + 1):
                        near[b].append(match)
            if not kept:
                return []
            # Places count words between white space.
            number_of = np.searchsorted(_starts(text.encode()), _starts(plain.encode()), side="right") - 1
            return [{"license": name, "start": int(number_of[start]), "end": int(number_of[end - 1]) + 1,
                     "coverage": round(share, 4)}
                    for start, end, name, share, _ in sorted(kept, key=lambda m: (m[0], m[2]))]

        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([of(t.as_py()) for t in batch["text"]], _MATCH)], ["doc_id", "licenses"])

    return scan


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id, licenses`` per document: licence, first and last word (end exclusive), coverage.

    ``docs`` needs ``doc_id, text``.  Templates (licence, text) need a word or more.  Null, empty and
    shorter texts hold no licence.  Case, punctuation and white space don't matter.
    """
    ship_package_code()
    return docs.select("doc_id", "text").mapInArrow(
        _scanner(templates, min_coverage),
        "doc_id bigint, licenses array<struct<license:string,start:int,end:int,coverage:double>>")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document."""
    return find_licenses(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
