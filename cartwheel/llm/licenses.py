"""License notices in documents, found by MinHash over text windows and verified exactly."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import schema_of
from cartwheel.llm.words import ALPHANUMERIC, Words, small_batches, windows, word_blocks


class Notice(NamedTuple):
    """A text that names a license if the distinguishing `words` stand in it or within the next `reach` words."""

    license: str
    text: str
    words: tuple[str, ...] = ()
    reach: int = 0


#: In place of a license: the identifiers that follow the text are read.
IDENTIFIERS = "*"
#: In place of a license: an example of a notice, as license texts hold, which says nothing about the document.
EXAMPLE = ""


def _gnu(name: str, license: str, version: str, title: str, work: str = "program") -> Iterator[Notice]:
    """Notices of a version of a GNU license, alone or with all later ones, and its full text."""
    yield Notice(f"{license}-only", title)
    published = f"under the terms of the {name} as published by the Free Software Foundation"
    for text, reach in ((f"under the {name}", 8), (f"terms of the {name}", 8), (published, 16)):
        for number in (f"version {version}", f"v{version}", f"v {version}"):
            yield Notice(f"{license}-only", text, (name, number), reach)
            for later in ("or later", "any later version"):
                yield Notice(f"{license}-or-later", text, (name, number, later), reach)
    yield Notice(EXAMPLE, f"name of author This {work} is free software you can redistribute it and or modify it {published}", ("name of author", "any later version"), 16)


def _numbered(name: str, license: str, version: str) -> Iterator[Notice]:
    for text in (f"under the {name}", f"terms of the {name}", f"subject to the {name}"):
        yield Notice(license, text, (version,), 4)
    yield Notice(license, f"{name} Version {version}")


def _creative_commons() -> Iterator[Notice]:
    parts = {"": "", "-SA": " ShareAlike", "-NC": " NonCommercial", "-ND": " NoDerivatives", "-NC-SA": " NonCommercial ShareAlike", "-NC-ND": " NonCommercial NoDerivatives"}
    for version in ("4.0", "3.0", "2.0"):
        for short, long in parts.items():
            yield Notice(f"CC-BY{short}-{version}", "CC BY", (f"CC BY{short} {version}",), 4)
            yield Notice(f"CC-BY{short}-{version}", "Creative Commons Attribution", (f"Attribution{long} {version}",), 4)


_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_CLAUSES = ("must reproduce the above copyright notice", "to endorse or promote products", "All advertising materials mentioning features")
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

#: Common notices and the openings of full texts by the SPDX identifier of their license. Of notices that overlap the longest counts.
NOTICES = [
    Notice("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Notice("MIT", "under the MIT License"),
    Notice("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Notice("MIT", "terms of the MIT License"),
    *_numbered("Apache License", "Apache-2.0", "2.0"),
    *_gnu("GNU General Public License", "GPL-2.0", "2", "GNU General Public License Version 2, June 1991"),
    *_gnu("GNU General Public License", "GPL-3.0", "3", "GNU General Public License Version 3, 29 June 2007"),
    *_gnu("GNU Lesser General Public License", "LGPL-2.1", "2.1", "GNU Lesser General Public License Version 2.1, February 1999", "library"),
    *_gnu("GNU Lesser General Public License", "LGPL-3.0", "3", "GNU Lesser General Public License Version 3, 29 June 2007", "library"),
    *_gnu("GNU Library General Public License", "LGPL-2.0", "2", "GNU Library General Public License Version 2, June 1991", "library"),
    *_gnu("GNU Affero General Public License", "AGPL-3.0", "3", "GNU Affero General Public License Version 3, 19 November 2007"),
    Notice("LicenseRef-BSD", _BSD),
    Notice("BSD-2-Clause", _BSD, _BSD_CLAUSES[:1], 110),
    Notice("BSD-3-Clause", _BSD, _BSD_CLAUSES[:2], 110),
    Notice("BSD-4-Clause", _BSD, _BSD_CLAUSES, 110),
    *(Notice(f"BSD-{n}-Clause", text) for n in (2, 3) for text in (f"under the BSD {n}-Clause", f"under the {n}-Clause BSD")),
    Notice("0BSD", _ISC),
    Notice("ISC", _ISC, ("provided that the above copyright notice",), 8),
    Notice("ISC", "under the ISC License"),
    *_numbered("Mozilla Public License", "MPL-2.0", "2.0"),
    *_numbered("Mozilla Public License", "MPL-1.1", "1.1"),
    *_numbered("Eclipse Public License", "EPL-2.0", "2.0"),
    *_numbered("Boost Software License", "BSL-1.0", "1.0"),
    *_creative_commons(),
    Notice("CC0-1.0", "CC0 1.0"),
    Notice("CC0-1.0", "under CC0"),
    Notice("Unlicense", "This is free and unencumbered software released into the public domain"),
    Notice(IDENTIFIERS, "SPDX-License-Identifier"),
    Notice("LicenseRef-All-Rights-Reserved", "All rights reserved"),
]

#: MinHash bands of one row each. A window that holds four fifths of a notice's shingles has a Jaccard
#: similarity of 0.36 or more with it, so the chance to miss it is under 0.64 ** 32, one in a million.
BANDS = 32
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: The shingles of a text, and the notices that it may be with the hashes of their distinguishing words.
Template = tuple[np.ndarray, list[tuple[Notice, list[np.ndarray]]]]

_FOUND = pa.list_(pa.struct([("license", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("containment", pa.float64())]))


def find_licenses(docs: DataFrame, notices: list[Notice] = NOTICES, containment: float = 0.8, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find license notices in every document.

    Each text is read in windows that overlap by half, of twice a notice's length. Windows
    that have a MinHash in common with a notice are compared with it: they match if they hold at
    least `containment` of its shingles and, in or soon after them, the words that tell its license from
    similar ones. Words are runs of ASCII letters and digits and non-ASCII
    characters without regard to case; a notice with fewer words than a shingle is one shingle.

    Returns a row for each document: the id and `licenses`, for each match the license, the first and last word of
    what was found, and the share of the notice's shingles. Null and empty texts have none. The
    notices are a short list and go to every task; nothing is shuffled.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    return rows.mapInArrow(_scan(notices, containment, shingle), schema_of(rows.schema.fields[:1], "licenses array<struct<license:string,first_word:long,last_word:long,containment:double>>"))


def _scan(notices: list[Notice], containment: float, shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = _templates(notices, shingle)
        for batch in small_batches(batches):
            found: list[list[dict]] = [[] for _ in range(len(batch))]
            for words in word_blocks(batch.column(1), ALPHANUMERIC, fold=True):
                for length, groups in templates.items():
                    shingles = windows(words.hashes, length)
                    for block, at, template in _candidates(shingles, groups):
                        _verify(words, shingles, length, at, 2 * block, groups[block][template], containment, found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([_distinct(x) for x in found], _FOUND)], names=[batch.schema.names[0], "licenses"])

    return scan


def _templates(notices: list[Notice], shingle: int) -> dict[int, dict[int, list[Template]]]:
    """Texts of notices by the words in their shingles and the number of these, each with the notices that it may be."""
    texts: dict[str, list[tuple[Notice, list[np.ndarray]]]] = {}
    for notice in notices:
        texts.setdefault(notice.text, []).append((notice, [_hashes(x) for x in notice.words]))
    found: dict[int, dict[int, list[Template]]] = {}
    for text, meanings in texts.items():
        own = _hashes(text)
        if len(own):
            length = min(shingle, len(own))
            shingles = np.unique(windows(own, length))
            found.setdefault(length, {}).setdefault(len(shingles), []).append((shingles, meanings))
    return found


def _hashes(text: str) -> np.ndarray:
    return np.concatenate([words.hashes for words in word_blocks(pa.array([text]), ALPHANUMERIC, fold=True)])


def _candidates(shingles: np.ndarray, groups: dict[int, list[Template]]) -> set[tuple[int, int, int]]:
    """Templates and windows that share the smallest hash of a band: shingles of the template, start of the window, place in the group."""
    found = set()
    for band, factor in enumerate(_FACTORS if len(shingles) else ()):
        order = shingles * factor
        for block, templates in groups.items():
            if band and block == 1:  # a single shingle is the smallest in every band
                continue
            smallest = _smallest_of_blocks(order, block)
            for i, (own, _) in enumerate(templates):
                # A window is a block and the next one.
                at = np.flatnonzero(smallest == (own * factor).min())
                found.update((block, int(x) * block, i) for x in np.concatenate([at, at[at > 0] - 1]))
    return found


def _smallest_of_blocks(order: np.ndarray, block: int) -> np.ndarray:
    whole = len(order) // block * block
    rows = order[:whole].reshape(-1, block)
    smallest = reduce(np.minimum, rows.T) if block <= 8 else rows.min(axis=1)
    return smallest if whole == len(order) else np.append(smallest, order[whole:].min())


def _verify(words: Words, shingles: np.ndarray, length: int, at: int, size: int, template: Template, containment: float, found: list[list[dict]]) -> None:
    """Count the template's shingles within the window, for each text that it touches."""
    own, meanings = template
    places = at + np.flatnonzero(np.isin(shingles[at : at + size], own))
    rows = np.searchsorted(words.bounds, places, "right") - 1
    for row in np.unique(rows):
        base, end = int(words.bounds[row]), int(words.bounds[row + 1])
        inside = places[(rows == row) & (places + length <= end)]
        share = len(np.unique(shingles[inside])) / len(own)
        if share < containment:
            continue
        first, last = int(inside[0]), int(inside[-1]) + length - 1
        for notice, phrases in meanings:
            near = words.hashes[first : min(end, last + 1 + notice.reach)]
            ends = [_end_of(x, near) for x in phrases]
            if None in ends:
                continue
            spans = _identifiers(words, last, end) if notice.license == IDENTIFIERS else [(notice.license, first, max([last, *(first + x for x in ends)]))]
            found[words.first_row + row] += [{"license": name, "first_word": a - base, "last_word": b - base, "containment": share} for name, a, b in spans]


def _end_of(phrase: np.ndarray, hashes: np.ndarray) -> int | None:
    """The last word of the phrase where it first occurs."""
    at = np.flatnonzero(windows(hashes, len(phrase)) == windows(phrase, len(phrase)))
    return int(at[0]) + len(phrase) - 1 if len(at) else None


def _identifiers(words: Words, last: int, end: int) -> Iterator[tuple[str, int, int]]:
    """The licenses of the SPDX expression after a word, with the first and last word of each; exceptions to licenses are left out."""
    start = int(words.ends[last])
    stop = int(words.ends[end - 1])
    line = _line(words.data[start : stop + (words.data[stop : stop + 1] == ord("+")).sum()])
    expression = re.match(rb"[ \t]*:[^\r\n]*", line)
    operand, exception = True, False
    for x in re.finditer(rb"[A-Za-z0-9][A-Za-z0-9.+-]*", expression[0] if expression else b""):
        name = x[0].decode().rstrip(".-")
        if name.upper() in ("AND", "OR", "WITH"):
            operand, exception = True, name.upper() == "WITH"
        elif not operand:
            return
        else:
            operand = False
            if not exception:
                if old := re.fullmatch(r"([AL]?GPL-\d\.\d)(\+?)", name):
                    name = old[1] + ("-or-later" if old[2] else "-only")
                first, after = np.searchsorted(words.starts, [start + x.start(), start + x.end()])
                yield name, int(first), int(after) - 1


def _line(data: np.ndarray) -> bytes:
    """The bytes up to the first line break."""
    for at in range(0, len(data), 4096):
        breaks = np.flatnonzero(np.isin(data[at : at + 4096], (0x0A, 0x0D)))
        if len(breaks):
            return data[: at + int(breaks[0])].tobytes()
    return data.tobytes()


def _distinct(found: list[dict]) -> list[dict]:
    """Matches in the order of the text; of those that overlapping windows repeat, one, and of overlapping notices the longest."""
    single: list[dict] = []
    for x in sorted(found, key=lambda x: (x["license"], x["first_word"], -x["containment"], -x["last_word"])):
        if not single or single[-1]["license"] != x["license"] or x["first_word"] > single[-1]["last_word"]:
            single.append(x)
    kept: list[dict] = []
    for x in sorted(single, key=lambda x: x["first_word"] - x["last_word"]):
        if all(x["first_word"] > y["last_word"] or x["last_word"] < y["first_word"] for y in kept):
            kept.append(x)
    return sorted((x for x in kept if x["license"] != EXAMPLE), key=lambda x: (x["first_word"], x["license"]))
