"""The corpus operators against plain versions of what they compute. All texts and pages here are made up for the tests."""

import base64
import hashlib
import os
import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm import archives, contamination, jaccard, licenses, neighbours, packing, quality, repeats, token_counts, toxicity
from cartwheel.llm.graphs import components
from cartwheel.llm.queries import read, tokenizer
from cartwheel.llm.words import ALPHANUMERIC, word_blocks

DOCS = "doc_id long, text string, n_words string, id string, path string"  # the last three clash with names that operators use
VISIBLE = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts():
    """Random texts with copies, edited copies, shared passages, odd characters, nulls and a very long text."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Éte", "straße", "x-y", "A.", "日本"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    base = [text(n) for n in (1, 3, 4, 12, 13, 14, 60, 90, 250, 400)]
    passage = text(40)
    edited = []
    for x in base[6:]:
        for share in (0.01, 0.03, 0.05):
            edited.append(" ".join(w if rng.random() > share else "edit" for w in x.split()))
    odd = [None, "", "  \n ", " ", "a\x1cb", base[8] + "\n\n" + passage, passage + "  " + base[7], "same " * 300, text(30_000)]
    return [*base, *base, *edited, *edited[:4], *odd]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    order = random.Random(1).sample(sorted(texts), len(texts))
    return spark.createDataFrame([(i, texts[i], "x", "y", None) for i in order], DOCS).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_contamination(spark, docs, texts, nothing, monkeypatch):
    items = [(1, texts[8][:300]), (2, "w1"), (3, None), (4, "!!"), (None, "w2 w3"), (1, texts[8][:300]), (5, texts[9].upper())]
    table = spark.createDataFrame(items, "item_id int, text string")
    windows = {}
    for item, text in items:
        words = ALNUM.findall(lower(text))
        for k in range(max(min(1, len(words)), len(words) - 12)):
            windows.setdefault(tuple(words[k : k + 13]), set()).add(item)
    for limit in (contamination.AUTOMATON_TEXT_BYTES, 700):  # one automaton, then several
        monkeypatch.setattr(contamination, "AUTOMATON_TEXT_BYTES", limit)
        found = by_id(contamination.find_contamination(docs, table))
        assert len(found) == len(texts)
        for i, text in texts.items():
            words, hit, matching = ALNUM.findall(lower(text)), set(), set()
            for n in {len(w) for w in windows}:
                for k in range(len(words) - n + 1):
                    if own := windows.get(tuple(words[k : k + n])):
                        hit.update(range(k, k + n))
                        matching |= own
            assert (found[i]["n_words"], found[i]["n_hit"]) == (len(words), len(hit))
            assert set(found[i]["items"]) == {str(x) for x in matching if x is not None}
            assert sum(len(ALNUM.findall(lower(text[r["start"] : r["end"]]))) for r in found[i]["runs"]) == len(hit)
    assert contamination.find_contamination(nothing, table).count() == 0
    assert {r["n_hit"] for r in contamination.find_contamination(docs, table.limit(0)).collect()} == {0}


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 12)) * rng.uniform(0.5, 2, size=(600, 1))
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(600, None), (620, [0.0] * 12), (640, [None] + [1.0] * 11), (660, [float("nan")] * 12), (680, [1.0]), (None, [1.0] * 12), (700, [float("inf")] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 600, 20))
    hits = 0
    for query, near in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -scores))[:20]
        hits += len(set(best.tolist()) & {v for _, v, _ in near})
        assert [r for r, _, _ in near] == list(range(1, 21))
        assert np.allclose([s for _, _, s in near], [scores[v] for _, v, _ in near])
    assert hits / (20 * len(found)) >= 0.9
    few = neighbours.nearest(table.where("vec_id < 5"), F.col("vec_id") == 0)
    assert few.count() == 4
    assert neighbours.nearest(table.limit(0), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize(("count", "every", "block_rows"), [(5000, 20, neighbours.BLOCK_ROWS), (1600, 2, 150)])  # the second deals the queries of each block to several groups
def test_most_nearest_neighbours_lie_in_the_windows(spark, monkeypatch, count, every, block_rows):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(count, 24))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").repartition(4)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    found = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest(table, F.col("vec_id") % every == 0).collect()}
    hits = 0
    for query in range(0, count, every):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += sum((query, int(i)) in found for i in np.argsort(-scores)[:20])
    assert len(found) == count // every * 20
    assert hits >= 0.9 * len(found)


@pytest.mark.parametrize(("percent", "shingle"), [(85, 4), (80, 5)])
def test_similar_documents(docs, texts, nothing, percent, shingle):
    sets = {}
    for i, text in texts.items():
        words = VISIBLE.findall(lower(text))
        sets[i] = {tuple(words[k : k + shingle]) for k in range(max(min(1, len(words)), len(words) - shingle + 1))}
    root = {i: i for i in texts}
    for a, b in sorted(combinations(texts, 2)) * 3:  # labels settle after a few passes
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            root[a] = root[b] = min(root[a], root[b])
    found = by_id(jaccard.similar_documents(docs, percent, shingle))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), root[i]) for i in texts}
    assert jaccard.similar_documents(nothing).count() == 0


def test_sets_in_too_few_cells_still_meet(docs, monkeypatch):
    expected = {i: r["component_id"] for i, r in by_id(jaccard.similar_documents(docs)).items()}
    bands = jaccard._bands
    monkeypatch.setattr(jaccard, "_bands", lambda n, percent: [(b, cells and needed, needed) for b, cells, needed in bands(n, percent)])
    assert {i: r["component_id"] for i, r in by_id(jaccard.similar_documents(docs)).items()} == expected


def test_large_tiles_are_compared_in_slices(docs, monkeypatch):
    expected = {i: r["component_id"] for i, r in by_id(jaccard.similar_documents(docs)).items()}
    monkeypatch.setattr(jaccard, "TILE_SETS", 2)
    assert {i: r["component_id"] for i, r in by_id(jaccard.similar_documents(docs)).items()} == expected


def test_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(40, 50), (50, 45), (7, 7), (60, None)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {40: 40, 45: 40, 50: 40}


def test_quality(spark):
    rng = random.Random(2)
    good = [" ".join(rng.choices([f"word{i}" for i in range(300)], k=rng.randint(40, 200))) for _ in range(150)]
    bad = [("spam " * rng.randint(20, 90)) + "| menu |" * rng.randint(5, 20) for _ in range(150)]
    rows = [(i, x, "en", "a" if i % 2 else None) for i, x in enumerate([*good, *bad, None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 300, 3)] + [(None, 1), (5, None)], "doc_id long, quality int")
    found = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, labels).collect()}
    assert len(found) == 302
    assert np.mean([(found[i] >= 0.5) == (i < 150) for i in range(300) if i % 3]) > 0.95
    assert {r["score"] for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), labels).count() == 0


def test_archives(spark, tmp_path):
    fake = "before\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 7\r\n\r\npayload\r\n\r\nWARC/1.0\r\nafter"
    pages = [(3, "http://a/ b", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://c", fake), (4, "http://d", None), (5, "http://e", ""), (6, "u", "WARC/1.0\r\n"), (7, "u", fake)]
    pages += [(i, f"https://Example.com/page/{i}?id={i % 7}\\x\t", f"page {i} " * (i % 50)) for i in range(10, 200)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    first = {}
    for i, _, html in sorted(pages):
        first.setdefault(html or "", i)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split in (previous, "700"):  # records within a task, then over many
            path = str(tmp_path / f"archives-{split}")
            archives.write_archives(table.repartition(2), path)
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            found = {int(r["page_id"]): r for r in archives.read_archives(spark, path).collect()}
            spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
            assert len(found) == len(pages)
            escaped = {i: re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or "") for i, url, _ in pages}
            assert {i: r["url"] for i, r in found.items()} == escaped
            for i, _, html in pages:
                data, r = (html or "").encode(), found[i]
                own = first[html or ""] == i
                assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
                assert (r["record_type"], r["refers_to"]) == (("response", None) if own else ("revisit", str(first[html or ""])))
                assert r["payload"] == (data if own else None)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_archives_of_other_writers(spark, tmp_path):
    record = lambda version, kind, fields, block: f"WARC/{version}\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{kind}>\r\n{fields}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
    about = "software: made up\r\nformat: WARC File Format 1.1 (WARC/1.1\r\n)\r\n\r\nisPartOf: tests"
    for version in ("1.0", "1.1"):
        file = tmp_path / version / "a.warc"
        file.parent.mkdir()
        file.write_bytes((record(version, "warcinfo", "Content-Type: application/warc-fields\r\n", about) + record(version, "response", "Content-Type: application/http; msgtype=response\r\nWARC-Target-URI: http://a/\r\n", "HTTP/1.1 200 OK\r\n\r\n<p>WARC/1.0 and WARC/2.0</p>") + record(version, "resource", "Content-Type: text/plain\r\n", "plain\r\n\r\ntext")).encode())
        found = {r["record_type"]: bytes(r["payload"]).decode() for r in archives.read_archives(spark, str(file.parent)).collect()}
        assert found == {"warcinfo": about, "response": "<p>WARC/1.0 and WARC/2.0</p>", "resource": "plain\r\n\r\ntext"}
    (tmp_path / "1.1" / "b.warc").write_text("WARC/0.18\r\nContent-Length: 0\r\n\r\n\r\n\r\n")
    with pytest.raises(ValueError, match="b.warc"):
        archives.read_archives(spark, str(tmp_path / "1.1"))


def test_license_expressions_of_any_length(spark):
    names = [f"LicenseRef-{i:04}" for i in range(400)]
    text = "SPDX-License-Identifier: " + " OR ".join(names) + "\nMIT AND nothing"
    row = licenses.find_licenses(spark.createDataFrame([(1, text, None, None, None)], DOCS)).first()
    assert [x["license"] for x in row["licenses"]] == names


def test_licenses(spark, nothing):
    filler = "some words of the page " * 20
    long_notice = licenses.NOTICES[2][1]
    rows = [(1, f"{filler} licensed under the APACHE License, version 2.0. {filler}"), (2, filler), (3, None), (4, ""), (5, "All rights reserved."), (6, filler + long_notice.replace("obtaining", "getting", 1)[:500]),
            (7, "Released under the MIT License.\nAll rights reserved"), (8, "all rights"), (9, "rights reserved all"), (10, filler + long_notice)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {i: [x["license"] for x in r["licenses"]] for i, r in by_id(licenses.find_licenses(docs)).items()}
    reserved = "LicenseRef-All-Rights-Reserved"
    assert found == {1: ["Apache-2.0"], 2: [], 3: [], 4: [], 5: [reserved], 6: [], 7: ["MIT", reserved], 8: [], 9: [], 10: ["MIT"]}
    assert licenses.find_licenses(nothing).count() == 0


def test_licenses_that_differ_in_a_few_words(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    clauses = ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
               "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
               "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."]
    bsd = lambda n: " ".join([licenses._BSD + ":", *(f"{i + 1}. {x}" for i, x in enumerate(clauses[:n]))])
    example = "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n" + "terms " * 50 + "Copyright (C) <year> <name of author>\n" + gnu.format("General Public License", 3)
    expected = {
        "licensed under the GNU General Public License, version 2": "GPL-2.0-only", "licensed under the GNU General Public License, version 3": "GPL-3.0-only",
        "under the GNU General Public License v3 or later": "GPL-3.0-or-later", gnu.format("General Public License", 2): "GPL-2.0-or-later", gnu.format("General Public License", 3): "GPL-3.0-or-later",
        gnu.format("Lesser General Public License", "2.1"): "LGPL-2.1-or-later", gnu.format("Affero General Public License", 3): "AGPL-3.0-or-later", example: "GPL-3.0-only",
        bsd(2): "BSD-2-Clause", bsd(3): "BSD-3-Clause", licenses._ISC + ", provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0", "Creative Commons Attribution-ShareAlike 4.0 International": "CC-BY-SA-4.0", "CC0 1.0 Universal": "CC0-1.0",
        "// SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0 OR MIT) AND Zlib */ x": "GPL-2.0-or-later,MIT,Zlib", "SPDX-License-Identifier: GPL-2.0+": "GPL-2.0-or-later", "SPDX-License-Identifier": "",
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string").coalesce(1)
    found = by_id(licenses.find_licenses(docs))
    assert {text: ",".join(x["license"] for x in found[i]["licenses"]) for i, text in enumerate(expected)} == expected


def test_packing(docs, texts, nothing):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json")).collect()
    ids, windows = {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        own = ids.setdefault(p["doc_id"], [])
        assert p["start"] == len(own)
        own += np.frombuffer(p["token_ids"], "<u4").tolist()
        windows.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert ids == {i: [*library.encode(x or "", add_special_tokens=False).ids, 0] for i, x in texts.items()}
    for window in windows.values():
        at = 0
        for offset, length in sorted(window):
            assert offset == at
            at += length
        assert at <= 1024
    assert packing.pack_documents(nothing, tokenizer("byte_bpe_50k.json")).count() == 0


def test_differencing_balances_windows():
    rng = random.Random(4)
    lengths = [rng.randint(1, 128) for _ in range(200)]
    made = packing.balanced(lengths, 8)
    sums = [sum(lengths[i] for i in w) for w in made]
    assert sorted(i for w in made for i in w) == list(range(200)) and max(sums) - min(sums) <= 2
    assert sorted(map(len, packing.windows_within([60, 60, 60], 100))) == [1, 1, 1]


@pytest.mark.parametrize("text", ["<|endoftext|> a", "a  b\n\n c \n d", " lead", "trail ", "ΑΣ Σ İ é", "don't WE'LL", "x\x1c y\x85z", "😀😀 12345", "\n", " "])
def test_token_ids_and_counts_are_the_librarys(text):
    for name, own in (("byte_bpe_50k.json", lambda f: len(packing.ByteLevelEncoder(f).encode([text])[0])), ("word_bpe_49k.json", lambda f: token_counts.MergeCounter(f).count(text))):
        with open(tokenizer(name), encoding="utf-8") as f:
            assert own(f.read()) == len(Tokenizer.from_file(tokenizer(name)).encode(text, add_special_tokens=False).ids)


def test_token_counts(docs, texts, nothing):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    found = by_id(token_counts.count_tokens(docs, tokenizer("word_bpe_49k.json")))
    for i, text in texts.items():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i]["n_bytes"], found[i]["n_tokens"], found[i]["over_limit"]) == (len((text or "").encode()), n, n > 2048)
    assert token_counts.count_tokens(nothing, tokenizer("word_bpe_49k.json")).count() == 0


def without_repeats(texts, window=13):
    first, words = {}, {i: VISIBLE.findall(x or "") for i, x in texts.items()}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    kept = {}
    for i, own in words.items():
        gone = {j for k in range(len(own) - window + 1) if first[tuple(own[k : k + window])] < i for j in range(k, k + window)}
        kept[i] = [w for j, w in enumerate(own) if j not in gone]
    return words, kept


def test_repeats(docs, texts, nothing, monkeypatch):
    words, kept = without_repeats(texts)
    for at_once in (repeats.SORTED_AT_ONCE, 100):  # repeats meet in the task that reads them, then in subtrees
        monkeypatch.setattr(repeats, "SORTED_AT_ONCE", at_once)
        found = by_id(repeats.remove_repeats(docs))
        for i, text in texts.items():
            assert VISIBLE.findall(found[i]["kept"] or "") == kept[i]
            assert (found[i]["n_words"], found[i]["n_removed"]) == (len(words[i]), len(words[i]) - len(kept[i]))
            assert len(kept[i]) < len(words[i]) or found[i]["kept"] == text
    assert repeats.remove_repeats(nothing).count() == 0


def test_repeats_with_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(1, text), (1, text), (2, "start " + text), (2, text + " end"), (None, text)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["kept"].strip()) for r in found) == [(0, text), (1, text), (1, text), (2, "end"), (2, "start")]


def test_whole_copies_take_no_part_in_the_search_for_repeats(spark, monkeypatch):
    text, short = " ".join(f"w{i}" for i in range(20)), " ".join(f"s{i}" for i in range(12))
    rows = [(i, f" {text} ") for i in range(1, 40)] + [(i, short) for i in range(40, 50)] + [(50, text + " end"), (None, f" {text} ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    searched = []
    search = repeats.repeated_passages
    monkeypatch.setattr(repeats, "repeated_passages", lambda found, *args: searched.append(found.count()) or search(found, *args))
    found = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    assert searched == [4]
    assert {i: (r["n_words"], r["n_removed"], r["kept"]) for i, r in found.items()} == {
        None: (20, 0, f" {text} "), 1: (20, 0, f" {text} "), 50: (21, 20, " end"),
        **{i: (20, 20, "  ") for i in range(2, 40)}, **{i: (12, 0, short) for i in range(40, 50)}}


def test_repeats_within_a_task_leave_it_in_few_batches():
    text = " ".join(f"w{i}" for i in range(2000))
    batch = pa.RecordBatch.from_arrays([pa.array(range(50), pa.int64()), pa.array([f"{i} {text}" for i in range(50)]), pa.array([0] * 50, pa.int32())], names=["id", "text", "variant"])
    sent = list(repeats._suffixes(13, 8, 6)(iter([batch])))
    assert len(sent) == 2 and sent[1].num_rows <= 64


def test_a_task_holds_its_sorted_words_once():
    texts = pa.array([" ".join(map(str, range(i * 3000, i * 3000 + 3000))) for i in range(350)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(350), pa.int64()), texts, pa.array([0] * 350, pa.int32())], names=["id", "text", "variant"])
    tracemalloc.start()
    try:
        sizes = [x.nbytes for x in repeats._suffixes(13, 8, 6)(iter([batch]))]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(sizes) > 24 * 350 * 2988 and max(sizes) < 4 << 20
    assert peak < 4 * sum(sizes)


def test_toxicity(spark):
    rng = random.Random(6)
    rows = []
    for i in range(900):
        words = rng.choices([f"word{j}" for j in range(500)], k=rng.randint(30, 200))
        if i % 5 == 0:
            for _ in range(6):
                words.insert(rng.randrange(len(words)), rng.choice(["grobble", "snarfy", "plonk"]))  # invented insults
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(900) if i % 3] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    found = by_id(toxicity.score_toxicity(docs, model))
    assert len(found) == 902 and all(0 <= r["score"] <= 1 for r in found.values())
    assert np.mean([(found[i]["score"] >= 0.7) == (i % 5 == 0) for i in range(0, 900, 3)]) > 0.97
    assert found[900]["score"] == found[901]["score"] == min(r["score"] for r in found.values())
    passage = found[0]["passages"][0]
    assert re.search("grobble|snarfy|plonk", rows[0][1][passage["start"] : passage["end"]])
    # A clean word whose hash starts like that of an invented insult does not share its weight.
    hashes = next(word_blocks(pa.array(["grobble " + " ".join(f"clean{i}" for i in range(1_500_000))]), ALPHANUMERIC)).hashes >> np.uint64(46)
    twin = f"clean{np.flatnonzero(hashes[1:] == hashes[0])[0]}"
    alike = by_id(toxicity.score_toxicity(spark.createDataFrame([(1, "grobble " * 9), (2, f"{twin} " * 9)], "doc_id long, text string"), model))
    assert alike[1]["passages"] and not alike[2]["passages"]
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
    unlearned = toxicity.fit_toxicity(docs, labels.limit(0))
    assert len({r["score"] for r in toxicity.score_toxicity(docs, unlearned).collect()}) == 1


def test_long_texts_reach_python_in_small_batches(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    session.range(0, 400, 1, 1).select("id", F.repeat(F.lit("word "), 20_000).alias("text")).write.parquet(f"{tmp_path}/documents.parquet")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [len(batch)], "bytes": [batch.nbytes]})

    found = read(session, str(tmp_path), "documents").mapInArrow(sizes, "rows long, bytes long").toPandas()
    assert found["rows"].sum() == 400
    assert found["bytes"].max() < 5 << 20


def test_maximal_segments():
    rng = np.random.default_rng(8)
    for _ in range(200):
        scores = rng.integers(-4, 5, rng.integers(0, 14)).astype(float)
        found = toxicity.maximal_segments(scores)
        assert found == maximal_by_definition(scores, 0)


def maximal_by_definition(scores, offset):
    """The best segment, the shortest of equal ones, and those of what lies on both sides of it."""
    best = max(((scores[a:b].sum(), a - b, -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    a, b = -best[2], -best[2] - best[1]
    return [*maximal_by_definition(scores[:a], offset), (a + offset, b + offset, best[0]), *maximal_by_definition(scores[b:], b + offset)]


def test_pieces_of_a_lake_folder(spark, sf001):
    assert os.environ["TOKENIZER_DIR"]
    from cartwheel.llm import queries
    assert queries.benchmark_contamination(spark, sf001).where("contaminated").count() > 0
