"""Text operators against plain versions of themselves, on small rows made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm.decontamination import drop_contaminated, match_benchmark
from crashlens.llm.encoding import TextEncoder, read_file
from crashlens.llm.license_scan import PHRASES, TemplateAutomaton, scan_licenses
from crashlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from crashlens.llm.packing import best_cuts, pack_documents
from crashlens.llm.token_counts import TokenCounter, count_tokens
from crashlens.llm.token_files import TokenFile, read_token_files, write_token_files
from crashlens.llm.words import FOLD, hash_word, texts, word_hashes

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, id string, key string, part int, row string"


def words(text):
    return WORDS.findall((text or "").translate(LOWER))


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_texts():
    """Nulls, empty and long texts, repeats, odd white space, marks and special strings."""
    dice = random.Random(3)
    parts = ["a", "B", "é", " ", "  ", "\n", ".", ",", "'s", "'", "1", "<|endoftext|>", "\t", "\xa0", "ß", "́", "the", "日", "\x1c", "_", "Σ"]
    made = ["".join(dice.choice(parts) for _ in range(dice.randint(1, 14))) for _ in range(300)]
    return [None, "", " ", "Licensed under the MIT License.", *made, " ".join(dice.choice(made) for _ in range(4000)), made[0], made[0]]


@pytest.fixture(scope="module")
def odd_docs(spark, odd_texts):
    rows = [(k if k % 7 else None, t, "x", None, k, "y") for k, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_words_equal_the_pattern(odd_texts):
    import pyarrow as pa

    for part in texts(pa.array(odd_texts), max_bytes=50):
        hashes, before = word_hashes(part)
        for k in range(len(part.bounds) - 1):
            assert [hash_word(w) for w in words(odd_texts[part.first + k])] == hashes[before[k] : before[k + 1]].tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(odd_texts, name):
    encode = TextEncoder(read_file(vocabulary(name)), memory=50)
    for text in odd_texts:
        assert encode.encode(text).tolist() == encode.library.encode(text or "", add_special_tokens=False).ids


def test_plain_words_are_remembered_once():
    encode = TextEncoder(read_file(vocabulary("word_bpe_49k.json")))
    encode.encode("a plain word, remembered")
    assert set(encode.after_space) == {"plain", "word,", "remembered"} and set(encode.words) == {"a", "word"}


def test_counts_equal_the_library_for_any_chunks(odd_texts):
    definition = read_file(vocabulary("word_bpe_49k.json"))
    counter, library = TokenCounter(definition), TextEncoder(definition).library
    for text in odd_texts:
        expected = len(library.encode(text or "", add_special_tokens=False).ids)
        assert {counter.count(text, size) for size in (5, 64, 1 << 16)} == {expected}


def test_token_counts_keep_every_row(odd_docs, odd_texts):
    rows = count_tokens(odd_docs, vocabulary("word_bpe_49k.json"), limit=100).collect()
    assert len(rows) == len(odd_texts)
    assert sum(r.n_bytes for r in rows) == sum(len((t or "").encode()) for t in odd_texts)
    assert all(r.over_limit == (r.n_tokens > 100) for r in rows)


def test_token_files_round_trip(spark, odd_docs, tmp_path):
    path = vocabulary("word_bpe_49k.json")
    manifest = write_token_files(odd_docs, path, 2, str(tmp_path / "ids"))
    library, start = TextEncoder(read_file(path)).library, 0
    read = read_token_files(manifest).orderBy("start").collect()
    assert [r.doc_id is not None for r in read] == sorted(r.doc_id is not None for r in read)
    assert [r.doc_id for r in read if r.doc_id] == sorted(r.doc_id for r in read if r.doc_id)
    by_id = {r.doc_id: r.text for r in odd_docs.collect()}
    for r in read:
        assert r.start == start
        start += r.n_tokens
        if r.doc_id:
            ids = [*library.encode(by_id[r.doc_id] or "", add_special_tokens=False).ids, 2]
            assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_damaged_frame_is_noticed(odd_docs, tmp_path):
    row = write_token_files(odd_docs, vocabulary("word_bpe_49k.json"), 2, str(tmp_path / "ids")).head()
    file = TokenFile(row.path)
    assert len(file.ids(len(file.keys) - 1)) == file.counts[-1]
    file.table[0, 2] ^= 1
    with pytest.raises(ValueError):
        file.ids(0)


def test_cuts_are_the_cheapest():
    dice = random.Random(1)
    for _ in range(60):
        places = sorted({0, *(dice.randrange(1, 40) for _ in range(12)), 40})
        places = [p for p in range(41) if p in places or p % 8 == 0]
        penalties = [dice.choice([0, 1, 3]) for _ in places]
        cuts = best_cuts(places, penalties, 8)
        penalty, least = dict(zip(places, penalties)), {0: 0}
        for p in places[1:]:
            least[p] = penalty[p] + min(least[q] + 8 - (p - q) for q in places if 0 < p - q <= 8)
        cost = sum(penalty[b] + 8 - (b - a) for a, b in zip(cuts, cuts[1:]))
        assert (cuts[0], cuts[-1]) == (0, 40) and cost <= least[40]


def test_packing_loses_no_token(odd_docs, odd_texts):
    path = vocabulary("byte_bpe_50k.json")
    pieces = pack_documents(odd_docs, path, 1, width=64, buffer_ids=500).toPandas()
    library = TextEncoder(read_file(path)).library
    assert pieces.length.sum() == sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for t in odd_texts)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 64
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
    for key, own in pieces.dropna(subset=["doc_id"]).sort_values("start").groupby("doc_id"):
        ids = [*library.encode(odd_texts[int(key)] or "", add_special_tokens=False).ids, 1]
        for p in own.itertuples():
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start : p.start + p.length], "<u4").tobytes())


def test_benchmark_matches_equal_brute_force(spark):
    dice = random.Random(5)
    item = [" ".join(dice.choice("a b c d e f".split()) for _ in range(n)) for n in (14, 3, 12)]
    docs = [None, "", "x " + item[0] + " y", "b", item[1].upper() + "! z", " ".join(dice.choice("a b c d e f".split()) for _ in range(3000)), item[2][:9]]
    docs += [docs[2]]
    table = spark.createDataFrame([(k, t, "i", "k", 1, "r") for k, t in enumerate(docs)], SCHEMA)
    items = spark.createDataFrame([*enumerate(item), (7, None), (None, "x y")], "item_id bigint, text string")
    windows = [(str(k), tuple(w[i : i + 10])) for k, t in enumerate(item) for w in [words(t)] for i in range(max(1, len(w) - 9))]
    found = {r.doc_id: r for r in match_benchmark(table, items, block_bytes=20).collect()}
    assert len(found) == len(docs)
    for k, text in enumerate(docs):
        have, hit, ids = words(text), set(), set()
        for name, window in windows:
            for at in range(len(have) - len(window) + 1):
                if tuple(have[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    ids.add(name)
        assert (found[k].n_words, found[k].n_hit, found[k]["items"]) == (len(have), len(hit), sorted(ids))
    clean = {k for k in found if not found[k].n_hit}
    assert {r.doc_id for r in drop_contaminated(table, items).collect()} == clean
    assert drop_contaminated(table, items.limit(0)).count() == len(docs)


def test_words_out_of_place_are_near_matches(spark):
    docs = spark.createDataFrame([(1, "one two big three four five"), (2, "five four three two one")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "one two three four five")], "item_id bigint, text string")
    rows = {r.doc_id: r for r in match_benchmark(docs, items, slop=1).collect()}
    assert (rows[1].n_hit, rows[1].near_items, rows[2].near_items) == (0, ["1"], [])


def test_template_regions():
    automaton = TemplateAutomaton("x", 'a <<beginOptional>>b c <<endOptional>><<var;match="[0-9]+">> d <<var;match=".+">> e')
    accepts = {t: automaton.accept(t.encode().translate(FOLD).split(), 0) for t in ("a 1 d x e", "a b c 22 d x y e", "a b 1 d x e", "a 1 d e", "a x d y e")}
    assert accepts == {"a 1 d x e": 5, "a b c 22 d x y e": 8, "a b 1 d x e": 0, "a 1 d e": 0, "a x d y e": 0}


def test_license_phrases_equal_brute_force(spark):
    docs = [None, "", "Released UNDER the-MIT License; under the mit license", "CC BY-NC 4.0", "the gnu general public license", "Licensed under the GNU General Public License, version 3."]
    rows = {r.doc_id: r for r in scan_licenses(spark.createDataFrame([(k, t, "i", "k", 1, "r") for k, t in enumerate(docs)], SCHEMA)).collect()}
    for k, text in enumerate(docs):
        have = words(text)
        places = [i for p in PHRASES for i in range(len(have)) if have[i : i + len(p.split())] == p.split()]
        ends = (min(places), max(places)) if places else (None, None)
        assert (rows[k].n_words, rows[k].n_base, rows[k].first_word, rows[k].last_word) == (len(have), len(places), *ends)
        assert 0 <= rows[k].score <= 1
    assert [rows[k].labels for k in range(6)] == ["", "", "mit", "cc-by-nc", "", "gpl-3"]


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
   the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
   from this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT
NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as
published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""


def test_licences_need_their_whole_wording(spark):
    """Each licence as published, then with a term changed or added for the test."""
    two_clauses = BSD[: BSD.index("3. Neither")] + BSD[BSD.index("THIS SOFTWARE") :]
    expected = [
        (MIT, "mit"), (MIT.replace("sublicense, and/or sell", "and/or lend"), ""), (MIT.replace("\n\nTHE SOFTWARE", " It shall do no harm.\n\nTHE SOFTWARE"), ""),
        (BSD, "bsd"), (two_clauses, "bsd"), (BSD.replace("2. Redis", "2. No military use. Redis"), ""), (BSD[:200], ""),
        (GPL, "gpl-3"), (GPL.replace("version 3", "version 2"), ""), (GPL.replace("GNU General", "GNU Lesser General"), ""),
    ]
    table = spark.createDataFrame([(k, f"Notes. {text} More notes.") for k, (text, _) in enumerate(expected)], "doc_id bigint, text string")
    assert [r.labels for r in scan_licenses(table).orderBy("doc_id").collect()] == [label for _, label in expected]


def test_near_duplicates_share_a_class(spark):
    dice = random.Random(9)
    base = [[f"w{dice.randrange(10**6)}" for _ in range(200)] for _ in range(30)]
    docs = []
    for text in base:
        near = text.copy()
        near[50] = "changed"
        docs += [" ".join(text), " ".join(near), " ".join(text)]
    docs += [None, None, "", "", "!!", "one", "one"]
    table = spark.createDataFrame([(k, t, "i", "k", 1, "r") for k, t in enumerate(docs)], SCHEMA)
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(table).collect()}
    assert classes == {k: k - k % 3 for k in range(90)} | {90: 90, 91: 91, 92: 92, 93: 92, 94: 94, 95: 95, 96: 95}
    kept = drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, c in classes.items() if k == c}


def test_classes_without_an_id_of_their_own_are_kept(spark):
    """Null ids and an id that two different texts share."""
    rows = [(None, "one two"), (None, "three four"), (None, "three four"), (None, "five"), (1, "six"), (1, "seven eight"), (2, "six"), (None, None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.text or "", r.doc_id or 0) for r in kept) == [("", 0), ("five", 0), ("one two", 0), ("seven eight", 1), ("six", 1), ("three four", 0)]


def test_separately_edited_copies_share_a_class(spark):
    """Copies with seven changed words each are near their original, but not near each other."""
    dice = random.Random(4)
    text = [f"w{dice.randrange(10**6)}" for _ in range(404)]
    docs = [text]
    for k in range(1000):
        copy = text.copy()
        for at in dice.sample(range(5, 399), 7):
            copy[at] = f"new{k}at{at}"
        docs.append(copy)
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(docs)], "doc_id bigint, text string").repartition(4)
    assert near_duplicate_classes(table).select("class_id").distinct().count() == 1


def test_chains_of_near_texts_are_not_broken(spark):
    """Each text is near the next one only, so no text of a bucket is near all others."""
    dice = random.Random(8)
    docs = []
    for _ in range(20):
        words_of_chain = [f"w{dice.randrange(10**6)}" for _ in range(400 + 30 * 39)]
        docs += [" ".join(words_of_chain[30 * k : 30 * k + 400]) for k in range(40)]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string").repartition(4)
    assert {(r.doc_id, r.class_id) for r in near_duplicate_classes(table).collect()} == {(k, k - k % 40) for k in range(800)}


@pytest.mark.parametrize(
    "job",
    [
        near_duplicate_classes,
        drop_near_duplicates,
        scan_licenses,
        lambda d: match_benchmark(d, d.select(F.col("doc_id").alias("item_id"), "text")),
        lambda d: count_tokens(d, vocabulary("word_bpe_49k.json")),
        lambda d: pack_documents(d, vocabulary("byte_bpe_50k.json"), 1),
    ],
)
def test_empty_tables_give_no_rows(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0


def test_blocks_of_a_benchmark_find_the_same(spark):
    dice = random.Random(8)
    texts = [" ".join(dice.choice("abcdefgh") for _ in range(dice.randrange(1, 40))) for _ in range(300)]
    docs = spark.createDataFrame([(k, f"{t} {texts[-k]}") for k, t in enumerate(texts)], "doc_id bigint, text string")
    items = spark.createDataFrame([(f"item {k // 2}", t) for k, t in enumerate(texts[:60])], "item_id string, text string")
    whole, cut = (match_benchmark(docs, items, width=4, block_bytes=n).orderBy("doc_id").collect() for n in (1 << 20, 400))
    assert whole == cut and all(r["items"] for r in whole[:60])
