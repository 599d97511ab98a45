"""Toxicity, passages, subwords, archives and licences on small made-up rows."""

from __future__ import annotations

import gzip
import hashlib
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from daybook.llm.licenses import file_licences
from daybook.llm.line_dedup import chunk_edges, remove_repeated_passages
from daybook.llm.subwords import PieceCodec, default_model, encoded_documents
from daybook.llm.toxicity import GENERAL_WORDS, Lexicon, learn_lexicon, lexicon_weight, toxicity
from daybook.llm.warc import archived_pages_job, chunked, dechunked, payload_of, read_archives, read_records, write_archives
from tests.llm.test_corpus_operators import prose

PLAIN = Lexicon(tuple((w, 4.0) for w in GENERAL_WORDS))


@pytest.mark.parametrize("text", ["What an idiot!", "1d10t", "ІDІОТ", "you,moron", "worthle$$ stuff", "Stupidity"])
def test_disguised_words_are_found(text):
    assert lexicon_weight(text, PLAIN)[0] == 4.0


@pytest.mark.parametrize("text", ["", "   ", "the trash can is full", "Garbage collection, explained", "a gloser look at bidiots"])
def test_harmless_phrases_do_not_count(text):
    assert lexicon_weight(text, PLAIN)[0] == 0.0


@pytest.mark.parametrize("text", ["ｉｄｉｏｔ", "id\u200biot", "i\u00addiot", "𝐢𝐝𝐢𝐨𝐭", "𝓘𝓓𝓘𝓞𝓣", "you i.d.i.o.t!", "I-D-I-O-T", "i\u0336d\u0336iot"])
def test_more_disguises_are_found(text):
    assert lexicon_weight(text, PLAIN)[0] == 4.0


def test_exception_phrases_take_time_in_proportion_to_the_text():
    def seconds(text: str) -> float:
        start = time.perf_counter()
        assert lexicon_weight(text, PLAIN)[0] == 4.0
        return time.perf_counter() - start

    seconds("trash can " * 1000 + "idiot")
    assert seconds("trash can " * 160_000 + "idiot") < 40 * seconds("trash can " * 10_000 + "idiot") + 1


def plain_weight(text: str, words: dict[str, float], phrases: list[str]) -> float:
    """Weight of the words of a plain lower-case text, by looking at each of them for every phrase."""
    tokens = text.split()
    covered = {k + n for p in phrases for k in range(len(tokens)) for n in range(len(p.split())) if tokens[k : k + len(p.split())] == p.split()}
    return sum(max((w for stem, w in words.items() if (t + " ").startswith(stem)), default=0.0) for k, t in enumerate(tokens) if k not in covered)


def test_weights_match_a_plain_search():
    rng = random.Random(9)
    words = {"ab": 1.0, "abc": 2.5, "ca ": 3.0, "bb": 1.5}
    phrases = ["ab ca", "ca ca bb", "abca"]
    for _ in range(300):
        text = " ".join("".join(rng.choices("abc", k=rng.randrange(1, 5))) if rng.random() < 0.5 else rng.choice(["ab", "ca", "bb"]) for _ in range(rng.randrange(30)))
        assert lexicon_weight(text, Lexicon(tuple(words.items()), tuple(phrases)))[0] == pytest.approx(plain_weight(text, words, phrases))


def test_toxicity_of_an_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "idiot"), (1, "idiot"), (None, None)], "doc_id bigint, text string")
    assert len({r[0] for r in docs.where("text = 'idiot'").select(toxicity("text", PLAIN)).collect()}) == 1
    assert docs.limit(0).select(toxicity("text", PLAIN)).count() == 0


def test_learned_words_tell_made_up_toxic_documents(spark):
    rng = random.Random(4)
    rows = [(prose(rng, 40) + (f" grumpf{rng.choice('aei')}x " + prose(rng, 10) if k % 3 == 0 else ""), int(k % 3 == 0)) for k in range(300)]
    sample = spark.createDataFrame(rows[:200], "text string, toxic int")
    lexicon = learn_lexicon(sample)
    scores = spark.createDataFrame([*rows[200:], (None, 0), ("", 0)], "text string, toxic int").withColumn("score", toxicity("text", lexicon)).collect()
    assert all((r.score >= 0.5) == r.toxic for r in scores)
    assert learn_lexicon(sample.where("toxic = 0")).weights == learn_lexicon(sample.limit(0)).weights


def test_short_words_are_learned_as_whole_words(spark):
    # Made-up words stand for short insults.
    rng = random.Random(12)
    rows = [(prose(rng, 40) + (" you zaq!" if k % 2 else " zaqqum"), k % 2) for k in range(120)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert "zaq " in dict(lexicon.weights)
    assert lexicon_weight("a zaq, zaq", lexicon)[0] == 2 * dict(lexicon.weights)["zaq "]
    assert lexicon_weight("zaqqum", lexicon)[0] == 0.0


def test_many_harmless_words_do_not_hide_a_rare_toxic_one(spark):
    # Made-up words; the rare one stands for an insult.
    rng = random.Random(13)
    harmless = " ".join("".join(rng.choices("abcdefghijklmnoprstuvwxy", k=10)) for _ in range(4000))
    rows = [(harmless + " zaqqum" * (k < 3), int(k < 10)) for k in range(20)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert "zaqqum" in dict(lexicon.weights)


def test_chunks_do_not_shift():
    rng = random.Random(6)
    passage = [rng.getrandbits(64) for _ in range(400)]

    def cut(before: list[int]) -> set[int]:
        edges, hashes = chunk_edges(np.array(before + passage, np.uint64))
        assert edges[0] == 0 and edges[-1] == len(before) + 400 and len(hashes) == len(edges) - 1 and (np.diff(edges) > 0).all()
        return set(hashes.tolist())

    whole = cut([])
    assert len(whole) > 20
    for k in (1, 2, 7, 30):
        assert len(whole & cut([rng.getrandbits(64) for _ in range(k)])) >= len(whole) - 3


def test_repeated_passages_are_removed_after_the_first(spark):
    rng = random.Random(7)
    own = lambda: "".join(prose(rng, 8) + ". " for _ in range(12))
    passage = "".join(prose(rng, 7) + ". " for _ in range(14))
    texts = {k: own() + (passage if k % 4 == 1 else "") + own() for k in range(20)} | {50: None, 51: "", 52: "short. one.", 53: passage + own() + passage}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id bigint, text string, removed_words string").repartition(3)
    cleaned = remove_repeated_passages(docs)
    assert cleaned.columns == [*docs.columns, "removed_passages", "removed_words_"]
    rows = {r.doc_id: r for r in cleaned.collect()}
    assert len(rows) == len(texts)
    for k, text in texts.items():
        if k in (5, 9, 13, 17, 53):
            assert rows[k].removed_words_ == 98 * (1 + (k == 53)) and rows[k].text == text.replace(passage, "")
        else:
            assert rows[k].text == text and rows[k].removed_passages == 0
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def plain_repeats(texts: list[str], size: int) -> list[int]:
    """Number of words of each text that lie in a window of ``size`` words found earlier, by comparing all windows."""
    seen, counts = {}, []
    for n, text in enumerate(texts):
        words, gone = text.split(), set()
        for k in range(len(words) - size + 1):
            if seen.setdefault(tuple(words[k : k + size]), (n, k)) != (n, k):
                gone.update(range(k, k + size))
        counts.append(len(gone))
    return counts


def test_repeated_passages_of_fifty_words_are_found_wherever_they_stand(spark):
    """Made-up texts in one line, with passages of 50 to 120 words inside them, repeated rows and whole copies."""
    rng = random.Random(8)
    passages = [prose(rng, rng.randrange(50, 120)) for _ in range(60)]
    texts = [" ".join(x for k in range(rng.randrange(1, 4)) for x in (prose(rng, rng.randrange(1, 90)), rng.choice(passages))) + " " + prose(rng, 20) for _ in range(200)]
    texts += texts[:10] + [prose(rng, 3) + " " + t for t in texts[10:20]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(7)
    removed = {r.doc_id: r.removed_words for r in remove_repeated_passages(docs).collect()}
    expected = plain_repeats(texts, 30)
    assert all(removed[k] <= n for k, n in enumerate(expected))
    assert sum(removed.values()) >= 0.97 * sum(expected)


def test_segmentation_equals_the_unigram_library():
    model = sentencepiece_model_pb2.ModelProto.FromString(default_model())
    model.trainer_spec.model_type = 1
    for piece in model.pieces:
        piece.score = max(piece.score, -40000.0)
    codec, library = PieceCodec(model.SerializeToString()), SentencePieceProcessor(model_proto=model.SerializeToString())
    rng = random.Random(1)
    texts = ["", " ", "a", "  two  spaces ", "line\nbreak", "漢字 🙂 é", *("".join(rng.choice("the quick brown fox  éñ,.\n") for _ in range(80)) for _ in range(50))]
    for text in texts:
        ids = codec.encode(text).tolist()
        assert ids == library.encode(text)
        assert codec.decode(ids) == text


def test_every_document_is_decoded_to_its_text(spark):
    docs = spark.createDataFrame([(1, "A text."), (1, "A text."), (None, None), (2, ""), (3, "long " * 5000)], "doc_id bigint, text string")
    rows = encoded_documents(docs, default_model()).join(docs.distinct(), F.expr("false"), "left").collect()
    assert sorted(r.decoded for r in rows) == ["", "", "A text.", "A text.", "long " * 5000]


def test_texts_are_encoded_once_for_both_results(spark):
    docs = spark.createDataFrame([(1, "A text."), (2, None)], "doc_id bigint, text string")
    encoded = encoded_documents(docs, default_model()).select("piece_ids", F.size("piece_ids"), F.sha2("decoded", 256))
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("(text#") == 1


def test_archives_give_back_every_page(spark, tmp_path):
    rng = random.Random(2)
    odd = ["", None, "x", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40, "\r\n" * 70, "é" * 50_000, "0\r\n\r\n", prose(rng, 9000)]
    pages = [(k, f"http://a.example/{k} WARC/1.1", odd[k % len(odd)]) for k in range(40)] + [(100 + k, None, prose(rng, 700)) for k in range(400)]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3)
    write_archives(frame, str(tmp_path / "a"), segment_bytes=10_000)
    found = read_archives(spark, str(tmp_path / "a")).collect()
    rows, page_of = {int(r.page): r for r in found}, {r.record_id: int(r.page) for r in found}
    assert len(rows) == len(page_of) == len(found) == len(pages)
    assert read_records(spark, str(tmp_path / "a")).where("segment > 3").count() > 0
    first = {}
    for page, _, html in pages:
        payload = (html or "").encode()
        stored = first.setdefault(payload, page) if len(payload) >= 100 else page
        row = rows[page]
        assert row.payload_digest == "sha256:" + hashlib.sha256(payload).hexdigest()
        assert (row.record_type, page_of.get(row.refers_to)) == (("response", None) if stored == page else ("revisit", stored))
        assert row.payload == (payload if stored == page else None)


def test_lost_segments_and_broken_framing_give_no_payload(spark, tmp_path):
    frame = spark.createDataFrame([(1, "u", "word " * 9000), (2, "u", "small")], "page_id bigint, url string, html string")
    write_archives(frame, str(tmp_path / "a"), segment_bytes=10_000)
    records = spark.read.option("lineSep", "WARC/1.1\r\n").text(str(tmp_path / "a")).where("value != '' and not value like '%Segment-Number: 3%'")
    records.select(F.concat(F.lit("WARC/1.1\r\n"), F.rtrim("value"))).write.option("lineSep", "\r\n\r\n").text(str(tmp_path / "b"))
    rows = {r.page: r.payload for r in read_archives(spark, str(tmp_path / "b")).collect()}
    assert rows == {"1": None, "2": b"small"}
    assert dechunked(b"5\r\nab") is None and dechunked(b"zz\r\n") is None and dechunked(chunked(b"abc" * 9999)) == b"abc" * 9999
    plain = spark.createDataFrame([(bytearray(b"HTTP/1.1 200 OK\r\n\r\nbody"),), (None,)], "block binary").select(payload_of("block").alias("p")).collect()
    assert [r.p for r in plain] == [b"body", None]


def test_pages_with_repeated_or_missing_ids_are_all_kept(spark, tmp_path):
    """Made-up pages: long and short ones that share an id, have none, or repeat a whole row."""
    rng = random.Random(3)
    long = [prose(rng, 9000) for _ in range(5)]
    pages = [(1, "a", long[0]), (1, "b", long[1]), (None, "a", long[2]), (None, "b", long[3]), (2, "a", long[4]), (2, "a", long[4]), (3, None, "short"), (3, None, "short"), (4, "c", long[0]), (None, None, None)]
    write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(4), str(tmp_path / "a"))
    found = read_archives(spark, str(tmp_path / "a")).collect()
    whole = {r.record_id: r.payload for r in found if r.payload is not None}
    payloads = [(r.page, whole[r.refers_to] if r.record_type == "revisit" else r.payload) for r in found]
    assert sorted(payloads, key=repr) == sorted(((None if p is None else str(p), (html or "").encode()) for p, _, html in pages), key=repr)
    assert [r.page for r in found if r.record_type == "revisit"] == ["4"]


def test_archives_of_version_1_0_are_read(spark, tmp_path):
    record = "WARC-Type: response\r\nWARC-Record-ID: <urn:{0}>\r\nContent-Length: {1}\r\n\r\nHTTP/1.1 200 OK\r\n\r\npage {0}\r\n\r\n"
    text = "".join("WARC/1.0\r\n" + record.format(k, 25) for k in range(5))
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(text.encode()))
    assert sorted(r.payload for r in read_archives(spark, str(tmp_path)).collect()) == [b"page %d" % k for k in range(5)]
    (tmp_path / "b.warc").write_text("WARC/1.1\r\n" + record.format(9, 25), newline="")
    with pytest.raises(Exception, match="different WARC versions"):
        read_archives(spark, str(tmp_path)).collect()


def test_archived_pages_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages_job(spark, str(tmp_path)).count() == 0


def test_licences_are_stated_or_inherited(spark):
    text = "made up words that fill the file with content " * 3
    files = {
        "a/LICENSE": "Licensed under the Apache License, Version 2.0.",
        "a/b/c/file": text,
        "a/b/own": text + "\nThis work is licensed under the GNU General Public License, version 3.\n" + text,
        "a/b/d/COPYING": "Released under the MIT License.",
        "a/b/d/e/f": text,
        "top": text + "\nThe driver's licence was taken away from the man in the next village last summer.",
        "ab/file": None,
    }
    rows = [(k, p, t) for k, (p, t) in enumerate(files.items())] + [(9, None, text), (None, "a/b/c/file", text)]
    found = file_licences(spark.createDataFrame(rows, "id bigint, path string, text string"), "id", "path", "text").collect()
    assert len(found) == len(rows)
    by_path = {r.path: (r.licence, r.origin, r.licence_file) for r in found}
    assert by_path == {
        "a/LICENSE": ("Apache-2.0", "stated", None),
        "a/b/c/file": ("Apache-2.0", "inherited", "a/LICENSE"),
        "a/b/own": ("GPL-3.0", "stated", None),
        "a/b/d/COPYING": ("MIT", "stated", None),
        "a/b/d/e/f": ("MIT", "inherited", "a/b/d/COPYING"),
        "top": (None, None, None),
        "ab/file": (None, None, None),
        None: (None, None, None),
    }


CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
"""
DISCLAIMER = """THIS SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so.
"""
# Openings of licence texts; what follows a title is made up here.
LICENCE_FILES = {
    "MIT": f"Copyright (c) 2020 Some Person. All rights reserved.\n\n{MIT}\n{DISCLAIMER}",
    "BSD-2-Clause": f"Copyright (c) 2020 Some Person\nAll rights reserved.\n\n{CONDITIONS}\n{DISCLAIMER}",
    "BSD-3-Clause": f"Copyright (c) 2020, Some School\n\n{CONDITIONS}3. Neither the name of the school nor the names of its contributors\n   may be used to endorse or promote products derived from this software\n   without specific prior written permission.\n\n{DISCLAIMER}",
    "Apache-2.0": "                                 Apache License\n                           Version 2.0, January 2004\n",
    "GPL-2.0": "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n",
    "GPL-3.0": "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n",
    "LGPL-2.1": "                  GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 2.1, February 1999\n",
    "LGPL-3.0": "                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n",
    "AGPL-3.0": "                    GNU AFFERO GENERAL PUBLIC LICENSE\n                       Version 3, 19 November 2007\n",
    "MPL-2.0": "Mozilla Public License Version 2.0\n==================================\n",
}
NOTICES = {
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the ISC License.": "ISC",
    "# SPDX-License-Identifier: MIT": "MIT",
    "// SPDX-License-Identifier: GPL-2.0-or-later OR Zlib": "GPL-2.0-or-later OR Zlib",
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
    "The contents of this file are subject to the Mozilla Public License\n * Version 1.1 (the License)": "MPL-1.1",
    "# it under the terms of the GNU Lesser General Public License as published\n# by the Free Software Foundation; either version 2.1 of the\n# License, or any later version.": "LGPL-2.1",
    "All rights reserved.": "proprietary",
    "The permission to park was granted for a fee.": None,
}


def test_licence_texts_and_notices_get_their_names(spark):
    """Each licence file lies in a folder of its own, above a file without a notice."""
    rng = random.Random(1)
    body = "\n".join(prose(rng, 12) for _ in range(60))
    rows = []
    for name, text in LICENCE_FILES.items():
        rows += [(f"{name}/LICENSE", text if len(text) > 300 else text + body), (f"{name}/src/deep/code", "made up code")]
    rows += [(f"notes/{k}", f"{body}\n{notice}\n{body}") for k, notice in enumerate(NOTICES)]
    frame = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "id bigint, path string, text string")
    found = {r.path: (r.licence, r.licence_file) for r in file_licences(frame, "id", "path", "text").collect()}
    for name in LICENCE_FILES:
        assert found[f"{name}/LICENSE"] == (name, None)
        assert found[f"{name}/src/deep/code"] == (name, f"{name}/LICENSE")
    assert [found[f"notes/{k}"][0] for k in range(len(NOTICES))] == list(NOTICES.values())


def test_licence_files_in_one_folder_and_odd_texts(spark):
    long = "word " * 200_000 + "\nReleased under the MIT License."
    rows = [("a/y", "Released under the MIT License."), ("a/x", "Released under the ISC License."), ("a/b/file", "code"), ("long", long), ("none", None), ("none", None)]
    frame = spark.createDataFrame([(k, *row, "x") for k, row in enumerate(rows)], "id bigint, path string, text string, licence string")
    found = file_licences(frame, "id", "path", "text")
    assert sorted((r.path, r.licence, r.licence_file) for r in found.collect() if r.licence) == [("a/b/file", "ISC", "a/x"), ("a/x", "ISC", None), ("a/y", "MIT", None), ("long", "MIT", None)]
    assert found.count() == len(rows)
    assert file_licences(frame.limit(0), "id", "path", "text").count() == 0
