"""Corpus operators against plain Python versions, on small made-up rows with nulls, ties and repeats."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from daybook.operators.components import connected_components
from daybook.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from daybook.llm.packing import default_tokenizer, pack_documents
from daybook.llm.quality_classifier import fit_rules, tree_rules
from daybook.llm.quality_rules import drop_poor_documents, quality_verdicts
from daybook.llm.simhash import close_links, drop_near_duplicates, fingerprint_links, near_duplicates, text_fingerprint
from daybook.llm.words import text_stats

SCHEMA = "doc_id bigint, text string, lang string, source string, kept string, `group` string"
WORDS = [a + b + c for a in ("b", "d", "st", "É", "k") for b in "aeiouüy" for c in ("n", "rt", "m", "sel", "x", "nd", "ß", "t", "l", "ck")]


def prose(rng: random.Random, n: int) -> str:
    """Made-up text of ``n`` words."""
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    """Made-up documents: copies, near copies, empty, null, blank and long texts, repeated rows and ids."""
    rng = random.Random(3)
    long = prose(rng, 4000)
    base = [prose(rng, rng.randint(1, 120)) for _ in range(60)]
    texts = base + base[:15] + [t.replace(" ", "\n\t") for t in base[5:20]] + [long, long + " word1", "", None, " \n", "a b", "ab", "a  b"]
    words = base[3].split()
    texts += [" ".join([*words[:k], "changed", *words[k + 1 :]]) for k in range(0, len(words), 9)]
    rows = [(k, t, "en", f"host{k % 3}", "x", None) for k, t in enumerate(texts)]
    return [*rows, rows[4], rows[70], (None, base[0], None, None, None, None), (None, None, None, None, None, None), (7, "another text with the id of a row above", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(5)


def test_exact_duplicates_match_plain_grouping(docs, odd_rows):
    squeeze = lambda t: "".join((t or "").split(" ")).translate({9: None, 10: None, 11: None, 12: None, 13: None})
    groups = defaultdict(list)
    for row in odd_rows:
        groups[squeeze(row[1])].append(row)
    expected = []
    for rows in groups.values():
        named = [r for r in rows if r[0] is not None]
        keep = min(named, key=lambda r: (-len(r[1] or ""), r[0]))[0] if named else None
        expected += [(r[0], keep, len(rows), r[0] == keep) for r in rows]
    found = [tuple(r)[:4] for r in exact_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(squeeze(r["text"]) for r in kept.collect()) == sorted(groups)


def test_exact_duplicates_of_an_empty_table(docs):
    assert exact_duplicates(docs.limit(0)).count() == 0
    assert drop_exact_duplicates(docs.limit(0)).columns == docs.columns


def test_text_counts_match_plain_loops(spark):
    text = "One two # one two\nthree &\nthree &\n\n \nONE two # one two é!\x0b9 three & three & three & three & three &"
    words = text.split()
    windows = defaultdict(list)
    for k in range(len(words) - 4):
        windows[tuple(words[k : k + 5])].append(k)
    repeated = {j for at in windows.values() if len(at) > 1 for k in at for j in range(k, k + 5)}
    row = spark.createDataFrame([(text,), (None,), ("",)], "text string").select(text_stats("text").alias("s")).select("s.*").collect()
    assert row[0].n_words == len(words) and row[0].word_chars == sum(map(len, words))
    assert row[0].n_repeat_words == len(repeated) > 0
    assert (row[0].n_symbols, row[0].n_dup_lines, row[0].n_bangs, row[0].n_digits) == (sum(text.count(c) for c in "#*$%&|<>"), 1, 1, 1)
    assert set(row[1]) == set(row[2]) == {0}


def test_documents_of_template_lines_are_rejected_and_copies_are_not(spark):
    rng = random.Random(5)
    menu = [prose(rng, 6) for _ in range(4)]
    article = "\n".join(prose(rng, 12) for _ in range(6))
    rows = [(k, "\n".join([*menu, prose(rng, 30)]), "a") for k in range(60)]
    rows += [(100 + k, "\n".join(menu[k % 2 :]), "a") for k in range(2)]
    rows += [(200 + k, article, "a") for k in range(40)] + [(300, None, None), (301, "few words", "a"), (302, " ".join(["again and again and on"] * 20), "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    verdicts = {r.doc_id: r for r in quality_verdicts(docs, max_documents=20).collect()}
    assert len(verdicts) == len(rows)
    assert all(verdicts[k].kept and verdicts[k].template_words == 24 for k in range(60))
    assert not verdicts[100].kept and not verdicts[100].base_failed
    assert all(verdicts[200 + k].kept for k in range(40))
    assert all(verdicts[k].base_failed and not verdicts[k].kept for k in (300, 301, 302))
    assert {r.doc_id for r in drop_poor_documents(docs, max_documents=20).collect()} == {k for k, v in verdicts.items() if v.kept}


def test_copies_of_a_page_do_not_keep_its_menu(spark):
    rng = random.Random(6)
    menu = [prose(rng, 6) for _ in range(4)]
    pages = ["\n".join([*menu, prose(rng, 30)]) for _ in range(60)]
    article = [prose(rng, 25).split() for _ in range(4)]
    edited = [[[*line[:k], f"edit{chr(97 + k)}", *line[k + 1 :]] if n == at else line for n, line in enumerate(article)] for at in range(4) for k in range(25)]
    texts = [*pages, *[pages[0]] * 300, "\n".join(menu), *["\n".join(" ".join(line) for line in lines) for lines in edited]]
    docs = spark.createDataFrame([(k, t, "a") for k, t in enumerate(texts)], "doc_id bigint, text string, source string").repartition(4)
    verdicts = {r.doc_id: r for r in quality_verdicts(docs, max_documents=20).collect()}
    assert all(verdicts[k].template_words == 24 for k in range(361))
    assert [k for k, v in verdicts.items() if not v.kept] == [360]
    assert all(verdicts[k].template_words == 0 for k in range(361, len(texts)))


@pytest.mark.parametrize("partitions", [1, 4, 50])
@pytest.mark.parametrize("menu_words", [3, 15])
def test_menus_are_found_on_pages_that_are_mostly_menu(spark, partitions, menu_words):
    """Made-up pages of 15 menu lines and 15 words of their own, edited copies of one article, and a syndicated one with short by-lines."""
    rng = random.Random(7)
    menu = [prose(rng, menu_words) for _ in range(15)]
    pages = ["\n".join([*menu[:k % 15], prose(rng, 15), *menu[k % 15 :]]) for k in range(300)]
    article, syndicated = [prose(rng, 20) for _ in range(12)], "\n".join(prose(rng, 20) for _ in range(12))
    copies = []
    for _ in range(100):
        lines = [line.split() for line in article]
        for line in rng.sample(lines, 4):
            line[rng.randrange(len(line))] = prose(rng, 1) + prose(rng, 1)
        copies.append("\n".join(map(" ".join, lines)))
    texts = [*pages, "\n".join(menu), *copies, *[f"{syndicated}\n{prose(rng, 4)}" for _ in range(100)]]
    docs = spark.createDataFrame([(k, t, "a") for k, t in enumerate(texts)], "doc_id bigint, text string, source string").repartition(partitions)
    verdicts = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert {verdicts[k].template_words for k in range(301)} == {15 * menu_words}
    assert [k for k, v in verdicts.items() if not v.kept] == [300]
    assert all(verdicts[k].template_words == 0 for k in range(301, len(texts)))


def plain_verdicts(rows: list[tuple], max_documents: int) -> dict[int, bool]:
    """Whether each document is kept, with texts that share no edited lines."""
    words = {i: [line.lower().split() for line in (t or "").split("\n") if line.split()] for i, t, _ in rows}
    carriers = defaultdict(set)
    for i, t, host in rows:
        for line in words[i]:
            carriers[host, *line].add(t)
    frequent = {k for k, v in carriers.items() if len(v) > max_documents}
    own = {(host, t): sum(len(w) for w in words[i] if (host, *w) not in frequent) for i, t, host in rows}
    size = {i: sum(map(len, w)) for i, w in words.items()}
    sizes = {t: size[i] for i, t, _ in rows}
    templates = {k for k in frequent if sum(own[k[0], t] >= max(10, 0.04 * sizes[t]) for t in carriers[k]) > max_documents}
    left = {i: sum(len(w) for w in words[i] if (host, *w) not in templates) for i, _, host in rows}
    return {i: left[i] >= 10 for i in left}


def test_verdicts_match_plain_counts(spark):
    rng = random.Random(11)
    shared = [prose(rng, rng.randrange(2, 12)) for _ in range(25)]
    rows = []
    for k in range(400):
        lines = [shared[int(25 * rng.random() ** 3)] for _ in range(rng.randrange(8))] + [prose(rng, rng.randrange(1, 14)) for _ in range(rng.randrange(3))]
        rows.append((k, "\n".join(rng.sample(lines, len(lines))), f"host{k % 3}"))
    rows += [(1000 + k, *rows[k][1:]) for k in range(100)]
    verdicts = quality_verdicts(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), max_documents=12, max_repeat_percent=100).collect()
    found = {r.doc_id: r.kept for r in verdicts}
    assert found == plain_verdicts(rows, 12) and 50 < sum(found.values()) < 450


def test_rules_with_odd_rows(docs, odd_rows):
    assert quality_verdicts(docs).count() == len(odd_rows)
    assert quality_verdicts(docs.limit(0)).count() == 0


def test_tree_paths_become_rules():
    text = "  Tree 0 (weight 1.0):\n    If (feature 0 <= 0.5)\n     Predict: 0.0\n    Else (feature 0 > 0.5)\n     If (feature 1 <= 2.0)\n      Predict: 1.0\n     Else (feature 1 > 2.0)\n      Predict: 0.0\n"
    rules = tree_rules(text, ["a", "b"])
    assert [[(c.feature, c.above, c.limit) for c in r] for r in rules] == [[("a", False, 0.5)], [("a", True, 0.5)], [("a", True, 0.5), ("b", False, 2.0)], [("a", True, 0.5), ("b", True, 2.0)]]


def test_classifier_tells_made_up_junk_from_prose(spark):
    rng = random.Random(8)
    good = [(prose(rng, rng.randint(3, 80)), 1) for _ in range(150)]
    bad = [(" ".join(w + "***" for w in prose(rng, 40).split()), 0) for _ in range(50)] + [(" ".join(["again"] * 60), 0)] * 20
    rows = spark.createDataFrame([*good, *bad, ("unlabelled", None)], "text string, quality int").withColumn("stats", text_stats("text"))
    model = fit_rules(rows.sample(0.6, 1), "stats", "quality")
    wrong = rows.where("quality is not null").where((model.score(F.col("stats")) >= 0.7).cast("int") != F.col("quality")).count()
    assert wrong <= 4 and len(model.weights) < 60
    one_class = fit_rules(rows.where("quality = 1"), "stats", "quality")
    assert rows.where(one_class.score(F.col("stats")) < 0.99).count() == 0


def test_fingerprint_matches_bit_by_bit_majority():
    rng = random.Random(2)
    for n in (0, 1, 3, 4, 5, 60):
        words = prose(rng, n).upper().encode().split()
        lower = [w.lower() for w in words]
        shingles = [b" ".join(lower[k : k + 4]) for k in range(max(1, n - 3))] if n else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if n else 0
        assert text_fingerprint(b"  ".join(words), 4) == expected


def plain_groups(values: list[int], max_bits: int) -> dict[int, int]:
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for k, a in enumerate(values):
        for b in values[k + 1 :]:
            if (a ^ b).bit_count() <= max_bits:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {v: find(v) for v in values}


def close_values(rng: random.Random, centres: int, around: int) -> list[int]:
    values = set()
    for _ in range(centres):
        value = rng.getrandbits(64)
        for _ in range(around):
            values.add(value)
            for _ in range(rng.randint(0, 6)):
                value ^= 1 << rng.randrange(64)
    return sorted(values)


@pytest.mark.parametrize("centres,around", [(1, 200), (40, 6), (150, 1)])
def test_trie_join_finds_every_group(centres, around):
    values = close_values(random.Random(centres), centres, around)
    links = close_links(values, 4)
    found = {v: v for v in values}
    for a, b in links:
        assert b < a
        found[a] = b
    assert found == plain_groups(values, 4)


def test_fingerprint_links_lose_nothing_when_cells_are_split(spark):
    values = close_values(random.Random(9), 30, 12)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(v,) for v in signed], "v bigint")
    expected = defaultdict(set)
    for v, r in plain_groups(values, 4).items():
        expected[r].add(int(np.uint64(v).view(np.int64)))
    for limit in (20_000, 5):
        groups = defaultdict(set)
        linked = {r.node: r.root for r in connected_components(fingerprint_links(frame, 4, cell_limit=limit)).collect()}
        for v in signed:
            groups[linked.get(v, v)].add(v)
        assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id"), (F.col("id") - 1).alias("to")).unionByName(spark.createDataFrame([(100, 101), (5, 5)], "id bigint, to bigint"))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**{k: 0 for k in range(60)}, 100: 100, 101: 100}


def test_near_duplicates_with_odd_rows(docs, odd_rows):
    rows = near_duplicates(docs).collect()
    values = [text_fingerprint((t[1] or "").encode(), 4) for t in odd_rows]
    groups = plain_groups(sorted(set(values)), 4)
    smallest = defaultdict(list)
    for row, v in zip(odd_rows, values):
        smallest[groups[v]] += [row[0]] if row[0] is not None else []
    expected = [(r[0], min(smallest[groups[v]], default=None)) for r, v in zip(odd_rows, values)]
    assert sorted([(r.doc_id, r.component_id) for r in rows], key=str) == sorted(expected, key=str)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(groups.values()))
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size,windows", [(64, 3), (1024, 32)])
def test_packed_pieces_rebuild_every_document(docs, odd_rows, size, windows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(default_tokenizer())
    pieces = pack_documents(docs.coalesce(2), default_tokenizer(), size=size, open_windows=windows).collect()
    expected = sorted(np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for r in odd_rows)
    whole = [p for p in pieces if p.length == p.doc_tokens]
    cut = defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        if p.length < p.doc_tokens:
            cut[p.doc_id].append(p)
    rebuilt = [bytes(p.ids) for p in whole]
    for parts in cut.values():
        parts.sort(key=lambda p: p.start)
        rebuilt.append(b"".join(bytes(p.ids) for p in parts))
    assert sorted(b"".join(rebuilt)) == sorted(b"".join(expected))
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == size or at < size and at & (at - 1) == 0
    assert pack_documents(docs.limit(0), default_tokenizer()).count() == 0


def test_words_encoded_one_by_one_equal_whole_texts():
    from tokenizers import Tokenizer

    from daybook.llm.packing import WordEncoder

    texts = ["", " ", "  two  spaces ", "line\n next x  y", "it's 12 345 don't", " \t mixed \n\n end ", "é ü 漢字 🙂 x", "a " * 50, "tab\t tab"]
    plain = Tokenizer.from_str(default_tokenizer())
    assert [np.frombuffer(b, "<u4").tolist() for b in WordEncoder(default_tokenizer()).encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_odd_mixtures_encode_like_whole_texts():
    from daybook.llm.packing import WordEncoder

    rng = random.Random(3)
    # Mixtures made up for this test.
    parts = [" ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "a", "Word", "12", "'s", "'", "it's", ".", ",", "_", "é", "ở", "“", "漢字", "🙂", "\u00a0", "\u2003", "\x1c", "\u0301", "<|endoftext|>"]
    texts = [None, "x\n <|endoftext|> y", "a café\n", " <|endoftext|>", *["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4000)]]
    encoder = WordEncoder(default_tokenizer())
    whole = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)] == [e.ids for e in whole]
    assert encoder.encode([]) == [] and encoder.encode([None, ""]) == [b"", b""]


def test_a_word_is_encoded_once_whatever_follows_it(monkeypatch):
    from daybook.llm.packing import WordEncoder

    given, encode = [], WordEncoder._encode
    monkeypatch.setattr(WordEncoder, "_encode", lambda self, texts: given.extend(texts) or encode(self, texts))
    encoder = WordEncoder(default_tokenizer())
    encoder.encode(["one stone, two stone. A stone!", "my stone\nis a stone (red), no stone: none"])
    encoder.encode(["this stone; that stone"])
    assert "".join(given).count("stone") == 1
