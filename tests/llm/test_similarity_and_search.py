"""Similarity join, vector codes and ranked search against plain Python versions, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest

from daybook.llm import jaccard_join
from daybook.llm.jaccard_join import similar_texts
from daybook.llm.lexical_search import BENCHMARK_SEARCH_SQL, benchmark_search_job, ranked_search
from daybook.llm.vector_codes import compress_vectors
from tests.compare import assert_same_rows

SCHEMA = "doc_id bigint, text string, n_shingles string, root string"


def plain_shingles(text: str | None, size: int = 5) -> frozenset:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return frozenset(tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def plain_groups(rows: list[tuple]) -> list[tuple]:
    """(id, set size, smallest id of the group) of every row, by comparing all pairs."""
    sets = [plain_shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    find = lambda k: k if group[k] == k else find(group[k])
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group[find(a)] = find(b)
    smallest = {}
    for k, row in enumerate(rows):
        if row[0] is not None:
            smallest[find(k)] = min(row[0], smallest.get(find(k), row[0]))
    return sorted(((r[0], len(s), smallest.get(find(k)) if s else r[0]) for k, (r, s) in enumerate(zip(rows, sets))), key=repr)


def edited(rng: random.Random, words: list[str], changes: int) -> list[str]:
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def similar_rows() -> list[tuple]:
    """Made-up texts: families of edited copies around the limit, chains of edits, a shared passage, repeats and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(300)]
    passage = rng.choices(vocabulary, k=40)
    texts = []
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([4, 5, 6, 12, 60, 150, 400]))
        texts += [words] + [edited(rng, words, rng.randrange(1 + len(words) // 20)) for _ in range(rng.randrange(8))]
        for _ in range(rng.randrange(5)):
            words = edited(rng, words, 1 + len(words) // 80)
            texts.append(words)
    texts += [rng.choices(vocabulary, k=15) + passage for _ in range(30)]
    rows = [(k, " ".join(t), None, None) for k, t in enumerate(texts)]
    long = " ".join(rng.choices(vocabulary, k=30_000))
    odd = [long, long.upper() + " end", "", None, " \n\t", "one two", "ONE\ttwo", "one two three", "É" * 9, "é" * 9]
    rows += [(1000 + k, t, "x", None) for k, t in enumerate(odd)]
    return [*rows, rows[3], rows[3], (None, rows[5][1], None, None), (None, None, None, None), (7, rows[40][1] + " more", None, None), (7, "same id, other text", None, None)]


def test_similar_texts_match_all_pairs(spark, similar_rows):
    docs = spark.createDataFrame(similar_rows, SCHEMA).repartition(6)
    found = similar_texts(docs)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect()), key=repr) == plain_groups(similar_rows)
    assert similar_texts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("cuts", [[], [1], [2, 3], [1, 2, 3, 4, 5, 6, 7]])
def test_leaders_do_not_depend_on_batches(cuts):
    shingles = [1, 2, 2, 2, 3, 4, 4, 5]
    columns = [pa.array(c, pa.int64()) for c in (shingles, range(8), [9] * 8, [0] * 8)]
    whole = pa.RecordBatch.from_arrays(columns, ["shingle", "node", "n", "at"])
    edges = [0, *cuts, 8]
    batches = [whole.slice(a, b - a) for a, b in zip(edges, edges[1:])]
    found = [(s, n, leader) for b in jaccard_join._with_leaders(iter(batches)) for s, n, leader in zip(*(b.column(k).to_pylist() for k in (0, 1, 4)))]
    assert found == [(2, 1, 1), (2, 2, 1), (2, 3, 1), (4, 5, 5), (4, 6, 5)]


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, list]:
    """Codes and errors by id, and codebooks, with loops over whole numbers."""
    kept = {i: [math.floor(256 * x) for x in v] for i, v, _ in sorted(rows) if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in kept.items()}
    books = [[v[p] for v in list(cut.values())[:entries]] for p in range(parts)]

    def nearest(part: int, x: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[part]))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for v in cut.values():
                members[nearest(p, v[p])[1]].append(v[p])
            books[p] = [[sum(c) // len(members[k]) for c in zip(*members[k])] if k in members else e for k, e in enumerate(books[p])]
    found = {i: [nearest(p, v[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ([k for _, k in f], sum(d for d, _ in f)) for i, f in found.items()}, books


def test_vector_codes_match_plain_loops(spark):
    rng = random.Random(2)
    rows = [(k, [rng.choice([rng.gauss(0, 0.3), 0.25, -0.25]) for _ in range(32)], rng.choice([1, 2, None])) for k in range(300)]
    rows[7] = (7, None, 1)
    rows[8] = (8, [None] + [0.0] * 31, 1)
    rows[9] = (9, [float("nan")] + [0.0] * 31, 1)
    rows[10] = (10, [float("-inf")] + [0.0] * 31, 2)
    rows[11] = (11, rows[12][1], 2)
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, Codes int").repartition(5)
    coded, codebooks = compress_vectors(table, entries=20)
    assert coded.columns == ["vec_id", "Codes", "codes_", "error"]
    expected, books = plain_codes(rows, 16, 20, 2)
    assert {r["vec_id"]: (r["codes_"], r["error"]) for r in coded.collect()} == expected
    assert codebooks.tolist() == books


def test_vectors_of_odd_length_and_size(spark):
    rows = [(1, [1e30, -1e30, 0.5]), (2, [0.5, 0.25, 0.125]), (3, [1.0]), (4, []), (2, [0.5, 0.25, 0.125])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    coded, codebooks = compress_vectors(table, parts=2, entries=4)
    assert sorted((r["vec_id"], r["error"]) for r in coded.collect()) == [(1, 0), (2, 0), (2, 0)]
    assert codebooks.shape == (2, 3, 2)
    assert compress_vectors(table.where("vec_id = 4"))[0].count() == 0


def plain_search(docs: list[tuple], items: list[tuple], most: int) -> list[tuple]:
    """Ranking of every item by scoring every document."""
    lower = lambda text: "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = [(i, Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t)))) for i, t, *_ in docs]
    total, length = sum(bool(c) for _, c in found), sum(sum(c.values()) for _, c in found)
    having = Counter(t for _, c in found for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item].update(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text)))
    rows = []
    for item, terms in wanted.items():
        scores = []
        for i, counts in found:
            norm = 50 + 50 * sum(counts.values()) * total // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * having[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * norm)) for t in terms if counts[t])
            if score > 0:
                scores.append((-score, i is None, i))
        rows += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("max_terms", [100_000, 30])
def test_ranked_search_matches_scoring_every_document(spark, max_terms):
    rng = random.Random(4)
    vocabulary = [f"{a}{b}" for a in "abcdéß" for b in range(15)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 60))) for _ in range(150)]
    texts += [texts[3]] * 30 + [texts[4].upper() + "!"] * 30 + ["", None, "--", "a1 " * 5000, "other words"]
    docs = [(k, t, "x", 1) for k, t in enumerate(texts)] + [(3, texts[3], None, None), (None, texts[3], None, None), (None, texts[9], None, None)]
    items = [(k, " ".join(rng.choices(vocabulary, k=12))) for k in range(12)] + [(12, texts[3]), (13, None), (14, "nowhere"), (None, texts[4]), (2, "A1; b2"), (2, None)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, rank string, score int").repartition(5)
    wanted = spark.createDataFrame(items, "item_id int, text string")
    found = ranked_search(table, wanted, most=20, max_terms=max_terms)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_search(docs, items, 20)
    assert ranked_search(table.limit(0), wanted).count() == 0
    assert ranked_search(table, wanted.limit(0)).count() == 0


def test_benchmark_search_matches_sql(spark, sf01, odd_dir):
    for folder in (sf01, odd_dir):
        con = duckdb.connect()
        for name in ("documents", "benchmark"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
        assert assert_same_rows(benchmark_search_job(spark, folder), con, BENCHMARK_SEARCH_SQL) > 1000
