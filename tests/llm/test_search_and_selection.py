"""Lexical search, importance resampling and the shingle join against plain Python, on texts made up for the tests."""
import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from roomgrid.llm import importance, lexical_search, shingle_join

ODD = [None, "", " \n ", "one", "two Two", "é𝒳 straße-Ünder 42 " * 40, "tick " * 70_000, "w" * 90_000]
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, score string, rank int, node int"


def terms(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    vocabulary = ["".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 5))) for _ in range(300)]
    made = list(ODD)
    for k in range(150):
        own = [vocabulary[int(300 * rnd.random() ** 2)] for _ in range(rnd.randint(5, 150))]
        made.append(" ".join(own))
        if k % 5 == 0:  # copies, and near copies on both sides of the threshold
            for edits in (0, 1, 2, 5):
                near = list(own)
                for _ in range(edits):
                    near[rnd.randrange(len(near))] = f"x{k}"
                made.append(" ".join(near).upper())
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns whose names clash with those of the results, and one row that repeats another."""
    rows = [(k, t, "s", 1, 2) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def items(spark, texts):
    asked = [None, "", "nowhereelse", *texts[20:40], texts[5], "a a a b c " * 30]
    return spark.createDataFrame(list(enumerate(asked)), "item_id long, text string"), asked


def test_search_equals_scores_of_all_documents(docs, texts, items, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_DOCS", 20)
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 7)
    held = [terms(t) for t in texts]
    n, total = sum(map(bool, held)), sum(map(len, held))
    df = Counter(w for ws in held for w in set(ws))
    want = []
    for item, text in enumerate(items[1]):
        scores = []
        for doc, ws in enumerate(held):
            often, m = Counter(ws), 10 + 90 * len(ws) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * often[w] // (1000 * often[w] + 8 * m))
                        for w in set(terms(text)) if often[w])
            scores += [(-score, doc)] if score else []
        want += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    assert sorted(map(tuple, lexical_search.ranked_documents(docs, items[0]).collect())) == want


def test_importance_draws_the_highest_scores(docs, texts, items, monkeypatch):
    monkeypatch.setattr(importance, "FEW", 4)
    bucket = lambda w: zlib.crc32(w.encode()) % importance.BUCKETS
    own, target = (Counter(bucket(w) for t in some for w in terms(t)) for some in (texts, items[1]))
    s, t = own.total() + importance.BUCKETS, target.total() + importance.BUCKETS
    want, able = {}, []
    for doc, text in enumerate(texts):
        ws = terms(text)
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * s / ((own[b] + 1) * t))) for b in map(bucket, ws))
        draw = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))
        want[doc] = (len(ws), weight, score, None)
        able += [(-score, doc)] if len(ws) >= 20 else []
    for rank, (_, doc) in enumerate(sorted(able)[:len(able) // 10], 1):
        want[doc] = (*want[doc][:3], rank)
    assert {r[0]: tuple(r)[1:] for r in importance.importance(docs, items[0]).collect()} == want
    kept = importance.resembling(docs, items[0])
    assert kept.columns == docs.columns and kept.count() == len(able) // 10


def test_cutoff_among_ties_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(importance, "FEW", 3)
    rnd = random.Random(1)
    rows = [(rnd.randrange(4), rnd.randrange(9)) for _ in range(400)]
    scores, order = spark.createDataFrame(rows, "score long, doc_id long").repartition(3), sorted(rows, key=lambda r: (-r[0], r[1]))
    for wanted in (1, 150, 400):
        assert importance.cutoff(scores, wanted) == order[wanted - 1]
    assert importance.cutoff(scores, 0) is None and importance.cutoff(scores, 401) is None


@pytest.mark.parametrize("group", [5000, 3])
def test_shingle_join_equals_all_pairs(docs, texts, monkeypatch, group):
    monkeypatch.setattr(shingle_join, "GROUP_SETS", group)
    monkeypatch.setattr(shingle_join, "RARE", 3)  # so that frequent tokens are joined by combinations
    sets = []
    for t in texts:
        w = [x.encode().lower() for x in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    root = list(range(len(sets)))
    for _ in range(len(sets)):
        old = list(root)
        for a, x in enumerate(sets):
            for b in range(a):
                if x and sets[b] and 100 * len(x & sets[b]) >= 90 * len(x | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if old == root:
            break
    got = shingle_join.shingle_components(docs.union(docs.where("doc_id = 9"))).collect()
    assert len(got) == len(texts) + 1 and len(set(root)) < len(root) - 25
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(s), root[k]) for k, s in enumerate(sets)}


def test_empty_tables_give_empty_results(docs, items):
    none, nothing = docs.limit(0), items[0].limit(0)
    assert lexical_search.ranked_documents(none, items[0]).count() == lexical_search.ranked_documents(docs, nothing).count() == 0
    assert importance.importance(none, items[0]).count() == shingle_join.shingle_components(none).count() == 0
