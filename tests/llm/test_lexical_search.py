"""Ranked search against a version that scores every document in plain Python."""

import collections
import math
import random
import re

import pytest

from clinmart.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}
DOCS, ITEMS = "doc_id long, text string, score string, block string", "item_id long, text string, rank string"


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def every_score(docs, items, best):
    counted = [(i, collections.Counter(terms(t))) for i, t, *_ in docs]
    n_docs, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holders = collections.Counter(w for _, c in counted for w in c)
    out = []
    for item, text, *_ in items:
        scores = []
        for i, c in counted:
            m = 75 + 25 * c.total() * n_docs // max(length, 1)
            weight = lambda w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1)))
            scores.append((-sum(weight(w) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in terms(text)), i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:best], 1)]
    return collections.Counter(out)


@pytest.fixture(scope="module")
def tables():
    """Invented words, some in most documents; with copies, repeated rows, NULLs, blanks and a long text."""
    rng = random.Random(4)
    word = lambda: rng.choice(["The", "of", "né"]) if rng.random() < 0.4 else f"w{int(rng.expovariate(0.02))}"
    docs = [(i, " ".join(word() for _ in range(rng.choice([1, 9, 80])))) for i in range(300)]
    docs += [(1000 + i, docs[5][1]) for i in range(60)] + [docs[7]] * 3
    docs += [(400, None), (401, " .,!"), (None, "w1 w2 né"), (402, " ".join(word() for _ in range(40_000)))]
    items = [(i, ", ".join(word() for _ in range(rng.choice([1, 6, 30])))) for i in range(12)]
    items += [(20, docs[5][1]), (21, None), (22, "nowhere"), (None, "w3 w3 W3 the")]
    return [(*d, "x", "x") for d in docs], [(*i, "x") for i in items]


def test_best_documents_equal_a_full_ranking(spark, tables, monkeypatch):
    docs, items = tables
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 60)  # several turns of items
    got = lexical_search.search_documents(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, ITEMS), 7)
    assert collections.Counter(map(tuple, got.collect())) == every_score(docs, items, 7)


def test_nothing_to_search(spark, tables):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    some_docs, some_items = spark.createDataFrame(tables[0][:9], DOCS), spark.createDataFrame(tables[1], ITEMS)
    for d, i in ((docs, items), (docs, some_items), (some_docs, items), (some_docs, some_items.where("text IS NULL"))):
        assert lexical_search.search_documents(d, i).collect() == []
