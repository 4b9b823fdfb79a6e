"""Licence notices in made-up documents: whole, damaged, repeated and absent."""

import re

from clinmart.llm import license_scan

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
FILLER = " some other words stand here" * 4 + " "


def scan(spark, rows, templates=license_scan.NOTICES):
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, row string")
    return license_scan.scan_licenses(docs, license_scan.notices(spark, templates)).collect()


def test_notices_are_found_where_they_stand(spark):
    mit = dict((t[:10], t) for _, t in license_scan.NOTICES)["Permission"]
    words = mit.split()
    longer = " ".join([*words[:9], "most", "kindly", *words[9:]])
    texts = [mit.upper(), FILLER + longer, FILLER.join([mit, mit, ""]), " ".join(words[:8]), " ".join(reversed(words)), None, " \n", "one", FILLER * 3000 + mit]
    got = {r["doc_id"]: r for r in scan(spark, [(i, t, "x", "x") for i, t in enumerate(texts)])}
    spans = lambda i: [(s["label"], s["start"], s["end"]) for s in got[i]["spans"]]
    assert len(got) == len(texts)
    assert spans(0) == [("mit", 0, len(words))]
    assert spans(1) == [("mit", 20, 22 + len(words))] and got[1]["spans"][0]["share"] == 1
    assert spans(2) == [("mit", 0, len(words)), ("mit", len(words) + 20, 2 * len(words) + 20)]
    assert [spans(i) for i in range(3, 8)] == [[]] * 5
    assert spans(8) == [("mit", 60_000, 60_000 + len(words))]
    assert [got[i]["n_words"] for i in (5, 6, 7)] == [0, 0, 1]


def test_phrases_are_found_word_by_word(spark):
    text = "CC-BY; cc by\nAll rights reserved all RIGHTS. reserved général public license, General public license cc"
    [a, b] = scan(spark, [(1, text, None, None)] * 2)
    words = [w.lower() for w in WORD.findall(text.lower())]
    want = sorted(
        (i, label) for p, label in license_scan.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()
    )
    assert a == b and [tuple(p) for p in a["places"]] == want and len(want) == 5


def test_no_documents_and_no_templates(spark):
    assert scan(spark, []) == []
    [row] = scan(spark, [(1, "all rights reserved", None, None)], [("short", "two words")])
    assert row["spans"] == [] and [p["label"] for p in row["places"]] == ["reserved"]
