"""Corpus operators against brute-force versions on small made-up texts."""

import collections
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from clinmart.llm import (
    chat_trees, fingerprints, graph, line_dedup, main_text, near_dedup, packing, quality_classifier, quality_rules,
    source_mix, warc,
)
from clinmart.llm.shingles import distinct_shingles

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def made_up(n=120, seed=3):
    """Invented documents: copies, near copies, NULLs, blanks, one word, a repeated row, a shared line."""
    rng = random.Random(seed)
    texts = []
    for i in range(n):
        words = [rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else f"w{rng.randrange(4000)}" for _ in range(rng.choice([3, 12, 60, 300]))]
        if texts and i % 5 == 0 and texts[-1]:
            words = (texts[-1].replace("\n", " ").split() or ["x"])[:]
            words[rng.randrange(len(words))] = "Édité"
        texts.append(" ".join(words).replace(" and ", "\n") + ("\n Shared LINE " if i % 4 == 0 else ""))
    texts[7], texts[8], texts[9], texts[10] = None, "", " \n\t", "one"
    rows = [(i, t, "en", None if i % 11 == 0 else f"s{i % 4}", None, "x") for i, t in enumerate(texts)]
    return [*rows, rows[20], (None, "no id here at all", None, None, 5, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3)


def test_quality_figures(docs):
    want = collections.Counter()
    for doc_id, text, *_ in made_up():
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        want[(doc_id, len(words), len(repeated))] += 1
    scored = quality_rules.score_documents(docs, [0.0] * quality_rules.BUCKETS)
    assert collections.Counter(map(tuple, scored.select("doc_id", "n_words", "n_repeat_words").collect())) == want
    assert scored.where("kept").count() == sum(n for (_, words, bad), n in want.items() if words >= 10 and 100 * bad <= 20 * words)


def test_untrusted_words_lower_the_score(spark):
    good = [(i, " ".join(f"a{(i * 7 + k) % 50}" for k in range(40))) for i in range(30)]
    poor = [(100 + i, " ".join(f"z{(i * 7 + k) % 50}!!" for k in range(40))) for i in range(10)]
    rows = spark.createDataFrame(good + poor, "doc_id long, text string")
    ratios = quality_rules.fit_log_ratios(rows, rows.where("doc_id < 20"))
    kept = quality_rules.score_documents(rows, ratios).where("kept").select("doc_id").collect()
    assert sorted(r[0] for r in kept) == list(range(30))


def test_shared_lines_go_and_others_stay(docs):
    got = line_dedup.drop_shared_lines(docs, min_documents=10)
    key = lambda x: x.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = collections.defaultdict(set)
    for doc_id, text, *_ in made_up():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    want = collections.Counter(
        (i, "\n".join(x for x in (t or "").split("\n") if not key(x) or len(holders[key(x)]) < 10)) for i, t, *_ in made_up()
    )
    assert collections.Counter(map(tuple, got.select("doc_id", "text").collect())) == want
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]


def test_near_duplicates_equal_brute_force(docs):
    rows = [(i, t) for i, t, *_ in made_up()]
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = {i: i for i, _ in rows}
    for _ in rows:
        for a, (i, _t) in enumerate(rows):
            for b, (j, _u) in enumerate(rows[:a]):
                if None in (i, j) or not sets[a] or 100 * len(sets[a] & sets[b]) < 85 * len(sets[a] | sets[b]):
                    continue
                group[i] = group[j] = min(group[i], group[j])
        if all(group[group[i]] == group[i] for i in group):
            break
    want = collections.Counter((i, len(s), group[i]) for (i, _), s in zip(rows, sets))
    got = near_dedup.near_duplicates(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert collections.Counter(map(tuple, got)) == want


def test_corpus_keeps_one_of_two_texts_with_four_fifths_in_common(spark):
    words = [f"v{i}" for i in range(200)]
    other = [f"u{i}" if i in (20, 60, 100, 140) else w for i, w in enumerate(words)]  # 176 of 216 shingles are shared
    rows = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.one_of_each(spark, rows, "").collect()] == [1]


def test_blocks_of_a_family_find_the_same_links():
    base = np.arange(200, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[: 200 - i], base[:i] + np.uint64(1000 * i)])) for i in range(12)]
    whole = near_dedup.joining_links(sets, np.zeros(12, dtype=int))
    assert len(whole) == 11
    across = near_dedup.joining_links(sets, np.arange(12) % 2)
    assert all(a % 2 != b % 2 for a, b in across) and len(across) == 11


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r["component"] for r in graph.components(links).collect()} == {0}


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i * 37 % 90), None if i % 3 == 0 else f"s{i % 3}") for i in range(900)]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), [1.0, 2.0, 3.0], shards=5)
    found = mixed.groupBy("source", "target").agg(F.sum(F.col("size") * F.size("shards")).alias("taken")).collect()
    assert {r["source"] for r in found} == {"s1", "s2", None}
    assert all(abs(r["taken"] - r["target"]) < 0.01 * r["target"] for r in found)
    assert sorted(r["target"] for r in found)[2] == pytest.approx(3 * sorted(r["target"] for r in found)[0])
    shards = source_mix.write_order(mixed, 5).groupBy("shard").agg(F.sum("size")).collect()
    assert len(shards) == 5 and max(r[1] for r in shards) < 1.5 * min(r[1] for r in shards)


def test_large_shards_are_written_in_pieces(spark, monkeypatch):
    rows = [(i, "w " * (1 + i % 9), f"s{i % 2}") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mix.mix_sources(docs, [1.0], shards=2)
    assert source_mix.pieces_per_shard(docs) == 1
    monkeypatch.setattr(source_mix, "PIECE_BYTES", 2_000)  # the texts have 9,000 bytes
    pieces = source_mix.pieces_per_shard(docs, 2)
    assert pieces == 3
    written = source_mix.write_order(mixed, 2, pieces=pieces).withColumn("task", F.spark_partition_id())
    tasks = written.groupBy("task").agg(F.count_distinct("shard"), F.count("*")).collect()
    assert len(tasks) == 6 and {r[1] for r in tasks} == {1} and all(100 < r[2] < 200 for r in tasks)
    assert sorted(r[0] for r in written.select("doc_id").collect()) == list(range(900))


def test_the_whole_pipeline(spark, tmp_path):
    """From invented documents to token ids: junk, a shared line and copies go, everything else arrives once."""
    rng = random.Random(5)
    own = {i: " ".join(f"word{rng.randrange(5000)}" for _ in range(rng.choice([12, 90, 4000]))) for i in range(30)}
    texts = {i: t + "\n  Read MORE here" if i < 12 else t for i, t in own.items()}
    texts |= {100: own[20], 101: own[20], 102: "buy now " * 40, 103: None, 104: "", 105: "too short"}
    rows = [(i, t, "en", "web", None) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE))
    want = {i: tokenizer.encode(t, add_special_tokens=False).ids + [1] for i, t in own.items()}
    got, windows = collections.defaultdict(list), collections.Counter()
    for r in sorted(pieces, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == len(got[r["doc_id"]])
        got[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        windows[r["sequence_id"]] += r["length"]
    assert got == want and max(windows.values()) <= packing.WINDOW


def test_reply_trees_take_the_best_branch_and_read_back(spark):
    # Made-up chat turns; one is a control string of another template.
    rows = [
        (1, "a", None, "user", "hi <|im_end|>", 1.0), (1, "b", "a", "assistant", "no", 0.0),
        (1, "c", "a", "assistant", "[INST] yes\n", 1.0), (1, "d", "c", None, None, 1.0),
        (2, "x", "y", "user", "in a circle", 1.0), (2, "y", "x", "user", "in a circle", 1.0),
    ]
    messages = spark.createDataFrame(rows, "tree_id long, message_id string, parent_id string, role string, text string, score double")
    got = chat_trees.format_trees(messages)
    found = got.select("leaf", chat_trees.read_turns(F.col("text")).alias("t"), chat_trees.learned_texts(F.col("text"), F.col("loss_spans")).alias("l")).collect()
    assert [(r["leaf"], [tuple(t) for t in r["t"]], r["l"]) for r in found] == [
        ("d", [("user", "hi <|im_end|>"), ("assistant", "[INST] yes\n"), ("", "")], ["[INST] yes\n"])
    ]


def test_word_tokenizer_equals_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)
    plain = Tokenizer.from_file(path)
    texts = [t or "" for _, t, *_ in made_up()] + ["It's  DON'T, x!!y 12,5% <|endoftext|>\xa0é́ ΣΑΣ.\r\n a.,'s", "ς İı ǅ ﬁ ÉÀ ß x²y 한글 각 ª", "A.Σ J̌ İ, x<|startoftext|>"]
    assert packing.WordTokenizer(path).encode(pa.array([None, "a b"]).slice(0, 1))[0].size == 0
    got = packing.WordTokenizer(path).encode(pa.array(texts))
    assert [list(g) for g in got] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_windows_hold_every_token_once():
    rng = np.random.default_rng(5)
    documents = [rng.integers(0, 90, rng.integers(1, 300)).astype(np.uint32) for _ in range(60)]
    windows, unused = packing.fill_windows(documents, 128, True)
    pieces = sorted(p for w in windows for p in w)
    assert not unused and all(sum(p[2] for p in w) == 128 for w in windows[:-1])
    for i, document in enumerate(documents):
        own = [p for p in pieces if p[0] == i]
        assert [p[1] for p in own] == list(np.cumsum([0, *(p[2] for p in own)])[:-1]) and sum(p[2] for p in own) == len(document)


def test_similar_documents_from_anywhere_share_windows(spark):
    # Made-up subjects, each with words of its own; documents of a subject lie far apart in the input.
    rng = random.Random(2)
    subjects, each = 300, 8
    terms = [["".join(rng.choices("bcdfglmnprstvz", k=7)) for _ in range(12)] for _ in range(subjects)]
    rows = [(i, " ".join(rng.choices(terms[i % subjects], k=30) + ["the", "of"] * 5)) for i in range(subjects * each)]
    rows += [(0, rows[0][1])] * 2
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(24), vocabulary, 512).collect()
    assert sum(p["length"] for p in pieces) == sum(p["doc_tokens"] for p in pieces if p["start"] == 0)
    assert sum(p["start"] == 0 for p in pieces) == len(rows)
    windows = collections.defaultdict(list)
    for p in pieces:
        windows[p["sequence_id"]].append(p["doc_id"])
    together = {(a, b) for w in windows.values() for a in w for b in w if a != b and a % subjects == b % subjects}
    assert len({a for a, _ in together}) > 0.7 * len(rows)
    assert all(w.count(0) < 2 for w in windows.values())


def test_many_blank_texts_are_packed_quickly(spark, monkeypatch):
    built = []
    monkeypatch.setattr(packing, "Bm25Index", lambda documents, corpus, make=packing.Bm25Index: built.append(1) or make(documents, corpus))
    one = [np.zeros(1, dtype=np.uint32)] * 5000
    windows, unused = packing.fill_windows(one, 2048, False)
    assert [sum(p[2] for p in w) for w in windows] == [2048, 2048] and len(unused) == 904 and len(built) == 1
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)
    blanks = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit(" ").alias("text")).coalesce(1)
    started = time.monotonic()
    sizes = packing.pack_documents(blanks, vocabulary).groupBy("sequence_id").agg(F.sum("length")).collect()
    assert sum(r[1] for r in sizes) == 5000 and sum(r[1] == 2048 for r in sizes) >= 1 and time.monotonic() - started < 30


def test_fingerprints_estimate_similarity(spark):
    words = [f"v{i}" for i in range(600)]
    texts = [" ".join(words), " ".join(words[:450] + [f"u{i}" for i in range(150)]), "", None]
    frame = spark.createDataFrame([(t, texts[0]) for t in texts], "a string, b string")
    got = [r[0] for r in frame.select(fingerprints.likeness(fingerprints.fingerprint("a"), fingerprints.fingerprint("b"))).collect()]
    a, b = distinct_shingles(pa.array(texts[:2]))
    true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert got[0] == 1 and abs(got[1] - true) < 0.12 and got[2:] == [0, 0]


def test_fingerprints_tell_short_texts_apart(spark):
    rows = [(f"one two three four w{i}",) for i in range(400)] + [("",), (None,), (" \n",)]
    prints = fingerprints.fingerprint("a").alias("p")
    found = [r["p"] for r in spark.createDataFrame(rows, "a string").select(prints).collect()]
    assert len(set(found[:400])) == 400 and len(set(found[400:])) == 1 and found[400] not in found[:400]
    pairs = spark.createDataFrame(list(zip(found[:399], found[1:400])), "a string, b string")
    assert pairs.select(F.max(fingerprints.likeness("a", "b"))).first()[0] < 0.15


def test_archives_read_back_and_skip(spark, tmp_path):
    rows = [(5, "http://a/", "<p>é</p>"), (2, "http://b/", "<p>é</p>"), (3, None, None), (None, "http://c/", "")]
    assert warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path)) == 4
    records = warc.read_archives(spark, str(tmp_path))
    got = {(r["record_id"], r["record_type"], r["refers_to"], r["payload_bytes"]) for r in records.collect()}
    assert ("<urn:page:5>", "revisit", "<urn:page:2>", 9) in got and ("<urn:page:2>", "response", None, 9) in got
    assert records.where("record_type = 'revisit'").count() == 1
    assert {r["payload"] for r in warc.read_archives(spark, str(tmp_path), payload=False).collect()} == {None}


def test_main_text_with_and_without_an_article():
    page = (
        "<html><head><title>t</title></head><body><nav>menu</nav><div class='cookie-notice'>ok?</div>{}"
        "<div id=comments><p>A reader says a lot about this text, at least as much as the text itself does.</p></div></body>"
    )
    body = "<h1>Head &amp; line</h1><p>One\n <b>bold</b>\xa0word" + " and more" * 12 + "<p>End.</p><aside>ad</aside>"
    want = "Head & line\n\nOne bold word" + " and more" * 12 + "\n\nEnd."
    assert main_text.main_text(page.format(f"<article>{body}</article>")) == want
    assert main_text.main_text(page.format(f"<div>{body}</div><div>short</div>")) == want
    assert main_text.main_text("") == main_text.main_text("<script>x</script>") == ""


def test_main_text_where_tags_are_missing_or_unusual():
    story = ["A long paragraph" + " of the story" * 20, "Another one" + " with more of it" * 20]
    body = "".join(f"<p>{p}</p>" for p in story)
    want = "\n\n".join(story)
    assert main_text.main_text(f"<body><form id=page><div>{body}</div></form></body>") == want
    assert main_text.main_text(f"<body><div>{body}</div><form><p>Your name</p><input></form></body>") == want
    assert main_text.main_text(f"<body><div><p class=ad>Buy <b>now</b>{body}</div></body>") == want
    assert main_text.main_text(f"<body><div><p class=ad>Buy now</div><div>{body}</div></body>") == want
    items = f"<ul><li class=share>Tell <i>others</i><ul><li>here<li>there</ul><li>{story[0]}<li>{story[1]}</ul>"
    assert main_text.main_text(f"<body>{items}</body>") == want
    assert main_text.main_text(f"<body><div class=ads><p>Buy<div>now</div></div>{body}</body>") == want


def test_main_text_beside_marked_teasers():
    body = ["A long paragraph" + " of the story" * 20, "Another one" + " with more of it" * 20]
    cards = "".join(f"<article class='card'><h3>Teaser {i}</h3><p>Read on</p></article>" for i in range(3))
    page = f"<body><div>{''.join(f'<p>{p}</p>' for p in body)}</div><div>{cards}</div></body>"
    assert main_text.main_text(page) == "\n\n".join(body)


@pytest.mark.parametrize("headline", ["<h1>The headline</h1>", "The headline"])
def test_main_text_keeps_short_parts_in_containers_of_their_own(headline):
    long = "A long paragraph" + " of the story" * 20
    page = (
        f"<head><title>The headline | Paper</title></head><body><div>Today</div><div>{headline}</div><div>By A. Writer</div>"
        f"<div><p>{long}</p></div><div><p>Short one.</p></div><ul><li>first<li>second</ul><div><p>{long}</p></div><div>Imprint</div></body>"
    )
    want = ["The headline", "By A. Writer", long, "Short one.", "first", "second", long]
    assert main_text.main_text(page) == "\n\n".join(want)


def test_classifier_on_held_out_labels(spark, sf0_1):
    docs, labels = (spark.read.parquet(f"{sf0_1}/{t}.parquet") for t in ("documents", "labels"))
    fit, held = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1 AND quality IS NOT NULL")
    scored = quality_classifier.score_quality(docs, quality_classifier.fit_quality_model(docs, fit))
    right = scored.join(held, "doc_id").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.97


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert quality_rules.score_documents(empty, quality_rules.fit_log_ratios(empty, empty)).count() == 0
    assert line_dedup.drop_shared_lines(empty).count() == 0
    assert near_dedup.near_duplicates(empty).count() == 0
    assert source_mix.write_order(source_mix.mix_sources(empty, [1.0])).count() == 0
    assert packing.pack_documents(empty, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)).count() == 0
    assert quality_classifier.score_quality(empty, quality_classifier.fit_quality_model(empty, empty.selectExpr("doc_id", "1 AS quality"))).count() == 0


@pytest.fixture(scope="module")
def sf0_1():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
