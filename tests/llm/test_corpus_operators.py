"""The corpus operators against brute force on small made-up texts, with odd rows."""

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from stockyard.functions.components import connected_components
from stockyard.llm import near_duplicates as near_dups
from stockyard.llm import substrings
from stockyard.llm.decontaminate import contaminated, tile
from stockyard.llm.language import fit_languages, label_languages
from stockyard.llm.licenses import scan_licenses
from stockyard.llm.line_dedup import drop_repeated_lines
from stockyard.llm.mixing import mix_documents
from stockyard.llm.near_duplicates import near_duplicates
from stockyard.llm.quality import quality_rules
from stockyard.llm.secrets import candidates, fit_findings, label_findings, scan_secrets
from stockyard.llm.substrings import remove_repeated_bytes
from stockyard.llm.toxicity import clause_feature, fit_toxicity, score_toxicity

WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll lagoon".split()
SCHEMA = "doc_id long, text string, kept string, n_words string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "s", "\n"]) for _ in range(n))


def edited(text: str, share: float, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("edit%d" % rng.randrange(999) if rng.random() < share else w for w in text.split(" "))


@pytest.fixture(scope="module")
def texts():
    base = [prose(i, 120) for i in range(6)]
    out = base + [edited(base[0], 0.02, i) for i in range(40)] + [edited(base[1], 0.05, i) for i in range(5)]
    out += [base[2], base[2].upper(), base[3] + "\nshared line of words\n" + base[4], "shared line of words\nété",
            None, "", " \n\t", "one", "ONE", "one two three four", prose(99, 3000), "\n\n", "aa " * 300]
    rows = [(i * 3 + 1, t, "clash", "clash") for i, t in enumerate(out)]
    return rows + [rows[0], (None, base[5], None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(docs, texts):
    got = collections.Counter((r.doc_id, r.n_words, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                              for r in quality_rules(docs).collect())
    want = collections.Counter()
    for doc, text, *_ in texts:
        words = split_words(text)
        runs = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        inside = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if split_words(x)]
        want[(doc, len(words), 0, len(lines) - len(set(lines)), len(inside),
              len(words) < 10 or 100 * len(inside) > 20 * len(words))] += 1
    assert got == want


def test_line_dedup(docs, texts):
    key = lambda line: lower(line.strip(" \t\n\x0b\f\r"))
    holders = collections.defaultdict(set)
    for doc, text, *_ in texts:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 10:
                holders[key(line)].add(doc)
    want = collections.Counter()
    for doc, text, *_ in texts:
        lines = (text or "").split("\n")
        keep = [x for x in lines if doc is None or not holders[key(x)] or min(holders[key(x)]) == doc]
        want[(doc, "\n".join(keep), len(lines), len(lines) - len(keep))] += 1
    got = drop_repeated_lines(docs)
    assert set(docs.columns) < set(got.columns)
    assert collections.Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()) == want


@pytest.mark.parametrize(("crowd", "block"), [(2, 100), (32, 100), (32, 4)])
def test_near_duplicates(docs, texts, monkeypatch, crowd, block):
    monkeypatch.setattr(near_dups, "BLOCK", block)
    sets = {}
    for n, (doc, text, *_) in enumerate(texts):
        words = split_words(lower(text))
        sets[n] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {n: n for n in sets}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                parent[root(a)] = root(b)
    smallest = {}
    for n, (doc, *_) in enumerate(texts):
        smallest[root(n)] = min([x for x in (smallest.get(root(n)), doc) if x is not None], default=None)
    want = collections.Counter((doc, len(sets[n]), smallest[root(n)]) for n, (doc, *_) in enumerate(texts))
    got = collections.Counter(tuple(r) for r in near_duplicates(docs, crowd=crowd).collect())
    assert got == want


def test_shingle_counts_stay_apart_in_large_tables(spark):
    docs = spark.createDataFrame([(" ".join(f"w{n}x{i}" for i in range(2004)),) for n in range(500)], "text string")
    common = near_dups.shingle_commonness(docs, 5)
    # a million different shingles: most have a counter of their own
    assert (common == common[common > 0].min()).sum() > 900_000


@pytest.mark.parametrize("group_rows", [1, 50])
def test_repeated_bytes(docs, texts, group_rows):
    owner = {}
    for doc, text, *_ in sorted((t for t in texts if t[0] is not None), key=lambda t: t[0]):
        data = (text or "").encode()
        for i in range(len(data) - 49):
            owner.setdefault(data[i:i + 50], doc)
    want = collections.Counter()
    for doc, text, *_ in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if doc is not None and owner[data[i:i + 50]] < doc:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[(doc, len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())] += 1
    got = remove_repeated_bytes(docs, group_rows=group_rows).withColumn("kept", F.sha2("kept", 256))
    assert collections.Counter(tuple(r) for r in got.collect()) == want


def test_repeated_bytes_when_rows_move_between_passes(spark, texts, tmp_path, monkeypatch):
    rows = [t for t in texts if t[0] is not None] * 3
    path = str(tmp_path / "docs")
    spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(rows)], SCHEMA).repartition(6).write.parquet(path)
    digest = lambda df: sorted((r.doc_id, r.n_removed, bytes(r.kept)) for r in df.collect())
    want = digest(remove_repeated_bytes(spark.read.parquet(path)))
    keep = substrings.stored

    def moved(df, name, files=None):  # as if the cluster got more cores after each written step
        out = keep(df, name, files)
        spark.conf.set("spark.sql.files.maxPartitionBytes", {"repeated-regions": "20k", "marks": "3k"}.get(name, "128m"))
        return out

    monkeypatch.setattr(substrings, "stored", moved)
    try:
        assert digest(remove_repeated_bytes(spark.read.parquet(path))) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")


def test_repeated_bytes_are_found_in_parts(spark, monkeypatch):
    texts = ["".join(hashlib.sha512(b"%d %d" % (i, n)).hexdigest() for n in range(8)) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts + texts)), "doc_id long, text string")
    keep, sizes = substrings.stored, []

    def counted(df, name, files=None):
        out = keep(df, name, files)
        if name == "repeated-regions":
            sizes.append(out.count())
        return out

    monkeypatch.setattr(substrings, "stored", counted)
    assert remove_repeated_bytes(docs).where("n_removed = if(doc_id < 40, 0, n_bytes)").count() == 80
    assert max(sizes) < sum(sizes) / 2


def test_a_common_phrase_does_not_gather_in_one_group(spark, monkeypatch):
    phrase = " this phrase of seventy bytes stands in every text, each time elsewhere "
    around = lambda i: hashlib.sha512(b"%d" % i).hexdigest()
    docs = spark.createDataFrame([(i, around(i) + phrase + around(-i - 1)) for i in range(400)], "doc_id long, text string")
    look = substrings._marked_windows

    def bounded(table, length):
        assert table.num_rows <= 200, table.num_rows
        return look(table, length)

    monkeypatch.setattr(substrings, "_marked_windows", bounded)
    removed = {r.doc_id: r.n_removed for r in remove_repeated_bytes(docs, group_rows=50).collect()}
    assert removed.pop(0) == 0 and len(removed) == 399
    assert all(len(phrase) <= n < len(phrase) + 20 for n in removed.values())


def test_license_phrases_and_notices(spark):
    rows = [(1, "x Apache License. The MIT-license; cc by"), (2, None), (3, "released under MIT"), (3, ""),
            (4, "This program is free software: you can redistribute it or modify it under the terms of the new GNU"
                " General Public License as published by the Free Software Foundation")]
    counted, spans = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.n_words) for r in counted.collect())[:4] == [(1, 8), (2, 0), (3, 0), (3, 3)]
    found = {(r.doc_id, r.label, r.exact, r.first_word) for r in spans.join(counted, "row").collect()}
    assert found == {(1, "apache", True, 1), (1, "mit", True, 4), (1, "cc-by", True, 6),
                     (4, "gpl", True, 18), (4, "gpl", False, 0)}


def test_tiling_finds_reordered_passages(spark):
    item = prose(5, 40).replace("\n", " ").split()
    moved = " ".join(item[20:] + ["noise"] + item[:20])
    docs = spark.createDataFrame([(1, prose(6, 50) + " " + moved), (2, prose(7, 400)), (3, None), (4, "")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    got = contaminated(docs, items, seed_words=4).collect()
    assert [(r.doc_id, r.item_id) for r in got] == [(1, 7)] and got[0].coverage > 0.9
    assert contaminated(docs.limit(0), items).count() == 0


def test_tiles_do_not_overlap():
    import numpy as np
    rng = random.Random(1)
    a, b = [[rng.choice("abc") for _ in range(60)] for _ in range(2)]
    places = [(i, j) for i in range(58) for j in range(58) if a[i:i + 3] == b[j:j + 3]]
    tiles = tile(np.array([p[0] for p in places]), np.array([p[1] for p in places]), 3)
    for side in (0, 1):
        used = [x for t in tiles for x in range(t[side], t[side] + t[2])]
        assert len(used) == len(set(used))
    assert all(a[i:i + n] == b[j:j + n] for i, j, n in tiles)


def test_languages_and_spans(spark):
    north, south = "fjell skog hav vind snø".split(), "playa cielo fuego monte río".split()
    speak = lambda words, seed, n=30: " ".join(random.Random(seed).choices(words, k=n))
    rows = [(i, speak(north if i % 2 else south, i), "no" if i % 2 else "es") for i in range(40)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, speak(north, 100)), (2, speak(south, 101)), (3, speak(north, 1, 20) + " " + speak(south, 2, 30)),
             (4, None), (5, "12 !?"), (6, "")]
    got = {r.doc_id: r for r in label_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["no", "es", "es", "und", "und", "und"]
    assert [tuple(x) for x in got[3].spans] == [("no", 0, 20), ("es", 20, 30)]


def test_clause_grammar():
    insult, target, negation, report, threat = 1, 3, 4, 5, 2
    assert clause_feature([0, insult]) == 0 and clause_feature([target, 0, insult]) == 1
    assert clause_feature([target, negation, 0, insult]) == 2 and clause_feature([report, target, insult]) == 3
    assert clause_feature([threat, target]) == 4 and clause_feature([negation, threat, target]) is None
    assert clause_feature([threat, 0]) is None


def test_toxicity_is_learned(spark):
    # "blorp" and "znark" stand for insults; both are made up
    name = lambda i: "".join(chr(97 + int(c)) for c in f"{i * 7919:08d}")
    rows = [(i, name(i) + " " + prose(i, 40).replace("s", "") + (". you %s. such a %s" % (("blorp", "znark") if i % 4 else ("znark", "blorp"))
                               if i % 2 else "")) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")))
    asked = spark.createDataFrame([(1, "you blorp! what a znark"), (2, prose(900, 60)), (3, None), (4, "")],
                                  "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_toxicity(asked, model).collect()}
    assert score[1] > 0.5 and max(score[2], score[3], score[4]) < 0.3


def test_mixing_reaches_targets(spark):
    rows = [(i, " ".join(random.Random(i).choices(["red", "rose"] if i % 4 else ["blue", "sea"], k=20 + i % 7)))
            for i in range(400)] + [(1000, None), (1001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 400").select("doc_id", F.when(F.col("doc_id") % 4 == 0, "b").otherwise("r").alias("domain"))
    mixed = mix_documents(docs, labels, {"b": 0.5, "r": 0.5})
    total = mixed.groupBy((F.col("doc_id") % 4 == 0).alias("b")).agg(F.sum(F.col("tokens") * F.col("rate")).alias("t"))
    share = {r.b: r.t for r in total.collect()}
    assert abs(share[True] / (share[True] + share[False]) - 0.5) < 0.05
    assert mixed.count() == 402 and mixed.where("rate < 0").isEmpty()
    assert mix_documents(docs.limit(0), labels, {"b": 1.0}).count() == 0


def test_secret_candidates(spark):
    # made-up values
    rows = [(1, 'say token = "0a1b2c3d4e5f60718293" now'), (2, "password=0a1b2c3d4e5f6071"), (3, "4111111111111111"), (4, None)]
    got = candidates(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.doc_id, r.value, r.before) for r in got] == [
        (1, "0a1b2c3d4e5f60718293", "say token ="), (2, "0a1b2c3d4e5f6071", "password")]


def test_every_value_of_a_word_is_a_secret_candidate(spark):
    # made-up credentials
    key, short = "wJa1rXUtnFEMI/K7MDENG+bPxRfiCYz", "Ab3dEf6hIj"
    rows = [(1, f"AWS_SECRET_ACCESS_KEY={key}=="), (2, f"https://host.example/callback?access_token={key}&state=on"),
            (3, '{"description":"nothing-to-see-here","apiToken":"%s","dbPassword":"%s"}' % (key, short)),
            (4, f"password={short}"), (5, f"password: {short}"), (6, f"chapter {short}")]
    got = candidates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.value, r.before) for r in got) == [
        (1, key + "==", "aws_secret_access_key"), (2, key, "access_token"), (3, short, "db_password"),
        (3, key, "api_token"), (4, short, "password"), (5, short, "password:")]


def test_passwords_of_letters_and_signs_are_candidates(spark):
    # made-up credentials
    rows = [(1, "password=correcthorsebattery"), (2, "password: hunter2!x"), (3, "the password is good"),
            (4, "db://user:Ab3dEf6hIj@mail3.example.com"), (5, "write to token.support@mail7.example.com")]
    got = candidates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.value) for r in got} == {(1, "correcthorsebattery"), (2, "hunter2!x")}


def test_hidden_labels_of_findings_come_back(spark, sf_dir):
    findings = spark.read.parquet(f"{sf_dir}/secret_findings.parquet").withColumn("truth", F.col("is_secret"))
    hidden = findings.withColumn("is_secret", F.when(F.xxhash64("finding_id") % 5 != 0, F.col("is_secret")))
    labelled, right = label_findings(hidden)
    labelled = labelled.select("is_secret", "truth", "learned").toPandas()
    assert len(labelled) == findings.count() and labelled.is_secret.notna().all() and right > 0.85
    told = labelled[labelled.learned & labelled.truth.notna()]
    assert len(told) > 300 and (told.is_secret == told.truth).mean() >= 0.9
    kept = labelled[~labelled.learned]
    assert (kept.is_secret == kept.truth).all()


def test_findings_without_both_labels_stay_open(spark):
    rows = [(1, "key=", "a1", True), (2, None, "b2", None), (3, "key=", "c3", True)]
    labelled, right = label_findings(spark.createDataFrame(rows, "finding_id int, before string, value string, is_secret boolean"))
    assert right is None and {(r.finding_id, r.is_secret, r.learned) for r in labelled.collect()} == {
        (1, True, False), (2, None, True), (3, True, False)}


def test_scan_tells_tokens_from_checksums(spark, sf_dir):
    reviewed = spark.read.parquet(f"{sf_dir}/secret_findings.parquet").where("is_secret is not null")
    digest = "9c8b45435718dcc700c184a7e303cdc64c6a8f7f"  # made up
    rows = [(1, f'say token = "{digest}" now'), (2, f"checksum: {digest}"), (3, None), (4, ""), (1, f'say token = "{digest}" now')]
    got = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string"), fit_findings(reviewed)).collect()
    assert [(r.doc_id, r.masked, r.length) for r in got] == [(1, "9c8b...", 40)] * 2


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


@pytest.mark.parametrize("operator", [quality_rules, drop_repeated_lines, near_duplicates, remove_repeated_bytes,
                                      lambda d: scan_licenses(d)[0]])
def test_empty_tables_stay_empty(docs, operator):
    assert operator(docs.limit(0)).count() == 0
