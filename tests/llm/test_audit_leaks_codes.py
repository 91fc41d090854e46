"""Filter audit, decontamination and vector codes on small made-up rows, against plain Python versions."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import decontamination, filter_audit, vector_codes

SCHEMA = "doc_id long, text string, source string, id string, words string, row string"  # the last three clash with names used inside


def made(spark, texts, sources=("a", "b", None)):
    """Documents with made-up texts; ids count from 0."""
    return spark.createDataFrame([(i, t, sources[i % len(sources)], "x", None, "y") for i, t in enumerate(texts)], SCHEMA)


def split(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def failures(texts):
    """Letters of the filters that each text fails."""
    seen, out = set(), []
    for text in (t or "" for t in texts):
        words = split(text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": text in seen}
        seen.add(text)
        out.append({name for name, value in failed.items() if value})
    return out


def audit_texts():
    draw = random.Random(1)
    texts = [None, "", "  ", "Shout OUT", "a # b", "é" * 3, "long\x0bword " * 300]
    for _ in range(60):
        count, pool = draw.choice([150, 199, 200, 260]), draw.choice([20, 90, 100, 1000])
        words = [draw.choice(["w", "W", "é"]) + str(draw.randrange(pool)) for _ in range(count)]
        texts.append(draw.choice([" ", "\n", "\t "]).join(words) + draw.choice(["", "", " 5%"]))
    return texts + texts[3:30] + [texts[10]] * 5


def test_filter_audit(spark):
    texts = audit_texts()
    labels = {i: (i % 2, i % 5 == 0) for i in range(0, len(texts), 3)}
    want = {}
    failed = failures(texts)
    for part in ("a", "b", ""):
        mine = [i for i in range(len(texts)) if ("a", "b", "")[i % 3] == part]
        shapley = defaultdict(int)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in failed[i]]
                earlier = [i for i in mine if i not in left and name in failed[i]]
                left = [i for i in left if i not in gone]
                shapley[name] += len(gone)
                want[part, "".join(order), step] = [len(left), len(gone), len(earlier),
                                                    sum(failed[i] == {name} for i in mine),
                                                    sum(labels.get(i, (0, 0))[0] for i in gone),
                                                    sum(labels.get(i, (0, 0))[1] for i in gone)]
        for key in [k for k in want if k[0] == part]:
            want[key].append(shapley[key[1][key[2] - 1]])
    marks = spark.createDataFrame([(i, g, int(t)) for i, (g, t) in labels.items()] + [(0, None, None), (None, 1, 1)],
                                  "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(made(spark, texts).repartition(5), marks).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == want and len(found) == 3 * 600


def test_filter_audit_of_repeated_rows_and_rows_without_an_id(spark):
    docs = spark.createDataFrame([(1, "x", "s"), (1, "x", "s"), (None, "x", "s"), (None, "y", "s")], "doc_id long, text string, source string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_filters(docs, none).where("filter_order = 'EABCD'").orderBy("step").collect()
    assert [(r["kept"], r["removed"]) for r in rows[:2]] == [(2, 2), (0, 2)]
    assert filter_audit.audit_filters(docs.limit(0), none).count() == 0


def leaks(texts, items, window=10):
    """Hit words and items of each text by comparing every window."""
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = defaultdict(set)
    for name, text in items:
        found = words(text)
        for at in range(max(1, len(found) - window + 1) if found else 0):
            held[tuple(found[at:at + window])].add(name)
    out = []
    for text in texts:
        found, hit, names = words(text), set(), set()
        for size in {len(w) for w in held}:
            for at in range(len(found) - size + 1):
                if tuple(found[at:at + size]) in held:
                    hit |= set(range(at, at + size))
                    names |= held[tuple(found[at:at + size])]
        out.append((len(found), hit, names - {None}))
    return out


def leak_rows():
    draw = random.Random(2)
    pool = [f"w{i}" for i in range(30)] + ["Éa", "x_y", "中"]
    base = [[draw.choice(pool) for _ in range(draw.randint(5, 60))] for _ in range(20)]
    items = [(str(i), " ".join(words)) for i, words in enumerate(base[:14])]
    items += [("two", "w1 w2"), ("same", items[0][1]), ("empty", ""), ("null", None), (None, " ".join(base[15])), ("one", "rare")]
    texts = [" ".join(words[2:]) for words in base] + [" ".join(base[3][:12] + base[4] + base[5][-9:]).upper()] * 3
    texts += [None, "", "!!", "rare", "a RARE; thing", "w1. w2", "w1 w3 w2", "w5 " * 3000, "-".join(base[15] * 2)]
    texts += [" ".join(draw.choice(pool) for _ in range(400)) for _ in range(10)]
    return texts, items


def test_passages_shared_with_test_items(spark, monkeypatch):
    texts, items = leak_rows()
    tests = spark.createDataFrame(items, "item_id string, text string")
    want = {i: (n, hit, names) for i, (n, hit, names) in enumerate(leaks(texts, items))}
    docs = made(spark, texts).repartition(3)
    for chunk in (decontamination.CHUNK, 100):  # at once, and in several chunks of tests
        monkeypatch.setattr(decontamination, "CHUNK", chunk)
        found = {r["id"]: r for r in decontamination.shared_passages(docs, tests).collect()}
        for i, (n, hit, names) in want.items():
            ranges = [(p["start"], p["stop"]) for p in found[i]["passages"]]
            assert {k for a, b in ranges for k in range(a, b)} == hit and all(b < c for (_, b), (c, _) in zip(ranges, ranges[1:]))
            assert found[i]["n_words"] == n and set(found[i]["items"]) == names and len(found[i]["items"]) == len(names)
    kept = decontamination.drop_contaminated(docs, tests)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (_, hit, _) in want.items() if not hit}


def test_contamination_of_odd_tables(spark):
    docs = made(spark, ["a b c"]).union(made(spark, ["a b c"])).union(made(spark, ["a b c"]).withColumn("doc_id", F.lit(None).cast("long")))
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(7, "b c")], "item_id long, text string")
    assert decontamination.shared_passages(docs, none).where("size(passages) = 0").count() == 3
    assert [r["items"] for r in decontamination.shared_passages(docs, some).collect()] == [["7"]] * 3
    assert decontamination.drop_contaminated(docs, none).count() == 3 and decontamination.drop_contaminated(docs, some).count() == 0
    assert decontamination.shared_passages(docs.limit(0), some).count() == 0


def codes(vectors, parts=8, entries=16, steps=6):
    """Codebooks, codes and errors by whole-number arithmetic in plain Python; ``vectors`` are in order of their ids."""
    cut = len(vectors[0]) // parts
    whole = [[[math.floor(4096 * x) for x in v[p * cut:(p + 1) * cut]] for p in range(parts)] for v in vectors]
    books = [[v[p] for v in whole[:entries]] for p in range(parts)]

    def assign(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(books[p]))

    for _ in range(steps):
        new = []
        for p in range(parts):
            members = defaultdict(list)
            for v in whole:
                members[assign(p, v[p])[1]].append(v[p])
            new.append([[sum(c) // len(members[i]) for c in zip(*members[i])] if members[i] else entry
                        for i, entry in enumerate(books[p])])
        books = new
    best = [[assign(p, v[p]) for p in range(parts)] for v in whole]
    return books, ["".join(f"{i:02x}" for _, i in b) for b in best], [sum(d for d, _ in b) for b in best]


def test_vector_codes(spark):
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((300, 24)).astype(np.float32)
    vectors[100:200] = vectors[3]
    vectors[5] = vectors[6] = 0
    odd = [(1000, None), (1001, [float("nan")] * 24), (1002, [None] * 24), (1003, [float("-inf")] * 24), (1004, [1.0]), (1005, [])]
    rows = [(i, v.tolist(), i % 3 or None) for i, v in enumerate(vectors)] + [(i, v, 1) for i, v in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(7)
    books, want, errors = codes(vectors.astype(float).tolist())
    found = vector_codes.fit_codebooks(table)
    assert found.entries.tolist() == books
    assert found.digest() == sha256(",".join(str(x) for p in books for e in p for x in e).encode()).hexdigest()
    got = {r["id"]: r for r in vector_codes.encode_vectors(table, found).collect()}
    assert set(got) == set(range(300))
    assert [got[i]["code"].hex() for i in range(300)] == want and [got[i]["error"] for i in range(300)] == errors


def test_codes_of_few_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    none = spark.createDataFrame([], schema)
    assert vector_codes.encode_vectors(none, vector_codes.fit_codebooks(none)).count() == 0
    few = spark.createDataFrame([(1, [0.5] * 10, 1), (1, [0.5] * 10, 1), (None, [-0.25] * 10, None)], schema)
    rows = vector_codes.encode_vectors(few, vector_codes.fit_codebooks(few)).collect()
    assert len(rows) == 3 and {r["error"] for r in rows} == {0}  # ten components fill five of eight parts
