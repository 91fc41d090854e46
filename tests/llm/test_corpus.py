"""Corpus jobs on small made-up documents, against plain Python versions of what they compute."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (components, exact_dedup, near_dedup, neighbours, packing, passage_dedup, personal, pieces,
                          quality, recurrent, secrets, tables, toxicity)

SCHEMA = "doc_id long, text string, id string, path string"  # the last two clash with names used inside


def made(spark, texts):
    """Documents with made-up texts; ids count from 0."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up word sequences with exact copies, edited copies, shared passages and odd rows."""
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)] + ["é", "straße", "Ünder", "x" * 300]
    base = [[draw.choice(vocabulary) for _ in range(draw.randint(60, 200))] for _ in range(12)]
    out = [" ".join(words) for words in base]
    for words in base[:6]:
        for edits in (1, 3, 6, 12):
            copy = list(words)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            out.append(" ".join(copy))
    passage = " ".join(base[7][:55])
    out += [f"{draw.random()} {passage} {draw.random()}" for _ in range(5)]
    out += [out[0], out[0].replace(" ", " \t\n"), out[1].upper(), None, "", " ", "one", "one two", "One two", "a " * 3000]
    return out


def split(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def test_exact_copies(spark, texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = {(i, min(ids), len(ids)) for ids in groups.values() for i in ids}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(made(spark, texts)).collect()} == want
    kept = exact_dedup.drop_exact_duplicates(made(spark, texts))
    assert kept.columns == ["doc_id", "text", "id", "path"] and kept.count() == len(groups)


def test_repeated_rows_stay_once(spark):
    draw = random.Random(3)
    texts = [" ".join(f"w{draw.randrange(900)}" for _ in range(80)) for _ in range(4)] + [None]
    docs = made(spark, texts)
    twice = docs.union(docs).union(docs.where("doc_id = 1"))
    for drop in (exact_dedup.drop_exact_duplicates, near_dedup.drop_near_duplicates):
        assert sorted(r["doc_id"] for r in drop(twice).collect()) == [0, 1, 2, 3, 4]


def test_no_text_is_lost_where_ids_are_shared_or_missing(spark):
    """Made-up rows: two texts under one id, rows without an id, and columns named like internal ones."""
    draw = random.Random(8)
    texts = [" ".join(f"w{draw.randrange(900)}" for _ in range(80)) for _ in range(4)]
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[0]), (None, texts[2]), (None, texts[2]), (None, texts[3]), (None, texts[1]), (3, None)]
    docs = spark.createDataFrame([(i, t, "k", "s", "r") for i, t in rows],
                                 "doc_id long, text string, row_key string, secret_ranges string, repeated_text string")
    for drop in (exact_dedup.drop_exact_duplicates, near_dedup.drop_near_duplicates):
        kept = drop(docs)
        assert kept.columns == docs.columns
        assert sorted((r["text"] or "", r["row_key"], r["repeated_text"]) for r in kept.collect()) == [(t, "k", "r") for t in sorted(["", *texts])]
    keyed = docs.withColumn("text", F.when(F.col("doc_id") == 1, F.concat(F.lit("password=abcdefgh1 "), "text")).otherwise(F.col("text")))
    clean = secrets.redact_secrets(keyed)
    assert clean.columns == docs.columns
    hidden = f"{secrets.REPLACEMENT} "
    assert sorted(r["text"] or "" for r in clean.collect()) == sorted((hidden if i == 1 else "") + (t or "") for i, t in rows)


def test_scores_equal_a_plain_loop_over_windows(spark):
    texts = [None, "", "one", '"He" said: (nothing) *bad*', " ".join(f"word{i % 70}" for i in range(300)), "Straße é " * 40]
    docs = made(spark, texts)
    trainer = recurrent.Trainer()
    draw = np.random.default_rng(1)
    trainer.train([draw.integers(1, 900, (3, recurrent.WINDOW, recurrent.FEATURES)) for _ in range(20)], draw.integers(0, 2, 20), 5)
    found = {r["id"]: r["score"] for r in toxicity.score_texts(docs, trainer.weights).collect()}
    for i, text in enumerate(texts):
        kept = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        each = []
        for at in range(0, max(1, len(kept) - recurrent.STEP), recurrent.STEP):
            part = " ".join(kept[at:at + recurrent.WINDOW]).encode()
            words = recurrent.split(np.array([0, len(part)]), np.frombuffer(part, np.uint8))
            each.append(recurrent.score(trainer.weights, recurrent.word_rows(words), words.first)[0])
        assert found[i] == pytest.approx(max(each), abs=1e-5)


def test_a_late_passage_of_a_long_text_is_found(spark):
    """Made-up texts: the only sign of the label stands in quotes at the end of 5,000 plain words."""
    draw = random.Random(2)
    plain = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(draw.choice(plain) for _ in range(draw.choice([40, 400]))) + (' "grobnix zarvult" ' if i % 3 == 0 else "")) for i in range(240)]
    rows += [(1000 + i, " ".join(draw.choice(plain) for _ in range(5000)) + (' ("grobnix" zarvult!)' if i % 2 else "")) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int("grobnix" in t)) for i, t in rows if i % 4], "doc_id long, toxic int")
    scores = toxicity.score_texts(docs, toxicity.fit_text_classifier(docs, labels, "toxic")).collect()
    truth = {i: "grobnix" in t for i, t in rows}
    assert sum((r["score"] >= toxicity.THRESHOLD) == truth[r["id"]] for r in scores) >= 0.97 * len(rows)


@pytest.mark.parametrize("way", ["small buckets", "blocks", "rare shingles"])
def test_near_copies(spark, texts, monkeypatch, way):
    if way != "small buckets":
        monkeypatch.setattr(near_dedup, "BLOCK", 3)
        by_band = int(way == "rare shingles")  # the way with fewer copies is taken
        monkeypatch.setattr(near_dedup, "copies", lambda members: by_band if "band" in members.columns else 1 - by_band)
    sets = []
    for text in texts:
        words = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for b, right in enumerate(sets):
        for a, left in enumerate(sets[:b]):
            if left and right and 100 * len(left & right) >= 75 * len(left | right):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    want = {(i, len(s), group[i]) for i, s in enumerate(sets)}
    assert {tuple(r) for r in near_dedup.near_duplicates(made(spark, texts)).collect()} == want


def test_texts_that_share_only_a_template_do_not_meet(spark):
    draw = random.Random(8)
    template = [f"t{i}" for i in range(200)]
    made_up = [" ".join(template + [str(draw.random()) for _ in range(100)]) for _ in range(40)]
    made_up += [f"{made_up[0]} end", f"{made_up[1]} end"]  # the only ones that are similar to another
    docs = tables.documents(made(spark, made_up))
    found = near_dedup.rare_buckets(docs, docs.select("id", F.col("id").alias("component"))).collect()
    members = defaultdict(set)
    for r in found:
        members[r["key"]].add(r["id"])
        assert r["n"] == 2
    assert sorted(map(sorted, members.values())) == [[0, 40], [1, 41]]


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(229, 3), (5, 5)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    want = {i: 100 for i in range(101, 141)} | {i: 3 for i in [7, *range(200, 230)]}
    assert {r["id"]: r["component"] for r in found.collect()} == want


def test_repeated_passages(spark, texts):
    first = {}
    for i, text in enumerate(texts):
        words = split(text)
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at:at + 50]), i)
    want = set()
    for i, text in enumerate(texts):
        words = split(text)
        gone = {at + k for at in range(len(words) - 49) if first[tuple(words[at:at + 50])] < i for k in range(50)}
        want.add((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert {tuple(r) for r in passage_dedup.remove_repeated_passages(made(spark, texts)).collect()} == want


@pytest.mark.parametrize("at_once", [neighbours.SEARCHED_AT_ONCE, 3])
def test_nearest_neighbours(spark, monkeypatch, at_once):
    monkeypatch.setattr(neighbours, "SEARCHED_AT_ONCE", at_once)
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((400, 12)).round(3)
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12), (1003, [None] * 12), (1004, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(dict)
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect():
        found[r["query_id"]][r["rank"]] = r["id"]
    hits = 0
    for q in range(0, 400, 100):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        hits += len(set(found[q].values()) & set(np.lexsort((np.arange(400), distance))[:10].tolist()))
    assert set(found) == {0, 100, 200, 300} and hits >= 38
    assert [found[0][r] for r in range(1, 11)] == list(range(50, 60))


def test_secrets_by_form_and_by_randomness(spark):
    draw = random.Random(9)
    letters = secrets.ALPHABET[:62]
    keys = ["".join(draw.choice(letters) for _ in range(44)) for _ in range(30)]  # made-up keys
    plain = ["internationalisation_of_settings", "getUserAccountSettingsFromDatabase", "donaudampfschifffahrtsgesellschaft"]
    texts = [f"é see {key} now" for key in keys] + [f"call {word} here" for word in plain * 20]
    texts += ['api_key = "abcdefgh1"', "TOKEN: short", "AKIA" + "A1" * 8, "f" * 31, "f" * 32, None, ""]
    found = defaultdict(set)
    for r in secrets.find_secrets(made(spark, texts)).collect():
        found[r["kind"]].add((r["id"], r["start"], r["stop"]))
    at = len(keys) + 60
    assert found["assign"] == {(at, 0, 20)} and found["access"] == {(at + 2, 0, 20)} and found["hex"] == {(at + 4, 0, 32)}
    assert len({i for i, _, _ in found["random"] if i < 30}) >= 24
    assert not {i for i, _, _ in found["random"] if 30 <= i < at}
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(made(spark, texts)).collect()}
    assert clean[at] == f'{secrets.REPLACEMENT}"' and clean[40] == texts[40] and clean[at + 5] is None


def test_random_keys_of_every_alphabet(spark):
    draw = random.Random(5)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    alphabets = ["0123456789abcdef", "0123456789ABCDEF", upper + "234567", upper.lower() + "0123456789",
                 secrets.ALPHABET[:62], secrets.ALPHABET[:64]]
    keys = [(a, n, "".join(draw.choice(a) for _ in range(n))) for a in alphabets for n in (20, 32, 40) for _ in range(40)]  # made up
    words = "settings account_from_database internal/report/2024 utf8 table version_12 user network".split()
    plain = ["_".join(draw.choice(words) for _ in range(6))[:n] for n in (20, 32, 40) for _ in range(300)]
    texts = [f"see {text} now" for text in [k for _, _, k in keys] + plain]
    found = {r["id"] for r in secrets.find_secrets(made(spark, texts)).where("kind = 'random'").collect()}
    for alphabet in alphabets:
        for n, least in ((20, 0.5), (32, 0.8), (40, 0.8)):
            ids = {i for i, (a, size, _) in enumerate(keys) if (a, size) == (alphabet, n)}
            assert len(ids & found) >= least * len(ids), (alphabet, n)
    assert len([i for i in found if i >= len(keys)]) <= 0.01 * len(plain)


def test_names_after_other_capitalised_words():
    # Made-up sentences.
    texts = {"Contact Maria Lopez": "Maria Lopez", "Mr John Smith": "John Smith", "Dear Anna Miller,": "Anna Miller",
             "Yesterday Jürgen Müller came": "Jürgen Müller", "Señor José García": "José García",
             "Jose\u0301 Garci\u0301a": "Jose\u0301 Garci\u0301a", "Then Zoltan Kovacs left": "Zoltan Kovacs"}
    for text, name in texts.items():
        assert [text[a:b] for a, b, kind, _ in personal.candidates(text, []) if kind == "name"] == [name]


def test_personal_data(spark):
    texts = ["Mail a.b@c.example.org or @x, +49 (30) 1234567.", "10.0.0.255 and 10.0.0.256 and 4111 1111 1111 1111", None, "",
             "1" * 5000, "4111 1111 1111 1112"]  # made-up contact data
    found = {r["id"]: {(s["start"], s["stop"], s["kind"]) for s in r["spans"]}
             for r in personal.find_personal_data(made(spark, texts)).collect()}
    assert {(5, 22, "email"), (30, 46, "phone")} <= found[0] and {(0, 10, "ip"), (30, 49, "card")} <= found[1]
    assert found[2] == found[3] == found[4] == set() and not {s for s in found[5] if s[2] == "card"}
    votes = np.array([[1, 1, 1], [2, 2, 2], [1, 1, 0], [0, 2, 2]])
    chance = personal.label_model(votes, np.array([50, 80, 20, 30]))
    assert (chance[[0, 2]] > 0.9).all() and (chance[[1, 3]] < 0.1).all()


def test_surroundings_overrule_close_votes(spark):
    """Made-up sentences: the labelers know no name here but those after "Mr"; a verb follows people, another word places."""
    draw = random.Random(6)
    syllables = ["Bal", "Dor", "Fen", "Gim", "Hul", "Kor", "Lum", "Nar", "Pel", "Rud", "Sol", "Tam", "Vek", "Zor"]

    def pair():
        return " ".join(draw.choice(syllables) + draw.choice(syllables).lower() for _ in range(2))

    known = [f"then Mr {name} {pair().split()[0]} smiled warmly" for name in sorted(personal.GIVEN_NAMES) * 6]
    places = [f"trains to {pair()} station closed" for _ in range(400)]
    people = [f"later {draw.choice(sorted(personal.GIVEN_NAMES))} {pair().split()[0]} smiled warmly" for _ in range(60)]
    texts = known + places + people
    found = {r["id"] for r in personal.find_personal_data(made(spark, texts)).where("size(spans) > 0").collect()}
    assert len([i for i in found if i < len(known)]) >= 0.95 * len(known)
    assert not [i for i in found if len(known) <= i < len(known) + len(places)]
    assert len([i for i in found if i >= len(known) + len(places)]) >= 0.9 * len(people)


def test_weights_of_surroundings():
    near = [[3], [3, 9], [5], [5, 9], []] * 40
    chance = np.array([0.95, 0.95, 0.05, 0.05, 0.5] * 40)
    weights = personal.context_weights(near, np.ones(len(near), int), chance)
    assert weights[3] > 1 and weights[5] < -1 and abs(weights[9]) < 0.2 and not weights[[0, 1, 2]].any()


def plain_spans(text, forms):
    """``kind:start:stop`` of every match that passes its kind's check, by start and then kind."""
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, (form, passes)) in enumerate(forms.items())
             for m in re.finditer(form, text) if passes(m)]
    return [f"{kind}:{start}:{stop}" for start, _, stop, kind in sorted(found)]


def check_digits(match):
    digits = [int(c) for c in match[0] if c.isdigit()]
    doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
    return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0


SECRET_FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32)}
PERSONAL_FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m[0].split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", check_digits),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= sum(c.isdigit() for c in m[0]) <= 15)}
# Made-up secrets and contact data next to what only looks like them.
NEAR_MISSES = [None, "", "token=token=abcdefgh password:secret=abcdefgh", "API_KEY : 'abc' apikey=\"12345678\"", "AKIAAKIA" + "B2" * 6,
               "AKIA" + "B2" * 5, "x" + "0a" * 16 + "G" + "0a" * 15, "a@b a@b.c@d.e @x.y é.f@g.h..i", "1.2.3.4.5.6.7.8 300.1.1.1.1 001.02.3.255",
               "4111-1111 1111--1111 4111 1111 1111 1111 5", "+1 (23) 4567890 +12 +1234567890123456 ++49 30 1234567", "😀 a@b.co 10.0.0.1"]


@pytest.mark.parametrize(("job", "forms"), [(secrets.document_secrets, SECRET_FORMS), (personal.document_personal_data, PERSONAL_FORMS)])
def test_strict_forms_of_whole_tables_against_plain_patterns(spark, tmp_path, job, forms):
    given = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(10**9 + i, t) for i, t in enumerate(NEAR_MISSES)], "doc_id long, text string")
    given.union(odd).write.parquet(str(tmp_path / "documents.parquet"))
    texts = {r["doc_id"]: r["text"] or "" for r in given.union(odd).collect()}
    found = job(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    for r in found:
        want = plain_spans(texts[r["doc_id"]], forms)
        assert r["base_sha256"] == sha256(",".join(want).encode()).hexdigest(), (r["doc_id"], want, r["spans"])
        assert [r[f"n_{kind}"] for kind in forms] == [sum(w.startswith(f"{kind}:") for w in want) for kind in forms]
        assert set(want) <= set(r["spans"].split(","))


def test_join_with_a_very_common_key(spark):
    rows = tables.stored(spark.range(30000).selectExpr("id", "IF(id < 20000, 1, id) AS key"))
    facts = rows.groupBy("key").agg(F.count("*").alias("rows"), F.max("id").alias("last")).where("key < 25000")
    found = tables.join_spread(rows, facts, ["key"])
    assert sorted(found.columns) == ["id", "key", "last"]
    assert found.count() == 25000 and found.where("last = 19999").count() == 20000


ODD_TEXTS = [None, "", " ", "  two  spaces ", "a\n\n\nb\t", "héllo wörld 中文 😀", "▁mark", "<s> <unk> <0x0A>", "it's 12345 o'clock",
             "a\xa0\x85b　c", "\x00\x1c", "ab" * 4000, "x <|endoftext|> y"]


def test_pieces_equal_the_library(spark, texts):
    import sentencepiece

    path = f"{tables.vocabulary_folder()}/{pieces.MODEL_FILE}"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = texts + ODD_TEXTS
    found = pieces.decode_pieces(pieces.encode_pieces(made(spark, texts), path), path).collect()
    for r in found:
        ids = library.encode(texts[r["id"]] or "")
        assert r["ids"] == ids and r["text"] == library.decode(ids)
    assert len(found) == len(texts)


def test_packing_covers_every_token_once(spark, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{tables.vocabulary_folder()}/byte_bpe_50k.json")
    texts = texts + ODD_TEXTS
    found = packing.pack_documents(made(spark, texts).repartition(5), tables.vocabulary_folder(), size=100)
    parts, places = defaultdict(list), set()
    for r in found.collect():
        parts[r["id"]].append((r["start"], r["ids"]))
        places |= {r["sequence_id"] * 100 + r["offset"] + k for k in range(r["length"])}
        assert r["offset"] + r["length"] <= 100 and len(r["ids"]) == r["length"]
    for i, text in enumerate(texts):
        ids = [token for _, part in sorted(parts[i]) for token in part]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    assert places == set(range(len(places)))
    assert {len(r["ids"]) for r in packing.packed_sequences(found).collect()} <= {100, len(places) % 100}


def test_network_gradients_match_differences():
    draw = np.random.default_rng(0)
    weights = {k: v.astype(float) for k, v in recurrent.new_weights().items()}
    rows = draw.integers(1, 50, (5, recurrent.WINDOW, 6)).astype(np.int32)
    rows[2, 20:] = 0
    text, labels = np.array([0, 0, 1, 2, 2]), np.array([1, 0, 1])
    slopes = recurrent.gradients(weights, rows, text, labels)[1]
    for name, values in weights.items():
        flat, at = values.reshape(-1), np.abs(slopes[name]).argmax()
        before, sides = flat[at], []
        for step in (1e-3, -1e-3):
            flat[at] = before + step
            sides.append(recurrent.gradients(weights, rows, text, labels)[0])
        flat[at] = before
        assert (sides[0] - sides[1]) / 2e-3 == pytest.approx(slopes[name].reshape(-1)[at], rel=1e-2)


def test_classifiers_on_held_out_rows(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    for job, column, least in ((quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.9)):
        scores = job(spark, base)
        assert scores.count() == scores.where("score BETWEEN 0 AND 1").count() == 1000
        right = scores.join(labels, "doc_id").where(F.col(column).isNotNull() & F.col("held_out"))
        assert right.agg(F.avg((F.col("predicted") == F.col(column)).cast("double"))).first()[0] >= least


def test_classifiers_without_labels_and_with_odd_texts(spark):
    docs, none = made(spark, [None, "", "word", "a " * 5000]), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r["score"] for r in quality.score_quality(docs, none).collect()} == {0.5}
    scores = toxicity.score_texts(docs, toxicity.fit_text_classifier(docs, none, "toxic")).collect()
    assert len(scores) == 4 and all(0 <= r["score"] <= 1 for r in scores)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    path = f"{tables.vocabulary_folder()}/{pieces.MODEL_FILE}"
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for found in (exact_dedup.exact_duplicates(docs), near_dedup.near_duplicates(docs),
                  passage_dedup.remove_repeated_passages(docs), secrets.find_secrets(docs), personal.find_personal_data(docs),
                  pieces.encode_pieces(docs, path), packing.pack_documents(docs, tables.vocabulary_folder()),
                  neighbours.nearest_neighbours(vectors, vectors), secrets.redact_secrets(docs)):
        assert found.count() == 0


def test_copies_agree_with_sql(spark):
    duckdb = pytest.importorskip("duckdb")
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    with duckdb.connect() as con:
        con.execute(f"CREATE VIEW documents AS SELECT * FROM '{base}/documents.parquet'")
        want = {tuple(r) for r in con.execute(exact_dedup.DOCUMENT_COPIES_SQL).fetchall()}
    assert {tuple(r) for r in exact_dedup.document_copies(spark, base).collect()} == want


def test_digest_of_normalised_text(spark):
    row = made(spark, ["a \n b"]).select(F.sha2(exact_dedup.normalised(F.col("text")), 256)).first()
    assert row[0] == sha256(b"a b").hexdigest()
