"""Personal data in texts: strict forms by pattern, looser ones by weak supervision.

E-mail and network addresses, card and telephone numbers follow strict forms. Names and other
numbers are only candidates, on which several labelers vote: their form, a list of given names,
words nearby, and certain finds nearby. Expectation-maximisation over all candidates of the corpus
estimates how reliable each labeler is. A logistic classifier learns from the resulting
probabilities which other words stand around personal data, words that no labeler reads. Both
together decide on each candidate, so that its surroundings can overrule close votes.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.llm.tables import documents, small_batches, stored
from tidemark.session import read_input

KINDS = ["email", "ip", "card", "phone", "name", "number"]
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CASED = [chr(code) for code in range(0x80, 0x2000)]  # Latin, Greek, Cyrillic and others with two cases
UPPER = "A-Z" + "".join(filter(str.isupper, CASED))
LOWER = "a-z\u0300-\u036f" + "".join(filter(str.islower, CASED))  # with accents written as characters of their own
# Two capitalised words; the second is only looked at, so that it can begin the next match.
NAME = re.compile(rf"\b([{UPPER}][{LOWER}]{{1,20}}+) (?=([{UPPER}][{LOWER}]{{1,20}}+)(?![\w\u0300-\u036f]))")
NUMBER = re.compile(r"(?<![\w+.@/-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![\w@/-])")

# Common given names of several languages, without accents.
GIVEN_NAMES = frozenset("""
Alexander Alice Ana Andrea Anna Anne Antonio Carlos Carmen Charles Christine Daniel David Elena Elizabeth Emma Eric
Francisco Francois Franz Hans Helene Isabelle James Jean Jennifer Jesus John Jorg Jose Joseph Juan Julia Jurgen Karl
Klaus Laura Linda Louis Lucas Luis
Manuel Maria Marie Martin Mary Michael Miguel Monika Nicole Patricia Paul Peter Philippe Pierre Robert Sabine Sarah
Sophie Stefan Susan Thomas Ursula William""".split())
PERSONAL_WORDS = re.compile(r"(?i)\b(?:phone|tel|call|mobile|fax|contact|ssn|passport|born|mr|mrs|ms|dr|prof|name|sincerely"
                            r"|dear|hello|hi|regards|telefon|herrn?|frau|hallo|lieber?|monsieur|madame|appelez|bonjour"
                            r"|ch[eè]re?|llame|tel[eé]fono|se[nñ]ora?|hola|estimad[oa]|querid[oa])\b")
OTHER_WORDS = re.compile(r"(?i)\b(?:page|figure|fig|table|version|isbn|issn|chapter|section|total|price|order|item|seite"
                         r"|tabelle|prix|precio|p[aá]gina)\b")
NEARBY, BEFORE = 60, 30  # characters
LABELERS, VOTES = 4, 3  # a vote is 0 (none), 1 (personal) or 2 (other)
ACCEPTED = 0.7
WORD_BEFORE, WORD_AFTER = re.compile(r"[^\W\d_]+"), re.compile(r"\W{0,3}([^\W\d_]+)(?:\W{1,3}([^\W\d_]+))?")
CONTEXT_BUCKETS = 512  # words around a candidate are told apart by a hash with this many values
MAX_FIT_SPANS = 10_000  # candidates, drawn by hash, that the classifier of surroundings learns from


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses from left to right: each domain with the local part before it."""
    at = last = 0
    while found := DOMAIN.search(text, at):
        start = found.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        at = found.start() + 1
        if start < found.start():
            yield start, found.end()
            at = last = found.end()


def strict_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, stop, kind)`` of the four strict forms, by start and then kind."""
    spans = [(*span, "email") for span in emails(text)] if "@" in text else []
    for found in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.groups()):
            spans.append((*found.span(), "ip"))
    for found in CARD.finditer(text):
        if len(found[0]) >= 12 and 12 <= len(digits := _digits(found[0])) <= 19 and luhn(digits):
            spans.append((*found.span(), "card"))
    for found in PHONE.finditer(text):
        if 9 <= len(_digits(found[0])) <= 15:
            spans.append((*found.span(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _pattern(votes: list[int]) -> int:
    return sum(v * VOTES ** i for i, v in enumerate(votes))


def _given(word: str) -> bool:
    """Whether ``word`` is a common given name, with or without its accents."""
    if not word.isascii():
        word = "".join(c for c in unicodedata.normalize("NFD", word) if not unicodedata.combining(c))
    return word in GIVEN_NAMES


def _best_names(names: list[tuple[int, int, int, list[int], bool]]) -> Iterator[tuple[int, int, list[int]]]:
    """Of names that share a word, the one with the best votes.

    Each has ``start``, start of the second word, ``stop``, votes and whether it opens a sentence.
    With equal votes one that does not is better, as any word has a capital there; then the first.
    """
    taken = set()
    for start, second, stop, votes, _ in sorted(names, key=lambda n: (n[3].count(2) - n[3].count(1), n[4], n[0])):
        if taken.isdisjoint((start, second)):
            taken.update((start, second))
            yield start, stop, votes


def surroundings(text: str, start: int, stop: int, kind: str) -> list[int]:
    """Hashes of up to two words on either side of a span, without those that the labelers look for."""
    after = WORD_AFTER.match(text, stop, stop + NEARBY)
    near = [*enumerate(reversed(WORD_BEFORE.findall(text, max(0, start - BEFORE), start)[-2:])),
            *enumerate(after.groups() if after else (), 2)]
    return [crc32(f"{kind} {place} {word.lower()}".encode()) % CONTEXT_BUCKETS for place, word in near
            if word and not PERSONAL_WORDS.fullmatch(word) and not OTHER_WORDS.fullmatch(word)]


def candidates(text: str, strict: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, str, int]]:
    """Possible names and numbers outside the strict spans, each with its labelers' votes as one number.

    Titles and greetings are context of a name, not part of it.
    """
    edges = np.array([s[:2] for s in strict] or [(-10 * NEARBY, -10 * NEARBY)]).T
    reach = np.maximum.accumulate(edges[1])
    names = []
    for kind, form in (("name", NAME), ("number", NUMBER)):
        for found in form.finditer(text):
            start, stop = found.start(), found.end(found.re.groups)
            if kind == "name" and PERSONAL_WORDS.fullmatch(found[1]):
                continue
            left = np.searchsorted(edges[0], stop) - 1  # last strict span that starts before the end
            if left >= 0 and reach[left] > start:
                continue
            near = (left >= 0 and start - reach[left] < NEARBY) or edges[0][min(left + 1, len(reach) - 1)] - stop in range(NEARBY)
            before = text[max(0, start - BEFORE):start]
            if kind == "name":
                form_vote, list_vote = (2 if len(found[2]) < 3 else 0), (1 if _given(found[1]) else 2)
            else:
                groups = [len(g) for g in re.findall("[0-9]+", found[0])]
                form_vote = 1 if groups in ([3, 3, 4], [3, 2, 4], [4, 4, 4, 4]) else 2 if len(groups) == 1 else 0
                list_vote = 1 if len(digits := _digits(found[0])) >= 12 and luhn(digits) else 0
            word_vote = 1 if PERSONAL_WORDS.search(before) else 2 if OTHER_WORDS.search(before) else 0
            votes = [form_vote, list_vote, word_vote, 1 if near else 0]
            if kind == "name":
                opens = before.rstrip(" ")[-1:] in ("", ".", "!", "?", ":", "\n")
                names.append((start, found.start(2), stop, votes, opens))
            else:
                yield start, stop, kind, _pattern(votes)
    for start, stop, votes in _best_names(names):
        yield start, stop, "name", _pattern(votes) + VOTES ** LABELERS


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("kind", pa.string()), ("votes", pa.int32()),
                      ("near", pa.list_(pa.int32()))])
    for batch in small_batches(batches):
        out = []
        for value in batch["text"]:
            strict = strict_spans(text := value.as_py())
            found = [(*s, None, None) for s in strict] + [(*c, surroundings(text, *c[:3])) for c in candidates(text, strict)]
            out.append([dict(zip(span.names, s, strict=True)) for s in found])
        yield pa.record_batch([batch["id"], pa.array(out, pa.list_(span))], ["id", "spans"])


def label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance that each vote pattern is personal, by expectation-maximisation.

    ``votes`` has a row per pattern and a column per labeler, ``counts`` how often it occurs. Each
    labeler's share of votes in either class is estimated; labelers count as independent.
    """
    chance = np.clip(0.5 + 0.25 * ((votes == 1).sum(axis=1) - (votes == 2).sum(axis=1)), 0.05, 0.95)
    for _ in range(rounds):
        score = np.zeros((2, len(votes)))
        for side, weight in enumerate((counts * (1 - chance), counts * chance)):
            score[side] = np.log(weight.sum() + 1)
            for column in votes.T:
                share = np.bincount(column, weight, VOTES) + 0.5
                score[side] += np.log(share / share.sum())[column]
        chance = 1 / (1 + np.exp(np.clip(score[0] - score[1], -30, 30)))
    return chance


def context_weights(near: list[list[int]], name: np.ndarray, chance: np.ndarray, rounds: int = 20) -> np.ndarray:
    """What each hashed word nearby adds to the log-odds that a candidate is personal.

    Logistic regression on uncertain labels by Newton steps. A ridge keeps words seen a few times
    near 0; names and numbers have their own base rates, which are not part of the result.
    """
    features = np.zeros((len(near), CONTEXT_BUCKETS + 2))
    features[np.repeat(np.arange(len(near)), [len(n) for n in near]), np.concatenate([[], *near]).astype(int)] = 1
    features[:, -2], features[:, -1] = name, 1 - name
    ridge = np.append(np.full(CONTEXT_BUCKETS, 5.0), [0.01, 0.01])
    weights = np.zeros(len(ridge))
    for _ in range(rounds):
        score = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (chance - score) - ridge * weights
        bend = (features * (score * (1 - score))[:, None]).T @ features + np.diag(ridge)
        weights += np.linalg.solve(bend, slope)
    return weights[:CONTEXT_BUCKETS]


def _log_odds(scanned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each vote pattern, and what each hashed word nearby adds.

    At most 2 * 3**4 patterns with their counts and ``MAX_FIT_SPANS`` candidates reach the driver.
    """
    spans = scanned.select("id", F.explode("spans").alias("s")).select("id", "s.*").where("votes IS NOT NULL")
    by_votes, by_word = np.zeros(2 * VOTES ** LABELERS), np.zeros(CONTEXT_BUCKETS)
    rows = spans.groupBy("votes").count().orderBy("votes").collect()
    if not rows:
        return by_votes, by_word
    patterns, counts = np.array(rows, np.int64).T
    votes = patterns[:, None] // VOTES ** np.arange(LABELERS) % VOTES
    name = patterns // VOTES ** LABELERS
    chance = np.empty(len(by_votes))
    for kind in np.unique(name):
        chance[patterns[name == kind]] = label_model(votes[name == kind], counts[name == kind])
    by_votes[patterns] = np.log(chance[patterns] / (1 - chance[patterns]))
    drawn = spans.orderBy(F.xxhash64("id", "start"), "id", "start").limit(MAX_FIT_SPANS).select("votes", "near").collect()
    drawn_votes = np.array([r["votes"] for r in drawn])
    return by_votes, context_weights([r["near"] for r in drawn], drawn_votes // VOTES ** LABELERS, chance[drawn_votes])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``id`` and ``spans``: an array of ``start``, ``stop`` (code points, end exclusive) and ``kind``.

    Kinds ``email``, ``ip``, ``card`` and ``phone`` are strict forms; ``name`` and ``number`` are
    accepted candidates. Null text has none. Rows without an id are left out; a repeated row is
    scanned again.
    """
    scanned = stored(documents(docs, id_col, text_col).mapInArrow(
        _scan, "id long, spans array<struct<start:long,stop:long,kind:string,votes:int,near:array<int>>>"))
    by_votes, by_word = (F.lit(values.tolist()) for values in _log_odds(scanned))

    def personal(span: Column) -> Column:
        return F.aggregate(span["near"], F.get(by_votes, span["votes"]), lambda total, word: total + F.get(by_word, word))

    least = float(np.log(ACCEPTED / (1 - ACCEPTED)))
    kept = F.filter("spans", lambda s: s["votes"].isNull() | (personal(s) >= least))
    return scanned.select("id", F.transform(kept, lambda s: F.struct(s["start"], s["stop"], s["kind"])).alias("spans"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data per document: counts of the strict forms, their digest, and all spans as text."""
    found = find_personal_data(read_input(spark, base_dir, "documents"))
    ranks = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), F.array_position(ranks, s["kind"]).alias("rank"), s["stop"].alias("stop"))))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(ranks, s["rank"].cast("int")), s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), *map(count, KINDS[:4]),
                        F.sha2(listed(F.filter(ordered, lambda s: s["rank"] <= 4)), 256).alias("base_sha256"),
                        listed(ordered).alias("spans"))
