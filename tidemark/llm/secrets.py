"""Secrets in texts: known forms by pattern, others by tests of randomness, all in Spark expressions.

Any long run of key-like characters is a candidate. Its alphabet is inferred (hexadecimal, base 32,
letters, letters and digits, base 64) and three tests compare it with random draws from that
alphabet: chi-squared for equal frequencies, runs of character kinds, and correlation of
neighbours. Words and identifiers repeat letters as language does, seldom use some of them, and
seldom change between digits and letters; the chance that such a text looks as random as the
candidate in these three respects is its p-value, which falls with length. Candidates of one
alphabet and similar length form a family, and in each family a step-up rule bounds the share of
false finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidemark.llm.tables import documents, stored, with_row_key
from tidemark.session import read_input

FORMS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "random": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}",
}
KINDS = list(FORMS)
ASSIGNED_CHARS = 8
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/-_="
# Chance that two letters of ordinary text are the same; near 1/15 in European languages.
SAME_LETTER = 0.066
# Letters that ordinary text seldom uses, and the most it has of them among its letters.
SELDOM, SELDOM_SHARE = "jkqvwxyz", 0.1
SWITCH_SHARE = 0.06  # the most neighbours in identifiers that are a digit and a letter
FALSE_SHARE = 0.01
UNLIKELY = 2.6  # deviations beyond which the runs or neighbour test rules randomness out
REPLACEMENT = "[SECRET]"


def _numbered(kind: str, form: str) -> Column:
    """The matches of one form in order, each with the length of the text before it; a last one is null."""
    gaps = F.transform(F.split("text", form, -1), lambda part: F.length(part))
    return F.transform(F.arrays_zip(gaps, F.regexp_extract_all("text", F.lit(form), F.lit(0))), lambda pair, nr: F.struct(
        F.lit(kind).alias("kind"), nr.alias("nr"), pair["0"].alias("gap"), pair["1"].alias("value")))


def _matches(texts: DataFrame) -> DataFrame:
    """Every match of each form with its place: ``id``, ``kind``, ``start``, ``stop``, ``value``.

    Matches and the texts between them come from two scans of the same pattern; running sums of
    their lengths within a document give the places.
    """
    found = F.concat(*(F.when(F.col("text").rlike(form), _numbered(kind, form)).otherwise(F.array().cast(
        "array<struct<kind:string,nr:int,gap:int,value:string>>")) for kind, form in FORMS.items()))
    rows = (texts.select("id", F.xxhash64("text").alias("text_key"), F.explode(found).alias("m"))
            .select("id", "text_key", "m.*").where("value IS NOT NULL").distinct())
    place = Window.partitionBy("id", "text_key", "kind").orderBy("nr")
    stop = F.sum(F.col("gap").cast("long") + F.length("value")).over(place)
    return (rows.withColumn("stop", stop).withColumn("start", F.col("stop") - F.length("value"))
            .where((F.col("kind") != "assign")
                   | (F.length(F.regexp_extract("value", FORMS["assign"], 2)) >= ASSIGNED_CHARS))
            .select("id", "kind", "start", "stop", "value"))


def _normal_share(z: Column) -> Column:
    """Share of a normal distribution below ``z``, by its logistic approximation."""
    return 1 / (1 + F.exp(-1.5976 * z - 0.070565 * z * z * z))


def _excess(count: Column, trials: Column, share: float) -> Column:
    """Upper bound (Chernoff) on the chance of ``count`` or more hits in ``trials`` that hit with chance ``share``."""
    seen = count / F.greatest(trials, F.lit(1.0))
    missed = F.greatest(1 - seen, F.lit(1e-9))
    return F.when(seen <= share, 1.0).otherwise(
        F.exp(-trials * (seen * F.log(seen / share) + missed * F.log(missed / (1 - share)))))


def _randomness(candidates: DataFrame) -> DataFrame:
    """Adds ``size`` of the alphabet and ``chance``: how likely ordinary text is to look as random as ``value``."""
    size = (F.when(F.col("value").rlike("^[0-9]+$"), 10)
            .when(F.col("value").rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16).when(F.col("value").rlike("^[a-z]+$"), 26)
            .when(F.col("value").rlike("^[A-Z2-7]+=*$"), 32).when(F.col("value").rlike("^[a-z0-9]+$"), 36)
            .when(F.col("value").rlike("^[A-Za-z]+$"), 52).when(F.col("value").rlike("^[A-Za-z0-9]+$"), 62).otherwise(64))
    codes = F.transform(F.split("value", ""), lambda c: F.instr(F.lit(ALPHABET), c).cast("double"))
    codes = F.filter(codes, lambda c: c > 0)

    def kind(code: Column) -> Column:
        return F.when(code <= 10, 0).when(code <= 36, 1).when(code <= 62, 2).otherwise(3)

    zero = F.lit(0.0)
    walk = F.aggregate("codes", F.struct(
        F.lit(-1.0).alias("last"), zero.alias("runs"), zero.alias("sum"), zero.alias("squares"), zero.alias("products"),
        zero.alias("switches"), zero.alias("digits"), zero.alias("lower"), zero.alias("upper")), lambda s, c: F.struct(
        c.alias("last"), (s["runs"] + F.when(kind(s["last"]) != kind(c), 1.0).otherwise(0.0)).alias("runs"),
        (s["sum"] + c).alias("sum"), (s["squares"] + c * c).alias("squares"),
        (s["products"] + F.greatest(s["last"], zero) * c).alias("products"),
        (s["switches"] + ((s["last"] > 0) & (F.greatest(s["last"], c) <= 62)
                          & ((kind(s["last"]) == 0) != (kind(c) == 0))).cast("double")).alias("switches"),
        (s["digits"] + (kind(c) == 0).cast("double")).alias("digits"),
        (s["lower"] + (kind(c) == 1).cast("double")).alias("lower"),
        (s["upper"] + (kind(c) == 2).cast("double")).alias("upper")))
    # Sum of squared character counts: equal characters are neighbours once sorted.
    repeats = F.aggregate(F.array_sort("codes"), F.struct(F.lit(0.0).alias("last"), zero.alias("run"), zero.alias("sum")),
                          lambda s, c: F.struct(
        c.alias("last"), F.when(s["last"] == c, s["run"] + 1).otherwise(1.0).alias("run"),
        (s["sum"] + F.when(s["last"] == c, 2 * s["run"] + 1).otherwise(1.0)).alias("sum")))
    tested = (candidates.withColumn("size", size.cast("double")).withColumn("codes", codes)
              .withColumn("n", F.size("codes").cast("double")).withColumn("walk", walk)
              .withColumn("chi", F.col("size") * repeats["sum"] / F.col("n") - F.col("n")))
    n, walk = F.col("n"), F.col("walk")
    same = (walk["digits"] ** 2 + walk["lower"] ** 2 + walk["upper"] ** 2
            + (n - walk["digits"] - walk["lower"] - walk["upper"]) ** 2) / (n * n)
    runs = (walk["runs"] - 1 - (n - 1) * (1 - same)) / F.sqrt(F.greatest((n - 1) * same * (1 - same), F.lit(1.0)))
    spread = F.greatest(walk["squares"] / n - (walk["sum"] / n) ** 2, F.lit(1e-9))
    neighbours = (walk["products"] / (n - 1) - (walk["sum"] / n) ** 2) / spread * F.sqrt(n)
    # Ordinary text: a non-central chi-squared whose offset grows with length.
    offset = (n - 1) * (F.col("size") * F.greatest(F.lit(SAME_LETTER), 1.6 / F.col("size")) - 1)
    mean, deviation = F.col("size") - 1 + offset, F.sqrt(2 * (F.col("size") - 1 + 2 * offset))
    seldom = F.length(F.regexp_replace(F.lower("value"), f"[^{SELDOM}]", "")).cast("double")
    log = (F.log(F.greatest(_normal_share((F.col("chi") - mean) / deviation), F.lit(1e-15)))
           + F.log(_excess(walk["switches"], n - 1, SWITCH_SHARE))
           + F.log(_excess(seldom, walk["lower"] + walk["upper"], SELDOM_SHARE)))
    # Fisher's rule: the chance that three independent p-values have so small a product.
    chance = F.when((F.abs(runs) > UNLIKELY) | (F.abs(neighbours) > UNLIKELY), 1.0).otherwise(
        F.exp("log") * (1 - F.col("log") + F.col("log") ** 2 / 2))
    return tested.withColumn("log", log).withColumn("chance", chance).select(*candidates.columns, "n", "size", "chance")


def _discoveries(candidates: DataFrame, false_share: float) -> DataFrame:
    """Candidates that pass the step-up rule of their family: one alphabet and similar length.

    Counts over all candidates per family and p-value step (a few hundred rows at any input size)
    give each family's limit.
    """
    rated = stored(_randomness(candidates).withColumn("family", F.least(F.floor(2 * F.log2("n")), F.lit(40)))
                   .withColumn("step", F.least(F.floor(-20 * F.log10(F.greatest("chance", F.lit(1e-15)))), F.lit(300))))
    counts = rated.groupBy("size", "family", "step").count()
    family = Window.partitionBy("size", "family")
    passed = F.sum("count").over(family.orderBy(F.desc("step")))
    limits = (counts.withColumn("bound", F.sum("count").over(family) * F.pow(F.lit(10.0), -F.col("step") / 20) / passed)
              .where(F.col("bound") <= false_share).groupBy("size", "family").agg(F.min("step").alias("limit")))
    return rated.join(F.broadcast(limits), ["size", "family"]).where("step >= limit").select("id", "kind", "start", "stop")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 false_share: float = FALSE_SHARE) -> DataFrame:
    """Spans ``id``, ``kind``, ``start``, ``stop`` (code points, end exclusive) of likely secrets.

    Kinds ``assign``, ``access`` and ``hex`` are matches of known forms; ``random`` are strings
    found by the randomness tests, which may overlap them. Null text has none. Rows without an id
    are left out, and a row that repeats an id and its text counts once.
    """
    matches = stored(_matches(documents(docs, id_col, text_col)))
    known = matches.where("kind <> 'random'").select("id", "kind", "start", "stop")
    return known.union(_discoveries(matches.where("kind = 'random'"), false_share))


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span of ``find_secrets`` replaced by a placeholder; other rows are unchanged.

    Every row is searched by itself, also if it has no id or shares it with another text.
    """
    rows, key = with_row_key(docs, id_col, text_col)
    ranges_col = f"{key}_ranges"
    order = Window.partitionBy("id").orderBy("start", "stop")
    reach = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    ranges = (find_secrets(rows, key, text_col).withColumn("before", F.coalesce(reach, F.lit(0)))
              .where("stop > before").withColumn("start", F.greatest("start", "before"))
              .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "before", "stop"))).alias(ranges_col))
              .withColumnRenamed("id", key))
    text = F.col(text_col)
    kept = F.transform(ranges_col, lambda r: F.concat(
        text.substr((r["before"] + 1).cast("int"), (r["start"] - r["before"]).cast("int")),
        F.when((r["start"] > r["before"]) | (r["before"] == 0), REPLACEMENT).otherwise("")))
    end = F.element_at(ranges_col, -1)["stop"]
    clean = F.concat(F.array_join(kept, ""), text.substr((end + 1).cast("int"), F.length(text)))
    return (rows.join(stored(ranges, hint=True), key, "left")
            .withColumn(text_col, F.when(F.col(ranges_col).isNull(), text).otherwise(clean)).select(docs.columns))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets per document: counts of the known forms, their digest, and all spans as text."""
    docs = read_input(spark, base_dir, "documents")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = find_secrets(docs).groupBy("id").agg(
        *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "stop"))).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    return (documents(docs).select("id").join(spans, "id", "left").select(
        F.col("id").alias("doc_id"), *(F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(F.coalesce(listed(base), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(listed(F.col("spans")), F.lit("")).alias("spans")))
