"""How quality filters interact: what each one removes in every order in which they can run.

Whether a filter removes a document depends only on which filters the document fails. Documents
are therefore counted by that set of failures first: a part of the corpus has at most 32 such cells
for five filters, however many documents it holds. Each cell is then folded across the array of all
orders and their steps, and the cells of a part are summed element by element.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.llm.tables import stored
from tidemark.session import read_input

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_filters(text: Column, words: Column) -> dict[str, Column]:
    """Failure conditions A to D over a text and the array of its words.

    A: fewer than 200 words. B: fewer than half of the words are distinct. C: over 2% of the
    characters are capital letters A-Z. D: any of the characters ``#$%&*|``.
    """
    return {"A": F.size(words) < 200,
            "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def word_list(text: Column) -> Column:
    """Words of a text: runs of characters other than space and the control characters 9 to 13."""
    return F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", " " * 5), " "), "")


def _orders(spark: SparkSession, names: str) -> DataFrame:
    """One row: an array with every order of the filters and, per step, its bit and those of earlier steps."""
    steps = [("".join(order), at + 1, 1 << names.index(name), sum(1 << names.index(n) for n in order[:at]))
             for order in permutations(names) for at, name in enumerate(order)]
    return spark.createDataFrame([(steps,)], "steps array<struct<filter_order string, step int, own int, earlier int>>")


def _fold(names: str) -> Column:
    """Counts of every step of every order over a part's ``cells``."""
    nothing = F.struct(*[F.lit(0).cast("long").alias(name) for name in COUNTS])

    def add(totals: Column, cell: Column) -> Column:
        def one(total: Column, step: Column) -> Column:
            own = cell["fails"].bitwiseAND(step["own"]) != 0
            earlier = cell["fails"].bitwiseAND(step["earlier"]) != 0
            # of all orders, each of the k filters that a document fails comes first in one k-th
            share = F.lit(factorial(len(names))) / F.greatest(F.bit_count(cell["fails"]), F.lit(1))
            more = {"kept": (~own & ~earlier, cell["n"]), "removed": (own & ~earlier, cell["n"]),
                    "redundant": (own & earlier, cell["n"]), "unique_fails": (cell["fails"] == step["own"], cell["n"]),
                    "good_lost": (own & ~earlier, cell["good"]), "toxic_lost": (own & ~earlier, cell["toxic"]),
                    "shapley": (own, cell["n"] * share.cast("long"))}
            return F.struct(*[(total[name] + F.when(*more[name]).otherwise(0)).alias(name) for name in COUNTS])
        return F.zip_with(totals, "steps", one)

    return F.aggregate("cells", F.transform("steps", lambda _: nothing), add)


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """Per part, order of the five filters and step: what the step keeps, removes and what it costs.

    Filters A to D are those of ``text_filters``; E fails every text that a smaller id already
    holds anywhere in the table. Columns: ``part``, ``filter_order``, ``step`` and, as document
    counts, ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter but
    removed earlier), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost``
    (removed ones labelled so), and ``shapley``, what its filter removes summed over all orders.

    Null texts are empty and a null part is the empty string. Rows without an id come after all
    others; of rows that repeat an id and its text, all but one count as copies. An id with several
    labels is good, or toxic, if any of them says so. An empty table gives an empty result.
    """
    names = "ABCDE"
    text = F.col("text")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.coalesce(part_col, F.lit("")).alias("part")).withColumn("words", word_list(text))
    fails = sum((failed.cast("int") * (1 << names.index(name)) for name, failed in text_filters(text, F.col("words")).items()),
                F.lit(0))
    marks = (labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id"))
             .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    rows = stored(rows.select("id", "part", fails.alias("fails"), F.unhex(F.sha2("text", 256)).alias("digest"))
                  .join(marks, "id", "left").fillna(0, ["good", "toxic"]))

    # The first document of each text passes E. All others are copies: the total less the first ones.
    kind = ["part", "fails", "good", "toxic"]
    copy = 1 << names.index("E")
    first = (rows.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull(), "id", *kind)).alias("first"))
             .select("first.*").groupBy(*kind).count())
    cells = (rows.groupBy(*kind).count().withColumn("fails", F.col("fails") + copy).union(first)
             .union(first.withColumn("fails", F.col("fails") + copy).withColumn("count", -F.col("count")))
             .groupBy("part", "fails").agg(F.sum("count").alias("n"), F.sum(F.col("count") * F.col("good")).alias("good"),
                                           F.sum(F.col("count") * F.col("toxic")).alias("toxic")))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells"))
    totals = parts.crossJoin(F.broadcast(_orders(docs.sparkSession, names))).withColumn("totals", _fold(names))
    return totals.select("part", F.inline(F.zip_with("steps", "totals", lambda step, total: F.struct(
        step["filter_order"].alias("filter_order"), step["step"].alias("step"), *[total[n].alias(n) for n in COUNTS]))))


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interactions of the five filters on ``documents``, by source, with the losses known from ``labels``."""
    return audit_filters(read_input(spark, base_dir, "documents"), read_input(spark, base_dir, "labels"))
