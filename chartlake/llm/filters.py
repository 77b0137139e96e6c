"""What a chain of quality filters removes in every order, and what each filter adds.

Five failure conditions, named by letter: A few words, B few distinct words, C
many capitals, D a symbol that prose lacks, E a copy of a document with a
smaller id. A to D need the text only. E is an existential self-join: a document
is kept by a left-semi join when one with the same text hash, the same text and a
smaller id exists. The ids that it keeps are united with those of the other
failures, and each document becomes a combination of five bits. Every order of
the filters then follows from the counts of the combinations, of which there are
at most 32 for each source and label.

The semi-join needs only the smallest id of each text on one side. Texts that
many documents share are dealt over several tasks on the other.

Defined results: NULL text is an empty text, NULL source an empty source; a
document without id is never a copy; rows of one id are never copies of each
other, and each counts; a document is good or toxic if any row of its labels
says so; other columns are not read; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.common import read_table, split_words

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = "[#$%&*|]"
# A text that more than a 1,000th of all documents hold is dealt over several tasks; there are fewer than 1,000 of them.
HOT_SHARE = 1000
ORDERS = ["".join(order) for order in permutations(FILTERS)]


def bit(letter: str) -> int:
    return 1 << FILTERS.index(letter)


def text_failures(text: Column) -> Column:
    """Bits of the conditions A to D for ``text``, which is not NULL."""
    words = split_words(text, r"[\x20\x09-\x0D]+")
    n_words = F.size(words)
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    failed = {
        "A": n_words < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * n_words,
        "C": 100 * capitals > MAX_CAPITAL_PERCENT * F.length(text),
        "D": text.rlike(SYMBOLS),
    }
    return reduce(Column.__add__, (F.when(condition, bit(letter)).otherwise(0) for letter, condition in failed.items()))


def copies_of_earlier(texts: DataFrame) -> DataFrame:
    """Rows of ``texts`` (``doc_id, text, text_hash`` and more) whose text a smaller id has as well; ``text`` is dropped."""
    shared = texts.groupBy("text_hash").agg(F.count("*").alias("holders"), F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    shared = shared.where("least < most").select("text_hash", "holders")
    total = texts.count()
    hot = shared.where(F.col("holders") * HOT_SHARE > total).select(
        "text_hash", F.ceil(F.col("holders") * HOT_SHARE / max(1, total)).cast("int").alias("slices")
    )
    dealt = texts.join(shared.select("text_hash"), "text_hash", "left_semi").join(F.broadcast(hot), "text_hash", "left")
    dealt = dealt.withColumn("slices", F.coalesce("slices", F.lit(1)))
    firsts = dealt.groupBy("text_hash", "text").agg(F.min("doc_id").alias("first_id"), F.first("slices").alias("slices"))
    firsts = firsts.select(
        F.col("text_hash").alias("same_hash"), F.col("text").alias("same_text"), "first_id",
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("same_slice"),
    )
    rows = dealt.withColumn("slice", F.pmod(F.xxhash64("doc_id"), "slices").cast("int"))
    earlier = (
        (F.col("text_hash") == F.col("same_hash")) & (F.col("slice") == F.col("same_slice"))
        & (F.col("text") == F.col("same_text")) & (F.col("first_id") < F.col("doc_id"))
    )
    return rows.join(firsts, earlier, "left_semi").drop("text", "slice", "slices")


def failure_combinations(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, good, toxic, n``: documents of each source by the bits of what they fail and by label."""
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), F.xxhash64(text).alias("text_hash")
    )
    key = ["doc_id", "part", "text_hash"]
    others = texts.select(*key, text_failures(F.col("text")).alias("failed"), F.lit(1).alias("n"))
    copies = copies_of_earlier(texts).select(*key, F.lit(bit("E")).alias("failed"), F.lit(0).alias("n"))
    failures = others.unionByName(copies).groupBy(*key).agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))
    judged = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    labelled = failures.join(judged, "doc_id", "left")
    no = F.lit(False)
    return labelled.groupBy("part", "failed", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic")).agg(
        F.sum("n").alias("n")
    )


def filter_orders(combinations: DataFrame) -> DataFrame:
    """Every step of every order of the filters, for each ``part`` of ``failure_combinations``."""
    # At most 32 combinations and 4 labels a part; an order's steps are sums over them.
    parts = combinations.groupBy("part").agg(F.collect_list(F.struct("failed", "good", "toxic", "n")).alias("counts"))
    steps = parts.withColumn("filter_order", F.explode(F.lit(ORDERS))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))
    )
    bits = lambda condition: reduce(Column.__add__, (F.when(condition(F.instr("filter_order", f)), bit(f)).otherwise(0) for f in FILTERS))
    steps = steps.withColumn("own", bits(lambda at: at == F.col("step"))).withColumn("before", bits(lambda at: at < F.col("step")))

    def total(condition, weight=lambda c: c["n"]) -> Column:
        return F.aggregate(F.filter("counts", condition), F.lit(0).cast("long"), lambda sum_, c: sum_ + weight(c))

    fails = lambda c: c["failed"].bitwiseAND(F.col("own")) > 0
    passed = lambda c: c["failed"].bitwiseAND(F.col("before")) == 0
    # Each filter that a document fails comes first among them in an equal share of the orders.
    share = lambda c: c["n"] * (F.lit(factorial(len(FILTERS))) / F.bit_count(c["failed"])).cast("long")
    return steps.select(
        "part", "filter_order", "step",
        total(lambda c: passed(c) & ~fails(c)).alias("kept"),
        total(lambda c: passed(c) & fails(c)).alias("removed"),
        total(lambda c: ~passed(c) & fails(c)).alias("redundant"),
        total(lambda c: c["failed"] == F.col("own")).alias("unique_fails"),
        total(lambda c: passed(c) & fails(c) & c["good"]).alias("good_lost"),
        total(lambda c: passed(c) & fails(c) & c["toxic"]).alias("toxic_lost"),
        total(fails, share).alias("shapley"),
    )


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the five filters remove from each source of all documents, in each of their 120 orders."""
    return filter_orders(failure_combinations(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")))
