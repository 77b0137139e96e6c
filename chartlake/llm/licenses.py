"""Licence phrases found by an exact set-similarity join.

A template is a short phrase, such as ``under the mit license``, a notice or a
whole licence text. A text block,
a window as long as the template or what the text's end leaves of it, matches when it holds at least a given share
of the template's words. The join finds every such window without comparing
most of them:

* *order*: template tokens are ranked by how many documents hold them, rarest
  first;
* *prefix*: a matching window holds one of the template's few rarest tokens, so
  only windows around such a token are candidates, each found from the rarest
  token that it holds;
* *position*: that token's rank in the template bounds how many more can
  follow, and a candidate that can no longer reach the share is dropped;
* *length*: near the end of a text, windows too short to hold enough are
  dropped.

A block must also name the licence, where its template does: ``under the apache
license`` is not nearly ``under the mit license``. Long licence texts are looked
for only in documents that hold enough of their words anywhere. The full texts
of the GPL and the Apache License end with the notices given here.

Everything is built-in DataFrame functions.

Defined results: a NULL or empty text has no words and no matches; exact
repeats of a row (same id and text) give one result row; only the id and the
text are read, so other columns may have any name; without documents the
result is empty.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.llm.common import read_table, split_words

# What separates words: all of ASCII but digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Percentage of a template's distinct words that a block must hold.
CONTAINMENT = 75
# Phrases that name a licence, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
CREATIVE_COMMONS = {
    "attribution": "cc-by",
    "attribution sharealike": "cc-by-sa",
    "attribution noncommercial": "cc-by-nc",
    "attribution noncommercial sharealike": "cc-by-nc-sa",
    "attribution noderivatives": "cc-by-nd",
    "attribution noncommercial noderivatives": "cc-by-nc-nd",
}
VERSIONS = (3, 4)
# Notices by which works refer to a licence.
NOTICES = {
    "licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the gnu general public license version 2": "gpl-2",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under the bsd license": "bsd",
} | {
    f"licensed under a creative commons {terms} {version} 0 license": label
    for terms, label in CREATIVE_COMMONS.items() for version in VERSIONS
}
GPL_NOTICE = """
this program is free software you can redistribute it and or modify it under the terms of the gnu general public
license as published by the free software foundation either version {} of the license or at your option any later
version this program is distributed in the hope that it will be useful but without any warranty without even the
implied warranty of merchantability or fitness for a particular purpose see the gnu general public license for more
details"""
# Licence texts and the long notices put at the head of files.
TEXTS = {
    """
permission is hereby granted free of charge to any person obtaining a copy of this software and associated
documentation files the software to deal in the software without restriction including without limitation the rights
to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom
the software is furnished to do so subject to the following conditions the above copyright notice and this permission
notice shall be included in all copies or substantial portions of the software the software is provided as is without
warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a
particular purpose and noninfringement in no event shall the authors or copyright holders be liable for any claim
damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with
the software or the use or other dealings in the software""": "mit",
    """
redistribution and use in source and binary forms with or without modification are permitted provided that the
following conditions are met redistributions of source code must retain the above copyright notice this list of
conditions and the following disclaimer redistributions in binary form must reproduce the above copyright notice this
list of conditions and the following disclaimer in the documentation and or other materials provided with the
distribution this software is provided by the copyright holders and contributors as is and any express or implied
warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose
are disclaimed in no event shall the copyright holder or contributors be liable for any direct indirect incidental
special exemplary or consequential damages including but not limited to procurement of substitute goods or services
loss of use data or profits or business interruption however caused and on any theory of liability whether in contract
strict liability or tort including negligence or otherwise arising in any way out of the use of this software even if
advised of the possibility of such damage""": "bsd",
    """
licensed under the apache license version 2 0 the license you may not use this file except in compliance with the
license you may obtain a copy of the license at http www apache org licenses license 2 0 unless required by applicable
law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties
or conditions of any kind either express or implied see the license for the specific language governing permissions and
limitations under the license""": "apache-2",
    GPL_NOTICE.format(3): "gpl-3",
    GPL_NOTICE.format(2): "gpl-2",
}
# What names a licence, word for word; a block must hold those of these that its template holds.
NAMES = {
    "mit": ["mit"],
    "bsd": ["bsd"],
    "apache-2": ["apache", "2"],
    "gpl-3": ["gnu general public license", "version 3"],
    "gpl-2": ["gnu general public license", "version 2"],
} | {label: [f"commons {terms} {version}" for version in VERSIONS] for terms, label in CREATIVE_COMMONS.items()}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of a text, A-Z in lower case."""
    return split_words(F.translate(text, UPPER, LOWER), SEPARATORS)


def _padded(phrase: str) -> str:
    return f" {' '.join(phrase.split())} "


def template_tokens(spark: SparkSession, templates: dict[str, str], words: DataFrame, containment: int) -> DataFrame:
    """Prefix tokens of every template, with what the join needs to know of it.

    Returns ``token, rank, label, phrase, tokens, needed, names``: ``tokens``
    are the template's distinct words, rarest first over all documents, ``rank``
    the place of ``token`` among them from 0, ``needed`` how many a block must
    hold, ``names`` what it must hold word for word.
    """
    vocabulary = sorted({word for phrase in templates for word in phrase.split()})
    known = F.array(*map(F.lit, vocabulary))
    counts = words.select(F.explode(F.array_intersect("words", known)).alias("token")).groupBy("token").count()
    rows = [(p.split(), label, [n for n in NAMES.get(label, []) if _padded(n) in _padded(p)]) for p, label in templates.items()]
    phrases = spark.createDataFrame(rows, "phrase array<string>, label string, names array<string>")
    ranked = (
        phrases.withColumn("token", F.explode(F.array_distinct("phrase")))
        .join(counts, "token", "left")
        .withColumn("count", F.coalesce("count", F.lit(0)))
    )
    whole = Window.partitionBy("phrase", "label")
    order = F.sort_array(F.collect_list(F.struct("count", "token")).over(whole))
    tokens = F.transform(order, lambda t: t["token"])
    needed = F.ceil(F.size("tokens") * F.lit(containment) / 100).cast("int")
    return (
        ranked.withColumn("tokens", tokens).withColumn("needed", needed)
        .withColumn("rank", F.array_position("tokens", F.col("token")).cast("int") - 1)
        # With a rarer start than this, too few tokens are left to reach `needed`.
        .where(F.col("rank") <= F.size("tokens") - F.col("needed"))
        .select("token", "rank", "label", "phrase", "tokens", "needed", "names")
    )


def find_templates(documents: DataFrame, templates: dict[str, str], containment: int = CONTAINMENT) -> DataFrame:
    """Every block of a document that holds at least ``containment`` percent of a template's words.

    ``documents``: ``doc_id, text``; ``templates``: phrase to label. Returns a
    row per match, and one without a match for every other document:
    ``doc_id, text_hash, n_words, start, label, phrase, share, exact``. ``exact``
    says that the block is the phrase itself, word for word.
    """
    spark = documents.sparkSession
    words = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    # A handful of rows, as many as the templates have words.
    prefixes = template_tokens(spark, templates, words, containment).collect()
    longest = max(len(phrase.split()) for phrase in templates)
    tokens = F.array(*[F.lit(t) for t in sorted({p.token for p in prefixes})])
    # A candidate is a prefix token with the words that can share a window with it.
    around = F.filter(
        F.transform("words", lambda w, i: F.when(F.array_contains(tokens, w), F.struct(
            i.alias("at"), w.alias("token"),
            F.slice("words", F.greatest(i - (longest - 2), F.lit(1)), F.least(i, F.lit(longest - 1)) + longest).alias("near"),
        ))),
        lambda c: c.isNotNull(),
    )
    candidates = words.select(
        "doc_id", "text_hash", F.size("words").cast("long").alias("n_words"),
        F.explode_outer(F.when(F.arrays_overlap("words", tokens), around)).alias("c"),
    ).select("doc_id", "text_hash", "n_words", "c.*")
    index = spark.createDataFrame(prefixes, "token string, rank int, label string, phrase array<string>, tokens array<string>, needed int, names array<string>")
    joined = candidates.join(index, "token", "left")
    width = F.size("phrase")
    offset = F.least(F.col("at"), F.lit(longest - 1))  # place of the token in `near`, from 0
    first = F.greatest(offset - width + 1, F.lit(0))
    blocks = F.transform(F.sequence(first, offset), lambda s: F.struct(
        (F.col("at") - offset + s).alias("start"), F.slice("near", s + 1, width).alias("block")))
    seen = joined.select("*", F.explode_outer(F.when(F.col("label").isNotNull(), blocks)).alias("b")).select("*", "b.*")
    shared = F.size(F.array_intersect("tokens", "block"))
    rarest = F.element_at(F.array_intersect("tokens", "block"), 1) == F.col("token")
    first_place = F.array_position("block", F.col("token")) - 1 + F.col("start") == F.col("at")
    enough = (F.size("block") >= F.col("needed")) & rarest & first_place & (shared >= F.col("needed"))
    spaced = lambda words: F.concat(F.lit(" "), words, F.lit(" "))
    block_text = spaced(F.array_join("block", " "))
    hit = F.coalesce(enough & F.forall("names", lambda n: F.contains(block_text, spaced(n))), F.lit(False))
    return seen.select(
        "doc_id", "text_hash", "n_words",
        F.when(hit, F.col("start").cast("long")).alias("start"),
        F.when(hit, F.col("label")).alias("label"),
        F.when(hit, F.array_join("phrase", " ")).alias("phrase"),
        F.when(hit, shared / F.size("tokens")).alias("share"),
        (hit & F.coalesce(F.col("block") == F.col("phrase"), F.lit(False))).alias("exact"),
    )


def holding_most(documents: DataFrame, templates: dict[str, str], containment: int = CONTAINMENT) -> DataFrame:
    """``documents`` that hold enough words of a template to match it, wherever they stand."""
    words = words_of(F.col("text"))
    tokens = [sorted(set(template.split())) for template in templates]
    # Words of any template first, so that each template looks through these few only.
    held = F.array_intersect(words, F.array(*map(F.lit, sorted({t for ts in tokens for t in ts}))))
    enough = lambda found: reduce(or_, [
        F.size(F.array_intersect(found, F.array(*map(F.lit, ts)))) >= -(-len(ts) * containment // 100) for ts in tokens
    ])
    return documents.where(F.exists(F.array(held), enough))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases, notices and texts of every document, whole or nearly so.

    Returns ``doc_id, n_words, n_base`` (places of a whole base phrase),
    ``first_word, last_word`` (the smallest and largest of them),
    ``base_labels, labels`` (of whole base phrases; of all blocks) and
    ``score``, the largest share of a template held by one block.
    """
    return license_labels(read_table(spark, tables_dir, "documents"))


def license_labels(documents: DataFrame) -> DataFrame:
    """What :func:`scan_licenses` returns, of ``doc_id, text``."""
    matches = find_templates(documents, PHRASES | NOTICES).unionByName(find_templates(holding_most(documents, TEXTS), TEXTS))
    base = F.col("exact") & F.col("phrase").isin(list(PHRASES))
    names = lambda label: F.array_join(F.array_sort(F.collect_set(label)), ",")
    return matches.groupBy("doc_id", "text_hash").agg(
        F.first("n_words").alias("n_words"),
        # Places, not matches: a row that the table repeats has the same ones.
        F.size(F.collect_set(F.when(base, F.struct("start", "phrase")))).cast("long").alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        names(F.when(base, F.col("label"))).alias("base_labels"),
        names(F.col("label")).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    ).drop("text_hash")
