"""Personal data in texts, and terms that give away whose data it was.

E-mail addresses, IP addresses, card and phone numbers are found by format.
Removing them can leave words that still point to the person: a name or a place
that the corpus shows together with one address and hardly anywhere else.  For
every word in a text with a protected value the corpus tells how much it discloses: the share
of the word's documents that hold the value, and the bits of information that
the word gives about it.  Words above both thresholds are treated like the
value itself, wherever they stand in a text that holds it.  Where a script has no
spaces, all between two marks or spaces is one word.

Everything is built from DataFrame functions.  One pass finds the values, a
second counts words in the texts whose values stand in several, a third counts
the documents of each word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwash.llm.spans import NO_SPANS, listed, matches
from postwash.session import written
from postwash.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "term")
#: Different texts in which a word must stand together with a value before it counts.
SUPPORT = 3
#: Share of a word's documents that must hold the value.
SHARE = 0.5
#: Bits of information that a word must give about the value.
BITS = 4.0

# A match starts where its run of characters starts or where the last match ended, so
# long runs are read once; possessive repeats keep the matcher's stack flat.
_EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@"
          r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTES = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.|$)){4}$"
_WORD = r"(?<![\p{L}\p{M}\p{N}])\p{L}[\p{L}\p{M}]*+(?!\p{N})"
#: Words that can disclose a value: shorter ones than four letters only if written as names are.
_TELLING = (r"(?<![\p{L}\p{M}\p{N}])(?:[\p{Lu}\p{Lt}][\p{L}\p{M}]++|\p{Lo}[\p{L}\p{M}]*+|\p{L}[\p{L}\p{M}]{3,}+)"
            r"(?!\p{N})")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(span: Column) -> Column:
    digits = _digits(span["value"])
    return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)


def values(text: Column) -> Column:
    """Array of (start, kind, end, value): the protected values of a text, in order."""
    def when(possible: Column, spans: Column) -> Column:
        return F.when(possible, spans).otherwise(F.array().cast(NO_SPANS))

    found = (
        when(F.contains(text, F.lit("@")), matches(text, _EMAIL, 0)),
        when(text.rlike(r"[0-9]\.[0-9]+\.[0-9]"), F.filter(
            matches(text, _IP, 1), lambda s: s["value"].rlike(_BYTES))),
        when(text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"), F.filter(matches(text, _CARD, 2), _card)),
        when(F.contains(text, F.lit("+")), F.filter(
            matches(text, _PHONE, 3), lambda s: F.length(_digits(s["value"])).between(9, 15))),
    )
    return F.array_sort(F.concat(*found))


def _words(text: Column, pattern: str) -> Column:
    """The words of a text that match ``pattern``, without those inside e-mail addresses."""
    bare = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, _EMAIL, " ")).otherwise(text)
    return F.regexp_extract_all(bare, F.lit(pattern), F.lit(0))


def disclosing(holding: DataFrame, docs: DataFrame, support: int = SUPPORT, share: float = SHARE,
               bits: float = BITS) -> DataFrame:
    """(protected, term) of the words that disclose a value.

    ``holding`` has a row for each different text with values: text, copies (its
    number of documents) and held, an array of (protected, holders): each value
    and its number of documents.  ``docs`` has text.  Pairs are counted before
    they meet the counts of words in all documents.
    """
    telling = F.array_distinct(F.transform(_words(F.col("text"), _TELLING), F.lower))
    together = (holding.select("copies", "held", F.explode(telling).alias("term"))
                .select("copies", "term", F.explode("held").alias("value"))
                .groupBy("value.protected", "value.holders", "term")
                .agg(F.sum("copies").alias("together"), F.count(F.lit(1)).alias("texts"))
                .where(F.col("texts") >= support))
    seen = (docs.select(F.explode(F.array_distinct(_words(F.lower("text"), _WORD))).alias("term")).groupBy("term")
            .agg(F.count(F.lit(1)).alias("seen")))
    total = docs.agg(F.count("text").alias("total"))
    part = F.col("together") / F.col("seen")
    return (together.join(seen, "term").join(F.broadcast(total))
            .where((part >= share) & (F.log2(part * F.col("total") / F.col("holders")) >= bits))
            .select("protected", "term"))


def _holding(found: DataFrame, docs: DataFrame) -> DataFrame:
    """mark, copies, held, spans and text of each different text with a value that words can disclose.

    Such a value stands in ``SUPPORT`` texts at least, and in so few documents
    that a word can give ``BITS`` of information about it.
    """
    texts = found.where(F.size("spans") > 0).groupBy("mark").agg(
        F.count(F.lit(1)).alias("copies"), F.first("spans").alias("spans"), F.first("text").alias("text"))
    texts = written(texts, "personal-texts")
    held = texts.select("mark", "copies", F.explode(F.array_distinct(F.transform(
        "spans", lambda s: F.xxhash64(s["kind"], s["value"])))).alias("protected"))
    total = docs.agg(F.count("text").alias("total"))
    often = (held.groupBy("protected").agg(F.sum("copies").alias("holders"), F.count(F.lit(1)).alias("texts"))
             .where(F.col("texts") >= SUPPORT).join(F.broadcast(total))
             .where(F.col("holders") * 2 ** BITS <= F.col("total")).select("protected", "holders"))
    values_of = held.join(often, "protected").groupBy("mark").agg(
        F.collect_list(F.struct("protected", "holders")).alias("held"))
    return written(texts.join(values_of, "mark"), "personal-values")


def personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of each row of ``docs``, as (start, kind, end, value) in ``spans``.

    ``docs`` has doc_id and text.  Returns doc_id, mark (a hash of the text) and
    spans, sorted; ``kind`` is a place in ``KINDS``.  A word that discloses a
    value is found wherever it stands in the texts that hold the value.  Null and
    empty texts have no spans.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", F.xxhash64("text").alias("mark"), values(text).alias("spans"), text.alias("text"))
    found = written(found.withColumn("text", F.when(F.size("spans") > 0, F.col("text"))), "personal-data")
    holding = _holding(found, docs)
    told = disclosing(holding, docs).groupBy("protected").agg(F.collect_set("term").alias("told"))
    terms = (holding.select("mark", F.explode("held.protected").alias("protected")).join(told, "protected")
             .groupBy("mark").agg(F.array_distinct(F.flatten(F.collect_list("told"))).alias("told")))
    words = matches(F.col("text"), _WORD, 4, lambda word: F.array_contains("told", F.lower(word)))
    outside = F.filter(words, lambda w: ~F.exists(
        "spans", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))
    terms = holding.join(terms, "mark").select("mark", outside.alias("terms"))
    return found.select("doc_id", "mark", "spans").join(terms, "mark", "left").select(
        "doc_id", "mark", F.array_sort(F.concat(
            "spans", F.coalesce("terms", F.array().cast(NO_SPANS)))).alias("spans"))


def sanitize(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` generalised to its kind, such as [email].

    Overlapping spans become one mark.  All rows and columns stay.
    """
    spans = personal_data(docs).where(F.size("spans") > 0).select(
        F.col("mark").alias("_mark"), F.col("spans").alias("_spans")).dropDuplicates(["_mark"])
    names = F.array(*(F.lit(f"[{kind}]") for kind in KINDS))
    text = F.col("text")

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] < state["at"], F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out"))).otherwise(
            F.struct(span["end"].alias("at"),
                     F.concat(state["out"], gap, F.element_at(names, span["kind"] + 1)).alias("out")))

    clean = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return (docs.join(spans, F.xxhash64(docs["text"]) == spans["_mark"], "left")
            .withColumn("text", F.when(F.col("_spans").isNull(), text).otherwise(clean))
            .select(*(F.col(f"`{c}`") for c in docs.columns)))


def personal_data_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of the personal data in every text of ``documents``."""
    found = personal_data(read_table(spark, tables, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < 4)
    return found.select(
        "doc_id", *(of(kind).alias(f"n_{KINDS[kind]}") for kind in range(4)),
        F.sha2(listed(base, KINDS), 256).alias("base_sha256"), listed(F.col("spans"), KINDS).alias("spans"))
