"""Keyword rules: which tweets a tracked keyword hits.

Tokens of a text are the maximal runs of Unicode letters, digits and
underscore of its lower-cased form.  A rule hits a tweet when every token of
the rule is among the tweet's tokens, in any order; a rule with no token hits
nothing.  So 'coffee' hits '#Coffee' but not 'coffeehouse'.

Rules are found by their first term, among the distinct tokens of a tweet, so a
tweet is compared only with rules that share a word with it.
"""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwash.functions.text import contains_all_terms, keyword_terms, tokens


def distinct_rules(rules: DataFrame, column: str = "keyword") -> DataFrame:
    """Distinct keyword values, exact and case-sensitive ('' is one rule)."""
    return rules.select(column).distinct()


def filter_keyword(tweets: DataFrame, keyword: str, text: str = "text") -> DataFrame:
    """Keep the tweets a single keyword rule hits."""
    terms = F.array_distinct(tokens(F.lit(keyword)))
    return tweets.where(contains_all_terms(tokens(text), terms))


def _rule_terms(rules: DataFrame, column: str) -> DataFrame:
    return (distinct_rules(rules, column)
            .withColumn("_terms", keyword_terms(column))
            .where(F.size("_terms") > 0))


def rule_hits(tweets: DataFrame, rules: DataFrame, text: str = "text",
              column: str = "keyword") -> DataFrame:
    """One row per (tweet row, distinct rule) hit: the tweet's columns plus ``keyword``.

    A hash join on the first term; Spark broadcasts the rules if their size allows.
    """
    keyed = _rule_terms(rules, column).withColumn("_first", F.col("_terms")[0])
    exploded = (tweets.withColumn("_tokens", F.array_distinct(tokens(text)))
                .withColumn("_first", F.explode("_tokens")))
    return (exploded.join(keyed, "_first")
            .where(contains_all_terms(F.col("_tokens"), F.col("_terms")))
            .drop("_first", "_tokens", "_terms"))


def match_rules(tweets: DataFrame, rules: DataFrame, text: str = "text",
                column: str = "keyword") -> DataFrame:
    """Keep each tweet row hit by at least one rule, once however many it hits.

    Repeated deliveries of a tweet stay repeated.  The tracked keywords become
    an index from first term to rules, a constant of the plan, so each row is
    judged alone: in batch and on a stream alike, without a shuffle.
    """
    index: dict[str, list[list[str]]] = defaultdict(list)
    for row in _rule_terms(rules, column).select("_terms").collect():
        index[row[0][0]].append(list(row[0]))
    if not index:
        return tweets.where(F.lit(False))
    lookup = F.from_json(F.lit(json.dumps(index)), "map<string, array<array<string>>>")
    first = F.array(*map(F.lit, index))

    def hit(found: Column) -> Column:
        return F.exists(F.array_intersect(found, first), lambda token: F.exists(
            F.try_element_at(lookup, token), lambda terms: contains_all_terms(found, terms)))

    judged = F.element_at(F.transform(F.array(tokens(text)), hit), 1)
    return tweets.where(F.coalesce(judged, F.lit(False)))
