"""Report jobs: rankings, delays, duplicates, language mix and sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postwash.functions.sentiment import lexicon_entries
from postwash.operators import analytics, clusters
from postwash.plans.transforms import all_messages, post_messages, posts, tweets
from postwash.sources.tables import read_table


def lexicon(spark: SparkSession, tables: str) -> list[tuple[str, int]]:
    """The sentiment lexicon of a tables folder, fetched with a size check."""
    return lexicon_entries(read_table(spark, tables, "sentiment_lexicon"))


def top_communities_job(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    return analytics.top_communities(posts(spark, tables).select("id", "subreddit"), n)


def top_authors_job(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    return analytics.top_authors(posts(spark, tables).select("id", "author", "subreddit"), n)


def late_posts_job(spark: SparkSession, tables: str, horizon_seconds: float = 600.0) -> DataFrame:
    return analytics.late_posts(posts(spark, tables), horizon_seconds)


def feed_lag_quantiles_job(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.feed_lag_quantiles(all_messages(spark, tables))


def english_share_by_hour_job(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.english_share_by_hour(all_messages(spark, tables))


def duplicate_groups_job(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.duplicate_groups(post_messages(spark, tables))


def cross_posts_job(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.cross_posts(posts(spark, tables))


def language_mix_by_community_job(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.language_mix_by_community(posts(spark, tables))


def community_sentiment_job(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.community_sentiment(posts(spark, tables), lexicon(spark, tables))


def hourly_sentiment_job(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.hourly_sentiment(posts(spark, tables), tweets(spark, tables),
                                      lexicon(spark, tables))


def keyword_sentiment_job(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.keyword_sentiment(posts(spark, tables), tweets(spark, tables),
                                       read_table(spark, tables, "keyword_rules"), lexicon(spark, tables))


def sentiment_alerts_job(spark: SparkSession, tables: str, z_min: float = 2.0, min_past: int = 20) -> DataFrame:
    return analytics.sentiment_alerts(posts(spark, tables), tweets(spark, tables), read_table(spark, tables, "keyword_rules"),
                                      lexicon(spark, tables), z_min, min_past)


def search_posts_job(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    return analytics.search_posts(posts(spark, tables), read_table(spark, tables, "keyword_rules"), n)


def trending_terms_job(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    return analytics.trending_terms(tweets(spark, tables), n)


def related_communities_job(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    return analytics.related_communities(posts(spark, tables), n)


def distinct_authors_approx_job(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.distinct_authors_approx(posts(spark, tables))


def dedup_key_cardinality_approx_job(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.dedup_key_cardinality_approx(post_messages(spark, tables))


def rule_hit_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.rule_hit_counts(tweets(spark, tables), read_table(spark, tables, "keyword_rules"))


def newest_posts_job(spark: SparkSession, tables: str, community: str = "DailyChatterHub",
                     n: int = 5) -> DataFrame:
    return analytics.newest_posts(posts(spark, tables), community, n)


def score_sentiment_job(spark: SparkSession, tables: str) -> DataFrame:
    from postwash.operators.sentiment import score_sentiment

    return score_sentiment(posts(spark, tables).select("id", "selftext"), "selftext",
                           read_table(spark, tables, "sentiment_lexicon")) \
        .select("id", "sentiment_score")


def repost_clusters_job(spark: SparkSession, tables: str) -> DataFrame:
    return clusters.repost_clusters(posts(spark, tables))


def quarantine_bad_messages_job(spark: SparkSession, tables: str) -> DataFrame:
    from postwash.plans.streams import quarantine_run

    return quarantine_run(spark, tables)


# -- DuckDB statements of the results (tables registered as views under their names) ----

TOP_COMMUNITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY posts DESC, subreddit) AS INTEGER) AS rank, subreddit, posts
FROM (SELECT subreddit, count(DISTINCT id) AS posts FROM post_feed GROUP BY subreddit)
ORDER BY posts DESC, subreddit LIMIT 10
"""

TOP_AUTHORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY posts DESC, author) AS INTEGER) AS rank, author, posts,
       communities
FROM (SELECT author, count(DISTINCT id) AS posts, count(DISTINCT subreddit) AS communities
      FROM post_feed WHERE author IS NOT NULL AND author <> '[deleted]' GROUP BY author)
ORDER BY posts DESC, author LIMIT 10
"""

LATE_FIRST_DELIVERIES_SQL = """
WITH first AS (
  SELECT id, subreddit, created_utc, fetched_at AS first_fetched_at,
         row_number() OVER (PARTITION BY id ORDER BY fetched_at, created_utc, subreddit) AS n
  FROM post_feed)
SELECT id, subreddit, created_utc, first_fetched_at,
       epoch_us(first_fetched_at) / 1000000.0 - created_utc AS delay_seconds
FROM first WHERE n = 1 AND epoch_us(first_fetched_at) / 1000000.0 - created_utc > 600
"""

_LATEST_POSTS = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, score DESC NULLS LAST,
                                 num_comments DESC NULLS LAST, title DESC NULLS LAST,
                                 selftext DESC NULLS LAST, created_utc DESC NULLS LAST) AS _n
    FROM post_feed) WHERE _n = 1)
"""

NEWEST_COMMUNITY_POSTS_SQL = f"""
WITH {_LATEST_POSTS},
community AS (SELECT * FROM latest WHERE lower(subreddit) = lower('DailyChatterHub'))
SELECT id, title, created_utc,
       CAST(row_number() OVER (ORDER BY created_utc DESC, id) AS INTEGER) AS rank
FROM community ORDER BY created_utc DESC, id LIMIT 5
"""

CROSS_POSTED_TEXTS_SQL = f"""
WITH {_LATEST_POSTS}
SELECT title, selftext, count(DISTINCT id) AS posts,
       count(DISTINCT CASE WHEN author <> '[deleted]' THEN author END) AS authors,
       count(DISTINCT subreddit) AS communities
FROM latest
WHERE title IS NOT NULL AND selftext IS NOT NULL AND selftext <> ''
GROUP BY title, selftext
HAVING count(DISTINCT id) >= 2 AND count(DISTINCT CASE WHEN author <> '[deleted]' THEN author END) >= 2
"""

RULE_HITS_PER_KEYWORD_SQL = r"""
WITH rules AS (
  SELECT DISTINCT keyword,
         list_distinct(regexp_extract_all(lower(keyword), '[\p{L}\p{N}_]+')) AS terms
  FROM keyword_rules),
tweets AS (
  SELECT id, author_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS toks FROM tweet_feed),
hits AS (
  SELECT r.keyword, t.id, t.author_id FROM rules r JOIN tweets t
  ON len(r.terms) > 0 AND list_has_all(t.toks, r.terms))
SELECT r.keyword, count(DISTINCT h.id) AS tweets, count(DISTINCT h.author_id) AS authors
FROM (SELECT DISTINCT keyword FROM rules) r LEFT JOIN hits h USING (keyword)
GROUP BY r.keyword
"""

POST_LEXICON_SCORES_SQL = r"""
WITH p AS (SELECT row_number() OVER () AS r, id, selftext FROM post_feed),
t AS (SELECT r, unnest(regexp_extract_all(lower(selftext), '[\p{L}\p{N}_]+')) AS token FROM p),
s AS (SELECT r, CAST(sum(weight) AS DOUBLE) / (count(*) * 1000.0) AS score
      FROM t JOIN sentiment_lexicon USING (token) GROUP BY r)
SELECT id, coalesce(score, 0.0) AS sentiment_score FROM p LEFT JOIN s USING (r)
"""

_LEXICON_SCORES = r"""
scored AS (
  SELECT source, id, toks, time,
         coalesce(list_sum(list_transform(toks, lambda t: weights[t])) / 1000.0
                  / nullif(len(list_filter(toks, lambda t: weights[t] IS NOT NULL)), 0), 0) AS score
  FROM (SELECT source, id, time, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]+') AS toks
        FROM records WHERE time IS NOT NULL),
       (SELECT map(list(token), list(weight)) AS weights FROM sentiment_lexicon))
"""

_TIMED_RECORDS = f"""
{_LATEST_POSTS},
records AS (
  SELECT 'reddit' AS source, id, selftext AS text, make_timestamp(CAST(created_utc * 1000000 AS BIGINT)) AS time
  FROM latest
  UNION ALL
  SELECT DISTINCT 'twitter', id, text, try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ') FROM tweet_feed),
{_LEXICON_SCORES}
"""

KEYWORD_SENTIMENT_SQL = f"""
WITH {_TIMED_RECORDS},
rules AS (
  SELECT DISTINCT keyword, regexp_extract_all(lower(keyword), '[\\p{{L}}\\p{{N}}_]+') AS terms FROM keyword_rules)
SELECT keyword, source, CAST(time AS DATE) AS day, count(*) AS mentions, avg(score) AS mean_score,
       count(*) FILTER (WHERE score > 0) AS positive, count(*) FILTER (WHERE score < 0) AS negative
FROM rules JOIN scored ON len(terms) > 0 AND list_has_all(toks, terms) GROUP BY ALL
"""

HOURLY_SENTIMENT_SQL = f"""
WITH {_TIMED_RECORDS}
SELECT source, date_trunc('hour', time) AS hour_start, count(*) AS records, avg(score) AS mean_score
FROM scored GROUP BY ALL
"""

TRENDING_TERMS_SQL = r"""
WITH tweets AS (
  SELECT DISTINCT id, text, CAST(try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS DATE) AS day
  FROM tweet_feed),
counts AS (
  SELECT day, token, count(DISTINCT id) AS tweets
  FROM (SELECT day, id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) AS token
        FROM tweets WHERE day IS NOT NULL) GROUP BY ALL),
scored AS (
  SELECT c.day, c.token, c.tweets, coalesce(sum(p.tweets), 0) / 7.0 AS usual
  FROM counts c LEFT JOIN counts p ON p.token = c.token AND p.day BETWEEN c.day - 7 AND c.day - 1
  WHERE c.day >= (SELECT min(day) + 7 FROM tweets) GROUP BY ALL),
ranked AS (
  SELECT *, round((tweets - usual) / sqrt(usual + 1), 6) AS score FROM scored)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, token) AS INTEGER) AS rank,
       token, tweets, usual, score
FROM ranked QUALIFY rank <= 10
"""

RELATED_COMMUNITIES_SQL = """
WITH members AS (
  SELECT DISTINCT subreddit, author FROM post_feed WHERE author <> '[deleted]' AND subreddit IS NOT NULL),
sizes AS (SELECT subreddit, count(*) AS n FROM members GROUP BY ALL),
shared AS (
  SELECT a.subreddit, b.subreddit AS related, count(*) AS shared
  FROM members a JOIN members b ON a.author = b.author AND a.subreddit <> b.subreddit GROUP BY ALL),
ranked AS (
  SELECT s.*, shared / (x.n + y.n - shared) AS similarity
  FROM shared s JOIN sizes x ON x.subreddit = s.subreddit JOIN sizes y ON y.subreddit = s.related)
SELECT subreddit, CAST(row_number() OVER (PARTITION BY subreddit ORDER BY similarity DESC, related) AS INTEGER)
       AS rank, related, shared, similarity
FROM ranked QUALIFY rank <= 5
"""

SENTIMENT_ALERTS_SQL = f"""
WITH {_TIMED_RECORDS},
rules AS (
  SELECT DISTINCT keyword, regexp_extract_all(lower(keyword), '[\\p{{L}}\\p{{N}}_]+') AS terms FROM keyword_rules),
hits AS (
  SELECT keyword, CAST(time AS DATE) AS day, score FROM rules JOIN scored ON len(terms) > 0 AND list_has_all(toks, terms)),
days AS (SELECT keyword, day, count(*) AS mentions, avg(score) AS mean_score FROM hits GROUP BY ALL),
compared AS (
  SELECT d.*, avg(h.score) AS usual_score,
         (mean_score - avg(h.score)) * sqrt(mentions) / stddev_samp(h.score) AS z
  FROM days d JOIN hits h ON h.keyword = d.keyword AND h.day BETWEEN d.day - 7 AND d.day - 1
  GROUP BY d.keyword, d.day, mentions, mean_score HAVING count(*) >= 20 AND min(h.score) < max(h.score))
SELECT keyword, day, mentions, round(mean_score, 6) AS mean_score, round(usual_score, 6) AS usual_score, round(z, 6) AS z
FROM compared WHERE abs(z) >= 2
"""

RELEVANT_POSTS_SQL = f"""
WITH {_LATEST_POSTS},
texts AS (
  SELECT id, regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(selftext, '')), '[\\p{{L}}\\p{{N}}_]+') AS toks
  FROM latest),
size AS (SELECT count(*) AS posts, avg(len(toks)) AS usual FROM texts),
found AS (
  SELECT token, id, len(toks) AS length, count(*) AS f FROM (SELECT id, toks, unnest(toks) AS token FROM texts) GROUP BY ALL),
rarity AS (SELECT token, ln(1 + (posts - count(*) + 0.5) / (count(*) + 0.5)) AS idf FROM found, size GROUP BY token, posts),
wanted AS (
  SELECT DISTINCT keyword, unnest(regexp_extract_all(lower(keyword), '[\\p{{L}}\\p{{N}}_]+')) AS token FROM keyword_rules),
scores AS (
  SELECT keyword, id, round(sum(idf * 2.2 * f / (f + 0.3 + 0.9 * length / usual)), 6) AS score
  FROM wanted JOIN found USING (token) JOIN rarity USING (token), size GROUP BY ALL)
SELECT keyword, CAST(row_number() OVER (PARTITION BY keyword ORDER BY score DESC, id) AS INTEGER) AS rank, id, score
FROM scores QUALIFY rank <= 10
"""
