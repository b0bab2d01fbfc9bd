"""Reports over the feeds: rankings, delays, duplicates, language and sentiment.

Every report is an aggregation that Spark partially aggregates map-side, so a
community, author or key holding a large share of the rows is collapsed in each
task before the shuffle.  Distinct counts expand into a (group, value)
aggregation first, which spreads a hot group over many tasks.  Rankings sort
only the aggregated rows, and top-n uses a bounded ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwash.functions.codec import decode_value, extract_field, parse_json
from postwash.functions.language import DEFAULT_LANGUAGES, detect_language, is_english
from postwash.functions.sentiment import lexicon_score
from postwash.functions.text import tokens
from postwash.functions.times import epoch_to_timestamp, parse_timestamp, utc_day, utc_hour_start
from postwash.operators.clean import clean_fields
from postwash.operators.feeds import filter_community
from postwash.operators.rules import distinct_rules, rule_hits
from postwash.schemas import POST_TOPIC, TWEET_TOPIC
from postwash.streaming.dedup import key_digest

#: Relative error of HyperLogLog distinct counts (about 1%).
DISTINCT_RSD = 0.01
#: HLL sketch size (log2 of buckets) for mergeable cardinality sketches.
HLL_LG_K = 16
#: Accuracy of approximate quantiles: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def latest_deliveries(posts: DataFrame, *columns: str, with_count: bool = False) -> DataFrame:
    """One row per post id: the id and ``columns`` (default: all) of its latest delivery.

    Latest means greatest ``fetched_at``, then highest ``score``, then highest
    ``num_comments`` (null lowest), then the named columns, so the choice is
    deterministic.  Name the columns that are needed: only they are read and
    shuffled.  ``with_count`` adds ``deliveries``, the rows of that id.
    """
    order = ["fetched_at", "score", "num_comments"]
    wanted = [c for c in columns or posts.columns if c != "id"]
    aggs = [F.max(F.struct(*order, *[c for c in wanted if c not in order])).alias("_row")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("deliveries"))
    cols = [F.col("_row").getField(c).alias(c) for c in wanted]
    return posts.groupBy("id").agg(*aggs).select("id", *cols, *(["deliveries"] if with_count else []))


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_communities(posts: DataFrame, n: int = 10) -> DataFrame:
    """The n communities with the most distinct post ids (re-deliveries once)."""
    counts = posts.groupBy("subreddit").agg(F.countDistinct("id").alias("posts"))
    return _ranked(counts, [F.desc("posts"), F.asc("subreddit")], n) \
        .select("rank", "subreddit", "posts")


def valid_author(author: Column | str) -> Column:
    """The author, or null when missing or '[deleted]'."""
    a = F.col(author) if isinstance(author, str) else author
    return F.when(a != F.lit("[deleted]"), a)


def top_authors(posts: DataFrame, n: int = 10) -> DataFrame:
    """The n authors with the most distinct posts, with their community count."""
    named = posts.where(valid_author("author").isNotNull())
    counts = named.groupBy("author").agg(F.countDistinct("id").alias("posts"),
                                         F.countDistinct("subreddit").alias("communities"))
    return _ranked(counts, [F.desc("posts"), F.asc("author")], n) \
        .select("rank", "author", "posts", "communities")


def late_posts(posts: DataFrame, horizon_seconds: float = 600.0) -> DataFrame:
    """Posts whose first delivery came more than ``horizon_seconds`` after creation."""
    first = (posts.groupBy("id")
             .agg(F.min(F.struct("fetched_at", "created_utc", "subreddit")).alias("_f"))
             .select("id", F.col("_f.subreddit").alias("subreddit"),
                     F.col("_f.created_utc").alias("created_utc"),
                     F.col("_f.fetched_at").alias("first_fetched_at")))
    delay = F.unix_micros("first_fetched_at") / F.lit(1_000_000.0) - F.col("created_utc")
    return (first.withColumn("delay_seconds", delay)
            .where(F.col("delay_seconds") > F.lit(float(horizon_seconds)))
            .select("id", "subreddit", "created_utc", "first_fetched_at", "delay_seconds"))


def message_lag_seconds(messages: DataFrame) -> DataFrame:
    """(topic, lag) for post and tweet messages with a usable event time.

    Posts carry a numeric epoch 'timestamp'; tweets an ISO-8601 one.  Lag is
    ``log_time`` minus that time, in seconds.
    """
    text = decode_value("value")
    made = parse_json(text, "timestamp DOUBLE").getField("timestamp")
    post_ts = F.when(F.abs(made) < F.lit(float("inf")), made)  # the strings "NaN" and "Infinity" parse as numbers
    tweet_ts = parse_timestamp(parse_json(text, "timestamp STRING").getField("timestamp"))
    log_s = F.unix_micros("log_time") / F.lit(1_000_000.0)
    lag = (F.when(F.col("topic") == POST_TOPIC, log_s - post_ts)
           .when(F.col("topic") == TWEET_TOPIC,
                 (F.unix_micros("log_time") - F.unix_micros(tweet_ts)) / F.lit(1_000_000.0)))
    return (messages.where(F.col("topic").isin(POST_TOPIC, TWEET_TOPIC))
            .select("topic", lag.alias("lag")).where(F.col("lag").isNotNull()))


def feed_lag_quantiles(messages: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per topic: exact message count and approximate lag quantiles."""
    q = F.percentile_approx("lag", list(quantiles), QUANTILE_ACCURACY)
    names = ["p" + f"{x * 100:g}".replace(".", "_") for x in quantiles]
    out = message_lag_seconds(messages).groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), q.alias("_q"))
    return out.select("topic", "messages", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def english_share_by_hour(messages: DataFrame,
                          languages: tuple[str, ...] = DEFAULT_LANGUAGES) -> DataFrame:
    """Per UTC hour of arrival: post messages and those whose body is English."""
    text = extract_field(decode_value("value"), "text")
    return (messages.where(F.col("topic") == POST_TOPIC)
            .select(utc_hour_start("log_time").alias("hour_start"),
                    is_english(text, languages).alias("_en"))
            .groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if("_en").cast("long").alias("english")))


def duplicate_groups(messages: DataFrame) -> DataFrame:
    """Cleaned (title, text) keys held by two or more post messages.

    Each message gives its text, its author and its community in three rows,
    which count on their own under a digest of the key.  So a text that came only
    once is dropped as soon as its copies are counted, and isn't shuffled again
    when the counts of a key are brought together.
    """
    cleaned = clean_fields(messages.where(F.col("topic") == POST_TOPIC)).select(
        key_digest(["title", "text"]).alias("_key"), F.struct("title", "text").alias("_row"), "author", "subreddit")
    none = F.lit(None)
    parts = cleaned.select("_key", F.stack(F.lit(3), "_row", none, none, none, "author", none, none, none, "subreddit")
                           .alias("_row", "author", "subreddit"))
    counted = (parts.groupBy("_key", "author", "subreddit")
               .agg(F.any_value("_row").alias("_row"), F.count(F.lit(1)).alias("copies"))
               .where(F.col("_row").isNull() | (F.col("copies") >= 2)))
    return (counted.groupBy("_key")
            .agg(F.any_value("_row", True).alias("_row"),
                 F.max(F.when(F.col("_row").isNotNull(), F.col("copies"))).alias("copies"),
                 F.count("author").alias("authors"), F.count("subreddit").alias("communities"))
            .where(F.col("copies").isNotNull()).select("_row.*", "copies", "authors", "communities"))


def cross_posts(posts: DataFrame) -> DataFrame:
    """Exact (title, body) pairs posted under several ids by several authors."""
    latest = latest_deliveries(posts, "title", "selftext", "author", "subreddit")
    kept = latest.where(F.col("title").isNotNull() & F.col("selftext").isNotNull()
                        & (F.col("selftext") != F.lit("")))
    return (kept.groupBy("title", "selftext")
            .agg(F.countDistinct("id").alias("posts"),
                 F.countDistinct(valid_author("author")).alias("authors"),
                 F.countDistinct("subreddit").alias("communities"))
            .where((F.col("posts") >= 2) & (F.col("authors") >= 2)))


def language_mix_by_community(posts: DataFrame,
                              languages: tuple[str, ...] = DEFAULT_LANGUAGES) -> DataFrame:
    """Posts per (community, detected language of the body)."""
    latest = latest_deliveries(posts, "subreddit", "selftext")
    return (latest.select("subreddit", detect_language("selftext", languages).alias("lang"))
            .groupBy("subreddit", "lang").agg(F.count(F.lit(1)).alias("posts")))


def community_sentiment(posts: DataFrame, lexicon: list[tuple[str, int]]) -> DataFrame:
    """Per community: posts, mean lexicon score, positive and negative posts."""
    scored = latest_deliveries(posts, "subreddit", "selftext").select(
        "subreddit", lexicon_score("selftext", lexicon).alias("score"))
    return scored.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("score").alias("mean_score"),
        F.count_if(F.col("score") > 0).cast("long").alias("positive"),
        F.count_if(F.col("score") < 0).cast("long").alias("negative"))


def timed_records(posts: DataFrame, tweets: DataFrame) -> DataFrame:
    """(source, id, text, time) of every post and tweet with a usable time, once each."""
    post_records = latest_deliveries(posts, "selftext", "created_utc").select(
        F.lit("reddit").alias("source"), "id", F.col("selftext").alias("text"),
        epoch_to_timestamp("created_utc").alias("time"))
    tweet_records = (tweets.groupBy("id").agg(F.min(F.struct("text", "created_at")).alias("_t"))
                     .select(F.lit("twitter").alias("source"), "id", F.col("_t.text").alias("text"),
                             parse_timestamp(F.col("_t.created_at")).alias("time")))
    return post_records.unionByName(tweet_records).where(F.col("time").isNotNull())


def hourly_sentiment(posts: DataFrame, tweets: DataFrame,
                     lexicon: list[tuple[str, int]]) -> DataFrame:
    """Per feed and UTC hour of the record's own time: records and mean score."""
    return (timed_records(posts, tweets)
            .select("source", utc_hour_start("time").alias("hour_start"),
                    lexicon_score("text", lexicon).alias("score"))
            .groupBy("source", "hour_start")
            .agg(F.count(F.lit(1)).alias("records"), F.avg("score").alias("mean_score")))


def keyword_sentiment(posts: DataFrame, tweets: DataFrame, rules: DataFrame,
                      lexicon: list[tuple[str, int]]) -> DataFrame:
    """Per tracked keyword, feed and UTC day: mentions and their lexicon sentiment.

    A record mentions a keyword as a tweet is hit by a rule: it holds all the
    keyword's tokens.  Records are scored once, before they meet the keywords.
    """
    records = timed_records(posts, tweets).select(
        "source", "text", utc_day("time").alias("day"), lexicon_score("text", lexicon).alias("score"))
    return (rule_hits(records, rules).groupBy("keyword", "source", "day")
            .agg(F.count(F.lit(1)).alias("mentions"), F.avg("score").alias("mean_score"),
                 F.count_if(F.col("score") > 0).cast("long").alias("positive"),
                 F.count_if(F.col("score") < 0).cast("long").alias("negative")))


def trending_terms(tweets: DataFrame, n: int = 10, history: int = 7) -> DataFrame:
    """Per UTC day, the ``n`` terms whose use in tweets rises most above normal.

    ``usual`` is a term's mean number of tweets over the ``history`` days
    before, and score = (tweets - usual) / sqrt(usual + 1).  The first
    ``history`` days have no past to compare with and give no rows.  A term has
    one row per day when its past is looked up, and each task keeps only its
    own best ``n`` terms of a day before the days are brought together.
    """
    timed = (tweets.select("id", "text", utc_day(parse_timestamp("created_at")).alias("day"))
             .where(F.col("day").isNotNull()))
    distinct = timed.groupBy("id").agg(F.min(F.struct("day", "text")).alias("_t")).select("_t.*")
    counts = (distinct.select("day", F.explode(F.array_distinct(tokens("text"))).alias("token"))
              .groupBy("day", "token").agg(F.count(F.lit(1)).alias("tweets"))
              .withColumn("_n", F.unix_date("day")))
    past = Window.partitionBy("token").orderBy("_n").rangeBetween(-history, -1)
    usual = F.coalesce(F.sum("tweets").over(past), F.lit(0)) / F.lit(float(history))
    score = F.round((F.col("tweets") - F.col("usual")) / F.sqrt(F.col("usual") + 1), 6)
    start = timed.agg(F.date_add(F.min("day"), history)).scalar()
    best = Window.partitionBy("day").orderBy(F.desc("score"), F.asc("token"))
    return (counts.withColumn("usual", usual).withColumn("score", score).where(F.col("day") >= start)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("day", "rank", "token", "tweets", "usual", "score"))


def related_communities(posts: DataFrame, n: int = 5) -> DataFrame:
    """Per community, the ``n`` others whose authors overlap most with its own.

    Similarity is the number of shared authors over the authors of either.
    Authors who post in the same set of communities are counted as one weighted
    set first, so pairs of communities are formed once per set, not per author.
    Both communities of a pair share the same figures, so a pair is formed and
    counted in one order only, and read both ways when the others are ranked.
    """
    authors = (posts.select(valid_author("author").alias("author"), "subreddit")
               .where(F.col("author").isNotNull() & F.col("subreddit").isNotNull())
               .groupBy("author").agg(F.sort_array(F.collect_set("subreddit")).alias("communities")))
    sets = authors.groupBy("communities").agg(F.count(F.lit(1)).alias("n"))
    sizes = (sets.select(F.explode("communities").alias("subreddit"), "n")
             .groupBy("subreddit").agg(F.sum("n").alias("size")))
    shared = (sets.where(F.size("communities") > 1)
              .select("communities", "n", F.explode("communities").alias("first"))
              .select("first", "n", F.explode("communities").alias("second"))
              .where(F.col("first") < F.col("second"))
              .groupBy("first", "second").agg(F.sum("n").alias("shared")))
    either = F.col("first_size") + F.col("second_size") - F.col("shared")
    best = Window.partitionBy("subreddit").orderBy(F.desc("similarity"), F.asc("related"))
    return (shared.join(sizes.select(F.col("subreddit").alias("first"), F.col("size").alias("first_size")), "first")
            .join(sizes.select(F.col("subreddit").alias("second"), F.col("size").alias("second_size")), "second")
            .withColumn("similarity", F.col("shared") / either)
            .select(F.stack(F.lit(2), "first", "second", "second", "first").alias("subreddit", "related"),
                    "shared", "similarity")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("subreddit", "rank", "related", "shared", "similarity"))


def distinct_authors_approx(posts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog estimate of distinct named authors per community."""
    return posts.groupBy("subreddit").agg(
        F.approx_count_distinct(valid_author("author"), rsd).alias("authors"))


def dedup_key_cardinality_approx(messages: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct cleaned keys per UTC day of arrival and cumulatively.

    One mergeable HLL sketch per day; the cumulative figure unions the sketches
    of all earlier days (one row per day, so that window is tiny) and is held
    non-decreasing.
    """
    cleaned = clean_fields(messages.where(F.col("topic") == POST_TOPIC), keep=["log_time"])
    key = F.xxhash64("title", "text")
    daily = (cleaned.select(utc_day("log_time").alias("day"), key.alias("k"))
             .groupBy("day").agg(F.hll_sketch_agg("k", lg_k).alias("sketch")))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(upto))
    out = daily.select("day", F.hll_sketch_estimate("sketch").alias("keys"),
                       cumulative.alias("_cum"))
    return out.select("day", "keys", F.max("_cum").over(upto).alias("cumulative_keys"))


def rule_hit_counts(tweets: DataFrame, rules: DataFrame) -> DataFrame:
    """Per distinct keyword: distinct tweets hit and distinct non-null authors."""
    hits = (rule_hits(tweets.select("id", "text", "author_id"), rules)
            .groupBy("keyword")
            .agg(F.countDistinct("id").alias("tweets"), F.countDistinct("author_id").alias("authors")))
    return (distinct_rules(rules).join(hits, "keyword", "left")
            .select("keyword", F.coalesce("tweets", F.lit(0)).cast("long").alias("tweets"),
                    F.coalesce("authors", F.lit(0)).cast("long").alias("authors")))


def newest_posts(posts: DataFrame, community: str = "all", n: int = 5) -> DataFrame:
    """The n newest posts of a community ('all' for every one), newest first."""
    latest = latest_deliveries(filter_community(posts, community), "title", "created_utc")
    return _ranked(latest.select("id", "title", "created_utc"),
                   [F.desc("created_utc"), F.asc("id")], n).select("id", "title", "created_utc", "rank")


def sentiment_alerts(posts: DataFrame, tweets: DataFrame, rules: DataFrame, lexicon: list[tuple[str, int]],
                     z_min: float = 2.0, min_past: int = 20, days: int = 7) -> DataFrame:
    """Days on which the sentiment about a keyword departs from that of the ``days`` before.

    z is the distance of the day's mean score from the usual one, in standard
    errors: (mean_score - usual_score) * sqrt(mentions) / s, where usual_score and
    s are the mean and sample standard deviation over the mentions of the days
    before.  Fewer than ``min_past`` of those, or only equal scores, say nothing.

    Each keyword's mentions are summed by day first, so the past is looked up
    in one row a day, however much a keyword is talked about.
    """
    records = timed_records(posts, tweets).select(
        "text", F.unix_date(utc_day("time")).alias("_day"), lexicon_score("text", lexicon).alias("score"))
    daily = rule_hits(records, rules).groupBy("keyword", "_day").agg(
        F.count(F.lit(1)).alias("mentions"), F.sum("score").alias("_sum"),
        F.sum(F.col("score") * F.col("score")).alias("_squares"), F.min("score").alias("_low"), F.max("score").alias("_high"))
    past = Window.partitionBy("keyword").orderBy("_day").rangeBetween(-days, -1)
    n, total, squares = (F.sum(column).over(past) for column in ("mentions", "_sum", "_squares"))
    varied = (n >= min_past) & (F.min("_low").over(past) < F.max("_high").over(past))
    spread = F.sqrt((squares - total * total / n) / (n - 1))
    mean = F.col("_sum") / F.col("mentions")
    return (daily.select("keyword", F.date_from_unix_date("_day").alias("day"), "mentions", mean.alias("mean_score"),
                         F.when(varied, total / n).alias("usual_score"), F.when(varied, spread).alias("_s"))
            .withColumn("z", (F.col("mean_score") - F.col("usual_score")) * F.sqrt("mentions") / F.col("_s"))
            .where(F.abs("z") >= z_min)
            .select("keyword", "day", "mentions", *[F.round(c, 6).alias(c) for c in ("mean_score", "usual_score", "z")]))


def search_posts(posts: DataFrame, queries: DataFrame, n: int = 10, query: str = "keyword") -> DataFrame:
    """The ``n`` most relevant posts for each query, by BM25 over title and body (k1 = 1.2, b = 0.75).

    A post counts once, as it was last delivered.  Its words are joined with
    those that some query holds, so only matching words are shuffled, and tasks
    pass on only their own best posts of a query.  Ties go to the lowest id.
    """
    wanted = (queries.select(query).where(F.col(query).isNotNull()).distinct()
              .select(query, F.explode(F.array_distinct(tokens(query))).alias("token")))
    texts = latest_deliveries(posts, "title", "selftext").select(
        "id", F.concat(tokens("title"), tokens("selftext")).alias("tokens")).withColumn("length", F.size("tokens"))
    size = texts.agg(F.count(F.lit(1)).alias("posts"), F.avg("length").alias("usual_length"))
    found = (texts.select("id", "length", F.explode("tokens").alias("token"))
             .join(wanted.select("token").distinct(), "token")
             .groupBy("token", "id", "length").agg(F.count(F.lit(1)).alias("f")))
    rarity = (found.groupBy("token").agg(F.count(F.lit(1)).alias("d")).join(F.broadcast(size))  # size is one row
              .select("token", "usual_length",
                      F.log(1 + (F.col("posts") - F.col("d") + 0.5) / (F.col("d") + 0.5)).alias("idf")))
    weight = F.col("idf") * 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("length") / F.col("usual_length"))
    scored = (found.join(rarity, "token").select("token", "id", weight.alias("weight")).join(wanted, "token")
              .groupBy(query, "id").agg(F.round(F.sum("weight"), 6).alias("score")))
    best = Window.partitionBy(query).orderBy(F.desc("score"), F.asc("id"))
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select(query, "rank", "id", "score"))
