"""Jobs compared row for row with DuckDB statements that state their result."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from postwash.plans import reports, streams, transforms

CASES = [
    (transforms.flatten_newlines_job, transforms.FLATTEN_NEWLINES_SQL),
    (transforms.clean_text_job, transforms.CLEAN_TEXT_SQL),
    (transforms.author_or_unknown_job, transforms.AUTHOR_OR_UNKNOWN_SQL),
    (transforms.normalize_posts_job, transforms.NORMALIZE_POSTS_SQL),
    (transforms.tag_source_job, transforms.TAG_SOURCE_SQL),
    (transforms.filter_community_job, transforms.ALL_POSTS_SQL),
    (transforms.read_tweet_feed_job, transforms.ALL_TWEETS_SQL),
    (transforms.skip_existing_job, transforms.POSTS_AFTER_START_SQL),
    (transforms.distinct_rules_job, transforms.DISTINCT_RULES_SQL),
    (transforms.lookup_records_job, transforms.REDDIT_RECORDS_SQL),
    (transforms.to_sentiment_records_job, transforms.POST_RECORDS_SQL),
    (transforms.filter_keyword_job, transforms.GREEN_TEA_TWEETS_SQL),
    (transforms.match_rules_job, transforms.RULE_MATCHED_TWEETS_SQL),
    (transforms.event_time_job, transforms.FEED_EVENT_TIMES_SQL),
    (transforms.dedup_posts_job, transforms.DISTINCT_POST_KEYS_SQL),
    (reports.top_communities_job, reports.TOP_COMMUNITIES_SQL),
    (reports.top_authors_job, reports.TOP_AUTHORS_SQL),
    (reports.late_posts_job, reports.LATE_FIRST_DELIVERIES_SQL),
    (reports.newest_posts_job, reports.NEWEST_COMMUNITY_POSTS_SQL),
    (reports.cross_posts_job, reports.CROSS_POSTED_TEXTS_SQL),
    (reports.rule_hit_counts_job, reports.RULE_HITS_PER_KEYWORD_SQL),
    (reports.keyword_sentiment_job, reports.KEYWORD_SENTIMENT_SQL),
    (reports.hourly_sentiment_job, reports.HOURLY_SENTIMENT_SQL),
    (reports.trending_terms_job, reports.TRENDING_TERMS_SQL),
    (reports.related_communities_job, reports.RELATED_COMMUNITIES_SQL),
    (reports.sentiment_alerts_job, reports.SENTIMENT_ALERTS_SQL),
    (reports.search_posts_job, reports.RELEVANT_POSTS_SQL),
    (reports.score_sentiment_job, reports.POST_LEXICON_SCORES_SQL),
    (streams.message_volume_stream_job, streams.HOURLY_MESSAGE_VOLUME_SQL),
    (streams.dedup_tweet_deliveries_job, streams.DISTINCT_TWEETS_SQL),
    (streams.replay_topic_job, streams.REPLAYED_MESSAGES_SQL),
    (streams.track_live_keywords_job, streams.LIVE_KEYWORD_HITS_SQL),
    (streams.newest_posts_by_community_job, streams.NEWEST_POSTS_BY_COMMUNITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_duckdb_statement(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), tables, sql)
