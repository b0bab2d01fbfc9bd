"""Filters on the landed feeds: community and recency."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_community(posts: DataFrame, name: str = "all") -> DataFrame:
    """Posts of one community, compared ignoring case; 'all' keeps every post."""
    if name.lower() == "all":
        return posts
    return posts.where(F.lower("subreddit") == F.lit(name.lower()))


def skip_existing(posts: DataFrame, since: dt.datetime | float) -> DataFrame:
    """Posts created strictly after ``since`` (a UTC time or epoch seconds).

    Skips the backlog that a feed replays when it starts; every delivery of a
    kept post stays.
    """
    if isinstance(since, dt.datetime):
        if since.tzinfo is None:
            since = since.replace(tzinfo=dt.timezone.utc)
        since = since.timestamp()
    return posts.where(F.col("created_utc") > F.lit(float(since)))
