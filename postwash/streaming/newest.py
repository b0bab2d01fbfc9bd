"""The newest posts of every community, kept up to date while posts stream in."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_POST = ["id", "title", "created_utc"]


def _newest(posts: pd.DataFrame, n: int) -> pd.DataFrame:
    """The ``n`` newest posts of each community, each with its greatest time."""
    return (posts.sort_values(["created_utc", "id"], ascending=[False, True])
            .drop_duplicates(["subreddit", "id"]).groupby("subreddit").head(n))


def newest_posts_stream(posts: DataFrame, n: int = 5) -> DataFrame:
    """(subreddit, rank, id, title, created_utc) of each community that a micro-batch changes.

    Posts rank by created_utc, newest first, then by id.  A post delivered again
    counts once, with its greatest time.  Whatever the micro-batches and the
    order in which posts arrive, the last rows of a community are those of a
    batch query: a post outside its list can only enter with a new, later time.

    State holds ``n`` posts for each community.  Tasks pass on only the newest
    of each community, so a busy one brings no more rows to its state than a quiet one.
    """
    posts = posts.select("subreddit", *_POST).dropna(subset=["subreddit", "id", "created_utc"])

    def thinned(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_newest(frame, n) for frame in frames)

    def update(key: tuple[str], frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = pd.DataFrame(dict(zip(_POST, state.get)) if state.exists else {c: [] for c in _POST})
        for frame in frames:
            found = pd.concat([kept.assign(subreddit=key[0]), frame]) if len(kept) else frame
            kept = _newest(found, n)[_POST]
        state.update(tuple(kept[c].tolist() for c in _POST))
        yield kept.assign(subreddit=key[0], rank=range(1, len(kept) + 1))[["subreddit", "rank", *_POST]]

    return (posts.mapInPandas(thinned, posts.schema).groupBy("subreddit").applyInPandasWithState(
        update, "subreddit string, rank int, id string, title string, created_utc double",
        "id array<string>, title array<string>, created_utc array<double>", "update", GroupStateTimeout.NoTimeout))
