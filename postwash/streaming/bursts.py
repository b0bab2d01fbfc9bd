"""Deduplication within a horizon that also reports what it suppresses."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

COLUMNS = ["title", "text", "opened_at", "last_at", "copies", "late"]


def duplicate_bursts(messages: DataFrame, horizon: dt.timedelta = dt.timedelta(days=1),
                     disorder: str = "1 hour", buckets: int = 8192) -> DataFrame:
    """Bursts of messages with one title and text, as each micro-batch changes them.

    ``messages`` has title, text, log_time and late (whether the message counts
    as late).  A key's first message opens a burst, which holds all its messages
    less than ``horizon`` after that one; the next message opens another.  A
    burst's row comes with its first message, to be published at once, and again
    with each micro-batch that adds copies: title, text, opened_at, last_at,
    copies, late and expired.  The last row comes with ``expired`` when log time
    has passed the horizon, and the state forgets the key.

    Messages may arrive up to ``disorder`` out of order; older ones are dropped.

    Keys are dealt to ``buckets``, and the open bursts of a bucket are one state:
    Python is called once for each bucket that a micro-batch touches, which takes
    far longer than a message does.  A touched bucket is stored anew, so more of
    them suit small micro-batches over many open bursts.  A checkpoint keeps its number.
    """
    span = int(horizon.total_seconds() * 1_000_000)

    def update(key: tuple[int], frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        bursts = {burst[:2]: burst for burst in zip(*state.get)} if state.exists else {}
        arrived: dict[tuple, list[tuple[int, bool]]] = defaultdict(list)
        if not state.hasTimedOut:
            for frame in frames:
                for title, text, time, late in zip(*(frame[c].tolist() for c in ("title", "text", "time", "late"))):
                    arrived[title, text].append((time, late))
        rows = []
        for post, times in arrived.items():
            burst = bursts.get(post)
            for time, late in sorted(times):
                if burst and time - burst[2] < span:
                    burst = (*burst[:3], max(burst[3], time), burst[4] + 1, burst[5] + int(late))
                    continue
                if burst:
                    rows.append((*burst, True))
                burst = (*post, time, time, 0, int(late))
            bursts[post] = burst
        watermark = state.getCurrentWatermarkMs()
        expired = {post for post, burst in bursts.items() if (burst[2] + span) // 1000 < watermark}
        rows += [(*bursts[post], post in expired) for post in arrived.keys() | expired]
        still_open = [burst for post, burst in bursts.items() if post not in expired]
        if still_open:
            state.update(tuple(map(list, zip(*still_open))))
            state.setTimeoutTimestamp(max((min(burst[2] for burst in still_open) + span) // 1000, watermark + 1))
        elif state.exists:
            state.remove()
        yield pd.DataFrame(rows, columns=[*COLUMNS, "expired"])

    dealt = messages.withWatermark("log_time", disorder).select(
        F.pmod(F.xxhash64("title", "text"), F.lit(buckets)).alias("bucket"), "title", "text", "log_time",
        F.unix_micros("log_time").alias("time"), "late")
    changes = dealt.groupBy("bucket").applyInPandasWithState(
        update, "title string, text string, opened_at long, last_at long, copies long, late long, expired boolean",
        "title array<string>, text array<string>, opened_at array<long>, last_at array<long>, copies array<long>, "
        "late array<long>", "update", GroupStateTimeout.EventTimeTimeout)
    return changes.withColumns({c: F.timestamp_micros(c) for c in ("opened_at", "last_at")})
