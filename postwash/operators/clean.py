"""The post cleaner: parse, fill, flatten, keep English, deduplicate.

Each step is a separate transform so they can be reused and tested alone;
:func:`clean_posts` chains them in the cleaner's order.  Fill and flatten run
before deduplication because they change the key.  The language filter runs
before deduplication too: it is deterministic and reads only a key column, so
the result is the same, and on a stream rejected rows never reach the state.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwash.functions.codec import decode_value, is_json_object, parse_json
from postwash.functions.language import DEFAULT_LANGUAGES, detect_language
from postwash.functions.text import flatten_newlines
from postwash.operators.language_detector import LanguageDetector
from postwash.schemas import CLEAN_DEFAULTS, CLEAN_POST, RAW_POST


def select_post_fields(messages: DataFrame, keep: Iterable[str] = (),
                       schema=CLEAN_POST) -> DataFrame:
    """Parse message values against the post schema and flatten the struct.

    ``keep`` names message columns to carry along (for example
    ``partition_id``, ``log_offset`` or ``log_time``).  Other JSON members are
    ignored; a value that is not a JSON object gives all-null fields.
    """
    keep = list(keep)
    parsed = parse_json(decode_value("value"), schema).alias("post")
    return messages.select(*keep, parsed).select(*keep, "post.*")


def parse_raw_posts(messages: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Parse against the ten-field raw post schema and mark real JSON objects.

    ``parsed`` is false for null, empty, malformed or non-object values, whose
    fields are then all null.
    """
    keep = list(keep)
    text = decode_value("value")
    return (messages.select(*keep, text.alias("_json"))
            .select(*keep, is_json_object("_json").alias("parsed"),
                    parse_json("_json", RAW_POST).alias("post"))
            .select(*keep, "parsed", "post.*"))


def fill_missing(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Replace nulls, and only nulls, with the cleaner's defaults.

    Empty strings, '[deleted]' and whitespace stay as they are.  Only
    columns present in the frame are filled.
    """
    defaults = dict(CLEAN_DEFAULTS if defaults is None else defaults)
    present = {k: v for k, v in defaults.items() if k in df.columns}
    return df.withColumns({k: F.coalesce(F.col(k), F.lit(v).cast(df.schema[k].dataType))
                           for k, v in present.items()})


def flatten_post_text(df: DataFrame, columns: Iterable[str] = ("title", "text")) -> DataFrame:
    """Replace each line feed in the given columns with one space."""
    return df.withColumns({c: flatten_newlines(c) for c in columns})


def filter_language(df: DataFrame, column: str = "text", lang: str = "en",
                    languages: tuple[str, ...] = DEFAULT_LANGUAGES,
                    detector: LanguageDetector | None = None) -> DataFrame:
    """Keep rows whose ``column`` is written in ``lang``; letterless text never is.

    Stop words decide, or a fitted ``detector``, which also judges short texts and
    languages without a stop-word list.
    """
    found = detector.detect(column) if detector else detect_language(column, languages)
    return df.where(found.eqNullSafe(F.lit(lang)))


def dedup_posts(df: DataFrame, keys: Iterable[str] = ("title", "text")) -> DataFrame:
    """One row per exact key, in batch, with a deterministic survivor.

    The other columns come together from the row with the smallest values
    (compared in column order).  This is an aggregation, not a window: map-side
    partial aggregation collapses a key's copies before the shuffle, so a key
    that holds a large share of the rows never lands whole in one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    return (df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_row"))
            .select(*keys, *[F.col("_row").getField(c).alias(c) for c in rest]))


def clean_fields(messages: DataFrame, keep: Iterable[str] = (), flatten: bool = True) -> DataFrame:
    """Parse, fill and (optionally) flatten: the cleaner before its filter and dedup."""
    df = fill_missing(select_post_fields(messages, keep))
    return flatten_post_text(df) if flatten else df


def clean_posts(messages: DataFrame, languages: tuple[str, ...] = DEFAULT_LANGUAGES,
                detector: LanguageDetector | None = None) -> DataFrame:
    """Batch cleaner: the distinct English posts of a post topic.

    Parse permissively, fill nulls, flatten line feeds, keep English bodies,
    then one row per exact (title, text).
    """
    return dedup_posts(filter_language(clean_fields(messages), languages=languages, detector=detector))


def clean_posts_basic(messages: DataFrame) -> DataFrame:
    """Earlier cleaner: parse, fill, one row per exact (title, text); no
    line-feed flattening and no language filter."""
    return dedup_posts(clean_fields(messages, flatten=False))
