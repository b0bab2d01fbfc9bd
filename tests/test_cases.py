"""Hand-written cases for the cleaner's rules."""

from __future__ import annotations

import datetime as dt


from postwash.functions.codec import decode_value, encode_json
from postwash.functions.language import detect_language, is_english
from postwash.functions.text import flatten_newlines
from postwash.functions.times import iso_timestamp, parse_timestamp
from postwash.operators.clean import clean_posts, clean_posts_basic, fill_missing, select_post_fields
from postwash.operators.normalize import author_or_unknown
from postwash.operators.rules import match_rules
from postwash.streaming.dedup import dedup_stream

EN = ("The weather was lovely and we walked along the river with our friends, "
      "talking about all the things that we would do in the summer.")
FR = ("Nous avons marché le long de la rivière avec nos amis et nous avons parlé "
      "de tout ce que nous ferions pendant les vacances.")


def messages(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value binary")


def test_all_missing_and_malformed_values_give_the_default_row(spark):
    values = [b"{}", b"{bad", b"null", b'[{"title":"x"}]', b"", None]
    rows = fill_missing(select_post_fields(messages(spark, values))).collect()
    assert {tuple(r) for r in rows} == {("No Title", "No text", "unknown", "unknown", 0)}
    assert clean_posts_basic(messages(spark, values)).count() == 1


def test_wrong_types_null_only_that_field(spark):
    values = [b'{"title":"t","comments":"7"}', b'{"title":"t","comments":1.5}',
              b'{"title":"t","comments":3000000000}', b'{"title":12}', b'{"Title":"x"}']
    rows = fill_missing(select_post_fields(messages(spark, values))).collect()
    assert [r.comments for r in rows[:3]] == [0, 0, 0]
    assert [r.title for r in rows[:3]] == ["t", "t", "t"]
    assert rows[3].title == "12"
    assert rows[4].title == "No Title"


def test_invalid_utf8_is_replaced(spark):
    row = messages(spark, [b"a\xff"]).select(decode_value("value").alias("s")).first()
    assert row.s == "a�"


def test_line_feeds_flatten_one_for_one(spark):
    df = spark.createDataFrame([("a\n\nb",), ("a\r\nb",), (None,)], "t string")
    assert [r.f for r in df.select(flatten_newlines("t").alias("f")).collect()] == \
        ["a  b", "a\r b", None]


def test_duplicates_after_cleaning_and_not_duplicates(spark):
    values = [b'{"title":"T","text":"' + EN.encode() + b'\\nmore"}',
              b'{"title":"T","text":"' + EN.encode() + b' more"}',
              b'{"title":"t","text":"' + EN.encode() + b' more"}',
              b'{"title":"T","text":"' + EN.encode() + b' more "}']
    rows = clean_posts(messages(spark, values)).collect()
    assert len(rows) == 3


def test_body_decides_language(spark):
    values = [('{"title": "%s", "text": "%s"}' % (FR, EN)).encode(),
              ('{"title": "%s", "text": "%s"}' % (EN, FR)).encode(),
              ('{"title": "%s", "text": ""}' % EN).encode()]
    rows = clean_posts(messages(spark, values)).collect()
    assert [r.text for r in rows] == [EN]


def test_no_letters_have_no_language(spark):
    df = spark.createDataFrame([("12345",), ("!!!",), (None,), (EN,), (FR,)], "t string")
    rows = df.select(detect_language("t").alias("d"), is_english("t").alias("e")).collect()
    assert [r.d for r in rows] == [None, None, None, "en", "fr"]
    assert [r.e for r in rows] == [False, False, False, True, False]


def test_deleted_author(spark):
    df = spark.createDataFrame([(None,), ("[deleted]",), ("[Deleted]",), ("bob",)], "a string")
    assert [r.a for r in df.select(author_or_unknown("a").alias("a")).collect()] == \
        ["unknown", "unknown", "[Deleted]", "bob"]


def test_tweet_time_format(spark):
    df = spark.createDataFrame([("2024-01-01T00:00:00.000Z",), (None,), ("2024-01-01T00:00:00.250Z",),
                                ("nonsense",)], "c string")
    got = [r.t for r in df.select(iso_timestamp(parse_timestamp("c")).alias("t")).collect()]
    assert got == ["2024-01-01T00:00:00+00:00", None, "2024-01-01T00:00:00.250000+00:00", None]


def test_nulls_are_kept_on_the_wire(spark):
    df = spark.createDataFrame([(1, None, dt.datetime(2024, 1, 1, 0, 0, 0, 5))],
                               "id bigint, author_id bigint, t timestamp")
    value = df.select(encode_json("id", "author_id", "t").alias("v")).first().v
    assert value == '{"id":1,"author_id":null,"t":"2024-01-01T00:00:00.000005Z"}'


def test_key_boundary_is_respected_by_stream_dedup(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("ab", "c"), (None, "x"), (None, "x")],
                               "title string, text string")
    assert dedup_stream(df).count() == 3


def test_keyword_rules(spark):
    tweets = spark.createDataFrame(
        [("1", "I love #Coffee"), ("2", "coffeehouse vibes"), ("3", "tea, green please"),
         ("4", "COFFEE or green tea"), ("4", "COFFEE or green tea"), ("5", "nothing")],
        "id string, text string")
    rules = spark.createDataFrame([("coffee",), ("coffee",), ("green tea",), ("zzzz",), ("!!",),
                                   ("",)], "keyword string")
    got = sorted(r.id for r in match_rules(tweets, rules).collect())
    assert got == ["1", "3", "4", "4"]
    assert match_rules(tweets, rules).count() == 4
