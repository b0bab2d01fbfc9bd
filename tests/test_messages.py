"""Message decoding, parsing and the cleaner against plain-Python rules."""

from __future__ import annotations

import pytest

import brute
from postwash.functions.codec import extract_field, is_json_object, parse_json
from postwash.plans import transforms


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decode_value_replaces_invalid_bytes(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {(r.topic, r.partition_id, r.log_offset): r.json
           for r in transforms.decode_value_job(spark, tables).collect()}
    want = {(m["topic"], m["partition_id"], m["log_offset"]): brute.decode(m["value"])
            for m in brute.messages(tables)}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_select_and_fill_post_fields(spark, request, folder):
    tables = request.getfixturevalue(folder)
    posts = [m for m in brute.messages(tables) if m["topic"] == "redditData"]
    want = {(m["partition_id"], m["log_offset"]): brute.five_fields(m["value"]) for m in posts}
    got = {(r.partition_id, r.log_offset): {k: r[k] for k in ("title", "text", "author",
                                                               "subreddit", "comments")}
           for r in transforms.select_post_fields_job(spark, tables).collect()}
    assert got == want
    filled = {(r.partition_id, r.log_offset): r.asDict() for r in
              transforms.fill_missing_job(spark, tables).collect()}
    for key, fields in want.items():
        row = filled[key]
        assert {k: row[k] for k in fields} == brute.filled(fields, flatten=False)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parse_json_marks_objects(spark, request, folder):
    tables = request.getfixturevalue(folder)
    posts = [m for m in brute.messages(tables) if m["topic"] == "redditData"]
    want = {(m["partition_id"], m["log_offset"]): brute.as_object(m["value"]) is not None
            for m in posts}
    got = {(r.partition_id, r.log_offset): r.parsed
           for r in transforms.parse_json_job(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_extract_field(spark, request, folder):
    tables = request.getfixturevalue(folder)
    want = {(m["topic"], m["partition_id"], m["log_offset"]):
            brute.string_field(brute.as_object(m["value"]), "text")
            for m in brute.messages(tables)}
    got = {(r.topic, r.partition_id, r.log_offset): r.field
           for r in transforms.extract_field_job(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clean_posts_basic_keys_and_survivors(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows_by_key: dict = {}
    for m in brute.messages(tables):
        if m["topic"] != "redditData":
            continue
        f = brute.filled(brute.five_fields(m["value"]), flatten=False)
        rows_by_key.setdefault((f["title"], f["text"]), []).append(
            (f["author"], f["subreddit"], f["comments"]))
    got = transforms.clean_posts_basic_job(spark, tables).collect()
    assert len(got) == len(rows_by_key)
    for r in got:
        assert (r.author, r.subreddit, r.comments) in rows_by_key[(r.title, r.text)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clean_posts_is_a_subset_of_flattened_keys(spark, request, folder):
    tables = request.getfixturevalue(folder)
    keys = set()
    for m in brute.messages(tables):
        if m["topic"] == "redditData":
            f = brute.filled(brute.five_fields(m["value"]), flatten=True)
            keys.add((f["title"], f["text"]))
    got = transforms.clean_posts_job(spark, tables).collect()
    got_keys = [(r.title, r.text) for r in got]
    assert len(got_keys) == len(set(got_keys))
    assert set(got_keys) <= keys
    assert all("\n" not in t and "\n" not in x for t, x in got_keys)
    assert all(any(ch.isalpha() for ch in x) for _, x in got_keys)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_filter_language_keeps_only_objects_with_letters(spark, request, folder):
    tables = request.getfixturevalue(folder)
    by_key = {(m["partition_id"], m["log_offset"]): m for m in brute.messages(tables)
              if m["topic"] == "redditData"}
    for r in transforms.filter_language_job(spark, tables).collect():
        obj = brute.as_object(by_key[(r.partition_id, r.log_offset)]["value"])
        assert obj is not None
        assert any(ch.isalpha() for ch in r.text)


def test_text_after_an_object_is_malformed(spark):
    values = ['{"title":"a"} x', '{"title":"a"}{"title":"b"}', '{"title":"a"},{"title":"b"}', ' {"title":"a"}\n', "", None]
    found = spark.createDataFrame([(v,) for v in values], "v string").select(
        parse_json("v", "title string").getField("title"), extract_field("v", "title"), is_json_object("v")).collect()
    assert [tuple(row) for row in found] == [(None, None, False)] * 3 + [("a", "a", True)] + [(None, None, False)] * 2
