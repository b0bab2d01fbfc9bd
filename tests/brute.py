"""Plain-Python statements of the message rules, row by row, for small tables."""

from __future__ import annotations

import json

import pyarrow.parquet as pq

POST_FIVE = ("title", "text", "author", "subreddit")
DEFAULTS = {"title": "No Title", "text": "No text", "author": "unknown", "subreddit": "unknown",
            "comments": 0}


def messages(folder: str) -> list[dict]:
    return pq.read_table(f"{folder}/feed_messages.parquet").to_pylist()


def decode(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", "replace")


def as_object(value: bytes | None) -> dict | None:
    text = decode(value)
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def string_field(obj: dict | None, name: str) -> str | None:
    if obj is None or name not in obj or obj[name] is None:
        return None
    v = obj[name]
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def int32_field(obj: dict | None, name: str) -> int | None:
    v = None if obj is None else obj.get(name)
    if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31:
        return v
    return None


def five_fields(value: bytes | None) -> dict:
    obj = as_object(value)
    out = {n: string_field(obj, n) for n in POST_FIVE}
    out["comments"] = int32_field(obj, "comments")
    return out


def filled(fields: dict, flatten: bool) -> dict:
    out = {k: (DEFAULTS[k] if v is None else v) for k, v in fields.items()}
    if flatten:
        out["title"] = out["title"].replace("\n", " ")
        out["text"] = out["text"].replace("\n", " ")
    return out
