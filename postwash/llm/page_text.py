"""Main text of web pages, from containers that the pages of a host agree on.

Every page scores its containers by the text in them, less what is linked, and
names the best as a path of tags and classes without numbers.  The pages of a host
vote, and each page's text is then taken from the containers on the winning path,
so a page with little text or many teasers follows its neighbours.  A page that
has no such container keeps its own choice.

An ``article`` or ``main`` around the container is taken whole.  Without one, the
text beside the container belongs to the page as well, such as a heading or an
introduction.  It doesn't if it is mostly links, or if the host repeats it beside
different articles, as it does with side columns.  Parts that are marked as
something else, such as navigation or comments, are left out everywhere.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwash.session import written
from postwash.sources.tables import read_table

_TAG = re.compile(r"</?([a-zA-Z][^\s/>]*)")
_ATTRIBUTE = re.compile(r"""[\s/]*([^\s/>=][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
#: Elements whose content is no text of the page.  Only ``svg`` can be closed in its own tag.
_SKIPPED = {name: re.compile(f"</{name}[\\s/>]", re.IGNORECASE)
            for name in "script style noscript template textarea svg iframe title".split()}
#: Elements that hold blocks and form paths.
CONTAINERS = frozenset("html head body main article section div td aside nav header footer form menu dialog "
                       "figure details fieldset".split())
#: Elements that begin and end a block of text.
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr th thead tbody caption "
                                "blockquote pre hr address figcaption summary option select button".split())
#: Elements that are never part of an article.
ASIDE = frozenset("head nav footer aside form menu dialog select button".split())
#: Words that name what is no part of an article, and words that say no more than where or how it stands.
#: A class or id marks a container if it consists of such words and has one of the first kind.
_ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising sponsored sponsor promo promotion banner
    cookie cookies consent notice notices alert menu nav navbar navigation breadcrumb breadcrumbs sidebar widget widgets
    footer header masthead comment comments commentlist respond replies disqus share sharing social related newsletter
    subscribe signup login popup modal overlay pagination pager copyright privacy""".split())
_PLAIN_WORDS = frozenset("""area articles bar block body bottom box buttons column container content form icons inner items
    left links list main outer page panel posts primary right row secondary section site stories text top wrap
    wrapper""".split())
#: Names of a container's head, which inside an article holds its title.
_HEAD_WORDS = frozenset({"header", "masthead", "banner"})
#: Classes of an ``article`` that is a reader's comment.
_COMMENT = frozenset("comment comment-body reply".split())
_ASIDE_ROLE = frozenset("navigation banner contentinfo complementary dialog search alert menu".split())
#: Containers nested deeper count as the one at this depth.
DEPTH = 100
#: Text beside a container is dropped if it stands on this share of a host's pages, beside different articles.
REPEATED = 0.01

Path = tuple[str, ...]


@dataclass
class Block:
    """A block of text, the containers that it is in, and how many of its characters are linked."""

    path: Path
    text: str
    linked: int


def _names_aside(name: str, inside_article: bool) -> bool:
    words = {word for word in re.split(r"[-_\d]+", name.lower()) if word}
    marks = words & _ASIDE_WORDS
    return bool(marks) and words <= _ASIDE_WORDS | _PLAIN_WORDS and not (inside_article and marks <= _HEAD_WORDS)


def _opened(tag: str, values: dict[str, str], inside_article: bool) -> tuple[str, bool]:
    """An element's step in a path, and whether it is not part of an article."""
    names = values.get("class", "").split()
    whole = tag in ("html", "body", "main", "article")  # their classes differ between the pages of a host
    step = tag if whole else ".".join([tag, *sorted({re.sub(r"\d+", "", name) for name in names})])
    if tag in ASIDE or tag == "header" and not inside_article or "hidden" in values:
        return step, True
    if whole:
        return step, tag == "article" and not _COMMENT.isdisjoint(names)
    return step, values.get("role") in _ASIDE_ROLE or any(
        _names_aside(name, inside_article) for name in [*names, values.get("id", "")])


def _markup(html: str) -> Iterator[tuple[str, str, dict[str, str]]]:
    """(text, tag, attributes) of each tag with the text before it; a closing tag begins with ``/``.

    Reads the page once: what isn't closed is never looked for again.
    """
    at = begin = 0
    unclosed: set[str] = set()
    while (at := html.find("<", at)) >= 0:
        if html.startswith("<!--", at):
            end = html.find("-->", at + 4)
            yield html[begin:at], "", {}
            at = begin = end + 3 if end >= 0 else len(html)
            continue
        if html.startswith(("<!", "<?"), at):
            end = html.find(">", at)
            yield html[begin:at], "", {}
            at = begin = end + 1 if end >= 0 else len(html)
            continue
        found = _TAG.match(html, at)
        if not found:
            at += 1  # a plain less-than sign
            continue
        tag, before, at = found[1].lower(), html[begin:at], found.end()
        values: dict[str, str] = {}
        while attribute := _ATTRIBUTE.match(html, at):
            values.setdefault(attribute[1].lower(), attribute[2] or attribute[3] or attribute[4] or "")
            at = attribute.end()
        end = html.find(">", at)
        at = begin = end + 1 if end >= 0 else len(html)
        closes = html.startswith("</", found.start())
        if tag in _SKIPPED and not closes and tag not in unclosed and not (tag == "svg" and html.endswith("/>", 0, at)):
            close = _SKIPPED[tag].search(html, at)
            if close:
                end = html.find(">", close.start())
                at = begin = end + 1 if end >= 0 else len(html)
            elif tag in ("script", "style"):
                at = begin = len(html)
            else:
                unclosed.add(tag)
        yield before, "/" + tag if closes else tag, values
    yield html[begin:], "", {}


def blocks(html: str | None) -> list[Block]:
    """The blocks of a page that may belong to its article, in order."""
    found: list[Block] = []
    stack: list[tuple[str, Path, bool]] = [("", (), False)]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked, link = 0, False

    def end_block() -> None:
        nonlocal linked
        _, path, aside = stack[-1]
        if parts and not aside and (text := " ".join(unescape("".join(parts)).split())):
            found.append(Block(path, text, min(linked, len(text))))
        parts.clear()
        linked = 0

    for text, tag, values in _markup(html or ""):
        if text:
            parts.append(text)
            linked += len(text) if link else 0
        name = tag.lstrip("/")
        if name == "a":
            link = tag == "a"
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            end_block()
            if name in CONTAINERS and tag != name:
                while opened[name]:
                    closed = stack.pop()[0]
                    opened[closed] -= 1
                    if closed == name:
                        break
            elif name in CONTAINERS:
                _, path, aside = stack[-1]
                step, marked = _opened(name, values, bool(opened["article"] or opened["main"]))
                stack.append((name, (*path, step) if len(path) < DEPTH else path, aside or marked))
                opened[name] += 1
    end_block()
    return found


def best_container(found: list[Block]) -> Path:
    """The path of the article, or else of the container with the highest score.

    That is the text directly in it that is not linked, and half of that one level deeper.
    """
    scores: dict[Path, float] = defaultdict(float)
    for block in found:
        scores[block.path] += len(block.text) - block.linked
        if len(block.path) > 1:
            scores[block.path[:-1]] += (len(block.text) - block.linked) / 2
    best = max(scores, key=lambda path: (scores[path], path), default=())
    return next((best[:depth] for depth, step in enumerate(best, 1) if step in ("article", "main")), best)


def _beside(found: list[Block], chosen: Path) -> dict[Path, list[Block]]:
    """By container, the blocks that stand beside the chosen one and are not mostly links."""
    near: dict[Path, list[Block]] = defaultdict(list)
    if chosen and chosen[-1] not in ("article", "main"):
        around = chosen[:-1]
        for block in found:
            if block.path[:len(around)] == around and block.path[:len(chosen)] != chosen:
                near[block.path[:len(chosen)]].append(block)
    return {path: some for path, some in near.items()
            if 2 * sum(block.linked for block in some) < sum(len(block.text) for block in some)}


def _number(some: Iterable[Block]) -> int:
    text = "\n".join(block.text for block in some)
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), signed=True)


def text_of(html: str | None, voted: Path = (), repeated: frozenset[int] = frozenset()) -> str:
    """A page's text from the containers on the ``voted`` path, or from its own best one.

    ``repeated`` has the numbers of texts that the host repeats beside its articles.
    """
    found = blocks(html)
    chosen = voted if voted and any(block.path[:len(voted)] == voted for block in found) else best_container(found)
    kept = {id(block) for some in _beside(found, chosen).values() if _number(some) not in repeated for block in some}
    return "\n\n".join(block.text for block in found if block.path[:len(chosen)] == chosen or id(block) in kept)


def host(url: Column) -> Column:
    """The host of a URL in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)),
                      F.lit(""))


def _votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, path, article, beside): a vote of each page, and the texts beside its article."""
    for batch in batches:
        rows = []
        for html in batch.column(1):
            found = blocks(html.as_py())
            chosen = best_container(found)
            inside = _number(block for block in found if block.path[:len(chosen)] == chosen)
            rows.append((">".join(chosen), inside, [_number(some) for some in _beside(found, chosen).values()]))
        paths, inside, beside = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(paths, pa.string()), pa.array(inside, pa.int64()),
             pa.array(beside, pa.list_(pa.int64()))], ["host", "path", "article", "beside"])


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text_of(html, tuple((path or "").split(">")) if path else (), frozenset(repeated or ()))
                 for html, path, repeated in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path, repeated): the path that most pages of each host chose, and what it repeats beside articles.

    Of paths with equally many votes the last in order wins.
    """
    votes = written(pages.select(host(F.col("url")).alias("host"), "html").mapInArrow(
        _votes, "host string, path string, article long, beside array<long>"), "votes")
    paths = (votes.groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"))
             .groupBy("host").agg(F.sum("votes").alias("pages"),
                                  F.max(F.when(F.col("path") != "", F.struct("votes", "path")))["path"].alias("path")))
    texts = (votes.select("host", "article", F.explode(F.array_distinct("beside")).alias("text"))
             .groupBy("host", "text").agg(F.count(F.lit(1)).alias("n"), F.min("article").alias("a"), F.max("article").alias("b"))
             .where(F.col("a") != F.col("b")))
    repeated = (texts.join(paths.select("host", "pages"), "host").where(F.col("n") >= REPEATED * F.col("pages"))
                .groupBy("host").agg(F.collect_list("text").alias("repeated")))
    return paths.join(repeated, "host", "left").select("host", "path", "repeated")


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of each row of ``pages``, repeated rows included.

    ``pages`` has page_id, url and html.  White space within a block becomes one
    space, and blocks are joined by an empty line.  Null and empty pages, and
    pages with nothing but marked parts, have an empty text.  Pages without a host
    vote together.
    """
    paths = written(host_paths(pages), "host-paths")
    named = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    return (named.join(paths, "host", "left").select("page_id", "url", "html", "path", "repeated")
            .mapInArrow(_texts, pages.select("page_id", "url").schema.add("text", "string"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return main_text(read_table(spark, tables, "pages"))
