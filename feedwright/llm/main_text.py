"""Extract the main text of web pages from their markup and from their nearest neighbours.

The markup decides where it speaks: menus, forms, adverts, comments and the like go, unless they
wrap the page's article, and where a page marks its article, the text is inside.  Then every page is
compared with the page whose URL is nearest on the same host: both pages' lines are aligned by their
longest common subsequence, and lines they share belong to the site, not to the page.  Inside a marked
article, where a shared line may be a quotation, only whole parts go: those with a name of their own,
such as ``<div class="print-hint">``, that say nothing but what the neighbour's say too.  Copies of a
page, also with small changes, share its article and are passed over.

Pages that mark their article are compared with each other, and so are those that don't.  The
comparison takes digests of lines, so that whole texts stay where they are.

For the comparison, the different texts of a host are numbered in order of path, and neighbours go
to tasks in groups of some dozens, so the largest host is spread like any other.  Each group also
sees texts outside it, at growing distances up to the host's first and last.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.running_total import with_running_total
from feedwright.session import store

GROUP_PAGES = 32
# Pages that share this part of their characters are copies with small changes.
COPY_SHARE = 0.8
# How far outside its group a page's neighbours are sought, in pages.
DISTANCES = [4 ** k for k in range(16)]

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|"
    r"<(?!svg\b[^>]*/>)(?P<raw>script|style|title|textarea|noscript|iframe|template|svg|xmp)(?=[\s/>])[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)|"
    r"<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.S | re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
_DROPPED = frozenset("head nav footer aside form menu dialog button select object audio video canvas".split())
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
# Names in class, id or role that mark what isn't the page's own text, ...
_NOISE = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices pagination "
    "popup promo related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())

# ... also together with words that only say what such a part looks like or where it stands.
_LAYOUT = frozenset(
    "area bar block bottom box button buttons container fixed form global group icons inner left links list main menu "
    "overlay page panel posts primary right row secondary section site slot top unit wrap wrapper".split())
# Elements that may hold a part of the site inside an article, and those that hold the author's words.
_PARTS = frozenset("div ol section ul".split())
_WORDS = frozenset("article blockquote figure main pre table".split())
_COMMENTS = frozenset("comment comments disqus replies".split())


def _names_noise(value: str) -> bool:
    """Whether any of the names in an attribute stands for something else than text, as a whole."""
    return any(not _NOISE.isdisjoint(words) and words <= _NOISE | _LAYOUT
               for words in (set(filter(None, re.split(r"[^a-z]+", name))) for name in value.split()))


def _is_noise(name: str, rest: str, in_article: bool) -> bool:
    """Whether an element isn't part of the page's own text.

    Headings always are.  The id of a section inside an article often repeats its heading, so only
    reader comments go by it.
    """
    if name in _DROPPED or name == "header" and not in_article:
        return True
    if not rest or name in ("body", "html", "article", "main", "h1", "h2", "h3", "h4", "h5", "h6"):
        return False
    for key, *values in _ATTRIBUTE.findall(rest):
        key, value = key.lower(), "".join(values).lower()
        if key in ("class", "id", "role") and _names_noise(value) and (
                key != "id" or name != "section" or not in_article or not _COMMENTS.isdisjoint(re.split(r"[^a-z]+", value))):
            return True
        if key == "aria-hidden" and value == "true" or key == "style" and re.search(r"display\s*:\s*none", value):
            return True
    return bool(re.search(r"(?:^|\s)hidden(?:\s|/|$)", rest))


def _wraps(name: str, rest: str) -> tuple[bool, bool]:
    """Whether a dropped element may be a wrapper of the page's main element, and of its article.

    Forms and elements named for something else may wrap both, as "has-sidebar" does.  What is
    called just "sidebar" or "comments" has articles of its own.
    """
    if name == "header" or name in _DROPPED:
        return name == "form", name == "form"
    names = {word for key, *values in _ATTRIBUTE.findall(rest) if key.lower() in ("class", "id", "role")
             for word in "".join(values).lower().split()}
    return True, _NOISE.isdisjoint(names)


def _part(name: str, rest: str, around: str) -> str:
    """The name of the part that an element's lines belong to, given that of the part around it."""
    if name in _WORDS:
        return ""
    if name in _PARTS and rest:
        names = {key.lower(): " ".join("".join(values).split()) for key, *values in _ATTRIBUTE.findall(rest)}
        # The id of a section often repeats its heading.
        if named := names.get("class") or name != "section" and names.get("id"):
            return f"{name} {named}"
    return around


def _read(html: str, kept: frozenset[int]) -> tuple[list[tuple[str, str, str]], set[int], set[int]]:
    """Lines, each with the "article" or "main" and the part around it, and the dropped wrappers of main elements and of articles.

    Wrappers go by their place in ``html``; those in ``kept`` aren't dropped.
    """
    lines: list[tuple[str, str, str]] = []
    words: list[str] = []
    open_: list[tuple[str, bool, str, int, str]] = []  # name, dropped, article or main around, place, part
    at, mains, articles = 0, set(), set()

    def finish() -> None:
        if line := " ".join(unescape("".join(words)).split()):
            lines.append((open_[-1][2] if open_ else "", open_[-1][4] if open_ else "", line))
        words.clear()

    def wrappers(which: int) -> set[int]:
        """The elements that drop what is opened now, if all of them may be wrappers."""
        found, inside = set(), ""
        for name, _, around, place, _ in open_:
            rest = _MARKUP.match(html, place)["rest"]
            if place not in kept and _is_noise(name, rest, bool(inside)):
                if not _wraps(name, rest)[which]:
                    return set()
                found.add(place)
            inside = around
        return found

    for tag in _MARKUP.finditer(html):
        if tag.start() > at and not (open_ and open_[-1][1]):
            words.append(html[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in _BLOCKS:
            finish()
        elif name in ("br", "td", "th"):
            words.append(" ")
        if tag["end"]:
            if any(x[0] == name for x in open_):
                while open_.pop()[0] != name:
                    pass
        elif name not in _VOID and not tag["rest"].endswith("/"):
            if name in _BLOCKS or name in ("li", "p"):  # a new block ends an open paragraph
                for k in range(len(open_) - 1, -1, -1):
                    if open_[k][0] == "p" or name == "li" and open_[k][0] == "li":
                        del open_[k:]
                        break
                    if open_[k][0] in _BLOCKS:
                        break
            dropped, inside = open_[-1][1:3] if open_ else (False, "")
            if dropped and name == "main":
                mains |= wrappers(0)
            elif dropped and name == "article" and inside != "article" and not _is_noise("div", tag["rest"], True):
                articles |= wrappers(1)
            if name == "article" or name == "main" and not inside:
                inside = name
            open_.append((name, dropped or tag.start() not in kept and _is_noise(
                name, tag["rest"], bool(open_ and open_[-1][2])), inside, tag.start(),
                _part(name, tag["rest"], open_[-1][4] if open_ else "")))
    if not (open_ and open_[-1][1]):
        words.append(html[at:])
    finish()
    return lines, mains, articles


def page_parts(html: str | None) -> tuple[bool, list[tuple[str, str]]]:
    """Whether a page marks its article, and its text as one line for each block, after the name of its part.

    Only lines of marked articles have parts.  Without a mark, the lines are all that isn't marked as something else.  A null page has none.
    What would be dropped stays if it wraps the page's main element, or articles with more text than
    the rest of a page that has no other article.
    """
    html = html or ""
    lines, kept, articles = _read(html, frozenset())
    if kept:
        lines, _, articles = _read(html, frozenset(kept))
    if articles and all(around != "article" for around, _, _ in lines):
        others, _, _ = _read(html, frozenset(kept | articles))
        if sum(len(line) for around, _, line in others if around == "article") > sum(len(line) for _, _, line in lines):
            lines = others
    marked = any(around for around, _, _ in lines)
    return marked, [(part if marked else "", line) for around, part, line in lines if around or not marked]


def page_lines(html: str | None) -> tuple[bool, list[str]]:
    """Whether a page marks its article, and its text as one line for each block."""
    marked, lines = page_parts(html)
    return marked, [line for _, line in lines]


class Line(NamedTuple):
    """What the comparison needs of a line: its part's name, its length and a digest of its text."""

    part: str
    size: int
    digest: str


def outline(lines: list[tuple[str, str]]) -> str:
    """Parts and lines as text that ``read_outline`` takes back, in a few bytes a line."""
    return "\n".join(f"{blake2b(line.encode('utf-8', 'replace'), digest_size=12).hexdigest()} {len(line)} {part}" for part, line in lines)


def read_outline(text: str) -> list[Line]:
    return [Line(part, int(size), digest) for digest, size, part in (line.split(" ", 2) for line in text.split("\n"))]


def shared_lines(own: list, other: list) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``."""
    places: dict = {}
    for i, line in enumerate(own):
        places[line] = places.get(line, 0) | 1 << i
    full = (1 << len(own)) - 1
    rows, row = [], full  # a bit that is off: the subsequence grows there
    for line in other:
        hit = row & places.get(line, 0)
        row = (row + hit | row - hit) & full
        rows.append(row)
    found, i, j = set(), len(own), len(other)
    while i and j:
        if rows[j - 1] >> i - 1 & 1:
            i -= 1
        elif j > 1 and not rows[j - 2] >> i - 1 & 1:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found.add(i)
    return found


def is_copy(own: list[Line], other: list[Line]) -> bool:
    """Whether two pages are equal but for small changes."""
    sizes = sum(line.size for line in own), sum(line.size for line in other)
    if 2 * min(sizes) < COPY_SHARE * sum(sizes):
        return False
    return own == other or 2 * sum(own[i].size for i in shared_lines(own, other)) >= COPY_SHARE * sum(sizes)


def site_parts(lines: list[Line], shared: set[int]) -> set[int]:
    """Places of a marked article's lines that belong to the site: whole named parts of shared lines.

    Parts that hold half of the article or more are its body, also where a neighbour has the same.
    """
    own = {line.part for i, line in enumerate(lines) if i not in shared}
    found = {i for i in shared if lines[i].part and lines[i].part not in own}
    return found if 2 * sum(lines[i].size for i in found) < sum(line.size for line in lines) else set()


def site_lines(pages: list[tuple[str, list[Line]]], marked: bool, wanted: list[bool]) -> list[set[int]]:
    """Places of the lines of each wanted page that its nearest neighbour shows to be the site's.

    ``pages`` are a path and lines each, in order of path; all mark their article or none does.  The
    nearest page has the longest beginning of the path in common, the earlier one if equal; copies are
    passed over.  Where all others are copies, nothing tells the site's lines from the article, and all stay.
    """
    def in_common(a: str, b: str) -> int:
        return next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))

    def other(k: int, step: int) -> int | None:
        at = k + step
        while 0 <= at < len(pages) and is_copy(pages[k][1], pages[at][1]):
            at += step
        return at if 0 <= at < len(pages) else None

    out = []
    for k, (path, lines) in enumerate(pages):
        if not wanted[k]:
            continue
        near = [n for n in (other(k, -1), other(k, 1)) if n is not None]
        shared = shared_lines(lines, pages[max(near, key=lambda n: in_common(path, pages[n][0]))][1]) if near else set()
        out.append(site_parts(lines, shared) if marked else shared)
    return out


def main_texts(pages: DataFrame, group_pages: int = GROUP_PAGES) -> DataFrame:
    """The main text of each page: ``page_id, url, text``, with blocks on lines of their own.

    Pages without any text, null ones included, get an empty text.  Null URLs share a host.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for first in range(0, len(rows), 200):
                some = rows.iloc[first:first + 200]
                found = [page_parts(x) for x in some["html"]]
                yield some.drop(columns="html").assign(
                    marked=[m for m, _ in found], text=["\n".join(line for _, line in x) for _, x in found],
                    lines=[outline(x) for _, x in found])

    kind = pages.schema["page_id"].dataType.simpleString()
    parsed = store(pages.select("page_id", "url", "html").mapInPandas(
        parse, f"page_id {kind}, url string, marked boolean, text string, lines string")
        .withColumn("row", F.monotonically_increasing_id()), "page-lines")
    output = ["page_id", "url", "text"]
    open_ = parsed.filter("text != ''")
    done = parsed.filter("text = ''").select(output)
    if open_.isEmpty():
        return done
    address = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?(?://)?([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?(?://)?([^/?#]*)([^?#]*)", 2)
    # Pages that mark their article and those that don't are neighbours among themselves, as if on two hosts.
    host = F.concat(F.when(F.col("marked"), "+").otherwise("-"), F.lower(address))
    open_ = open_.select("page_id", "url", "row", "marked", "text", "lines", host.alias("host"), path.alias("path"), F.sha2("lines", 256).alias("digest"))
    texts = open_.groupBy("host", "digest").agg(F.min(F.struct("path", "row")).alias("least")).select("host", "least.*")
    ordered = with_running_total(texts.withColumn("one", F.lit(1)), "one", "at", ["host", "path", "row"])
    hosts = ordered.groupBy("host").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("pages"))
    # A host's last group takes in what would be a short one, so that no page is left alone.
    group = F.least(F.floor((F.col("at") - F.col("first")) / group_pages), F.greatest(F.floor(F.col("pages") / group_pages) - 1, F.lit(0)))
    grouped = ordered.join(hosts, "host").select("row", "at", "host", group.alias("group"), "first", "last")
    outside = (grouped.groupBy("host", "group", "first", "last").agg(F.min("at").alias("start"), F.max("at").alias("end"))
               .select("host", "group", "start", "end", F.explode(F.array_distinct(F.array(
                   *(F.greatest("first", F.col("start") - d) for d in DISTANCES),
                   *(F.least("last", F.col("end") + d) for d in DISTANCES)))).alias("at"))
               .filter("at < start or at > end").select("at", "group")
               .join(ordered.select("at", "row"), "at").select("row", "at", "group", F.lit(False).alias("wanted")))
    placed = grouped.select("row", "at", "group", F.lit(True).alias("wanted")).unionByName(outside)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        pages = [(path, read_outline(lines)) for path, lines in zip(rows["path"], rows["lines"], strict=True)]
        found = site_lines(pages, bool(rows["marked"].iloc[0]), rows["wanted"].tolist())
        own = [lines for (_, lines), wanted in zip(pages, rows["wanted"], strict=True) if wanted]
        out = rows.loc[rows["wanted"], ["host", "digest"]].assign(
            kept=[[i not in places for i in range(len(lines))] for lines, places in zip(own, found, strict=True)])
        return out[[bool(places) for places in found]]

    # Stored, so that Spark knows how few they are and moves texts only if there are many.
    changed = store(open_.select("row", "host", "path", "digest", "marked", "lines").join(placed, "row").groupBy("host", "group")
                    .applyInPandas(compare, "host string, digest string, kept array<boolean>"), "site-lines")
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: F.get("kept", i)), "\n")
    return done.unionByName(open_.join(changed, ["host", "digest"], "left").select(
        "page_id", "url", F.when(F.col("kept").isNull(), F.col("text")).otherwise(rest).alias("text")))


def page_texts(spark, base_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    return main_texts(pages).withColumn("n_chars", F.length("text").cast("long"))
