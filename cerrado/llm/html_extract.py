"""Main text of web pages, by deducing the template that pages of one host share.

Tokens are the containers of a page and the texts between its tags, each told apart by its
place, like ``html/body/article``. Tokens of a host that occur equally often on each of its pages
have equal occurrence vectors and form one class. A class of several tokens that is found on most
pages belongs to the host's template; what lies in the slots between is the page's own text. Where
the template has an article, the article is the slot and is taken whole.
Occurrence vectors are compared by a sum over pages that is built up in parts, and only tokens on
most pages of a host are gathered, so a host with very many pages needs no more memory than a small one.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cerrado.llm.tables import small_table, written
from cerrado.llm.url_filter import url_host

#: Elements whose content is no text of the page.
_RAW = "script|style|noscript|template|title|textarea|svg|iframe"
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][a-z0-9-]*)((?:[^>"']*(?:"[^"]*"|'[^']*'))*[^>"']*|[^>]*)(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
#: Elements that hold others and so make up a page's layout.
_CONTAINERS = frozenset("html head body nav header footer aside main article section div form ul ol dl table menu dialog figure".split())
#: Elements within a line of text; all others end a block.
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Page furniture by element, and by a word of its class, id or role.
_FURNITURE = frozenset("head nav footer aside form menu dialog".split())
_FURNITURE_NAME = re.compile(
    r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|footer|menu|navigation|navbar|nav"""
    r"""|newsletter|notices?|popup|promo|related|replies|share|sidebar|social|sponsored|widget)(?![a-z])""",
    re.IGNORECASE,
)
_ARTICLE = ("article", "main")
#: Elements that hold a page's text whatever their class, id or role says.
_NEVER_FURNITURE = frozenset(("html", "body", *_ARTICLE))
#: Furniture, except within an article, where it holds the headline.
_HEADER = "header"
#: A container named like furniture has this and the name after its element in a path.
_MARK = "!"
#: Pages that must share a text before it can be template, however small the host.
MIN_PAGES = 3
#: On a page without an article, a container with more than this share of the text is a wrapper, whatever its name.
WRAPPER_SHARE = 0.5


def blocks(page: str | None) -> Iterator[tuple[str, str]]:
    """Path of the innermost container and text of each block outside furniture elements, in page order.

    Every container is also reported once with an empty text. Unclosed elements end with the
    container around them. Containers only named like furniture are reported, with a mark.
    """
    page, at, text = page or "", 0, []
    open_: list[tuple[str, str, bool]] = [("", "", False)]
    for tag in _TAG.finditer(page):
        _, path, furniture = open_[-1]
        if not furniture:
            text.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name or name in _INLINE:
            continue
        if joined := " ".join(html.unescape("".join(text)).split()):
            yield path, joined
        text = []
        if name not in _CONTAINERS:
            continue
        if not tag[2]:
            inner = f"{path}/{name}" if path else name
            if tag[4] and name not in _NEVER_FURNITURE and (called := _FURNITURE_NAME.search(tag[4])):
                inner += _MARK + called[1].lower()
            aside = name in _FURNITURE or (name == _HEADER and not any(o[0] in _ARTICLE for o in open_))
            open_.append((name, inner, furniture or aside))
            if not open_[-1][2]:
                yield inner, ""
        elif any(name == o[0] for o in open_):
            while open_.pop()[0] != name:
                pass
    if not open_[-1][2]:
        text.append(page[at:])
    if joined := " ".join(html.unescape("".join(text)).split()):
        yield open_[-1][1], joined


def text_token(path: str, text: str) -> int:
    """Number of a text in its place; never 0, which stands for the container itself."""
    return (xxhash.xxh3_64_intdigest(f"{path}\n{text}".encode("utf-8", "surrogatepass")) >> 1) or 1


def _within(path: str, container: str) -> bool:
    return path == container or path.startswith(f"{container}/")


def _is_article(path: str) -> bool:
    return path.rpartition("/")[2] in _ARTICLE


def named_furniture(found: list[tuple[str, str]]) -> list[str]:
    """Containers of one page that are named like furniture and are no wrappers of its text.

    A wrapper holds all articles of the page or, on a page without any, most of its text.
    """
    paths = {path for path, _ in found}
    articles = [p for p in paths if _is_article(p)]
    whole = sum(len(text) for _, text in found)

    def wraps(container: str) -> bool:
        if articles:
            return all(_within(a, container) for a in articles)
        return sum(len(text) for path, text in found if _within(path, container)) > WRAPPER_SHARE * whole

    return [p for p in paths if _MARK in p.rpartition("/")[2] and not wraps(p)]


def page_text(page: str | None, slot: str | None, template: Collection[int] = ()) -> str:
    """The page's own text: its blocks within the article, without containers named like furniture.

    The article is the container ``slot`` or, on a page without that container, the page's own
    outermost article. Of a page without an article all blocks count but those in ``template``;
    if nothing else is left, as on one of many copies, these stay too.
    """
    found = list(blocks(page))
    furniture = named_furniture(found)
    paths = {p for p in {p for p, _ in found} if not any(_within(p, f) for f in furniture)}
    if slot not in paths:
        slot = min((p for p in paths if _is_article(p)), key=lambda p: (p.count("/"), p), default=None)
    if slot is not None:
        return " ".join(text for path, text in found if text and path in paths and _within(path, slot))
    texts = [(path, text) for path, text in found if text and path in paths]
    return " ".join([t for p, t in texts if text_token(p, t) not in template] or [t for _, t in texts])


def host_template(tokens: list[dict]) -> tuple[str | None, list[int]]:
    """Slot of the article and template texts of one host.

    ``tokens`` has the sums of the containers (``text`` is 0) and texts that most of its pages share.
    """
    slots = [t for t in tokens if not t["text"] and _is_article(t["path"]) and t["times"] == t["pages"]]
    slot = max(slots, key=lambda t: (t["pages"], -t["path"].count("/"), t["path"]), default={"path": None})["path"]
    members = Counter((t["vector"], t["times"]) for t in tokens)
    return slot, [t["text"] for t in tokens if t["text"] and members[t["vector"], t["times"]] > 1]


def host_templates(pages: DataFrame) -> DataFrame:
    """``host`` with the ``slot`` and ``template`` that its pages share."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[tuple[str, str, int], list[int]] = {}
            for host, page in zip(batch.column("__host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                times = Counter({("", 0): 1})
                for path, text in blocks(page):
                    times[path, text_token(path, text) if text else 0] += 1
                seal = xxhash.xxh3_64_intdigest((page or "").encode("utf-8", "surrogatepass")) >> 24
                for (path, token), n in times.items():
                    row = rows.setdefault((host, path, token), [0, 0, 0])
                    for i, value in enumerate((1, n, n * seal)):
                        row[i] += value
            if rows:
                columns = [*zip(*rows), *zip(*rows.values())]
                types = [pa.string(), pa.string(), *[pa.int64()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["host", "path", "text", *sums])

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [host_template(tokens) for tokens in batch.column("tokens").to_pylist()]
            slot, template = zip(*found) if found else ((), ())
            columns = [batch.column("host"), pa.array(slot, pa.string()), pa.array(template, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["host", "slot", "template"])

    sums = ("pages", "times", "vector")
    found = pages.select("__host", "html").mapInArrow(count, "host string, path string, text long, pages long, times long, vector long")
    # Equal vectors have equal sums over pages.
    added = found.groupBy("host", "path", "text").agg(*(F.sum(F.col(c).cast("decimal(38,0)") if c == "vector" else c).alias(c) for c in sums))
    tokens = written(added.where(f"text = 0 or pages >= {MIN_PAGES}"))
    sizes = tokens.where("path = '' and text = 0").select("host", F.col("pages").alias("all_pages"))
    shared = tokens.join(sizes, "host").where("2 * pages > all_pages")
    # As text, a sum over very many pages passes to Python unchanged and fast.
    row = F.struct("path", "text", "pages", "times", F.col("vector").cast("string").alias("vector"))
    by_host = shared.groupBy("host").agg(F.collect_list(row).alias("tokens"))
    return by_host.mapInArrow(decide, "host string, slot string, template array<long>")


def main_text(pages: DataFrame) -> DataFrame:
    """Add ``main_text`` to every row of ``pages`` (``url``, ``html``); other columns pass through.

    Left out are menus, footers, sidebars, forms, scripts and styles; headers outside the article;
    containers named like notices, adverts or comments, unless they wrap the page's text; and all
    outside the article. Pages without an article lose the texts that most pages of the host
    repeat, if at least ``MIN_PAGES`` do. A text between two tags
    is kept or left out as a whole. Character references are decoded, white space within a block
    becomes one space, and blocks are joined by a space. A null page, or one without text, has an
    empty text; pages without a host count as one host.
    """
    pages = pages.drop("main_text")
    placed = pages.withColumn("__host", url_host("url"))
    templates = small_table(host_templates(placed), "templates")
    schema = T.StructType([*pages.schema, T.StructField("main_text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared: dict[str, tuple] = {}
            texts = []
            for i, (page, host) in enumerate(zip(batch.column("html"), batch.column("__host").to_pylist(), strict=True)):
                if host not in shared:
                    slot, template = (batch.column(c)[i].as_py() for c in ("__slot", "__template"))
                    shared[host] = slot, frozenset(template or ())
                texts.append(page_text(page.as_py(), *shared[host]))
            columns = {c: batch.column(c) for c in schema.names[:-1]}
            yield pa.RecordBatch.from_pydict({**columns, "main_text": pa.array(texts, pa.string())})

    added = ["__host", "__slot", "__template"]
    joined = placed.join(templates.toDF(*added), "__host", "left")
    return joined.select(*(F.col(f"`{c}`") for c in pages.columns), *added).mapInArrow(extract, schema)
