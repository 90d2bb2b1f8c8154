"""The main text of web pages, taken from the place where a host's pages keep it.

Every page names its containers by a path of tags and classes and says how
much text stands in each.  Summed over a host, these sums elect the path of
the article: the deepest one that still holds most of the text.  All pages
are then read again.  Text outside the elected path, such as a title above it
or a page of another layout, is left out only where the host repeats it.
"""

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwire.llm.store import written
from headwire.llm.urls import host_of

#: Share of the text that the elected container holds at least.
MOST = 0.7
#: A block belongs to the site when more than one in so many different pages of the host have it, and three at least.
ONE_IN = 4

#: How deep elements are nested at most; deeper ones count as text of those around them.
DEEPEST = 512

_WITHOUT_TEXT = "script style template svg math iframe object textarea title select noscript".split()


@lru_cache(maxsize=64)
def _token(without_text: tuple[str, ...]) -> re.Pattern:
    """Matches comments, whole elements ``without_text``, and tags."""
    return re.compile(
        r"<!--.*?(?:-->|\Z)"
        rf"|<({'|'.join(without_text) or '(?!)'})\b[^>]*>.*?</\1\s*>"
        r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']+|\"[^\"]*\"|'[^']*')*+)>"
        r"|<[a-z/!?][^>]*>", re.I | re.S)


def _tokens(page: str) -> Iterator[re.Match]:
    lower = page.lower()  # elements that never end aren't searched for their end
    return _token(tuple(tag for tag in _WITHOUT_TEXT if f"</{tag}" in lower)).finditer(page)


_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
_HIDDEN = re.compile(r"(?<![\w-])hidden(?![\w-])", re.I)

#: Elements that can hold an article or a part of it.
CONTAINERS = set("html body main article section div table tbody tr td center form".split())
#: Elements whose text is never part of an article.
ASIDES = set("head nav header footer aside menu dialog button script style template noscript select".split())
#: Other elements that begin and end a block of text.
BLOCKS = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption address hr th thead tfoot caption fieldset details summary".split())
#: Elements without content, and so without an end.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_ROWS = set("thead tbody tfoot tr td th caption".split())
_CELLS = set("table td th caption".split())
_IN_HEAD = set("html head title base link meta script style template noscript".split())
_TRACKED = CONTAINERS | ASIDES | BLOCKS
#: Elements whose start ends an open paragraph.
_END_P = _TRACKED - _ROWS - _IN_HEAD - set("body button select".split())
_PLAIN_BLOCKS = BLOCKS - VOID
_ITEM_BOUNDS = _TRACKED - set("address div p".split())
#: Open elements that a start tag ends, as their own end tags may be left out, and those that it doesn't look beyond.
_ENDED_BY = {
    "li": ({"li"}, _ITEM_BOUNDS), "dt": ({"dt", "dd"}, _ITEM_BOUNDS), "dd": ({"dt", "dd"}, _ITEM_BOUNDS),
    "td": ({"td", "th", "caption"}, {"table", "tr"}), "th": ({"td", "th", "caption"}, {"table", "tr"}), "tr": ({"tr", "caption"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"})),
}
#: Words in a class, id or role that mark such elements too.
ASIDE_WORDS = set("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination
    popup promo promoted recommended related replies reply responses share sharing sidebar signup social sponsor sponsored subscribe
    toolbar widget""".split())
#: Words that mark an element as the frame of the content, whatever else it names.
FRAME_WORDS = set("article body container content layout main page post story wrapper".split())


def _names(attributes: str) -> list[str]:
    return [name for found in _NAMES.findall(attributes) for name in "".join(found).lower().split()]


def _is_aside(tag: str, names: list[str], attributes: str) -> bool:
    if tag in ASIDES or attributes and _HIDDEN.search(_QUOTED.sub("", attributes)):
        return True
    marks = [set(re.split(r"[-_:]+", name)) for name in names]
    return any(m & ASIDE_WORDS and not m & FRAME_WORDS for m in marks)


def _end(stack: list[tuple[str, str | None]], tags: set[str], bounds: set[str]) -> bool:
    """End the innermost open element of ``tags``, with all inside it, unless one of ``bounds`` lies between."""
    for i in range(len(stack) - 1, -1, -1):
        if stack[i][0] in tags:
            del stack[i:]
            return True
        if stack[i][0] in bounds:
            break
    return False


def _end_tag(stack: list[tuple[str, str | None]], tag: str) -> None:
    bounds = {"table"} if tag in _ROWS else _CELLS | {"ul", "ol"} if tag == "li" else _CELLS
    _end(stack, _HEADINGS if tag in _HEADINGS else {tag}, bounds)


def _implied_ends(stack: list[tuple[str, str | None]], tag: str) -> None:
    """End the elements that a start of ``tag`` ends."""
    if tag not in _IN_HEAD:
        _end(stack, {"head"}, _TRACKED)
    if tag in _ENDED_BY:
        while _end(stack, *_ENDED_BY[tag]):
            pass
    if tag in _END_P:
        _end(stack, {"p"}, _CELLS | {"button"})


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """Each block of text outside asides, in page order, with the path of the containers around it."""
    stack: list[tuple[str, str | None]] = []  # tag and its name in the path: None for an aside, empty for what is no container
    parts: list[str] = []
    at = 0

    def add(text):
        if stack and stack[-1][0] == "head" and text.strip():
            stack.pop()
        if not any(name is None for _, name in stack):
            parts.append(html.unescape(text))

    def block():
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            yield tuple(name for _, name in stack if name), text

    for token in _tokens(page):
        if at < token.start():
            add(page[at:token.start()])
        at = token.end()
        closing, tag, attributes = token[2], (token[3] or "").lower(), token[4] or ""
        if tag == "br":
            parts.append(" ")
        if not tag:
            continue
        names = _names(attributes) if "=" in attributes else []
        aside = not closing and tag not in VOID and tag not in ("html", "body") and _is_aside(tag, names, attributes)
        if tag in _TRACKED or aside:
            yield from block()
        if closing:
            _end_tag(stack, tag)
            continue
        _implied_ends(stack, tag)
        if aside:
            if not attributes.endswith("/"):
                stack.append((tag, None))
        elif len(stack) >= DEEPEST:
            continue
        elif tag in CONTAINERS:
            stack.append((tag, ".".join([tag, *sorted({re.sub(r"\d+", "0", n).replace("/", ":") for n in names})])))
        elif tag in _PLAIN_BLOCKS or any(t == tag for t, name in stack if name is None):
            stack.append((tag, ""))  # so that its end doesn't close an aside around it
    add(page[at:])
    yield from block()


def _sizes(found: list[tuple[tuple[str, ...], str]]) -> Counter:
    """Characters of text inside each container, by its path."""
    sizes: Counter = Counter({(): 0})
    for path, text in found:
        sizes[path] += len(text)
    levels = [set() for _ in range(max(map(len, sizes)) + 1)]
    for path in sizes:
        levels[len(path)].add(path)
    for depth in range(len(levels) - 1, 0, -1):
        for path in levels[depth]:
            sizes[path[:-1]] += sizes[path]
            levels[depth - 1].add(path[:-1])
    return sizes


def page_blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """The ``blocks`` of a page without those in forms, unless a form is the frame of the page.

    Such a form holds most of the text, in containers of its own.
    """
    found = list(blocks(page))
    if "<form" not in page.lower():
        return found
    sizes: Counter = Counter()
    for path, text in found:
        sizes[path] += len(text)
    forms = {path: [path[:i] for i, name in enumerate(path, 1) if name.partition(".")[0] == "form"] for path in sizes}
    framed: Counter = Counter()
    for path, around in forms.items():
        for form in around:
            framed[form] += sizes[path] if form != path else 0
    most = MOST * sizes.total()
    kept = {path for path, around in forms.items() if all(framed[form] >= most for form in around)}
    return [(path, text) for path, text in found if path in kept]


def container_sizes(found: list[tuple[tuple[str, ...], str]]) -> Counter:
    """Characters of text inside each container path; the empty path stands for the page."""
    return Counter({"/".join(path): size for path, size in _sizes(found).items()}) if found else Counter()


def _is_within(path: tuple[str, ...], place: str) -> bool:
    return not place or f"{'/'.join(path)}/".startswith(f"{place}/")


def _key(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "big", signed=True)


def main_text(page: str | None, elected: str | None, repeated: list[int] | None = None) -> str:
    """The page's blocks without those that the host repeats outside the elected path.

    Where the page lacks that path, its own best container takes its place.
    """
    found = page_blocks(page or "")
    sizes = container_sizes(found)
    if elected not in sizes:
        elected = max((p for p in sizes if sizes[p] >= MOST * sizes[""]), key=lambda p: (p.count("/") + bool(p), p), default="")
    of_site = set(repeated or ())
    return "\n".join(text for path, text in found if _is_within(path, elected) or _key(text) not in of_site)


def _vote(batches):
    """Text sizes of container paths, and the keys of each page's blocks."""
    for batch in batches:
        votes: Counter = Counter()
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
            found = page_blocks(page.as_py() or "")
            for place, size in container_sizes(found).items():
                votes[host, place, None, None] += size
            whole = _key("\n".join(text for _, text in found))
            for _, text in found:
                votes[host, None, whole, _key(text)] = len(text)
        hosts, places, wholes, keys = zip(*votes) if votes else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(places, pa.string()), pa.array(wholes, pa.int64()),
                                          pa.array(keys, pa.int64()), pa.array(votes.values(), pa.int64())],
                                         names=["host", "place", "page", "block", "chars"])


def _extract(batches):
    for batch in batches:
        for at in range(0, len(batch), 200):
            part = batch.slice(at, 200)
            texts = [main_text(page.as_py(), place.as_py(), repeated.as_py())
                     for page, place, repeated in zip(part.column("html"), part.column("place"), part.column("repeated"))]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def article_paths(pages: DataFrame) -> DataFrame:
    """The elected container path of each host, and the keys of the blocks that it repeats: ``host, place, repeated``."""
    votes = written(pages.select(host_of(F.col("url")).alias("host"), "html")
                    .mapInArrow(_vote, "host string, place string, page long, block long, chars long"), "container-votes")
    sizes = votes.where("place is not null").groupBy("host", "place").agg(F.sum("chars").alias("chars"))
    totals = votes.where("place = ''").groupBy("host").agg(F.sum("chars").alias("total"))
    depth = F.size(F.split("place", "/")) - (F.col("place") == "").cast("int")
    places = (sizes.join(totals, "host").where(F.col("chars") >= F.col("total") * MOST)
              .groupBy("host").agg(F.max(F.struct(depth, "chars", "place"))["place"].alias("place")))
    seen = votes.where("block is not null").select("host", "page", "block").distinct()  # equal pages count once
    different = seen.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    repeated = (seen.groupBy("host", "block").agg(F.count("*").alias("n")).where("n >= 3").join(different, "host")
                .where(F.col("n") * ONE_IN > F.col("pages")).groupBy("host").agg(F.collect_list("block").alias("repeated")))
    return places.join(repeated, "host", "left").select("host", "place", "repeated")


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the article ``text`` of every page: its blocks, one per line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out, and so is what a host repeats around its articles;
    nothing else is.  Character references are decoded and white
    space inside a block becomes one space.  Pages without a host in their url
    vote together.  A NULL or empty page has an empty text.  Repeated rows
    stay repeated, other columns are not used, and an empty table gives an
    empty result.
    """
    paths = written(article_paths(pages), "article-paths")
    read = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    placed = read.join(paths, "host", "left").select("page_id", "url", "html", "place", "repeated")
    return placed.mapInArrow(_extract, "page_id long, url string, text string")
