"""Main text of web pages by deducing each host's page template."""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.staging import small_side, staged
from lexiflow.llm.url_filter import host_of

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>"']*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*+>""")
_OPENS = re.compile("</?[a-zA-Z]")
_INSIDE = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*+""")
_OPENINGS = re.compile(r""""[^"]*"|'[^']*'|<""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_DIGITS = re.compile(r"\d+")

# Elements whose content is no text of the page.
SILENT = frozenset("script style noscript template title textarea select option button iframe svg object canvas "
                   "audio video map head".split())
_RAW = frozenset("script style title textarea iframe noscript".split())
_VOID = frozenset("area base col embed hr img input link meta param source track wbr".split())
# Elements that begin and end a block of text.
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section "
                   "summary table tbody td tfoot th thead tr ul".split()) | SILENT
# Elements that end an open element of the same group when they begin.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
         "td": {"td", "th"}, "th": {"td", "th"}}
# Deepest nesting that is told apart; what lies deeper counts as being at this depth.
_DEPTH = 512
_PHRASING = frozenset("p h1 h2 h3 h4 h5 h6".split())
# Elements that hold content themselves, unlike the containers around them.
CONTENT = _PHRASING | frozenset("blockquote caption dd dl dt figcaption figure hgroup legend li ol pre summary table tbody td "
                                "tfoot th thead tr ul".split())
# Elements, and words in class, id or role names, that hold menus, notices, adverts and the like.
BOILERPLATE_TAGS = SILENT | frozenset("nav footer aside form menu dialog".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disclaimer disqus footer form gdpr login menu modal nav navbar navigation "
    "newsletter notice notices paywall popup promo promotion recommended related replies reply respond search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget widgets".split())
_ARTICLE_TAGS = frozenset({"article", "main"})
_HEADER = frozenset({"header"})
# Words that only say where or how a named element stands: "site-footer" is a footer, "has-sidebar" no sidebar.
PLACE_WORDS = frozenset(
    "area bar body bottom block box container global inner item left list main outer page panel primary right secondary "
    "section site top wrap wrapper".split())


def _tokens(page: str) -> Iterator[tuple[str, str, str, str]]:
    """Texts and tags of a page in order: closing slash, lower-case name, attributes, text.

    A ``<`` that begins no tag is text. Broken markup takes linear time too: a tag that
    has no end is followed once, and no other opening on its way is tried.
    """
    at, last, hopeless = 0, page.rfind(">"), set()
    while at < len(page):
        if page[at] != "<":
            to = page.find("<", at)
            to = len(page) if to < 0 else to
            yield "", "", "", page[at:to]
            at = to
        elif page.startswith("<!--", at):
            to = page.find("-->", at + 4)
            at = len(page) if to < 0 else to + 3
        elif at < last and (at not in hopeless or page[at + 1] in "!?") and (tag := _TAG.match(page, at)):
            if tag[2]:
                yield tag[1], tag[2].lower(), tag[3], ""
            at = tag.end()
        else:
            if at < last and at not in hopeless and _OPENS.match(page, at):
                path = _INSIDE.match(page, at + 1)
                hopeless.update(m.start() for m in _OPENINGS.finditer(page, *path.span()) if m[0] == "<")
            yield "", "", "", "<"
            at += 1


def blocks_of(page: str | None) -> Iterator[tuple[str, str]]:
    """The blocks of text of a page in order, each with its role: the path of block elements around it.

    Elements in a role carry their class, id and role names, with digits
    replaced, so that equal places on pages of one layout have equal roles.
    Character references are decoded and white space is one space.
    """
    stack: list[tuple[str, str]] = []
    opened: Counter[str] = Counter()
    roles: dict[str, str] = {}
    texts: list[str] = []
    raw = None

    def ended() -> Iterator[tuple[str, str]]:
        text = " ".join(html.unescape("".join(texts)).split())
        texts.clear()
        if text:
            yield stack[-1][1] if stack else "", text

    def close() -> str:
        tag = stack.pop()[0]
        opened[tag] -= 1
        return tag

    for closing, tag, attributes, text in _tokens(page or ""):
        if raw:
            if not (closing and tag == raw):
                continue
            raw = None
        if not tag:
            texts.append(text)
        elif tag == "br":
            texts.append(" ")
        elif tag in BLOCKS:
            yield from ended()
            if closing:
                if opened[tag]:
                    while close() != tag:
                        pass
            elif tag not in _VOID:
                if stack and (stack[-1][0] in _ENDS.get(tag, ()) or stack[-1][0] in _PHRASING):
                    close()
                names = "".join("." + "".join(n) for n in _NAMES.findall(attributes)) if attributes else ""
                name = tag + _DIGITS.sub("#", names).lower().replace(">", "")
                above = stack[min(len(stack), _DEPTH) - 1][1] + ">" if stack else ""
                role = above + name
                # Equal roles are one string.
                stack.append((tag, roles.setdefault(role, role)))
                opened[tag] += 1
                if tag in _RAW:
                    raw = tag
    yield from ended()


def _named(names: str, words: frozenset[str]) -> bool:
    """Whether one whole name among ``names`` is made of ``words``, alone or with place words."""
    for name in names.replace(".", " ").split():
        parts = set(re.findall(r"[^\W\d_]+", name))
        if parts & words and parts <= words | PLACE_WORDS:
            return True
    return False


@lru_cache(100_000)
def rank_of(role: str, holders: frozenset[str] = frozenset()) -> int:
    """2 for text inside an article, 1 for other text, 0 for boilerplate by the elements in its role and their names.

    The names of html, body and the elements in ``holders`` (by their roles) do not count.
    """
    inside, path = False, ""
    for element in role.split(">"):
        path = f"{path}>{element}" if path else element
        tag, _, names = element.partition(".")
        if tag in BOILERPLATE_TAGS or tag == "header" and not inside:
            return 0
        if tag in ("html", "body"):
            continue
        if path not in holders and (_named(names, BOILERPLATE_WORDS) or not inside and _named(names, _HEADER)):
            return 0
        inside = inside or tag in _ARTICLE_TAGS or _named(names, _ARTICLE_TAGS)
    return 2 if inside else 1


@lru_cache(100_000)
def _around_article(role: str) -> tuple[str, ...]:
    """The elements of a role that are named as boilerplate but have an article or a main heading in them."""
    named, around, path = [], [], ""
    for element in role.split(">"):
        path = f"{path}>{element}" if path else element
        tag, _, names = element.partition(".")
        if tag in BOILERPLATE_TAGS or tag == "header" and not around:
            return ()
        if tag not in ("html", "body") and _named(names, BOILERPLATE_WORDS | _HEADER):
            named.append(path)
        elif tag in _ARTICLE_TAGS or tag == "h1":
            around = list(named)
    return tuple(around)


def article_holders(blocks: Iterable[tuple[str, str]]) -> frozenset[str]:
    """The elements, by their roles, that are named as boilerplate but hold the article of the page.

    They have an article or a main heading in them, and more than half of the
    page's text that is no boilerplate otherwise. Lists of related articles
    have less.
    """
    around = frozenset(path for role, _ in blocks for path in _around_article(role))
    if not around:
        return around
    sizes: Counter[str] = Counter()
    for role, text in blocks:
        if rank_of(role, around):
            sizes[""] += len(text)
            sizes.update({path: len(text) for path in around if f"{role}>".startswith(f"{path}>")})
    return frozenset(path for path in around if 2 * sizes[path] > sizes[""])


@lru_cache(100_000)
def container_of(role: str) -> str | None:
    """The innermost container in a role whose own text is content: None if text stands in the container itself."""
    elements = role.split(">")
    n = len(elements)
    while n and elements[n - 1].partition(".")[0] in CONTENT:
        n -= 1
    return ">".join(elements[:n]) if n < len(elements) else None


def ranked(page: str | None) -> list[tuple[str, str, int]]:
    """The blocks of a page, each with its role, text and rank."""
    blocks = list(blocks_of(page))
    holders = article_holders(blocks)
    return [(role, text, rank_of(role, holders)) for role, text in blocks]


def _story(blocks: list[tuple[str, str, int]]) -> list[str]:
    """The headings, paragraphs and the like by which pages count as equal, or all texts of a page without any."""
    best = max((rank for _, _, rank in blocks), default=0)
    texts = [(role, text) for role, text, rank in blocks if rank == best]
    return [text for role, text in texts if container_of(role) is not None] or [text for _, text in texts]


def fixed_slots(pages: DataFrame, least_pages: int = 3) -> DataFrame:
    """The places of each host's template that always hold the same text: host, roles.

    ``pages`` has host and html. Tokens are the roles and the texts in them. Each
    token's occurrence vector, how often it occurs on each page of the host, is
    summed to a fingerprint, so tokens with equal vectors form a class wherever
    their rows lie. A text nests in the role it stands in: where both are of one
    class, the text belongs to the template and the role is no slot for content.

    Only the pages that have a role, those of its layout, count for it, so the
    size of the host has no influence. Of these, ``least_pages`` must differ in
    their headings and paragraphs: copies of one page say nothing about the template.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page, text in zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True):
                blocks = ranked(text)
                story = "\n".join(_story(blocks))
                digest = int.from_bytes(hashlib.blake2b(story.encode("utf-8", "replace"), digest_size=8).digest(), "big",
                                        signed=True)
                # Boilerplate by name is dropped anyway.
                counts = Counter((role, text) for role, text, rank in blocks if rank)
                counts += Counter((role, None) for role, _, rank in blocks if rank)
                rows += [(host, page, digest, role, text, n) for (role, text), n in counts.items()]
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["host", "page", "story", "role", "text", "n"])

    tokens = (pages.select("host", F.xxhash64("html").alias("page"), "html")
              .mapInArrow(run, "host string, page long, story long, role string, text string, n long")
              .select("host", "page", "story", "role", F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text"), "n")
              .distinct())
    vectors = tokens.groupBy("host", "role", "text").agg(
        F.bit_xor(F.xxhash64("page", "n")).alias("vector"), F.count_distinct("story").alias("stories"))
    roles = vectors.where("text is null").select("host", "role", "vector", "stories")
    return (vectors.where("text is not null").select("host", "role", "vector").join(roles, ["host", "role", "vector"])
            .where(F.col("stories") >= least_pages).groupBy("host").agg(F.collect_set("role").alias("roles")))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: id, url, text, n_chars.

    Each host's template is deduced from all its pages (``fixed_slots``). What
    is left are slots, of which those named as menus, notices, adverts, comments
    and the like are dropped, unless they hold the article. If a page has slots inside an article, only those
    count. Headings, paragraphs, lists, quotes and the like are never dropped just
    because they repeat: inside an article they always stay, elsewhere they go only with a
    container that holds nothing but repeated text. Blocks are joined by two newlines.

    A null or empty page has an empty text. Pages without a host form one group.
    One row returns for each input row; other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host_of(F.col(url_col)).alias("host"),
                        F.col(html_col).alias("html"))
    fixed = small_side(staged(fixed_slots(rows.select("host", "html")), "templates"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, roles in zip(batch.column("html").to_pylist(), batch.column("roles").to_pylist(), strict=True):
                found: dict[int, list[str]] = {0: [], 1: [], 2: []}
                roles = set(roles or ())
                blocks = ranked(page)
                # Elements with text that changes from page to page.
                kept = {path for role in {role for role, _, rank in blocks if rank and role not in roles}
                        for path in accumulate(role.split(">"), "{}>{}".format)}
                for role, text, rank in blocks:
                    around = container_of(role)
                    content = around is not None and (
                        rank == 2 or around in kept or around.rpartition(">")[2].partition(".")[0] in ("", "html", "body"))
                    if content or role not in roles:
                        found[rank].append(text)
                texts.append("\n\n".join(found[2] or found[1]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["id", "url", "text"])

    kind = dict(rows.dtypes)["id"]
    texts = rows.join(fixed, "host", "left").select("id", "url", "html", "roles").mapInArrow(
        run, f"id {kind}, url string, text string")
    return texts.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text",
                        F.length("text").cast("long").alias("n_chars"))
