"""Main text of web pages by two-pass block rules.

A page is cut into blocks at its block-level tags; a block keeps its text, the
share of it inside links, its share of frequent function words and the kinds
of element around it.  The first pass decides what it can: blocks inside
navigation, forms, adverts, comments and the like are boilerplate, as are
blocks made of links; long blocks are content if they have enough function
words, and boilerplate if they have hardly any.  Inside ``<article>`` or
``<main>`` half the length and half the function words are enough, and a block
with fewer stays open, as a table or a list of names may.  The second pass gives
every open block the label of its nearest decided neighbour, on its own side of
the article's edge if there is one.  An element that is marked as a surrounding but holds
a heading or article and most of the page's prose is a wrapper, and rejects nothing.  If no block of a page has enough function words, as in a language
that is not listed, the open blocks of its article are its text.
"""

from __future__ import annotations

import html
import re
import string
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from payscope.llm.text import slices
from payscope.sources.tables import read_table

#: Elements whose text is never shown or never part of an article.  The first two run on to the page's end if unclosed.
HIDDEN = frozenset("script style noscript template svg annotation iframe object canvas select textarea button head title".split())
#: Elements around an article, not of it.
AROUND = frozenset("nav footer aside form menu dialog fieldset".split())
#: Elements that end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that mark what surrounds an article; those of a page's top are common inside articles too.
_TOP = "banner|header|masthead"
_READERS = "comments?|disqus|replies|respond"
_AROUND = (
    f"{_READERS}|ads?|adverts?|advertisement|breadcrumbs?|cookies?|consent|footer|menu|modal|nav|navbar|navigation|newsletter|notice|notification|pagination|"
    "popup|promo|promoted|related|share|sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget"
)
#: Names such as ``has-sidebar`` say how an element is laid out, not what it is.
_LAYOUT = re.compile(r"(?:^|(?<=\s))(?:has|no|with|without|hide|show|is|not)[-_]\S+", re.IGNORECASE)
_NAMED = {words: re.compile(rf"(?:^|[\s_-])(?:{words})(?:$|[\s_-])", re.IGNORECASE) for words in (_TOP, _READERS, _AROUND)}
_PIECE = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)", re.DOTALL)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_SPACE = re.compile(r"\s+")
_MARKS = string.punctuation + "«»“”„‘’…¿¡"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has have he her his i in is it its not of on or she that the they this to was we were which will with you "
    "auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich im ist mit nicht noch sich sie sind und von war wie wird zu zum zur "
    "au aux avec ce ces cette dans de du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour qui que sa se ses son sont sur un une vous "
    "al como con del el ella ellos era esta este ha las lo los más me mi no nos para pero por se sin sobre su sus también un una y ya yo".split()
)

LONG = 80
LINKED = 0.5
STOPS = 0.15


class Block(NamedTuple):
    text: str
    links: float
    stops: float
    around: int
    heading: bool
    article: bool


class Surrounding:
    """An element marked as standing around an article."""

    def __init__(self, parent: int, readers: bool) -> None:
        self.parent, self.readers = parent, readers
        self.leads = False  # has a main heading or an article inside
        self.prose = 0


def surroundings(found: list[Block], marked: list[Surrounding], least_share: float, leading: bool) -> list[bool]:
    """Whether each marked element rejects its text; the last entry stands for no such element.

    One that holds over ``least_share`` of the page's prose, and if ``leading`` a main heading or an article, does not, unless
    it is named for readers' comments.
    """
    for m in marked:
        m.prose = 0
    total = 0
    for b in found:
        if b.links <= LINKED and b.stops >= STOPS:
            total += len(b.text)
            if b.around >= 0:
                marked[b.around].prose += len(b.text)
    for m in reversed(marked):  # parents come before their children
        if m.parent >= 0:
            marked[m.parent].prose += m.prose
            marked[m.parent].leads |= m.leads
    rejects: list[bool] = []
    for m in marked:
        wraps = not m.readers and (m.leads or not leading) and m.prose > least_share * total
        rejects.append(not wraps or (m.parent >= 0 and rejects[m.parent]))
    return [*rejects, False]


def blocks(page: str) -> tuple[list[Block], list[Surrounding]]:
    """The non-empty blocks of a page in order, and the marked elements that ``Block.around`` counts."""
    open_tags: list[tuple[str, int, bool]] = []  # name, the marked element it lies in or is, whether it lies in an article
    opened: Counter[str] = Counter()
    unclosed: set[str] = set()
    marked: list[Surrounding] = []
    found_blocks: list[Block] = []
    parts: list[str] = []
    linked = at = 0
    heading = False

    def finish() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            words = text.lower().split()
            around, article = open_tags[-1][1:] if open_tags else (-1, False)
            stops = sum(w.strip(_MARKS) in STOP_WORDS for w in words) / len(words)
            found_blocks.append(Block(text, min(1.0, linked / len(text)), stops, around, heading, article))
        linked = 0

    while at < len(page):
        found = _PIECE.search(page, at)
        end = found.start() if found else len(page)
        if end > at:
            parts.append(page[at:end])
            if opened["a"]:
                linked += end - at
        if not found:
            break
        at = found.end()
        closing, name, rest = found.groups()
        if not name:
            continue
        name = name.lower()
        # A slash that ends an unquoted address does not close the element, and nothing closes a script early.
        closed = rest.endswith("/") and (rest[-2:-1] in " \t\r\n\"'") and name not in ("script", "style")
        if name in HIDDEN and not closing and not closed:
            close = None if name in unclosed else re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
            if name == "head" and not close:  # an unclosed head ends where the body starts
                close = re.compile(r"(?=<body\b)", re.IGNORECASE).search(page, at)
            if not close:
                unclosed.add(name)
            at = close.end() if close else len(page) if name in ("script", "style") else at
            continue
        if name in BLOCKS:
            finish()
        heading = heading and not (closing and name[0] == "h") if name not in ("h1", "h2", "h3", "h4", "h5", "h6") else not closing
        if closing:
            while opened[name]:
                last = open_tags.pop()[0]
                opened[last] -= 1
                if last == name:
                    break
        elif name not in VOID and not closed:
            if name in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and open_tags and open_tags[-1][0] == name:
                open_tags.pop()
                opened[name] -= 1
            names = _LAYOUT.sub("", " ".join(x for m in _NAME.findall(rest) for x in m if x))
            inside, article = open_tags[-1][1:] if open_tags else (-1, False)
            whole = name in ("body", "html", "article", "main")
            if name in ("h1", "article", "main") and inside >= 0:
                marked[inside].leads = True
            if name in AROUND or (not article and name == "header") or (names and not whole and (_NAMED[_AROUND].search(names) or (not article and _NAMED[_TOP].search(names)))):
                marked.append(Surrounding(inside, bool(names and _NAMED[_READERS].search(names))))
                inside = len(marked) - 1
            open_tags.append((name, inside, article or name in ("article", "main")))
            opened[name] += 1
    finish()
    return found_blocks, marked


def main_text(page: str | None) -> str:
    """Text of the article of a page: its blocks, one to a line."""
    found, marked = blocks(page or "")
    text = chosen_text(found, surroundings(found, marked, 0.5, leading=True))
    # Without any text left, what holds nearly all prose is the article, whatever it is named.
    return text or chosen_text(found, surroundings(found, marked, 0.9, leading=False))


def chosen_text(found: list[Block], rejects: list[bool]) -> str:
    """The blocks that the two passes keep, given which surroundings reject theirs."""
    labels: list[bool | None] = []
    for b in found:
        ease = 2 if b.article else 1
        if rejects[b.around] or b.links > LINKED:
            labels.append(False)
        elif len(b.text) * ease >= LONG and b.stops * ease >= STOPS:
            labels.append(True)
        elif len(b.text) >= 2 * LONG and not b.article:
            labels.append(b.stops >= STOPS / 3)
        else:
            labels.append(None)
    if True not in labels:
        labels = [True if v is None and b.article else v for v, b in zip(labels, found, strict=True)]
    decided = [k for k, v in enumerate(labels) if v is not None]
    # Blocks of an article are nearer to each other than to what stands around it, and the other way round.
    sides = {inside: [k for k in decided if found[k].article == inside] or decided for inside in (True, False)}
    kept = []
    for k, b in enumerate(found):
        label = labels[k]
        if label is None and decided:
            near = sides[b.article]
            at = bisect_left(near, k)
            # At equal distance a heading belongs to what follows it, other text to what comes before.
            nearest = min(near[max(0, at - 1) : at + 1], key=lambda d: (abs(d - k), d < k if b.heading else d > k))
            label = labels[nearest]
        if label or (label is None and b.stops >= STOPS):
            kept.append(b.text)
    return "\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, main ``text`` and its length ``n_chars`` for every page; a null page gives an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(p) for p in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract(read_table(spark, data_dir, "pages"))
