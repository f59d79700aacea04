"""Main text of web pages by two passes of rules over blocks.

The first pass classifies each block of text by its length, its share of
function words and its share of link text; in languages without a list of
function words, length and links decide.  The second lets short or unclear
blocks take over the label of the nearest decided block.  Elements for
navigation are left out beforehand, and so are forms and blocks whose class, id
or role names side matter, unless they hold most of the page's text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from kilowatch.llm.batches import with_computed

#: Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = frozenset("""
the of and to in a is that it for was on are as with be at by this have from or not but they which you
le la les de des du et en un une est que qui dans pour par sur pas au avec ce il se plus ne sont
der die das und den von zu mit sich auf ist im dem nicht ein eine als auch es an werden aus er hat
el los las del y que una por con para su no al lo como si sobre este entre ser son o ha
""".split())

#: Elements whose content is never text of the page.
HIDDEN = "script style noscript template textarea title svg math canvas iframe object select button".split()
#: Elements that hold navigation or side matter.
SIDE = frozenset("nav footer aside menu dialog header".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody
td tfoot th thead tr ul
""".split())
#: Elements that have no end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that mark side matter.
SIDE_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|alert|popup|modal|"
    r"newsletter|subscribe|share|social|related|recommended|sidebar|side-bar|menu|nav|navbar|navigation|breadcrumbs?|"
    r"footer|masthead|comments?|comment-list|respond|disqus|login|search|pagination|pager|toolbar|widget|"
    r"complementary|contentinfo)(?![a-z])", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/])[^>]*/>"
    r"|<(?P<hidden>" + "|".join(HIDDEN) + r")(?=[\s/>])[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<names>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[!?/a-z][^>]*>|(?P<text>[^<]+|<)", re.I | re.S)

SHORT, LONG = 70, 200
FEW_WORDS, MANY_WORDS = 0.08, 0.16
MOST_LINKED = 0.3


@dataclass
class Block:
    heading: bool = False
    article: bool = False
    names: frozenset[tuple[str, bool | None]] = frozenset()
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def side_names(attributes: str) -> frozenset[tuple[str, bool]]:
    """Words for side matter in class, id and role, each with whether it is a whole name or part of one."""
    names = " ".join(NAMES.findall(attributes)).lower().replace('"', " ").replace("'", " ").split()
    return frozenset((word, word == name) for name in names for word in SIDE_NAMES.findall(name))


def blocks(page: str) -> list[Block]:
    """The page's text blocks outside hidden and side elements, white space collapsed."""
    found, stack = [Block()], []  # of (tag, whether it or one around it is side matter, or an article, their side names)
    links = forms = 0

    def begin(tag: str) -> None:
        if found[-1].parts:
            found.append(Block())
        found[-1].heading = tag in ("h1", "h2", "h3", "h4", "h5", "h6")
        found[-1].article = bool(stack) and stack[-1][2]
        found[-1].names = stack[-1][3] if stack else frozenset()

    for token in TOKEN.finditer(page):
        text, tag = token["text"], (token["tag"] or "").lower()
        if text:
            if not (stack and stack[-1][1]):
                text = html.unescape(text)
                found[-1].parts.append(text)
                found[-1].linked += len(text.strip()) if links else 0
        elif tag == "br":
            found[-1].parts.append(" ")
        elif tag == "a":
            links = 0 if token["end"] else 1
        elif tag in BLOCKS and not token["end"]:
            if tag == "p" and stack and stack[-1][0] == "p":
                stack.pop()
            if tag == "body":
                stack.clear()
            side, article, names = stack[-1][1:] if stack else (False, False, frozenset())
            side = side or tag == "head" or (tag in SIDE and not (tag == "header" and article))
            if tag not in ("body", "html", "main", "article"):
                names |= side_names(token["names"])
            if tag == "form":
                forms += 1
                names |= {(f"form {forms}", None)}
            if tag not in EMPTY:
                stack.append((tag, side, article or tag in ("article", "main"), names))
            begin(tag)
            links = 0
        elif tag in BLOCKS:
            if any(tag == open_tag for open_tag, *_ in stack):
                while stack.pop()[0] != tag:
                    pass
            begin("")
            links = 0
    for block in found:
        block.text = " ".join("".join(block.parts).split())
    return [block for block in found if block.text]


def function_share(text: str) -> float:
    listed = text.lower().split(" ")
    return sum(map(FUNCTION_WORDS.__contains__, listed)) / len(listed)


def judged(block: Block, listed: bool = True) -> bool | None:
    """True for main text, False for side matter, None if the block alone does not tell.

    ``listed`` says whether the page's language has a list of function words.
    Without one, length counts in bytes, as letters of several bytes often
    stand for more.
    """
    size = len(block.text)
    if block.linked > MOST_LINKED * size:
        return False
    if block.text[0] == "©" and not block.article:
        return False
    if not listed:
        return True if len(block.text.encode("utf-8", "replace")) >= LONG and not block.heading else None
    if size < SHORT or block.heading:
        return None
    share = function_share(block.text)
    if share >= MANY_WORDS or share >= FEW_WORDS and size >= LONG:
        return True
    return None if share >= FEW_WORDS or block.article else False


def without_side_names(found: list[Block], first: list[bool | None]) -> list[int]:
    """Indexes of the blocks that no name marks as side matter.

    A name that holds more than half of the main text belongs to the page's
    layout and marks nothing.  Whole names, such as "comments", hold good
    whatever their size if there is main text outside them.  Within an article,
    a mere part of a name does not outweigh a block that reads as main text.
    Each form counts as a name of its own, as some sites wrap whole pages in one.
    """
    if not any(block.names for block in found):
        return list(range(len(found)))
    sure = True if True in first else None
    held, total, free = Counter(), 0, False
    for block, label in zip(found, first, strict=True):
        if label is sure:
            total += len(block.text)
            held.update(dict.fromkeys({word for word, _ in block.names}, len(block.text)))
            free = free or not any(whole for _, whole in block.names)

    def marked(block: Block, label: bool | None) -> bool:
        small = lambda word: 2 * held[word] <= total
        return any(small(word) if whole is None else free or small(word) if whole else small(word) and not (label and block.article)
                   for word, whole in block.names)

    return [i for i, block in enumerate(found) if not marked(block, first[i])]


def main_text_of(page: str) -> str:
    """The main text of one page: its blocks in order, joined by two line breaks."""
    found = blocks(page)
    plain = " ".join(block.text for block in found if len(block.text) >= SHORT and block.linked <= MOST_LINKED * len(block.text))
    listed = not plain or function_share(plain) >= FEW_WORDS
    first = [judged(block, listed) for block in found]
    stays = without_side_names(found, first)
    found, first = [found[i] for i in stays], [first[i] for i in stays]
    decided = [i for i, label in enumerate(first) if label is not None]
    kept, k = [], 0
    for i, block in enumerate(found):
        while k < len(decided) and decided[k] < i:
            k += 1
        label = first[i]
        if label is None:
            before, after = decided[k - 1] if k else None, decided[k] if k < len(decided) else None
            if before is None or after is None:
                nearest = after if before is None else before
                label = True if nearest is None else first[nearest] or block.article
            elif first[before] == first[after]:
                label = first[before] or block.article
            else:  # a heading belongs to what follows it
                label = first[after] if block.heading or after - i < i - before else first[before]
                label = label or block.article or after - i == i - before
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def with_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` with the main text of the HTML in ``column`` as text, in its place.

    The text is empty for null and for pages without any.
    """

    def prepare():
        return lambda batch: pa.array(map(main_text_of, batch), pa.string())

    return with_computed(pages, column, "text", "string", prepare)
