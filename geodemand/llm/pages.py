"""The main text of web pages: two passes over their text blocks.

The first pass decides what it can, from where a block stands (a menu, an
advert, the article), its length, its share of link text and, in a language with
a list of them, its share of stop words. The second gives each undecided block,
mostly a short one, the label of the nearest decided neighbours.

A form, or a class name such as "has-sidebar", can stand on a menu as well as on
the element around the whole page. So these labels are guesses: they don't hold
for an element that has the article in it.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from geodemand.llm.words import with_columns

#: Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from have he in is it not of on or that the this to was were which with you "
    "auch auf aus das dem den der des die ein eine für im ist mit nicht sich sie sind und von wie zu "
    "au aux avec ce dans du elle en est et il la le les ne ou par pas pour que qui se sur un une "
    "al como con de del el es esta las lo los más no para pero por se su una y".split()
)

#: Scripts written without spaces between words, such as Chinese, Japanese and Thai.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
#: Begins a tag or a comment.
TAG_START = re.compile("<[A-Za-z/!?]")
#: Words from which a block is long enough to tell by itself.
LONG = 12
#: Elements whose text a reader never sees as such, or that hold controls.
UNREAD = frozenset(
    "head title script style noscript template svg math iframe object canvas select textarea button dialog".split()
)
#: Elements that may stand in the head; any other one ends it, as does text.
HEAD_PARTS = frozenset("title meta link base style script noscript template".split())
#: Elements around an article.
FRAME = frozenset("nav header footer aside menu".split())
#: Elements that hold the article.
MAIN = frozenset("article main".split())
#: Elements that hold others; only these are tracked as open.
HOLDERS = frozenset("body div section form ul ol dl table tr td th figure details blockquote".split()) | UNREAD | FRAME | MAIN
#: Elements that begin and end a block of text.
BLOCKS = HOLDERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre hr address caption figcaption summary thead tbody tfoot".split())
#: Words in a class, id or role that tell of text around an article.
FRAME_WORDS = frozenset(
    "ad ads advert advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog disclaimer discussion disqus footer gdpr header login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo promotion recommended related replies search share "
    "sharing sidebar signup social sponsor sponsored subscribe subscription teaser toolbar widget".split()
)
#: A guessed label falls if its element has so many times the article text that stands free.
MOST = 4


@dataclass
class Block:
    text: str
    linked: int
    place: str  # "frame", "main" or "" where the markup doesn't tell
    guess: int = 0  # number of the innermost guess it stands in


@dataclass
class Guess:
    """An element that its name, or being a form, sets apart from the article."""

    around: int  # the guess it stands in
    place: str
    named: bool = False  # a whole class, id or role is one of the words
    article: bool = False  # an article begins in it


class BlockParser(HTMLParser):
    """Cuts a page into text blocks; broken or cut-off markup gives the blocks read so far."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.guesses = [Guess(0, "")]  # the first one stands for the page
        self.open: list[tuple[str, str, int]] = []  # holders, the place they make and the guess
        self.n_open: Counter[str] = Counter()  # how many of them have each name
        self.links = 0
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text and self.place() != "unread":
            self.blocks.append(Block(text, self.linked, self.place(), self.guess()))
        self.parts, self.linked = [], 0

    def place(self) -> str:
        return self.open[-1][1] if self.open else ""

    def guess(self) -> int:
        return self.open[-1][2] if self.open else 0

    def leave(self) -> str:
        """Close the innermost holder."""
        tag = self.open.pop()[0]
        self.n_open[tag] -= 1
        return tag

    def end_head(self, tag: str = "") -> None:
        """Close a head that has no end tag before ``tag``, or before text."""
        if tag == "body" and self.n_open["head"]:
            self.handle_endtag("head")
        elif self.open and self.open[-1][0] == "head" and tag not in HEAD_PARTS:
            self.handle_endtag("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.end_head(tag)
        if tag == "a":
            self.links += 1
        elif tag == "br":
            self.parts.append(" ")
        if tag not in BLOCKS:
            return
        self.end_block()
        if tag not in HOLDERS:
            return
        if tag in MAIN:  # a menu that was never closed doesn't hold the article
            while self.open and self.open[-1][0] in ("nav", "menu", "ul", "ol"):
                self.leave()
        around, guess = self.place(), self.guess()
        if around in ("unread", "frame"):
            place = around
        elif tag in UNREAD:
            place = "unread"
        elif tag == "header" and around == "main":  # the heading of the article itself
            place = "main"
        elif tag in FRAME:
            place = "frame"
        else:
            place = "main" if tag in MAIN else around
            guess = self.guessed(tag, attrs)
        self.open.append((tag, place, guess))
        self.n_open[tag] += 1

    def guessed(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        """The guess that the text of a new element stands in."""
        guess = self.guess()
        names = [n for k, v in attrs if k in ("class", "id", "role") and v for n in v.lower().split()]
        named = not FRAME_WORDS.isdisjoint(names)
        outermost = tag in MAIN and not self.n_open["article"]
        if tag == "form":
            self.guesses.append(Guess(guess, "unread"))
        elif tag != "body" and (named or (not outermost and any(w in FRAME_WORDS for n in names for w in re.split(r"[^a-z]+", n)))):
            self.guesses.append(Guess(guess, "frame", named))
        else:
            if outermost:
                self.guesses[guess].article = True
            return guess
        return len(self.guesses) - 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCKS:
            self.end_block()
            self.links = 0
        if self.n_open[tag]:
            while self.leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self.end_head()
        self.parts.append(data)
        if self.links:
            self.linked += len(data.strip())


def n_words(text: str) -> int:
    """Words of a text; two characters count as one where no spaces part them."""
    return len(text.split()) + (0 if text.isascii() else len(UNSPACED.findall(text)) // 2)


def n_stops(text: str) -> int:
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in text.lower().split())


def stop_words_tell(blocks: list[Block]) -> bool:
    """Whether the long blocks of a page are in a language of the stop words."""
    texts = [b.text for b in blocks if b.place == "" and b.linked <= 0.5 * len(b.text) and n_words(b.text) >= LONG]
    return sum(map(n_stops, texts)) >= 0.2 * sum(map(n_words, texts))


def decide(block: Block, by_stops: bool) -> bool | None:
    """Whether a block belongs to the article; None if it alone doesn't tell.

    Without ``by_stops``, a long block that is not mostly links does.
    """
    if block.place == "frame":
        return False
    if block.linked > 0.5 * len(block.text):
        return None if block.place == "main" else False
    if block.place == "main":
        return True
    words = n_words(block.text)
    if words < LONG:
        return None
    stops = n_stops(block.text) / words
    return not by_stops or stops >= 0.2 or (None if stops >= 0.1 else False)


def settle(blocks: list[Block], guesses: list[Guess], by_stops: bool) -> list[Block]:
    """The blocks that can be read, with the place that the guesses leave them.

    A guess falls if an article begins in it and none begins outside all
    guesses. So does one that has nearly all the article text, unless a whole
    name says what it is.
    """
    if len(guesses) == 1:
        return blocks
    own = [0] * len(guesses)
    for b in blocks:
        own[b.guess] += len(b.text) if decide(b, by_stops) else 0
    whole, inner = own.copy(), [[] for _ in guesses]
    fallen = [True] + [g.article and not guesses[0].article for g in guesses[1:]]
    for i in range(len(guesses) - 1, 0, -1):
        around = guesses[i].around
        whole[around] += whole[i]
        inner[around].append(i)
        fallen[around] |= fallen[i]
    free = sum(n for n, f in zip(own, fallen, strict=True) if f)
    waiting = [(-whole[i], i) for i, g in enumerate(guesses) if i and fallen[g.around] and not fallen[i] and not g.named]
    heapq.heapify(waiting)
    while waiting and -waiting[0][0] > MOST * free:
        i = heapq.heappop(waiting)[1]
        fallen[i] = True
        free += own[i]
        for j in inner[i]:
            if not guesses[j].named:
                heapq.heappush(waiting, (-whole[j], j))
    places = [""]
    for g, f in zip(guesses[1:], fallen[1:], strict=True):
        places.append(places[g.around] or ("" if f else g.place))
    for b in blocks:
        b.place = places[b.guess] or b.place
    return [b for b in blocks if b.place != "unread"]


def main_text(html: str) -> str:
    """The article of a page: its blocks in order, one a line; empty if there is none."""
    parser = BlockParser()
    # A tag without an end isn't shown, and the parser would try each one again to the end of the page.
    last = html.rfind(">") + 1
    unfinished = TAG_START.search(html, last)
    parser.feed(html[: unfinished.start()] if unfinished else html)
    parser.close()
    parser.end_block()
    by_stops = stop_words_tell(parser.blocks)
    blocks = settle(parser.blocks, parser.guesses, by_stops)
    labels = [decide(b, by_stops) for b in blocks]
    before: list[tuple[int, bool] | None] = []
    last = None
    for i, label in enumerate(labels):
        last = (i, label) if label is not None else last
        before.append(last)
    after, kept = None, []
    for i in reversed(range(len(blocks))):
        after = (i, labels[i]) if labels[i] is not None else after
        near = [x for x in (before[i], after) if x]
        # The nearer neighbour counts; at equal distance, or with none, the text stays.
        best = min((abs(x[0] - i) for x in near), default=0)
        if not near or any(label for at, label in near if abs(at - i) == best):
            kept.append(blocks[i].text)
    return "\n".join(reversed(kept))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` without the markup: ``text``, the main text, and its length ``n_chars``.

    Character references are decoded, and white space within a block becomes
    one space. A null or empty page has an empty text. Repeated pages are read
    one by one; other columns stay, but for those named like the new ones.
    """

    def read(texts: list[bytes | None]) -> dict[str, object]:
        found = [main_text((t or b"").decode("utf-8", "replace")) for t in texts]
        return {"text": found, "n_chars": [len(t) for t in found]}

    return with_columns(pages, html, "text string, n_chars long", read, keep_text=False)
