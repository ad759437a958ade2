"""Extract the main text of web pages with a graphical model over the page's tree.

The block elements of a page form a tree. Each block is either main text or
surroundings (menus, adverts, comments). What a block shows of itself (tag,
class words, share of links, length) gives its own potential; parent and child
are tied by a potential that favours equal labels. Messages passed up and then
down the tree (sum-product) give every block's exact marginal. The potentials
are counted on labelled pages: pages whose author marked the main text with
an ``article`` or ``main`` element.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestline.llm.text import Texts, with_text_column

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
 form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose text a reader never sees as page text.
HIDDEN = frozenset("script style noscript template title textarea select option button iframe object svg canvas annotation annotation-xml".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
SURROUNDING_TAGS = frozenset("nav aside footer form dialog menu fieldset".split())
#: Words in class, id or role attributes that mark surroundings on most sites.
SURROUNDING_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
 contentinfo cookie cookies discussion disqus footer form gdpr header menu modal nav navbar navigation newsletter notice notification
 popup promo promoted promotion related replies reply search share sharing sidebar signup social sponsor sponsored subscribe
 toolbar widget""".split())
#: Words that may follow those in a mark and only say which part of the surroundings it is, as in "comment-list".
PART_WORDS = frozenset("""area bar block bottom box button buttons center col column container content count group icon icons info inner
 item items law left link links list message middle outer panel post posts respond right row section slot text thread title top unit
 wrap wrapper zone""".split())
#: Words that begin a mark about the layout of an element, as in "no-sidebar"; it says nothing of the element's own text.
LAYOUT_WORDS = frozenset("has hide is no not show with without".split())
#: A start tag of the key's element ends an open element of these, up to the nearest of the second set.
_LISTED = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Doubt from a mark that only begins with a surrounding word.
HINT = 0.25


@dataclass
class Block:
    tag: str
    parent: int
    words: frozenset[str]
    doubt: float = 0.0
    letters: int = 0
    linked: int = 0


def surrounding_doubt(marks: str, skip: frozenset[str] = frozenset()) -> float:
    """How strongly an element's class, id and role speak against main text, from 0 to 1.

    A mark made of surrounding words and parts of them ("sidebar", "comment-list")
    is certain. One that goes on with another word ("share-price") is a hint only.
    """
    doubt = 0.0
    for mark in marks.lower().split():
        words = re.findall(r"[a-z]+", mark)
        listed = [k for k, w in enumerate(words) if w in SURROUNDING_WORDS and w not in skip]
        if listed and words[0] not in LAYOUT_WORDS:
            certain = all(w in PART_WORDS or w in SURROUNDING_WORDS for w in words[listed[-1] + 1:])
            doubt = max(doubt, 1.0 if certain else HINT)
    return doubt


class PageTree(HTMLParser):
    """The block elements of a page in page order, and its runs of text with the block that holds each.

    Tags that HTML lets authors omit are implied. The places of open elements are
    kept by tag, so that the time taken does not depend on how deep they nest.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block("html", -1, frozenset())]
        self.runs: list[tuple[int, list[str]]] = []
        self._open, self._places = [0], defaultdict(list)
        self._hidden, self._depth, self._links, self._fresh = "", 0, 0, True
        self.feed(html)
        self.close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers serve no purpose here

    def _nearest(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element with one of the tags; 0 if there is none."""
        return max((self._places[t][-1] for t in tags if self._places[t]), default=0)

    def _end_from(self, place: int) -> None:
        for block in self._open[place:]:
            self._places[self.blocks[block].tag].pop()
        del self._open[place:]
        self._fresh = True

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body":
            self._hidden = ""
        elif self._hidden:
            self._depth += tag == self._hidden
        elif tag in HIDDEN:
            self._hidden, self._depth = tag, 1
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._fresh = True
        elif tag == "a":
            self._links = 1
        elif tag in BLOCKS:
            if self.blocks[self._open[-1]].tag == "p":
                self._end_from(len(self._open) - 1)
            ended, border = _LISTED.get(tag, ((), ()))
            limit = self._nearest(border)
            while (place := self._nearest(ended)) > limit:
                self._end_from(place)
            marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            words = set(re.findall(r"[a-z]+", marks.lower()))
            skip = frozenset()
            if self._places["article"] or self._places["main"]:
                skip = frozenset({"header"})  # there it holds the title
            elif tag == "header":
                marks += " header"
                words.add("header")
            self.blocks.append(Block(tag, self._open[-1], frozenset(words - skip), surrounding_doubt(marks, skip)))
            self._places[tag].append(len(self._open))
            self._open.append(len(self.blocks) - 1)
            self._fresh, self._links = True, 0

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._hidden:
            self._depth -= tag == self._hidden
            if not self._depth:
                self._hidden = ""
        elif tag == "a":
            self._links = 0
        elif tag in BLOCKS and (place := self._nearest([tag])):
            self._end_from(place)

    def handle_data(self, data: str) -> None:
        if self._hidden:
            return
        block = self._open[-1]
        if self._fresh:
            self.runs.append((block, []))
            self._fresh = False
        self.runs[-1][1].append(data)
        size = len(data) - data.count(" ")
        self.blocks[block].letters += size
        self.blocks[block].linked += size * self._links


def is_surrounding(block: Block) -> bool:
    """Whether a block is known by its tag or marks to hold no main text."""
    return block.tag in SURROUNDING_TAGS or block.doubt == 1.0


def _signs(block: Block) -> list[str]:
    """What the model sees of a block by itself."""
    signs = [f"tag {block.tag}", *(f"word {w}" for w in block.words)]
    if block.letters:
        signs += [f"links {4 * block.linked // block.letters}", f"length {min(5, int(math.log(block.letters + 1, 4)))}"]
    return signs


@dataclass
class ContentModel:
    """Log odds for main text of each sign, and of parent and child sharing a label."""

    odds: dict[str, float] = field(default_factory=dict)
    same: tuple[float, float] = (3.0, 3.0)

    def own(self, block: Block) -> float:
        if is_surrounding(block):
            return -20.0
        prose = block.letters >= 60 and 4 * block.linked < block.letters
        return sum(self.odds.get(s, 0.0) for s in _signs(block)) + prose + 8.0 * (block.tag in ("article", "main")) - 4.0 * block.doubt

    def marginals(self, blocks: list[Block]) -> list[float]:
        """Probability of each block to be main text, by messages up and down the tree."""
        stay = [1 / (1 + math.exp(-s)) for s in self.same]  # a child's chance of the parent's label 0 or 1
        tie = [[math.log(stay[0]), math.log(1 - stay[0])], [math.log(1 - stay[1]), math.log(stay[1])]]
        belief = [[0.0, self.own(b)] for b in blocks]
        # Known surroundings occur inside main text as well as outside; the page itself holds both.
        loose = [b.parent <= 0 or is_surrounding(b) for b in blocks]
        up = [[0.0, 0.0] for _ in blocks]
        for k in range(len(blocks) - 1, 0, -1):  # children follow their parents
            zero, one = belief[k]
            if loose[k]:
                continue
            up[k] = [_log_sum(tie[0][0] + zero, tie[0][1] + one), _log_sum(tie[1][0] + zero, tie[1][1] + one)]
            above = belief[blocks[k].parent]
            above[0] += up[k][0]
            above[1] += up[k][1]
        for k in range(1, len(blocks)):
            if loose[k]:
                continue
            above = belief[blocks[k].parent]
            zero, one = above[0] - up[k][0], above[1] - up[k][1]
            belief[k][0] += _log_sum(zero + tie[0][0], one + tie[1][0])
            belief[k][1] += _log_sum(zero + tie[0][1], one + tie[1][1])
        return [1 / (1 + math.exp(min(700.0, b[0] - b[1]))) for b in belief]

    def main_text(self, html: str) -> str:
        page = PageTree(html)
        share = self.marginals(page.blocks)
        lines = (" ".join("".join(parts).split()) for block, parts in page.runs if share[block] >= 0.5)
        return "\n".join(line for line in lines if line)


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def marked_labels(blocks: list[Block]) -> list[int] | None:
    """Labels from an author's markup: 1 inside ``article`` or ``main``, save for surroundings there; None without such markup."""
    if not any(b.tag in ("article", "main") for b in blocks):
        return None
    labels = [0] * len(blocks)
    for k, b in enumerate(blocks):
        labels[k] = int(not is_surrounding(b) and (b.tag in ("article", "main") or (b.parent >= 0 and labels[b.parent])))
    return labels


def fit_content_model(pages: DataFrame, *, html: str = "html", sample: int = 400) -> ContentModel:
    """Count the potentials on up to ``sample`` pages that mark their main text.

    One sign moves the odds by at most ``e`` to 1.5 either way, so that a layout
    without such markup can still outweigh a tag that the sample knew in one
    role only. Without labelled pages, the known surroundings decide alone.
    """
    marked = pages.select(F.col(html).cast("string").alias("html")).where("html rlike '(?i)<(article|main)[ >]'")
    rows = marked.orderBy(F.xxhash64("html")).limit(sample).toLocalIterator()
    signs, labels_seen, ties = (Counter(), Counter()), Counter(), Counter()
    for row in rows:
        page = PageTree(row["html"])
        labels = marked_labels(page.blocks)
        if labels is None:
            continue
        for block, label in zip(page.blocks, labels, strict=True):
            signs[label].update(_signs(block))
            labels_seen[label] += 1
            if block.parent >= 0:
                ties[labels[block.parent], label] += 1
    if not labels_seen:
        return ContentModel()
    odds = {s: max(-1.5, min(1.5, math.log((signs[1][s] + 1) / (labels_seen[1] + 2)) - math.log((signs[0][s] + 1) / (labels_seen[0] + 2))))
            for s in signs[0] | signs[1]}
    same = tuple(max(3.0, min(9.0, math.log((ties[k, k] + 1) / (ties[k, 1 - k] + 1)))) for k in (0, 1))
    return ContentModel(odds, same)


def extract_main_text(pages: DataFrame, model: ContentModel, *, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``main_text``: the blocks of main text, one per line, with character references decoded.

    White space inside a block becomes one space. NULL or empty html, and pages
    without main text, give an empty string.
    """
    def extract(texts: Texts) -> pa.Array:
        whole, at = texts.data.tobytes(), texts.offsets
        return pa.array([model.main_text(whole[a:b].decode()) for a, b in zip(at[:-1], at[1:], strict=True)], pa.string())

    return with_text_column(pages, "main_text", "string", extract, text=html, keep=keep)
