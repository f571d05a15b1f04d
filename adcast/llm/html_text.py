"""Main text of web pages by two passes over their blocks.

Markup that isn't the article (menus, forms, adverts, comments and the like) is
left out while parsing, unless it holds the article.  The first pass then judges each block by its
links, length and share of stop words; on pages in a language without a list of
stop words, by links and length alone.  Short or unclear blocks take the label
of the nearest block that the first pass decided.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.llm.common import map_texts, table, text_bytes

#: Common function words of English, German, French, Spanish, Portuguese, Italian and Dutch.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his in is it not of on or she that the their they this to was
were which will with you
als am auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nicht noch oder sich sie sind
und von war wie zu zum zur
au aux avec ce ces dans de du elle est et il ils je la le les leur mais ne nous ou par pas plus pour que qui sa se ses
son sur un une vous
al como con del el en entre esta este fue ha las lo los más me mi muy no nos para pero por su sus también una y ya
ao aos às com da das do dos e ela ele em essa esse eu foi isso mais mas muito na não nas o os ou pela pelo seu sua também um uma à é
alla anche che chi ci da dal dalla dei della delle di gli ha hanno i il io la le ma nel nella non perché più se si sono suo tra uno
aan dat de een en het hij ik in is je maar met naar niet nog of om ook op te uit van voor was wat we werd wij ze zijn
""".split())
SKIPPED = frozenset("script style noscript template svg math iframe object head nav header footer aside form button select "
                    "textarea dialog menu".split())
#: Left-out elements whose content isn't shown as part of the page, whatever it holds.
HIDDEN = frozenset("script style noscript template svg math iframe object select textarea".split())
#: Whole class names, ids and roles that mark an element as no part of the article.
SKIPPED_NAMES = frozenset("ad ads advert adverts advertisement sponsored promo banner cookie cookies consent gdpr notice popup "
                          "modal sidebar comment comments disqus menu nav navbar navigation breadcrumb breadcrumbs footer header "
                          "related share sharing social newsletter subscribe login search widget contentinfo complementary "
                          "alert".split())
#: Words that may stand beside those in a compound name such as comment-list or site-footer.
PLAIN_PARTS = frozenset("area bar block bottom box button buttons container content form holder inner item items left links list message "
                        "outer overlay panel policy right row section signup site slot text thread top unit wrap wrapper".split())
ARTICLE = frozenset(("article", "main"))
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: HTML lets these elements go without an end tag; each start tag here ends the open elements behind it.
_BODIES = ("tbody", "thead", "tfoot")
ENDS = {"li": ("li",), "option": ("option",), "optgroup": ("option", "optgroup"), "dt": ("dt", "dd"), "dd": ("dt", "dd"),
        "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th", "caption"),
        **dict.fromkeys(_BODIES, (*_BODIES, "tr", "caption")),
        **dict.fromkeys("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form "
                        "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section table ul".split(), ("p",))}
#: A tag ends nothing outside the innermost of these, which hold a list, a table or a cell of their own.
_CELL = ("table", "td", "th", "caption")
FENCES = {"li": ("ul", "ol", "menu", *_CELL), "dt": ("dl", *_CELL), "dd": ("dl", *_CELL), "table": (),
          **dict.fromkeys(("tr", "td", "th", "caption", *_BODIES), ("table",))}
#: What can stand in a head; any other start tag ends it.
HEAD = frozenset("head base link meta title style script noscript template".split())
LONG_BLOCK = 70
MIN_STOP_SHARE = 0.15
MAX_LINK_SHARE = 0.5
_SPACE = re.compile(r"\s+")
_JOINT = re.compile(r"[-_]+")


class BlockParser(HTMLParser):
    """Cuts a page into ``blocks``: [text parts, linked characters, whether inside an article, whether in a doubtful element].

    An element is doubtful if a compound name says that it isn't part of the article.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []  # tags
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of each tag in ``open``
        self.left_out: list[int] = []  # places of the elements that are left out
        self.doubtful: list[int] = []
        self.links = 0
        self.blocks: list[list] = [[[], 0, False, False]]

    def _cut(self) -> None:
        if self.blocks[-1][0]:
            self.blocks.append([[], 0, False, False])

    def _end(self, tags: tuple[str, ...], fences: tuple[str, ...]) -> None:
        """End the innermost element of each of ``tags`` within the fences, with all that was left open inside."""
        found = [self.places[t][-1] for t in tags if self.places[t]]
        if not found:
            return
        fence = max((self.places[t][-1] for t in fences if self.places[t]), default=-1)
        first = min((k for k in found if k >= fence), default=len(self.open))
        while len(self.open) > first:
            self.places[self.open.pop()].pop()
        for places in (self.left_out, self.doubtful):
            while places and places[-1] >= first:
                places.pop()

    def handle_starttag(self, tag, attrs):
        if self.places["head"] and tag not in HEAD and not self.places["noscript"] and not self.places["template"]:
            self._end(("head",), ())
        if tag in ENDS:
            self._end(ENDS[tag], FENCES.get(tag, _CELL))
        if tag == "br":
            self.handle_data(" ")
        if tag == "a":
            self.links = 1
        if tag in INLINE and tag != "span" or tag in VOID:
            if tag == "hr":
                self._cut()
            return
        named = [v for k, v in attrs if v and k in ("class", "id", "role")] if attrs and tag not in ("html", "body") else ()
        names = [x for v in named for x in v.lower().split()]
        skip, doubt = tag in SKIPPED or any(x in SKIPPED_NAMES for x in names), any(map(compound_name, names))
        if tag in ARTICLE and not self.places["article"] and not any(self.places[t] for t in HIDDEN):
            # Only an article in another one, such as a reader's comment, can be left out.
            skip = doubt = False
            self.left_out.clear()
            self.doubtful.clear()
        if tag != "span":
            self._cut()
            self.links = 0
        if tag != "p" or skip or doubt:
            self.places[tag].append(len(self.open))
            if skip:
                self.left_out.append(len(self.open))
            elif doubt:
                self.doubtful.append(len(self.open))
            self.open.append(tag)

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = 0
        if tag not in INLINE:
            self._cut()
        # The end of a left-out part counts even if a table in it was never closed, so the text after it isn't lost.
        self._end((tag,), () if tag in SKIPPED else FENCES.get(tag, _CELL))

    def handle_data(self, data):
        if not self.left_out:
            block = self.blocks[-1]
            block[0].append(data)
            block[1] += len(data) * self.links
            block[2] = any(self.places[t] for t in ARTICLE)
            block[3] = bool(self.doubtful)


def compound_name(name: str) -> bool:
    """Whether a name's parts all speak of something beside the article: comment-list does, has-sidebar doesn't."""
    parts = _JOINT.split(name)
    return len(parts) > 1 and any(p in SKIPPED_NAMES for p in parts) and all(p in SKIPPED_NAMES or p in PLAIN_PARTS for p in parts)


Block = tuple[str, int, bool, bool]


def running(block: Block) -> bool:
    """Whether a block is long and holds few links."""
    return len(block[0]) >= LONG_BLOCK and block[1] <= MAX_LINK_SHARE * len(block[0])


def has_stop_words(text: str) -> bool:
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) >= MIN_STOP_SHARE * len(words)


def first_labels(blocks: list[Block]) -> list[bool | None]:
    """For each block: True for article text, False for other text, None if it isn't clear."""
    prose = [running(b) and has_stop_words(b[0]) for b in blocks]
    if not any(prose):  # no list has the page's language
        prose = list(map(running, blocks))
    return [True if good else False if b[1] > MAX_LINK_SHARE * len(b[0]) else None if len(b[0]) < LONG_BLOCK or b[2] else False
            for b, good in zip(blocks, prose)]


def larger_part(blocks: list[Block], field: int, wanted: bool) -> list[Block]:
    """The blocks whose ``field`` is ``wanted``, or all if the others hold more running text."""
    size = {wanted: 0, not wanted: 0}
    for b in blocks:
        size[b[field]] += len(b[0]) * running(b)
    chosen = [b for b in blocks if b[field] == wanted]
    return chosen if chosen and size[wanted] >= size[not wanted] else blocks


def inherited(labels: list[bool | None]) -> list[bool]:
    """Labels with each None replaced by the nearest decided one; True on ties and where none is decided."""
    before, last = [], None
    for k, x in enumerate(labels):
        last = (k, x) if x is not None else last
        before.append(last)
    after, last = [], None
    for k in range(len(labels) - 1, -1, -1):
        last = (k, labels[k]) if labels[k] is not None else last
        after.append(last)
    out = []
    for k, (a, b) in enumerate(zip(before, reversed(after))):
        near = [x for x in (a, b) if x is not None]
        least = min((abs(k - at) for at, _ in near), default=0)
        out.append(not near or any(x for at, x in near if abs(k - at) == least))
    return out


def main_text(html: str) -> str:
    """The article's blocks in page order, one on a line; white space in a block is one space."""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    blocks = [(_SPACE.sub(" ", "".join(parts)).strip(), *marks) for parts, *marks in parser.blocks]
    # A doubtful name may wrap the story, and an <article> may be a teaser beside it.
    blocks = larger_part(larger_part([b for b in blocks if b[0]], 3, False), 2, True)
    return "\n".join(b[0] for b, good in zip(blocks, inherited(first_labels(blocks))) if good)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page; '' where there is no article text."""
    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [main_text(t.decode("utf-8", "replace")) for t in text_bytes(batch["html"])]
            return pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(found, pa.string()),
                                               pa.array([len(t) for t in found], pa.int64())],
                                              ["page_id", "url", "text", "n_chars"])
        return work
    columns = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                           F.col("html").cast("string").alias("html"))
    return map_texts(columns, "page_id long, url string, text string, n_chars long", make)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(table(spark, tables, "pages"))
