"""The text blocks of a web page, with what their place in the page says."""

import re
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements that begin and end a block of text. Others run on within it.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section select "
    "summary table tbody td tfoot th thead title tr ul".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose contents are never text of the page.
HIDDEN = frozenset("head iframe noscript object script style svg template textarea title".split())
#: An opening tag that ends an open element of its own group.
CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",),
          "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
#: Elements that a forgotten end tag does not reach out of.
WALLS = frozenset("article aside body div footer form header main nav ol section table td th ul".split())

WORD = re.compile(r"[a-z]+")
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


class Element(NamedTuple):
    tag: str
    features: frozenset[str]
    hidden: bool
    label: str | None


class Block(NamedTuple):
    text: str
    features: frozenset[str]
    linked: int
    label: str | None


class BlockParser(HTMLParser):
    """Collects the blocks of a page. ``data-label`` attributes carry the
    labels of training pages."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", frozenset(), False, None)]
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.links = self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            top = next(e for e in reversed(self.open) if e.tag in BLOCKS or not e.tag)
            self.blocks.append(Block(text, top.features, self.linked, top.label))
        self.pieces.clear()
        self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            self._close(CLOSES.get(tag, ()))
        if tag == "body":
            self._close(("head",), through=True)
        if tag in VOID:
            # Others, such as a picture or a place where a word may break, stand within a line.
            self.pieces.append(" " * (tag in ("br", "hr")))
            return
        self.links += tag == "a"
        above, names, label = self.open[-1], {f"in {tag}"}, None
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                names.update(f"named {w}" for w in WORD.findall(CAMEL.sub(" ", value).lower()))
            elif name == "data-label":
                label = value
        self.open.append(Element(tag, above.features | names if tag in BLOCKS else above.features,
                                 above.hidden or tag in HIDDEN, label or above.label))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        self._close((tag,), through=tag in WALLS or tag in HIDDEN or tag == "html")

    def _close(self, tags: tuple[str, ...], through: bool = False) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                self.links -= sum(e.tag == "a" for e in self.open[depth:])
                del self.open[depth:]
                return
            if self.open[depth].tag in WALLS and not through:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.pieces.append(data)
            if self.links > 0:
                self.linked += len(data)


def blocks_of(html: str | None) -> list[Block]:
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks
