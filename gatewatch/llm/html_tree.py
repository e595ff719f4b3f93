"""A lenient HTML tree builder based on the standard library's HTML tokenizer."""

import re
from collections import defaultdict
from html.parser import HTMLParser

# Element categories, following the HTML standard.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = set("article body center div form main section td".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | set(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer"
        " header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)

# Start tag -> (open tags it implicitly closes, scope tags that prevent this if opened in between).
IMPLIED_END_TAGS = {
    "a": ({"a"}, set()),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Character references far outside the Unicode range, which may exceed Python's int parsing limit.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Node:
    """An element or text node. Nodes are numbered in document order, starting with the body at 0.

    A node's subtree spans the numbers in ``range(number, stop)``.
    """

    def __init__(
        self, number: int, parent: int, tag: str, attributes: dict, text: str
    ) -> None:
        self.number = number
        self.stop = number + 1
        self.parent = parent
        self.tag = tag
        self.attributes = attributes
        self.text = text


def parse_html(html: str) -> list[Node]:
    """Parse a page into a list of nodes, inferring missing end tags and ignoring unmatched ones."""
    builder = _TreeBuilder()
    # The appended tag flushes trailing text. Closing the parser would emit truncated markup as text.
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html) + "<wbr>")
    builder.end_from(0)
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(0, 0, "body", {}, "")]
        self._open = self.nodes[:]
        self._depths: dict[str, list[int]] = defaultdict(list, body=[0])

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS and (depth := self._innermost(["p"])):
            self.end_from(depth)
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self.end_from(close_depth)
        node = self._add(tag, dict(attrs), "")
        if tag not in VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(node)

    def handle_endtag(self, tag: str) -> None:
        if depth := self._innermost(HEADING_TAGS if tag in HEADING_TAGS else [tag]):
            self.end_from(depth)
        elif tag == "p":
            self._add(tag, {}, "")

    def handle_data(self, data: str) -> None:
        self._add("", {}, data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment ending at ``>``, as browsers do. The base class may raise."""
        return self.parse_bogus_comment(start, report)

    def end_from(self, depth: int) -> None:
        while len(self._open) > depth:
            node = self._open.pop()
            node.stop = len(self.nodes)
            self._depths[node.tag].pop()

    def _add(self, tag: str, attributes: dict, text: str) -> Node:
        self.nodes.append(
            Node(len(self.nodes), self._open[-1].number, tag, attributes, text)
        )
        return self.nodes[-1]

    def _innermost(self, tags) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )
