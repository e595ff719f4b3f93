"""Main content extraction from web pages using composite text density (Sun, Song and Liao 2011).

Articles have many characters per tag and few links; menus are the opposite. Each node gets a
density score that captures this, and a *density sum* over its children. The container with the
highest sum is the top candidate for the article. The minimum density on the path from the body to
that container is the threshold that other parts of the page must reach to count as content.

Density cannot distinguish a long notice or reader comment from an article paragraph, so elements
that the markup identifies as boilerplate are excluded before scoring.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from gatewatch.llm.arrays import split_batches_by_bytes
from gatewatch.llm.columns import sanitize_text
from gatewatch.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Node,
    parse_html,
)

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = set(
    "aside audio button canvas datalist dialog footer iframe menu nav noframes noscript object"
    " script select style svg template textarea title video".split()
)
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation"
    " search".split()
)
BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies copyright footer gdpr masthead menu modal nav navbar navigation newsletter"
    " notice pagination popup promo related replies reply share sharing sidebar signup social"
    " sponsor sponsored subscribe topbar".split()
)
# A header whose class or id contains one of these belongs to the article, not the page.
ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}
# A class containing one of these describes the element's state or topic, e.g. ``has-sidebar``.
MODIFIER_KEYWORDS = {"category", "has", "no", "tag", "with", "without"}

# Additional content must reach at least this fraction of the top candidate's density sum.
MIN_CONTENT_SHARE = 0.3

# Multiplier applied to a density sum for each markup hint that the node holds the article:
# being inside ``main``, being inside ``article``, and containing or being next to the page title.
MARKUP_HINT_WEIGHT = 4

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` extracted from ``html``, and its ``n_chars``.

    Blocks are separated by a newline, and whitespace within them is collapsed to single spaces.
    Null or empty HTML and pages without an article produce an empty string. Malformed markup is
    parsed on a best-effort basis, with no limit on length or depth. Each input row produces one
    output row, regardless of its ID, without a shuffle. Other columns are dropped.
    """

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "html"):
            texts = pa.array(map(main_text, batch["html"].to_pylist()), pa.string())
            yield batch.drop_columns("html").append_column("text", texts)

    return (
        pages_df.select(col("page_id").cast("long"), "url", sanitize_text("html"))
        .mapInArrow(extract_batches, "page_id long, url string, text string")
        .withColumn("n_chars", length("text").cast("long"))
    )


def main_text(html: str) -> str:
    """Extract the article text of one page. Ties between containers go to the first one."""
    page = _PageStats(parse_html(html))
    blocks = (block for root in page.article() for block in page.blocks(root))
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def composite_density(
    num_chars: int,
    num_tags: int,
    num_link_chars: int,
    num_links: int,
    page_link_density: float,
) -> float:
    """Return characters per tag, scaled by a log factor that penalises link-heavy nodes."""
    if not num_chars:
        return 0.0
    num_tags = max(num_tags, 1)
    weighted_link_chars = (
        num_chars / max(num_chars - num_link_chars, 1) * num_link_chars
    )
    # Count at least one link character to keep the log base above 1 on pages without links.
    base = math.log(
        max(weighted_link_chars + page_link_density * num_chars, 1) + math.e
    )
    inverse_link_ratio = (
        num_chars / max(num_link_chars, 1) * num_tags / max(num_links, 1)
    )
    return num_chars / num_tags * math.log(inverse_link_ratio, base)


class _PageStats:
    """A page's candidate content nodes, with counts and densities indexed by node number."""

    def __init__(self, nodes: list[Node]) -> None:
        self.nodes = nodes
        self.characters = [len(node.text.strip()) for node in nodes]
        self.left_out = _find_boilerplate_nodes(nodes, self.characters)
        self.shown = list(self.walk(nodes[0]))
        self.titled = {node.parent for node in self.shown if node.tag == "h1"} - {0}
        self.tags, self.link_characters, self.links = (
            [0] * len(nodes) for _ in range(3)
        )

        link_stop = 0
        for node in self.shown:
            if node.tag == "a" and "href" in node.attributes:
                self.links[node.number], link_stop = 1, node.stop
            elif node.number < link_stop:
                self.link_characters[node.number] = self.characters[node.number]
            self.tags[node.number] = int(bool(node.tag))
        counts = (self.characters, self.tags, self.link_characters, self.links)
        for node in self.shown[:0:-1]:
            for count in counts:
                count[node.parent] += count[node.number]

        link_density = self.link_characters[0] / max(self.characters[0], 1)
        self.density = [
            composite_density(*node_counts, link_density)
            for node_counts in zip(*counts)
        ]
        self.density_sum = [0.0] * len(nodes)
        for node in self.shown[1:]:
            self.density_sum[node.parent] += self.density[node.number]

    def walk(self, root: Node) -> Iterator[Node]:
        """Traverse the subtree in document order, skipping boilerplate."""
        index = root.number
        while index < root.stop:
            node = self.nodes[index]
            if index in self.left_out:
                index = node.stop
            else:
                index += 1
                yield node

    def article(self) -> Iterator[Node]:
        """Yield the roots of the subtrees that make up the article, in document order."""
        path = [self._heart()]
        while path[-1].number:
            path.append(self.nodes[path[-1].parent])
        threshold = min(self.density[node.number] for node in path)
        min_density_sum = MIN_CONTENT_SHARE * self.density_sum[path[0].number]

        # An ``article`` or ``main`` element that encloses the top candidate bounds the content.
        if article_node := next((node for node in path if node.tag == "article"), None):
            yield article_node
            return
        scope = next((node for node in path if node.tag == "main"), path[-1])
        top_candidate = path[0]
        ancestors = {node.number for node in path[1:]}
        skip_until = 0
        paragraph_counts = Counter(
            node.parent for node in self.shown if node.tag == "p"
        )
        for node in self.walk(scope):
            if node.number < skip_until or node.number in ancestors:
                continue
            skip_until = node.stop
            is_extra_content = (
                self.density[node.number] >= threshold
                and self.density_sum[node.number] >= min_density_sum
                and paragraph_counts[node.number] > 1
            )
            if (
                node is top_candidate
                or is_extra_content
                or self._accompanies(node, top_candidate)
            ):
                yield node

    def _accompanies(self, node: Node, top_candidate: Node) -> bool:
        """Return whether a node is a sibling title, text block or section of the top candidate."""
        if node.parent != top_candidate.parent:
            return False
        if not top_candidate.parent:
            return node.tag in HEADING_TAGS and node.number < top_candidate.number
        if node.tag not in CONTAINER_TAGS:
            return node.tag in BLOCK_TAGS
        if node.number in self.titled:
            return (
                top_candidate.number not in self.titled and not self.links[node.number]
            )
        css_class = top_candidate.attributes.get("class")
        if node.tag != top_candidate.tag or node.attributes.get("class") != css_class:
            return False
        is_leaf_container = (
            sum(inner.tag in CONTAINER_TAGS for inner in self.walk(node)) == 1
        )
        return (
            bool(css_class)
            or node.tag == "section"
            or is_leaf_container
            and node.parent in self.titled
        )

    def _heart(self) -> Node:
        """Return the top candidate: the container with the highest weighted density sum."""
        enclosing_tags: dict[int, set[str]] = {0: set()}
        for node in self.shown:
            enclosing_tags[node.number] = enclosing_tags[node.parent] | {node.tag} & {
                "article",
                "main",
            }

        def weighted_sum(node: Node) -> float:
            num_hints = len(enclosing_tags[node.number]) + bool(
                self.titled & {node.number, node.parent}
            )
            return self.density_sum[node.number] * MARKUP_HINT_WEIGHT**num_hints

        return max(
            (node for node in self.shown if node.tag in CONTAINER_TAGS),
            key=weighted_sum,
        )

    def blocks(self, root: Node) -> Iterator[str]:
        """Yield the raw text between block boundaries, skipping link-only lists."""
        fragments = []
        block_ends = [math.inf]
        skip_until = 0
        for node in self.nodes[root.number : root.stop]:
            if node.number < skip_until:
                continue
            if (
                node.tag in BLOCK_TAGS
                or node.tag == "br"
                or node.number >= block_ends[-1]
            ):
                yield "".join(fragments)
                fragments = []
            while node.number >= block_ends[-1]:
                block_ends.pop()
            if node.tag in BLOCK_TAGS:
                block_ends.append(node.stop)
            if (
                node.number in self.left_out
                or node.tag in BLOCK_TAGS
                and self._is_menu(node)
            ):
                skip_until = node.stop
            fragments.append(node.text)
        yield "".join(fragments)

    def _is_menu(self, node: Node) -> bool:
        """Return whether a node consists of several links with at most separators between them."""
        num_links = self.links[node.number]
        non_link_chars = (
            self.characters[node.number] - self.link_characters[node.number]
        )
        return node.tag != "p" and num_links >= 3 and non_link_chars <= num_links


def _find_boilerplate_nodes(nodes: list[Node], char_counts: list[int]) -> set[int]:
    """Return the node numbers of elements that are hidden or marked as boilerplate."""
    chars_before, titles_before, mains_before = (
        [0, *accumulate(values)]
        for values in (
            char_counts,
            (n.tag == "h1" for n in nodes),
            (n.tag == "main" for n in nodes),
        )
    )
    invisible_chars = sum(
        char_counts[n.number]
        for n in nodes
        if nodes[n.parent].tag in ("script", "style")
    )

    def is_page_wrapper(node: Node) -> bool:
        """Detect page-level wrappers, such as a form or a layout element named after a sidebar."""
        num_chars, num_titles, num_mains = (
            prefix_sums[node.stop] - prefix_sums[node.number]
            for prefix_sums in (chars_before, titles_before, mains_before)
        )
        return bool(
            num_mains
            or num_titles
            and 2 * num_chars > chars_before[-1] - invisible_chars
        )

    boilerplate, article_stop, code_stop = set(), 0, 0
    for node in nodes:
        if node.tag in ("article", "main"):
            article_stop = max(article_stop, node.stop)
        elif node.tag in ("pre", "code"):
            code_stop = max(code_stop, node.stop)
        # Ignore class and id on headings and code, where they reflect heading text or syntax.
        check_names = (
            node.attributes
            and node.tag not in HEADING_TAGS
            and node.number >= code_stop
        )
        tokens = _extract_name_tokens(node) if check_names else set()
        in_article = node.number < article_stop or tokens & ARTICLE_KEYWORDS
        is_page_header = not in_article and (node.tag == "header" or "header" in tokens)
        has_boilerplate_hint = (
            is_page_header or node.tag == "form" or tokens & BOILERPLATE_KEYWORDS
        )
        if (
            node.tag in BOILERPLATE_TAGS
            or _is_hidden(node)
            or has_boilerplate_hint
            and not is_page_wrapper(node)
        ):
            boilerplate.add(node.number)
    return boilerplate


def _extract_name_tokens(node: Node) -> set[str]:
    names = f"{node.attributes.get('class') or ''} {node.attributes.get('id') or ''}".split()
    token_sets = [
        {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)} for name in names
    ]
    return set().union(
        *(tokens for tokens in token_sets if not tokens & MODIFIER_KEYWORDS)
    )


def _is_hidden(node: Node) -> bool:
    attributes = node.attributes
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in BOILERPLATE_ROLES
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
