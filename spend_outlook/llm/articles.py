"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by length and comma count, and its score propagates to its ancestor containers with decreasing
weight. A container's score is discounted by its link density. The top-scoring container is kept, along with any
siblings that appear to continue the article. Pages are processed independently, so there is no shuffle.

Class, id and role names such as "sidebar" are only hints and are often misleading, so a name never removes an element.
It raises the element's boilerplate likelihood (``doubt``), which down-weights its score. The element can still be, or
contain, the top candidate.
"""

import re
import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The fraction of a paragraph's score added to each ancestor container, nearest first.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)

# Score bonus for a container whose tag or attributes mark it as the article.
_ARTICLE_BONUS = 25

# The lead is the first prose block after the title. Its container's score is multiplied by the factor, and gets the
# bonus if it also contains the title. Prose is any non-heading block of at least this many characters.
_LEAD_FACTOR = 3
_TITLE_BONUS = 10
_PROSE_CHARS = 25

# The minimum score, and the minimum fraction of the top score, needed to keep a sibling container.
_SIBLING_POINTS, _SIBLING_SHARE = 10, 0.2

# Link density thresholds: prose is below the first, and a group of links above the second is a menu.
_PROSE_DENSITY, _MENU_DENSITY = 0.25, 0.6

# A comment thread has at least this many sibling posts, each with a body and a byline of at most this many characters.
_THREAD_POSTS, _BYLINE_CHARS = 3, 50


class BoilerplateLikelihood(IntEnum):
    """How likely an element is to be boilerplate rather than article content."""

    NONE = 0
    SLIGHT = 1
    STRONG = 2


# Score weights, indexed by boilerplate likelihood. A STRONG element's contribution is also capped, so that no
# number of comments outweighs a short article.
_TRUST, _MOST_DOUBTED_POINTS = (1, 0.3, 0.1), 3

# Tag categories: void elements, layout containers, inline formatting, headings, block-level elements and boilerplate.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_CONTAINER_TAGS = {
    "article",
    "body",
    "center",
    "div",
    "form",
    "html",
    "main",
    "section",
    "td",
}
_EMPHASIS_TAGS = {"b", "em", "font", "i", "small", "span", "strong", "u"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | set(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hgroup hr li "
        "menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select style svg template "
    "textarea title video".split()
)

# Block tags whose class, id or role may indicate their purpose. On other blocks and inline tags, these are only styling.
_CLASSIFIABLE_TAGS = (
    _BLOCK_TAGS
    - _HEADING_TAGS
    - {"body", "caption", "html", "pre", "tbody", "tfoot", "th", "thead", "tr"}
)

# The open blocks that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate boilerplate, either boilerplate or a topic, and a page header.
_BOILERPLATE_WORDS = set(
    "ad ads adsense advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disqus footer gdpr login menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo replies reply sidebar signup sponsor sponsored subscribe toolbar".split()
)
_AMBIGUOUS_WORDS = {
    "alert",
    "discussion",
    "foot",
    "related",
    "share",
    "sharing",
    "side",
    "social",
    "widget",
}
_HEADER_WORDS = {"header", "masthead", "topbar"}

# Name suffixes that mark a full article, and those that mark either a full article or its body.
_FULL_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_ARTICLE_WORDS = _FULL_ARTICLE_WORDS | {"content", "main"}

# Tokenizes names in any case style. Modifiers ("has-sidebar") and topics ("category-social") stay single tokens.
_WORD = re.compile(
    r"(?:category|has|no|tag|with)[-_][\w-]+|[A-Z]?[a-z]+|[A-Z]+(?![a-z])"
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page."""
    articles_df = extract_articles(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return articles_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def extract_articles(
    pages_df: DataFrame, html_col: str = "html", name: str = "text"
) -> DataFrame:
    """Add a column with each page's main text, excluding menus, headers, footers, sidebars, ads, forms and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. A null, empty or boilerplate-only page yields an empty string. There is no limit on page size or
    depth, and malformed markup is repaired. Ties go to the first container. Rows are processed independently,
    duplicates included, and an empty input returns no rows. An existing column called ``name`` is replaced; all other
    columns are preserved.
    """

    @F.arrow_udf("STRING")
    def extract(documents: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(document.as_py() or "") for document in documents),
            pa.string(),
        )

    return pages_df.withColumn(name, extract(F.make_valid_utf8(html_col)))


@dataclass(eq=False)
class Element:
    """An HTML element with text statistics for its subtree, which spans block indices ``first`` through ``last``."""

    tag: str
    parent: "Element | None" = None
    anchor: str = ""
    is_furniture: bool = False
    is_article: bool = False
    is_whole: bool = False
    doubt: BoilerplateLikelihood = BoilerplateLikelihood.NONE
    container: "Element | None" = None
    first: int = sys.maxsize
    last: int = -1
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    parts: int = 0

    def __post_init__(self) -> None:
        parent = self.parent
        self.is_box = self.tag in _CONTAINER_TAGS
        # A block inside a button or similar tag must not close the enclosing paragraph, and the button along with it.
        self.block = (
            self
            if self.tag in _BLOCK_TAGS or self.tag in _BOILERPLATE_TAGS
            else parent.block
        )
        self.in_article = bool(parent and (parent.in_article or parent.is_article))
        self.in_whole = bool(parent and (parent.in_whole or parent.is_whole))

    def holds(self, block_index: int) -> bool:
        return self.first <= block_index <= self.last

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def is_menu(self) -> bool:
        is_group = self.is_box or self.tag in ("ul", "ol")
        return is_group and self.links > 1 and self.link_density > _MENU_DENSITY

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors."""
        element = self
        while element:
            yield element
            element = element.parent

    def containers(self) -> Iterator["Element"]:
        """Yield the paragraph containers among this element and its ancestors, nearest first."""
        element = self.container
        while element:
            yield element
            element = element.parent and element.parent.container


# Scoring the tree


def extract_main_text(html: str) -> str:
    """Return the main text of one page."""
    page = Page(html)
    if not page.blocks:
        return ""
    scores = page.scores()
    top_candidate = max(scores, key=scores.get)
    # A long section or quotation can outscore its enclosing article.
    content_root = next(
        (ancestor for ancestor in top_candidate.lineage() if ancestor.tag == "article"),
        top_candidate,
    )
    while (
        content_root.parent
        and not content_root.is_article
        and content_root.parent.chars == content_root.chars
    ):
        content_root = content_root.parent
    if (
        content_root.is_menu
        and not content_root.is_article
        and not page.is_introduced(content_root)
    ):
        return ""

    selected = {content_root}
    candidate_lineage = set(top_candidate.lineage())
    for element in page.elements:
        if element.parent in selected:
            include = element in candidate_lineage or page.belongs(element)
        else:
            is_sibling = element.parent is content_root.parent
            include = (
                is_sibling
                and page.belongs(element)
                and page.continues(element, content_root, scores, scores[top_candidate])
            )
        if include:
            selected.add(element)
    return "\n".join(text for owner, text in page.blocks if owner in selected)


def score_block(text: str) -> float:
    """Score a text block by its length and comma count, penalizing short labels."""
    return min(len(text) / _PROSE_CHARS, 1) + text.count(",") + min(len(text) / 100, 3)


class Page:
    """A parsed page: its elements that contain text, parents first, and its text blocks as (owner, text) pairs."""

    def __init__(self, html: str) -> None:
        elements, blocks = _parse_page(html)
        self.elements = [element for element in elements if element.last >= 0]
        self.blocks = blocks
        self._headings = [
            index
            for index, (owner, _) in enumerate(blocks)
            if owner.tag in _HEADING_TAGS
        ]
        self._prose = [
            index
            for index, (owner, text) in enumerate(blocks)
            if len(text) >= _PROSE_CHARS
            and owner.tag not in _HEADING_TAGS
            and owner.link_density < _MENU_DENSITY
        ]
        self._title: int | None = None

    def scores(self) -> dict[Element, float]:
        """Return the score of every container that at least one block contributes to."""
        self._doubt_by_content()
        weights = self._trust()
        lead_index = self._find_title_and_lead(weights)
        if lead_index is not None and self._doubt_all_beside_whole(lead_index):
            weights = self._trust()

        raw_scores: dict[Element, float] = defaultdict(float)
        for owner, text in self.blocks:
            score = weights[owner] * score_block(text)
            for ancestor_weight, container in zip(
                _ANCESTOR_WEIGHTS, owner.containers(), strict=False
            ):
                raw_scores[container] += ancestor_weight * score
        if lead_index is not None:
            lead_container = self.blocks[lead_index][0].container
            raw_scores[lead_container] *= _LEAD_FACTOR
            raw_scores[lead_container] += (
                weights[lead_container]
                * _TITLE_BONUS
                * lead_container.holds(self._title)
            )
        return {
            element: (score + weights[element] * _ARTICLE_BONUS * element.is_article)
            * (1 - element.link_density)
            for element, score in raw_scores.items()
        }

    def belongs(self, element: Element) -> bool:
        """Return whether an element looks like article content, given its boilerplate likelihood."""
        if element.doubt is BoilerplateLikelihood.NONE:
            is_bare_links = element.is_box and element.container is not element
            return (
                not element.is_menu
                or self.is_introduced(element)
                or (element.in_whole and not is_bare_links)
            )
        is_label = element.tag == "div" and element.container is not element
        return (
            element.doubt is BoilerplateLikelihood.SLIGHT
            and element.link_density < _PROSE_DENSITY
            and not is_label
        )

    def is_introduced(self, links: Element) -> bool:
        """Return whether the links directly follow a subheading or a colon, as an article's references do."""
        owner, text = self.blocks[max(links.first - 1, 0)]
        return (
            links.first > 0
            and links.first - 1 != self._title
            and (owner.tag in _HEADING_TAGS or text.endswith(":"))
        )

    def continues(
        self,
        sibling: Element,
        content_root: Element,
        scores: dict[Element, float],
        top_score: float,
    ) -> bool:
        """Return whether a sibling of the content root contains the title, scores highly or is standalone prose."""
        if (
            self._title is not None
            and sibling.holds(self._title)
            and sibling.last < content_root.first
        ):
            if (
                sibling.first == sibling.last
                or self.blocks[content_root.first][0].tag not in _HEADING_TAGS
            ):
                return True
        if sibling in scores:
            return scores[sibling] >= max(_SIBLING_POINTS, _SIBLING_SHARE * top_score)
        return (
            content_root.tag not in ("article", "main")
            and not sibling.is_box
            and sibling.link_density < _PROSE_DENSITY
        )

    def _doubt_by_content(self) -> None:
        """Flag comment threads as boilerplate by structure. Unflag data cells and sections named after their heading."""
        posts = defaultdict(list)
        for element in self.elements[1:]:
            edge_blocks = self.blocks[element.first], self.blocks[element.last]
            if element.doubt and element.link_density < _PROSE_DENSITY:
                is_topic = edge_blocks[0][0].tag in _HEADING_TAGS and _is_topic_anchor(
                    element.anchor, edge_blocks[0][1]
                )
                if is_topic or (
                    element.tag == "td" and element.container is not element
                ):
                    element.doubt = BoilerplateLikelihood.NONE
            has_byline = any(
                len(text) <= _BYLINE_CHARS and owner.tag not in _HEADING_TAGS
                for owner, text in edge_blocks
            )
            if (
                has_byline
                and element.first < element.last
                and element.tag in ("article", "div", "li")
            ):
                posts[element.parent, element.tag].append(element)
        for (parent, _), thread in posts.items():
            # Inside an article, or before all other prose, this structure is more often a list of steps or dates.
            is_reply = (
                self._prose
                and self._prose[0] < parent.first
                and (parent.doubt or not parent.in_whole)
            )
            is_mostly_posts = 2 * sum(post.chars for post in thread) > parent.chars
            if (
                len(thread) >= _THREAD_POSTS
                and is_reply
                and is_mostly_posts
                and not parent.is_article
            ):
                parent.doubt = BoilerplateLikelihood.STRONG

    def _trust(self) -> dict[Element, float]:
        """Compute each element's score weight from its own boilerplate likelihood and that of its ancestors.

        An element with a title and most of the page's score is a layout wrapper, and is unflagged despite its name.
        """
        title_indices = self._possible_titles()
        root = self.elements[0]
        subtree_scores = defaultdict(float)
        local_weights = {}
        for owner, text in self.blocks:
            subtree_scores[owner] += score_block(text)

        def has_title(element: Element) -> bool:
            return bisect_left(title_indices, element.first) < bisect_left(
                title_indices, element.last + 1
            )

        for element in reversed(self.elements[1:]):
            cap = (
                _MOST_DOUBTED_POINTS
                if element.doubt is BoilerplateLikelihood.STRONG
                else subtree_scores[element]
            )
            local_weights[element] = (
                min(_TRUST[element.doubt], cap / subtree_scores[element])
                if subtree_scores[element]
                else 1
            )
            subtree_scores[element.parent] += subtree_scores[element] * (
                1 if element.doubt and has_title(element) else local_weights[element]
            )
        weights = {root: 1}
        for element in self.elements[1:]:
            if (
                element.doubt
                and has_title(element)
                and 2 * subtree_scores[element] > subtree_scores[root]
            ):
                element.doubt, local_weights[element] = BoilerplateLikelihood.NONE, 1
            weights[element] = weights[element.parent] * local_weights[element]
        return weights

    def _possible_titles(self) -> list[int]:
        """Return title candidates: h1 headings, else unflagged headings, else headings before any unflagged prose."""
        if h1_indices := [
            index for index in self._headings if self.blocks[index][0].tag == "h1"
        ]:
            return h1_indices
        flagged = set()
        for element in self.elements:
            if element.doubt or element.parent in flagged:
                flagged.add(element)
        prose_start = next(
            (index for index in self._prose if self.blocks[index][0] not in flagged),
            len(self.blocks),
        )
        unflagged_headings = [
            index for index in self._headings if self.blocks[index][0] not in flagged
        ]
        return unflagged_headings or [
            index for index in self._headings if index < prose_start
        ]

    def _find_title_and_lead(self, weights: dict[Element, float]) -> int | None:
        """Store the title's block index and return the lead's, preferring higher weights and then earlier blocks."""
        if not self._headings:
            return None
        owners = [owner for owner, _ in self.blocks]
        self._title = min(
            self._headings,
            key=lambda index: (-weights[owners[index]], owners[index].tag),
        )
        lead_candidates = [index for index in self._prose if index > self._title]
        return max(
            lead_candidates, key=lambda index: weights[owners[index]], default=None
        )

    def _doubt_all_beside_whole(self, lead_index: int) -> bool:
        """If a full-article element contains the only title and the lead, flag surrounding elements as boilerplate."""
        title = self.blocks[self._title][0]
        article = next(
            (ancestor for ancestor in title.lineage() if ancestor.is_whole), None
        )
        h1_indices = (
            index
            for index in self._headings
            if self.blocks[index][0].tag == title.tag == "h1"
        )
        if not (
            article
            and article.holds(lead_index)
            and all(map(article.holds, h1_indices))
        ):
            return False
        lineage = set(article.lineage())
        for element in self.elements:
            is_outside_article = (
                element.parent in lineage
                and element.parent is not article
                and element not in lineage
            )
            if is_outside_article and not element.is_article:
                element.doubt = BoilerplateLikelihood.STRONG
        return True


def _is_topic_anchor(anchor: str, heading: str) -> bool:
    """Return whether an id is just the slug of a non-boilerplate heading, such as "cookie-recipes"."""
    words = _split_words(anchor)
    return (
        bool(words)
        and words == _split_words(heading)
        and words[-1] not in _BOILERPLATE_WORDS | _AMBIGUOUS_WORDS
    )


# Building the tree


def _parse_page(html: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """Parse HTML into non-boilerplate elements, parents first, and their text blocks as (owner, text) pairs."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    root, *descendants = (
        element for element in builder.elements if not element.is_furniture
    )

    runs_by_block = defaultdict(list)
    for index, element, text, is_link in builder.runs:
        if not element.is_furniture:
            runs_by_block[index, element.block].append(text)
            element.chars += len(text.strip())
            element.link_chars += len(text.strip()) * is_link
    blocks = [
        (owner, text)
        for (_, owner), runs in runs_by_block.items()
        if (text := " ".join("".join(runs).split()))
    ]

    # A layout element is a container if it owns several text blocks or has a nested block element.
    for index, (owner, _) in enumerate(blocks):
        owner.parts, owner.first, owner.last = (
            owner.parts + 1,
            min(owner.first, index),
            index,
        )
    for element in reversed(descendants):
        element.parent.first = min(element.parent.first, element.first)
        element.parent.last = max(element.parent.last, element.last)
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.links += element.links
        element.parent.block.parts += 2 * (
            element.block is element and element.chars > 0
        )
    root.container = root
    for element in descendants:
        is_container = element.is_article or (element.is_box and element.parts > 1)
        element.container = element if is_container else element.parent.container
    return [root, *descendants], blocks


class _TreeBuilder(HTMLParser):
    """HTML parser that collects elements and text runs in document order, tagging each run with its block number."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("html")]
        self.runs: list[tuple[int, Element, str, bool]] = []
        self._current = self.elements[0]
        self._open = defaultdict(list)
        self._block_number, self._after_break = 0, False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            # A single <br> is whitespace; two in a row start a new block.
            self.handle_data(" ")
            self._block_number += self._after_break
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self._block_number += 1
            while (
                block := self._current.block
            ).tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(block)
        if tag not in _VOID_TAGS:
            self._current = Element(tag, self._current)
            _classify(self._current, dict(attrs))
            self.elements.append(self._current)
            self._open[tag].append(self._current)

    def handle_endtag(self, tag: str) -> None:
        self._block_number += tag in _BLOCK_TAGS
        # A misnested emphasis end tag must not close the blocks opened inside it.
        if self._open[tag] and (
            tag not in _EMPHASIS_TAGS
            or self._open[tag][-1].block is self._current.block
        ):
            self._close(self._open[tag][-1])

    def handle_data(self, data: str) -> None:
        self._after_break &= data.isspace()
        self.runs.append(
            (
                self._block_number,
                self._current,
                data,
                bool(self._open["a"] and self._open["a"][-1].links),
            )
        )

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._block_number += self._current.tag in _BLOCK_TAGS
            self._current = self._open[self._current.tag].pop().parent


def _classify(element: Element, attributes: dict[str, str | None]) -> None:
    """Set an element's article and boilerplate flags from its tag and attributes."""
    is_hidden = "hidden" in attributes or _INVISIBLE.search(
        attributes.get("style") or ""
    )
    element.is_furniture = bool(
        element.parent.is_furniture or element.tag in _BOILERPLATE_TAGS or is_hidden
    )
    element.links = int(element.tag == "a" and "href" in attributes)
    if element.tag not in _CLASSIFIABLE_TAGS:
        return

    element.anchor = attributes.get("id") or ""
    names = " ".join(
        attributes.get(attr) or "" for attr in ("class", "id", "role")
    ).split()
    roles = (
        {
            _infer_role(words)
            for words in map(_split_words, names)
            if not _boilerplate_likelihood(words, element)
        }
        if element.is_box
        else set()
    )
    element.is_whole = bool((roles | {element.tag}) & _FULL_ARTICLE_WORDS)
    element.is_article = bool((roles | {element.tag}) & _ARTICLE_WORDS)
    # When another name marks the element as the article, a name such as "comments-open" is only a modifier.
    relevant_names = [
        name
        for name in names
        if not roles & _ARTICLE_WORDS or name.lower() in _BOILERPLATE_WORDS
    ]
    element.doubt = max(
        _boilerplate_likelihood(_split_words(name), element)
        for name in [element.tag, *relevant_names]
    )


def _split_words(name: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(name)]


def _infer_role(words: list[str]) -> str | None:
    """Infer an element's role from the last word of a name: "blog-post" is a post, but "post-title" is not."""
    if len(words) > 1 and words[-1] in ("body", "text") and words[-2] in _ARTICLE_WORDS:
        return "content"
    return words[-1] if words else None


def _boilerplate_likelihood(
    words: list[str], element: Element
) -> BoilerplateLikelihood:
    """Return the boilerplate likelihood implied by one of an element's names."""
    is_article_header = element.in_article or not _FULL_ARTICLE_WORDS.isdisjoint(words)
    if (
        words == ["form"]
        or _BOILERPLATE_WORDS.intersection(words)
        or (_HEADER_WORDS & {*words} and not is_article_header)
    ):
        return BoilerplateLikelihood.STRONG
    return (
        BoilerplateLikelihood.SLIGHT
        if _AMBIGUOUS_WORDS.intersection(words)
        else BoilerplateLikelihood.NONE
    )
