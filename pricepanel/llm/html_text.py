"""Main-text extraction by tag-path ratios (after Wu, Li, Hu and Wu, "Web news extraction via path ratios", 2013).

Article blocks share a few root-to-leaf tag paths with long, punctuated text, while menus and notices use other
paths. Text length and punctuation counts are aggregated per path and combined into a score. Scores are smoothed
over the path tree so that headings, lists and short paragraphs inherit from nearby prose, and a threshold then
selects the content paths. Tags and names (classes, ids and roles) only weight the scores and never act as hard
filters. Pages are processed independently, so there is no shuffle.
"""

import math
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from pricepanel.llm.columns import make_batched_udf, utf8
from pricepanel.llm.html_blocks import (
    ADVERT_WORDS,
    HEADING_TAGS,
    TEXT_TAGS,
    Block,
    Element,
    name_words,
    parse_blocks,
)

# Sentence punctuation of Latin, CJK, Arabic and Indic scripts.
PUNCTUATION = ".,;:!?。，、；：！？،؟।"
# Weights for text inside HTML tags that usually contain boilerplate.
TAG_WEIGHTS = dict.fromkeys(("aside", "dialog", "footer", "menu", "nav"), 0.001) | {
    "header": 0.01,
    "form": 0.1,
}
# Words in classes, ids and roles that indicate boilerplate. AMBIGUOUS_WORDS are a weaker signal.
COMMENT_WORDS = frozenset("comment commentlist comments".split())
BOILERPLATE_WORDS = (
    ADVERT_WORDS
    | COMMENT_WORDS
    | frozenset(
        "banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright dialog disclaimer footer "
        "gdpr header masthead menu modal nav navbar navigation newsletter pager pagination popup sidebar signup subscribe "
        "toolbar topbar widget".split()
    )
)
AMBIGUOUS_WORDS = frozenset(
    "alert discussion foot notice recommended related replies reply respond responses share sharing side social".split()
)
# Words indicating that a name does not describe the element itself, as in "has-sidebar" or "tag-social".
MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Words that identify parts of an article.
ARTICLE_PART_WORDS = frozenset(
    "abstract body caption content intro lead lede paragraph quote section summary text".split()
)

# Weight for text under a name made up entirely of boilerplate words.
BOILERPLATE_WEIGHT = 0.005
# Boost inside the smallest element containing both the title and body text, and maximum boost inside an article.
TITLED_WEIGHT = 4
ARTICLE_WEIGHT = 16
# How strongly each tag indicates main content.
CONTENT_TAG_PRIORITY = {"main": 1, "article": 2}
# Fraction of a score retained when it propagates through a layout element to a neighbouring path.
DECAY = 0.3


@dataclass(eq=False, slots=True)
class TagPath:
    """A tag path and its text statistics. ``weight`` is the product of its own and its ancestors' ``step_weight``."""

    parent: "TagPath | None"
    tag: str
    claim: int = 0
    step_weight: float = 1.0
    weight: float = 1.0
    is_part: bool = False
    has_children: bool = False
    holders: set[Element | None] = field(default_factory=set)
    blocks: int = 0
    chars: int = 0
    linked_chars: int = 0
    marks: int = 0

    def fused_ratios(self) -> float:
        """Return the geometric mean of non-link text length and punctuation count, each in total and per block.

        Paths whose blocks are spread across many parent elements, such as comments and teasers, are penalized.
        """
        normalizer = max(self.blocks * len(self.holders) ** 0.5, 1)
        return ((self.chars - self.linked_chars) * (self.marks + 1) / normalizer) ** 0.5

    def permeability(self, upwards: bool) -> float:
        """Return the fraction of a score that propagates between this path and its parent."""
        is_layout = (
            self.has_children
            if self.tag == "td"
            else self.tag not in TEXT_TAGS | {"section"}
        )
        acts_as_paragraphs = (
            upwards and not self.has_children and self.blocks > len(self.holders)
        )
        factor = (
            DECAY if is_layout and not acts_as_paragraphs and not self.is_part else 1.0
        )
        return factor if upwards else factor * self.step_weight


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add a ``text`` column with the article extracted from ``html``, one line per block in document order.

    A path counts as content if its smoothed score is at least ``threshold`` times the page's highest score.
    Character references are decoded, and whitespace within a block, including line breaks, collapses to one space.

    Null html and pages without content produce an empty string. Each row is parsed independently and in full,
    regardless of length, nesting depth or malformed markup. An existing ``text`` column is overwritten and all
    other columns pass through. Empty input produces empty output.
    """
    extract_udf = make_batched_udf(
        lambda data: extract_page_text(data.decode(errors="replace"), threshold),
        "string",
    )
    return pages.withColumn("text", extract_udf(utf8("html")))


def extract_page_text(html: str, threshold: float = 0.5) -> str:
    elements, blocks = parse_blocks(html)
    path_by_element = build_tag_paths(elements, blocks)
    scores = score_paths(list(dict.fromkeys(path_by_element.values())))
    content_paths = [
        path for path in scores if path.blocks and scores[path] >= threshold
    ]
    min_weight = threshold * max((path.weight for path in content_paths), default=0)
    lines, precedes_content = [], False
    for block in reversed(blocks):
        path = path_by_element[block.element]
        # Keep a heading with the content that follows it, even if boilerplate separates them.
        if (selected := scores[path] >= threshold) or path.weight >= min_weight:
            selected = selected or (
                precedes_content and path.tag in HEADING_TAGS and not block.linked_chars
            )
            precedes_content = selected and path.tag != "h1"
            lines += [block.text] * selected
    return "\n".join(reversed(lines))


def build_tag_paths(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, TagPath]:
    """Map each element to its tag path and aggregate block statistics per path.

    Path steps are keyed by tag, names and whether they contain paragraphs, to distinguish unnamed cells and containers.
    """
    paragraph_parents = {element.parent for element in elements if element.tag == "p"}
    headings = {
        block.element.parent: block.text
        for block in reversed(blocks)
        if block.element.tag in HEADING_TAGS
    }
    prose_elements = {
        block.element for block in blocks if block.element.tag not in TEXT_TAGS - {"p"}
    }
    for element in reversed(elements):
        if element in prose_elements and element.tag not in TEXT_TAGS - {"p"}:
            prose_elements.add(element.parent)

    path_by_element = {elements[0]: TagPath(None, elements[0].tag)}
    path_by_key = {}
    for element in elements[1:]:
        parent = path_by_element[element.parent]
        tag = element.tag
        names = element.names
        # An id that only repeats its heading is a link anchor and does not indicate the element's role.
        if (
            element.id_words - name_words(headings.get(element, ""))
            or element.id_words & COMMENT_WORDS
        ):
            names |= {element.id_words}
        if (
            key := (
                parent,
                tag,
                names,
                element in paragraph_parents,
                element in prose_elements,
            )
        ) not in path_by_key:
            weight = _step_weight(tag, names, parent)
            is_part = _is_article_part(tag, names, parent, element in prose_elements)
            priority = max(parent.claim, CONTENT_TAG_PRIORITY.get(tag, 0))
            path_by_key[key] = TagPath(
                parent, tag, priority, weight, parent.weight * weight, is_part
            )
        path_by_element[element], parent.has_children = path_by_key[key], True
    for block in blocks:
        path = path_by_element[block.element]
        path.holders.add(block.element.parent)
        path.blocks += 1
        path.chars += len(block.text)
        path.linked_chars += block.linked_chars
        path.marks += sum(map(block.text.count, PUNCTUATION))
    return path_by_element


def _step_weight(tag: str, names: frozenset[frozenset[str]], parent: TagPath) -> float:
    """Down-weight boilerplate tags and names. Headers inside an article are exempt because they contain its title."""
    exempt = {"header"} if parent.claim else set()

    def boilerplate_ratio(words):
        ambiguous_score = 0 if tag == "section" else len(words & AMBIGUOUS_WORDS) / 2
        return (
            0
            if words & MODIFIER_WORDS
            else (len(words & BOILERPLATE_WORDS - exempt) + ambiguous_score)
            / len(words)
        )

    max_ratio = (
        0 if tag in HEADING_TAGS else max(map(boilerplate_ratio, names), default=0)
    )
    return min(
        1.0 if tag in exempt else TAG_WEIGHTS.get(tag, 1.0),
        BOILERPLATE_WEIGHT**max_ratio,
    )


def _is_article_part(
    tag: str, names: frozenset[frozenset[str]], parent: TagPath, has_prose: bool
) -> bool:
    """Return whether an element is a structural part of an article (e.g. a header or table wrapper), not an inset."""
    has_part_name = tag == "header" or any(
        words & (ARTICLE_PART_WORDS | {"header"}) for words in names
    )
    return parent.claim == CONTENT_TAG_PRIORITY["article"] and (
        has_part_name or not has_prose
    )


def _find_titled_paths(paths: list[TagPath]) -> set[TagPath]:
    """Return paths in the smallest subtrees with the top-weighted h1 and more non-link body text than title text."""
    max_h1_weight = max(
        (path.weight for path in paths if path.tag == "h1" and path.blocks),
        default=math.inf,
    )
    title_chars, prose_chars = Counter(), Counter()
    for path in paths:
        if path.weight >= max_h1_weight:
            (title_chars if path.tag == "h1" else prose_chars)[path] = (
                path.chars - path.linked_chars
            )
    titled_paths = set()
    for path in reversed(paths):
        if 0 < title_chars[path] < prose_chars[path]:
            titled_paths.add(path)
        else:
            title_chars[path.parent] += title_chars[path]
        prose_chars[path.parent] += prose_chars[path]
    for path in paths:
        if path.parent in titled_paths:
            titled_paths.add(path)
    return titled_paths


def score_paths(paths: list[TagPath]) -> dict[TagPath, float]:
    """Return path scores, smoothed over the tree and normalized by the maximum. ``paths`` must list parents first."""
    weighted_chars = {
        path: path.weight * (path.chars - path.linked_chars) for path in paths
    }
    total = sum(weighted_chars.values()) or 1
    titled_paths = _find_titled_paths(paths)
    # Scale the <main>/<article> boost by its share of the page's text, so a teaser cannot outscore the main story.
    text_shares = [
        sum(weighted_chars[path] for path in paths if path.claim >= priority) / total
        for priority in CONTENT_TAG_PRIORITY.values()
    ]
    boosts = [
        math.prod(
            1 + (ARTICLE_WEIGHT**0.5 - 1) * share**2 for share in text_shares[:priority]
        )
        for priority in range(3)
    ]
    base_scores = {
        path: path.fused_ratios()
        * path.weight
        * boosts[path.claim]
        * (TITLED_WEIGHT if path in titled_paths else 1)
        for path in paths
    }
    # Floor the maximum at 1, the score of a single letter, so a boilerplate-only page yields no content.
    scores = dict(base_scores)
    max_score = max(*base_scores.values(), 1.0)
    for path in reversed(paths[1:]):
        scores[path.parent] = max(
            scores[path.parent], scores[path] * path.permeability(upwards=True)
        )
    for path in paths[1:]:
        scores[path] = max(
            scores[path], scores[path.parent] * path.permeability(upwards=False)
        )
    for path in paths:
        # A standalone article container adds its base score to the propagated one, which keeps leads but not slogans.
        bonus = (
            base_scores[path]
            if path.claim == CONTENT_TAG_PRIORITY["article"] and len(path.holders) == 1
            else 0
        )
        # High link density indicates navigation, even inside an article. Linked headings are exempt.
        link_density = (
            0 if path.tag in HEADING_TAGS else path.linked_chars / max(path.chars, 1)
        )
        scores[path] = (
            (scores[path] + bonus * (scores[path] > bonus))
            * (1 - link_density**3)
            / max_score
        )
    return scores
