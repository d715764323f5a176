"""Main-text extraction using per-host template inference, based on Arasu and Garcia-Molina (2003).

Tokens emitted by the same template fragment occur equally often on each page. Spark groups each host's tokens into
equivalence classes by this occurrence vector. The classes that are ordered and properly nested on a page form its
template, and the gaps between them are content slots. The article is the slot with the most page-specific prose
(non-link text) across the host's pages.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replycast.llm.html_pages import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    TextBlock,
    Element,
    ParsedPage,
)
from replycast.llm.texts import coalesce_empty, split_batches_by_bytes
from replycast.operators.joins import broadcast_if_small

HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# Minimum fraction of a host's pages containing a template token. Caps templates at 10x the mean tokens per page.
MIN_PAGE_FRACTION = 0.1
MIN_PAGES = 2
# Fixed text needs higher support than markup, and higher still within page content, where lines can repeat by chance.
MIN_PAGES_FOR_TEXT = 3
MIN_PAGES_WITHIN_CONTENT = 8
LAYOUT_NAMES = {"div", "table", "tr", "td"}
TOKEN_COLUMNS = (
    "host",
    "page",
    "token",
    "occurrences",
    "position",
    "is_markup",
    "role",
    "prose",
)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for every row, with text blocks separated by blank lines.

    Templates are inferred from ``pages`` unless provided. A page with no template, such as a host's only page or one
    with a null ``url``, is scored on its own prose lengths. Null or empty ``html`` yields an empty string, malformed
    markup is parsed on a best-effort basis, and duplicate rows yield the same text. Ties go to the first slot.
    """
    templates = infer_templates(pages) if templates is None else templates
    with_templates = _with_host(pages).join(
        broadcast_if_small(templates), "host", "left"
    )
    return with_templates.mapInArrow(
        _extract_text_batches, "page_id long, url string, text string"
    )


def infer_templates(pages: DataFrame) -> DataFrame:
    """Infer a JSON ``template`` per hashed ``host``: its large, frequent token classes, each in document order."""
    host_pages = _with_host(pages).filter(F.col("host").isNotNull())
    page_counts = host_pages.groupBy("host").agg(F.count("*").alias("pages"))
    keyed_pages = host_pages.select(
        "host", F.xxhash64("page_id", "url", "html").alias("page"), "html"
    )
    page_tokens = keyed_pages.mapInArrow(
        _tokenize_page_batches, ", ".join(f"{name} long" for name in TOKEN_COLUMNS)
    )
    # Fingerprint the occurrence vector with a sum of hashes, which allows map-side aggregation for hosts of any size.
    token_stats = page_tokens.groupBy("host", "token").agg(
        F.count("*").alias("support"),
        F.sum(F.hash("page", "occurrences")).alias("vector"),
        *[F.sum(name).alias(name) for name in ("occurrences", "position", "prose")],
        *[F.max(name).alias(name) for name in ("is_markup", "role")],
    )
    frequent_tokens = token_stats.filter(F.col("support") >= MIN_PAGES).join(
        broadcast_if_small(page_counts), "host"
    )
    members = F.sort_array(
        F.collect_list(F.struct("position", "token", "is_markup", "role", "prose"))
    )
    classes = (
        frequent_tokens.filter(F.col("support") >= MIN_PAGE_FRACTION * F.col("pages"))
        .groupBy("host", "support", "occurrences", "vector")
        .agg(members.alias("members"))
        # Require a markup token: repeated text without its own markup is a quotation or a duplicated article.
        .filter((F.size("members") > 1) & F.array_contains("members.is_markup", 1))
    )
    ranked = F.sort_array(
        F.collect_list(F.struct("support", F.size("members").alias("size"), "members")),
        asc=False,
    )
    return classes.groupBy("host").agg(F.to_json(ranked).alias("template"))


class TokenClassMember(NamedTuple):
    """A token's class ``rank`` and ``size``, its index in the class (``place``), and its mean prose length per page."""

    rank: int
    place: int
    size: int
    prose: float


class Template:
    """A host's equivalence classes, ranked by descending support and size, and their ``fixed_text`` tokens."""

    def __init__(self, template_json: str | None):
        self.members: dict[int, TokenClassMember] = {}
        prose_by_role = Counter()
        texts_by_role = defaultdict(list)
        for rank, token_class in enumerate(json.loads(template_json or "[]")):
            for index, member in enumerate(token_class["members"]):
                self.members[member["token"]] = TokenClassMember(
                    rank,
                    index,
                    token_class["size"],
                    member["prose"] / token_class["support"],
                )
                if member["is_markup"]:
                    prose_by_role[member["token"]] = member["prose"]
                elif token_class["support"] >= MIN_PAGES_FOR_TEXT:
                    texts_by_role[member["role"]].append(
                        member | {"support": token_class["support"]}
                    )

        repeated_chars = {
            role: sum(member["prose"] for member in texts)
            for role, texts in texts_by_role.items()
        }

        def is_fixed_text(member: dict) -> bool:
            """Check for template text. If much but not all of a role's text repeats, the pages are near-duplicates."""
            repeated_ratio = repeated_chars[member["role"]] / (
                prose_by_role[member["role"]] or 1
            )
            return (
                repeated_ratio >= 1
                or repeated_ratio <= 1 / 3
                and member["support"] >= MIN_PAGES_WITHIN_CONTENT
            )

        all_duplicates = sum(repeated_chars.values()) > 0.95 * prose_by_role[0]
        texts = [] if all_duplicates else chain.from_iterable(texts_by_role.values())
        self.fixed_text = {member["token"] for member in texts if is_fixed_text(member)}

    def main_text(self, page: ParsedPage) -> str:
        template_tokens = self.valid_tokens(page.tokens)
        fixed_tokens = template_tokens & self.fixed_text
        blocks = [block for block in page.blocks if block.token not in fixed_tokens]
        content_chars = page.prose_under(blocks)
        total_chars = page.prose_under(page.blocks)
        scores = {
            element: (
                self.members[element.role].prose
                - (total_chars[element] - content_chars[element])
                if element.role in template_tokens
                else content_chars[element]
            )
            for element in page.elements
        }
        return "\n\n".join(
            block.text
            for block in _drop_link_lists(
                _get_container_blocks(_find_main_container(page, scores), page, blocks)
            )
        )

    def valid_tokens(self, tokens: list[int]) -> set[int]:
        """Return the tokens whose classes appear in order on this page and nest with all higher-ranked classes."""
        page_members = [
            self.members[token] for token in tokens if token in self.members
        ]
        indices = defaultdict(list)
        for member in page_members:
            indices[member.rank, member.size].append(member.place)
        ranks = {
            rank
            for (rank, size), seen in indices.items()
            if seen == list(range(size)) * (len(seen) // size)
        }
        while (
            invalid_rank := _find_interleaved_class(
                [member for member in page_members if member.rank in ranks]
            )
        ) is not None:
            ranks.remove(invalid_rank)
        return {
            token
            for token in tokens
            if token in self.members and self.members[token].rank in ranks
        }


def _find_interleaved_class(members: list[TokenClassMember]) -> int | None:
    """Find the first two classes that interleave instead of nesting, if any, and return the lower-priority rank."""
    open_ranks = []
    for member in members:
        if member.place == 0:
            open_ranks.append(member.rank)
        if open_ranks[-1] != member.rank:
            return max(open_ranks[-1], member.rank)
        if member.place == member.size - 1:
            open_ranks.pop()
    return None


def _find_main_container(page: ParsedPage, scores: dict[Element, float]) -> Element:
    """Return the element that contains the page's main content.

    Start from the ``main`` or ``article`` element, unless it is only a teaser. Descend into the top-scoring child
    container while it dominates the text outside child containers, stopping if it is one of several similar siblings.
    """
    current = page.root
    for tag in ("main", "article"):
        candidate = max(
            (element for element in page.elements if element.tag == tag),
            key=scores.get,
            default=None,
        )
        if candidate and (
            scores[candidate] > scores[current] / 5
            or any(child.tag == "h1" for child in candidate.children)
        ):
            current = candidate
    while current.tag != "article" and (
        containers := [
            child for child in current.children if child.tag in CONTAINER_TAGS
        ]
    ):
        best = max(containers, key=scores.get)
        direct_text_score = scores[current] - sum(map(scores.get, containers))
        sibling_score = sum(
            scores[child]
            for child in containers
            if child.name == best.name and child is not best
        )
        is_layout_cell = (
            best.name in LAYOUT_NAMES
            and best.children
            and scores[best] >= 2 * sibling_score
        )
        if (
            scores[best] <= 3 * direct_text_score
            or sibling_score
            and not is_layout_cell
        ):
            break
        current = best
    return current


def _get_container_blocks(
    container: Element, page: ParsedPage, blocks: list[TextBlock]
) -> list[TextBlock]:
    """Return the blocks inside the container or any sibling ``h1`` title."""
    included = {
        container,
        *[
            child
            for child in (container.parent or container).children
            if child.tag == "h1"
        ],
    }
    for element in page.elements:
        if element.parent in included:
            included.add(element)
    return [block for block in blocks if block.element in included]


def _drop_link_lists(blocks: list[TextBlock]) -> list[TextBlock]:
    prose_chars, chars = Counter(), Counter()
    for block in blocks:
        prose_chars[block.element.role] += block.prose
        chars[block.element.role] += len(block.text)
    exempt_tags = {"p", *HEADING_TAGS}
    return [
        b
        for b in blocks
        if b.element.tag in exempt_tags
        or 3 * prose_chars[b.element.role] > chars[b.element.role]
    ]


def _with_host(pages: DataFrame) -> DataFrame:
    hostname = F.regexp_extract(F.lower("url"), HOST_PATTERN, 1)
    host = F.when(hostname != "", F.xxhash64(hostname)).alias("host")
    html = coalesce_empty("html").alias("html")
    return pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), html, host
    )


def _tokenize_page_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "html"):
        pages = zip(*batch.to_pydict().values(), strict=True)
        rows = [
            (host, key, *stats)
            for host, key, html in pages
            for stats in _iter_token_stats(ParsedPage(html))
        ]
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)],
            TOKEN_COLUMNS,
        )


def _iter_token_stats(page: ParsedPage) -> Iterator[tuple[int, ...]]:
    """Yield each token with its count, first position, markup flag, role (text tokens only) and prose length."""
    subtree_chars = page.prose_under(page.blocks)
    prose_chars = Counter()
    for block in page.blocks:
        prose_chars[block.token] += block.prose
    for element in page.elements:
        prose_chars[element.role] += subtree_chars[element]
    markup = {element.role for element in page.elements}
    roles = {block.token: block.element.role for block in page.blocks}
    first_positions = {
        token: position for position, token in reversed(list(enumerate(page.tokens)))
    }
    for token, count in Counter(page.tokens).items():
        yield token, count, first_positions[token], int(
            abs(token) in markup
        ), roles.get(token, 0), prose_chars[token]


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parse_template = lru_cache(1000)(Template)
    for batch in split_batches_by_bytes(batches, "html"):
        pairs = zip(
            batch["template"].to_pylist(), batch["html"].to_pylist(), strict=True
        )
        texts = pa.array(
            [
                parse_template(template).main_text(ParsedPage(html))
                for template, html in pairs
            ],
            pa.string(),
        )
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
        )
