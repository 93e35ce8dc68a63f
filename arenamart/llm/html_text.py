"""Main text extraction from web pages using wrapper induction.

Each page is aligned with its host's wrapper, whose slot statistics are computed over all non-duplicate pages. Constant
text is treated as template and removed. Ads, teasers and comments also vary between pages, so a variable slot is kept
only if it is in the main region, is not marked up as boilerplate and does not consist mostly of links.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from arenamart.llm.dom import Node, parse
from arenamart.llm.tables import text_or_empty
from arenamart.llm.workers import Columns, map_text_batches, prepare_workers
from arenamart.llm.wrapper import (
    SITE_SCOPE,
    AlignedPage,
    Slot,
    digest,
    from_outline,
    induce_wrapper,
    is_constant,
    is_main,
    layout_of,
    build_seed_tree,
    to_outline,
)
from arenamart.operators.joins import null_safe_join
from arenamart.scratch import Materializer, materialize, workspace

# Maximum pages used to seed a host's slot tree, one per most frequent layout. Slot statistics still cover all layouts.
MAX_SAMPLE_PAGES = 24

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]+)"
_MENU_LINK_DENSITY_THRESHOLD = 0.7

# A page sharing this fraction of its text with earlier pages is a duplicate: it has no new article, so it cannot help
# identify the template.
_DUPLICATE_OVERLAP_THRESHOLD = 0.7

_WRAPPER_COLUMNS = "tree", "template", "main"
_SLOT_KEY = ["host", "scope", "slot"]


def extract_main_text(
    pages: DataFrame, example_pages: int = MAX_SAMPLE_PAGES
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` (one block per line) for each row of `page_id`, `url` and `html`.

    Null or empty HTML yields empty text. A page with no host, or the only page of its host, is extracted using only its
    own markup. Duplicate pages do not cause their article to be treated as template. Null and duplicate ids are
    passed through.
    """
    host = lower(regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1)).alias("host")
    pages_with_host = pages.select(
        "page_id", "url", host, text_or_empty("html").cast("binary").alias("text")
    )
    with workspace(pages.sparkSession, "html") as store:
        wrappers = materialize(
            _induce_wrappers(
                _deduplicate_outlines(pages_with_host, store), example_pages, store
            ),
            "wrappers",
        )

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = map(main_text, _decode_pages(batch["text"]), _iter_wrappers(batch))
        return batch["page_id"], batch["url"], list(texts)

    schema = pages_with_host.select("page_id", "url", col("text").cast("string")).schema
    return map_text_batches(
        pages_with_host.join(wrappers, "host", "left"), extract_batch, schema
    )


def induce_site_wrapper(pages: Iterable[str]) -> Slot:
    """Induce a wrapper from the HTML of one or more pages of a site."""
    pages_by_layout = defaultdict(list)
    seen_blocks = set()
    for page in map(_parse_without_boilerplate, pages):
        block_lengths = _get_article_block_lengths(page)
        if sum(
            block_lengths[block] for block in seen_blocks.intersection(block_lengths)
        ) < _DUPLICATE_OVERLAP_THRESHOLD * sum(block_lengths.values()):
            pages_by_layout[layout_of(page)].append(page)
        seen_blocks.update(block_lengths)
    groups = sorted(pages_by_layout.values(), key=len, reverse=True)
    return induce_wrapper(
        [page for group in groups for page in group],
        [group[0] for group in groups[:MAX_SAMPLE_PAGES]],
    )


def main_text(html: str, wrapper: Slot | None = None) -> str:
    """Return the non-template text of a page's main region, prefixed with the headline that precedes the region."""
    page = _parse_without_boilerplate(html)
    aligned_page = AlignedPage(page, wrapper or build_seed_tree([]))
    region = aligned_page.main_region()
    return "\n".join(
        block
        for node in (*_find_preceding_headline(region, page), region)
        for block in _iter_content_blocks(node, aligned_page)
    )


def _deduplicate_outlines(pages_with_host: DataFrame, store: Materializer) -> DataFrame:
    """Return each page's `host`, `layout` and outline (as `text`), dropping duplicates of earlier pages.

    Pages are ordered by `ticket`, the hash of their outline.
    """

    def build_outlines(batch: pa.RecordBatch) -> Columns:
        pages = list(map(_parse_without_boilerplate, _decode_pages(batch["text"])))
        blocks = [list(_get_article_block_lengths(page).items()) for page in pages]
        char_counts = [
            sum(length for _, length in page_blocks) for page_blocks in blocks
        ]
        return (
            batch["host"],
            list(map(layout_of, pages)),
            list(map(to_outline, pages)),
            blocks,
            char_counts,
        )

    schema = "host string, layout long, text string, blocks array<struct<block: long, chars: long>>, chars long"
    outlines = map_text_batches(
        pages_with_host.filter(col("host") != "").select("host", "text"),
        build_outlines,
        schema,
    )
    ordering_columns = {
        "ticket": xxhash64("text"),
        "row_no": monotonically_increasing_id(),
    }
    outlines = store(outlines.withColumns(ordering_columns), "outlines")
    blocks = outlines.select(
        "host", struct("ticket", "row_no").alias("page"), inline("blocks")
    )
    first_occurrences = blocks.groupBy("host", "block", "chars").agg(
        F.min("page")["row_no"].alias("row_no")
    )
    new_char_counts = store(
        first_occurrences.groupBy("row_no").agg(F.sum("chars").alias("new_chars")),
        "novelty",
    )
    is_distinct = col("chars") - col("new_chars") < _DUPLICATE_OVERLAP_THRESHOLD * col(
        "chars"
    )
    distinct_outlines = outlines.join(new_char_counts, "row_no").filter(is_distinct)
    return store(
        distinct_outlines.select("host", "layout", "ticket", "text"),
        "distinct-outlines",
    )


def _induce_wrappers(
    outlines: DataFrame, example_pages: int, store: Materializer
) -> DataFrame:
    """Return each `host`'s wrapper as JSON columns. Once the template is known, a page vote selects the main slot."""

    def with_json_column(
        wrappers: DataFrame, column_name: str, df: DataFrame, *fields: str
    ) -> DataFrame:
        json_by_host = df.groupBy("host").agg(
            to_json(collect_list(array(*fields))).alias(column_name)
        )
        return wrappers.drop(column_name).join(json_by_host, "host", "left")

    trees = store(
        _build_seed_trees(outlines, example_pages).withColumns(
            {"template": lit(""), "main": lit("")}
        ),
        "trees",
    )
    template_blocks = _find_template_blocks(
        _explode_scopes(store(_extract_slot_contents(outlines, trees), "fillings")),
        trees,
        store,
    )
    wrappers = store(
        with_json_column(trees, "template", template_blocks, "scope", "slot", "block"),
        "templates",
    )
    votes = _explode_scopes(_extract_slot_contents(outlines, wrappers)).groupBy(
        _SLOT_KEY
    )
    main_slots = votes.agg(
        is_main(count_if("is_main"), count("*")).alias("is_main")
    ).filter("is_main")
    return with_json_column(wrappers, "main", main_slots, "scope", "slot").select(
        "host", *_WRAPPER_COLUMNS
    )


def _build_seed_trees(outlines: DataFrame, example_pages: int) -> DataFrame:
    """Return the seed `tree` and page count (`site_pages`) of each `host`."""

    def build_host_tree(key: tuple[pa.Scalar], samples: pa.Table) -> pa.Table:
        tree = build_seed_tree(
            list(map(from_outline, samples.sort_by("place")["text"].to_pylist()))
        )
        return pa.table({"host": [key[0].as_py()], "tree": [tree.to_json()]})

    prepare_workers(outlines.sparkSession)
    sample_outline = min_by("text", "ticket").alias("text")
    layouts = outlines.groupBy("host", "layout").agg(
        count("*").alias("pages"), sample_outline
    )
    # Spark applies the rank limit before the shuffle, so each task sends few rows even for the largest host.
    layout_rank = row_number().over(
        Window.partitionBy("host").orderBy(desc("pages"), "layout")
    )
    samples = layouts.withColumn("place", layout_rank).filter(
        col("place") <= example_pages
    )
    trees = samples.groupBy("host").applyInArrow(
        build_host_tree, "host string, tree string"
    )
    return trees.join(
        outlines.groupBy("host").agg(count("*").alias("site_pages")), "host"
    )


def _extract_slot_contents(outlines: DataFrame, wrappers: DataFrame) -> DataFrame:
    def align_batch(batch: pa.RecordBatch) -> Columns:
        aligned_pages = map(
            AlignedPage,
            map(from_outline, batch["text"].to_pylist()),
            _iter_wrappers(batch),
        )
        return (
            batch["host"],
            batch["layout"],
            [page.fillings() for page in aligned_pages],
        )

    schema = "host string, layout long, fillings array<struct<slot: long, blocks: array<long>, is_main: boolean>>"
    return map_text_batches(outlines.join(wrappers, "host"), align_batch, schema)


def _explode_scopes(slot_contents: DataFrame) -> DataFrame:
    """Emit each slot's contents twice: once in the site `scope` and once in the layout `scope`."""
    scoped_contents = slot_contents.withColumn(
        "scope", explode(array(lit(SITE_SCOPE), "layout"))
    )
    return scoped_contents.select("host", "scope", inline("fillings"))


def _find_template_blocks(
    slot_contents: DataFrame, trees: DataFrame, store: Materializer
) -> DataFrame:
    """Return the site-wide template blocks plus the additional template blocks of each layout."""
    content_hash = xxhash64("blocks")
    never_varies = (F.min(content_hash) == F.max(content_hash)).alias("never_varies")
    slot_stats = slot_contents.groupBy(_SLOT_KEY).agg(
        count("*").alias("slot_pages"), never_varies
    )
    block_counts = (
        slot_contents.select(*_SLOT_KEY, explode("blocks").alias("block"))
        .groupBy(*_SLOT_KEY, "block")
        .count()
    )
    block_stats = null_safe_join(
        block_counts.filter(col("count") > 1), slot_stats, _SLOT_KEY
    ).join(trees.select("host", "site_pages"), "host")
    constant_blocks = block_stats.filter(
        is_constant(*map(col, ("count", "slot_pages", "site_pages", "never_varies")))
    )
    constant_blocks = store(
        constant_blocks.select(*_SLOT_KEY, "block"), "constant-blocks"
    )
    site_blocks = constant_blocks.filter(col("scope") == SITE_SCOPE)
    return site_blocks.unionByName(
        constant_blocks.join(site_blocks, ["host", "slot", "block"], "left_anti")
    )


def _get_article_block_lengths(page: Node) -> dict[int, int]:
    """Map each block's digest to its length, within the article landmark or, if there is none, the whole page."""
    return {
        digest(block): len(block)
        for node in (page.landmark() or page).walk()
        for block in node.blocks
    }


def _decode_pages(pages: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    return (page.decode(errors="replace") for page in pages.to_pylist())


def _iter_wrappers(batch: pa.RecordBatch) -> Iterator[Slot]:
    return map(
        _load_wrapper, *(batch[column].to_pylist() for column in _WRAPPER_COLUMNS)
    )


@lru_cache(maxsize=256)
def _load_wrapper(tree: str | None, template: str | None, main: str | None) -> Slot:
    wrapper = Slot.from_json(tree) if tree else build_seed_tree([])
    wrapper.template, wrapper.main = (
        set(map(tuple, json.loads(serialized or "[]")))
        for serialized in (template, main)
    )
    return wrapper


def _parse_without_boilerplate(html: str) -> Node:
    """Parse HTML into a DOM tree and remove the elements marked as boilerplate.

    A boilerplate element is kept if it wraps the article, such as a page-wide form. Headlines in nested headers are
    also kept.
    """
    page = parse(html)
    half_page_chars = page.chars() / 2

    def wraps_article(node: Node) -> bool:
        has_headline = node.find_all("h1") and node.tag not in ("aside", "header")
        return bool(
            node.find_all("main")
            or has_headline
            and (node.find_all("article") or node.chars() > half_page_chars)
        )

    def prune(node: Node) -> None:
        retained_children = []
        for child in node.children:
            if not child.is_furniture or wraps_article(child):
                prune(child)
                retained_children.append(child)
            elif node is not page and "header" in child.label:
                retained_children += child.find_all("h1")
        node.children = retained_children

    prune(page)
    return page


def _find_preceding_headline(region: Node, page: Node) -> list[Node]:
    """Return the last headline before `region`, or an empty list if there is none or the region has its own."""
    if region.find_all("h1"):
        return []
    nodes = list(page.walk())
    return [node for node in nodes[: nodes.index(region)] if node.tag == "h1"][-1:]


def _iter_content_blocks(node: Node, page: AlignedPage) -> Iterator[str]:
    for child in node.children:
        yield from _iter_content_blocks(child, page)
        if node.tag == "h1" or child.link_chars <= _MENU_LINK_DENSITY_THRESHOLD * sum(
            map(len, child.blocks)
        ):
            yield from page.varying(child)
