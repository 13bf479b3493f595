"""Extract the main text of web pages by diffing each page against its nearest neighbours by URL.

Pages with similar paths on the same host share a template, so lines that appear in both in the
same order are treated as template lines. Pages are sorted by host and path, each is aligned with
its neighbours by the longest common subsequence (LCS) of their lines, and shared lines are removed.

Diffing alone has two failure modes: it keeps menus and adverts that vary between pages, and it
removes paragraphs that two articles legitimately share. Explicit markup therefore takes precedence:
lines marked as boilerplate (`LineRole.FURNITURE`) are dropped, and article paragraphs are kept.

Only line hashes are sorted, in fixed-size blocks, so very large hosts do not cause skew. Pages are
deduplicated by host and content before diffing. If a page has too few partners nearby, the search
expands to more blocks until it has enough or covers the whole host.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from heapq import merge
from itertools import count, islice
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from blotter.llm.alignment import find_lcs_positions
from blotter.llm.batches import map_column, bind_group_function
from blotter.llm.html_lines import LineRole, extract_lines
from blotter.operators.columns import union_all
from blotter.operators.joins import join_lookup
from blotter.operators.ordered import add_row_numbers
from blotter.sources.storage import materialize, release_materialized

# Search radius multiplier applied after each pass for pages that still have too few partners.
_SEARCH_EXPANSION_FACTOR = 16

# Captures the host (without user info, "www." or port) and the path with its query string.
_URL_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#@]*@)?(?i:www\.)?([^/?#:]*)(?::\d*)?([^#]*)"

_PAGE_KEY_COL = "_page_key"


def extract_main_text(
    pages: DataFrame,
    *,
    partners: int = 2,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    block_pages: int = 1024,
) -> DataFrame:
    """Return each page's id, URL, main `text`, `n_chars` and `n_template_lines`.

    The text has one line per HTML block, with character references decoded and whitespace
    collapsed. A line is a template line if it also appears in all of the page's nearest `partners`
    (the pages it is diffed against). Neighbours that contain all of the page's content are skipped
    as duplicates, however many there are. Pages with the same host and content are treated as a
    single page, positioned at the first of their URLs.

    Null or empty HTML produces empty text, and long pages are not truncated. A page that has no
    URL, or is the only page on its host, is cleaned using markup alone. Pages with the same URL are
    ordered by id. Each input row produces one output row, including duplicates. Other columns are
    ignored.
    """
    pages = pages.select(id_col, url_col, html_col).toDF("id", "url", "html")
    pages = pages.withColumn(
        _PAGE_KEY_COL, struct("id", xxhash64("url", "html").alias("hash"))
    )
    outlines = materialize(_build_outlines(pages))
    template_lines = _find_template_lines(outlines, partners, block_pages)
    release_materialized(outlines)

    content_lines = map_column(
        pages, "html", _extract_content_lines, "lines array<string>"
    )
    shared_ids = coalesce("shared", array())
    retained_ids = array_except(sequence(lit(0), size("lines")), shared_ids)
    text = array_join(
        transform(retained_ids, lambda line_id: get("lines", line_id)), "\n"
    )
    return (
        join_lookup(content_lines, template_lines, [_PAGE_KEY_COL], "left")
        .select(
            "id", "url", text.alias("text"), size(shared_ids).alias("n_template_lines")
        )
        .select("id", "url", "text", length("text").cast("bigint"), "n_template_lines")
        .toDF(id_col, url_col, "text", "n_chars", "n_template_lines")
    )


def _extract_content_lines(markups: pa.Array) -> list[pa.Array]:
    """Return each page's lines, excluding those marked as boilerplate."""
    lines = [
        [line.text for line in extract_lines(markup) if line.role != LineRole.FURNITURE]
        for markup in markups.to_pylist()
    ]
    return [pa.array(lines, pa.list_(pa.string()))]


def _build_outlines(pages: DataFrame) -> DataFrame:
    """Return the host, path, content digest and line hashes, roles and ids of pages with a host."""

    def outline_batch(markups: pa.Array) -> list[pa.Array]:
        page_lines = [extract_lines(markup) for markup in markups.to_pylist()]
        hashes = [
            [xxh3_64_intdigest(line.text) >> 1 for line in lines]
            for lines in page_lines
        ]
        roles = [bytes(line.role for line in lines) for lines in page_lines]
        return [
            pa.array(map(_content_digest, hashes, roles), pa.binary()),
            pa.array(hashes, pa.list_(pa.int64())),
            pa.array(roles, pa.binary()),
            pa.array(map(_line_ids, hashes, roles), pa.list_(pa.int64())),
        ]

    pages_with_host = pages.select(
        _PAGE_KEY_COL,
        lower(regexp_extract("url", _URL_PATTERN, 1)).alias("host"),
        regexp_extract("url", _URL_PATTERN, 2).alias("path"),
        "html",
    ).filter(col("host") != "")
    schema = "digest binary, hashes array<bigint>, roles binary, line_ids array<bigint>"
    return map_column(pages_with_host, "html", outline_batch, schema)


def _content_digest(hashes: list[int], roles: bytes) -> bytes:
    content = (
        b"%d:%d," % line for line in zip(hashes, roles) if line[1] != LineRole.FURNITURE
    )
    return xxh3_128_digest(b"".join(content))


def _line_ids(hashes: list[int], roles: bytes) -> list[int]:
    """Assign line ids that are stable across duplicate pages, regardless of their boilerplate.

    Content lines are numbered from 0. Boilerplate lines get a negative id derived from their text
    hash and occurrence number.
    """
    content_ids = count()
    occurrences = Counter()
    ids = []
    for line_hash, role in zip(hashes, roles):
        if role == LineRole.FURNITURE:
            ids.append(~(line_hash ^ occurrences[line_hash]))
            occurrences[line_hash] += 1
        else:
            ids.append(next(content_ids))
    return ids


def _find_template_lines(
    outlines: DataFrame, partners: int, block_pages: int
) -> DataFrame:
    """Return the ids of the template lines to remove, as `shared`, for each page that has any."""
    content_keys = ["host", "digest"]
    deduped = (
        outlines.groupBy(*content_keys)
        .agg(F.min(struct("path", _PAGE_KEY_COL, "hashes", "roles")).alias("first"))
        .select(*content_keys, "first.*")
    )
    ordered = add_row_numbers(
        deduped, ["host", "path", _PAGE_KEY_COL], "position"
    ).drop(_PAGE_KEY_COL)
    query_pages = ordered
    radius = partners
    pass_results = []
    while True:
        pass_results.append(
            materialize(
                _find_shared_lines(query_pages, ordered, partners, radius, block_pages)
            )
        )
        unresolved = pass_results[-1].filter("shared IS NULL").select(*content_keys)
        if unresolved.isEmpty():
            break
        query_pages = join_lookup(ordered, unresolved, content_keys, "semi")
        radius = max(radius * _SEARCH_EXPANSION_FACTOR, block_pages)

    shared_lines = materialize(union_all(*pass_results).filter(size("shared") > 0))
    template_lines = materialize(
        join_lookup(
            outlines.select(_PAGE_KEY_COL, *content_keys, "line_ids"),
            shared_lines,
            content_keys,
        )
        .select(_PAGE_KEY_COL, array_intersect("line_ids", "shared").alias("shared"))
        .distinct()
    )
    release_materialized(shared_lines, *pass_results)
    return template_lines


def _find_shared_lines(
    query_pages: DataFrame,
    pages: DataFrame,
    partners: int,
    radius: int,
    block_pages: int,
) -> DataFrame:
    """Find the lines each query page shares with its partners in blocks within `radius` rows.

    `shared` is null if one of the nearest partners could be outside those blocks.
    """
    first_block, own_block, last_block = (
        floor((col("position") + offset) / block_pages)
        for offset in (-radius, 0, radius)
    )
    bounds = array(first_block * block_pages, (last_block + 1) * block_pages - 1)
    probes = query_pages.select(
        "*",
        bounds.alias("edges"),
        explode(sequence(first_block, last_block)).alias("block"),
    )
    schema = "host string, digest binary, rank array<bigint>, common array<bigint>"
    nearest = F.slice(sort_array(collect_list(struct("rank", "common"))), 1, partners)
    intersection = aggregate("common", get("common", 0), array_intersect)
    return (
        probes.unionByName(
            pages.withColumn("block", own_block), allowMissingColumns=True
        )
        .groupBy("block")
        .applyInArrow(bind_group_function(_diff_block, partners), schema)
        .groupBy("host", "digest")
        .agg(nearest["common"].alias("common"))
        .select("host", "digest", intersection.alias("shared"))
    )


class _PageOutline(NamedTuple):
    """A candidate page in a block, or a query page with its inclusive search bounds in `edges`."""

    host: str
    digest: bytes
    path: str
    position: int
    hashes: list[int]
    roles: bytes
    edges: list[int] | None


# Neighbour sort key, nearest first: (negated common path prefix length, row distance, position).
_Rank = tuple[int, int, int]


def _diff_block(partners: int, block: pa.Table) -> pa.Table:
    block = block.sort_by("position").select(_PageOutline._fields)
    rows = [_PageOutline(**row) for row in block.to_pylist()]
    candidates = [row for row in rows if not row.edges]
    alignments = [
        {
            "host": query_page.host,
            "digest": query_page.digest,
            "rank": rank,
            "common": common,
        }
        for query_page in rows
        if query_page.edges and candidates
        for rank, common in islice(_iter_alignments(query_page, candidates), partners)
    ]
    list_type = pa.list_(pa.int64())
    fields = {
        "host": pa.string(),
        "digest": pa.binary(),
        "rank": list_type,
        "common": list_type,
    }
    return pa.Table.from_pylist(alignments, pa.schema(fields))


def _iter_alignments(
    page: _PageOutline, block: list[_PageOutline]
) -> Iterator[tuple[_Rank, list[int] | None]]:
    """Yield each partner's rank and the ids of the removable lines it shares, nearest first.

    The ids are None for a potential partner outside the search bounds.
    """
    content_indices = {
        i for i, role in enumerate(page.roles) if role != LineRole.FURNITURE
    }
    if not content_indices:
        return
    ids = _line_ids(page.hashes, page.roles)
    offset = page.position - block[0].position
    sides = reversed(range(min(offset, len(block)))), range(
        max(offset + 1, 0), len(block)
    )
    for rank, neighbor in merge(
        *(_iter_ranked_neighbors(page, (block[i] for i in side)) for side in sides)
    ):
        if neighbor is None:
            yield rank, None
        elif not content_indices.issubset(
            common := find_lcs_positions(page.hashes, neighbor.hashes)
        ):
            yield rank, [ids[i] for i in common if page.roles[i] != LineRole.PROSE]


def _iter_ranked_neighbors(
    page: _PageOutline, neighbors: Iterable[_PageOutline]
) -> Iterator[tuple[_Rank, _PageOutline | None]]:
    """Yield the same-host neighbours in one direction, with their ranks.

    At a search bound, also yield a None sentinel with the best rank a page beyond it could have.
    Paths are sorted, so ranks increase monotonically with distance.
    """
    for neighbor in neighbors:
        if neighbor.host != page.host:
            return
        prefix_len = len(commonprefix([page.path, neighbor.path]))
        distance = abs(neighbor.position - page.position)
        yield (-prefix_len, distance, neighbor.position), neighbor
        if neighbor.position in page.edges:
            next_position = neighbor.position + (
                1 if neighbor.position > page.position else -1
            )
            yield (-prefix_len, distance + 1, next_position), None
