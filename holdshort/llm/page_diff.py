"""Main-text extraction by diffing each page against its nearest neighbours in URL order.

Pages of the same site with similar URLs share a template. Their text lines are aligned by longest
common subsequence (LCS), and the shared lines are removed. Only line hashes are sorted and
compared, in small rank ranges (the ``stretch`` column), so even a large host is distributed across
all tasks. If a page's neighbours may lie outside its range, the search window is expanded within
its host until they are found.
"""

import hashlib
import heapq
from collections import Counter, deque
from collections.abc import Iterator, Sequence
from itertools import accumulate, compress, takewhile
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    trim,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from holdshort.llm.columns import HASH_COLUMNS, hash_128
from holdshort.llm.joins import join_decisions, salt_hot_keys
from holdshort.llm.page_lines import IN_ARTICLE, Line, select_article_lines, read_lines
from holdshort.llm.words import iter_slices, to_utf8
from holdshort.session import spread
from holdshort.sources.scratch import Workspace, materialize, workspace
from holdshort.sources.small import fetch_summary, create_local_df

# Number of nearest same-host pages to compare each page with, excluding its duplicates.
NUM_NEIGHBOURS = 4
STRETCH_PAGES, REACH_GROWTH = 128, 8
MAX_TABLE_BITS = 2**28

URL_PARTS = r"^(?:[A-Za-z][\w+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
OUTLINE_TYPE = pa.struct(
    {
        "hashes": pa.list_(pa.int64()),
        "chars": pa.list_(pa.int32()),
        "in_article": pa.list_(pa.bool_()),
    }
)
OUTLINE_HASH_COLUMNS = ["outline_high", "outline_low"]
NEIGHBOUR_SCHEMA = pa.schema(
    {
        "rank": pa.int64(),
        "distance": pa.list_(pa.int64()),
        "shared": pa.list_(pa.int32()),
    }
)
DELETION_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*OUTLINE_HASH_COLUMNS, "members"], pa.int64()),
        "deleted": pa.list_(pa.int32()),
    }
)


def _iter_lcs_rows(left: Sequence[int], right: Sequence[int]) -> Iterator[int]:
    """Yield LCS table rows as bit vectors; a zero bit marks an increment along ``right``."""
    match_masks: dict[int, int] = dict.fromkeys(left, 0)
    for i, line in enumerate(right):
        if line in match_masks:
            match_masks[line] |= 1 << i
    row = all_ones = (1 << len(right)) - 1
    for line in left:
        matched = row & match_masks[line]
        row = (row + matched | row - matched) & all_ones
        yield row


def _lcs_prefix_lengths(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    (last_row,) = deque(_iter_lcs_rows(left, right), maxlen=1)
    return list(
        accumulate(
            (bit == "0" for bit in f"{last_row:0{len(right)}b}"[::-1]), initial=0
        )
    )


def _align_sequences(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Compute a bit-parallel LCS, splitting oversized tables with Hirschberg's algorithm."""
    if left == right:
        return list(range(len(left)))
    if len(left) > 1 and len(left) * len(right) > MAX_TABLE_BITS:
        mid = len(left) // 2
        prefix_lengths = _lcs_prefix_lengths(left[:mid], right)
        suffix_lengths = _lcs_prefix_lengths(left[mid:][::-1], right[::-1])[::-1]
        split = max(
            range(len(right) + 1), key=lambda i: prefix_lengths[i] + suffix_lengths[i]
        )
        suffix_indices = _align_sequences(left[mid:], right[split:])
        return _align_sequences(left[:mid], right[:split]) + [
            mid + i for i in suffix_indices
        ]
    rows, indices, end = [-1, *_iter_lcs_rows(left, right)], [], len(right)
    for i in reversed(range(len(left))):
        prev_increments, increments = (
            ~row & ((1 << end) - 1) for row in rows[i : i + 2]
        )
        if increments.bit_count() > prev_increments.bit_count():
            indices.append(i)
            end = increments.bit_length() - 1
    return indices[::-1]


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``."""
    common = set(left) & set(right)
    indices = [i for i, line in enumerate(left) if line in common]
    aligned = _align_sequences(
        [left[i] for i in indices], [line for line in right if line in common]
    )
    return [indices[i] for i in aligned]


def _find_neighbours(page: dict, stretch: list[dict], window: range) -> list[dict]:
    """Find a page's nearest neighbours, and their shared lines, among consecutively ranked pages.

    A neighbour outside ``window`` has ``shared`` set to None and represents all pages beyond it.
    """
    rank, lines = page["rank"], page["hashes"]

    # In URL order, the common path prefix never grows with rank distance.
    def iter_by_distance(candidates: list[dict]) -> Iterator[tuple]:
        for other in takewhile(
            lambda candidate: candidate["host"] == page["host"], candidates
        ):
            prefix_length = len(commonprefix([page["path"], other["path"]]))
            yield (-prefix_length, abs(other["rank"] - rank), other["rank"]), other

    index, neighbours = rank - stretch[0]["rank"], []
    sides = stretch[: max(index, 0)][::-1], stretch[max(index + 1, 0) :]
    for distance, other in heapq.merge(*map(iter_by_distance, sides)):
        shared = (
            longest_common_subsequence(lines, other["hashes"])
            if other["rank"] in window
            else None
        )
        if shared is None or len(shared) < len(lines):
            neighbours.append({"rank": rank, "distance": distance, "shared": shared})
        if len(neighbours) == NUM_NEIGHBOURS:
            break
    return neighbours


def _find_template_lines(page: dict, neighbours: list[dict]) -> list[int] | None:
    """Return the indices of a page's template lines, or None if any neighbour is unresolved."""
    if any(neighbour["shared"] is None for neighbour in neighbours):
        return None
    votes = Counter(i for neighbour in neighbours for i in neighbour["shared"])
    in_article = page["in_article"]
    lengths = page["chars"]
    non_article_indices = [
        i
        for i, count in votes.items()
        if not in_article[i] and 2 * count > len(neighbours)
    ]
    article_indices = [
        i for i, count in votes.items() if in_article[i] and count == NUM_NEIGHBOURS
    ]
    is_near_duplicate = 2 * sum(lengths[i] for i in article_indices) > sum(
        compress(lengths, in_article)
    )
    return sorted(
        non_article_indices
        if is_near_duplicate
        else non_article_indices + article_indices
    )


def _diff_rank_range(stretch: pa.Table) -> pa.Table:
    pages = stretch.sort_by("rank").to_pylist()
    start = pages[0]["stretch"] * STRETCH_PAGES
    window = range(start - NUM_NEIGHBOURS, start + STRETCH_PAGES + NUM_NEIGHBOURS)
    deletions = [
        page
        | {"deleted": _find_template_lines(page, _find_neighbours(page, pages, window))}
        for page in pages
        if page["rank"] // STRETCH_PAGES == page["stretch"]
    ]
    return pa.Table.from_pylist(deletions, DELETION_SCHEMA)


def _search_rank_range(visitors: pa.Table, stretch: pa.Table) -> pa.Table:
    pages = stretch.sort_by("rank").to_pylist()
    neighbours = []
    for batch in visitors.to_batches(STRETCH_PAGES) if pages else ():
        for page in batch.to_pylist():
            window = range(
                page["rank"] - page["reach"], page["rank"] + page["reach"] + 1
            )
            neighbours += _find_neighbours(page, pages, window)
    return pa.Table.from_pylist(neighbours, NEIGHBOUR_SCHEMA)


def _diff_paired_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [
            page | {"deleted": _find_template_lines(page, page["partners"])}
            for page in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(pages, DELETION_SCHEMA)


def _line_hash(text: str) -> int:
    digest = hashlib.blake2b(text.encode(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def _parse_pages(pages: pa.Array) -> Iterator[list[Line]]:
    return (
        read_lines(html)
        for row_slice in iter_slices(pages)
        for html in to_utf8(pages[row_slice])
    )


def _build_outlines(pages: pa.Array) -> pa.Array:
    outlines = [
        {
            "hashes": [_line_hash(line.text) for line in lines],
            "chars": [len(line.text) for line in lines],
            "in_article": [line.mark == IN_ARTICLE for line in lines],
        }
        for lines in _parse_pages(pages)
    ]
    return pa.array(outlines, OUTLINE_TYPE)


def _extract_remaining_text(pages: pa.Array, deletions: pa.Array) -> pa.Array:
    texts = []
    for lines, indices in zip(_parse_pages(pages), deletions.to_pylist()):
        deleted = set(indices or ())
        remaining = [line for i, line in enumerate(lines) if i not in deleted]
        texts.append("\n".join(line.text for line in select_article_lines(remaining)))
    return pa.array(texts, pa.string())


def _url_part(number: int) -> Column:
    return regexp_extract(trim("url"), URL_PARTS, number)


def _rank_by_url(outlines: DataFrame, scratch: Workspace) -> DataFrame:
    """Assign a global rank by host and path, using range partition sizes to compute offsets."""
    ordered = outlines.orderBy("host", "path", *OUTLINE_HASH_COLUMNS)
    index_columns = {
        "range": spark_partition_id(),
        "rank": monotonically_increasing_id(),
    }
    indexed = scratch.store(ordered.withColumns(index_columns))
    sizes = indexed.groupBy("range").agg(
        F.min("rank").alias("first"), F.count("*").alias("pages")
    )
    partitions = fetch_summary(sizes, "ranges").sort_by("range").to_pylist()
    starts = accumulate((row["pages"] for row in partitions), initial=0)
    offsets = [
        (row["range"], start - row["first"]) for row, start in zip(partitions, starts)
    ]
    offsets = broadcast(
        create_local_df(outlines.sparkSession, offsets, "range int, shift long")
    )
    ranked = indexed.join(offsets, "range").withColumn(
        "rank", col("rank") + col("shift")
    )
    return ranked.drop("range", "shift")


def _replicate_to_ranges(pages: DataFrame, margin: int) -> DataFrame:
    """Replicate each page to every rank range (``stretch``) within ``margin`` ranks of it."""
    bounds = (
        floor((col("rank") + offset) / STRETCH_PAGES) for offset in (-margin, margin)
    )
    return pages.withColumn("stretch", explode(sequence(*bounds)))


def _diff_within_window(pages: DataFrame, ranked: DataFrame, radius: int) -> DataFrame:
    """Diff a subset of the ranked pages against their neighbours within ``radius`` ranks."""
    queries = _replicate_to_ranges(pages, radius + 1).withColumn("reach", lit(radius))
    candidates = _replicate_to_ranges(ranked, 0).join(
        queries.select("stretch").distinct(), "stretch", "semi"
    )
    cogrouped = queries.groupBy("stretch").cogroup(candidates.groupBy("stretch"))
    matches = cogrouped.applyInArrow(
        _search_rank_range, from_arrow_schema(NEIGHBOUR_SCHEMA)
    )
    distance_rank = row_number().over(Window.partitionBy("rank").orderBy("distance"))
    nearest = matches.withColumn("place", distance_rank).where(
        col("place") <= NUM_NEIGHBOURS
    )
    neighbours = nearest.groupBy("rank").agg(
        collect_list(struct("shared")).alias("partners")
    )
    paired = pages.join(neighbours, "rank")
    return paired.mapInArrow(_diff_paired_pages, from_arrow_schema(DELETION_SCHEMA))


def _diff_pages(ranked: DataFrame, scratch: Workspace) -> DataFrame:
    """Return the ``deleted`` line indices for each outline that contains template lines.

    The search window expands until each page's neighbours are found or its host is exhausted.
    """
    # Replicate pages near a range boundary to the adjacent range as candidate neighbours.
    rank_ranges = _replicate_to_ranges(ranked, NUM_NEIGHBOURS + 1).groupBy("stretch")
    schema = from_arrow_schema(DELETION_SCHEMA)
    radius = STRETCH_PAGES
    deletions = latest = scratch.store(
        rank_ranges.applyInArrow(_diff_rank_range, schema)
    )
    while not (unresolved := latest.where("deleted IS NULL")).isEmpty():
        pages = scratch.store(ranked.join(unresolved, OUTLINE_HASH_COLUMNS, "semi"))
        latest = scratch.store(_diff_within_window(pages, ranked, radius))
        deletions = deletions.union(latest)
        radius = radius * REACH_GROWTH
    return deletions.where("size(deleted) > 0")


def _find_deletions(pages: DataFrame, scratch: Workspace) -> DataFrame:
    """Return the hash, ``copies`` and ``deleted`` indices for each page with template lines."""
    outline = arrow_udf(_build_outlines, from_arrow_type(OUTLINE_TYPE))("html").alias(
        "outline"
    )
    outlines = pages.where("host != ''").select(
        *HASH_COLUMNS, "host", _url_part(2).alias("path"), outline
    )
    hashes = dict(zip(OUTLINE_HASH_COLUMNS, hash_128(col("host"), col("outline"))))
    outlines = scratch.store(outlines.withColumns(hashes)).where(
        "size(outline.hashes) > 0"
    )
    distinct = outlines.groupBy(*OUTLINE_HASH_COLUMNS, "host", "outline").agg(
        F.min("path").alias("path"), F.count("*").alias("members")
    )
    distinct = scratch.store(
        distinct.select(*OUTLINE_HASH_COLUMNS, "host", "path", "members", "outline.*")
    )
    deletions = _diff_pages(_rank_by_url(distinct, scratch), scratch)
    members = outlines.groupBy(*HASH_COLUMNS, *OUTLINE_HASH_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    members, deletions = salt_hot_keys(
        members, deletions, OUTLINE_HASH_COLUMNS, "members", HASH_COLUMNS[0]
    )
    # Force a shuffle join: the indices compress so well on disk that Spark would broadcast too many.
    joined = members.join(
        deletions.hint("shuffle_hash"), [*OUTLINE_HASH_COLUMNS, "salt"]
    )
    return joined.select(*HASH_COLUMNS, "copies", "deleted")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of (page_id, url, html) rows as (page_id, url, text, n_shared_lines).

    `read_lines` parses the full HTML into lines. A page's neighbours are the four same-host pages
    with the longest common path prefix; ties are broken by distance in URL order, then by lower
    rank. Duplicates (pages containing all of its lines) are always skipped. A line is removed if
    a majority of neighbours share it. Lines in a marked article must be shared by all four, and
    are kept if they make up most of the article, since the neighbours are then near-duplicates.
    `select_article_lines` selects the output text from the remaining lines.

    Null or empty HTML yields empty text. No shared lines are removed from a page without a host or
    neighbours. Same-host pages with identical lines and article flags are counted once, under
    their first path, and have the same lines removed regardless of other HTML differences.
    ``page_id`` may be null or duplicated.
    """
    with_host = pages.select(
        "page_id", "url", "html", lower(_url_part(1)).alias("host")
    )
    pages = spread(with_host.select("*", *hash_128(col("host"), col("html"))))
    with workspace(pages.sparkSession, "pages") as scratch:
        deletions = materialize(_find_deletions(pages, scratch), "shared-lines")
    pages, deletions = salt_hot_keys(
        pages, deletions, HASH_COLUMNS, "copies", "page_id"
    )
    return join_decisions(pages, deletions, [*HASH_COLUMNS, "salt"], "left").select(
        "page_id",
        "url",
        arrow_udf(_extract_remaining_text, "string")("html", "deleted").alias("text"),
        coalesce(array_size("deleted"), lit(0)).cast("long").alias("n_shared_lines"),
    )
