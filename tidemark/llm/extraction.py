"""Extract the main text of web pages by diffing each page against its neighbours in URL order.

Adjacent pages on a site share a template. Each host's pages are sorted by URL path, each page is
aligned line by line with its nearest non-duplicate neighbours, and the lines in their longest
common subsequence are removed. How many neighbours must share a line depends on the markup:

- half of them, if the line is unmarked;
- all of them, and at least two, if it is marked as article prose, which may legitimately quote a
  sentence that also appears in some neighbours;
- none, if it is marked as boilerplate such as a menu, advert or comment. These can differ on every
  page, so a diff would not detect them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.markup import FURNITURE, PROSE, parse_page
from tidemark.llm.support.numbering import add_row_numbers
from tidemark.llm.support.tables import (
    ROW_KEY_COLUMNS,
    salted_lookup_join,
    row_key,
    write_intermediate,
)
from tidemark.llm.support.workers import map_arrays, map_texts
from tidemark.operators.skew import salted_join
from tidemark.sources.scratch import temporary_steps

# Captures a URL's host (without user, "www." or port) and its path and query (without fragment).
_URL_PATTERN = (
    r"(?is)^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?"
    r"(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^#]*)"
)
_MAX_SEARCH_RADIUS = 64
# The search radius grows by this factor on each pass for pages that still need neighbours.
_RADIUS_GROWTH_FACTOR = 8
# A neighbour with the same title and at least this fraction of a page's text is a near-duplicate,
# so the overlap is not evidence of a template.
_NEAR_DUPLICATE_THRESHOLD = 0.8

_PAGE_TYPE = pa.struct(
    {"title": pa.string(), "lines": pa.list_(pa.string()), "roles": pa.list_(pa.int8())}
)


def extract_main_text(pages: DataFrame, reach: int = 2) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text``, ``n_lines`` and ``n_shared_lines`` for each row.

    A page is compared with the ``2 * reach`` nearest non-duplicate pages on its host, at any
    distance and in either direction. Identical pages on a host count as one page, positioned at
    their first URL, and get the same text. A run of adjacent near-duplicates counts as one
    neighbour, and its members search for neighbours outside the run. Only line hashes are compared.

    Pages are never truncated; null or empty HTML gives empty text. A page with no host in its URL,
    or the only page on its host, is filtered by markup alone. Ties on URL are broken by
    ``page_id``, nulls last. Duplicate rows are preserved and get the same text. Empty input gives
    empty output.
    """
    if not 1 <= reach <= _MAX_SEARCH_RADIUS:
        raise ValueError(f"reach must be from 1 to {_MAX_SEARCH_RADIUS}")
    page = map_texts(_parse_pages, _PAGE_TYPE, F.col("html")).alias("page")
    keyed_df = pages.select(
        *row_key("page_id", ["url", "html"]), "page_id", "url", page
    )
    parsed_df = keyed_df.select(*ROW_KEY_COLUMNS, "page_id", "url", "page.*")
    with temporary_steps(pages.sparkSession):
        template_df = write_intermediate(
            _find_shared_lines(write_intermediate(_build_outlines(parsed_df)), reach),
            keep=True,
        )

    # Re-parsing is cheaper than persisting the lines. Null out boilerplate before the shuffle.
    content = F.zip_with(
        "lines", "roles", lambda line, role: F.when(role != FURNITURE, line)
    )
    shared_flags = F.coalesce("shared", F.array())
    main_lines = F.zip_with(
        "content",
        shared_flags,
        lambda line, is_shared: F.when(~is_shared.eqNullSafe(True), line),
    )
    return (
        parsed_df.select(*ROW_KEY_COLUMNS, "page_id", "url", content.alias("content"))
        .join(template_df, ROW_KEY_COLUMNS, "left")
        .select(
            "page_id",
            "url",
            F.array_join(main_lines, "\n").alias("text"),
            F.size("content").alias("n_lines"),
            F.size(F.array_remove(shared_flags, False)).alias("n_shared_lines"),
        )
    )


def lcs_indices(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence (LCS) with ``right``.

    Uses Hirschberg's algorithm to keep memory linear. Lines found on only one side and the common
    prefix and suffix are stripped first, which usually leaves nothing to align.
    """
    common = set(left).intersection(right)
    indices = [i for i, line in enumerate(left) if line in common]
    left, right = [left[i] for i in indices], [line for line in right if line in common]
    if left == right:
        return indices
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    end = len(left) - suffix_len
    left, right = left[prefix_len:end], right[prefix_len : len(right) - suffix_len]
    if len(left) < 2 or not right:
        middle = [0] if left and left[0] in right else []
    else:
        half = len(left) // 2
        forward = _lcs_lengths(left[:half], right)
        backward = _lcs_lengths(left[half:][::-1], right[::-1])[::-1]
        split = int(np.argmax(forward + backward))
        middle = lcs_indices(left[:half], right[:split])
        middle += [half + i for i in lcs_indices(left[half:], right[split:])]
    return (
        indices[:prefix_len] + [indices[prefix_len + i] for i in middle] + indices[end:]
    )


def _common_prefix_length(left: Sequence[int], right: Sequence[int]) -> int:
    mismatches = (i for i, (x, y) in enumerate(zip(left, right)) if x != y)
    return next(mismatches, min(len(left), len(right)))


def _lcs_lengths(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    right_array = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        lengths[1:] = np.maximum(lengths[1:], lengths[:-1] + (right_array == line))
        np.maximum.accumulate(lengths, out=lengths)
    return lengths


def _parse_pages(htmls: Sequence[bytes]) -> list[tuple]:
    pages = (parse_page(html.decode(errors="replace")) for html in htmls)
    return [(page.title, page.lines, page.roles) for page in pages]


def _build_outlines(parsed_df: DataFrame) -> DataFrame:
    """Return each page's host, path and outline: a title hash and per-line hash, size and role."""
    outline = F.struct(
        F.xxhash64("title").alias("title"),
        F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
        F.transform("lines", lambda line: F.octet_length(line)).alias("sizes"),
        "roles",
    )
    host = F.lower(F.regexp_extract("url", _URL_PATTERN, 1))
    path = F.regexp_extract("url", _URL_PATTERN, 2)
    outlines = parsed_df.select(
        *ROW_KEY_COLUMNS,
        host.alias("host"),
        path.alias("path"),
        outline.alias("outline"),
    )
    return outlines.filter((F.col("host") != "") & (F.size("outline.roles") > 0))


def _find_shared_lines(outlines: DataFrame, reach: int) -> DataFrame:
    """Return per-line ``shared`` flags for each page with at least one template line."""
    page_nodes_df = outlines.withColumn("node", F.xxhash64("host", "outline"))
    deduplicated_df = page_nodes_df.groupBy("node").agg(
        F.min(F.struct("host", "path", *ROW_KEY_COLUMNS)).alias("first"),
        F.first("outline").alias("outline"),
    )
    pages = _assign_duplicate_runs(
        write_intermediate(deduplicated_df.select("node", "first.*", "outline"))
    )
    n_votes = F.size("votes")

    def is_template(role: Column, line_index: Column) -> Column:
        min_votes = F.when(role == PROSE, F.greatest(n_votes, F.lit(2))).otherwise(
            n_votes / 2
        )
        return F.size(F.filter("votes", lambda vote: vote[line_index])) >= min_votes

    template_df = (
        _collect_neighbour_votes(pages, 2 * reach)
        .join(pages, "node")
        .select("node", F.transform("outline.roles", is_template).alias("shared"))
        .filter(F.array_contains("shared", True))
    )
    return (
        salted_lookup_join(
            page_nodes_df.select(*ROW_KEY_COLUMNS, "node"), template_df, "node"
        )
        .drop("node")
        .dropDuplicates(ROW_KEY_COLUMNS)
    )


def _assign_duplicate_runs(pages: DataFrame) -> DataFrame:
    """Give adjacent near-duplicates one ``run`` id, setting ``follows`` on all but the first."""
    numbered_df, _ = add_row_numbers(pages, ["host", "path", *ROW_KEY_COLUMNS])
    position = F.col("place")
    row_number = F.col("row_number")
    indexed_df = write_intermediate(
        numbered_df.select("node", "host", "outline", row_number.alias("place"))
    )
    previous_df = indexed_df.select(
        "host", (position + 1).alias("place"), F.col("outline").alias("other")
    )
    is_near_duplicate = map_arrays(_are_near_copies, pa.bool_(), "outline", "other")
    paired_df = indexed_df.join(previous_df, ["host", "place"], "left")
    flagged_df = write_intermediate(
        paired_df.withColumn("follows", is_near_duplicate).drop("other")
    )

    # Pages that start a run are numbered first. For any other page, the new row number gives the
    # count of earlier pages that also continue a run; each remaining earlier page starts one.
    n_runs = flagged_df.filter(~F.col("follows")).count()
    renumbered_df, _ = add_row_numbers(flagged_df, ["follows", "place"])
    run = F.when(F.col("follows"), position - (row_number - n_runs) - 1).otherwise(
        row_number
    )
    return write_intermediate(
        renumbered_df.select("node", "host", "outline", "follows", run.alias("run"))
    )


def _collect_neighbour_votes(pages: DataFrame, n_neighbours: int) -> DataFrame:
    """Collect ``votes`` per ``node``: shared-line flags from its nearest non-duplicate neighbours.

    The search widens until a page has ``n_neighbours`` votes or has checked every run on its host.
    """
    run, other_run, first_run, last_run = map(
        F.col, ["run", "other_run", "first_run", "last_run"]
    )
    host_bounds_df = pages.groupBy("host").agg(
        F.min(run).alias("first_run"), F.max(run).alias("last_run")
    )
    run_starts_df = (
        pages.filter(~F.col("follows"))
        .select("run", "outline")
        .toDF("other_run", "other")
    )
    has_text = F.exists("outline.roles", lambda role: role != FURNITURE)
    vote = map_arrays(
        _compare_outlines, pa.list_(pa.bool_()), "outline", "other"
    ).alias("vote")
    distance_window = Window.partitionBy("node").orderBy(
        F.abs(other_run - run), other_run
    )

    def get_search_bounds(count: int) -> tuple[Column, Column]:
        start = F.greatest(first_run, F.least(run - count // 2, last_run - count))
        return start, F.least(last_run, start + count)

    pending_df = salted_lookup_join(pages.filter(has_text), host_bounds_df, "host")
    votes_df = None
    previous_width = 0
    width = n_neighbours
    while True:
        candidates_df = pending_df.withColumn(
            "other_run", F.explode(F.sequence(*get_search_bounds(width)))
        )
        new_votes_df = (
            salted_join(
                candidates_df.filter(
                    ~other_run.between(*get_search_bounds(previous_width))
                ),
                run_starts_df,
                ["other_run"],
            )
            .select("node", "run", "other_run", vote)
            .filter(F.col("vote").isNotNull())
        )
        all_votes_df = (
            new_votes_df
            if votes_df is None
            else new_votes_df.union(votes_df.drop("rank"))
        )
        ranked_df = all_votes_df.withColumn(
            "rank", F.row_number().over(distance_window)
        )
        votes_df = write_intermediate(ranked_df.filter(F.col("rank") <= n_neighbours))
        completed_df = votes_df.filter(F.col("rank") == n_neighbours)
        pending_df = write_intermediate(
            pending_df.filter(last_run - first_run > width).join(
                completed_df, "node", "left_anti"
            )
        )
        if pending_df.isEmpty():
            return votes_df.groupBy("node").agg(F.collect_list("vote").alias("votes"))
        previous_width = width
        width = width * _RADIUS_GROWTH_FACTOR


def _are_near_copies(outlines: pa.Array, others: pa.Array) -> pa.Array:
    pairs = ((page.as_py(), other.as_py()) for page, other in zip(outlines, others))
    duplicate_flags = (
        other is not None
        and _flag_shared_lines(page, other) is None
        and _flag_shared_lines(other, page) is None
        for page, other in pairs
    )
    return pa.array(duplicate_flags, pa.bool_())


def _compare_outlines(outlines: pa.Array, others: pa.Array) -> pa.Array:
    votes = (
        _flag_shared_lines(page.as_py(), other.as_py())
        for page, other in zip(outlines, others)
    )
    return pa.array(votes, pa.list_(pa.bool_()))


def _flag_shared_lines(page: dict, other: dict) -> list[bool] | None:
    """Flag the lines ``page`` shares with ``other``; return None (no vote) for a near-duplicate."""
    weights = [
        size * (role != FURNITURE) for size, role in zip(page["sizes"], page["roles"])
    ]
    shared_indices = set(lcs_indices(page["hashes"], other["hashes"]))
    duplicate_threshold = (
        _NEAR_DUPLICATE_THRESHOLD if other["title"] == page["title"] else 1
    )
    if sum(weights[i] for i in shared_indices) >= duplicate_threshold * sum(weights):
        return None
    return [i in shared_indices for i in range(len(weights))]
