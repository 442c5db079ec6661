"""Main-text extraction by page diffing: lines shared with the nearest page on the same host are treated as template.

Pages are reduced to line hashes and sorted by host and path, so the nearest URL is always adjacent.
Adjacent pages are aligned by the longest common subsequence of their lines, and each page drops the
lines it shares with its nearest neighbour that is not a duplicate.

Diffing misses ads and comments that vary between pages, and would remove a paragraph quoted by two
articles. Markup that identifies boilerplate or an article is used to correct both cases.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from os.path import commonprefix

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import map_rows, text_or_empty
from skyledger.llm.linking import salted_join
from skyledger.llm.markup import Line, extract_text_lines
from skyledger.operators.ordering import with_row_number
from skyledger.session import checkpoint

_HOST_AND_PATH_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)([^?#]*)"
_OUTLINE_SCHEMA = "page_key long, host string, path string, outline struct<lines: array<int>, own: array<int>, headline: int>"


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``shared_lines`` (number of lines aligned with a neighbour) for each row.

    The text contains the page's content blocks in order, one per line, with no length limit. Null or empty
    HTML gives empty text. A page with no host, or no distinct page on the same host, is processed using its
    markup alone. Identical pages on a host get the same text, and ties between equally near neighbours go to
    the earlier one. IDs may be null or duplicated, extra columns are ignored, and empty input gives empty output.
    """
    df = pages_df.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html"),
    )
    df = df.withColumn("page_key", F.xxhash64("page_id", "url", "html"))

    def extract_page(
        page_id: int | None,
        url: str | None,
        html: str,
        shared_indices: list[int] | None,
    ) -> list[tuple]:
        return [
            (
                page_id,
                url,
                remove_boilerplate(extract_text_lines(html), set(shared_indices or ())),
                len(shared_indices or ()),
            )
        ]

    joined_df = df.join(
        checkpoint(_find_template_lines(df)).hint("shuffle_hash"), "page_key", "left"
    )
    schema = "page_id long, url string, text string, shared_lines long"
    return map_rows(
        joined_df.select("page_id", "url", "html", "shared"), schema, extract_page
    )


def remove_boilerplate(lines: Sequence[Line], shared_indices: Collection[int]) -> str:
    """Return a page's text without boilerplate elements or the template lines at ``shared_indices``."""
    landmark = max(
        (line.landmark for line in lines if not line.is_furniture), default=0
    )
    body = {
        i: line
        for i, line in enumerate(lines)
        if not line.is_furniture
        and line.landmark == landmark
        and not (line.is_links and not landmark)
    }
    first_unshared, last_unshared = {}, {}
    for i, line in body.items():
        if i not in shared_indices:
            first_unshared.setdefault((line.parent, line.tag), i)
            last_unshared[line.parent, line.tag] = i

    def is_quoted(i: int, line: Line) -> bool:
        key = line.parent, line.tag
        return line.is_prose and (
            landmark > 0 or first_unshared.get(key, i) < i < last_unshared.get(key, i)
        )

    slots = [[]]
    for i, line in body.items():
        if i not in shared_indices or is_quoted(i, line):
            slots[-1].append(line)
        else:
            slots.append([])
    return "\n".join(
        line.text
        for slot in (slots if landmark else _select_article_slots(slots))
        for line in slot
    )


def _select_article_slots(slots: list[list[Line]]) -> list[list[Line]]:
    """Keep the slots (runs of lines between template lines) with an ``h1`` or the same DOM path as the largest text block.

    The other slots hold variable content outside the article, such as reader comments under a fixed heading.
    """
    text_lengths = Counter()
    for line in (line for slot in slots for line in slot):
        text_lengths[line.parent, line.path] += len(line.text)
    _, path = max(text_lengths, key=text_lengths.get, default=(None, None))
    return [
        slot
        for slot in slots
        if any(line.path == path or line.tag == "h1" for line in slot)
    ]


def longest_common_subsequence(
    sequence: Sequence[int], other: Sequence[int]
) -> list[tuple[int, int]]:
    """Return the index pairs of a longest common subsequence, using linear memory (Hirschberg, 1975)."""
    common = set(sequence) & set(other)
    left_indices, right_indices = (
        [i for i, value in enumerate(values) if value in common]
        for values in (sequence, other)
    )

    def lcs_lengths(rows: list[int], columns: list[int]) -> np.ndarray:
        values = np.array([other[i] for i in columns])
        lengths = np.zeros(len(columns) + 1, np.int32)
        for i in rows:
            lengths[1:] = np.maximum.accumulate(
                np.maximum(lengths[1:], lengths[:-1] + (values == sequence[i]))
            )
        return lengths

    def align(rows: list[int], columns: list[int]) -> list[tuple[int, int]]:
        if all(sequence[row] == other[column] for row, column in zip(rows, columns)):
            return list(zip(rows, columns))
        if len(rows) == 1:
            return [
                (rows[0], column)
                for column in columns
                if sequence[rows[0]] == other[column]
            ][:1]
        top = rows[: len(rows) // 2]
        bottom = rows[len(rows) // 2 :]
        split = np.argmax(
            lcs_lengths(top, columns) + lcs_lengths(bottom[::-1], columns[::-1])[::-1]
        )
        return align(top, columns[:split]) + align(bottom, columns[split:])

    return align(left_indices, right_indices)


def _find_template_lines(df: DataFrame) -> DataFrame:
    """Return the template line indices (``shared``) for each ``page_key`` that has a neighbour."""
    host, path = (
        F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed_df = df.select(
        "page_key", F.lower(host).alias("host"), path.alias("path"), "html"
    ).filter("host != ''")
    outlines_df = checkpoint(
        map_rows(parsed_df, _OUTLINE_SCHEMA, _build_outline).withColumn(
            "content", F.xxhash64("host", "outline")
        )
    )

    distinct_df = outlines_df.groupBy("host", "content", "outline").agg(
        F.min("path").alias("path")
    )
    page_cols = ["content", "path", "outline"]
    lead_cols = {f"next_{name}": name for name in page_cols}
    pairs_df = with_row_number(
        distinct_df, ["host"], ["path", "content"], "place", lead_cols
    ).filter("next_content IS NOT NULL")
    aligned_df = map_rows(
        pairs_df.select(*page_cols, *lead_cols),
        "content long, nearness long, shared array<int>",
        _diff_pages,
    )
    nearest_df = aligned_df.groupBy("content").agg(
        F.max_by("shared", "nearness").alias("shared")
    )
    page_keys_df = outlines_df.select("page_key", "content").distinct()
    return salted_join(page_keys_df, nearest_df, "content", "page_key").drop("content")


def _build_outline(page_key: int, host: str, path: str, html: str) -> list[tuple]:
    """Summarise a page as line hashes, line lengths (0 for boilerplate) and a hash of its title and ``h1`` headings."""

    def signed_crc32(text: str) -> int:
        return zlib.crc32(text.encode()) - (1 << 31)

    lines = extract_text_lines(html)
    headline = "\n".join(line.text for line in lines if line.tag in ("title", "h1"))
    content_lengths = [0 if line.is_furniture else len(line.text) for line in lines]
    outline = (
        [signed_crc32(line.text) for line in lines],
        content_lengths,
        signed_crc32(headline) if headline else None,
    )
    return [(page_key, host, path, outline)] if lines else []


def _diff_pages(
    content: int, path: str, page: dict, next_content: int, next_path: str, other: dict
) -> Iterator[tuple]:
    pairs = longest_common_subsequence(page["lines"], other["lines"])
    has_same_headline = (
        page["headline"] is not None and page["headline"] == other["headline"]
    )
    for side, (key, outline) in enumerate([(content, page), (next_content, other)]):
        shared_indices = [pair[side] for pair in pairs]
        shared_chars = sum(outline["own"][i] for i in shared_indices)
        total_chars = sum(outline["own"])
        is_duplicate = (
            shared_chars == total_chars
            or has_same_headline
            and 2 * shared_chars > total_chars
        )
        if not is_duplicate:
            yield key, 2 * len(commonprefix([path, next_path])) + side, shared_indices
