"""Process documents in order without loading a whole document into memory.

Document sizes are skewed: one can hold a large share of all pages. Pages are therefore shuffled only once, by
document and *run* (a short range of page numbers). Within each partition, pages are deduplicated and each run is
split into *blocks* of bounded byte size. No row or window over lines holds more than one block.

Cross-block state is shuffled as one small summary row per block: its line count, its last headings, and the
leading and trailing lines that may belong to an item in an adjacent block. These boundary lines extend to the first
marker, blank line or year, so a span of text without any of those is processed by a single task.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfwatch.functions import lines
from shelfwatch.functions.arrays import index_range, slice_range
from shelfwatch.functions.styles import (
    DEFAULT_STYLE,
    Style,
    matches_style,
    strip_marker,
)
from shelfwatch.functions.text import null_to_empty, trim
from shelfwatch.operators.skew import repartition_by_size

# A block ends at the end of its run of PAGES_PER_BLOCK page numbers, or after the page that takes it past BLOCK_BYTES.
PAGES_PER_BLOCK = 64
BLOCK_BYTES = 256 << 10
# Target stored page bytes per task. Each task sorts its lines, which are many times larger than the compressed pages.
TASK_BYTES = 8 << 20

_RUN_KEY = ("doc_id", "run")
BLOCK_KEY = (*_RUN_KEY, "block")
_ITEM_SCHEMA = "struct<at: int, line_type: string, text: string>"


def block_window() -> WindowSpec:
    """Return a window partitioned by block and ordered by line number."""
    return Window.partitionBy(*BLOCK_KEY).orderBy("line_no")


def running_block_window() -> WindowSpec:
    """Return a window from the start of the block through the current line."""
    return block_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_blocks_window() -> WindowSpec:
    """Return a window over the document's preceding blocks, for a DataFrame with one row per block."""
    return (
        Window.partitionBy("doc_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def assign_page_blocks(pages: DataFrame, pages_per_block: int) -> DataFrame:
    """Partition pages by run, deduplicate them, and add ``block``, ``lines_before`` (within the run) and ``ends_run``.

    Block IDs are increasing but not consecutive. Pages with a null ``doc_id`` or ``page_no`` are dropped.
    """
    run_window = Window.partitionBy(*_RUN_KEY).orderBy("page_no", F.desc("text"))
    preceding_pages = run_window.rowsBetween(Window.unboundedPreceding, -1)
    n_bytes = F.octet_length("text")
    max_blocks_per_run = pages_per_block * 2**31 // BLOCK_BYTES
    n_lines = n_bytes - F.octet_length(F.replace("text", F.lit("\n"))) + 1
    block = F.col("run") * max_blocks_per_run + F.zeroifnull(
        F.floor(F.sum(n_bytes).over(preceding_pages) / BLOCK_BYTES)
    )
    lines_before = F.zeroifnull(F.sum(n_lines).over(preceding_pages))
    ends_run = F.isnull(F.lead("page_no").over(run_window))
    pages_with_run = _with_run(pages, pages_per_block).select(
        *_RUN_KEY, "page_no", null_to_empty("text").alias("text")
    )
    return (
        repartition_by_size(pages_with_run, _RUN_KEY, TASK_BYTES)
        .withColumn("previous_page", F.lag("page_no").over(run_window))
        .where("previous_page IS DISTINCT FROM page_no")
        .withColumns(
            {"block": block, "lines_before": lines_before, "ends_run": ends_run}
        )
        .drop("previous_page")
    )


def _with_run(pages: DataFrame, pages_per_block: int) -> DataFrame:
    # Filter null keys explicitly. Otherwise Spark filters them for only some consumers of the shuffle and shuffles twice.
    valid_pages = pages.where("doc_id IS NOT NULL AND page_no IS NOT NULL")
    return valid_pages.withColumn(
        "run", F.zeroifnull(F.floor(F.col("page_no") / pages_per_block))
    )


@cache
def _item_steps(style: Style) -> list[dict[str, Column]]:
    texts, line_types = F.col("texts"), F.col("kinds")

    def is_break(idx: Column) -> Column:
        return (idx == 0) | lines.is_boundary(
            line_types[idx], texts[idx], texts[idx - 1], style
        )

    def get_segment_end(starts_col: str, idx: Column) -> Column:
        return F.coalesce(F.get(starts_col, idx + 1), F.size(texts))

    def get_item_starts(start: Column, idx: Column) -> Column:
        return F.when(
            line_types[start] == lines.OTHER,
            F.sequence(start, get_segment_end("breaks", idx) - 1),
        ).otherwise(F.array(start))

    def build_item(start: Column, idx: Column) -> Column:
        end = get_segment_end("firsts", idx)
        text = F.when(end == start + 1, texts[start]).otherwise(
            F.array_join(slice_range(texts, start, end), " ")
        )
        return F.struct(
            start.alias("at"), line_types[start].alias("line_type"), text.alias("text")
        )

    return [
        {
            "texts": F.transform("lines", trim),
            "kinds": F.transform("lines", lambda line: lines.line_type(line, style)),
        },
        {"breaks": F.filter(index_range(F.size(texts)), is_break)},
        {"firsts": F.flatten(F.transform("breaks", get_item_starts))},
        {"items": F.transform("firsts", build_item)},
    ]


def with_items(blocks: DataFrame, style: Style) -> DataFrame:
    """Parse the raw ``lines`` array into ``items``, and add ``breaks``, the indexes of non-continuation lines.

    Each item has ``at`` (the index of its first line), its ``line_type`` and its trimmed ``text``. A line with a marker
    is merged with the following lines up to the next break. Every other line becomes a separate item.
    """
    return reduce(lambda df, step: df.withColumns(step), _item_steps(style), blocks)


def _flag_single_block_documents(
    blocks: DataFrame, pages: DataFrame, pages_per_block: int, single_run: bool
) -> DataFrame:
    """Add ``is_alone``: true if the block covers all of run 0 and its document has no other run (the common case).

    Documents with other runs are identified from page numbers, in parallel with the page shuffle.
    """
    if single_run:
        return blocks.withColumn("is_alone", F.expr("start = 0 AND ends_run"))
    other_run_pages = pages.where(~F.col("page_no").between(0, pages_per_block - 1))
    # Avoid a literal run: the optimizer would remove it from the join keys and reshuffle the blocks by document.
    other_run_docs = (
        other_run_pages.selectExpr("doc_id", "page_no * 0L AS run")
        .distinct()
        .withColumn("is_longer", F.lit(True))
    )
    is_only_block = F.expr("run = 0 AND start = 0 AND ends_run AND is_longer IS NULL")
    return blocks.join(
        other_run_docs.hint("shuffle_hash"), list(_RUN_KEY), "left"
    ).withColumn("is_alone", is_only_block)


def _summarise_blocks(blocks: DataFrame, style: Style) -> DataFrame:
    """Summarise each block's cross-block state. Line parsing is skipped for single-block documents.

    ``n_lead`` counts the leading lines that could continue an earlier item; ``lead`` holds their pages, truncated to
    those lines. ``tail`` is the item still open at the end of the block. ``headings`` holds the last headings before it.
    """
    first_item = F.get("items", 0)
    last_item = F.try_element_at("items", F.lit(-1))
    first_segment_end = F.coalesce(F.get("breaks", 1), F.size("texts"))
    boundary_cols = {
        "n_lead": F.when(
            (first_item["line_type"] == lines.OTHER) & (first_item["text"] != ""),
            first_segment_end,
        ),
        "tail": F.when(last_item["line_type"] != lines.OTHER, last_item),
    }

    def truncate_to_lead(page: Column) -> Column:
        n_lead_lines = (F.col("start") + F.col("n_lead") - page["lines_before"]).cast(
            "int"
        )
        text = F.call_function(
            "substring_index", page["text"], F.lit("\n"), n_lead_lines
        )
        return F.when(n_lead_lines > 0, page.withField("text", text))

    complete_items = F.slice(
        "items", 1, F.size("items") - F.isnotnull("tail").cast("int")
    )
    return (
        blocks.withColumn(
            "lines",
            F.when(~F.col("is_alone"), F.split(F.concat_ws("\n", "pages.text"), "\n")),
        )
        .transform(with_items, style)
        .withColumns(boundary_cols)
        .select(
            *(
                *BLOCK_KEY,
                *style.columns,
                "start",
                "n_lead",
                "tail",
                F.size("texts").alias("n_lines"),
            ),
            F.array_compact(F.transform("pages", truncate_to_lead)).alias("lead"),
            matches_style(first_item["text"], style, "year_header").alias(
                "starts_with_year"
            ),
            last_item["text"].endswith(",").alias("ends_in_comma"),
            _find_last_headings(complete_items, style).alias("headings"),
        )
    )


def _find_last_headings(items: Column, style: Style) -> Column:
    """Return the last item that sets a year (``year``) and the last that starts or ends a series (``parent``)."""

    def update_headings(acc: Column, item: Column) -> Column:
        clean_text = strip_marker(item["text"], style)
        is_year = matches_style(clean_text, style, "year_header")
        year = F.when(F.isnotnull(lines.year_header_value(is_year, clean_text)), item)
        parent = F.coalesce(
            acc["parent"], F.when((item["line_type"] == lines.BULLET) | is_year, item)
        )
        return F.when(
            F.isnull(acc["year"]), F.struct(year.alias("year"), parent.alias("parent"))
        ).otherwise(acc)

    return F.aggregate(
        F.reverse(items),
        F.lit(None).cast(f"struct<year: {_ITEM_SCHEMA}, parent: {_ITEM_SCHEMA}>"),
        update_headings,
    )


def _reassign_leading_lines(summaries: DataFrame, style: Style) -> DataFrame:
    """Move each block's leading continuation lines to the block where their item starts, as ``borrowed`` pages.

    ``shift`` is the offset from run to document line numbers, and ``n_given`` counts the lines moved out of a block.
    """
    follows_comma = F.last("ends_in_comma").over(preceding_blocks_window())
    offset_cols = {
        "n_lead": F.zeroifnull(
            F.when(~F.col("starts_with_year") | follows_comma, F.col("n_lead"))
        ),
        "shift": F.zeroifnull(F.sum("n_lines").over(preceding_blocks_window()))
        - F.col("start"),
    }
    # A block with only continuation lines yields null, so the previous owner is carried forward.
    open_item_block = F.expr(
        "if(n_lead < n_lines, array(if(tail IS NULL, NULL, block)), NULL)"
    )
    owner = F.last(open_item_block, ignorenulls=True).over(preceding_blocks_window())[0]
    block_fields = ", ".join(
        [
            "run, start, shift, tail, headings, if(owner IS NULL, 0, n_lead) AS n_given",
            *style.columns,
        ]
    )
    block_row_sql = f"struct(block, struct({block_fields}) AS own, NULL AS lent)"
    owner_row_sql = f"struct(if(n_lead > 0, owner, NULL) AS block, NULL AS own, {_shift_line_offsets_sql('lead')} AS lent)"
    return (
        summaries.withColumns(offset_cols)
        .withColumn("owner", owner)
        .selectExpr("doc_id", f"inline(array({block_row_sql}, {owner_row_sql}))")
        .where("block IS NOT NULL")
        .groupBy("doc_id", "block")
        .agg(
            F.first("own", ignorenulls=True).alias("own"),
            F.flatten(F.collect_list("lent")).alias("lent"),
        )
        .selectExpr("doc_id", "block", "own.*", "sort_array(lent) AS borrowed")
    )


def _shift_line_offsets_sql(pages_col: str) -> str:
    return f"transform({pages_col}, page -> struct(page.page_no, page.lines_before + shift AS lines_before, page.text))"


def _propagate_headings(blocks: DataFrame, style: Style) -> DataFrame:
    """Add ``inherited``: the ``ban_year`` and ``series`` in effect at the start of each block."""

    def get_previous_heading(name: str) -> Column:
        heading = F.col("headings")[name]
        item = F.coalesce(
            F.col("seam")[name], F.when(heading["at"] >= F.col("n_given"), heading)
        )
        return F.last(
            item.withField("line_no", F.expr("shift + start + 1") + item["at"]), True
        ).over(preceding_blocks_window())

    continuation_lines = F.flatten(
        F.transform("borrowed.text", lambda text: F.split(text, "\n"))
    )
    merged_tail = F.col("tail").withField(
        "text", F.concat_ws(" ", "tail.text", F.transform(continuation_lines, trim))
    )
    parent_text = strip_marker("parent.text", style)
    starts_series = lines.is_series_header(
        F.col("parent.line_type"), parent_text, style
    )
    inherited = F.struct(
        lines.year_header_value(F.lit(True), strip_marker("year.text", style)).alias(
            "ban_year"
        ),
        lines.series_header_context(
            starts_series, F.col("parent.line_no"), parent_text
        ).alias("series"),
    )
    return (
        blocks.withColumn("seam", _find_last_headings(F.array(merged_tail), style))
        .withColumns({name: get_previous_heading(name) for name in ("year", "parent")})
        .withColumn("inherited", inherited)
    )


def build_linked_blocks(
    pages: DataFrame,
    pages_per_block: int = PAGES_PER_BLOCK,
    style: Style = DEFAULT_STYLE,
    documents: DataFrame | None = None,
    single_run: bool = False,
    listed_only: bool = False,
) -> DataFrame:
    """Return one self-contained row per ``BLOCK_KEY``. No item spans two blocks.

    The ``pages`` column holds each page's ``page_no``, ``lines_before`` and ``text``. A block owns the lines from
    ``first_line`` onwards; earlier lines continue an item from a previous block and are appended to that block's pages.
    ``inherited`` seeds ``forward_fill``. ``document`` is the matching row of ``documents``, which must be unique by
    ``doc_id`` and include ``state`` if the style depends on it. Set ``single_run`` only if no document spans
    multiple runs; it skips the scan that detects such documents. With ``listed_only``, documents
    missing from ``documents`` are dropped.
    """
    if documents is None and style.columns:
        raise ValueError(
            "Styles by state need documents that give each doc_id its state."
        )
    sorted_pages = F.sort_array(
        F.collect_list(F.struct("page_no", "lines_before", "text"))
    ).alias("pages")
    boundary_aggs = F.min("lines_before").alias("start"), F.bool_or("ends_run").alias(
        "ends_run"
    )
    blocks = (
        assign_page_blocks(pages, pages_per_block)
        .groupBy(*BLOCK_KEY)
        .agg(sorted_pages, *boundary_aggs)
    )
    if style.columns:
        runs = _with_run(pages, pages_per_block).select(*_RUN_KEY).distinct()
        run_styles = runs.join(documents.select("doc_id", *style.columns), "doc_id")
        blocks = blocks.join(run_styles.hint("shuffle_hash"), list(_RUN_KEY), "left")

    summaries = _summarise_blocks(
        _flag_single_block_documents(blocks, pages, pages_per_block, single_run), style
    )
    links = _propagate_headings(_reassign_leading_lines(summaries, style), style)
    join_type = "inner" if listed_only else "left"
    if documents is None:
        links = links.withColumn("document", F.lit(None))
    else:
        links = links.join(
            documents.select("doc_id", F.struct("*").alias("document")),
            "doc_id",
            join_type,
        )
    join_keys = ("doc_id AS own_doc", "run AS own_run", "block AS own_block")
    links = links.selectExpr(
        *join_keys, "shift", "n_given", "borrowed", "inherited", "document"
    )

    # Using block as a third equi-join key would reshuffle the pages. With the subtraction, only the small side is shuffled.
    join_condition = F.expr(
        "doc_id = own_doc AND run = own_run AND block - own_block = 0"
    )
    return blocks.join(
        links.hint("shuffle_hash"), join_condition, join_type
    ).selectExpr(
        *(*BLOCK_KEY, *style.columns, "document", "inherited"),
        "zeroifnull(shift + start + n_given) + 1 AS first_line",
        f"concat({_shift_line_offsets_sql('pages')}, borrowed) AS pages",
    )


def forward_fill(items: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add a column per expression with its last non-null value up to and including the current row.

    Each block is seeded from the field of the same name in ``inherited``, or with null if that column is absent.
    """
    filled = {
        name: F.last(expr, ignorenulls=True).over(running_block_window())
        for name, expr in columns.items()
    }
    if "inherited" in items.columns:
        filled = {
            name: F.coalesce(expr, F.col("inherited")[name])
            for name, expr in filled.items()
        }
    return items.withColumns(filled)
