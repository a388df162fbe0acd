"""Streaming jobs that clean bulleted lists arriving as whole files or individual pages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.periodicals import DEFAULT_KEYWORDS
from shelfwatch.functions.styles import DEFAULT_STYLE, ListStyle, Style
from shelfwatch.operators import sections
from shelfwatch.operators.keywords import Keywords, prepare_keywords
from shelfwatch.operators.outline import outline_candidates
from shelfwatch.operators.skew import lookup_join
from shelfwatch.operators.versions import newest_rows
from shelfwatch.schemas import RECORD_SCHEMA, TABLE_SCHEMAS
from shelfwatch.scratch import materialize
from shelfwatch.sources import listing, raw_files
from shelfwatch.sources.documents import LINES_PER_CHUNK, PageDecoder, extract_pages
from shelfwatch.sources.stored_table import (
    DOCUMENT_BUCKETS,
    AppendTable,
    DocumentTable,
    KeyedTable,
)
from shelfwatch.sources.tables import stream_table
from shelfwatch.streaming.job import StreamingJob

_RECORDS_SCHEMA = (
    f"doc_id bigint, line_no bigint, state string, {RECORD_SCHEMA}, written boolean"
)
_SECTIONS_SCHEMA = f"{sections.PARSED_SCHEMA}, revision int"


class DocumentInbox(StreamingJob):
    """Cleans each document with the given file extension in ``<inbox>/<state>/`` exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        path: str,
        keywords: Keywords = DEFAULT_KEYWORDS,
        ending: str = "txt",
        decoder: PageDecoder | None = None,
        style: Style = DEFAULT_STYLE,
    ):
        super().__init__(spark, inbox, path)
        self._keywords = prepare_keywords(spark, keywords)
        self._ending = ending
        self._decoder = decoder
        self._style = style
        self._records = AppendTable(spark, f"{path}/records", _RECORDS_SCHEMA)
        self._quarantine = AppendTable(
            spark, f"{path}/quarantine", raw_files.QUARANTINE_SCHEMA
        )
        self._passed_over = AppendTable(
            spark, f"{path}/passed_over", raw_files.QUARANTINE_SCHEMA
        )

    def settings(self) -> dict[str, str]:
        return listing.small_file_settings(self.spark)

    def source(self) -> DataFrame:
        return listing.stream_new_files(self.spark, self.inbox, self._ending)

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        files_df = listing.list_batch_files(batch_df, self.inbox)
        pages_df = materialize(
            extract_pages(files_df, self._ending, self._decoder, LINES_PER_CHUNK)
        )
        states_df = pages_df.where(F.col("page_no") == 1).select("doc_id", "state")
        records_df = outline_candidates(
            raw_files.filter_readable(pages_df),
            self._keywords,
            states_df,
            style=self._style,
        )
        self._records.add(records_df, batch_label)
        self._quarantine.add(raw_files.quarantined(pages_df), batch_label)

    def sweep(self) -> None:
        """Scan the inbox for empty and hidden files, which never appear in a micro-batch."""
        skipped_df = raw_files.quarantined(
            listing.list_files(self.spark, self.inbox, self._ending).files
        )
        self._passed_over.add(
            skipped_df.join(self._passed_over.read(), "doc_id", "left_anti")
        )

    def records(self) -> DataFrame:
        """Return one record per entry so far; ``written`` is false where the title is too short to publish."""
        return self._records.read()

    def quarantine(self) -> DataFrame:
        """Return the undecodable files so far, plus the empty and hidden files as of the last ``sweep``."""
        return raw_files.restore_original_names(
            self._quarantine.read().union(self._passed_over.read()), self.inbox
        )


class PageInbox(StreamingJob):
    """Maintains each document's entries, handling late, duplicate and out-of-order pages.

    A late page can change the line number, year and text of any entry after it. Entries are therefore stored
    relative to their section of the document, and each micro-batch parses and updates only the affected
    sections. ``n_buckets``, ``pages_per_section`` and ``style`` must not change for a given ``path``.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        path: str,
        n_buckets: int = DOCUMENT_BUCKETS,
        pages_per_section: int = sections.PAGES_PER_SECTION,
        style: ListStyle = DEFAULT_STYLE,
    ):
        super().__init__(spark, inbox, path)
        self._pages_per_section = pages_per_section
        self._style = style
        keep_latest_revision = partial(
            newest_rows, keys=sections.SECTION_KEY, version=["revision"]
        )
        self._pages = DocumentTable(
            spark, f"{path}/pages", TABLE_SCHEMAS["list_pages"], n_buckets, ["page_no"]
        )
        self._sections = KeyedTable(
            spark,
            f"{path}/sections",
            _SECTIONS_SCHEMA,
            sections.SECTION_KEY,
            keep_latest_revision,
            split_by="is_inner",
        )

    def source(self) -> DataFrame:
        return stream_table(self.spark, self.inbox, "list_pages")

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        self._pages.add(batch_df, batch_label)
        new_pages_df = sections.with_section(batch_df, self._pages_per_section)
        affected_sections_df = materialize(
            new_pages_df.select(*sections.SECTION_KEY).distinct()
        )
        # Use each section's first and last page number so that the read covers whole sections.
        page_bounds = F.array(
            *(
                F.col("section") * self._pages_per_section + n
                for n in (0, self._pages_per_section - 1)
            )
        )
        stored_df = self._pages.read_around(
            affected_sections_df.withColumn("page_no", F.explode(page_bounds))
        )
        stored_df = sections.with_section(stored_df, self._pages_per_section)
        # Spark would repeat a semi join for every bucket read, whereas an inner join runs once.
        pages_df = lookup_join(
            stored_df, affected_sections_df, sections.SECTION_KEY, "inner"
        )
        parsed_df = sections.parse_sections(
            pages_df, self._pages_per_section, self._style
        )
        self._sections.add(
            parsed_df.withColumn("revision", F.lit(self._pages.version())), batch_label
        )

    def entries(self) -> DataFrame:
        """Return the entries parsed from all pages received so far."""
        while True:
            version = self._sections.version()
            # Every section revision has boundary lines, so those few rows identify the latest revision.
            boundaries_df = self._sections.read("not is_inner")
            revisions_df = self._sections.unmerged()
            # Retry if a running job committed a batch between the two listings.
            if version == self._sections.version():
                return sections.merge_sections(boundaries_df, self._style, revisions_df)
