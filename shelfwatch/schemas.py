"""The five-column record schema and the declared schemas of the input tables."""

# Columns of a cleaned list. ``date`` is a string (yyyy or yyyy-MM-dd) so a year-only value is not coerced to 1 January.
RECORD_COLUMNS = ("title", "author", "date", "publication_type", "rejection_reason")
RECORD_SCHEMA = ", ".join(f"{name} string" for name in RECORD_COLUMNS)

# Labels for a missing source value and for a rolled-up dimension in a subtotal row.
UNKNOWN = "unknown"
ALL = "all"

# Per-state formatting rules for bulleted lists; see ``StateStyles``.
STYLE_SCHEMA = (
    "state string, bullets string, max_indent int, sub_bullets string, first_year int, last_year int, "
    "year_prefixes string, series_words string"
)

TABLE_SCHEMAS = {
    "prison_systems": "state string, state_name string, request_status string, requested_on date",
    "periodical_keywords": "keyword string",
    "column_mappings": "state string, source_column string, target_column string",
    "deliveries": "doc_id bigint, list_id bigint, state string, file_name string, received_at timestamp",
    "source_files": "doc_id bigint, state string, file_name string, content binary",
    "list_pages": "doc_id bigint, page_no int, text string",
    "review_rows": (
        "doc_id bigint, row_no int, state string, publication string, writer string, reviewed string, "
        "media string, decision string, reason string, received_at timestamp"
    ),
    "submitted_records": (
        f"record_id bigint, doc_id bigint, line_no bigint, state string, {RECORD_SCHEMA}, submitted_at timestamp"
    ),
    "record_corrections": (
        "correction_id bigint, record_id bigint, change_kind string, state string, "
        f"{RECORD_SCHEMA}, corrected_at timestamp"
    ),
    "entry_texts": "entry_id bigint, text string",
    "entry_labels": "entry_id bigint, label_type string, label_author string, held_out boolean",
    "flagged_titles": "flag_id bigint, title string, state string, note string, flagged_at timestamp",
    "reason_labels": "record_id bigint, label_theme string, held_out boolean",
}
