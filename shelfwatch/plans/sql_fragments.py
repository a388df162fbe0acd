"""DuckDB SQL fragments shared by the ``*_SQL`` statements of the named queries."""

SPACE = r"[\t-\r\x{85}\pZ]"
WORD = r"[\pL\pM\p{Nd}_]"
NOT_WORD = r"[^\pL\pM\p{Nd}_]"
MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
RECORD_COLUMNS_SQL = "title, author, date, publication_type, rejection_reason"


def trim(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def squish(expr: str) -> str:
    """Return SQL that trims a string and collapses internal whitespace to single spaces."""
    return f"trim(regexp_replace({expr}, '{SPACE}+', ' ', 'g'), ' ')"


def normalize_key(expr: str) -> str:
    """Return SQL that normalizes whitespace and converts to lowercase."""
    return f"lower({squish(expr)})"


def is_blank(expr: str) -> str:
    """Return a SQL predicate that matches null, empty or whitespace-only strings."""
    return f"coalesce(regexp_full_match({expr}, '{SPACE}*'), true)"


def words(expr: str) -> str:
    """Return SQL that extracts the distinct alphanumeric tokens."""
    return rf"list_distinct(regexp_extract_all({expr}, '[\pL\p{{Nd}}]+'))"


def date_shape(expr: str) -> str:
    """Return SQL that detects the format of a whitespace-normalized date string."""
    return rf"""CASE
        WHEN coalesce({expr}, '') = '' THEN 'missing'
        WHEN regexp_full_match({expr}, '\d{{4}}') THEN 'year'
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN 'iso'
        WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d{{4}}') THEN 'slash'
        WHEN regexp_full_match({expr}, '\d\d?\.\d\d?\.\d{{4}}') THEN 'dot'
        WHEN regexp_full_match({expr}, '(?i){MONTH} \d\d?, \d{{4}}') THEN 'month_name'
        ELSE 'other' END"""


def parse_date(expr: str) -> str:
    """Return SQL that parses a whitespace-normalized full date in any supported format (null if invalid)."""
    return f"""CASE WHEN {date_shape(expr)} IN ('iso', 'slash', 'dot', 'month_name') AND NOT contains({expr}, '0000')
        THEN try_strptime({expr}, ['%Y-%m-%d', '%m/%d/%Y', '%m.%d.%Y', '%B %d, %Y'])::DATE END"""


def parse_iso_date(expr: str) -> str:
    """Return SQL that parses a strict yyyy-MM-dd date (null if invalid)."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND NOT starts_with({expr}, '0000')
        THEN try_cast({expr} AS DATE) END"""


def is_valid_date(expr: str) -> str:
    """Return a SQL predicate that matches a four-digit year or a valid yyyy-MM-dd date."""
    return rf"coalesce(regexp_full_match({expr}, '\d{{4}}') OR {parse_iso_date(expr)} IS NOT NULL, false)"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


IS_BAN = (
    f"coalesce({normalize_key('decision')}, '') IN ('', 'denied', 'rejected', 'banned')"
)
IS_RELEASE = f"coalesce({normalize_key('decision')}, '') IN ('approved', 'allowed', 'overturned')"

# Common table expressions.
KEYED_RECORDS_CTE = f"""keyed AS (
    SELECT *, {normalize_key("title")} AS title_key FROM submitted_records WHERE NOT {is_blank("title")}
)"""

RULINGS_CTE = f"""rulings AS (
    SELECT state, title_key, {IS_BAN} AS is_banned, {parse_date("tidy_date")} AS review_day, doc_id, row_no, received_at
    FROM (SELECT DISTINCT *, {normalize_key("publication")} AS title_key, {squish("reviewed")} AS tidy_date FROM review_rows)
    WHERE title_key <> '' AND ({IS_BAN} OR {IS_RELEASE})
)"""

KEYWORDS_CTE = "keywords AS (SELECT DISTINCT lower(keyword) AS keyword FROM periodical_keywords WHERE keyword <> '')"


def build_outline_ctes(
    pages_table: str = "list_pages",
    bullets: str = "•",
    max_indent: int = 4,
    sub_bullets: str = "o",
    year_pattern: str = r"20\d\d",
    series_pattern: str = "series",
) -> str:
    """Build the CTEs that parse ``pages_table`` into ``entries``, using windows partitioned by document."""
    return rf"""
split_pages AS (
    SELECT DISTINCT doc_id, page_no, string_split(coalesce(text, ''), chr(10)) AS parts FROM {pages_table}
),
lines AS (
    SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY page_no, position) AS line_no, page_no, raw,
        {trim("raw")} AS text,
        CASE WHEN regexp_matches(raw, '^{SPACE}{{0,{max_indent}}}[{bullets}]') THEN 'bullet'
             WHEN regexp_matches(raw, '^{SPACE}+[{sub_bullets}]{SPACE}') THEN 'sub_bullet' ELSE 'other' END AS line_type
    FROM (SELECT doc_id, page_no, unnest(parts) AS raw, generate_subscripts(parts, 1) AS position FROM split_pages)
),
runs AS (
    SELECT *, count(*) FILTER (is_boundary) OVER (PARTITION BY doc_id ORDER BY line_no) AS run_no
    FROM (
        SELECT *, line_type <> 'other' OR text = '' OR (regexp_full_match(text, '{year_pattern}')
            AND NOT ends_with(lag(text, 1, '') OVER (PARTITION BY doc_id ORDER BY line_no), ',')) AS is_boundary
        FROM lines
    )
),
grouped AS (
    SELECT *, if(first_value(line_type) OVER run <> 'other', first_value(line_no) OVER run, line_no) AS item_no
    FROM runs WINDOW run AS (PARTITION BY doc_id, run_no ORDER BY line_no)
),
items AS (
    SELECT doc_id, item_no AS line_no, min(page_no) AS page_no, arg_min(line_type, grouped.line_no) AS line_type,
        string_agg(text, ' ' ORDER BY grouped.line_no) AS text, count(*) AS n_lines
    FROM grouped WHERE text <> '' GROUP BY doc_id, item_no
),
tagged AS (
    SELECT *, regexp_full_match(clean, '{year_pattern}') AS is_year_header,
        line_type = 'bullet' AND regexp_matches(clean, '(?i)(^|{NOT_WORD}){series_pattern}($|{NOT_WORD})')
            AND NOT regexp_matches(clean, '(?i){MONTH}{SPACE}+\p{{Nd}}{{1,2}},?{SPACE}*\p{{Nd}}{{4}}')
            AS is_series_header
    FROM (SELECT *, regexp_replace(text, '^[{bullets}{sub_bullets}]{SPACE}*', '') AS clean FROM items)
),
filled AS (
    SELECT *, last_value(if(is_year_header, right(clean, 4), NULL) IGNORE NULLS) OVER so_far AS ban_year,
        max(if(is_year_header OR line_type = 'bullet', line_no, NULL)) OVER so_far AS parent_line,
        NOT is_year_header AND NOT is_series_header
            AND (line_type <> 'other' OR regexp_matches(clean, '^[{bullets}{sub_bullets}]')) AS is_entry
    FROM tagged WINDOW so_far AS (PARTITION BY doc_id ORDER BY line_no)
),
series AS (
    SELECT doc_id, line_no AS series_line,
        nullif({trim(f"regexp_replace(clean, '(?is)(:|{SPACE}by{SPACE}).*', '')")}, '') AS series_title
    FROM tagged WHERE is_series_header
),
entries AS (
    SELECT f.doc_id, line_no, line_type, clean AS text, ban_year, series_line, series_title
    FROM filled f LEFT JOIN series s
        ON s.doc_id = f.doc_id AND s.series_line = if(line_type = 'sub_bullet', parent_line, NULL)
    WHERE is_entry
)"""
