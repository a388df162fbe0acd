"""Queries that parse individual free-text entries and author names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.analysis import quality
from shelfwatch.operators import entries, keywords
from shelfwatch.operators.skew import ensure_min_parallelism
from shelfwatch.plans.sql_fragments import (
    KEYWORDS_CTE,
    MONTH,
    NOT_WORD,
    SPACE,
    WORD,
    trim,
)
from shelfwatch.sources.tables import read_table


def _read_entry_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, data_dir, "entry_texts"))


def _keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "periodical_keywords")


def parse_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each entry into title, author and publication type."""
    parsed = entries.parse_entries(
        _read_entry_texts(spark, data_dir), "text", _keywords(spark, data_dir)
    )
    return parsed.select("entry_id", "clean", "title", "author", "publication_type")


def extract_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each entry's author and report the rule that matched."""
    extracted = entries.extract_authors(
        entries.prepare_entries(_read_entry_texts(spark, data_dir))
    )
    return extracted.select("entry_id", "clean", "author", "author_rule", "via_by")


def author_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each author rule's match count and agreement with the manual labels."""
    return quality.author_rule_audit(
        _read_entry_texts(spark, data_dir), read_table(spark, data_dir, "entry_labels")
    )


def extract_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each entry's title, keeping the date for periodicals."""
    return parse_entries(spark, data_dir).drop("author")


def classify_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each entry as a book or periodical, and include the signals used."""
    return entries.classify_publications(
        _read_entry_texts(spark, data_dir), "text", _keywords(spark, data_dir)
    ).drop("text")


CLASSIFY_PUBLICATIONS_SQL = rf"""
WITH {KEYWORDS_CTE},
signals AS (
    SELECT entry_id,
        EXISTS (FROM keywords WHERE contains(lower(t), keyword)) AS has_keyword,
        regexp_matches(t, '(?i)(^|{NOT_WORD})(issue|newsletter|flyer|magazine|quarterly)($|{NOT_WORD})')
            OR regexp_matches(t, '(?i)(^|{NOT_WORD})(vol|no)\.{WORD}') AS has_issue_word,
        regexp_matches(t, '(?is)(^|{NOT_WORD})volume{SPACE}+\p{{Nd}}.*(issue|no\.|#)') AS has_volume,
        regexp_matches(t, '(?i){MONTH}{SPACE}+\p{{Nd}}{{4}}$')
            AND NOT regexp_matches(t, '(?i)published{SPACE}+{MONTH}') AS ends_month_year,
        regexp_matches(t, '#\p{{Nd}}') AS has_number_sign
    FROM (SELECT entry_id, {trim("coalesce(text, '')")} AS t FROM entry_texts)
)
SELECT *, if(has_keyword OR has_issue_word OR has_volume OR ends_month_year OR has_number_sign, 'periodical', 'book')
    AS publication_type
FROM signals"""


def match_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periodical keywords in each entry."""
    return keywords.match_keywords(
        _read_entry_texts(spark, data_dir), "text", _keywords(spark, data_dir)
    ).drop("text")


MATCH_KEYWORDS_SQL = f"""
WITH {KEYWORDS_CTE}
SELECT entry_id, coalesce(list(keyword ORDER BY keyword) FILTER (keyword IS NOT NULL), []) AS keywords,
    count(keyword) > 0 AS matched
FROM entry_texts LEFT JOIN keywords ON contains(lower(text), keyword) GROUP BY entry_id"""


def keyword_hit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and false positives (entries labelled as books) per keyword, including unmatched keywords."""
    labels = read_table(spark, data_dir, "entry_labels")
    return quality.keyword_hit_audit(
        _read_entry_texts(spark, data_dir), labels, _keywords(spark, data_dir)
    )


KEYWORD_HIT_AUDIT_SQL = f"""
WITH {KEYWORDS_CTE},
hits AS (
    SELECT entry_id, keyword, count(*) OVER (PARTITION BY entry_id) AS n_keywords
    FROM entry_texts JOIN keywords ON contains(lower(text), keyword)
)
SELECT keyword, count(entry_id) AS n_entries, count(*) FILTER (n_keywords = 1) AS n_sole,
    count(label_type) AS n_labelled, count(*) FILTER (label_type = 'book') AS n_labelled_book
FROM keywords LEFT JOIN hits USING (keyword) LEFT JOIN entry_labels USING (entry_id) GROUP BY keyword"""


def strip_date_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the publication date and any text after it from each entry."""
    return entries.strip_date_suffixes(_read_entry_texts(spark, data_dir)).drop("text")


STRIP_DATE_SUFFIXES_SQL = rf"""
SELECT entry_id,
    regexp_replace(text, replace(
        '(?is),?{SPACE}*({MONTH}(/{MONTH})?({SPACE}+##?(-##?)?)?(,|{SPACE})+####'
        || '|##?\.##?\.####|\d\d?/\d\d?/\d{{4}}|####{SPACE}*$).*', '#', '\p{{Nd}}'), '') AS stripped,
    stripped IS DISTINCT FROM text AS had_date
FROM entry_texts"""


def clean_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip publication notes, dates and stray punctuation from submitted author names."""
    authors = ensure_min_parallelism(
        read_table(spark, data_dir, "submitted_records").select("record_id", "author")
    )
    return entries.clean_authors(authors).drop("author")


CLEAN_AUTHORS_SQL = f"""
WITH steps AS (
    SELECT record_id, author,
        regexp_replace({trim("author")}, '(?is)[,.]?{SPACE}*published.*', '') AS without_note,
        regexp_replace(without_note, '(?s),?{SPACE}*{MONTH}.*', '') AS without_date,
        regexp_replace(without_date, '^"|"$', '') AS without_quote
    FROM submitted_records
)
SELECT record_id, {trim("rtrim(without_quote, ',.')")} AS cleaned_author,
    cleaned_author IS DISTINCT FROM author AS changed
FROM steps"""
