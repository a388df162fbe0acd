"""Parse free-text entries into title, author and publication type. Parsing itself is row-wise and adds no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import titles
from shelfwatch.functions.authors import (
    author_by_rule,
    clean_author,
    first_fitting_rule,
    is_explicit_credit,
)
from shelfwatch.functions.periodicals import (
    BOOK,
    DEFAULT_KEYWORDS,
    PERIODICAL,
    issue_signals,
)
from shelfwatch.functions.styles import DEFAULT_STYLE, Style, strip_marker
from shelfwatch.functions.text import contains_any, null_to_empty, trim
from shelfwatch.operators.barrier import with_computed_columns
from shelfwatch.operators.keywords import Keywords, flag_keywords


def classify_publications(
    df: DataFrame, col: str = "text", keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Add ``publication_type`` and five signal columns. An entry is a periodical if any signal is true."""
    lowercased = with_computed_columns(
        df, {"lowered": F.lower(trim(null_to_empty(col)))}
    )
    signals = {"has_keyword": F.col("matched"), **issue_signals("lowered")}
    # Keyword matching is the most expensive check, so it goes last, where short-circuiting often skips it.
    is_periodical = F.expr(" or ".join(reversed(signals)))
    return (
        flag_keywords(lowercased, keywords)
        .withColumns(signals)
        .withColumn(
            "publication_type", F.when(is_periodical, PERIODICAL).otherwise(BOOK)
        )
        .drop("lowered", "matched")
    )


def strip_date_suffixes(df: DataFrame, col: str = "text") -> DataFrame:
    """Add ``stripped``, the text before its first date, and a ``had_date`` flag."""
    stripped = with_computed_columns(df, {"stripped": titles.strip_date_suffix(col)})
    return stripped.withColumn("had_date", ~F.equal_null("stripped", col))


def clean_authors(df: DataFrame, col: str = "author") -> DataFrame:
    """Add ``cleaned_author``, the name without notes, dates and stray punctuation, and a ``changed`` flag."""
    cleaned = with_computed_columns(df, {"cleaned_author": clean_author(col)})
    return cleaned.withColumn("changed", ~F.equal_null("cleaned_author", col))


def extract_authors(df: DataFrame, col: str = "clean") -> DataFrame:
    """Add ``author``, the matching ``author_rule``, and ``via_by``, which flags an explicit author credit.

    The first matching rule is used, even if the extracted name is empty after cleaning.
    """
    lowercased = df.withColumn("lowered", F.lower(col))
    with_rule = with_computed_columns(
        lowercased, {"author_rule": first_fitting_rule(col, "lowered")}
    ).drop("lowered")
    with_author = with_computed_columns(
        with_rule, {"author": author_by_rule(col, "author_rule")}
    )
    return with_author.withColumn("via_by", is_explicit_credit("author_rule"))


def extract_titles(
    df: DataFrame,
    col: str = "clean",
    keep_date_col: str | None = None,
    via_by_col: str = "via_by",
) -> DataFrame:
    """Add ``title`` by stripping credits, enclosing quotes and, unless ``keep_date_col`` is true, the date."""
    title = F.col("title")
    steps = (
        (contains_any("lowered", "published"), titles.strip_colon_credit),
        (contains_any("lowered", "by", "author"), titles.strip_byline),
        (
            ~F.col(keep_date_col) if keep_date_col else F.lit(True),
            titles.strip_date_suffix,
        ),
        (F.lit(True), titles.strip_separators),
    )
    stripped = df.withColumns(
        {"lowered": F.lower(col), "title": titles.strip_possessive_and_quotes(col)}
    )
    for condition, step in steps:
        stripped = stripped.withColumn(
            "title", F.when(condition, step(title)).otherwise(title)
        )
    # Without this barrier, the remaining steps would make the generated method too large for the JVM to compile.
    stripped = with_computed_columns(stripped, {"title": title}).drop("lowered")
    without_author = F.when(
        ~F.col(via_by_col) & title.contains(","), titles.strip_trailing_name(title)
    ).otherwise(title)
    return with_computed_columns(
        stripped, {"title": titles.strip_trailing_quotes(without_author)}
    )


def prepare_entries(
    df: DataFrame, col: str = "text", style: Style = DEFAULT_STYLE
) -> DataFrame:
    """Add ``clean``, the input to author and title extraction: trimmed, non-null text without its list marker."""
    return df.withColumn("clean", strip_marker(trim(null_to_empty(col)), style))


def parse_entries(
    df: DataFrame,
    col: str = "text",
    keywords: Keywords = DEFAULT_KEYWORDS,
    keep_date_col: str | None = None,
    style: Style = DEFAULT_STYLE,
) -> DataFrame:
    """Add ``clean``, ``title``, ``author``, ``author_rule`` and ``publication_type``.

    Dates are kept in periodical titles, where they identify the issue, and stripped from book titles. A non-null
    value in the boolean ``keep_date_col`` overrides this default.
    """
    override_cols = [keep_date_col] if keep_date_col else []
    parsed = (
        classify_publications(df, col, keywords)
        .withColumn(
            "date_stays",
            F.coalesce(*override_cols, F.col("publication_type") == PERIODICAL),
        )
        .transform(prepare_entries, col, style)
        .transform(extract_authors)
        .transform(extract_titles, keep_date_col="date_stays")
    )
    added_cols = ("clean", "title", "author", "author_rule", "publication_type")
    return parsed.select(
        *(name for name in df.columns if name not in added_cols), *added_cols
    )
