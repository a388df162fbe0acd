"""Heuristics for classifying an entry as a periodical issue rather than a book."""

from __future__ import annotations

from pyspark.sql import Column

from shelfwatch.functions import patterns
from shelfwatch.functions.text import ColumnOrName, to_column, contains_any

BOOK = "book"
PERIODICAL = "periodical"

# Full and partial magazine names, used when the caller does not provide a keyword list.
# A trailing comma or space is part of the keyword.
DEFAULT_KEYWORDS = (
    "Allure",
    "Cosmopolitan",
    "Elle",
    "Esquire",
    "GQ",
    "Glamour",
    "Maxim",
    "Vogue",
    "Rolling Stone",
    "Sports Illustrated",
    "National Geographic",
    "Men's Health",
    "Men's Fitness",
    "Marie Clair",
    "Harper",
    "Inked",
    "Tattoo",
    "Revolver",
    "Wired",
    "Time",
    "Newsweek",
    "People",
    "Us Weekly",
    "Star",
    "OK!",
    "OK Magazine",
    "New Yorker",
    "New York",
    "Ebony",
    "Popular Mechanics",
    "Popular Science",
    "Smithsonian",
    "Scientific American",
    "Psychology Today",
    "Economist",
    "Teen Vogue",
    "Latina",
    "Nylon",
    "FLEX",
    "Flex",
    "Hot Bike",
    "Outdoor Life",
    "Boat",
    "Surfer",
    "Surfing",
    "ESPN",
    "W,",
    "ELLE",
    "BAZAAR",
    "Black and Pink",
    "Earth First",
    "Fifth Estate",
    "Under Lock & Key",
    "2600",
    "GON,",
    "Georgia Outdoor News",
    "Men's Journal",
    "Predator Extreme",
    "Drawing,",
    "Survival",
    "Release,",
    "Bay View",
    "Hip Hop Weekly",
    "Skin and Ink",
    "Skin And Ink",
    "Super Street",
    "TVyNovelas",
    "CODE ",
    "Fangora",
    "W Magazine",
    "Black Men",
    "Tools for Freedom",
    "Artist Magazine",
    "Artists Magazine",
)


def issue_signals(lowercase_text: ColumnOrName) -> dict[str, Column]:
    """Return named periodical indicators that need no keyword list. Expects trimmed, lowercase text."""
    text = to_column(lowercase_text)
    issue_words = (*patterns.ISSUE_WORDS, *patterns.ISSUE_ABBREVIATIONS)
    return {
        "has_issue_word": contains_any(text, *issue_words)
        & text.rlike(patterns.ISSUE_WORD),
        "has_volume": text.contains("volume") & text.rlike(patterns.VOLUME_AND_ISSUE),
        "ends_month_year": text.rlike(patterns.FINAL_MONTH_YEAR)
        & ~text.rlike(patterns.PUBLISHED_MONTH),
        "has_number_sign": text.contains("#") & text.rlike(patterns.NUMBER_SIGN),
    }
