"""Java regular expressions for parsing bulleted ban lists.

Unbounded groups use possessive quantifiers (``*+``, ``++``). Java matches those iteratively and
all others recursively, which overflows the stack on an entry of a few thousand words. Where
only the first "by" or colon can lead to a match, an atomic group (``(?>``) prevents Java from
rescanning the rest of the text for each later occurrence.
"""

import re

from shelfwatch.functions.dates import MONTH_NAMES

# \s, \d and \b are Unicode-aware, and the dot also matches line breaks. The keywords are all English,
# so the faster ASCII-only case folding is sufficient.
EXACT_CASE = "(?sU)"
ANY_CASE = "(?isU-u)"

# Match whitespace only from the start of a run. Retrying at each later position would take quadratic time.
_GAP = r"(?<!\s)\s*+"
_SPACES = r"(?<!\s)\s++"

# The lookahead rejects most positions without trying all twelve alternatives.
MONTH = rf"(?:(?=[JFMASOND][aepuco])(?:{'|'.join(MONTH_NAMES)}))"

# List structure. The sub-bullet marker is the letter o, which is how word processors export it.
BULLET = EXACT_CASE + r"\A\s{0,4}•"
SUB_BULLET = EXACT_CASE + r"\A\s+o\s"
MARKER = EXACT_CASE + r"\A[•o]\s*"
YEAR_HEADER = r"\A20[0-9]{2}\z"

# Word boundaries, where a word consists of letters, marks, digits and underscores. {1,2} lets
# Java's lookbehind span a UTF-16 surrogate pair.
WORD_CHARACTER = r"[\p{L}\p{M}\p{Nd}_]"
WORD_START = rf"(?<!{WORD_CHARACTER}{{1,2}})"
WORD_END = rf"(?!{WORD_CHARACTER})"

# Series headings.
SERIES_WORD = ANY_CASE + rf"(?=series){WORD_START}series{WORD_END}"
FULL_DATE = ANY_CASE + rf"{MONTH}\s+\d{{1,2}},?\s*\d{{4}}"
SERIES_CREDIT = ANY_CASE + r"(?::|\sby\s).*"
AFTER_COLON = EXACT_CASE + r":(.*)"

# Periodical indicators. An abbreviation only matches when no space follows it, as in "No.14".
ISSUE_WORDS = ("issue", "newsletter", "flyer", "magazine", "quarterly")
ISSUE_ABBREVIATIONS = ("vol.", "no.")
ISSUE_WORD = ANY_CASE + (
    rf"{WORD_START}(?:(?:{'|'.join(ISSUE_WORDS)}){WORD_END}"
    rf"|(?:{'|'.join(map(re.escape, ISSUE_ABBREVIATIONS))}){WORD_CHARACTER})"
)
VOLUME_AND_ISSUE = ANY_CASE + rf"\A(?>.*?{WORD_START}volume\s+\d).*(?:issue|no\.|#)"
FINAL_MONTH_YEAR = ANY_CASE + rf"{MONTH}\s+\d{{4}}\z"
PUBLISHED_MONTH = ANY_CASE + rf"published\s+{MONTH}"
NUMBER_SIGN = EXACT_CASE + r"#\d"

# A publication date and everything after it.
DATE_SUFFIX = ANY_CASE + (
    rf",?{_GAP}(?:"
    rf"{MONTH}(?:/{MONTH})?(?:\s+\d{{1,2}}(?:-\d{{1,2}})?)?[,\s]+\d{{4}}"
    r"|\d{1,2}\.\d{1,2}\.\d{4}"
    r"|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
    r"|\d{4}\s*\z"
    r").*"
)

# Author extraction. Group 1 captures the name.
_POSSESSIVE = r"\A([A-Z][a-z]+(?: [A-Z][a-z]+)*+)['’ʼ]s"
# After ", by" any month terminates the name, except that December must be followed by a number.
_END_OF_NAME = rf"published\b|{MONTH}(?:(?<!December)|\s+\d)"
_ANY_CASE_MONTH = f"(?i:{MONTH})"
POSSESSIVE_NAME = EXACT_CASE + _POSSESSIVE + r"\b"
COMMA_BY_NAME = ANY_CASE + rf",\s*by\s+(.+?)(?:{_GAP},?\s*+(?:{_END_OF_NAME})|\z)"
BY_NAME_BEFORE_DATE = ANY_CASE + (
    rf"(?:\A|,)(?>[^,]*?\bby\s)(?:\s*+([^,]+?){_GAP}|\s++),?\s*+(?:published|{MONTH})\s+\d"
)
BY_NAMES_BEFORE_DATE = ANY_CASE + rf"\A(?>.*?\bby\s+)(.+?){_GAP},\s*+{MONTH}\s+\d"
AUTHOR_LABEL_NAME = ANY_CASE + r",\s*author\s+(.+)"
COLON_NAME = EXACT_CASE + r":\s*([A-Z][^:](?:[^:]*?[^:\s])??)\s++[Pp]ublished\b"
SEGMENT_BEFORE_SPLIT_DATE = (
    EXACT_CASE + rf",\s*+([A-Z][^,\d]*+),\s*+{_ANY_CASE_MONTH}[^,]*+,\s*+\d{{4}}\s*+\z"
)
SEGMENT_BEFORE_DATE = EXACT_CASE + (
    rf",\s*+([A-Z][^,\s\d]*+(?:\s++(?!{_ANY_CASE_MONTH})[^,\s\d]++){{0,4}}+)(?:\s++{_ANY_CASE_MONTH}[^,]*+|\s*+)"
    rf",\s*+(?:{_ANY_CASE_MONTH}|\d{{4}})[^,]*+\z"
)
FINAL_SURNAME = EXACT_CASE + r",\s*([A-Z][a-z]+\.?)\s*\z"
FINAL_BY_NAME = ANY_CASE + r"\bby\s+(.{3,})"

# Validation of extracted names. Group 1 captures the part to keep.
SEVERAL_WORDS = EXACT_CASE + r"\A\s*+(\S++\s++\S.*)"
CAPITALISED_NAME_LIST = (
    EXACT_CASE + r"\A([A-Z][^,\s]*+\s++[^,]++(?:,\s*+[A-Z][^,]*+)*+)\z"
)
AFTER_ANY_BY = ANY_CASE + r"\A(?:.*?\bby\s+)?(.+)"

# Author name cleanup.
PUBLICATION_NOTE = ANY_CASE + rf"[,.]?{_GAP}published.*"
MONTH_ONWARDS = EXACT_CASE + rf",?{_GAP}{MONTH}.*"
ONE_OUTER_QUOTE = EXACT_CASE + r'\A"(.*)|"\z'

# Title cleanup. Groups capture the text to keep, except in ``COLON_CLAUSE``, which captures the clause.
POSSESSIVE_PREFIX = EXACT_CASE + _POSSESSIVE + r"\s+"
OPENING_QUOTE = EXACT_CASE + r'\A["“](?:(.*)["”]\z|(.*?)["”](?=-))?'
COLON_CLAUSE = ANY_CASE + rf"\A[^:]*+:\s*+(.*?){_SPACES}published\b"
SUBTITLE = ANY_CASE + r"\A(?!by\s)(?:(?:the|a|an)\s|.*?(?:\b(?:of|the|for)\b|,))"
COLON_CREDIT = ANY_CASE + r"\A(?>(.*?):\s*[A-Za-z]).(?:.*?\S)??\s++published\b.*"
PUNCTUATED_BYLINE = ANY_CASE + r"[,–-]\s*(?:by|author)\s.+"
_PUBLISHED = r"[Pp]ublished\b"
_NAME_LETTER = rf"(?:(?!{_PUBLISHED})[A-Za-z.])"
_NAME_WORD = rf"(?=[A-Z]){_NAME_LETTER}++"
_FIRST_NAME = rf"[A-Z][A-Za-z.]{_NAME_LETTER}*+"
_FURTHER_NAME = (
    rf"(?:&(?:\s*+(?:{_NAME_LETTER}++|\z))?|and\s++{_FIRST_NAME}|{_NAME_WORD})"
)
_UP_TO_NEXT_BY = rf"(?:\s++(?!&\s++by\s){_FURTHER_NAME})*+\s++&(?=\s++by\s)"
# A single word after "by" may belong to the title ("Saved by Salt"), unless "published" follows.
# A name list can span "& by". If it fails to match as a byline, group 1 skips all but the last such "by" in one step.
BARE_BYLINE = EXACT_CASE + (
    rf"(?={_SPACES}by\s)(?:\s++by\s++(?:"
    rf"{_FIRST_NAME}(?:\s++{_FURTHER_NAME})++(?:\z|\s*+(?:,|{_PUBLISHED}))"
    rf"|[A-Z][A-Za-z.&](?:&|{_NAME_LETTER})*+(?:\s++(?:&{_NAME_LETTER}*+|{_NAME_WORD}))*+\s*+,?\s*+{_PUBLISHED}"
    rf").*|(\s++by\s++{_FIRST_NAME}{_UP_TO_NEXT_BY}(?:\s++by{_UP_TO_NEXT_BY})*+))"
)
# Assumes that only the last character can close an opening parenthesis; see ``strip_trailing_name``.
FINAL_NAME_SEGMENT = (
    EXACT_CASE + r",\s*+[A-Z][A-Za-z.]++(?:\s++[A-Za-z.()]+){0,4}(?:\z|\s*+\(.{2,}+)"
)
