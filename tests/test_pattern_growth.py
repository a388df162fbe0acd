"""Tests that regex matching scales linearly with input length. The repetitive entries are synthetic.

Cost is measured in character reads, not time: Java's matcher runs on a CharSequence that counts each read.
"""

import random
import time
from itertools import product

import pytest
from pyspark.sql import functions as F

from shelfwatch.functions import patterns, titles
from shelfwatch.functions.styles import ListStyle
from shelfwatch.operators import entries
from tests.support import make_df, collect_rows

COUNTING_CHAR_SEQUENCE_SOURCE = """
private String text;
private long reads;

public char charAt(int at) { reads++; return text.charAt(at); }
public int length() { return text.length(); }
public CharSequence subSequence(int start, int end) { return text.substring(start, end); }
public String toString() { return text; }

private long work(java.util.regex.Pattern pattern, String[] parts, int repeats) {
    StringBuilder built = new StringBuilder(parts[0]);
    for (int n = 0; n < repeats; n++) built.append(parts[1]);
    text = built.append(parts[2]).toString();
    reads = text.length();
    java.util.regex.Matcher matcher = pattern.matcher(this);
    while (matcher.find()) {}
    return reads;
}

public String tooSteep(String regex, String shapes) {
    java.util.regex.Pattern pattern = java.util.regex.Pattern.compile(regex);
    String[] all = shapes.split("\\n");
    for (int n = 0; n < all.length; n++) {
        String[] parts = all[n].split("[|]", -1);
        int repeats = Math.max(8, 32 / parts[1].length());
        long once = work(pattern, parts, repeats), twice = work(pattern, parts, 2 * repeats);
        if (work(pattern, parts, 4 * repeats) - twice > 2.2 * (twice - once)) return all[n];
    }
    return null;
}
"""
TRIGGER_TOKENS = [
    *",:\"“”'()-.&#/ •",
    "a",
    "A",
    "Ab",
    "1",
    "2011",
    "o",
    "'s",
    "by",
    "and",
    "author",
    "published",
    "June",
]
TRIGGER_TOKENS += [
    "December",
    "series",
    "volume 1",
    "no.",
    "the",
    ", Ab (x",
    ", by Ab",
    ": Ab",
    " by Ab Cd",
    ", June 3",
]
PREFIXES = [
    "",
    "Salt, ",
    "Salt, Ab ",
    "Salt: Ab",
    "Salt by Ab ",
    "Salt, by ",
    '"',
    "June",
    "Ab",
    "volume 1",
    "• ",
]
SUFFIXES = [
    "",
    "!",
    ")",
    ") 1)",
    " published",
    ", June 3, 2011",
    ", June x",
    '"',
    ", Ab",
]
PATTERNS = {
    name: value
    for name, value in vars(patterns).items()
    if name[0].isupper() and isinstance(value, str)
}
PATTERNS |= ListStyle.from_signs(
    "•*", 8, "o-", 1900, 2099, ["FY "], ["series", "archive"]
)._asdict()


@pytest.fixture(scope="module")
def counter(spark):
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(
        f"public class CountingText implements CharSequence {{ {COUNTING_CHAR_SEQUENCE_SOURCE} }}"
    )
    return compiler.getClassLoader().loadClass("CountingText").newInstance()


@pytest.fixture(scope="module")
def shapes():
    """Return ``prefix|unit|suffix`` lines: each token in every context, all pairs and some triples in random ones."""
    rng = random.Random(7)
    single_token_cases = product(
        PREFIXES,
        [token + sep for token in TRIGGER_TOKENS for sep in ("", " ")],
        SUFFIXES,
    )
    token_groups = [
        *product(TRIGGER_TOKENS, repeat=2),
        *(rng.choices(TRIGGER_TOKENS, k=3) for _ in range(1500)),
    ]
    multi_token_cases = [
        (rng.choice(PREFIXES), sep.join(tokens) + sep, rng.choice(SUFFIXES))
        for tokens in token_groups
        for sep in ("", " ")
    ]
    return "\n".join(map("|".join, [*single_token_cases, *multi_token_cases]))


def test_all_patterns_scale_linearly_on_repetitive_input(counter, shapes):
    superlinear_shapes = {
        name: counter.tooSteep(pattern, shapes) for name, pattern in PATTERNS.items()
    }
    assert [(name, shape) for name, shape in superlinear_shapes.items() if shape] == []


def test_counter_detects_quadratic_pattern(counter, shapes):
    assert counter.tooSteep(r"\([^)]+\)\z", shapes)


def test_strip_trailing_name_matches_reference_regex(spark):
    reference_pattern = (
        r"(?sU),\s*[A-Z][A-Za-z.]+(?:\s+[A-Za-z.()]+){0,4}(?:\s*\([^)]+\))?\z"
    )
    rng = random.Random(8)
    fragments = [
        ", Ab",
        ", Ab",
        ",",
        " ",
        " ",
        "\n",
        " c",
        "D.",
        "(",
        "(",
        ")",
        ")",
        "1",
        "é🕯",
    ]
    texts = [
        ("".join(rng.choices(fragments, k=n % 13)) + rng.choice(["", ")"]),)
        for n in range(40_000)
    ]
    df = make_df(spark, [*texts, (None,)], "text string")
    rows = collect_rows(
        df,
        "text",
        titles.strip_trailing_name("text"),
        F.regexp_replace("text", reference_pattern, ""),
    )
    assert (
        all(actual == expected for _, actual, expected in rows)
        and sum(text != actual for text, actual, _ in rows) > 5000
    )


def test_skipping_name_chains_does_not_miss_bylines(spark):
    reference_pattern = patterns.BARE_BYLINE.partition(".*|")[0] + ".*)"
    fragments = [
        " by Ab",
        " & by",
        " & by Cd",
        " &by",
        " Ef",
        " G",
        "&H",
        " and Ij",
        " &",
        ", x",
    ]
    fragments += [" published", "Published"]
    rng = random.Random(9)
    df = make_df(
        spark,
        [("".join(rng.choices(fragments, k=n % 12)) + "!",) for n in range(40_000)],
        "text string",
    )
    rows = collect_rows(
        df,
        "text",
        titles.strip_byline("text"),
        F.regexp_replace("text", reference_pattern, ""),
    )
    assert (
        all(actual == expected for _, actual, expected in rows)
        and sum(text != actual for text, actual, _ in rows) > 5000
    )


@pytest.mark.parametrize(
    "unit", [", Ab (x", ", Ab ((((((((", ",", ": Ab", '"-', "“a”", " by Ab &", "(a)"]
)
def test_very_long_entry_parses_within_time_limit(spark, unit):
    texts = ["Salt" + unit * (200_000 // len(unit)) + suffix for suffix in ("", ") 1)")]
    start = time.monotonic()
    parsed = collect_rows(
        entries.parse_entries(
            make_df(spark, [(text,) for text in texts], "text string")
        ),
        "title",
    )
    assert (
        all(title.startswith("Salt") for (title,) in parsed)
        and time.monotonic() - start < 20
    )
