"""Tests for parsing entries into title, author and publication type. All names and titles are synthetic."""

import random
import re
import time

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwatch.functions.authors import AUTHOR_RULES
from shelfwatch.operators import entries
from shelfwatch.operators.keywords import match_keywords, prepare_keywords
from shelfwatch.plans import entries as queries
from tests.odd_tables import ENTRIES, KEYWORDS
from tests.support import (
    collect_multiset,
    get_executed_plan,
    make_df,
    collect_rows,
    read_table_rows,
    write_tables,
)

BOOK, PERIODICAL = "book", "periodical"
UNCHANGED = object()

# Entry text -> expected (title, author, author rule, publication type).
TYPICAL_CASES = {
    "Nora Quill's Salt Road": ("Salt Road", "Nora Quill", "possessive", BOOK),
    "• Quillʼs Salt Road": ("Salt Road", "Quill", "possessive", BOOK),
    "Salt Road, by Nora Quill, published June 3, 2011": (
        "Salt Road",
        "Nora Quill",
        "comma_by",
        BOOK,
    ),
    "Salt Road 2, Embers by Nora Quill, June 3, 2011": (
        "Salt Road 2, Embers",
        "Nora Quill",
        "by_before_date",
        BOOK,
    ),
    "Salt: The Long Haul by Nora Quill Published 2011": (
        "Salt: The Long Haul",
        "Nora Quill",
        "by_before_date",
        BOOK,
    ),
    "Salt Road by Nora & Ivo, June 3, 2011": (
        "Salt Road",
        "Nora & Ivo",
        "by_before_date",
        BOOK,
    ),
    "Salt Road by Nora Quill, Ivo Penn, June 3, 2011": (
        "Salt Road",
        "Nora Quill, Ivo Penn",
        "by_coauthors",
        BOOK,
    ),
    "Salt Road, author Ivo Penn, Jr. Published 2011": (
        "Salt Road",
        "Ivo Penn, Jr",
        "author_label",
        BOOK,
    ),
    "Salt Road: Nora Quill Published June 2011": (
        "Salt Road",
        "Nora Quill",
        "colon_published",
        BOOK,
    ),
    "Salt: Haul by Quill Published": ("Salt", "Quill", "colon_published", BOOK),
    "Saved by Salt, Nora Quill, June 3, 2011": (
        "Saved by Salt",
        "Nora Quill",
        "before_split_date",
        BOOK,
    ),
    "Salt Road, N.Q. Penn (pen name) June 3, 2011": (
        "Salt Road",
        "N.Q. Penn (pen name)",
        "before_date",
        BOOK,
    ),
    "Salt Road, Quill": ("Salt Road", "Quill", "final_surname", BOOK),
    '"Salt Road" by Nora Quill': ("Salt Road", "Nora Quill", "final_by", BOOK),
    "Salt Road – by Nora Quill and Ivo Penn": (
        "Salt Road",
        "Nora Quill and Ivo Penn",
        "final_by",
        BOOK,
    ),
    "“Salt Road”": ("Salt Road", None, None, BOOK),
    "“Salt”-Road”-Two": ("Salt-Road”-Two", None, None, BOOK),
    "Harbor Digest, June 2018": (UNCHANGED, None, None, PERIODICAL),
    "Harbor Digest #12": (UNCHANGED, None, None, PERIODICAL),
    "Harbor Volume 3, No. 14": (UNCHANGED, None, None, PERIODICAL),
    "Harbor Digest, No.14": (UNCHANGED, None, None, PERIODICAL),
    '"': ("", None, None, BOOK),
    " ": ("", None, None, BOOK),
    None: ("", None, None, BOOK),
}

# Known limitations documented in the README.
KNOWN_LIMITATIONS = {
    "Baker's Digest, June 2018": (
        "Digest, June 2018",
        "Baker",
        "possessive",
        PERIODICAL,
    ),
    "Mustard Fields": (UNCHANGED, None, None, PERIODICAL),
    "Harbor Digest, No. 14": (UNCHANGED, None, None, BOOK),
    "Salt Road, by Maya Quill": ("Salt Road", "", "comma_by", BOOK),
    "Salt Road, by Ivo Ismay": ("Salt Road", "Ivo Is", "comma_by", BOOK),
    "Salt Road, by Ivo december": ("Salt Road", "Ivo december", "comma_by", BOOK),
    "Harbor Digest, Best Ports, June 2018": (
        UNCHANGED,
        "Best Ports",
        "before_date",
        PERIODICAL,
    ),
    "“Salt Road” by Nora Quill": ("Salt Road”", "Nora Quill", "final_by", BOOK),
    "Salt Road by Quill": (UNCHANGED, "Quill", "final_by", BOOK),
    "old Salt Road": ("ld Salt Road", None, None, BOOK),
    "1912, by Nora Quill": ("", "Nora Quill", "comma_by", BOOK),
}
CASES = TYPICAL_CASES | KNOWN_LIMITATIONS


def texts(spark, values):
    return make_df(spark, [(value,) for value in values], "text string")


def parse(spark, values):
    parsed = entries.parse_entries(texts(spark, values))
    return {
        row[0]: row[1:]
        for row in collect_rows(
            parsed, "text", "title", "author", "author_rule", "publication_type"
        )
    }


@pytest.fixture(scope="module")
def parsed_cases(spark):
    return parse(spark, CASES)


@pytest.mark.parametrize("text", CASES)
def test_entry_is_parsed_into_expected_fields(parsed_cases, text):
    assert parsed_cases[text] == tuple(
        text if value is UNCHANGED else value for value in CASES[text]
    )


def test_every_author_rule_has_a_case():
    assert {rule.name for rule in AUTHOR_RULES} <= {
        rule for _, _, rule, _ in TYPICAL_CASES.values()
    }


def test_common_formats_round_trip_title_and_author(spark):
    rng, expected = random.Random(3), {}
    templates = [
        "{n}'s {t}",
        "{n}’s {t}",
        "{t} by {n}",
        "{t}, by {n}",
        "{t} by {n}, {d}",
        "{t}, by {n}, published {d}",
    ]
    templates += ["{t}, author {n} Published 1999", "{t}, {n}, {d}"]
    for _ in range(50):
        title = " ".join(
            [
                rng.choice(["A", "The", "SALT", "Ruby"]),
                *rng.choices(["of", "and", "Byte", "Abby"], k=2),
            ]
        )
        name = " ".join(
            rng.choices(["Al", "Nora", "Byrne", "Toby", "And"], k=rng.choice([2, 3]))
        )
        expected |= {
            template.format(t=title, n=name, d="December 3, 2011"): (title, name)
            for template in templates
        }
        expected |= {
            text: (text, None)
            for text in (title, f"{title}, May 2011", f"{title}-May 2011")
        }
    assert {
        text: fields[:2] for text, fields in parse(spark, expected).items()
    } == expected


def assert_no_text_added(text, title, author):
    remaining = iter(text)
    assert all(character in remaining for character in title)
    assert author is None or author in text


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.sampled_from([*filter(None, CASES)]) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=40,
    )
)
def test_parsing_never_adds_characters(spark, values):
    for text, (title, author, *_) in parse(spark, values).items():
        assert_no_text_added(text, title, author)


def test_very_long_entries_are_parsed_without_truncation(spark):
    name = " ".join(["Nora"] * 20_000)
    title = " ".join(["Salt"] * 20_000)
    repetitive_title = " ".join(["Salt: volume 1 by sea"] * 20_000)
    expected = {
        f"{name}'s Salt": ("Salt", name),
        f"Salt by {name}": ("Salt", name),
        f"{title}, by Ivo Penn": (title, "Ivo Penn"),
        f"{repetitive_title}, author Ivo Penn": (repetitive_title, "Ivo Penn"),
    }
    assert {
        text: fields[:2] for text, fields in parse(spark, expected).items()
    } == expected


def test_strips_date_suffixes(spark):
    expected = [
        ("Salt Road, May/June 2011", "Salt Road", True),
        ("Salt Road June 3-9, 2011 reprint", "Salt Road", True),
        ("Salt Road 6.3.2011", "Salt Road", True),
        ("Salt Road, 6/3/2011", "Salt Road", True),
        ("Lot 123456", "Lot 12", True),
        ("Salt Road, 2017-18 Calendar", "Salt Road, 2017-18 Calendar", False),
        (None, None, False),
    ]
    assert set(
        collect_rows(
            entries.strip_date_suffixes(make_df(spark, expected, "text string"))
        )
    ) == set(expected)


def test_cleans_author_names(spark):
    expected = [
        ("Nora Quill, June 3", "Nora Quill", True),
        ("Nora Quill. PUBLISHED 2011", "Nora Quill", True),
        ('"Nora Quill"', 'Nora Quill"', True),
        ("Ivo Ismay (pen name)", "Ivo Ismay (pen name)", False),
        (None, None, False),
    ]
    assert set(
        collect_rows(entries.clean_authors(make_df(spark, expected, "author string")))
    ) == set(expected)


@pytest.mark.parametrize(
    "limits", [(0, 0), (0, 1 << 20), (100, 0)], ids=["joined", "looked up", "inline"]
)
def test_keywords_match_as_literal_substrings(spark, limits):
    keywords = [
        *KEYWORDS,
        "a",
        "by nora quill, published j",
        "by nora quill, published x",
    ]
    prepared = prepare_keywords(
        spark,
        make_df(spark, [(keyword,) for keyword in keywords], "periodical_keywords"),
        *limits,
    )
    actual = collect_rows(
        match_keywords(texts(spark, ENTRIES * 2), "text", prepared),
        "text",
        "keywords",
        "matched",
    )
    assert len(actual) == 2 * len(ENTRIES)
    for text, matched_keywords, matched in actual:
        assert list(matched_keywords) == sorted(
            {k.lower() for k in keywords if k and k.lower() in (text or "").lower()}
        )
        assert matched == bool(matched_keywords)


def test_large_keyword_lookup_avoids_shuffle_and_join_does_not_partition_by_text(spark):
    rng = random.Random(5)
    keywords = [
        "".join(rng.choices("abcé🕯 ", k=rng.randint(4, 7))) for _ in range(2500)
    ]
    inputs = [
        None,
        *("".join(rng.choices("aBcÉ🕯 ", k=n % 60)) for n in range(300)),
        "ab cé" * 40_000,
    ]
    expected = {
        text: tuple(
            sorted({keyword for keyword in keywords if keyword in (text or "").lower()})
        )
        for text in inputs[:-1]
    }
    expected[inputs[-1]] = tuple(
        sorted({keyword for keyword in keywords if keyword in inputs[-1][:20]})
    )
    lookup_keywords = prepare_keywords(spark, keywords)
    join_keywords = prepare_keywords(spark, keywords, max_table_bytes=0)
    assert len(
        lookup_keywords.listed
    ) > 2000 and lookup_keywords.anchor_lengths == join_keywords.anchor_lengths == [
        16,
        8,
        4,
    ]

    results = [
        match_keywords(texts(spark, inputs), "text", prepared)
        for prepared in (lookup_keywords, join_keywords)
    ]
    assert all(dict(collect_rows(df, "text", "keywords")) == expected for df in results)
    assert "Exchange" not in get_executed_plan(results[0])
    assert not re.search(
        r"hashpartitioning\([^)]*(lowered|text)#", get_executed_plan(results[1])
    )


def test_empty_keyword_matches_nothing(spark):
    assert collect_rows(match_keywords(texts(spark, ["Vogue"]), "text", [""])) == [
        ("Vogue", (), False)
    ]


def test_parsing_avoids_python_udfs_and_filter_does_not_duplicate_regexes(spark):
    parsed = entries.parse_entries(texts(spark, CASES))
    base_plan = get_executed_plan(parsed)
    filtered_plan = get_executed_plan(
        parsed.where((F.length("title") > 1) & F.isnotnull("author"))
    )
    assert filtered_plan.count("regexp_") == base_plan.count("regexp_")
    assert "Exchange" not in base_plan and "Python" not in base_plan


def test_author_rules_are_scored_against_labels(spark, tmp_path):
    tables = {
        "entry_texts": list(
            enumerate(
                ["Nora's Salt", "Baker's Digest", "Ivo's Rime", None, "Salt, Penn"]
            )
        ),
        "entry_labels": [(0, BOOK, "Nora"), (1, PERIODICAL, None), (3, BOOK, None)],
    }
    expected = [
        ("final_surname", 1, 0, 0, None),
        ("none", 1, 1, 1, 1.0),
        ("possessive", 3, 2, 1, 0.5),
    ]
    assert (
        sorted(
            collect_rows(
                queries.author_rule_audit(spark, write_tables(tmp_path, tables))
            )
        )
        == expected
    )


def test_classification_supports_large_keyword_table(spark):
    keywords = make_df(
        spark, [(f"Name {n}!",) for n in range(1000)], "periodical_keywords"
    )
    classified = entries.classify_publications(
        texts(spark, ["the NAME 999!", "name 1000!", None]), "text", keywords
    )
    assert dict(collect_rows(classified, "text", "has_keyword")) == {
        "the NAME 999!": True,
        "name 1000!": False,
        None: False,
    }


def test_entry_queries_return_consistent_results(spark, small_dir):
    parsed = queries.parse_entries(spark, small_dir)
    assert parsed.count() == len(read_table_rows(small_dir, "entry_texts"))
    for clean_text, title, author in collect_rows(parsed, "clean", "title", "author"):
        assert_no_text_added(clean_text, title, author)
    queries_by_column = {
        "author": queries.extract_authors,
        "title": queries.extract_titles,
    }
    for column, query in (
        queries_by_column | {"publication_type": queries.classify_publications}
    ).items():
        assert collect_multiset(
            query(spark, small_dir), "entry_id", column
        ) == collect_multiset(parsed, "entry_id", column)


@pytest.mark.parametrize("n_others", [0, 2000])
def test_rare_unicode_letters_match_regardless_of_keyword_count(spark, n_others):
    rare_keywords = ["\ua7cbz", "\u1c89z"]
    result = match_keywords(
        texts(spark, [*rare_keywords, "z"]),
        "text",
        [*rare_keywords, *(f"name {n}" for n in range(n_others))],
    )
    assert dict(collect_rows(result, "text", "matched")) == {
        rare_keywords[0]: True,
        rare_keywords[1]: True,
        "z": False,
    }


def test_long_whitespace_runs_are_parsed_in_linear_time(spark):
    templates = [
        "Salt_Road, by_Nora_Quill_,_published_June 3, 2011",
        "Salt:_Nora_Quill_published",
        "Salt_by_Ivo_Penn_x",
    ]
    templates += [
        "Salt:_by_sea,_author_published:_x",
        "Salt by_Ivo_Penn,_Ada_Rook,_June 3",
    ]

    def parse_with_whitespace(whitespace):
        df = texts(spark, [template.replace("_", whitespace) for template in templates])
        parsed = entries.clean_authors(
            entries.strip_date_suffixes(entries.parse_entries(df)), "text"
        )
        rows = collect_rows(
            parsed, "text", "title", "author", "stripped", "cleaned_author"
        )
        return {
            tuple(value and value.replace(whitespace, "_") for value in row)
            for row in rows
        }

    expected = parse_with_whitespace("  ")
    start = time.monotonic()
    assert parse_with_whitespace(" " * 200_000) == expected
    assert time.monotonic() - start < 60


def test_keep_date_col_controls_date_stripping(spark):
    rows = [
        ("Salt, June 2011", True),
        ("Salt, 6/3/2011", True),
        ("Vogue, June 2011", False),
        ("Rime 2011", None),
    ]
    parsed = entries.parse_entries(
        make_df(spark, rows, "text string, keep boolean"), keep_date_col="keep"
    )
    assert collect_rows(parsed, "title") == [
        ("Salt, June 2011",),
        ("Salt, 6/3/2011",),
        ("Vogue",),
        ("Rime",),
    ]
