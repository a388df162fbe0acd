"""Test URL rules against hand-computed cases and the tree model against held-out labels."""

import math
import random
import re
from collections import Counter

import pytest

from shelfwatch.llm import queries
from shelfwatch.llm.expressions import entropy
from shelfwatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULES_SCHEMA,
    Rule,
    UrlModel,
    apply_rules,
    evaluate_on_unseen_hosts,
    filter_urls,
    label_by_rules,
)
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import collect_multiset, make_df, collect_rows, read_table_rows

PAGES_SCHEMA = "page_id bigint, url string"
LABELLED_SCHEMA = "url string, blocked boolean"
CASES = [
    (
        "https://WWW.Example.ORG/es/Uno?x=/#y",
        "www.example.org",
        "/es/Uno",
        "example.org/es/",
        BLOCK,
    ),
    (
        "http://example.org/en/15#top",
        "example.org",
        "/en/15",
        "example.org/en/1",
        BLOCK,
    ),
    ("http://example.org/en/25", "example.org", "/en/25", "org/", ALLOW),
    ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", ALLOW),
    ("http://example.org?/es/", "example.org", "", None, None),
    ("a://com/de/://org/", "com", "/de/://org/", "com/de/", BLOCK),
    ("http://É.com/FR/\nx", "É.com", "/FR/\nx", None, None),
    ("http://a.com:80/fr/", "a.com:80", "/fr/", None, None),
    (
        "http://a.com/fr/" + "x" * 100_000,
        "a.com",
        "/fr/" + "x" * 100_000,
        "com/fr/",
        ALLOW,
    ),
    ("example.org/es/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def reference_verdict(url, rules):
    """Return ``(host, path, rule, verdict)`` by checking the URL against every rule."""
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        default=None,
    )
    return (
        host,
        path,
        best_rule and best_rule.host + best_rule.path,
        best_rule and best_rule.verdict,
    )


def generate_labelled_urls(n, seed):
    """Generate labelled URLs. Blocked URLs either look machine-generated or look normal but use one of two domains."""
    rng, labelled_urls = random.Random(seed), []
    for _ in range(n):
        path = "/".join(generate_text(rng.random(), 3).replace(".", "").split())
        kind = rng.randrange(4)
        if kind == 0:
            host = f"{rng.getrandbits(48):x}.site{rng.randrange(8)}.test"
            labelled_urls.append((f"http://{host}/{path}?a=1&b={rng.random()}", True))
        else:
            labelled_urls.append(
                (
                    f"http://www.site{rng.choice('89' if kind == 1 else '01234567')}.test/{path}",
                    kind == 1,
                )
            )
    return labelled_urls


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        *generate_labelled_urls(1500, 1),
        *generate_labelled_urls(50, 1),
        (None, True),
        ("http://x.test/", None),
    ]
    return UrlModel.fit(
        add_conflicting_columns(make_df(spark, training_rows, LABELLED_SCHEMA)),
        max_examples=600,
        n_trees=4,
    )


def test_parses_host_and_path_and_matches_rules(spark):
    pages = add_conflicting_columns(
        make_df(spark, [(1, url) for url, *_ in CASES], PAGES_SCHEMA)
    )
    assert collect_multiset(
        apply_rules(pages, queries.URL_RULES).drop("page_id")
    ) == Counter(CASES)


def test_equal_length_rules_prefer_longer_host_then_block(spark):
    rules = [
        Rule(BLOCK, "b", "/xy"),
        Rule(ALLOW, "a.b", "/"),
        Rule(ALLOW, "c", "/"),
        Rule(BLOCK, "c", "/"),
    ]
    pages = make_df(spark, [(1, "x://a.b/xy"), (2, "x://c/")], PAGES_SCHEMA)
    assert dict(collect_rows(apply_rules(pages, rules), "page_id", "rule_verdict")) == {
        1: ALLOW,
        2: BLOCK,
    }


def test_rule_table_verdicts_match_brute_force(spark):
    rng = random.Random(3)

    def random_host_and_path(max_parts):
        host = ".".join(
            rng.choices(["a", "ba", "c", "d", ""], k=rng.randint(2, max_parts))
        )
        return host, "/" + "".join(rng.choices("xy/é", k=rng.randrange(1, max_parts)))

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), *random_host_and_path(4)) for _ in range(1000)
    ]
    urls = ["http://" + "".join(random_host_and_path(6)) for _ in range(1500)] + [
        url for url, *_ in CASES
    ]
    rules_df = add_conflicting_columns(
        make_df(
            spark, [*rules, (None, "a", "/"), (BLOCK, None, "/")], RULES_SCHEMA
        ).toDF("v", "h", "p")
    )
    rules_df = rules_df.withColumns(
        {"verdict": rules_df.v, "host": rules_df.h, "path": rules_df.p}
    )
    actual = collect_rows(
        apply_rules(make_df(spark, list(enumerate(urls)), PAGES_SCHEMA), rules_df)
    )
    assert sorted(actual) == [
        (page_id, url, *reference_verdict(url, rules))
        for page_id, url in enumerate(urls)
    ]
    with pytest.raises(Exception, match="not deny"):
        apply_rules(make_df(spark, [], PAGES_SCHEMA), [Rule("deny", "a")])


def test_reports_accuracy_on_unseen_hosts(spark):
    input_rows = [
        (url.replace("www", f"www{n}"), blocked)
        for n, (url, blocked) in enumerate(generate_labelled_urls(1000, 1))
    ]
    n_urls, accuracy, baseline = evaluate_on_unseen_hosts(
        make_df(spark, input_rows, LABELLED_SCHEMA), n_trees=3
    )
    assert 150 < n_urls < 250 and accuracy > 0.97 and baseline < 0.6
    assert evaluate_on_unseen_hosts(make_df(spark, [], LABELLED_SCHEMA)) == (
        0,
        None,
        None,
    )


def test_model_beats_majority_class_baseline_on_sample_pages(spark, medium_dir):
    labelled_df = label_by_rules(
        spark.read.parquet(f"{medium_dir}/../sf0.1/pages.parquet"), queries.URL_RULES
    )
    _, accuracy, baseline = evaluate_on_unseen_hosts(labelled_df, n_trees=3)
    assert accuracy > 0.9 > baseline


def test_model_classifies_unseen_urls_by_lexical_features_and_suffix(spark, model):
    holdout = generate_labelled_urls(400, 2)
    verdicts_df = filter_urls(
        make_df(
            spark,
            [(page_id, url) for page_id, (url, _) in enumerate(holdout)],
            PAGES_SCHEMA,
        ),
        [],
        model,
    )
    assert (
        sum(
            (verdict == BLOCK) == holdout[page_id][1]
            for page_id, verdict in collect_rows(verdicts_df, "page_id", "verdict")
        )
        >= 392
    )


def test_suffix_statistics_are_not_limited_to_training_sample(model):
    assert sum(
        sum(counts) for (counts,) in collect_rows(model.suffix_statistics, "n_seen")
    ) == 4 * len(set(generate_labelled_urls(1500, 1)))


def test_rules_override_model_and_all_edge_cases_are_classified(spark, model):
    pages = add_conflicting_columns(
        make_df(spark, [(None, url) for url, *_ in CASES] * 2, PAGES_SCHEMA)
    )
    actual = collect_rows(
        filter_urls(pages, queries.URL_RULES, model), "url", "verdict", "block_score"
    )
    rule_verdicts = {url: verdict for url, *_, verdict in CASES}
    assert len(actual) == 2 * len(CASES)
    assert all(
        verdict == (rule_verdicts[url] or (BLOCK if score > 0.5 else ALLOW))
        for url, verdict, score in actual
    )
    assert not collect_rows(filter_urls(pages.limit(0), queries.URL_RULES, model))


@pytest.mark.parametrize(
    ("given", "verdict"), [([], ALLOW), ([("x://a/", True)], BLOCK)]
)
def test_empty_or_single_class_labels_fit_constant_model(spark, given, verdict):
    constant_model = UrlModel.fit(make_df(spark, given, LABELLED_SCHEMA))
    assert collect_rows(
        filter_urls(make_df(spark, [(1, "x://b/")], PAGES_SCHEMA), [], constant_model),
        "verdict",
    ) == [(verdict,)]


def test_entropy(spark):
    texts = make_df(
        spark,
        [(text,) for text in (None, "", "aaaa", "abab", "😀😁aab")],
        "text string",
    )
    for text, bits in collect_rows(texts, "text", entropy("text").alias("bits")):
        assert bits == pytest.approx(
            -sum(
                n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
            )
        )


def test_url_verdicts_query_classifies_every_page(spark, small_dir):
    rows_by_page_id = {
        row.page_id: row for row in queries.url_verdicts(spark, small_dir).collect()
    }
    pages = read_table_rows(small_dir, "pages")
    assert len(rows_by_page_id) == len(pages) and {
        row.verdict for row in rows_by_page_id.values()
    } == {ALLOW, BLOCK}
    for page in pages:
        row, (*fields, verdict) = rows_by_page_id[page["page_id"]], reference_verdict(
            page["url"], queries.URL_RULES
        )
        assert row[1:5] == (
            *fields,
            verdict or (BLOCK if row.block_score > 0.5 else ALLOW),
        )
