"""Tests that matching rules take precedence and the classifier generalizes to unseen URLs."""

import random

import pytest

from playmart.llm.jobs import URL_RULES
from playmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModel,
    apply_rules,
    classify_urls,
    train_url_model,
)
from tests.helpers import get_executed_plan, collect_sorted_rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    with_clashing_columns,
    generate_words,
)

LABELLED_URL_SCHEMA = "url string, verdict string"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, str]]:
    """Generate synthetic labelled URLs. Blocked URLs have a spam keyword in the host or path."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        site, folder, page = generate_words(rng, 3)
        host, path, verdict = rng.choice(
            [
                (f"{site}casino{rng.randrange(99)}", folder, BLOCK),
                (site, f"{folder}-cheap-pills", BLOCK),
                (site, folder, ALLOW),
                (site, f"history-of-the-casino/{folder}", ALLOW),
            ]
        )
        rows.append((f"https://{host}.example.org/{path}/{page}", verdict))
    return rows


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://a.com/x?q=/en/": ("a.com", "/x", "com/", ALLOW),
        "HTTP://Blog.EXAMPLE.com/en/#top": (
            "blog.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "x://m.www.example.com/en/1": (
            "m.www.example.com",
            "/en/1",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://net/fr/\nb://c": ("net", "/fr/\nb://c", "net/fr/", BLOCK),
        "http://Ä.net/es": ("Ä.net", "/es", None, None),
        "http://example.com?/en/": ("example.com", "", None, None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, None),
        "a?b=http://telecom/": ("telecom", "/", None, None),
    }
    cases |= dict.fromkeys([None, "", "example.com/en/", "://"], ("", "", None, None))
    result_df = apply_rules(
        spark.createDataFrame([(url,) for url in cases], "url string"), URL_RULES
    )
    assert {row[0]: row[1:] for row in collect_sorted_rows(result_df)} == cases


def test_model_classifies_held_out_urls(spark):
    edge_cases = [
        (None, ALLOW),
        ("http://example.org/", None),
        ("http://example.org/", "unsure"),
    ]
    training_df = spark.createDataFrame(
        generate_labelled_urls(1, 900) * 2 + edge_cases, LABELLED_URL_SCHEMA
    )
    model = train_url_model(
        with_clashing_columns(training_df, "label", "features"), max_examples=400
    )
    held_out_df = spark.createDataFrame(
        generate_labelled_urls(2, 1000), "url string, truth string"
    )
    classified_df = classify_urls(held_out_df, model)
    assert classified_df.filter("verdict = truth").count() >= 980
    assert not any(
        operator in get_executed_plan(classified_df)
        for operator in ("Exchange", "Python", "Arrow")
    )


def test_unseen_features_get_no_weight_from_hash_collisions(spark):
    model = train_url_model(
        spark.createDataFrame(generate_labelled_urls(1, 200), LABELLED_URL_SCHEMA),
        slots=64,
    )
    unseen_df = spark.createDataFrame(
        zip([None, "x://zzz", "x://wxyz.qqq"]), "url string"
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    classify_urls(unseen_df, model), "block_probability"
                )
            )
        )
        == 1
    )


def test_rules_override_model_and_rows_are_classified_independently(spark):
    long_url = "http://example.org/" + "x" * 200_000
    urls = [None, "", "http://a.com/", "http://a.com/", long_url]
    pages_df = with_clashing_columns(
        spark.createDataFrame(zip(urls), "url string"), "verdict", "Host"
    )
    classified = classify_urls(pages_df, UrlModel(intercept=2.0), URL_RULES).toArrow()
    assert collect_sorted_rows(classified, "url", "verdict") == list(
        zip(urls, [BLOCK, BLOCK, ALLOW, ALLOW, BLOCK])
    )
    assert_clashing_columns_preserved(classified)


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], ALLOW), ([ALLOW], ALLOW), ([BLOCK], BLOCK)]
)
def test_model_is_constant_with_fewer_than_two_classes(spark, labels, verdict):
    labelled_df = spark.createDataFrame(
        [("http://a/", label) for label in labels], LABELLED_URL_SCHEMA
    )
    model = train_url_model(labelled_df)
    assert (
        classify_urls(spark.sql("SELECT 'http://b/' AS url"), model).first().verdict
        == verdict
    )
    assert classify_urls(labelled_df.limit(0), model).isEmpty()
