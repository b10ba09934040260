"""Tests for article extraction and URL filtering. All pages, comments and URLs are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from batchspectra.llm import tasks
from batchspectra.llm.main_text import (
    composite_density,
    extract_main_text,
    extract_page_text,
)
from batchspectra.llm.prefix_join import prefix_join
from batchspectra.llm.url_filter import RULE_SCHEMA, apply_url_rules
from batchspectra.sources.frames import create_small_df
from tests.compare import collect_sorted_rows
from tests.llm.made_up import make_df


def repeat_word(word: str, count: int) -> str:
    return " ".join([word] * count)


def wrap_in_tag(tag: str, *texts: str) -> str:
    return "".join(f"<{tag}>{text}</{tag.split()[0]}>" for text in texts)


ONE = repeat_word("first", 60)
TWO = "Short."
THREE = repeat_word("third", 45)
HEADLINE = "<h1>Headline</h1>"
BODY = wrap_in_tag("p", ONE, TWO, THREE)
LINKS = wrap_in_tag(
    "ul", wrap_in_tag("li", *[wrap_in_tag("a href='/x'", "Some other page")] * 6)
)
NOTICE = repeat_word("notice", 18)
REMARK = wrap_in_tag("p", repeat_word("remark", 150))
FRAGMENTS = "< > </ <p> </p> <div> </div> <a\thref> <li> <nav> & ' = x \n".split(" ")

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{NOTICE}</header><nav>{LINKS}</nav><main><article>
        <header>{HEADLINE}</header>{BODY}<aside>{NOTICE}</aside><footer>By someone</footer>
        </article><section id=comments>{wrap_in_tag("article", REMARK, REMARK)}</section></main>
        <form><p>{NOTICE}</p><input></form><footer>{NOTICE}</footer>""",
    "named divisions": f"""<div class="cookieBanner">{NOTICE}</div><div class="page has-sidebar">
        <div class=post>{HEADLINE}<div class=entry>{wrap_in_tag("p", ONE)}
        <div class=ad-slot>{NOTICE}</div>
        {wrap_in_tag("p", TWO, THREE)}</div><div class=comment-list>{REMARK * 3}</div></div>
        <div id=sidebar>{REMARK}</div></div>""",
    "nameless divisions": wrap_in_tag(
        "div", LINKS, NOTICE, HEADLINE + BODY + LINKS, LINKS + NOTICE
    ),
    "nameless discussion": wrap_in_tag(
        "div", LINKS, HEADLINE + BODY, wrap_in_tag("div", *[REMARK] * 4)
    ),
    "table": f"<table><tr><td>{LINKS}<td>{HEADLINE}{BODY}<td>{NOTICE}<tr><td>{NOTICE}</table>",
    "split article": wrap_in_tag("div", LINKS)
    + wrap_in_tag("div class=c7", HEADLINE + wrap_in_tag("p", ONE, TWO))
    + wrap_in_tag("div class=c8", NOTICE)
    + wrap_in_tag("div class=c7", wrap_in_tag("p", THREE)),
    "sections": f"""{LINKS}<div>{HEADLINE}
        {wrap_in_tag("section", wrap_in_tag("p", ONE, TWO), wrap_in_tag("p", THREE))}</div><div>{NOTICE}</div>""",
    "line breaks": f"{LINKS}<div><b>Headline</b><br>{ONE}<br><br>{TWO}<br/>{THREE}</div>",
    "wrapped in a form": f"<form>{LINKS}<div>{HEADLINE}{BODY}</div></form>",
    "unclosed tags": f"{LINKS}<DIV><H1>Headline</H2><P><B>{ONE}<P>{TWO}</I><P>{THREE}",
    "hidden parts": f"""{HEADLINE}<p hidden>{NOTICE}</p><div style="display: none">{REMARK}</div>
        <script>var end = "</p>";</script><!-- <p>{NOTICE}</p> -->
        <style>p > a {{}}</style>{BODY}""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n") == [
        "Headline",
        ONE,
        TWO,
        THREE,
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a \n\t b&#32;&amp;lt; &eacute;&#x41;&nbsp;</p>", "a b &lt; éA\xa0"),
        (
            "<p>in<i>line</i> <a href='a>b'>link</a>, 1 < 2 and more</p>",
            "inline link, 1 < 2 and more",
        ),
        ("<article><ul><li>a<li>b</ul><pre>c\n  d</pre></article>", "a\nb\nc d"),
        ("<title>Title</title>bare text<p title='cut", "bare text"),
        ("<nav>menu</nav><footer>footer</footer>", ""),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
        ("<!--" * 50_000, ""),
        ("<a b='" * 50_000, ""),
    ],
    ids=lambda value: value[:12],
)
def test_handles_markup_entities_and_whitespace(page, text):
    assert extract_page_text(page) == text


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_yields_trimmed_blocks(fragments):
    blocks = extract_page_text("".join(fragments)).splitlines()
    assert all(block and block == " ".join(block.split()) for block in blocks)


def test_links_and_tags_lower_text_density():
    baseline = composite_density(500, 2, 0, 0, 0.2)
    assert (
        baseline
        > composite_density(500, 2, 300, 2, 0.2)
        > composite_density(500, 2, 500, 2, 0.2)
    )
    assert baseline > composite_density(500, 20, 0, 0, 0.2)


def test_preserves_duplicate_rows_and_null_ids(spark):
    pages_df = make_df(spark, "pages", [(None, "http://a.net/", "<p>text")] * 2)
    assert (
        collect_sorted_rows(extract_main_text(pages_df))
        == [(None, "http://a.net/", "text", 4)] * 2
    )
    verdicts_df = apply_url_rules(
        pages_df, create_small_df(spark, RULE_SCHEMA, []), default="block"
    )
    assert collect_sorted_rows(verdicts_df) == [(None, "a.net", "/", None, "block")] * 2


def test_prefix_join_matches_nested_prefixes_across_range_partitions(spark):
    rng = random.Random(0)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 12)
    keys, prefixes = (
        [
            "".join(rng.choices("ab\0é", k=rng.randint(0, max_length)))
            for _ in range(count)
        ]
        for max_length, count in ((7, 900), (4, 120))
    )
    matches_df = prefix_join(
        *(
            create_small_df(session, "s string", zip(values))
            for values in (keys, prefixes)
        )
    )
    assert collect_sorted_rows(matches_df) == sorted(
        {(k, p) for k in keys for p in prefixes if k.startswith(p)}
    )


def test_prefix_join_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(tasks, "PARTITION_BYTES", 10_000)
    keys_df = spark.range(1000, 3000).selectExpr("string(id)")
    matches_df = prefix_join(keys_df, spark.range(10).selectExpr("string(id)"))
    partition_sizes = [
        n
        for _, n in collect_sorted_rows(
            matches_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert (
        sum(partition_sizes) == 2000
        and len(partition_sizes) >= 10
        and max(partition_sizes) < 400
    )


def test_longest_matching_url_rule_takes_precedence(spark):
    rng = random.Random(1)

    def random_host_and_path(max_segments: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_segments))
        )
        return host, "".join(
            rng.choices(["/", "/x", "/xy"], k=rng.randint(0, max_segments))
        )

    def evaluate_rules(host: str, path: str) -> tuple:
        matching_rules = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                verdict,
                rule_host + path_prefix,
            )
            for rule_host, path_prefix, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        return host, path, rule, verdict

    rules = [
        (*random_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    url_parts = [random_host_and_path(4) for _ in range(600)] + [("a.b", "/x")] * 300
    pages_df = make_df(
        spark,
        "pages",
        enumerate(f"https://{host.upper()}{path}?q" for host, path in url_parts),
    )
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("a", "/", None)]
    verdicts_df = apply_url_rules(
        pages_df, create_small_df(spark, RULE_SCHEMA, rules + invalid_rules)
    )
    assert collect_sorted_rows(verdicts_df) == [
        (page_id, *evaluate_rules(*parts)) for page_id, parts in enumerate(url_parts)
    ]
