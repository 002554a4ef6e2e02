import pytest
from pyspark.sql.functions import format_string, lit

from roadtide.llm import urls
from roadtide.llm.urls import ALLOW, BLOCK, Rule
from tests.llm.corpus import frame, preserves_colliding_columns, with_colliding_columns

# All URLs are synthetic test data.
RULES = [
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(ALLOW, "a.test", "/"),
    Rule(BLOCK, "test", "/ab"),
]
LONG_PATH = "/" + "x/" * 100_000
CASES = [
    (
        "http://M.Example.COM/en/a?x=/y#z",
        "m.example.com",
        "/en/a",
        "example.com/en/",
        BLOCK,
    ),
    (
        "x://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("http://example.com?/en/", "example.com", "", None, ALLOW),
    ("http://a.test/abc", "a.test", "/abc", "test/ab", BLOCK),
    ("http://É.org/a\nb://c", "É.org", "/a\nb://c", None, ALLOW),
    (
        "https://www.bad.org:443/p/?b=2&utm_id=9&a=1#top",
        "www.bad.org:443",
        "/p/",
        None,
        BLOCK,
    ),
    ("https://bad.org/p?a=1", "bad.org", "/p", None, ALLOW),
    ("http://listed.com/", "listed.com", "/", "com/", ALLOW),
    (f"http://long.org{LONG_PATH}", "long.org", LONG_PATH, None, ALLOW),
    ("example.com/en/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def url_frame(spark, raw_urls):
    return frame(spark, [(url,) for url in raw_urls], "url string")


def test_rules_take_precedence_over_block_list(spark):
    block_list_urls = ["http://bad.org/p?a=1&b=2"] * 2 + [
        "http://listed.com",
        None,
        "",
        "no host",
    ]
    pages_df = with_colliding_columns(url_frame(spark, [case[0] for case in CASES] * 2))
    verdicts_df = urls.add_verdicts(
        pages_df.withColumn("Verdict", lit(1)),
        RULES,
        urls.BlockList(url_frame(spark, block_list_urls)),
    )
    rows = verdicts_df.collect()
    assert len(rows) == 2 * len(CASES) and preserves_colliding_columns(rows)
    assert {
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    } == set(CASES)


@pytest.mark.parametrize(
    "max_blocks, fewest, most", [(2**20, 0, 200), (8, 2000, 18_000)]
)
def test_exact_join_removes_false_positives(spark, max_blocks, fewest, most):
    pages_df = spark.range(20_000).withColumn(
        "url", format_string("http://site.org/%d", "id")
    )
    block_list = urls.BlockList(pages_df.filter("id < 2000"), max_blocks=max_blocks)
    assert block_list.filter.blocks.count() <= max_blocks
    probed_df = block_list.filter.probe(
        pages_df.withColumn("canonical_url", urls.canonicalize("url"))
    )
    assert fewest <= probed_df.filter("possible_hit AND id >= 2000").count() <= most
    verdicts_df = urls.add_verdicts(pages_df, [], block_list)
    assert sorted(
        row.id for row in verdicts_df.filter("verdict = 'block'").collect()
    ) == [*range(2000)]
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Python" not in plan


def test_empty_tables(spark):
    empty_block_list = urls.BlockList(url_frame(spark, []))
    assert (
        urls.add_verdicts(url_frame(spark, []), RULES, empty_block_list).collect() == []
    )
    assert (
        urls.add_verdicts(url_frame(spark, ["a://b"]), [], empty_block_list)
        .first()
        .verdict
        == ALLOW
    )
