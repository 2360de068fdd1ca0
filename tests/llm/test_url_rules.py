import random

from courtbook.llm.queries import URL_RULES
from courtbook.llm.url_rules import apply_url_rules, create_rules_df
from tests.building import make_df
from tests.comparing import to_sorted_tuples
from tests.llm.texts import with_conflicting_columns


def pages(spark, *rows: tuple):
    return with_conflicting_columns(make_df(spark, "page_id long, url string", *rows))


def test_parses_urls_and_applies_longest_matching_rule(spark):
    # All URLs are synthetic.
    long_host = "a." * 50_000 + "net"
    long_path = "/" + "b" * 100_000
    cases = {
        "https://A.Example.NET/en/x?q=/de/#top": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "x://É.example.com/de/😀://org/fr/": (
            "É.example.com",
            "/de/😀://org/fr/",
            "example.com/de/",
            "block",
        ),
        "a\n://.org/fr/\n": (".org", "/fr/\n", "org/fr/", "allow"),
        "file:///net/": ("", "/net/", None, "allow"),
        f"http://{long_host}{long_path}": (long_host, long_path, "net/", "block"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = apply_url_rules(
        pages(spark, *enumerate(cases)), create_rules_df(spark, URL_RULES)
    )
    assert [row[1:] for row in to_sorted_tuples(result_df)] == list(cases.values())


def test_handles_nested_rules_and_skewed_urls_across_range_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 23)
    rng = random.Random(4)

    def make_host_and_path(min_labels: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "ab", "b", "b-"], k=rng.randint(min_labels, 4))
        )
        return host, ("/" + "".join(rng.choices("x/é", k=4)))[: rng.randrange(6)]

    rules = [
        (rng.choice(["allow", "block"]), *make_host_and_path(2)) for _ in range(150)
    ] + [("block", "a", "/x")]
    urls = [make_host_and_path(1) if n % 3 else ("b.a", "/xx") for n in range(1500)]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[1]}")]
        matches = [
            (len(h + p), len(h), verdict, h + p)
            for verdict, h, p in host_rules
            if path.startswith(p)
        ]
        *_, verdict, rule = max(matches, default=("block", None))
        expected.append((page_id, host, path, rule, verdict))
    pages_df = pages(
        spark,
        *(
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(urls)
        ),
    )
    assert (
        to_sorted_tuples(
            apply_url_rules(pages_df, create_rules_df(spark, rules), default="block")
        )
        == expected
    )


def test_handles_duplicate_rows_and_incomplete_rules(spark):
    pages_df = pages(
        spark,
        *[(None, "http://a.b")] * 2,
        (1, "http://c/"),
        (1, "http://c/"),
        (1, None),
    )
    rules_df = create_rules_df(
        spark,
        [
            ("block", "B", None),
            ("block", None, ""),
            ("block", "", ""),
            (None, "c", "/"),
        ],
    )
    assert (
        to_sorted_tuples(apply_url_rules(pages_df, rules_df), "page_id", "rule")
        == [(None, "b")] * 2 + [(1, None)] * 3
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        to_sorted_tuples(
            apply_url_rules(pages(spark), create_rules_df(spark, URL_RULES))
        )
        == []
    )
    assert to_sorted_tuples(
        apply_url_rules(pages(spark, (1, "a://b/")), create_rules_df(spark, []))
    ) == [(1, "b", "/", None, "allow")]
