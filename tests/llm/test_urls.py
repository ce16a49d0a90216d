from remitmill.llm.urls import canonical_url, domain_of, host_of, suffix_of
from tests.support import evaluate_column_function


def test_canonicalizes_urls(spark):
    cases = {
        " <HTTP://user:pw@WWW.Example.COM.:80> ": "example.com/",
        "https://example.com:443/a/./b/../c/#top": "example.com/a/c/",
        "http://example.com:443/../A//b/..": "example.com:443/A//",
        "https://example.com/%7euser/%2f%c3%a9%zz%": "example.com/~user/%2F%C3%A9%zz%",
        "https://example.com?b=2&utm_source=x&a=9&&a=1&gclid": "example.com/?a=9&a=1&b=2",
        "https://example.com/?utm_medium=y": "example.com/",
        "example.com:8080/a@b": "example.com:8080/a@b",
        "ftp://www.org/file": "ftp://www.org/file",
        "http://[::1]:81/x": "[::1]:81/x",
        "/only/a/path": None,
        "": None,
        None: None,
    }
    assert evaluate_column_function(spark, canonical_url, list(cases)) == list(
        cases.values()
    )


def test_extracts_host_domain_and_suffix(spark):
    urls = [
        "https://A.b.Example.co.uk/x",
        "http://blog.example.de:8080",
        "http://10.0.0.1/",
        "http://localhost",
        None,
    ]
    hosts = evaluate_column_function(spark, host_of, urls)
    assert hosts == [
        "a.b.example.co.uk",
        "blog.example.de",
        "10.0.0.1",
        "localhost",
        None,
    ]
    assert evaluate_column_function(spark, domain_of, hosts) == [
        "example.co.uk",
        "example.de",
        "10.0.0.1",
        "localhost",
        None,
    ]
    assert evaluate_column_function(spark, suffix_of, hosts) == [
        "uk",
        "de",
        None,
        None,
        None,
    ]
