import os

from skyledger.llm import urls


def by_hand(url):
    """Host, path, rule and its verdict by plain string work."""
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, rest = rest[:end], rest[end:]
    path = rest[: min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in urls.RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


ODD = [None, "", "example.com/en/", "http://", "HTTP://WWW.Example.COM/en/x?y#z", "https://example.com/en/", "https://xexample.com/en/", "https://com/", "https://com", "https://a.net?x=/es/", "ftp://a.net/es/://b.com/", "http://É.net/fr/É#?", "http://m.example.net/es"]


def test_rules_and_parts(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet")).select("page_id", "url")
    odd = spark.createDataFrame([(-i, u, "x") for i, u in enumerate(ODD)] + [(None, ODD[4], "y")], "page_id long, url string, host string")
    given = pages.union(odd.select("page_id", "url")).toPandas()
    got = urls.judge(pages.withColumn("host", pages.url).unionByName(odd)).toPandas()
    want = sorted((str(r.page_id), *by_hand(r.url)[:3]) for r in given.itertuples() if r.page_id == r.page_id)
    known = got[got.page_id.notna()]
    assert sorted(((str(r.page_id), r.host, r.path, r.rule) for r in known.itertuples()), key=str) == sorted(want, key=str)
    ruled = got[got.rule.notna()]
    assert (ruled.verdict == ruled.rule.map({r.host + r.path: r.verdict for r in urls.RULES})).all()
    assert set(got.verdict) == {"allow", "block"}


def test_learns_from_labels(spark):
    # Invented URLs: what to block shows in the path.
    rows = [(f"s{i}.org", f"/{'casino' if i % 3 == 0 else 'garden'}/{i}", "block" if i % 3 == 0 else "allow") for i in range(300)]
    labelled = spark.createDataFrame(rows, "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, f"http://t{i}.info/x/{'casino' if i % 2 else 'garden'}s") for i in range(50)], "page_id long, url string")
    assert all((r.verdict == "block") == (r.page_id % 2 == 1) for r in urls.judge(pages, (), labelled).collect())


def test_empty_table(spark):
    assert urls.judge(spark.createDataFrame([], "page_id long, url string")).count() == 0
