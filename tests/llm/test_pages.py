"""URL rules, main text and web archives."""

import re

from rxlens.llm import html_text, layouts, url_filters, warc

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("a.b", "", "block")]


def expected_verdict(url):
    if not url or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits, default=(0, 0, None, "allow"))[2:])


def test_urls_match_brute_force(spark):
    urls = [None, "", "no scheme", "http://", "http://x.com", "https://X.Example.COM/en/1?a=b", "http://www.example.com/en/", "http://m.www.example.com/en/x#y",
            "http://a.net/es/", "http://net/es/1", "http://xnet/es/1", "ftp://a://b.com/", "http://c.a.b", "http://É.com/É?", "http://a.com/\nb"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls * 3)], "page_id long, url string, verdict string")
    got = url_filters.judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in got} == {(i, *expected_verdict(u)) for i, u in enumerate(urls * 3)}
    assert len(got) == len(urls) * 3
    none = url_filters.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string"))
    assert none.where("verdict = 'allow' and rule is null").count() == len(urls) * 3


def test_main_text_of_pages_laid_out_in_other_ways(spark):
    model = html_text.fit_main_text(layouts.labelled_pages())
    # A made-up page with the parts that do not belong to its article.
    page = """<html><head><title>No</title></head><body><header>Site</header><div class="cookie-banner">We use cookies.</div><main><article>
      <h1>Title &amp; more</h1><p>First   para<br>graph with <a href=x>a link</a>.<p>Unclosed one.<aside>See also this.</aside><p>Third &lt;one&gt;.</p>
      <form><label>Email</label></form><div class="comments"><h3>Comments</h3><div class="comment"><p>I liked it very much indeed.</p></div></div></article></main>
      <script>var a = "</p>";</script><div class="sidebar"><p>Popular posts</p></div><footer>&copy; me</footer></body></html>"""
    rows = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "<p>cut off &amp; <b>he", "x"), (5, "<p>a</p><p cl", "x")], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in html_text.extract_main_text(rows, model).collect()}
    assert got[1] == "Title & more\nFirst para graph with a link.\nUnclosed one.\nThird <one>."
    assert got[2] == got[3] == "" and got[4] == "cut off & he" and got[5] == "a"


def test_unclosed_heads_and_self_closed_drawings_hide_no_text():
    texts = lambda page: [n.text for n in html_text.page_tree(page) if n.text is not None]
    assert texts("<html><head><meta charset=x><title>No</title><body><p>One.</p></body></html>") == ["One."]
    assert texts("<head><style>p {}</style><p>One.") == texts("<head><title>No</title>One.") == ["One."]
    assert texts("<article><svg/><p>One.</p><math /><p>Two.</p></article>") == ["One.", "Two."]
    assert texts("<div><svg><title/><path d='x'/>No</svg><p>One.</p></div>") == ["One."]


def test_main_text_reaches_held_out_accuracy():
    model = html_text.fit_main_text(layouts.labelled_pages(300, seed=1))
    right = total = 0
    for page in layouts.labelled_pages(100, seed=2):
        nodes = html_text.page_tree(page)
        for node, p in zip(nodes, html_text.main_probabilities(nodes, model)):
            node.label = node.label if node.label is not None else nodes[node.parent].label if node.parent >= 0 else html_text.REST
            if node.text is not None:
                right += (p >= 0.5) == (node.label == html_text.MAIN)
                total += 1
    assert right >= 0.95 * total


def test_archives_with_records_inside_payloads(spark, tmp_path):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    rows = [(i, f"http://a/{i}\r\n", "x" * (i * 37 % 400) + inner * (i % 4) + "WARC/1.0\r\n" * (i % 3 == 0) + "é" * i) for i in range(60)]
    rows += [(500, None, None), (501, None, ""), (502, "u", rows[3][2]), (503, "u", rows[3][2])]
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "900")
    try:
        warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2), str(tmp_path / "w"), "2024-01-01T00:00:00Z")
        got = warc.resolve_revisits(warc.read_warc(spark, str(tmp_path / "w"))).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    last = {h or "": i for i, _, h in rows}
    name = lambda i: f"<urn:page:{i}>"
    want = {(name(i), "response" if last[h or ""] == i else "revisit", None if last[h or ""] == i else name(last[h or ""]),
             len((h or "").encode()), warc.sha1_base32((h or "").encode())) for i, _, h in rows}
    assert {(r.id, r.type, r.refers_to, r.payload_bytes, r.payload_digest) for r in got} == want and len(got) == len(rows)
