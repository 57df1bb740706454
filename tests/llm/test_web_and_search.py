"""URL verdicts, page extraction and vector search."""

from __future__ import annotations

import time

import numpy as np
import pytest

from dwellstat.llm import boilerplate, host_trust, topk
from dwellstat.llm.host_trust import UrlRule

RULES = [UrlRule("com", "/", "allow"), UrlRule("bad.com", "/x/", "block"), UrlRule("www.bad.com", "/x/", "allow"), UrlRule("evil.net", "/", "block")]


def page_table(spark, rows):
    return spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(rows)], "page_id bigint, url string, html string, host string")


def test_longest_rule_wins_and_links_decide_the_rest(spark):
    link = lambda *hosts: "".join(f'<a class=x href="https://{h}/p">l</a>' for h in hosts)
    rows = [
        ("http://A.Bad.COM/x/1?q", None), ("http://www.bad.com/x/1", ""), ("https://good.com/a#t", link("friend.org")), ("http://evil.net/", None),
        ("http://friend.org/1", link("other.org")), ("http://spam.org/", link("evil.net", "evil.net")), ("http://alone.org", None),
        (None, None), ("no scheme", None), ("http://x.com", None), ("http://notcom/", None),
    ]
    found = {r.page_id: r for r in host_trust.judge_urls(page_table(spark, rows), RULES).collect()}
    assert [(found[i].host, found[i].path) for i in (0, 2, 7, 8, 9)] == [("a.bad.com", "/x/1"), ("good.com", "/a"), ("", ""), ("", ""), ("x.com", "")]
    assert [found[i].rule for i in range(4)] == ["bad.com/x/", "www.bad.com/x/", "com/", "evil.net/"]
    assert [found[i].verdict for i in range(11)] == ["block", "allow", "allow", "block", "allow", "block", "allow", "allow", "allow", "allow", "allow"]
    assert found[4].trust > 0 and found[5].distrust > 0 and found[9].rule is None
    assert host_trust.judge_urls(page_table(spark, rows).limit(0), RULES).count() == 0


def test_hosts_with_some_blocked_pages_spread_distrust(spark):
    rows = [("http://mixed.net/x/1", None), ("http://mixed.net/a", None), ("http://mixed.net/b", None), ("http://fan.org/", "<a href='http://mixed.net/x/1'>")]
    found = {r.page_id: r for r in host_trust.judge_urls(page_table(spark, rows), [UrlRule("net", "/x/", "block")]).collect()}
    assert [found[i].verdict for i in range(4)] == ["block", "allow", "allow", "block"]


def test_trust_spreads_until_it_settles(spark):
    links = spark.createDataFrame([("a", "b", 1), ("b", "a", 1)], "source string, target string, n bigint")
    seeds = spark.createDataFrame([("trust", "a", 1.0)], "kind string, host string, weight double")
    ranks = {r.host: r.rank for r in host_trust.spread(links, seeds).collect()}
    assert ranks["a"] == pytest.approx(1 / 1.85, abs=1e-5) and ranks["b"] == pytest.approx(0.85 / 1.85, abs=1e-5)


def test_article_text_survives_odd_markup():
    text = lambda page: [t for _, t in boilerplate.main_blocks(page)]
    assert text("<article><p data-x=it's>Hello there</p><p>don't stop</p></article>") == ["Hello there", "don't stop"]
    for name in ("related-work", "share-price", "cookie-recipe", "no-sidebar"):
        assert text(f"<article><div class='big {name}'>kept</div></article>") == ["kept"]
    for name in ("cookie-banner", "site-header", "ad", "comment_list", "AdSlot ad-slot"):
        assert text(f"<article><p>kept</p><div class='{name}'>dropped</div></article>") == ["kept"]
    assert text('<p title="a > b">one</p><p title="x>two</p>') == ["one", "two"]


def test_unclosed_markup_takes_linear_time():
    for part in ("<a title='", '<a title="x', "<b ", "<p class=x y='", "<!-- ", "<script>"):
        start = time.process_time()
        boilerplate.main_blocks(part * (1_000_000 // len(part)))
        assert time.process_time() - start < 2, part


def test_page_text_without_boilerplate(spark):
    teaser = "<div>read more of our very popular stories today right here</div>"
    article = lambda t: f"<nav><a href=/>Home</a></nav>{teaser}<article><header><h1>T &amp; {t}</h1></header><p>One\n two<br>three <b>b</b><p>Last<div class='ad x'>buy</div></article><footer>f"
    plain = lambda t: f"<title>t</title><script>if (a<b) '<p>'</script>{teaser}<div><p>{t} words that are only here</p></div><!-- <p>no</p> --><form>f</form>"
    rows = [("http://a.org/1", article("a")), ("http://a.org/2", article("a")), ("http://a.org/3", plain("first")), ("http://a.org/4", plain("second")),
            ("http://b.org/4", None), (None, ""), ("http://b.org/5", "just text &lt;here&gt;"), ("http://b.org/6", "<p>unclosed <b")]
    found = {r.page_id: r.text for r in boilerplate.main_text(page_table(spark, rows)).collect()}
    assert found[0] == found[1] == "T & a\n\nOne two three b\n\nLast"
    assert found[2] == "first words that are only here" and found[3] == "second words that are only here"
    assert found[4] == found[5] == "" and found[6] == "just text <here>" and found[7].startswith("unclosed")
    assert boilerplate.main_text(page_table(spark, rows).limit(0)).count() == 0


def test_names_on_the_main_element_do_not_empty_the_page(spark):
    comment = '<article class="comment">nice</article><div class="sidebar"><article>teaser</article></div>'
    htmls = [f"<div>the text</div>{comment}", '<body class="no-sidebar"><p>the text', f'<article class="comments-open">the text</article>{comment}',
             f'<div class="with-sidebar"><main id="widget">the text</main></div>{comment}',
             '<nav>menu</nav><article class="notice">the text</article>']
    rows = [(f"http://{i}.org/", h) for i, h in enumerate(htmls)]
    assert [r.text for r in boilerplate.main_text(page_table(spark, rows)).orderBy("page_id").collect()] == ["the text"] * 5


def test_blocks_are_judged_by_their_own_repeated_runs(spark):
    menu = "<p>all the news from our town and around it"
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(30))
    rows = [("http://a.org/", f"{menu}<p>{text(i)}") for i in (0, 1, 2, 2, 2, 2)] + [("http://b.org/", f"{menu}<p>{text(0)}")]
    found = [r.text for r in boilerplate.main_text(page_table(spark, rows)).orderBy("page_id").collect()]
    assert found[:6] == [text(i) for i in (0, 1, 2, 2, 2, 2)]
    assert found[6] == f"all the news from our town and around it\n\n{text(0)}"


def test_notices_in_most_articles_of_a_host_go_and_quotes_stay(spark):
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(30))
    notice, quote = "<p>sign up for our letter and never miss a story", "<p>what the mayor said about the new bridge in town"
    rows = [("http://a.org/", f"<article><p>{text(i)}{quote if i < 5 else ''}{notice}</article>") for i in range(20)]
    found = {r.page_id: r.text for r in boilerplate.main_text(page_table(spark, rows)).collect()}
    assert found == {i: text(i) + ("\n\n" + quote[3:] if i < 5 else "") for i in range(20)}


@pytest.mark.parametrize("characters", [1_000, 4_000_000])
def test_a_run_on_two_distant_pages_is_found(spark, monkeypatch, characters):
    monkeypatch.setattr(boilerplate, "CHARACTERS_PER_INDEX", characters)
    monkeypatch.setattr(boilerplate, "RUNS_PER_BATCH", 50)
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(30))
    notice = "<p>this page moves to another place next week"
    rows = [("http://a.org/", f"<p>{text(i)}{notice if i in (0, 199) else ''}") for i in range(200)]
    found = boilerplate.main_text(page_table(spark, rows).repartition(8, "page_id")).collect()
    assert {r.page_id: r.text for r in found} == {i: text(i) for i in range(200)}


def test_runs_on_one_page_only_are_not_repeated(spark):
    shared = "a b c d e f g"
    rows = [("h", f"x {shared} y", 1), ("h", f"{shared} z z z z z z z z z", 2), ("h", "", 3), ("other", shared, 4)]
    found = boilerplate.repeated_runs(spark.createDataFrame(rows, "host string, html string, page bigint")).collect()
    assert {r.page: sorted(r.starts) for r in found} == {1: [1, 2], 2: [0, 1]}


def test_half_covered_blocks_go_unless_nothing_is_left():
    assert boilerplate.unique_blocks(["a b c d e f", "g h i", "j k l m n o p"], [0, 1, 2]) == ["j k l m n o p"]
    assert boilerplate.unique_blocks(["a b c d e f g"], [0]) == ["a b c d e f g"]


@pytest.mark.parametrize("scale", [1, 1e12])
def test_top_k_matches_all_scores(spark, scale, monkeypatch):
    monkeypatch.setattr(topk, "VECTORS_PER_BLOCK", 64)
    random = np.random.default_rng(3)
    vectors = np.floor(random.normal(0, 40, (400, 10))) * (scale if scale == 1 else 1e6)
    vectors[50:90] = vectors[3]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id bigint, vector array<double>")
    found = {}
    for r in topk.top_k(frame.where("id % 20 = 0"), frame, k=5).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.score, r.id)
    exact = [[int(x) for x in v] for v in vectors]
    for q in range(0, 400, 20):
        scores = sorted((-sum(a * b for a, b in zip(exact[q], exact[i])), i) for i in range(400) if i != q)[:5]
        assert [found[q][n] for n in range(1, 6)] == [(-s, i) for s, i in scores]


def test_top_k_with_few_rows_and_unusable_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [3.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [0.0, -1.0])]
    frame = spark.createDataFrame(rows, "id bigint, vector array<double>")
    good = frame.where(topk.usable(frame.vector))
    assert [tuple(r) for r in topk.top_k(good.where("id = 0"), good).orderBy("rank").collect()] == [(0, 1, 1, 3), (0, 2, 6, -2)]
    assert topk.top_k(good.limit(0), good).count() == 0 and topk.top_k(good, good.limit(0)).count() == 0
