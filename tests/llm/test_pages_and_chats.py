"""Page texts, archives and tool calls. All pages and calls are made up for the tests."""

import base64
import glob
import hashlib
import json
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm import pages, tools, warc

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<div class="site-header">My site</div><nav><ul><li><a href="/a">{0} menu</a></li></ul></nav><div id="cookie-notice">We use cookies</div>
<div class="tagline">Always the same</div><div class=text><h2>Title {0}</h2><div>Hello &amp; <b>wor</b>ld &eacute;
 {0}</div><form><input>Search</form></div><div class="comments"><p>nice {0}</p></div><footer>&copy; {0}</footer></body>"""


def page_table(spark, htmls):
    rows = [(i, f"https://host.example/{i}", h) for i, h in enumerate(htmls)]
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("mine"))


def test_main_text_leaves_out_template_and_other_roles(spark):
    htmls = [PAGE.format(i) for i in range(8)] + [None, "", "plain words", "<p>cut <b"]
    rows = {r.page_id: r for r in pages.main_text(page_table(spark, htmls)).collect()}
    assert [rows[i].text for i in range(8)] == [f"Title {i} Hello & world é {i}" for i in range(8)]
    assert [rows[i].text for i in range(8, 12)] == ["", "", "plain words", "cut <b"]
    assert all(r.n_chars == len(r.text) for r in rows.values())
    assert pages.main_text(page_table(spark, ["x"]).where("false")).count() == 0


def test_pages_of_one_host_are_dealt_over_tasks(spark):
    df = page_table(spark, [str(i) for i in range(200)]).withColumn("host", pages.host("url"))
    known = spark.createDataFrame([("host.example", "-1 ", [1]), ("other.example", "-1 ", None)], "host string, reference string, fixed array<int>")
    joined = pages.with_template(df, known, most_chars=0)
    assert sorted(r.page_id for r in joined.where("reference = '-1 '").collect()) == list(range(200))
    assert joined.groupBy("host", "part").count().agg(F.max("count")).first()[0] < 20


def test_article_keeps_what_a_host_repeats():
    shape, blocks = pages.parse("<body><p>ad</p><article><header><h1>A</h1></header><p>One<p>Two<aside>x</aside></article></body>")
    kept = pages.main_nodes(shape, set(range(len(shape))))
    assert [t for n, t in blocks if n in kept] == ["A", "One", "Two"]


def test_only_whole_class_and_role_names_tell_the_role():
    shape, blocks = pages.parse(
        "<article class='post category-social'><h2 id=search-results>A</h2><section id=related-work><p>B</p></section>"
        "<div class='box related'>x</div><div role=search>y</div></article>"
    )
    kept = pages.main_nodes(shape, set())
    assert [t for n, t in blocks if n in kept] == ["A", "B"]


def test_copies_of_a_page_are_no_template(spark):
    page = "<body><nav>menu {0}</nav><div class=tagline>Always the same</div><p>Text {1}</p><ul><li>Item {1}</li></ul></body>"
    htmls = [page.format(i, max(i, 20)) for i in range(30)]  # 21 copies under different menus
    rows = {r.page_id: r.text for r in pages.main_text(page_table(spark, htmls)).collect()}
    assert rows == {i: f"Text {max(i, 20)} Item {max(i, 20)}" for i in range(30)}


def test_tree_matching_skips_what_one_tree_lacks():
    a = pages.parse("<body><div class=ad>x</div><ul><li>1</ul><div><p>t</div></body>")[0]
    b = pages.parse("<body><ul><li>1</ul><div><p>t</div></body>")[0]
    assert {a[i][1]: b[j][1] for i, j in pages.match(a, b).items() if i} == {"body": "body", "ul": "ul", "li": "li", "div": "div", "p": "p"}


def test_archive_round_trip_and_equal_files(spark, tmp_path):
    htmls = [f"<p>{i % 30}é</p>" * (1 + i % 30) for i in range(90)] + [None, ""]
    table, files = page_table(spark, htmls), []
    for n in (2, 5):
        path = str(tmp_path / str(n))
        (tmp_path / str(n)).mkdir()
        warc.write_archive(table.repartition(n), path, shard_bytes=5000, file_bytes=1500)
        rows = warc.read_archive(spark, path).collect()
        files.append({f.rsplit("/", 1)[1]: open(f, "rb").read() for f in glob.glob(f"{path}/*.gz")})
        assert len(rows) == len(htmls)
        for r in rows:
            payload = (htmls[r.page_id] or "").encode()
            first = min(i for i, h in enumerate(htmls) if (h or "").encode() == payload)
            assert r.payload_bytes == len(payload) and r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert (r.record_type, r.refers_to) == (("response", None) if r.page_id == first else ("revisit", first))
    assert files[0] == files[1] and len(files[0]) > 3


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = [
        (1, "a", 1, "find", '{"limit": 2.0e0, "q": "x"}'), (1, "b", 2, "find", '{"q":"$a"}'), (1, "c", 0, "find", '{"q":"$b"}'),
        (1, "d", 3, "find", '{"q":"$e"}'), (1, "e", 3, "find", '{"q":"$d"}'), (1, "f", 4, "find", '{"q":"x"}]'), (1, "g", 4, "find", '{"limit":1}'),
        (1, "h", 4, "none", "{}"), (1, "i", 4, "find", '{"q":"x","z":1}'), (1, "a", 9, "find", "{}"), (None, "a", 1, "find", "{}"), (2, "a", 1, "find", None),
        (3, "a", 1, "find", '{"q":"x","limit":"$100"}'), (3, "b", 1, "find", '{"q":"$missing"}'), (3, "c", 2, "find", '{"q":"x","limit":"$b"}'),
        (3, None, 2, "find", '{"q":"x"}'),
    ]
    results = [(1, c, 5, f"result {c}") for c in "abcdefghi"] + [(1, "z", 5, "lost"), (1, "a", 5, "result a"), (1, "a", 9, "again")]
    results += [(3, c, 5, "r") for c in "abc"]
    calls = spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string")
    results = spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string")
    known = spark.sql("""SELECT 'find' AS name, array(named_struct('name', 'q', 'type', 'string', 'required', true),
        named_struct('name', 'limit', 'type', 'number', 'required', false)) AS parameters""")
    found = tools.link_tool_calls(calls, results, known).collect()
    faults = ("repeated identifier", "no identifier")
    assert sorted(((r.conv_id, r.call_id, r.turn, r.problem, json.loads(r.message).get("result")) for r in found if r.problem in faults), key=str) == [
        (1, "a", 9, "repeated identifier", "again"), (1, "a", 9, "repeated identifier", None),
        (3, None, 2, "no identifier", None), (None, "a", 1, "no identifier", None),
    ]
    rows = {(r.conv_id, r.call_id): r for r in found if r.problem not in faults}
    assert len(rows) == len(found) - 4
    assert {k: r.problem for k, r in rows.items()} == {
        (1, "a"): None, (1, "b"): None, (1, "c"): None, (1, "d"): "refers to itself", (1, "e"): "refers to itself",
        (1, "f"): "arguments are no JSON object", (1, "g"): "wrong or missing: q", (1, "h"): "unknown tool", (1, "i"): "not a parameter: z",
        (1, "z"): "result without a call", (2, "a"): "arguments are no JSON object",
        (3, "a"): "wrong or missing: limit", (3, "b"): "refers to no call: missing", (3, "c"): None,
    }
    assert [rows[1, c].depth for c in "abcd"] == [0, 1, 2, None]
    assert json.loads(rows[1, "a"].message) == {"arguments": {"limit": 2, "q": "x"}, "id": "a", "name": "find", "result": "result a"}
    assert tools.link_tool_calls(calls.where("false"), results.where("false"), known).count() == 0


def plain_depths(refers):
    """Depth of every call by walking its references; None behind a circle."""
    depth = {c: 0 for c, r in refers.items() if not r & refers.keys()}
    while True:
        more = {c: 1 + max(depth[x] for x in r & refers.keys()) for c, r in refers.items() if c not in depth and r & refers.keys() <= depth.keys()}
        if not more:
            return depth
        depth |= more


def test_depths_of_lines_circles_and_branches(spark, monkeypatch):
    rng = np.random.default_rng(3)
    graphs = {1: {str(i): {str(i - 1)} for i in range(700)}}  # one long line
    graphs[2] = {str(i): {str((i + 1) % 40)} for i in range(40)} | {"in": {"7"}, "both": {"7", "free"}, "free": set()}
    for conv in range(3, 20):  # mostly earlier calls, at times a later one
        n = 30
        graphs[conv] = {str(i): {str(x) for x in rng.integers(0, max(1, i), rng.integers(0, 3))} - {str(i)} for i in range(n)}
        if conv % 3 == 0:
            graphs[conv]["4"].add("20")
    rounds = []
    monkeypatch.setattr(tools, "saved", lambda df: rounds.append(1) or df.checkpoint())
    rows = [(conv, c, sorted(r)) for conv, g in graphs.items() for c, r in g.items()]
    calls = spark.createDataFrame(rows, "conv_id long, call_id string, refers array<string>")
    found = tools.depths(calls).collect()
    assert len(found) == len({(r.conv_id, r.call_id) for r in found})
    assert {(r.conv_id, r.call_id): r.depth for r in found} == {(conv, c): d for conv, g in graphs.items() for c, d in plain_depths(g).items()}
    rounds.clear()
    assert tools.depths(calls.where("conv_id = 1")).agg(F.max("depth")).first()[0] == 699 and len(rounds) < 16
    assert tools.depths(calls.where("false")).isEmpty()


# --- markup as browsers read it; pages are made up for the tests


def plain_text(html):
    shape, blocks = pages.parse(html)
    return " ".join(text for node, text in blocks if node in pages.main_nodes(shape, set()))


@pytest.mark.parametrize("html, text", [
    ("<head><title>T</title><body><p>one</p>", "one"),
    ("<html><head><meta charset=x><p>one<p>two", "one two"),
    ('<p>see <a href="x"">this</a> page</p><p>two</p>', "see this page two"),
    ("<p title=it's>one</p><p>it's two</p>", "one it's two"),
    ('<p data-x="a > b" title = \'c > d\'>one</p>', "one"),
    ("<div>" + "".join(f'<div class="c{i}">x</div>' for i in range(150)) + "<footer>no</footer><nav>no</nav><p class=menu>no</p><article>yes</article></div>", "yes"),
])
def test_markup(html, text):
    assert plain_text(html) == text


def test_time_grows_with_the_page_only():
    import time

    began = time.perf_counter()
    for part in ("<a ", "</b></i>", "</div>", "<div>", "<p title='", "<div></p>", "<!-"):
        pages.parse("<p>text " + part * 40_000)
    assert time.perf_counter() - began < 20


def test_large_ids_beside_a_missing_one(spark):
    big = (1 << 62) + 1
    rows = [(i, f"http://h/{i}", f"<p>text {i}</p>") for i in (None, big, -big, 1)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    assert {(r.page_id, r.text) for r in pages.main_text(table).collect()} == {(i, f"text {i}") for i, _, _ in rows}
    path = tempfile.mkdtemp(prefix="warc-")
    many = spark.range(400).selectExpr("(id - 200) * 45000000000000000 AS page_id", "'http://h' AS url", "repeat(string(id), 50) AS html")
    warc.write_archive(table.unionByName(many), path, shard_bytes=5000, file_bytes=500)
    assert {r.page_id for r in warc.read_archive(spark, path).collect()} == {i for i, _, _ in rows} | {r.page_id for r in many.collect()}
    sizes = many.selectExpr("page_id", "length(html) AS payload_bytes")
    starts = warc.shards(sizes, 5000)
    held = np.bincount(np.searchsorted(starts, [r.page_id for r in sizes.collect()], "right"), weights=[r.payload_bytes for r in sizes.collect()])
    assert held.max() <= 5000 and len(held) < 3 * held.sum() / 5000
    empty = tempfile.mkdtemp(prefix="warc-")
    warc.write_archive(table.where("false"), empty)


def test_payloads_are_shuffled_once(spark, tmp_path, monkeypatch, capsys):
    table = spark.createDataFrame([(i, "u", f"page {i % 3}") for i in range(9)], "page_id long, url string, html string")
    written, write = [], type(table).mapInPandas
    monkeypatch.setattr(type(table), "mapInPandas", lambda df, *args: (written.append(df), write(df, *args))[1])
    warc.write_archive(table, str(tmp_path / "pages"))
    capsys.readouterr()
    written[0].explain("formatted")
    shuffled = re.findall(r"\) Exchange\s*\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert sum("payload#" in columns for columns in shuffled) == 1
