"""Site boilerplate and source mixing against plain versions."""

from collections import defaultdict

import pytest

from emberwatch.llm import boilerplate, mixing


def page(*lines):
    return "<html><head><title>t</title><style>p {}</style></head><body>" + "".join(f"<p>{line}</p>" for line in lines) + "<!-- c --><script>x"


def test_lines_of_a_page(spark):
    html = "<p>One <b>two</b>\n  three &amp; four</p><div>5 &lt; 6<br>seven</div><script>var a = '</p>'</script >eight<!-- <p>no</p> --> nine"
    rows = spark.createDataFrame([(html,), (None,), ("",), ("<style>open",)], "html string")
    found = [row[0] for row in rows.select(boilerplate.text_lines(rows.html)).collect()]
    assert found == [["One two", "three & four", "5 < 6", "seven", "eight nine"], [], [], []]


def test_repeated_lines_of_a_site_go(spark):
    pages = [(i, f"https://User@Big.example:80/{i}", page("Home", f"text {i}", "Rare" if i < 2 else f"own {i}")) for i in range(40)]
    pages += [(100, "http://small.example", page("Home", "Hello")), (101, None, page("Home")), (102, "http://x.example", None), (0, "https://big.example/", page("Home", "text 0"))]
    docs = spark.createDataFrame([(*row, "clash") for row in pages], "page_id int, url string, html string, line string")
    found = boilerplate.drop_boilerplate(docs, max_share=0.1).collect()
    assert len(found) == len(pages)
    texts = {(row.page_id, row.host): row.text for row in found}
    assert texts[1, "big.example"] == "text 1\nRare" and texts[5, "big.example"] == "text 5\nown 5"
    assert texts[100, "small.example"] == "t\nHome\nHello" and texts[101, ""] == "t\nHome" and texts[102, "x.example"] == ""
    assert boilerplate.drop_boilerplate(docs.limit(0)).count() == 0


def test_copies_of_an_article_keep_their_text(spark):
    pages = [(i, "http://news.example", page("Home", f"text {i}")) for i in range(22)]
    pages += [(100 + i, "http://news.example", page("Home", "Long read", "Its end")) for i in range(30)]
    found = boilerplate.drop_boilerplate(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()
    assert {row.text for row in found if row.page_id >= 100} == {"Long read\nIts end"}
    assert {row.text for row in found if row.page_id < 100} == {f"text {i}" for i in range(22)}


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, limit=2):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % 3] for i, name in enumerate(names)}
    fixed = {}
    while True:
        free = [name for name in names if name not in fixed]
        left = share * sum(sizes.values()) - sum(fixed.values())
        targets = {name: left * weight[name] / sum(weight[n] for n in free) for name in free}
        over = [name for name in free if targets[name] > limit * sizes[name]]
        if not over:
            return fixed | targets
        fixed |= {name: limit * sizes[name] for name in over}


@pytest.mark.parametrize("sizes", [{"a": 1000, "b": 10, "c": 10, None: 500}, {"x": 7}, {"a": 5, "b": 5, "c": 0}])
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {row.source: row.target for row in mixing.source_targets(table).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_mix_meets_targets(spark):
    rows = [(i, "word " * (i % 17), "big" if i % 3 else f"s{i % 5}") for i in range(3000)] + [(None, "no id", None), (1, None, "big"), (2, "", None)]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id int, text string, source string, epochs string")
    mixed = mixing.mix_sources(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    for row in mixed:
        taken[row.source] += len((row.text or "").split())
    for source, target in plain_targets(sizes).items():
        assert abs(taken[source] - target) <= 17
    assert sorted(mixed, key=str) == sorted(mixing.mix_sources(docs.repartition(7)).collect(), key=str)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
