"""Page, embedding and archive operators on small rows made up for the tests."""

import numpy as np
import pytest

from strata.llm import vectors
from strata.llm.fixity import audit_replicas
from strata.llm.html_text import main_text, page_blocks
from strata.llm.vectors import near_duplicate_vectors


def test_main_text(spark):
    shared = "<div>one two three four five six seven eight nine ten eleven twelve</div>"
    pages = [(1, "http://h/1", "<nav>Menu</nav><article><h1>T&amp;T</h1><p>a\n <b>b</b><br>c<p>d</article><footer>f"),
             (2, "http://h/2", f"{shared}<div>own words</div><script>'</p>'</script>"),
             (3, "http://h/3", f"{shared}<p>other text</p><div class='ad'>buy</div>"),
             (4, None, None), (5, "http://h/5", ""), (6, "http://z/6", shared)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(
        pages, "page_id long, url string, html string")).collect()}
    assert got == {1: "T&T\n\na b c\n\nd", 2: "own words", 3: "other text", 4: "", 5: "",
                   6: "one two three four five six seven eight nine ten eleven twelve"}


def test_an_article_on_several_pages_stays(spark):
    menu = "<div>" + " ".join(f"menu{i}" for i in range(20)) + "</div>"
    article, third, fourth = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    comments = " ".join(f"reply{i}" for i in range(40))
    pages = [(1, f"{menu}<div>{article}</div>"), (2, f"{menu}<div>{article}</div>"),
             (3, f"{menu}<div>{article}</div><div>3 May</div>"),
             (4, f"{menu}<div>{article}</div><div>{comments}</div>"),
             (5, f"{menu}<div>{third}</div>"), (6, f"{menu}<div>{fourth}</div>"), (7, menu)]
    table = spark.createDataFrame([(i, "http://h/", html) for i, html in pages], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text(table).collect()}
    assert got == {1: article, 2: article, 3: f"{article}\n\n3 May", 4: f"{article}\n\n{comments}",
                   5: third, 6: fourth, 7: ""}
    # Without other pages, two copies of a page show no boilerplate at all.
    alone = {r.text for r in main_text(table.filter("page_id < 3")).collect()}
    assert alone == {" ".join(f"menu{i}" for i in range(20)) + f"\n\n{article}"}


@pytest.mark.parametrize("html,blocks", [
    ("<html><head><title>T</title><meta charset=x><body><p>text", ["text"]),
    ("<div><p class=notice>old<p>text</div>", ["text"]),
    ("<div><p class=notice>old</div>text", ["text"]),
    ("<ul><li class=promo>buy<ul><li>now</ul><li>text</ul>after", ["text", "after"]),
    ("<table><tr><td class=sidebar>links<td>text<tr><td>more</table>", ["text", "more"]),
    ("<div class='has-sidebar'><div class=sidebar>links</div><p>text</div>", ["text"]),
    ("<p>top</p><form><div>menu</div><article>long text</article></form>", ["long text"]),
    ("<p>top</p><div class='sidebar-layout'><main>text<aside>links</aside></main></div>", ["text"]),
    ("<div>the post itself</div><div class=sidebar><article>teaser</article></div>", ["the post itself"]),
    ("<p>post</p><div id=comments><article>a long reply</article></div>", ["post"]),
    ("<article>text</article><aside><article>a longer teaser</article></aside>", ["text"]),
    ("a <span class=ad>x <span>y</span> z</span>b", ["a b"]),
    ("<article><h2 id=social-impact>head</h2><section id=related-work>text</section><p class='share big'>x</article>",
     ["head", "text"]),
])
def test_parts_end_where_html_ends_them(html, blocks):
    assert page_blocks(html)[0] == blocks


def test_near_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE_ROWS", 16)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(6, 10))
    rows = [(i, (centres[i % 6] + draw.normal(size=10) * 0.12).tolist(), i % 2) for i in range(150)]
    rows += [(200 + i, rows[0][1], 0) for i in range(20)]
    odd = [(500, None, 1), (501, [0.0] * 10, 1), (502, [1.0] * 10, None), (503, [float("nan")] * 10, 1),
           (504, [1.0, None], 1), (505, [], 1)]
    links = {r[0]: 0 for r in rows + odd}
    root = {i: i for i in links}
    for n, (i, a, x) in enumerate(rows):
        for j, b, y in rows[:n]:
            if x == y and np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)) >= 0.98:
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(table).collect()}
    assert got == {i: (links[i], root[i], root[i] == i) for i in links}


def test_audit_finds_the_damage(spark):
    schema = "archive string, offset long, record binary"
    rows = [(f"a{i % 3}", i * 9000, f"record {i}".encode()) for i in range(400)] + [("b", 0, None)]
    # Deliberately damaged copy: one record changed, one missing, one added.
    copy = [r for r in rows if r[1] != 90000] + [("z", 7, b"new")]
    copy[50] = (*copy[50][:2], b"broken")
    found = audit_replicas(spark.createDataFrame(rows, schema), spark.createDataFrame(copy, schema)).collect()
    assert sorted((r.archive, r.offset, r.damage) for r in found) == sorted([
        ("a1", 90000, "missing"), (*copy[50][:2], "changed"), ("z", 7, "added")])


def test_audit_finds_one_short_record_in_a_file_that_moved(spark):
    """Made-up records of one file; in the copy, one is cut short and another missing, and the rest move up."""
    def in_file(records):
        offsets = np.concatenate(([0], np.cumsum([len(r) for r in records])))
        return [("f", int(at), r) for at, r in zip(offsets, records, strict=False)]

    records = [f"{i % 40} ".encode() * (500 + i % 7) for i in range(300)]
    copy = [r[:-9] if i == 80 else r for i, r in enumerate(records) if i != 200]
    schema = "archive string, offset long, record binary"
    found = audit_replicas(*[spark.createDataFrame(in_file(side), schema) for side in (records, copy)]).collect()
    offsets = [offset for _, offset, _ in in_file(records)]
    assert len(found) == 2 and {r.damage for r in found} == {"changed", "missing"}
    assert [r.offset for r in found if r.damage == "changed"] == [offsets[80]]
    # Of equal records, any may be the missing one.
    missing = next(r for r in found if r.damage == "missing")
    assert records[offsets.index(missing.offset)] == records[200]
