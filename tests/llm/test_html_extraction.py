"""Test wrapper inference and main-text extraction on synthetic websites."""

import random
from functools import reduce
from html import escape

import pytest

from heatledger.llm import wrappers
from heatledger.llm.html_extraction import extract_main_text, infer_wrappers
from heatledger.llm.main_slots import main_text
from heatledger.llm.markup import parse_page

PAGE_SCHEMA = "page_id bigint, url string, html string"
HTML_TEMPLATES = {
    "semantic": """<title>{title}</title><script>x = "</p>"</script><header><h1>Site</h1></header>
        <nav>{menu}</nav><div class="ad">{advert}</div><main><article><h1>{title}</h1>{body}
        <aside>{advert}</aside><form><p>Sign up <input></p></form></article>
        <section id="comments">{comments}</section></main><footer>{notice}</footer>""",
    "opaque": """<div class="a1"><div class="k7">{menu}</div><div class="q2"><p>{notice}</p></div>
        <div class="z9"><h1>{title}</h1><div class="m4">{body}<div class="t5">{advert}</div>
        <p>Follow us for more.</p></div><div class="r3">{comments}</div></div></div>""",
    "nameless": """<div>{menu}</div><div><h1>{title}</h1>{body}</div><div>{comments}</div>
        <div>{notice}</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}</table>
        <center>{notice}</center>""",
}


@pytest.fixture
def site(prose):
    """Return a factory that generates (HTML, expected article text) pairs for a layout."""
    rng = random.Random(5)
    ads = [prose(12), prose(14)]
    notice = prose(70)
    comment_template = '<div class="c8"><div class="u1">{}</div><p>{}</p></div>'

    def make_page(layout):
        title, *lines = (
            f"{prose(rng.randint(3, 40))} <&>" for _ in range(rng.randint(2, 7))
        )
        tags = rng.choices(["<p>{}</p>", "<p><b>{}</b>", "<h2>{}</h2>"], k=len(lines))
        html = HTML_TEMPLATES[layout].format(
            title=escape(title),
            body="".join(
                t.format(escape(line).replace(" ", " \n"))
                for t, line in zip(tags, lines)
            ),
            menu=" ".join(
                f'<a href="/a>b">{prose(2)}</a>' for _ in range(rng.randint(3, 9))
            ),
            comments="".join(
                comment_template.format(prose(1), prose(40))
                for _ in range(rng.randrange(6))
            ),
            advert=rng.choice(ads),
            notice=notice,
        )
        return html, "\n".join([title, *lines])

    return lambda layout: [make_page(layout) for _ in range(30)]


def build_wrapper(*pages):
    return reduce(
        wrappers.generalize,
        (wrappers.build_page_wrapper(parse_page(page)) for page in pages),
    )


def make_single_host_pages(table, pages):
    return table(
        [(n, f"//one.example/{n}", page) for n, page in enumerate(pages)], PAGE_SCHEMA
    )


def infer_single_host_wrapper(table, pages):
    return wrappers.from_json(
        infer_wrappers(make_single_host_pages(table, pages)).collect()[0].wrapper
    )


def test_mismatches_become_optional_and_repeated_groups():
    first = "<h1>a</h1><ul><li>b<li>c</ul><dl><dt>d<dd>e<dt>f<dd>g</dl>"
    second = "<ul><li>h</ul><dl><dt>i<dd>j</dl><p>k<p>l"
    assert str(build_wrapper(first, second)) == (
        "<body>(<h1>#text</h1>)?<ul>(<li>#text</li>)+</ul>"
        "<dl>(<dt>#text</dt><dd>#text</dd>)+</dl>(<p>#text</p>)*</body>"
    )


@pytest.mark.parametrize("seed", range(30))
def test_alignment_preserves_inputs_and_finds_longest_common_subsequence(seed):
    rng = random.Random(seed)
    left, right = (rng.choices("abcd", k=rng.randrange(12)) for _ in range(2))
    lcs_row = [0] * (len(right) + 1)
    for tag in left:
        prev_row = list(lcs_row)
        for n, other in enumerate(right):
            lcs_row[n + 1] = max(
                lcs_row[n], prev_row[n + 1], prev_row[n] + (tag == other)
            )
    terms = (
        [wrappers.Term(wrappers.Label(tag)) for tag in side] for side in (left, right)
    )
    pairs = wrappers.align(*terms)
    assert [[pair[n].label.tag for pair in pairs if pair[n]] for n in (0, 1)] == [
        left,
        right,
    ]
    assert [a.label == b.label for a, b in pairs if a and b] == [True] * lcs_row[-1]


def test_wrapper_size_is_bounded_without_losing_text(table):
    page = "<article>" + "".join(f'<p class="c{n}">line {n}' for n in range(3000))
    wrapper = infer_single_host_wrapper(table, [page])
    assert len(list(wrapper.walk())) == 1
    assert len(main_text(build_wrapper(page), wrapper).splitlines()) == 3000


def test_pruning_keeps_large_template_and_drops_only_rare_terms(table):
    template = "".join(f'<p class="c{n}">stock line {n}' for n in range(1100))
    pages = [
        f'<article><p>Story {n}{template}<p class="own{n}">End {n}' for n in range(3)
    ]
    wrapper = infer_single_host_wrapper(table, pages)
    texts = [main_text(build_wrapper(page), wrapper) for page in pages]
    assert texts == [f"Story {n}\nEnd {n}" for n in range(3)]
    assert "own" not in str(wrapper)


@pytest.mark.parametrize("layout", HTML_TEMPLATES)
def test_inferred_wrapper_extracts_site_articles(table, site, layout):
    pages, articles = zip(*site(layout))
    wrapper = infer_single_host_wrapper(table, pages)
    assert [main_text(build_wrapper(page), wrapper) for page in pages] == list(articles)


@pytest.mark.parametrize("retitled", [False, True])
def test_extracts_articles_from_host_dominated_by_duplicates(table, prose, retitled):
    ads = [prose(8) for _ in range(10)]
    duplicate_body = prose(60)
    articles = [(f"Story {n}", prose(60)) for n in range(20)]
    articles += [(f"Copy {n * retitled}", duplicate_body) for n in range(400)]
    pages = [
        f'<div class="k"><a href="/">Menu {n}</a></div><div class="z"><h1>{title}</h1>'
        f'<p>{body}</p><div class="t">{ads[n % 10]}</div></div>'
        for n, (title, body) in enumerate(articles)
    ]
    wrapper = infer_single_host_wrapper(table, pages)
    texts = [main_text(build_wrapper(page), wrapper) for page in pages]
    assert texts == list(map("\n".join, articles))
    *_, body_evidence, ad_evidence = (
        term.evidence for term in wrapper.walk() if term.evidence.chars
    )
    assert (body_evidence.contents, body_evidence.sources) == (21, len(set(articles)))
    assert (ad_evidence.contents, ad_evidence.sources) == (10, 420)


def test_extracts_multiple_sites_mixed_with_edge_cases(table, site, prose):
    cases = [
        (f"https://{name}.example/x", *page)
        for name in HTML_TEMPLATES
        for page in site(name)
    ]
    long_text = prose(100_000)
    cases += [
        (cases[0][0], None, ""),
        (None, "", ""),
        ("not a url", "1 < 2 &amp; <i>so</i><!-- cut off", "1 < 2 & so"),
        ("//deep.example", "<div>" * 5000 + long_text, long_text),
        (
            "//a.example",
            "<p>kept<button>Like</button> whole<br>next<a href='",
            "kept whole\nnext",
        ),
        *[("//same.example", "<nav>Menu</nav><p>One text</p>", "One text")] * 5,
    ]
    rows = [(n, *case) for n, case in enumerate(cases)]
    rows += [rows[0], (None, *cases[1])]
    actual = extract_main_text(table([row[:3] for row in rows], PAGE_SCHEMA)).collect()
    expected = [(page_id, url, text) for page_id, url, _, text in rows]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("depth", [1, 61, 62, 63, 64, 5000])
def test_removes_boilerplate_at_any_nesting_depth(depth):
    wrapper = build_wrapper(
        "<div>" * depth + "<nav><ul><li>Menu</ul></nav><h1>Title</h1><p>First</p>"
        '<div class="ad"><div>Buy</div>now</div><p>Second</p><footer>Imprint</footer>'
    )
    assert main_text(wrapper, wrapper) == "Title\nFirst\nSecond"


def test_deeply_nested_end_tags_close_matching_elements():
    wrapper = build_wrapper(
        '<div class="ad">' + "<div>" * 99 + "</div>" * 99 + "Buy</div><p>Story"
    )
    assert main_text(wrapper, wrapper) == "Story"


def test_empty_input(table):
    assert extract_main_text(table([], PAGE_SCHEMA)).collect() == []
