"""Test wrapper inference and round-trip article extraction on small synthetic sites."""

import html
import random
from functools import reduce

import pytest

from ledger_metrics.llm.extraction import (
    SiteTemplate,
    extract_main_text,
    infer_wrappers,
)
from ledger_metrics.llm.markup import parse_page
from ledger_metrics.llm.wrappers import (
    generalise_wrapper,
    dumps,
    loads,
    merge,
    build_wrapper,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import LONG_TEXT, generate_prose, with_conflicting_columns

# Layouts range from semantic markup to pages where only the wrapper can separate content from boilerplate.
TEMPLATES = {
    "semantic": """<!DOCTYPE html><html><head><title>{title}</title><script>a="</p><p>b"</script></head><body>
        <header><h1>Site</h1><nav>{links}</nav></header><div class="ad">{advert}</div>
        <main><article><header><h1>{title}</h1></header>{body}<aside>{advert}</aside></article>
        <section id="comments">{comments}</section></main><form><label>Mail</label></form><footer>{advert}</footer>""",
    "named": """<div class="page has-sidebar"><div class="topMenu">{links}</div><div id="cookie-notice">{advert}</div>
        <div class="post post-{number}"><h1>{title}</h1><div class="entry">{body}</div>
        <div class="share">{links}</div></div><div class="comment-list">{comments}</div></div>""",
    "obscure": """<div class="xa"><ul>{links}</ul></div><div class="xb">{advert}</div>
        <div class="xc"><h1>{title}</h1>{body}<div class="xd">Thank you for reading this.</div></div>
        <div class="xe">{comments}</div><div class="xf">All rights are reserved, in every country.</div>""",
    "split": """<div class="ya"><h1>Site</h1></div><div class="yb"><div class="yc"><h1>{title}</h1></div>
        <div class="yd">{advert}</div><div class="ye">{body}</div></div><div class="yf">{comments}</div>""",
    "tables": """<table><tr><td><ul>{links}</ul><td><h2>{title}</h2>{body}</table>
        <center>Best viewed with any browser.</center>""",
    "plain": "<div>{links}</div><div><h1>{title}</h1>{lines}</div><div><p>The same words on every page.</div>",
}


def page(template: str, seed: int) -> tuple[str, str]:
    """Generate a page's HTML and expected article text. The article may be much shorter than the advert."""
    rng = random.Random(seed)
    sizes = [4, *rng.choices([3, 40, 200], k=rng.randint(1, 6))]
    title, *blocks = (
        f"{generate_prose(seed * 10 + n, size)} <&>" for n, size in enumerate(sizes)
    )
    user_ids = range(seed, seed + rng.randrange(6))
    body = "".join(f"<p>{html.escape(block)}</p>\n" for block in blocks).replace(
        " an", " <b>a</b>n"
    )
    fields = {
        "number": seed,
        "title": html.escape(title),
        "body": body.replace(" be ", ' <a href="/be">be</a> '),
        "lines": body.replace("p>", "div>"),
        "advert": generate_prose(-seed, 25),
        "links": "".join(
            f'<li><a href="/{n}">{generate_prose(seed + n, 2)}</a>'
            for n in range(rng.randint(1, 6))
        ),
        "comments": "".join(
            f"<div><h4>user{user_id}</h4><p>{generate_prose(user_id, 50)}</div>"
            for user_id in user_ids
        ),
    }
    return TEMPLATES[template].format(**fields), " ".join(
        " ".join([title, *blocks]).split()
    )


def pages(spark, rows):
    df = make_df(spark, "page_id long, url string, html string", rows).repartition(4)
    return with_conflicting_columns(df).selectExpr("*", "1 text")


def inferred(*markups: str):
    wrapper = build_wrapper(parse_page(markups[0]))
    for markup in markups[1:]:
        generalise_wrapper(wrapper, parse_page(markup))
    return wrapper


def test_mismatches_become_slots_and_optional_or_repeated_groups():
    markups = [
        "<h1>Books</h1><h2>One</h2><dl><dt>a<dd>b</dl>",
        "<h1>Books</h1><h2>Two</h2><pre>new</pre><dl><dt>c<dd>d<dt>e<dd>f</dl><ul><li>x<li>y</ul>",
        "<h1>Books</h1><h2>Three</h2><dl><dt>g<dd>h</dl><ul><li>z</ul>",
    ]
    expected = (
        "<page><h1>#literal</><h2>#slot</>(<pre>#literal</>)?"
        "<dl>(<dt>#slot</><dd>#slot</>)+</>(<ul>(<li>#slot</>)+</>)?</>"
    )
    assert str(inferred(*markups)) == str(inferred(*markups[::-1])) == expected
    assert (
        str(reduce(merge, (loads(dumps(inferred(markup))) for markup in markups)))
        == expected
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("just text &amp; 1 < 2", "just text & 1 < 2"),
        (
            "<P>a<B>b</B>c<BR>d\n\t e</P><p>&lt;p&gt;&#233;&#x1F642;&amp;amp;",
            "abc d e <p>é🙂&amp;",
        ),
        (
            '<p title="a>b">x</p></div></span><!-- <p>no --><style>p{}</style><script>never ends',
            "x",
        ),
        (
            '<article><p>a<p hidden>b<p style="display: none">c<p>d<svg/></article>',
            "a d",
        ),
        (
            '<form><h1>a</h1><p>b <span class="ad">x<span>y</span>z</span><span>c</span></form>',
            "a b c",
        ),
        ("<nav>only furniture</nav>", ""),
        ("<div>" * 5000 + "deep<p>er", "deep er"),
        ("<p>cut <a href=", "cut"),
    ],
)
def test_extracts_text_with_single_page_wrapper(markup, expected):
    assert SiteTemplate(inferred(markup)).main_text(parse_page(markup)) == expected


def test_infers_repeated_block_of_any_width():
    record = "<h3>{0}</h3><p>{0}</p><pre>{0}</pre><p>{0}</p><h5>Fixed</h5>"
    expected = (
        "<page>(<h3>#slot</><p>#slot</><pre>#slot</><p>#slot</><h5>#literal</>)+</>"
    )
    assert str(inferred("".join(map(record.format, "abc")))) == expected


# (page template, expected article) pairs. {0} is a headline, {1} and {2} are paragraphs and {3} is a short phrase.
EDGE_CASE_PAGES = [
    (
        '<article class="post tag-cookies"><h2>{0}</h2><p>{1}<p>{2}</article>',
        "{0} {1} {2}",
    ),
    (
        '<div class="post cookies"><h2>{0}</h2><p>{1}<p>{2}</div><div class="comments"><p>{2}{2}{2}</div>',
        "{0} {1} {2}",
    ),
    (
        '<h1>{0}</h1><div class="content has-sidebar"><p>{1}<p>{2}</div><div class="sidebar">{3}</div>',
        "{0} {1} {2}",
    ),
    (
        '<h1>{0}</h1><div class="content sidebar-left"><p>{1}<p>{2}<div class="sidebar">{3}</div></div>',
        "{0} {1} {2}",
    ),
    (
        '<article><h1>{0}</h1><p>{1}<section id="social-history"><p>{2}</section></article>',
        "{0} {1} {2}",
    ),
    (
        '<article><p>{1}<div class="social-links">{3}</div><div class="ad-wide">{2}</div></article>',
        "{1}",
    ),
    (
        '<div class="story"><h1>{0}</h1><p>{1}<p>{2}</div><article><p>{3}</article>',
        "{0} {1} {2}",
    ),
    (
        '<article><h3>{3}</h3></article><div class="story"><h2>{0}</h2><p>{1}<p>{2}</div>',
        "{0} {1} {2}",
    ),
    (
        "<div><h1>{0}</h1><h2>Ingredients</h2><p>{1}<h2>Method</h2><p>{2}</div>",
        "{0} Ingredients {1} Method {2}",
    ),
    (
        '<article><h1>{0}</h1><p>{1}<h2><a href="#more">{3}</a></h2><p>{2}</article>',
        "{0} {1} {3} {2}",
    ),
    (
        '<article><p>{1}<h3>Read on</h3><ul><li><a href="/">{3}</a></ul><pre>{2}</pre></article>',
        "{1} {2}",
    ),
]


@pytest.mark.parametrize("depth", [0, 70, 1100])
@pytest.mark.parametrize(("template", "article"), EDGE_CASE_PAGES)
def test_preserves_text_with_misleading_markup_at_any_depth(template, article, depth):
    page_texts = [
        [
            " ".join(generate_prose(100 * seed + size, size).split())
            for size in (4, 60, 50, 8)
        ]
        for seed in range(5)
    ]
    page_template = f'<nav><a href="/">Home</a></nav>{"<div>" * depth}{template}{"</div>" * depth}<footer>Fixed.</footer>'
    site = SiteTemplate(
        loads(dumps(inferred(*(page_template.format(*texts) for texts in page_texts))))
    )
    assert [
        site.main_text(parse_page(page_template.format(*texts))) for texts in page_texts
    ] == [article.format(*texts) for texts in page_texts]


@pytest.mark.parametrize("template", TEMPLATES)
def test_extracts_exact_article_text(template):
    cases = [page(template, seed) for seed in range(1, 60)]
    site = SiteTemplate(inferred(*(markup for markup, _ in cases)))
    for markup, article in cases:
        assert site.main_text(parse_page(markup)) == article


@pytest.mark.parametrize("template", ["semantic", "named", "obscure", "split"])
@pytest.mark.parametrize(
    "block",
    [
        "<blockquote><p>{}</blockquote>",
        "<h2>{}</h2>",
        "<pre>{}</pre>",
        "<ul><li>{}</ul>",
    ],
)
@pytest.mark.parametrize("copies", [3, 60])
def test_preserves_block_unique_to_duplicated_article(template, block, copies):
    cases = [page(template, seed) for seed in range(1, 30)]
    (markup, article), unique_text = page(template, 30), "Only this article says so."
    markup = markup.replace("</p>\n", f"</p>{block.format(unique_text)}", 1)
    title, first_paragraph, rest = article.split("<&>", 2)
    article = f"{title}<&>{first_paragraph}<&> {unique_text}{rest}"
    cases += [
        (markup.replace(generate_prose(-30, 25), generate_prose(-30 - i, 25)), article)
        for i in range(copies)
    ]
    markups = [markup for markup, _ in cases]
    merged = reduce(
        merge, (loads(dumps(inferred(*markups[start::3]))) for start in range(3))
    )
    for site in map(SiteTemplate, (inferred(*markups), merged)):
        assert [site.main_text(parse_page(markup)) for markup in markups] == [
            article for _, article in cases
        ]


def test_text_shared_by_a_few_distinct_articles_is_boilerplate():
    cases = [page("obscure", seed) for seed in range(1, 30)]
    boilerplate = "Thank you for reading this."
    cases[:3] = [
        (markup.replace(boilerplate, f"{boilerplate}<h5>Tell your friends.</h5>"), text)
        for markup, text in cases[:3]
    ]
    site = SiteTemplate(inferred(*(markup for markup, _ in cases)))
    assert [site.main_text(parse_page(markup)) for markup, _ in cases] == [
        article for _, article in cases
    ]


def test_handles_host_skew_and_edge_case_rows(spark):
    hosts = [*TEMPLATES, *["obscure"] * 3]
    cases = [
        (
            page_id,
            f"HTTP://{hosts[page_id % 9]}.Example:80/{page_id}",
            *page(hosts[page_id % 9], page_id),
        )
        for page_id in range(1, 400)
    ]
    cases += [(400, "http://copies.example/", *page("semantic", 1))] * 4
    cases += [
        (None, None, "<p>a", "a"),
        (401, "no url", None, ""),
        (402, "http://plain.example/", "", ""),
    ]
    cases += [
        (403, "http://long.example/", f"<p>{LONG_TEXT}", " ".join(LONG_TEXT.split()))
    ]
    extracted_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert_same_rows(
        collect_rows(extracted_df),
        [(page_id, url, text, len(text)) for page_id, url, _, text in cases],
    )
    assert collect_rows(extract_main_text(pages(spark, []))) == []


def test_wrapper_with_many_layouts_preserves_text(spark):
    class_names = [
        "".join(random.Random(seed).choices("qwxz", k=12)) for seed in range(400)
    ]
    rows = [
        (page_id, "http://a.example/", f'<div class="{name}"><p>{name}</div>')
        for page_id, name in enumerate(class_names)
    ]
    wrappers_df = infer_wrappers(pages(spark, rows))
    [(_, wrapper)] = collect_rows(wrappers_df)
    assert loads(wrapper).seen == 400
    assert sorted(
        collect_rows(
            extract_main_text(pages(spark, rows), wrappers_df), "page_id", "text"
        )
    ) == list(enumerate(class_names))


def test_removes_boilerplate_from_every_layout_of_large_host(spark):
    class_names, cases = [
        "".join(random.Random(seed).choices("qwxz", k=16)) for seed in range(200)
    ], []
    boilerplate = "".join(
        f"<{tag}>Always the same.</{tag}>" for tag in ("h2", "h3", "h4", "h5", "pre")
    )
    for page_id, name in enumerate(class_names * 3):
        article = " ".join(generate_prose(page_id, 30).split())
        cases.append(
            (
                page_id,
                "http://a.example/",
                f'<div class="{name}"><p>{article}</p>{boilerplate}</div>',
                article,
            )
        )
    cases += [cases[0], (None, "http://a.example/", None, "")]
    cases += [
        (page_id, "http://b.example/", *page("obscure", page_id))
        for page_id in range(1000, 1030)
    ]
    extracted_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert_same_rows(
        collect_rows(extracted_df, "page_id", "text"),
        [(page_id, text) for page_id, _, _, text in cases],
    )
