"""Tests for main text extraction. The test pages, including their ads and reader comments, are synthetic."""

import html
import itertools
import random
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    bag,
    create_corpus_df,
    generate_text,
    query,
    with_conflicting_columns,
)
from wallwalk.llm import jobs
from wallwalk.llm.html_blocks import BlockParser
from wallwalk.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_weights,
    extract_page_text,
)
from wallwalk.llm.min_cut import min_cut_source_side
from wallwalk.llm.tables import read_corpus_table

FIRST, SECOND, OTHER = (
    " ".join(generate_text(seed, 50).split()) + "." for seed in range(3)
)
ARTICLE = f"Title\n{FIRST}\nShort one\n{SECOND}"
BODY = f"<p>{FIRST}<p>Short one<p>{SECOND}</p>"
MENU = (
    "<ul><li><a href='/'>Home</a><li><a href='/news'>All the news of the day</a></ul>"
)
SLOGAN = " ".join(generate_text(7, 14).split()) + "."
COMMENTS = "<div class=comments>" + f"<div><p>{OTHER}</div>" * 6 + "</div>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU}</header><main><article><h1>Title</h1>{BODY}</article>"
    f"<section id=comments><article><p>{OTHER * 4}</article></section></main><aside><p>{OTHER}</aside><footer>{OTHER}",
    "class names": f"<div class='cookie-bar'>{OTHER}</div><div class='sidebar-left'><div class=postBody><h1>Title</h1>"
    f"{BODY}</div><div id=sidebar><p>{OTHER}</div></div><div class=site_footer>{OTHER}</div>",
    "no hints": f"<div>{MENU}</div><div><h1>Title</h1><div>{FIRST}</div><div>Short one</div><div>{SECOND}</div></div>"
    f"<div><div><b>ann</b><p>{OTHER}</div><div><b>bo</b><p>{OTHER}</div></div><div>All rights reserved.</div>",
    "long unmarked comments": f"<div><div><h1>Title</h1>{BODY}</div><div><h3>Six replies</h3>"
    + f"<div><div>ann wrote</div><p>{OTHER}</p></div>" * 6,
    "scattered text all around": f"<div><h1>Title</h1>{BODY}</div>"
    + f"<div><div>More</div><p>{OTHER}</div>" * 5,
    "table": f"<table><tr><td>{MENU}<td><h1>Title</h1>{BODY}<td><a href=x>Buy now</a><tr><td>Made in 2001</table>",
    "line breaks": f"<div>{MENU}</div><div><h1>Title</h1>{FIRST}<br><br>Short<br>one<br> <br>{SECOND}</div><div>Bye",
    "inserts": f"<article><header><h1>Title</h1></header><p>{FIRST}</p><div class=ad><p>{OTHER}</div><p>Short one</p>"
    f"<form><p>{OTHER}<button>Send</button></form><p>{SECOND}</p>{MENU}<div hidden>{OTHER}</div></article>",
    "two parts": f"<h1>Title</h1><div class=x><p>{FIRST}<p>Short one</div><div><a href=y>Buy</a></div>"
    f"<div class=x><p>{SECOND}",
    "teasers beside": f"<main><article class='tag-ads'><header><h2>Title</h2></header>{BODY}</article>"
    f"<div><h3>More</h3><p>{OTHER}</div><article><p>{OTHER}</article></main>",
    "page in a form": f"<form><nav>{MENU}</nav><div><h1>Title</h1>{BODY}</div></form>",
    "title apart": f"{MENU}<div><h1>Title</h1><div>{BODY}</div></div><div><p>Follow us</div>",
    "wrapped paragraphs": f"{MENU}<div><h1>Title</h1><div><p>{FIRST}</div><div><p>Short one</div><div><p>{SECOND}</div>"
    "</div><div>Imprint</div>",
    "article open to comments": f"<article class='post comments-open'><h1>Title</h1>{BODY}</article>{COMMENTS}",
    "main with a layout class": f"<main class=sidebar-right><h2>Title</h2>{BODY}</main>{COMMENTS}",
    "wrapper with a layout class": f"<div class=sidebar-right><article><h1>Title</h1>{BODY}</article></div>{COMMENTS}",
    "titled teaser in a sidebar": f"<div><h1>Title</h1>{BODY}</div><aside><article><h1>More</h1><p>{OTHER}",
    "title in a page header": f"{MENU}<div><div class=page-header><h1>Title</h1></div>{BODY}</div>",
    "header without an article": f"<header>{MENU}</header><div class=post><header><h1>Title</h1></header>{BODY}</div>",
    "header classes": f"<article><h1 class=header>Title</h1><p>{FIRST}<h2 class=sub-header>Short one</h2><p>{SECOND}",
    "id made from a heading": f"<article><h1>Title</h1><p>{FIRST}<h2 id=social-life>Short one</h2><p>{SECOND}",
    "inline adverts": f"<article><h1>Title</h1><p>{FIRST}</p><span class=ad>{SLOGAN}</span>"
    f"<p><span class=comment>Short</span> one<p><ins class=adsbygoogle>{SLOGAN}</ins><p>{SECOND}",
    "custom elements": f"<cookie-banner>{OTHER}</cookie-banner><article><h1>Title</h1><p>{FIRST}</p>"
    f"<amp-ad>{SLOGAN}</amp-ad><p>Short <x-term>one</x-term><p>{SECOND}</p><comment-list><p>{OTHER}</comment-list>",
    "labelled comments": f"<article><h1>Title</h1>{BODY}<section aria-label=Comments><p>{OTHER}",
    "headed comments inside": f"<div><h1>Title</h1>{BODY}<div><h3>3 Kommentare</h3><ul><li>{OTHER}<li>{SLOGAN}",
    "headed comments beside": f"<div><h2>Title</h2>{BODY}</div><div><h3>Comments (6)</h3>"
    + f"<p>{OTHER}" * 6,
    "captioned advert": f"<article><h1>Title</h1><div><small>Advertisement</small><p>{SLOGAN}</div>{BODY}",
    "names run together": f"<div id=cookiebar><p>{OTHER}</div><div id=maincontent><h1>Title</h1>{BODY}"
    f"<div id=usercomments><p>{OTHER}</div><div class=adbox>{SLOGAN}</div></div><div id=sitefooter>{OTHER}",
    "unclosed menu": f"<div><nav>{MENU}<article><h1>Title</h1>{BODY}</article></div><footer>{SLOGAN}",
    "unclosed header": f"<header>{MENU}<main><h1>Title</h1>{BODY}</main><footer>{SLOGAN}",
    "unclosed link": f"<div><a href=/home>Home</div><article><h1>Title</h1>{BODY}",
    "linked title": f"<nav>{MENU}</nav><article><h1><a href=/here>Title</a></h1>{BODY}",
    "controls without a form": f"<article><h1>Title</h1>{BODY}<div><label>Your address</label><input></div>",
    "name of the site": f"<div><h1>Site</h1>{MENU}</div><article><h2>Title</h2>{BODY}</article><div>{SLOGAN}",
    "notice above the title": f"<div>{SLOGAN}</div>{MENU}<h1>Title</h1>{BODY}{MENU}",
}


@pytest.fixture(scope="module", params=["prior", "trained"])
def extract(request, spark, medium_dir):
    weights = list(PRIOR_WEIGHTS.values())
    if request.param == "trained":
        weights, prior_weights = (
            fit_block_weights(read_corpus_table(spark, medium_dir, "pages"), 100),
            weights,
        )
        assert weights != prior_weights
    return lambda page: extract_page_text(BlockParser(), page, np.array(weights))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(extract, layout):
    assert (
        extract(
            f"<!DOCTYPE html><html><head><title>No</title></head><body>{LAYOUTS[layout]}"
        )
        == ARTICLE
    )


def test_extracts_article_surrounded_by_random_boilerplate(extract):
    boilerplate = [
        COMMENTS,
        f"<nav>{MENU}</nav>",
        f"<header><h1>Site</h1><p>{SLOGAN}</p></header>",
        f"<aside><article><h1>More</h1><p>{OTHER}</p></article></aside>",
        f"<div class=adslot>{SLOGAN}</div>",
        f"<div role=dialog><p>{OTHER}</p><button>Accept</button></div>",
        f"<section><h2>Related posts</h2><p>{OTHER}</p></section>",
        f"<form><label>{SLOGAN}</label><input></form>",
        f"<footer><p>{OTHER}</p></footer>",
    ]
    rng = random.Random(0)
    for _ in range(300):
        before, after = (
            "".join(rng.sample(boilerplate, rng.randint(0, 4))) for _ in range(2)
        )
        title = rng.choice(
            ["<h1>Title</h1>", "<h2>Title</h2>", "<header><h1>Title</h1></header>"]
        )
        container_tag = rng.choice(["article", "main", "section", "div"])
        wrapper = rng.choice(["", "<div>", "<div id=page>"])
        page = f"<body>{wrapper}{before}<{container_tag}>{title}{BODY}</{container_tag}>{after}"
        assert extract(page) == ARTICLE, page


def test_keeps_article_headings_that_resemble_boilerplate_labels(extract):
    page = f"<article><h1>Comments</h1><p>{FIRST}<h2>Replies</h2><p>{SECOND}</article><footer>{SLOGAN}"
    assert extract(page) == f"Comments\n{FIRST}\nReplies\n{SECOND}"


def test_strips_markup_and_decodes_entities_once(extract):
    page = (
        "<ARTICLE><P title='a>b'> x &lt;b&gt; &amp;amp; &#233;&#x21;&nbsp;1 < 2\n\tun<i>broken</i>"
        "<script>if (a < b) say('</p>')</script><!-- <p>no --><style>p {}</style><svg><text>no</text></svg> end<b"
    )
    assert extract(page) == "x <b> &amp; é! 1 < 2 unbroken end"


def test_long_and_deeply_nested_pages_are_not_truncated(extract):
    assert extract("<article>" + f"<p>{FIRST}" * 20_000) == "\n".join([FIRST] * 20_000)
    assert extract("<div>" * 20_000 + f"<p>{FIRST}" + "</span>" * 20_000) == FIRST


def test_returns_text_for_every_edge_case_row(spark):
    page = LAYOUTS["semantic"]
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{MENU}"),
        (4, "u", page),
        (4, "u", page),
        (None, None, page),
    ]
    pages = with_conflicting_columns(create_corpus_df(spark, "pages", rows), "text")
    extracted_df = extract_main_text(pages, fit_block_weights(pages)).select(
        "page_id", "text", "size"
    )
    assert bag(extracted_df) == bag(
        (page_id, ARTICLE if html == page else "", "extra") for page_id, _, html in rows
    )


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    expected = []
    for page in query(medium_dir, "FROM pages").to_pylist():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert bag(jobs.page_main_texts(spark, medium_dir)) == bag(expected)


def test_min_cut_minimizes_cost_and_breaks_ties_by_smallest_source_side():
    rng = random.Random(0)
    for _ in range(300):
        gains = [rng.randint(-6, 6) for _ in range(7)]
        edges = [
            (*rng.sample(range(7), 2), rng.randint(0, 4))
            for _ in range(rng.randint(0, 12))
        ]

        def cost(labels: tuple[bool, ...]) -> tuple[int, int]:
            cut_capacity = sum(
                capacity for i, j, capacity in edges if labels[i] != labels[j]
            )
            return cut_capacity - sum(itertools.compress(gains, labels)), sum(labels)

        assert tuple(min_cut_source_side(gains, edges)) == min(
            itertools.product((False, True), repeat=7), key=cost
        )
