"""Tests for wrapper induction and article extraction. All pages and hosts defined here are synthetic."""

import re
from functools import reduce
from html import unescape
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm.jobs import page_texts
from loanlens.llm.pages.article import extract_article_text
from loanlens.llm.pages.extraction import infer_wrappers, with_main_text
from loanlens.llm.pages.markup import read_page
from loanlens.llm.pages.wrappers import MAX_NODES, absorb, prune_wrapper, dumps, loads
from loanlens.sources.inputs import read_table
from tests.llm.corpus import generate_text, with_extra_columns
from tests.support import assert_rows, sample_dir

SCHEMA = "page_id bigint, url string, html string"

# Layouts where only the DOM structure and the host's other pages distinguish the article from boilerplate.
UNLABELED_LAYOUT = """<div>{menu}</div><div>We use biscuits on all our pages, and by staying you agree to that.</div>
<div><div><h1>{title}</h1><div>{body}<div>Like what you read? Write to us.</div></div></div>
<div>{comments}</div></div><div><p>{aside}</p></div>"""
OPAQUE_CLASS_LAYOUT = """<div class=a1>{menu}</div><div class=row><div class=left><p>{aside}</p></div><div class=mid id=x{number}>
<div class=top><h1>{title}</h1></div><div class=txt>{body}</div></div><div class=end>{comments}</div></div>"""
TABLE_LAYOUT = "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{aside}</table><center>All rights are ours.</center>"
SEMANTIC_LAYOUT = """<form><header><h1>Our site</h1>{menu}</header><div class="page has-sidebar"><main><article>
<header><h1>{title}</h1></header><div class="ad-slot">{aside}</div>{body}<footer>{aside}</footer></article>
<section id=comments><article>{comments}</article></section></main><aside>{aside}</aside></div></form>"""


def make_page(layout, seed):
    """Return a page's HTML and its expected article text."""
    title = generate_text(seed, 6)
    paragraphs = [generate_text(100 * seed + i, 40) for i in range(1 + seed % 4)]
    html = layout.format(
        number=seed,
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        menu="<ul>"
        + "".join(
            f"<li><a href=/{item}>{generate_text(seed + item, 2)}</a>"
            for item in range(5)
        )
        + "</ul>",
        aside=generate_text(-seed - 7000, 15),
        comments="".join(
            f"<div><h4>Reader</h4><p>{generate_text(seed + 900 * n, 50)}</p></div>"
            for n in range(seed % 7)
        ),
    )
    return html, "\n\n".join([title, *paragraphs])


def learn_wrapper(pages):
    return dumps(
        reduce(
            lambda wrapper, page: prune_wrapper(absorb(wrapper, page)),
            map(read_page, pages),
        )
    )


def extract_articles(pages):
    wrapper = learn_wrapper(pages)
    return [
        extract_article_text(absorb(loads(wrapper), read_page(html))) for html in pages
    ]


def test_mismatches_become_slots_and_optional_or_repeated_groups():
    pages = [
        "<h1>Books</h1><dl><dt>A<dd>one</dl>",
        "<h1>Books</h1><h2>New</h2><dl><dt>B<dd>two<dt>C<dd>three</dl>",
    ]
    wrapper = loads(learn_wrapper(pages))
    assert (
        str(wrapper)
        == "<page><h1>#text</>(<h2>#text</>)?<dl>(<dt>#text</><dd>#text</>)+</></>"
    )
    assert sorted(
        node.count
        for node in wrapper.walk()
        if node.label == "#text" and node.digest is None
    ) == [3, 3]


@pytest.mark.parametrize(
    "layout",
    [UNLABELED_LAYOUT, OPAQUE_CLASS_LAYOUT, TABLE_LAYOUT, SEMANTIC_LAYOUT],
    ids=["unnamed", "opaque", "tables", "semantic"],
)
def test_extraction_excludes_menus_notices_and_comments(layout):
    pages, articles = zip(*(make_page(layout, seed) for seed in range(1, 15)))
    assert extract_articles(pages) == list(articles)


def test_extracts_article_when_class_names_and_semantic_tags_are_obfuscated():
    layout = """<header><h1>Our site</h1>{menu}</header><div class=cookie-notice>We use biscuits.</div><main><article>
    <h2>{title}</h2>{body}<div class=comments>{comments}</div></article><aside>{aside}</aside></main>
    <footer>All rights are ours.</footer>"""
    renamed = re.sub(r"(?<=class=)[\w-]+", lambda name: name[0][::-1], layout)
    tag_regex = "(header|main|article|aside|footer)>"
    obfuscated = re.sub(
        f"<(/?){tag_regex}",
        lambda tag: "</div>" if tag[1] else f"<div class={tag[2][::-1]}>",
        renamed,
    )
    pages, articles = zip(*(make_page(obfuscated, seed) for seed in range(1, 15)))
    assert extract_articles(pages) == list(articles)


FIVE_FIELDS = (
    "".join(f"<div class={name}>{{short}}</div>" for name in "abcd")
    + "<div class=e>{other}</div>"
)

# In every layout, the expected article is exactly the title, lead, body and last block.
EDGE_CASE_LAYOUTS = {
    "a state in a class": "<article class='post comments-open'><h2>{title}</h2><p>{lead}{body}<p>{last}</article>",
    "a layout in a class": "<div class=content-sidebar-wrap><article><h2>{title}</h2><p>{lead}{body}<p>{last}",
    "an option in a class": "<article><h1>{title}</h1><p>{lead}<div class='text share-enabled'>{body}<p>{last}</div>",
    "topics in ids": "<article><h2 id=social-policy>{title}</h2><p>{lead}{body}<section id=related-work>{last}",
    "all prose under a wrong name": "<p>Hello</p><div class=sidebar><h2>{title}</h2><p>{lead}{body}<p>{last}</div>",
    "beside the body": "<div><h2>{title}</h2><p>{lead}</p><div class=b>{body}</div><p>{last}</div><div>{short}</div>",
    "no heading": "<div><div class=t>{title}</div><div class=l>{lead}</div><div class=text>{body}<p>{last}</div></div>",
    "before the article": "<div>{short}</div><h1>{title}</h1><p>{lead}</p><article>{body}<p>{last}</article>",
    "a header with an h2": "<article><header><h2>{title}</h2><p>{lead}</header>{body}<p>{last}</article>",
    "links in the text": "<article><h1>{title}</h1><p>{lead}{body}<ul><li><a href=x>{last}</a></ul></article>",
    "a comment list": "<article><h1>{title}</h1><p>{lead}{body}<p>{last}<ol class=commentlist><li>{other}</ol>",
    "responses": "<article><h1>{title}</h1><p>{lead}{body}<p>{last}"
    + "<article><p>{other}</article>" * 2,
    "a fixed paragraph": "<article><h1>{title}</h1><p>{lead}{body}<p>We use biscuits.<p>{last}</article>",
    "a fixed first paragraph": "<article><p>We use biscuits.</p><h1>{title}</h1><p>{lead}{body}<p>{last}</article>",
    "small suspects": "<article><h1>{title}</h1><p>{lead}{body}<p>{last}<div class=ad-leaderboard>{other}</div>",
    "a misnamed body": "<article><h1>{title}</h1><div class='text share'><p>{lead}{body}<p>{last}</div></article>",
    "a header before it": "<header><h2>{title}</h2><p>{lead}</header><article>{body}<p>{last}</article>",
    "a headed box": "<div class=s><h2>{short}</h2><p>{short}</div><div><h2>{title}</h2><p>{lead}{body}<p>{last}",
    "two bodies": "<div class=a><p>{title}<p>{lead}{body}</div><div class=b><p>{last}</div>",
    "wide records": "<div class=x><p>{title}<p>{lead}{body}<p>{last}</div><div class=y>"
    + FIVE_FIELDS * 8,
}


@pytest.mark.parametrize("layout", EDGE_CASE_LAYOUTS.values(), ids=EDGE_CASE_LAYOUTS)
def test_extracts_exact_article_from_edge_case_layouts(layout):
    pages, articles = [], []
    for seed in range(100, 1300, 100):
        title, lead, last, short = (
            generate_text(seed + i, size) for i, size in enumerate([6, 20, 8, 2])
        )
        body = [generate_text(seed + i, 50) for i in range(10, 14)]
        parts = {
            "body": "".join(f"<p>{text}</p>" for text in body),
            "other": generate_text(-seed - 50, 70),
        }
        pages.append(
            layout.format(title=title, lead=lead, last=last, short=short, **parts)
        )
        articles.append("\n\n".join([title, lead, *body, last]))
    assert extract_articles(pages) == articles


@pytest.mark.parametrize(
    "record",
    [
        "<div><h2>{}</h2><p>{}</div>",
        "<div><h4>{}</h4><p>{}</div>",
        "<table><tr><th>{}<td>{}</table>",
    ],
)
def test_repeated_sections_steps_and_tables_are_not_treated_as_comments(record):
    def build_page(seed):
        blocks = [generate_text(10 * seed + i, 3 if i % 2 else 30) for i in range(9)]
        return f"<article><p>{{}}</p>{record * 4}".format(*blocks), "\n\n".join(blocks)

    pages, articles = zip(*map(build_page, range(1, 9)))
    assert extract_articles(pages) == list(articles)


def test_detects_boilerplate_from_only_two_pages():
    pages, articles = zip(*(make_page(UNLABELED_LAYOUT, seed) for seed in (2, 3)))
    assert extract_articles(pages) == list(articles)


@pytest.mark.parametrize("width", [1, 5, 40])
def test_repeated_records_of_any_width_collapse_into_one_group(width):
    record = "".join(
        f"<div class={'x' * 50}{'y' * field}>text</div>" for field in range(width)
    )
    [group] = read_page(record * 3).children
    assert group.repeated and (width == 1 or len(group.children) == width)


@given(*[st.lists(st.sampled_from("abcdefg"), unique=True)] * 2)
def test_alignment_finds_longest_common_subsequence(left, right):
    def get_subsequences(names):
        return {
            subsequence
            for size in range(len(names) + 1)
            for subsequence in combinations(names, size)
        }

    merged = absorb(
        *(
            read_page("".join(f"<div class={name}>x</div>" for name in names))
            for names in (left, right)
        )
    )
    matched = tuple(node.label[-1] for node in merged.children if not node.optional)
    common = get_subsequences(left) & get_subsequences(right)
    assert matched in common and len(matched) == max(map(len, common))
    pattern = "".join(node.label[-1] + "?" * node.optional for node in merged.children)
    assert all(re.fullmatch(pattern, "".join(names)) for names in (left, right))


def test_supports_multiple_layouts_per_host():
    pages, articles = zip(
        *(
            make_page(
                (OPAQUE_CLASS_LAYOUT, TABLE_LAYOUT, SEMANTIC_LAYOUT)[seed % 3], seed
            )
            for seed in range(1, 25)
        )
    )
    assert extract_articles(pages) == list(articles)


def test_single_page_keeps_all_block_types_and_drops_site_name_and_teasers():
    html = f"""<div id=header><h1>Our site</h1><p>A motto</p></div><div class=cookie-bar>Accept?</div>
    <div class=box><h1>Title</h1><p>{generate_text(1)}<h2>More</h2><ul><li>one<li>two</ul><blockquote>said</blockquote>
    <table><tr><th>head<tr><td>cell</table><form><p>Sign up</p></form></div>
    <div><article><p>{generate_text(2, 9)}</article></div><div id=comments><p>{generate_text(3, 500)}</div>"""
    assert extract_articles([html]) == [
        "\n\n".join(["Title", generate_text(1), *"More one two said head cell".split()])
    ]


def test_preserves_heading_shared_by_all_articles():
    pages = [
        f"<article><h2>Summary</h2><p>{generate_text(seed)}<p class=x>Follow us</article>"
        for seed in range(9)
    ]
    assert extract_articles(pages) == [
        f"Summary\n\n{generate_text(seed)}" for seed in range(9)
    ]


def test_extracts_article_when_all_host_pages_are_identical():
    html, article = make_page(OPAQUE_CLASS_LAYOUT, 3)
    assert extract_articles([html] * 9) == [article] * 9


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain\n words", "plain words"),
        (
            "<P>a &amp; b&#33; &lt;p&gt; 1 < 2<p>wo<b>rd</b><br>c<br> <br>d",
            "a & b! <p> 1 < 2\n\nword c\n\nd",
        ),
        (
            "<p title='a > b'>x<!-- <p>no --></p><script>if (a<b) w('</p>')</script><p>y<style>p{",
            "x\n\ny",
        ),
        (
            "<article><p>shown<div hidden>not</div><p>a <a href=x>link</a> stays</article>",
            "shown\n\na link stays",
        ),
        ("<article></article><div>elsewhere</div>", ""),
        ("<div>" * 5000 + "deep<p>down", "deep\n\ndown"),
        (
            "<p>the <acronym>UN</acronym> and <my-tag>one</my-tag>more",
            "the UN and onemore",
        ),
    ],
    ids=[
        "no tags",
        "references",
        "raw text",
        "hidden",
        "empty article",
        "deep",
        "unlisted tags",
    ],
)
def test_html_parsing_matches_browser_behavior(html, text):
    assert extract_articles([html]) == [text]


@pytest.mark.parametrize(
    "inset",
    [
        "<button><div>Copy</div></button>",
        "<svg><g><path d='M0 0'/><text>icon</text></g></svg>",
        "<input type=checkbox>",
        "<select><option>one<option>two</select>",
        "<picture><source srcset=x><img src=y></picture>",
        "<span hidden><span>not</span> shown</span>",
        "<a class=inlineAd href=x>Buy now</a>",
    ],
)
def test_removes_inline_controls_media_and_ads_without_splitting_sentence(inset):
    assert extract_articles([f"<div><p>before {inset} after</p><p>next</p></div>"]) == [
        "before after\n\nnext"
    ]


@pytest.mark.parametrize("inset", ["<span hidden>", "<button>"])
def test_unclosed_inline_element_ends_with_parent_block(inset):
    html = (
        f"<article><p>one {inset}no<p>two</p><div>three {inset}no</div>four</article>"
    )
    assert extract_articles([html]) == ["one\n\ntwo\n\nthree\n\nfour"]


@pytest.mark.parametrize("depth", [50, 100, 5000])
def test_recognizes_boilerplate_hints_and_headlines_at_any_depth(depth):
    pages, articles = zip(
        *(make_page("<div>" * depth + SEMANTIC_LAYOUT, seed) for seed in range(1, 7))
    )
    assert extract_articles(pages) == list(articles)


@pytest.mark.parametrize("opening", ["<div>", "<div class=comment>"])
def test_excludes_descendants_of_deeply_nested_boilerplate(opening):
    html = f"{'<div>' * 200}<p>{generate_text(1)}</p><section id=comments>{f'{opening}no' * 500}</section><p>{generate_text(2)}"
    assert extract_articles([html]) == [f"{generate_text(1)}\n\n{generate_text(2)}"]


def test_boilerplate_hints_match_camel_case_but_not_qualifiers_or_highlighted_code():
    html = f"""<body class=ad-layout><article><div class="body has-comments tag-social"><p>{generate_text(1)}</p>
    <pre>x <span class=comment># why</span></pre></div>
    <div class=cookieBanner>{generate_text(2)}</div><div id=CommentList><p>{generate_text(3)}</div></article>"""
    assert extract_articles([html]) == [f"{generate_text(1)}\n\nx # why"]


def test_wrapper_stays_bounded_and_preserves_text_for_dissimilar_pages():
    names_by_page = [
        [generate_text(1000 * page + i, 3).replace(" ", "") for i in range(60)]
        for page in range(40)
    ]
    pages = [
        "<article>"
        + "".join(f"<div class={name}><p>{name}</p></div>" for name in names)
        for names in names_by_page
    ]
    assert len(list(loads(learn_wrapper(pages)).walk())) <= MAX_NODES
    assert extract_articles(pages) == ["\n\n".join(names) for names in names_by_page]


def make_distinct_blocks(seed, n_blocks):
    """Return the HTML and texts of blocks whose unique classes prevent collapsing into a repeated group."""
    texts = [generate_text(10_000 * seed + i, 6) for i in range(n_blocks)]
    return (
        "".join(
            f"<div class={text.replace(' ', '')}><p>{text}</p></div>" for text in texts
        ),
        texts,
    )


def make_page_with_blocks(seed, n_blocks):
    """Return the HTML and expected article text of a page with `n_blocks` distinct blocks, a menu and a fixed notice."""
    title, lead, (blocks, texts) = (
        generate_text(seed, 6),
        generate_text(seed + 500),
        make_distinct_blocks(seed, n_blocks),
    )
    html = f"""<article><header><h1>{title}</h1></header><p>{lead}</p>{blocks}
    <div class=more><a href=x>{generate_text(seed + 700, 3)}</a></div><div class=end>Write to us.</div></article>"""
    return html, "\n\n".join([title, lead, *texts])


@pytest.mark.parametrize("place", [0, 3, 14])
@pytest.mark.parametrize("width", [120, 2000])
def test_wide_page_is_fully_extracted_without_affecting_other_host_pages(place, width):
    pages, articles = zip(
        *(make_page_with_blocks(i + 1, width * (i == place)) for i in range(15))
    )
    assert extract_articles(pages) == list(articles)
    assert len(list(loads(learn_wrapper(pages)).walk())) < 20


def test_host_template_is_preserved_as_optional_blocks_accumulate():
    pages, articles = zip(*(make_page_with_blocks(seed, 10) for seed in range(1, 80)))
    assert extract_articles(pages) == list(articles)


def test_prunes_only_rare_branches_of_large_wrapper_without_wide_nodes():
    pages, articles = zip(*(make_page_with_blocks(seed, 0) for seed in range(1, 15)))
    branches = "".join(
        f"<div class={'x' * size}>{make_distinct_blocks(size, 50)[0]}</div>"
        for size in range(1, 40)
    )
    pages = [pages[0].replace("</article>", f"{branches}</article>"), *pages]
    assert extract_articles(pages)[1:] == list(articles)
    assert len(list(loads(learn_wrapper(pages)).walk())) < 20


TOKENS = "<div> </div> <p> </p> <li> <h2> </h2> <td> <hr> <b> one two".split()
TAG_SOUP = st.lists(st.sampled_from(TOKENS)).map(" ".join)


@settings(deadline=None)
@given(st.lists(TAG_SOUP, min_size=1, max_size=5))
def test_alignment_assigns_each_text_block_to_exactly_one_slot(pages):
    def collect_blocks(wrapper):
        return sorted(block for node in wrapper.walk() for block in node.blocks or [])

    for html in pages:
        aligned = collect_blocks(absorb(loads(learn_wrapper(pages)), read_page(html)))
        assert " ".join(text for _, text in aligned).split() == re.findall(
            "one|two", html
        )


def test_extracts_text_for_every_row_and_preserves_columns(table, either_route):
    hosts = (("a", UNLABELED_LAYOUT), ("B", TABLE_LAYOUT))
    cases = [
        (f"https://{host}.example/{n}", *make_page(layout, n))
        for host, layout in hosts
        for n in range(1, 12)
    ]
    long_article = [generate_text(seed) for seed in range(3000)]
    cases += [
        cases[0],
        (None, "<p>no address", "no address"),
        ("nonsense", "", ""),
        ("https://a.example/", None, ""),
        (
            "https://long.example/",
            "<p>".join(["<article>", *long_article]),
            "\n\n".join(long_article),
        ),
    ]
    rows = [
        (page_id or None, url, html) for page_id, (url, html, _) in enumerate(cases)
    ]
    pages = with_extra_columns(table(rows, SCHEMA), "host wrapper row text")
    expected = [
        (*row, "extra", "extra", "extra", text)
        for row, (_, _, text) in zip(rows, cases)
    ]
    assert_rows(with_main_text(pages, infer_wrappers(pages)), expected)


def test_wrappers_are_independent_of_row_order_and_partitioning(table):
    rows = [
        (page_id, "http://a.example", make_page(UNLABELED_LAYOUT, page_id)[0])
        for page_id in range(30)
    ]
    assert_rows(
        infer_wrappers(table(rows[::-1], SCHEMA).repartition(4)),
        infer_wrappers(table(rows, SCHEMA)).collect(),
    )


def test_empty_input_returns_no_rows(table):
    assert (
        with_main_text(table([], SCHEMA), infer_wrappers(table([], SCHEMA))).collect()
        == []
    )


def test_page_texts_match_article_element_on_sample_data(spark):
    def get_article(html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<br?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = read_table(spark, sample_dir("sf0.01"), "pages").collect()
    expected = [
        (page.page_id, page.url, get_article(page.html), len(get_article(page.html)))
        for page in pages
    ]
    assert_rows(page_texts(spark, sample_dir("sf0.01")), expected)
