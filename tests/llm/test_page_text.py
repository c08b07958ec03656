"""All pages, hosts and comments in these tests are synthetic."""

import html
import re
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortspark.llm import jobs, page_text
from cohortspark.llm.html_lines import parse_content
from cohortspark.llm.key_ranges import partition_by_key_range
from cohortspark.llm.page_text import common_subsequence, extract_main_text
from cohortspark.runtime import create_local_dataframe
from tests.llm.corpora import sorted_rows, prose, read_stored_rows, with_extra_columns


def pages(spark, rows):
    return create_local_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)


def make_non_semantic_page(title, *paragraphs):
    """Build a page with no semantic tags to distinguish the template from the article."""
    body = "".join(f"<div>{text}</div>" for text in (title, *paragraphs))
    return f"<title>{title}</title><div>Home</div><div>About us</div>{body}<div>Made by us</div>"


def extract_texts_by_page(spark, rows):
    return dict(
        extract_main_text(pages(spark, rows)).select("page_id", "text").collect()
    )


@given(st.text("abcd", max_size=14), st.text("abcde", max_size=14))
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(first, second):
        if not first or not second:
            return 0
        matched = (first[0] == second[0]) + lcs_length(first[1:], second[1:])
        return max(
            matched, lcs_length(first[1:], second), lcs_length(first, second[1:])
        )

    positions = common_subsequence(left, right)
    remaining = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(
        left, right
    )
    assert all(left[i] in remaining for i in positions)


@given(
    st.lists(st.sampled_from("< > </ <! <![ <? -- & &# x ; p script a= ' ]".split()))
)
def test_parses_malformed_html_without_error(parts):
    content = parse_content("".join(parts))
    assert len(content.lines) == len(content.marks) == len(content.boxes)


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        ("<P TITLE='a > b' lang = \"<i>\">x</P>y", ["x", "y"]),
        ("1 < 2 <3 &lt;p&gt; &amp;lt;", ["1 < 2 <3 <p> &lt;"]),
        ("<!DOCTYPE html><?xml?>a<!-->b<!-- <p> -- > -->c<![CDATA[d]]>", ["abc"]),
        ("<script><!-- </scripts> </SCRIPT >a<svg/>b<script src='x'/>c", ["abc"]),
        ("<p hidden title=/a/>no</p><p STYLE=display:none>no</p>yes", ["yes"]),
    ],
)
def test_detects_tag_comment_and_script_boundaries(markup, lines):
    assert parse_content(markup).lines == lines


def test_decodes_numeric_character_references_of_any_length():
    zeros = "0" * 5_000
    markup = f'<p title="&#1{zeros};">&#{zeros}65; &#1{zeros}; &#x{zeros}42;'
    assert parse_content(markup).lines == ["A \N{REPLACEMENT CHARACTER} B"]


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", '<a b="', "</", "<?", "<!doctype", "<script>"]
)
def test_unterminated_markup_is_scanned_once(opening):
    assert parse_content("<p>Story</p>" + opening * 200_000).lines == ["Story"]


def test_aligns_long_near_duplicate_sequences():
    table = [f"cell {i % 50}" for i in range(200_000)]
    assert (
        len(common_subsequence(table, [*table[:90_000], "cell 7", *table[90_000:]]))
        == 200_000
    )
    rows = [f"row {i}" for i in range(10_000)]
    assert common_subsequence(rows, rows[100:] + rows[:100]) == list(range(100, 10_000))


def test_diffing_alone_removes_template_on_large_host(spark):
    articles = {i: [f"Title {i}", prose(i, 20)] for i in range(700)}
    rows = [
        (i, f"http://big.test/{i}", make_non_semantic_page(*lines))
        for i, lines in articles.items()
    ]
    assert extract_texts_by_page(spark, rows) == {
        i: "\n".join(lines) for i, lines in articles.items()
    }


def test_partner_is_nearest_non_duplicate_path_on_same_host(spark):
    story = make_non_semantic_page("Story", prose(1, 30))
    rows = [
        (1, "https://a.test/blog/zebra", make_non_semantic_page("Zebra", "Blog roll")),
        (2, "https://A.test/blog/yak#top", make_non_semantic_page("Yak", "Blog roll")),
        (3, "http://a.test/news/1", story),
        (4, "http://a.test/news/1?ref=x", story),
        (5, "http://a.test/news/1?ref=y", story + "<div>Seen 7 times</div>"),
        (6, "http://a.test/news/2", make_non_semantic_page("Other")),
        (7, "http://b.test/news/2", make_non_semantic_page("Alone")),
    ]
    result = {
        row.page_id: row for row in extract_main_text(pages(spark, rows)).collect()
    }
    partners = {page_id: row.partner_id for page_id, row in result.items()}
    assert partners == {1: 2, 2: 1, 3: 6, 4: 6, 5: 6, 6: 5, 7: None}
    assert (result[1].text, result[4].text) == ("Zebra", f"Story\n{prose(1, 30)}")


@pytest.mark.parametrize("other_path", ["a", "z"])
@pytest.mark.parametrize("copies", ["repeated", "exact", "near"])
def test_assigns_partner_to_thousands_of_adjacent_duplicates(
    spark, monkeypatch, copies, other_path
):
    def make_row(page_id):
        counter = f"<div>Seen {page_id} times</div>" * (copies == "near")
        return (
            page_id,
            f"http://a.test/m?ref={page_id}",
            make_non_semantic_page("Story", story) + counter,
        )

    monkeypatch.setattr(page_text, "WAITING_BYTES", 10_000)
    story = prose(1, 30)
    rows = [make_row(0 if copies == "repeated" else i) for i in range(3_000)]
    rows.append((-1, f"http://a.test/{other_path}", make_non_semantic_page("Other")))
    actual = extract_main_text(pages(spark, rows)).filter("page_id >= 0").collect()
    assert sum(row.partner_id == -1 for row in actual) == 3_000
    assert {row.text.partition("\nSeen")[0] for row in actual} == {f"Story\n{story}"}


def test_template_detection_skips_runs_of_duplicates(spark):
    def make_page(story_id):
        quote = "<p>A famous line." if story_id < 2 else ""
        return f"<article><p>Story {story_id}{quote}<p>Please subscribe.</article>"

    rows = [
        (i, f"http://a.test/{i % 4}?ref={i}", make_page(i % 4)) for i in range(2_000)
    ]
    expected = {(i, f"Story {i}" + "\nA famous line." * (i < 2)) for i in range(4)}
    assert {
        (i % 4, text) for i, text in extract_texts_by_page(spark, rows).items()
    } == expected


def test_partner_search_skips_pages_that_extend_the_article(spark):
    story = "Story", prose(0, 20)
    rows = [
        (
            i,
            f"http://a.test/m?page={i}",
            make_non_semantic_page(*story, prose(i, 90) if i else ""),
        )
        for i in range(300)
    ]
    rows.append((-1, "http://a.test/z", make_non_semantic_page("Other")))
    assert extract_texts_by_page(spark, rows)[0] == "\n".join(story)


def test_semantic_markup_corrects_diff_result(spark):
    def make_page(page_id):
        return f"""<html><head><style>p {{}}</style><script>x = "</p><p>no";</script></head>
            <body class="has-sidebar"><header>Site</header><div>Teaser {page_id}</div>
            <article class="tag-social"><header><h1>Head {page_id}</h1></header>
            <p>A &amp; B&#33;\n <b>bold</b>ly<p>Quoted by both.
            <div class="ad-slot">Buy {page_id}</div>
            <form><label>Mail {page_id}</label></form><p><a href="/">Print this</a></p>
            <section id="comments"><article>First {page_id}!</article></section></article>
            <!-- <p>hidden</p> --><footer>Page {page_id}</footer></body></html>"""

    actual = extract_texts_by_page(
        spark, [(i, f"http://a.test/{i}", make_page(i)) for i in (1, 2)]
    )
    assert actual == {i: f"Head {i}\nA & B! boldly\nQuoted by both." for i in (1, 2)}


def test_removes_unmarked_page_specific_comments_ads_and_links(spark):
    def make_page(page_id):
        comments = (
            f'<div class="k"><p>{prose(page_id * 9 + i, 30)}</div>' for i in range(4)
        )
        return f"""<div class="q"><a href="/">Home</a></div><div class="z">Buy {page_id}</div>
            <div class="w"><div class="b"><h1>Head {page_id}</h1><p>{prose(page_id, 20)}</p>
            <div>Advertisement</div><p><a href="/x">Source {page_id}</a><ul><li>Item {page_id}</ul>
            <p><a href="/y">Next {page_id}</a></div><div class="c">{"".join(comments)}</div></div>"""

    actual = extract_texts_by_page(
        spark, [(i, f"http://a.test/{i}", make_page(i)) for i in (1, 2)]
    )
    assert actual == {
        i: f"Head {i}\n{prose(i, 20)}\nSource {i}\nItem {i}" for i in (1, 2)
    }


def test_preserves_article_split_across_containers_with_different_classes(spark):
    head = "<div class=head><h1>T</h1><p>{0}</p>"
    link = "<p><a href=/>Source</a></p>"
    same_class_divs = (
        "<div class=k><p>{1}</div><div class=k><p>{2}</div><div class=k><p>{3}</div>"
    )
    full_text = "T\n{0}\n{1}\n{2}\n{3}"
    text_with_link = "T\n{0}\nSource\n{1}\n{2}\n{3}"
    layouts = [
        (head + "</div><div class=body><p>{1}<p>{2}<p>{3}</div>", full_text),
        (
            "<main>" + head + "</div><div class=x><p>{1}<p>{2}</div><p>{3}</main>",
            full_text,
        ),
        (f"{head}</div><div class=x>{same_class_divs}</div>", full_text),
        (f"{head}{link}</div><div class=body>{same_class_divs}</div>", text_with_link),
        (head + link + "</div><div class=x><p>{1}<p>{2}<p>{3}</div>", text_with_link),
        (
            "<div class=x><p>{0}<p>{1}<p>{2}</div><div class=y><p>{3}</div>",
            full_text[2:],
        ),
        (
            "<p>{0}<div class=y><h1>T</h1><p>{1}<p>{2}<p>{3}</div>",
            "{0}\nT\n{1}\n{2}\n{3}",
        ),
    ]
    parts = [prose(seed, n_words) for seed, n_words in enumerate((40, 40, 40, 80))]
    rows = [
        (i, f"http://{i}.test", page.format(*parts))
        for i, (page, _) in enumerate(layouts)
    ]
    actual = extract_texts_by_page(spark, rows)
    assert [
        i for i, (_, text) in enumerate(layouts) if actual[i] != text.format(*parts)
    ] == []


def test_preserves_article_and_title_inside_boilerplate_tags(spark):
    wrapped = """<form><nav>Menu</nav><h1>Head</h1><p>Story</p><p class="comment">First!</form>"""
    titled = (
        "<title>Head | Site</title><header><h1>Head</h1>Menu</header><p>The whole story"
    )
    actual = extract_texts_by_page(
        spark, [(1, "http://a.test", wrapped), (2, "http://b.test", titled)]
    )
    assert actual == {1: "Head\nStory", 2: "Head\nThe whole story"}


def test_removes_notice_repeated_in_every_article_of_a_host(spark):
    def make_page(page_id):
        quote = "<p>A famous line." if page_id < 3 else ""
        return f"<article><p>Story {page_id}{quote}<p>Please subscribe.</article>"

    actual = extract_texts_by_page(
        spark, [(i, f"http://a.test/{i}", make_page(i)) for i in range(5)]
    )
    assert actual == {i: f"Story {i}" + "\nA famous line." * (i < 3) for i in range(5)}


def test_handles_edge_case_rows_and_very_long_pages(spark):
    many_lines = [f"line {i}" for i in range(30_000)]
    rows = [
        (1, "http://a.test/1", None),
        (2, "http://a.test/2", ""),
        (3, None, "<p>no url"),
        (4, "", "<p>no url</p>plain é"),
        (None, "http://b.test", "<p>twice</p>"),
        (None, "http://b.test", "<p>twice</p>"),
        (5, "http://c.test/1", make_non_semantic_page(*many_lines)),
        (6, "http://c.test/2", make_non_semantic_page("short") + "<div>" * 20_000),
    ]
    result = extract_main_text(
        with_extra_columns(pages(spark, rows), "text", "place", "home", "lines")
    )
    texts = [
        "",
        "",
        "no url",
        "no url\nplain é",
        "twice",
        "twice",
        "\n".join(many_lines),
        "short",
    ]
    assert sorted_rows(
        result.select("page_id", "url", "text", "n_chars").collect()
    ) == sorted_rows((*row[:2], text, len(text)) for row, text in zip(rows, texts))


def test_empty_input_returns_no_rows(spark):
    assert extract_texts_by_page(spark, []) == {}


def test_key_ranges_are_balanced_and_include_neighbouring_rows(spark):
    keys = spark.range(3_000).select((F.col("id") * F.col("id")).alias("key"))
    ranges = partition_by_key_range(keys, keys, "key", reach=2).groupBy("key_range")
    owned_rank = F.when(~F.col("is_borrowed"), F.sqrt("key"))
    partitions = ranges.agg(
        F.collect_list(owned_rank), F.collect_list(F.sqrt("key"))
    ).collect()
    assert sorted(rank for _, ranks, _ in partitions for rank in ranks) == list(
        range(3_000)
    )
    for _, ranks, all_ranks in partitions:
        assert len(ranks) < 3 * 3_000 / len(partitions)
        assert sorted(all_ranks) == [
            n for n in range(3_000) if min(ranks) - 2 <= n <= max(ranks) + 2
        ]


def test_job_extracts_article_from_each_sample_page(spark, medium_dir):
    def extract_article(markup):
        blocks = re.split(
            r"</?(?:h1|p|br)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("</?b>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    rows = jobs.html_extraction(spark, medium_dir).collect()
    stored = read_stored_rows(medium_dir, "pages", "page_id", "html")
    assert {row.page_id: row.text for row in rows} == {
        page_id: extract_article(markup) for page_id, markup in stored
    }
