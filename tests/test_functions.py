"""Test column functions against hard-coded cases and the standard library.

All URLs and pages are synthetic, and the malformed HTML is intentional.
"""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from glossmill.functions import csv_text, markup, text, urls
from glossmill.functions.spelling import spelling_distance
from tests import brute_force as plain


def evaluate(spark, column_fn, inputs) -> dict:
    df = spark.createDataFrame([(value,) for value in inputs], "value string")
    return dict(df.select("value", column_fn("value")).collect())


def test_validate_url_requires_exact_host_match(spark):
    expected = {
        "https://h.example/liste-pdf": True,
        "http://h.example/": True,
        "https://h.example": False,
        "https://www.h.example/a": False,
        "https://H.example/a": False,
        "https://hxexample/a": False,
        "https://h.example.org/a": False,
        "https://h.example:443/a": False,
        " https://h.example/a": False,
        "": False,
        None: False,
    }
    assert (
        evaluate(spark, lambda url: urls.validate_url(url, "h.example"), expected)
        == expected
    )


def test_url_category_uses_last_path_segment(spark):
    expected = {
        "https://h.example/liste-verbes-pdf": "liste_verbes",
        "https://h.example/verbes-pdf-action": "verbes_action",
        "https://h.example/a--pdfpdf": "a_pdf",
        "https://h.example/a/b//": "b",
        "https://h.example/a?x=1/y#f/g": "a",
        "https://h.example/a;p=1;q": "a",
        "https://h.example/a;p=1/": "a;p=1",
        "https://h.example/a/.": "a",
        "https://h.example/a/..": "..",
        "https://h.example/caf%C3%A9 b": "caf%C3%A9 b",
        "https://h.example?x/y": "",
        "https://h.example//": "",
        "//h.example": "",
        "mailto:a-b": "a_b",
        " https://h.example": "h.example",
        "a\n": "a\n",
        None: "",
    }
    assert evaluate(spark, urls.url_category, expected) == expected


def test_tokens_are_lowercase_letter_sequences(spark):
    expected = {
        "L'Été 2fois-PAR an": ["l", "été", "fois", "par", "an"],
        "ho\u0302tel Straße 🌿Кот": ["ho", "tel", "straße", "кот"],
        "?!": [],
        None: None,
    }
    assert evaluate(spark, text.tokens, expected) == expected


def test_parse_int_accepts_only_integral_decimals_in_int32_range(spark):
    expected = {"7": 7, "7.0": 7, "-1e2": -100, "2147483647": 2147483647}
    expected |= dict.fromkeys(
        ["7.5", "2147483648", "0,5", "inf", "1e999", "7\n", "٧", "0x7", ""]
    )
    assert evaluate(spark, text.parse_int, expected) == expected


def test_parse_csv_records_does_not_truncate_large_quoted_field(spark):
    field = 'a"",\r\n' * 100_000
    body = f'x,y\r\n"{field}",\n'
    records = [["x", "y"], [field.replace('""', '"'), ""]]
    assert evaluate(spark, csv_text.csv_records, [body])[body] == records


@pytest.mark.parametrize(
    ("word", "translation", "distance"),
    [
        ("neu", "nouveau", 0.4),
        ("der Hund", "le chien", 0.625),
        ("Taxi", "taxi", 0.25),
        ("tide", "diet", 0.75),
        ("diet", "tide", 0.5),
        ("abc", "xyz", 1.0),
        ("", "a", 1.0),
        ("", "", 0.0),
        pytest.param("b" + "a" * 10, "a" * 199, 19 / 21, id="common-letters-count"),
        pytest.param("b" + "a" * 10, "a" * 200, 1.0, id="common-letters-are-barred"),
    ],
)
def test_spelling_distance(word, translation, distance):
    assert spelling_distance(word, translation) == pytest.approx(distance)


@settings(max_examples=1000, derandomize=True, deadline=None)
@given(
    st.text("abé🌿 ", max_size=30),
    st.text("abé🌿 ", max_size=30),
    st.sampled_from([1, 1, 12]),
)
def test_spelling_distance_matches_difflib(word, translation, repeats):
    pair = (word, translation * repeats)
    assert spelling_distance(*pair) == plain.string_distance(*pair)


@pytest.mark.parametrize(
    ("html", "links"),
    [
        ("<ol><li><a href=a>x</a><a href=b>y</a></li></ol><ol><li><a href=c>", ["a"]),
        (
            "<ol><li><a name=x></a><a href=b></a></li><li></li><li><a href>",
            [None, None, ""],
        ),
        ("<ol><li>open<li><a href=' a '>", [" a ", " a "]),
        ("<div><ol><li><a href=a></div><li><a href=b>", ["a"]),
        ('<ol><li><a href="?a=1&amp;b=2&copy=3&#39;">', ["?a=1&b=2&copy=3'"]),
        ("<!-- <ol><li><a href=a> --><script>'<ol><li><a href=b>'</script>", []),
        ('<ol><li><a href="a>cut short', [None]),
    ],
)
def test_parse_list_links(html, links):
    assert markup.parse_list_links(html, "ol") == links


def test_unclosed_cell_includes_text_of_subsequent_cells():
    html = "<TABLE><TR><TD ALIGN=LEFT>l&#39;eau<br><TD> Wasser </TR><tr><th>x</th></tr><tr><td"
    empty_row = (None, None, None)
    assert markup.parse_table_rows(html) == [
        ("LEFT", "l'eau Wasser ", " Wasser "),
        empty_row,
        empty_row,
    ]
    assert markup.parse_table_rows("<table></table>") == []
    assert markup.parse_table_rows("<p>no table") is None


def test_parses_deep_nesting_and_unmatched_tags_in_linear_time():
    count = 50_000
    html = "<ol>" + "<li><a href=x></span>" * count
    assert markup.parse_list_links(html, "ol") == ["x"] * count


_HTML_FRAGMENTS = [
    *(
        f"<{slash}{tag}>"
        for tag in "table tr td TD ol li a b div br".split()
        for slash in ("", "/")
    ),
    *[
        "<td align=LEFT>",
        "<tr><td title='>' align=\"LEFT\">",
        "<a href='u'>",
        "<A HREF=v&amp;w>",
    ],
    *[
        "x",
        " ",
        "&eacute;",
        "1 < 2",
        "<br/>",
        "<!-- <td> -->",
        "<script></td></script>",
    ],
]


@settings(max_examples=1000, derandomize=True, deadline=None)
@given(st.lists(st.sampled_from(_HTML_FRAGMENTS), max_size=40), st.integers(0, 3))
def test_malformed_html_parsing_matches_reference_tree_parser(
    fragments, container_index
):
    html = "".join(
        [*fragments[:container_index], "<ol><table>", *fragments[container_index:]]
    )
    assert [
        link for link in markup.parse_list_links(html, "ol") if link
    ] == plain.extract_links(html)
    rows = markup.parse_table_rows(html)
    assert len(rows) == len(plain.extract_table_cells(html))
    assert [
        row[1:] for row in rows if row[0] == "LEFT" and None not in row
    ] == plain.extract_pairs(html)
