"""Tests for scalar functions. All malformed inputs are synthetic."""

import random
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statcube.functions import front_matter, markup, numbers, strict_json, text
from statcube.functions.sql import literal


def evaluate_expression(spark, function, inputs, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.selectExpr(function("x")).collect()]


def assert_cases(spark, function, cases: dict, data_type="string") -> None:
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, function, cases, data_type),
                strict=True,
            )
        )
        == cases
    )


def test_parse_amount(spark):
    cases = {
        "2225": 2225,
        " 2,8 ": 2.8,
        "\t2.8\xa0": 2.8,
        "1.234,5": 1234.5,
        "1.234": 1.234,
    }
    cases |= {"1,234.5": 1.2345, "+1e3": 1000, "-,5": -0.5}
    invalid = [
        None,
        "",
        "...",
        "..",
        "X",
        "-",
        "NaN",
        "Infinity",
        "7d",
        "0x1p3",
        "1_000",
        "1e999",
    ]
    invalid += ["1.234.567", "3,4,5", "١٢", "1 2", "7\x00"]
    assert_cases(spark, numbers.parse_amount, cases | dict.fromkeys(invalid))


def test_parse_year(spark):
    cases = {
        "2016": 2016,
        "2016.9": 2016,
        " 2016\xa0": 2016,
        "1": 1,
        "9999.5": 9999,
        "2e3": 2000,
    }
    cases |= {"0042": 42, "+123": 123}
    invalid = [None, "", "0", "0.9", "-2016", "10000", "1e99", "2016/2017", "201\x00"]
    assert_cases(spark, numbers.parse_year, cases | dict.fromkeys(invalid))


def test_number_formatting_matches_python(spark):
    rng = random.Random(1)
    inputs = [i / 20 for i in range(-400, 400)] + [
        2.0**53 + 2,
        1e23,
        -1e30,
        1234567.5,
        5e-324,
    ]
    inputs += [rng.uniform(-1, 1) * 10 ** rng.randrange(37) for _ in range(2000)]
    inputs += [rng.uniform(-1, 1) * 10**power for power in range(37, 309)]
    inputs += [1e38, 1e300, -sys.float_info.max]
    reference_functions = {
        numbers.whole_text: lambda x: f"{x:,.0f}".replace(",", "."),
        numbers.signed_text: lambda x: f"{x:+,.0f}".replace(",", "."),
        numbers.percent_text: lambda x: f"{x:.1f}%".replace(".", ","),
        numbers.round_tenth: lambda x: round(x, 1),
    }
    for function, reference in reference_functions.items():
        assert evaluate_expression(spark, function, inputs, "double") == [
            reference(x) for x in inputs
        ]


def test_number_formatting_handles_null_and_negative_zero(spark):
    assert_cases(
        spark, numbers.whole_text, {None: None, -0.0: "0", -0.4: "-0"}, "double"
    )
    assert_cases(spark, numbers.signed_text, {None: None, -0.0: "+0"}, "double")
    assert_cases(
        spark, numbers.decimal_text, {None: None, -0.0: "0,0", -0.04: "-0,0"}, "double"
    )


def test_non_finite_values_become_null(spark):
    inputs = [float("inf"), float("-inf"), float("nan"), None, -1.5, 1.7e308]
    assert evaluate_expression(spark, numbers.finite, inputs, "double") == [
        None
    ] * 4 + [-1.5, 1.7e308]


def test_sql_literals_round_trip_special_characters(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "${spark.master}",
        "two\nlines",
        "50%_",
        "'; --",
        "📊",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_text_functions(spark):
    assert_cases(spark, text.normalize_label, {"\xa0 a\n b\t": "a b", None: None})
    assert_cases(
        spark, text.fold_case, {"İSTANBUL ΟΔΟΣ É": "istanbul οδοσ é", "οδος": "οδοσ"}
    )
    assert_cases(spark, text.word_count, {"": 0, " \xa0\n": 0, "## a\xa0b\r\nc": 4})
    assert_cases(spark, text.sheet_name, {"é/ç 📊" + "x" * 40: "é_ç__" + "x" * 26})
    assert_cases(
        spark, text.enclosing_folders, {"a.qmd": [""], "a/b/c.qmd": ["", "a/", "a/b/"]}
    )


def test_parse_object_array_accepts_only_well_formed_arrays_of_objects(spark):
    def parsed_size(body: str) -> str:
        return f"array_size({strict_json.parse_object_array(body, 'struct<V:string>', 'V')})"

    invalid = [
        None,
        "",
        "null",
        "{}",
        "[{}] x",
        "[{}][]",
        "[{}],[{}]",
        "[{}]] x",
        "[{},]",
        "[{",
    ]
    invalid += ["[{'V':1}]", '[{"V":NaN}]', '[{"a":01}]', '[{"a":"\t"}]']
    invalid += ["[{},null]", "[{},2]", "[[]]"]
    assert_cases(
        spark,
        parsed_size,
        {" [ ] ": 0, '[{"V":[1]},{"a":1,"a":2}]\n': 2} | dict.fromkeys(invalid),
    )


def test_links_ignore_scripts_and_comments():
    html = """<script>'<a href="s">s</a>'</script><!-- <a href="c">c</a> -->
        <A title="a > b" HREF=/x>one<b>two</b>&amp; 1 < 2
        <a href='/y'>open<li><a href=/z>in</li>out"""
    links = [
        (link["href"], " ".join(link["text"].split())) for link in markup.links(html)
    ]
    assert links[:2] == [("/x", "one two & 1 < 2"), ("/y", "open")]
    assert [
        link["text"].strip() for link in markup.links("<li><a href=/z>in</li>out")
    ] == ["in"]


@pytest.mark.parametrize(
    "damage",
    [
        "<![foo]>",
        "<![ ]>",
        "<![if x>",
        "<!x>",
        pytest.param("&#" + "9" * 5000, id="long"),
    ],
)
def test_parsing_continues_after_malformed_markup(damage):
    links = markup.links(f"<a href=1>um</a>{damage}<a href=2>&#{'0' * 5000}233;</a>")
    assert [(link["href"], link["text"].strip()) for link in links] == [
        ("1", "um"),
        ("2", "é"),
    ]
    outline = markup.outline(
        f"<main>{damage}<section class=level2 id=s>texto</section></main>"
    )
    assert [section["text"] for section in outline["sections"]] == ["texto"]


FRAGMENTS = [
    "<main>",
    "</main>",
    "<section class=level2 id=a>",
    "</section>",
    "<h2>",
    "<header>",
]
FRAGMENTS += ["<![x", "<!--", "<script>", "&#xD800;", "&#9999999999;", "<a", ">", "x"]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_never_raises(fragments):
    markup.outline("".join(fragments))
    markup.links("".join(fragments))


@pytest.mark.parametrize(
    "block",
    [
        None,
        "",
        "just text",
        "- a",
        "a: [",
        "a: *x",
        pytest.param("[" * 9000, id="deep"),
    ],
)
def test_front_matter_must_be_a_mapping(block):
    assert front_matter.fields(block) is None


@pytest.mark.parametrize("padding", [100, 10_000])
def test_front_matter_parsing_is_independent_of_length(padding):
    fields = front_matter.fields(
        f"title: Olá\t\ncategories: [a]\ndescription: {'x-' * padding}"
    )
    assert (fields["title"], fields["categories"]) == ("Olá", ["a"])


@pytest.mark.parametrize("depth", [99, 100, 10_000])
def test_deeply_nested_front_matter_preserves_fields(depth):
    nested = "[" * depth + "&name Ana" + "]" * depth
    fields = front_matter.fields(
        f"title: a\nb: {nested}\nauthor: *name\ncategories: [x, {nested}]"
    )
    assert (fields["title"], fields["author"], fields["categories"]) == (
        "a",
        "Ana",
        ["x"],
    )
