"""Example-based and property-based tests for column expressions and token-level helpers."""

from datetime import UTC, date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paperloom.functions import dates, json_values, text
from paperloom.functions.analysis import index_terms
from paperloom.functions.ids import stable_uuid
from paperloom.functions.matrices import top_k_indices
from paperloom.functions.stemming import fold_to_ascii, stem
from tests import brute_force
from tests.helpers import collect_rows


def apply(spark, function, values, data_type="string"):
    df = spark.range(1).select(
        F.explode(F.lit(list(values)).cast(f"array<{data_type}>")).alias("of")
    )
    return [
        row["result"]
        for row in collect_rows(df.select(function(F.col("of")).alias("result")))
    ]


def check(spark, function, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, function, cases, data_type))) == cases


def test_clean_removes_control_characters_after_normalizing_whitespace(spark):
    cases = {
        None: "",
        " a\t\n b\xa0c ": "a b c",
        "a \x00 b": "a  b",
        "a\x1fb": "a b",
        "\x00 \x00": " ",
    }
    check(spark, text.clean, cases)


def test_is_blank_matches_python_isspace(spark):
    characters = "".join(map(chr, range(0x3100)))
    [whitespace] = apply(
        spark, lambda col: F.filter(F.split(col, ""), text.is_blank), [characters]
    )
    assert whitespace == [character for character in characters if character.isspace()]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.text("aZé9ß𝒳試İ²_-. \t\n\x00\x1f\x7f\x85​　"), min_size=60, max_size=60)
)
def test_text_functions_match_python_reference(spark, texts):
    def apply_text_functions(col):
        return F.struct(
            text.strip(col),
            text.clean(col),
            text.terms(col),
            F.sort_array(text.trigrams(col)),
        )

    results = [
        list(result.values()) for result in apply(spark, apply_text_functions, texts)
    ]
    assert results == [
        [
            s.strip(),
            brute_force.clean(s),
            brute_force.terms(s),
            sorted(brute_force.trigrams(s)),
        ]
        for s in texts
    ]


def test_date_parsing(spark):
    cases = {
        "2024-02-29": date(2024, 2, 29),
        "2024-02": date(2024, 2, 1),
        "2024": date(2024, 1, 1),
        "0987": date(987, 1, 1),
        "1708387200000": date(2024, 2, 20),
        "1708387199999": date(2024, 2, 19),
        "99999999999999": date(5138, 11, 16),
        **dict.fromkeys(
            [None, "", "2024-Spring-01", "2024-02-30", "2024-00-01", "24", "２０２４"]
        ),
    }
    check(spark, dates.typed_date, cases)


def test_timestamp_parsing_defaults_to_utc(spark):
    noon = datetime(2025, 6, 1, 12, tzinfo=UTC)
    time_strings = [
        "12:00",
        "12:00Z",
        "12:00:00",
        "12:00:00,0",
        "14:00+02",
        "17:30:00+0530",
        "11:00-01:00",
    ]
    cases = {f"2025-06-01T{time}": noon for time in time_strings}
    check(
        spark,
        dates.parse_instant,
        cases | dict.fromkeys(["2025-06-01", "2025-06-31T12:00", "now"]),
    )


def test_timestamps_are_formatted_with_microsecond_precision(spark):
    timestamps = [
        "2025-03-09T02:30:00.000000",
        "2025-11-02T04:00:00.120000",
        "1969-12-31T23:59:59.999999",
    ]
    cases = {
        datetime.fromisoformat(f"{timestamp}Z"): timestamp for timestamp in timestamps
    }
    check(spark, dates.format_instant, cases, "timestamp")
    check(
        spark,
        dates.utc_day,
        {instant: instant.date() for instant in cases},
        "timestamp",
    )


def test_json_values_are_not_coerced(spark):
    def parse_int_field(col):
        return json_values.as_int(json_values.parse_object(col, ["n"])["n"])

    invalid = [
        '{"n": "1"}',
        '{"n": 1.0}',
        '{"n": 2147483648}',
        '{"N": 1}',
        '{"n": 1},1',
        '{"n": 1}]',
    ]
    check(
        spark,
        parse_int_field,
        {'{"n": -2147483648}': -(2**31), '{"n": 1, "n": 2}': 2}
        | dict.fromkeys(invalid),
    )


def test_stable_uuid_preserves_component_boundaries(spark):
    def build_uuid(col):
        return stable_uuid(F.split(col, "/")[0], F.split(col, "/")[1])

    original, repeated, different = apply(spark, build_uuid, ["a/bc", "a/bc", "ab/c"])
    assert original == repeated != different


def test_index_terms_removes_stop_words_then_stems_then_folds_to_ascii(spark):
    cases = {
        "The Ands of cafés, RUNNING Straße Strasse": "and cafe run strasse strass".split(),
        None: [],
    }
    check(spark, index_terms, cases)


# Words and their stems under the English Snowball algorithm, covering each of its steps.
STEMS = """
    caresses caress  ponies poni  ties tie  cries cri  gas gas  this this  gaps gap  kiwis kiwi
    agreed agre  feed feed  luxuriated luxuri  hopping hop  hoping hope  falling fall  sing sing
    sized size  troubled troubl  filing file  failing fail  exceedingly exceed  aged age
    cry cri  by by  say say  saying say  youth youth  happy happi  played play
    relational relat  conditional condit  rational ration  digitizer digit  operator oper
    feudalism feudal  decisiveness decis  hopefulness hope  callousness callous  analogy analog
    sensibility sensibl  differently differ  fluently fluentli  vietnamization vietnam
    triplicate triplic  formative format  formalize formal  electricity electr  goodness good
    revival reviv  allowance allow  inference infer  gyroscopic gyroscop  adjustment adjust
    replacement replac  adoption adopt  opinion opinion  homologous homolog  effective effect
    probate probat  rate rate  cease ceas  controlling control  roll roll
    generate generat  generously generous  communism communism  arsenal arsenal
    consignment consign  consistency consist  consolatory consolatori  consolingly consol
    conspicuously conspicu  conspirators conspir  constable constabl  knackeries knackeri
    knightly knight  knitting knit  knives knive  skies sky  dying die  news news  innings inning
    succeeds succeed  only onli
""".split()


def test_stemming():
    expected = dict(zip(STEMS[::2], STEMS[1::2]))
    assert {word: stem(word) for word in expected} == expected


@pytest.mark.parametrize(
    ("word", "folded"),
    [
        ("ångström", "angstrom"),
        ("œæøłđıþ", "oeaeoldith"),
        ("ﬁn", "fin"),
        ("άй試2", "άй試2"),
    ],
)
def test_ascii_folding_only_affects_latin_letters(word, folded):
    assert fold_to_ascii(word) == folded


def test_top_k_breaks_ties_at_six_decimals_by_lowest_index():
    scores = np.array([[0.1, 0.5, 0.5000004, 0.5000006], [-0.2, -0.1, -0.1, -0.3]])
    rows, columns = top_k_indices(scores, np.array([2, 9]))
    assert list(zip(rows, columns)) == [(0, 3), (0, 1), (1, 1), (1, 2), (1, 0), (1, 3)]
