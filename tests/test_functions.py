"""Tests comparing column functions with Python string handling and decimal arithmetic."""

import re
import sys
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.functions import dates, digests, money, text
from starforge.runtime.frames import literal_rows
from starforge.sources.labels import PAYMENT_METHODS, SHIPMENT_STATUSES

PROPERTY_TEST_SETTINGS = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def evaluate_expressions(spark, values, data_type, *expressions):
    df = literal_rows(spark, enumerate(values), f"at int, value {data_type}")
    results = sorted(df.select("at", *expressions).collect())
    return [row[1] if len(expressions) == 1 else row[1:] for row in results]


def test_normalize_whitespace_matches_python_unicode_whitespace(spark):
    characters = [
        chr(code) for code in range(1, sys.maxunicode) if not 0xD800 <= code < 0xE000
    ]
    chunks = [
        "x".join(characters[i : i + 20_000]) for i in range(0, len(characters), 20_000)
    ]
    expected = [" ".join(chunk.split()) for chunk in chunks]
    assert (
        evaluate_expressions(
            spark, chunks, "string", text.normalize_whitespace("value")
        )
        == expected
    )


def test_normalize_whitespace_trims_collapses_and_fills_nulls(spark):
    cases = {
        "  a \t b ": "a b",
        None: "",
        "a\xa0\u2003b": "a b",
        " ": "",
        "a\u200bb": "a\u200bb",
    }
    assert evaluate_expressions(
        spark, cases, "string", text.normalize_whitespace("value")
    ) == list(cases.values())


def test_normalize_name_examples(spark):
    cases = {
        "USA": "USA",
        "usa": "Usa",
        "USPS": "Usps",
        "FedEx": "FedEx",
        "o'fallon": "O'Fallon",
        " WINSTON-SALEM\n": "Winston-Salem",
        "3rd": "3Rd",
        "ΟΔΟΣ ΩΣ": "Οδος Ως",
        "東京ward": "東京Ward",
        None: "",
    }
    assert evaluate_expressions(
        spark, cases, "string", text.normalize_name("value")
    ) == list(cases.values())


@PROPERTY_TEST_SETTINGS
@given(
    st.lists(
        st.text("abéßяǆ' -3中") | st.text("ABÉЯ' -3中") | st.text("aBǅ "), min_size=40
    )
)
def test_normalize_name_matches_python_casing(spark, names):
    normalized = [" ".join(name.split()) for name in names]
    recase_flags = [
        name.islower() or (name.isupper() and len(name) > 3) for name in normalized
    ]
    expected = [
        name.title() if recase else name
        for name, recase in zip(normalized, recase_flags)
    ]
    assert (
        evaluate_expressions(spark, names, "string", text.normalize_name("value"))
        == expected
    )


def test_labels_ignore_case_and_whitespace_but_do_not_match_synonyms(spark):
    raw_labels = [" credit  CARD ", "Wallet", "cash", "", None]
    actual = evaluate_expressions(
        spark,
        raw_labels,
        "string",
        text.canonical_label("value", PAYMENT_METHODS),
        text.label_key("value", PAYMENT_METHODS),
    )
    assert actual == [("Credit Card", 1), ("Wallet", 2), *[(None, None)] * 3]
    status = text.canonical_label("value", SHIPMENT_STATUSES)
    assert evaluate_expressions(
        spark, ["in transit", "in_transit"], "string", status
    ) == [None, "In_Transit"]


@pytest.mark.parametrize(
    "cases",
    [
        {
            "2.665": "2.66",
            "2.675": "2.68",
            "-2.665": "-2.66",
            "2.6650001": "2.67",
            "-.004": "0",
        },
        {
            "2.665" + "0" * 60 + "1": "2.67",
            "2.674" + "9" * 60: "2.67",
            "0" * 60 + "1.5": "1.50",
        },
        {
            "0e99": "0",
            "1e-999999999999": "0",
            "1e999999999999": None,
            "\xa026650E-4\n": "2.66",
        },
        {
            "9999999999.994": "9999999999.99",
            "9999999999.995": None,
            "1" + "0" * 50 + "e-50": "1",
        },
        dict.fromkeys(
            [None, "", ".", "NaN", "Infinity", "12,50", "$1", "1 0", "١", "1e", "1d"]
        ),
    ],
    ids=["ties", "long", "exponents", "limits", "junk"],
)
def test_parse_money(spark, cases):
    expected = [amount and Decimal(amount) for amount in cases.values()]
    assert (
        evaluate_expressions(spark, cases, "string", money.parse_money("value"))
        == expected
    )


NUMERIC_STRINGS = st.from_regex(
    re.compile(r"[+-]?[0-9]{1,11}(\.[0-9]{0,2}(5|49*|50*)[019]{0,30})?(e-?[0-9])?"),
    fullmatch=True,
)


@PROPERTY_TEST_SETTINGS
@given(st.lists(NUMERIC_STRINGS, min_size=30))
def test_parse_money_avoids_double_rounding(spark, raw_amounts):
    amount = money.parse_money("value")
    results = evaluate_expressions(
        spark, raw_amounts, "string", amount, money.was_rounded("value", amount)
    )
    for exact, result in zip(map(Fraction, raw_amounts), results):
        rounded = round(exact, 2)
        assert result == (
            (rounded, rounded != exact) if abs(rounded) < 10**10 else (None, None)
        )


CENTS = st.integers(-20, 20) | st.integers(1 - 10**12, 10**12 - 1)


@PROPERTY_TEST_SETTINGS
@given(st.lists(st.tuples(CENTS, CENTS, CENTS), min_size=60))
def test_proportional_share_is_exact(spark, triples):
    triples = [
        *triples,
        (1, 500001, 1000001),
        (10**12 - 1, 10**12 - 1, 2 * (10**12 - 1)),
    ]
    share = money.proportional_share("value[0]", "value[1]", "value[2]")
    exact = [round(Fraction(a * b, c)) if c else None for a, b, c in triples]
    expected = [cents if abs(cents or 0) <= 10**18 else None for cents in exact]
    assert (
        evaluate_expressions(spark, map(list, triples), "array<bigint>", share)
        == expected
    )


def test_date_keys_round_trip(spark):
    timestamps = [datetime(2026, 9, 30, 23, 59, 59), datetime(1970, 1, 1), None]
    keys = evaluate_expressions(
        spark, timestamps, "timestamp_ntz", dates.date_key("value")
    )
    assert keys == [20260930, 19700101, None]
    days = evaluate_expressions(spark, keys, "int", dates.date_of_key("value"))
    assert days == [date(2026, 9, 30), date(1970, 1, 1), None]


def test_durations_ignore_session_timezone_dst(spark):
    dst_intervals = [[datetime(2026, 3, 8, 1), datetime(2026, 3, 8, 4, 0, 59, 999999)]]
    durations = [
        fn("value[0]", "value[1]") for fn in (dates.whole_minutes, dates.whole_seconds)
    ]
    assert evaluate_expressions(
        spark, dst_intervals, "array<timestamp_ntz>", *durations
    ) == [(180, 10859)]


def test_fingerprint_distinguishes_rows_with_colliding_checksums(spark):
    rows = [["a", None], [None, "a"], ["a", ""], ["", "a"]]
    fields = ("value[0]", "value[1]")
    checksums = evaluate_expressions(
        spark, rows, "array<string>", digests.row_checksum(*fields)
    )
    fingerprints = evaluate_expressions(
        spark, rows, "array<string>", digests.row_fingerprint(*fields)
    )
    assert checksums[0] == checksums[1]
    assert len(set(fingerprints)) == len(rows)


def test_digest_ignores_partitioning_and_does_not_overflow(spark):
    df = spark.range(1000).select(F.lit(2**63 - 1).alias("hash"))
    actual = {
        df.repartition(n).agg(digests.table_digest("hash")).first()[0] for n in (1, 7)
    }
    assert actual == {f"1000:{1000 * (2**63 - 1)}"}
