"""Audits of a small landing zone, with results worked out by hand."""

import datetime

import pytest

from pricepaths.operators import history as hist
from test_edge_warehouse import QUOTE_SCHEMA

A, B = "file:///in/a/", "file:///in/b/"
T0, T1 = datetime.datetime(2024, 1, 4, 18), datetime.datetime(2024, 1, 5, 18)
D1, D2, D3 = (datetime.date(2024, 1, d) for d in (1, 2, 3))


def _line(path, load, number, day, close):
    return (path, number, day, 1.0, 2.0, 0.5, close, 100, None if day else "no price", load)


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        _line(A + "daily_AAA.csv", T0, 1, D3, 10.0),
        _line(A + "daily_AAA.csv", T0, 2, D2, 9.0),
        _line(A + "daily_AAA.csv", T0, 3, D1, 0.0),
        # The second load revises one close, loses another and repeats a line.
        _line(A + "daily_AAA.csv", T1, 1, D3, 11.0),
        _line(A + "daily_AAA.csv", T1, 1, D3, 11.0),
        _line(A + "daily_AAA.csv", T1, 2, D2, None),
        _line(A + "daily_AAA.csv", T1, 3, None, None),
        _line(B + "daily_aaa.csv", T0, 1, D3, 12.0),
        _line(B + "daily_aaa.csv", T0, 2, D1, 0.0),
        _line(B + "daily_BBB.csv", T0, 1, None, None),
    ]
    return spark.createDataFrame(rows, QUOTE_SCHEMA)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(map(str, r[:3])))


def test_history_quality(lines):
    assert _rows(hist.history_quality(lines)) == [
        (A, "AAA", 7, 2, 1, 3, 3, 2, 1, 1, D1, D3),
        (B, "AAA", 2, 1, 0, 2, 0, 0, 0, 1, D1, D3),
        (B, "BBB", 1, 1, 1, 0, 0, 0, 0, 0, None, None),
    ]


def test_load_revisions(lines):
    assert _rows(hist.load_revisions(lines)) == [
        (A, "AAA", D2, 9.0, None, T0, T1, 2),
        (A, "AAA", D3, 10.0, 11.0, T0, T1, 2),
    ]


def test_cross_folder_conflicts(lines):
    assert _rows(hist.cross_folder_conflicts(hist.load_price_history(lines))) == [("AAA", D3, 2, 11.0, 12.0)]


def test_symbol_coverage(spark, lines):
    listings = spark.createDataFrame([("aaa ", "Alpha"), ("EEE", "Echo")], "symbol string, name string")
    assert _rows(hist.symbol_coverage(listings, hist.load_price_history(lines))) == [
        ("AAA", True, "Alpha", 2, D1, D3),
        ("EEE", True, "Echo", 0, None, None),
    ]


def test_symbol_last_close_prefers_the_latest_load(lines):
    assert _rows(hist.symbol_last_close(hist.load_price_history(lines))) == [("AAA", D3, 11.0, A)]
