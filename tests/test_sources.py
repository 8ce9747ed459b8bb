"""Daily CSV files in, quote lines out, including bad downloads."""

import datetime
import os


from pricepaths.operators import history as hist
from pricepaths.sources.landing import read_daily_files, read_prices


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_daily_files_round_trip_with_bad_lines(spark, scratch):
    folder = f"{scratch}/landing/"
    # Newest line first, a volume above 2**31, an N/A close and a repeated header.
    _write(folder, "daily_MSFT.csv",
           "timestamp,open,high,low,close,volume\n"
           "2019-11-20,150.3100,150.8400,148.4600,149.6200,23118304\n"
           "2019-11-19,150.8800,151.3300,150.2000,150.3900,3000000000\n"
           "2019-11-18,149.9200,150.3300,148.9800,N/A,21534000\n"
           "timestamp,open,high,low,close,volume\n")
    # A saved service error body instead of CSV (made up for the test).
    _write(folder, "daily_aapl.csv", '{\n    "Note": "call frequency exceeded"\n}\n')
    lines = read_daily_files(spark, folder)
    assert lines.count() == 6
    dated = read_prices(lines).collect()
    assert {r["symbol"] for r in dated} == {"MSFT"}
    by_date = {r["trade_date"]: r for r in dated}
    assert by_date[datetime.date(2019, 11, 19)]["volume"] == 3000000000
    assert by_date[datetime.date(2019, 11, 18)]["close"] is None
    assert by_date[datetime.date(2019, 11, 20)]["close"] == 149.62
    assert all(r["folder"].endswith("/landing/") for r in dated)
    bad = hist.quarantine_quote_lines(lines).collect()
    # The error body's first line is taken as its header, like any CSV header.
    assert sorted(r["reason"] for r in bad) == ["no_close", "no_date", "no_date", "no_date"]
    history = hist.load_price_history(lines)
    assert history.count() == 3


def test_float_reader_rounds_prices(spark, scratch):
    folder = f"{scratch}/f/"
    _write(folder, "daily_MSFT.csv", "timestamp,open,high,low,close,volume\n2019-11-20,1,1,1,149.62,5\n")
    row = read_daily_files(spark, folder, price_type="float").first()
    assert row["close"] == 149.6199951171875


def test_reading_only_some_symbols_matches_any_file_case(spark, scratch):
    folder = f"{scratch}/some/"
    header = "timestamp,open,high,low,close,volume\n"
    _write(folder, "daily_MSFT.csv", header + "2019-11-20,1,1,1,10.0,5\n")
    _write(folder, "daily_aapl.csv", header + "2019-11-20,1,1,1,20.0,5\n")
    _write(folder, "daily_IBM.csv", header + "2019-11-20,1,1,1,30.0,5\n")
    lines = read_daily_files(spark, folder, symbols=["msft", " AAPL"])
    assert sorted(r["symbol"] for r in read_prices(lines).collect()) == ["AAPL", "MSFT"]


def test_only_symbols_filters_a_typed_list(spark):
    from pricepaths.sources.landing import only_symbols

    df = spark.createDataFrame([("A",), ("B",), ("C",)], "symbol string")
    assert sorted(r["symbol"] for r in only_symbols(df, " a, c ,").collect()) == ["A", "C"]
