"""Lines with day-first dates, good and deliberately damaged for the test."""

import datetime as dt
from decimal import Decimal

from starmart.sources.sale_text import load_sale_text

LINES = {"1;2;3;31/01/2016;9.50": (1, 2, 3, dt.datetime(2016, 1, 31), Decimal("9.50"), None),
         "2;2;;05/04/2016;-9.50": (2, 2, None, dt.datetime(2016, 4, 5), Decimal("-9.50"), None),
         "3;2;3;01/31/2016;9.50": "date", "4;2;3;30/02/2016;9.50": "date", "5;2;3;;9.50": "date", "6;2;3;1/2/2016 ;9.50": "date",
         "7;2;3;31/01/2016;9,50": "number", "8;2;3;01/31/2016;": "number", "x;2;3;31/01/2016;9.50": "number",
         "9;2;3;31/01/2016;123456789.50": "number", "10;2;3;31/01/2016": "fields", "11;2;3;31/01/2016;9,5;": "fields", "": "fields"}


def test_good_and_damaged_lines(spark, scratch):
    spark.createDataFrame([(line,) for line in LINES], "line string").write.text(f"{scratch}/text")
    rows = {r.line: tuple(r)[1:] for r in load_sale_text(spark, f"{scratch}/text", scratch).collect()}
    assert rows == {line: (None,) * 5 + (found,) if isinstance(found, str) else found for line, found in LINES.items()}
    assert spark.read.parquet(f"{scratch}/sales").count() == 2
    assert {r.line: r.rule for r in spark.read.parquet(f"{scratch}/quarantine").collect()} == {
        line: found for line, found in LINES.items() if isinstance(found, str)}
