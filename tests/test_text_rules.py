"""Text and JSON rules on hand-made values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlake.functions import json as J
from eventlake.functions import text as T
from eventlake.streaming import jobs

PAYLOADS = {  # made-up payloads, most of them damaged on purpose
    '{"a":1}': True, ' \n{"a":1}\n': True, '{"a":{"b":[1]}}': True, '{"a":1} {"b":2}': False, '{"a":1} x}': False,
    '{"a":1}] {}': False, '{"a":1}} {"b":1}': False, '{"a":1},{"b":2}': False, '{"a":1},"b":2': False,
    '[{"a":1}]': False, "1": False, "": False, '{"a":1': False,
}


def test_only_one_whole_object_is_accepted(spark):
    rows = spark.createDataFrame([(p,) for p in PAYLOADS], "t string")
    assert {r.t: r.ok for r in rows.select("t", J.parse_object("t").isNotNull().alias("ok")).collect()} == PAYLOADS


def test_numbers_end_with_their_text(spark):
    rows = spark.createDataFrame([("12",), ("12\r",), ("12\n",), ("-3",)], "t string")
    assert [r[0] for r in rows.select(T.integer_field("t")).collect()] == [12, None, None, -3]


def test_doubles_keep_their_digits(spark):
    texts = {2.0e-20: "0.00000000000000000002", -1.25e-5: "-0.0000125", 1.5e7: "15000000.0", 1.23456789e7: "12345678.9",
             35.0: "35.0", 1e22: "1" + "0" * 22 + ".0", 0.0: "0.0"}
    rows = spark.createDataFrame([(v,) for v in texts], "v double").select("v", T.double_text("v").alias("t")).collect()
    assert {r.v: r.t for r in rows} == texts


def test_decimals_are_rounded_once(spark):
    texts = {"0.0049999999999999999999": "0.00", "0.005": "0.01", "-1.995": "-2.00", " 7 ": "7.00", "1.5e1": "15.00",
             "12.": "12.00", "99999999.995": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", T.decimal_2("t").cast("string").alias("d"))
    assert {r.t: r.d for r in rows.collect()} == texts


def test_an_undrained_query_is_an_error():
    class Slow:
        def awaitTermination(self, timeout=None):
            return False

        def stop(self):
            self.stopped = True

    query = Slow()
    with pytest.raises(TimeoutError):
        jobs.run_to_end(query, 1)
    assert query.stopped
