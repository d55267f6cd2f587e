"""Decoding of odd messages and stored lists, all made up for the test."""

import pytest
from pyspark.sql import functions as F

from ratewise.functions import json as js

MESSAGES = [
    ('{"UserId":7.10,"ProductId":1e5,"Score":4,"Time":5}', ("7.10", 4.0, 5, "1e5")),
    ('{"UserId":7,"ProductId":true,"Score":"4","Time":"5"}', ("7", None, None, "true")),
    (' {"UserId":{"a":1},"UserId":"last","Time":5} ', ("last", None, 5, None)),
    ('{"UserId":"7.10","a":"x\\"",":5":1,"ProductId":-1.0}', ("7.10", None, None, "-1.0")),
    ('{"UserId":"Infinity","Score":3.5}', ("Infinity", 3.5, None, None)),
    ('{"a":"' + "x\\n" * 20_000 + '","UserId":1.50}', ("1.50", None, None, None)),
]
NOT_OBJECTS = [
    "{'UserId':'u'}", '{"UserId":"u"} x', '{"UserId":"u"}] x', '{"UserId":"u"},{"a":1}', '{"UserId":"u"', '{"UserId":"u","Score":Infinity}',
    '{"UserId":"u","Score":-INF}', '[{"UserId":"u"}]', "5", "", None,
]


def test_messages(spark):
    rows = [*MESSAGES, *((text, (None,) * 4) for text in NOT_OBJECTS)]
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "i int, text string")
    got = {r.i: tuple(r.e) for r in df.select("i", js.decode_event(F.col("text")).alias("e")).collect()}
    assert got == {i: fields for i, (_, fields) in enumerate(rows)}


def test_bare_nan_is_a_score(spark):
    df = spark.createDataFrame([('{"UserId":"u","Score":NaN}',), ('{"UserId":"u","Score":"NaN"}',)], "text string")
    bare, quoted = (r.e.Score for r in df.select(js.decode_event(F.col("text")).alias("e")).collect())
    assert bare != bare and quoted is None


@pytest.mark.parametrize("text, shape, entries", [
    ('[{"item_index":1,"item_index":2,"rating":1.5}]', "list", [(2, 1.5, None, None)]),
    ('[{"ProductId":"P","Score":2,"Score":"x"}, {}]', "list", [(None, None, "P", None), (None,) * 4]),
    ('[{"a":1,"a":2}, 5]', "list", [(None,) * 4] * 2),
    ("[]", "empty", []), ('{"a":1,"a":2}', "not_list", None), ("null", "not_list", None),
    ("[1] x", "invalid_json", None), ('[{"item_index":1}', "invalid_json", None), ('[{"rating":NaN}]', "invalid_json", None),
])
def test_stored_lists(spark, text, shape, entries):
    text = F.lit(text)
    found = F.transform(js.variant_entries(js.payload_variant(text)), js.entry_struct)
    row = spark.range(1).repartition(1).select(js.payload_class(text).alias("shape"), found.alias("entries")).first()
    assert (row.shape, row.entries and [tuple(e) for e in row.entries]) == (shape, entries)
