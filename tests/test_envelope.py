import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from queuestream.functions.envelope import (
    ENVELOPE_FIELDS, ENVELOPE_SCHEMA, decode, encode, flatten, normalize_customer, snake_case,
)
from queuestream.functions.times import parse_instant

# Bodies made up for the test: valid, unusual and deliberately malformed JSON.
CASES = [
    ('{"id":"a","Transaction":{"BaseAmount":1}}', "a", 1, False),
    ('{"id":"a"}', "a", None, False),
    ("{}", None, None, False),
    ('{"id":"a","x":1}', "a", None, False),
    ('{"id":"a","transaction":{"BaseAmount":1}}', "a", None, False),
    ('{"id":7}', "7", None, False),
    ('{"id":"a\\\\_b"}', "a\\_b", None, False),
    ("{'id':'a'}", "a", None, False),
    ('{"id":"a"} tail', "a", None, False),
    ('{"id":"a","Transaction":{"BaseAmount":1.5}}', "a", None, True),
    ('{"id":"a","Transaction":{"BaseAmount":"12"}}', "a", None, True),
    ('{"id":"a","Transaction":{"BaseAmount":2147483648}}', "a", None, True),
    ('{"id":"a","Transaction":"x"}', "a", None, True),
    ('{"id":"a\\_b"}', None, None, True),
    ('{"id":"a","Transaction":', None, None, True),
    ('[{"id":"a"}]', None, None, True),
    ("junk", None, None, True),
    ("", None, None, True),
    ("   ", None, None, True),
    (None, None, None, True),
]


def test_decode_cases(spark):
    df = spark.createDataFrame([(i, b) for i, (b, *_rest) in enumerate(CASES)], "seq long, body string")
    got = {r["seq"]: r for r in decode(df).collect()}
    for i, (body, want_id, want_amount, want_corrupt) in enumerate(CASES):
        row = got[i]
        assert row["is_corrupt"] is want_corrupt, body
        if not want_corrupt:
            assert row["id"] == want_id, body
            amount = row["Transaction"]["BaseAmount"] if row["Transaction"] is not None else None
            assert amount == want_amount, body


def test_decode_keeps_every_row_and_repeats(spark):
    df = spark.createDataFrame([(1, '{"id":"x"}'), (2, '{"id":"x"}'), (3, "junk")], "seq long, body string")
    out = decode(df)
    assert out.count() == 3
    assert out.where("id = 'x'").count() == 2


def test_flatten_names_and_nulls(spark):
    df = spark.createDataFrame([(1, '{"id":"a","Transaction":{"BaseAmount":3,"CustomerAmount":4,"Date":"d"}}'), (2, '{"id":"b"}')],
                               "seq long, body string")
    flat = flatten(decode(df, keep=["seq"]))
    assert flat.columns[-4:] == ["transaction_base_amount", "transaction_customer_amount", "transaction_date", "is_corrupt"]
    rows = {r["seq"]: r for r in flat.collect()}
    assert (rows[1]["transaction_base_amount"], rows[1]["transaction_customer_amount"]) == (3, 4)
    assert rows[2]["transaction_base_amount"] is None and rows[2]["transaction_date"] is None


def test_flatten_rejects_name_collision(spark):
    df = spark.createDataFrame([(1, (2,))], "transaction_base_amount long, Transaction struct<BaseAmount:int>")
    with pytest.raises(ValueError):
        flatten(df)


def test_snake_case():
    assert snake_case("CustomerAmount") == "customer_amount"
    assert snake_case("BaseAmount") == "base_amount"
    assert snake_case("customerid") == "customerid"


text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))
amount = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(*([text] * 11), st.one_of(st.none(), st.tuples(amount, amount, text))), min_size=1, max_size=5))
def test_encode_then_decode_round_trips(spark, rows):
    df = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    back = decode(encode(df, keep=[]), keep=[]).select(*ENVELOPE_FIELDS, "is_corrupt").collect()
    assert all(not r["is_corrupt"] for r in back)
    assert sorted(map(repr, (tuple(r[:12]) for r in back))) == sorted(map(repr, (tuple(r) for r in df.collect())))


def test_parse_instant(spark):
    cases = [
        ("2025-03-03T00:03:44.2059706Z", dt.datetime(2025, 3, 3, 0, 3, 44, 205970)),
        ("2025-03-03T00:03:44Z", dt.datetime(2025, 3, 3, 0, 3, 44)),
        ("2025-03-03T02:03:44.1+02:00", dt.datetime(2025, 3, 3, 0, 3, 44, 100000)),
        ("2025-03-03T00:03:44.123456789-01:30", dt.datetime(2025, 3, 3, 1, 33, 44, 123456)),
        (" 2025-03-03T00:03:44Z", None),
        ("2025-03-03T00:03:44", None),
        ("2025-03-03 00:03:44Z", None),
        ("2025-02-30T00:00:00Z", None),
        (None, None),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    got = {r["i"]: r["us"] for r in df.select("i", F.unix_micros(parse_instant(F.col("t"))).alias("us")).collect()}
    for i, (_, want) in enumerate(cases):
        want_us = None if want is None else int((want - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
        assert got[i] == want_us, cases[i]


def test_normalize_customer(spark):
    df = spark.createDataFrame([(" b001 ",), ("B001",), ("\tb001\n",), (None,), ("   ",)], "c string")
    got = [r[0] for r in df.select(normalize_customer(F.col("c"))).collect()]
    assert got == ["B001", "B001", "B001", None, ""]
