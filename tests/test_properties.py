"""Property tests: the CSV record splitter against Python's csv module, and the
warehouse rounding against Python's decimal arithmetic."""

import csv
import decimal
import io

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermart.functions.csvtext import csv_fields, field_count
from ordermart.functions.numbers import money_avg, money_sum, round_half_away

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\nçé1')), max_size=6)


def _write(fields) -> str:
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=100, deadline=None)
@example([["", "a"], ["", ""], ["", "", "b"], ['x"y', "b"]])
@given(st.lists(st.lists(FIELD, min_size=1, max_size=11), min_size=1, max_size=60))
def test_split_matches_the_csv_module(spark, records):
    texts = [_write(r) for r in records]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {
        r.i: (r.n, r.f)
        for r in df.select("i", field_count(F.col("text")).alias("n"), csv_fields(F.col("text")).alias("f")).collect()
    }
    for i, t in enumerate(texts):
        parsed = list(csv.reader(io.StringIO(t)))
        want = parsed[0] if parsed else []
        n, fields = got[i]
        assert n == len(want), (t, want)
        assert list(fields) == [None if f == "" else f for f in want], (t, want)


def _reference_round(x: float, places: int) -> float:
    fifteen = decimal.Decimal(f"{x:.15g}")
    q = decimal.Decimal(1).scaleb(-places)
    return float(fifteen.quantize(q, rounding=decimal.ROUND_HALF_UP))


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
            st.integers(-10**6, 10**6).map(lambda k: k / 8),
            st.integers(-10**5, 10**5).map(lambda k: k / 100 + 0.005),
        ),
        min_size=1,
        max_size=200,
    )
)
def test_rounding_goes_through_fifteen_digits(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = {r.i: (r.one, r.two) for r in df.select(
        "i", round_half_away(F.col("x"), 1).alias("one"), round_half_away(F.col("x"), 2).alias("two")
    ).collect()}
    for i, v in enumerate(values):
        assert got[i] == (_reference_round(v, 1), _reference_round(v, 2)), v


def test_rounding_keeps_null_and_nan(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (28.749999999999996,)], "x double")
    got = [r[0] for r in df.select(round_half_away(F.col("x"), 1)).collect()]
    assert got[0] is None and got[1] != got[1] and got[2] == 28.8


def test_text_after_a_quoted_part_belongs_to_the_field(spark):
    texts = [",a", ",", ",,b", '"x"y,b', '"a,""b"', ""]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(csv_fields(F.col("text"))).collect()]
    assert got == [[None, "a"], [None, None], [None, None, "b"], ["xy", "b"], ['a,"b'], []]


def test_money_sums_keep_every_amount(spark):
    groups = {
        "cents": [0.1] * 10,
        "tiny": [1e-7, 3e-7],
        "nan": [float("nan"), 10.0],
        "infinite": [float("inf"), 1.0],
        "huge": [1e33, 1.0],
        "below": [1e-20, 1e-20],
    }
    df = spark.createDataFrame([(g, x) for g, values in groups.items() for x in [*values, None]], "g string, x double")
    got = {r.g: (r.s, r.a) for r in df.groupBy("g").agg(money_sum("x").alias("s"), money_avg("x").alias("a")).collect()}
    for g, values in groups.items():
        want = 1.0 if g == "cents" else sum(values)
        assert got[g] == (want, want / len(values)) or (want != want and got[g][0] != got[g][0] and got[g][1] != got[g][1]), g


def test_large_values_are_rounded_to_fifteen_digits(spark):
    df = spark.createDataFrame([(1.2345678901234567e22,), (float("inf"),)], "x double")
    assert [r[0] for r in df.select(round_half_away(F.col("x"), 1)).collect()] == [1.23456789012346e22, float("inf")]
