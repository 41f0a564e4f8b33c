"""Values that lenient parsing, floating point or letter case could get wrong. Payloads are made up."""

from pyspark.sql import functions as F

from quarry.functions.money import half_even_quotient
from quarry.functions.numbers import coerce_int
from quarry.functions.text import normalize_title
from quarry.operators.users import classify_payloads

USER = '{"name":{"first":"A","last":"B"},"location":{"country":"C"},"login":{"username":"u","password":"p"},"email":"e"}'


def test_numbers_titles_and_cents(spark):
    years = spark.createDataFrame([("2019f",), ("0x1p3",), (" 2005 ",), ("2019.7",), ("-1",)], "y string")
    assert [r[0] for r in years.select(coerce_int("y")).collect()] == [0, 0, 2005, 2019, -1]
    titles = spark.createDataFrame([("ΟΔΟΣ",), ("οδοσ",), ("οδος",)], "t string")
    assert titles.select(normalize_title("t")).distinct().count() == 1
    sums = spark.createDataFrame([(9007199254740993 * 3, 3), (5, 2), (7, 2), (1, 0)], "n long, d long")
    found = [r[0] for r in sums.select(half_even_quotient(F.col("n"), F.col("d"))).collect()]
    assert found == [9007199254740993, 2, 4, None]


def test_only_whole_json_objects_are_accepted(spark):
    good = f'{{"results":[{USER},7]}}'
    bodies = [good, good + " x", good + "}", good + "]x", good.replace('"', "'"), "[1]", '{"results":[]}', good[:-5]]
    rows = [(i, 200, body) for i, body in enumerate(bodies)]
    table = spark.createDataFrame(rows, "fetch_id int, status_code int, payload string")
    found = {r.fetch_id: r.reason for r in classify_payloads(table).collect()}
    assert found == {0: None, **dict.fromkeys((1, 2, 3, 4, 5, 7), "unparseable"), 6: "no_results"}
