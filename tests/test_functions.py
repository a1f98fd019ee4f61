"""Column functions on literal rows: number reading, years, rounding, score maps, labels."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bioevidence.functions import (
    default_if_blank,
    default_if_null,
    entries_to_map,
    first_label,
    lenient_number,
    lenient_year,
    plain_decimal,
    round_exact,
    score_of,
    strict_number,
)
from bioevidence.operators.activities import potency_tier
from bioevidence.operators.associations import category
from bioevidence.schemas import CATEGORY_CLINICAL, CATEGORY_GENETIC, CATEGORY_INVESTIGATION, CATEGORY_LITERATURE


def _one_column(spark, values, dtype=T.StringType()):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype)]))


LENIENT = [
    (">100", 100.0), ("-5", 5.0), ("1e-05", 105.0), ("1,5", 15.0), ("5.", 5.0), (".5", 0.5),
    (">197.7", 197.7), ("7e+03", 703.0), ("15,6", 156.0), (" 845.9 ", 845.9), ("0", 0.0),
    ("1.2.3", None), ("n/a", None), (".", None), ("", None), (None, None),
]


@pytest.mark.parametrize("text,expected", LENIENT)
def test_lenient_number(spark, text, expected):
    got = _one_column(spark, [text]).select(lenient_number("v")).first()[0]
    assert got == expected


STRICT = [
    ("7e+03", 7000.0), (" 845.9 ", 845.9), ("-5", -5.0), ("+2.5", 2.5), (".5", 0.5), ("1.5E-2", 0.015),
    (">197.7", None), ("15,6", None), ("n/a", None), ("", None), ("NaN", None), ("Infinity", None),
    ("1.2.3", None), (None, None),
]


@pytest.mark.parametrize("text,expected", STRICT)
def test_strict_number(spark, text, expected):
    got = _one_column(spark, [text]).select(strict_number("v")).first()[0]
    assert got == expected


YEARS = [
    ("2013", 2013), ("2013.0", 2013), ("2013.7", 2013), (" 2013 ", 2013), ("+2013", 2013),
    ("2e3", 0), ("abc", 0), ("n.d.", 0), ("", 0), ("99999999999", 0), (None, 0),
]


@pytest.mark.parametrize("text,expected", YEARS)
def test_lenient_year(spark, text, expected):
    got = _one_column(spark, [text]).select(lenient_year("v")).first()[0]
    assert got == expected


def test_plain_decimal(spark):
    got = [r[0] for r in _one_column(spark, ["0.32", " 1.5 ", "-2", "1e3", "", None, "x"]).select(plain_decimal("v")).collect()]
    assert got == [0.32, 1.5, -2.0, None, None, None, None]


def test_round_exact_known_ties(spark):
    df = _one_column(spark, [0.0625, 0.0005, 0.125, 0.3004, 2.675, None], T.DoubleType())
    got = [r[0] for r in df.select(round_exact("v", 3)).collect()]
    assert got == [round(0.0625, 3), round(0.0005, 3), round(0.125, 3), round(0.3004, 3), round(2.675, 3), None]
    assert got[:2] == [0.062, 0.001]


@pytest.mark.parametrize("places", [3, 4])
def test_round_exact_matches_python(spark, places):
    rng = random.Random(11)
    values = [rng.random() for _ in range(3000)]
    values += [k / 10 ** (places + 1) + 5 / 10 ** (places + 2) for k in range(0, 2000)]
    values += [k / 2**12 for k in range(0, 4096)]
    df = _one_column(spark, values, T.DoubleType())
    got = [r[0] for r in df.select(round_exact("v", places)).collect()]
    assert got == [round(v, places) for v in values]


def test_entries_to_map_last_duplicate_wins(spark):
    schema = "e array<struct<id:string,score:double>>"
    rows = [
        ([("a", 0.1), ("b", 0.2), ("a", 0.3)],),
        ([],),
        (None,),
        ([(None, 0.5), ("c", 0.4)],),
    ]
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(entries_to_map("e")).collect()]
    assert got == [{"a": 0.3, "b": 0.2}, {}, {}, {"c": 0.4}]
    looked = [r[0] for r in df.select(score_of(entries_to_map("e"), "a")).collect()]
    assert looked == [0.3, 0.0, 0.0, 0.0]


def test_text_defaults(spark):
    df = _one_column(spark, [None, "", "Completed", " "])
    got = [tuple(r) for r in df.select(default_if_null("v", "Sin nombre"), default_if_blank("v")).collect()]
    assert got == [("Sin nombre", "Unknown"), ("", "Unknown"), ("Completed", "Completed"), (" ", " ")]


def test_first_label(spark):
    df = spark.createDataFrame([(["enzyme", "kinase"],), ([],), (None,)], "v array<string>")
    got = [r[0] for r in df.select(first_label("v")).collect()]
    assert got == ["enzyme", "Unknown", "Unknown"]


def test_potency_tiers(spark):
    df = _one_column(spark, [7.0, 6.99, 5.0, 4.99, None], T.DoubleType())
    got = [r[0] for r in df.select(potency_tier("v")).collect()]
    assert got == ["Muy Alta", "Media", "Media", "Baja", "Baja"]


def test_category_rules_on_rounded_scores(spark):
    rows = [(0.301, 0.9, 0.9), (0.099, 0.401, 0.9), (0.1, 0.9, 0.401), (0.3, 0.4, 0.4), (0.3004, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "g double, c double, l double").select(
        round_exact("g", 3).alias("genetic_score"),
        round_exact("c", 3).alias("clinical_score"),
        round_exact("l", 3).alias("literature_score"),
    )
    got = [r[0] for r in df.select(category()).collect()]
    assert got == [CATEGORY_GENETIC, CATEGORY_CLINICAL, CATEGORY_LITERATURE, CATEGORY_INVESTIGATION, CATEGORY_INVESTIGATION]


def test_functions_behave_the_same_with_ansi_on_and_off(spark):
    df = _one_column(spark, ["1.2.3", "n/a", "2013.0", "99999999999", ""])
    exprs = [lenient_number("v"), strict_number("v"), lenient_year("v")]
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results.append([tuple(r) for r in df.select(*exprs).collect()])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_round_exact_rejects_bad_places():
    with pytest.raises(ValueError):
        round_exact(F.lit(1.0), 16)


def test_score_map_text_round_trip_and_single_quotes(spark):
    from bioevidence.functions import score_map_from_text

    df = spark.createDataFrame([({"literature": 0.25, "known_drug": 1.0},)], "m map<string,double>")
    back = df.select(score_map_from_text(F.to_json("m"))).first()[0]
    assert back == {"literature": 0.25, "known_drug": 1.0}
    texts = _one_column(spark, ["{'literature': 0.5, 'animal_model': 0.1}", "{'a': None}", "not a map"])
    got = [r[0] for r in texts.select(score_map_from_text("v")).collect()]
    assert got[0] == {"literature": 0.5, "animal_model": 0.1}
    assert got[1] is None and got[2] is None
