"""Records, responses and files as they land: broken text, drifting fields and unknown columns."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import types as T

from bioevidence.plans import landing_jobs
from bioevidence.schemas import ASSOCIATION_PAGE
from bioevidence.sources.csv_types import read_texts
from bioevidence.sources.json_text import json_records, with_payload
from bioevidence.sources.responses import association_occurrences

RECORD = T.StructType().add("id", "long").add("name", "string").add("at", "timestamp_ntz")


def test_every_line_is_read_or_set_aside(spark):
    good = {
        '{"id": 1, "name": "a\\nb", "at": "2025-01-02T03:04:05.000006", "new": [1]}': (1, "a\nb", datetime(2025, 1, 2, 3, 4, 5, 6)),
        ' {"name": ""}\r': (None, "", None),
        "{}": (None, None, None),
    }
    # Cut off, two in one line, something behind it, a wrong type, no object, a bad time.
    bad = ['{"id": 1', '{"id": 1}{"id": 2}', '{"id": 1},{"id": 2}', '{"id": 1} x', '{"id": "x"}', "5", "", "null", "[]", '{"at": "soon"}']
    rows = json_records(spark.createDataFrame([(t,) for t in [*good, *bad]], "value string"), RECORD).collect()
    assert [tuple(r)[:3] for r in rows if not r.is_broken] == list(good.values())
    assert [r.broken_text for r in rows if r.is_broken] == bad
    assert all(tuple(r)[:3] == (None, None, None) for r in rows if r.is_broken)


def test_responses_may_drift(spark):
    def page(target, **more):
        rows = [{"score": "0.5", "target": target, "datatypeScores": [{"id": "literature", "score": "0.25", "x": {}}], **more}]
        return json.dumps({"data": {"disease": {"id": "D1", "associatedTargets": {"rows": rows, "took": 3}}}, "errors": []})

    payloads = [page({"id": "T1"}), page({"id": 7, "approvedSymbol": None}, score=1), page([]), "{", None, '{"data": null}', page({"id": "T2"})[:-1]]
    pages = spark.createDataFrame([(i, 0, p) for i, p in enumerate(payloads)], "response_id long, page_index int, payload string")
    typed = with_payload(pages.selectExpr("*", "timestamp_ntz'2025-01-01' as fetched_at"), ASSOCIATION_PAGE)
    assert [r.response_id for r in typed.where("broken_text is not null").collect()] == [3, 6]
    got = [(r.response_id, r.target_id, r.score, r.datatype_scores) for r in association_occurrences(typed).collect()]
    assert got == [(0, "T1", 0.5, {"literature": 0.25}), (1, "7", 1.0, {"literature": 0.25}), (2, None, 0.5, {"literature": 0.25})]


def test_types_hold_for_all_files(spark, tmp_path):
    files = {
        "a.csv": 'n,code,mixed,text,big,none\n1,0012,5," 5",9223372036854775807,\n-3,12,,"two\nlines",1,""\n',
        "b.csv": "mixed,code,n,exp\n7.25,3,0,7e+03\n",
        "deep/c.csv": "n,big\n4,9223372036854775808\n",
        "empty.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    found = {r.column_name: (r.column_type, r.n_values) for r in landing_jobs.load_unknown_csv(spark, f"file://{tmp_path}").collect()}
    assert found == {
        "n": ("bigint", 4), "code": ("string", 3), "mixed": ("double", 2), "text": ("string", 2), "big": ("double", 3), "none": ("string", 0),
        "exp": ("double", 1),
    }
    assert {(r.n, r.text) for r in read_texts(spark, f"file://{tmp_path}").collect()} == {("1", " 5"), ("-3", "two\nlines"), ("0", None), ("4", None)}


def test_no_files_have_no_types(spark, tmp_path):
    assert landing_jobs.load_unknown_csv(spark, f"file://{tmp_path}").collect() == []
