"""Which stored texts count as documents, and that each is parsed once."""

import json

import pytest
from pyspark.errors import PySparkException

from arenaflow.plans import match, quality, timeline

GOOD = {"metadata": {"matchId": "KR_1", "dataVersion": "2"}, "info": {"gameId": 1, "participants": [{"participantId": 1}]}}


def raw(spark, texts):
    rows = [(f"KR_{i}", text, 200) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "match_id string, raw_json string, status_code long").selectExpr("*", "timestamp'2026-07-01' ingested_at")


# made-up texts, each a slight corruption of a valid document
UNUSABLE = {
    "single quotes": json.dumps(GOOD).replace('"', "'"),
    "text after the end": json.dumps(GOOD) + " and more",
    "two documents": json.dumps(GOOD) + "," + json.dumps(GOOD),
    "not a number": json.dumps(GOOD).replace('"gameId": 1', '"gameId": NaN'),
    "numeric id": json.dumps(GOOD).replace('"KR_1"', "17"),
    "no id": json.dumps({"info": {}}),
    "cut off": json.dumps(GOOD)[:-4],
    "list": "[1]",
    "null": "null",
    "empty": "",
    "missing": None,
}


def test_unusable_documents_are_rejected_and_listed(spark):
    table = raw(spark, [*UNUSABLE.values(), json.dumps(GOOD)])
    assert [r.match_id for r in match.normalize_matches(table).collect()] == ["KR_1"]
    rejects = {r.key: r.reason for r in quality.bronze_parse_rejects({"match_details_raw": table}).collect()}
    reasons = [rejects.get(f"KR_{i}") for i in range(len(UNUSABLE) + 1)]
    no_key = {"numeric id", "no id", "list", "null"}
    assert reasons == ["no_key" if name in no_key else "invalid_json" for name in UNUSABLE] + [None]


def test_repeated_key_is_valid_json(spark):
    text = json.dumps(GOOD)[:-1] + ', "extra": 1, "extra": 2}'
    assert match.normalize_matches(raw(spark, [text])).count() == 1


def test_changed_shape_fails_instead_of_losing_the_document(spark):
    text = json.dumps({**GOOD, "info": {"participants": "none"}})
    with pytest.raises(PySparkException, match="no longer fits"):
        match.participant_core(raw(spark, [text])).collect()


def test_each_document_and_event_is_parsed_once(spark):
    plan = timeline.normalize_timeline_events(raw(spark, [json.dumps(GOOD)]))._jdf.queryExecution().optimizedPlan().toString()
    generate = [line for line in plan.split("\n") if "Generate explode(array(from_json" in line]
    assert len(generate) == 1
