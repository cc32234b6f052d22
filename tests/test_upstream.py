"""Live fetches through a transport: pace, progress, restarts and what they land."""

import json
import os

import pytest

from almanac.functions import bodies
from almanac.operators import prompts, responses


class Service:
    """Made up for the tests: knows the ids that start with K, each with ten
    observations, notes every call in a folder, and may turn away or fail calls."""

    def __init__(self, notes, value="1.5", turned_away=(), broken=()):
        self.notes, self.value, self.turned_away, self.broken = notes, value, turned_away, broken

    def __call__(self):
        return self

    def _note(self, name):
        with open(os.path.join(self.notes, "calls"), "a", encoding="utf-8") as f:
            f.write(name + "\n")

    def series(self, series_id, attempt):
        self._note(f"series {series_id} {attempt}")
        if series_id in self.turned_away and attempt < 3:
            return 429, "slow down", "429 for https://host/x?api_key=made-up"
        return 200, json.dumps({"seriess": [{"id": series_id}] if series_id[0] == "K" else []}), None

    def observations(self, series_id, limit, sort_order, offset, attempt):
        self._note(f"observations {series_id} {offset} {attempt}")
        if (series_id, offset) in self.broken:
            raise RuntimeError("connection lost")
        days = [{"date": f"2026-01-{d:02d}", "value": self.value} for d in range(1, 11)]
        return 200, json.dumps({"observations": days[offset:offset + limit]}), None


def calls(folder):
    path = os.path.join(folder, "calls")
    if not os.path.exists(path):
        return []
    with open(path, encoding="utf-8") as f:
        return sorted(f.read().split("\n")[:-1])


def ids_of(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "series_id string")


# made up for the test: metadata bodies and what they are
BODIES = [('{"seriess":[{"id":"A"}]}', "ok"), ('{"seriess":[{"id":"A"}]} junk', "bad_payload"), ('{"seriess":["x"]}', "ok"),
          ("{}", "not_found"), ('{"seriess":5}', "not_found"), ("null", "bad_payload"), ("[]", "bad_payload"),
          ('{"seriess":[]}]}', "bad_payload"), ('{"seriess":[]},{"a":1}', "bad_payload"), ("", "bad_payload"),
          ("{'seriess':[]}", "bad_payload"), ('{"seriess":[', "bad_payload"), (None, "bad_payload")]


def test_bodies_with_text_after_the_object_are_bad(spark):
    schema = "response_id int, body string, series_id string, http_status int"
    rows = spark.createDataFrame([(i, b, "Q", 200) for i, (b, _) in enumerate(BODIES)], schema)
    got = bodies.classified_meta(rows).orderBy("response_id").collect()
    assert [r.status for r in got] == [s for _, s in BODIES]
    swapped = [(i, b and b.replace("seriess", "observations"), "Q", 200) for i, (b, _) in enumerate(BODIES)]
    got = bodies.classified_obs(spark.createDataFrame(swapped, schema)).orderBy("response_id").collect()
    assert [r.response_id for r in got if r.status == "ok"] == [0, 2]


def test_posted_texts_with_more_than_an_object_are_invalid(spark):
    texts = {'{"a":1}': "generic", '{"a":1}] junk': "invalid", '{"a":1}]': "invalid", '{"a":1},{"b":2}': "invalid",
             '{"series_info":1,"observations":null}': "series", '{"a":1} x': "invalid", "[]": "invalid"}
    posted = spark.createDataFrame(list(enumerate(texts)), "summary_id int, data string")
    got = {r.summary_id: r.route for r in prompts.route_documents(posted).collect()}
    assert got == dict(enumerate(texts.values()))


def test_elements_that_are_not_objects_keep_their_list(spark):
    # made up for the test: lists of mixed elements, and text after the object
    texts = ['{"observations":["x",{"date":"2026-01-01","value":"3"},7]}', '{"observations":["x"]} y', '{"observations":5}']
    obs = spark.createDataFrame([(i, "A", 200, b, None) for i, b in enumerate(texts)],
                                "response_id long, series_id string, http_status int, body string, error string")
    obs = obs.selectExpr("*", "timestamp_ntz'2026-02-01' AS fetched_at", "timestamp_ntz'2026-02-01' AS landed_at")
    rows = responses.clean_observations(obs).orderBy("pos").collect()
    assert [(r.response_id, r.pos, r.date, r.value) for r in rows] == [(0, 0, "", None), (0, 1, "2026-01-01", 3.0), (0, 2, "", None)]
