"""Hand-worked feeds: decoding, windows, state and framing, in the default
and the as-coded mode."""

import json

import pytest
from pyspark.sql import functions as F

import golden
from conftest import rows_of
from fleetstream.functions.json_text import is_json
from fleetstream.operators import decode, framing, health, state, windows


def _windows(counts):
    out = {}
    for r in counts.collect():
        k = (golden.secs(r.window_start), golden.secs(r.window_end))
        out.setdefault(k, {})[golden.CODE.get(r["_id"])] = r["count"]
    return out


def test_decode_default_and_as_coded(spark):
    m = golden.messages(spark)
    ev = decode.vehicle_events(m)
    assert ev.count() == 8
    assert ev.where("event = 'remove'").count() == 1
    tomb = ev.where("event = 'remove'").first()
    assert tomb["_id"] == "B" and tomb["type"] == "vehicle" and list(tomb["coordinates"]) == [None, None]
    assert decode.vehicle_events_compat(m).count() == 10


def test_window_counts_default(spark):
    w = _windows(windows.status_window_counts(decode.vehicle_events(golden.messages(spark))))
    assert w[(-15, 15)] == {"I": 1, "S": 1, "T": 2}
    assert w[(0, 30)] == {"I": 1, "S": 2, "T": 2}
    assert w[(15, 45)] == {"S": 2}
    assert w[(30, 60)] == {"S": 1, "T": 1}
    assert w[(45, 75)] == {"T": 1}


def test_window_counts_as_coded(spark):
    w = _windows(windows.window_counts(decode.vehicle_events_compat(golden.messages(spark))))
    assert w[(-15, 15)] == {"I": 1, "S": 1, "T": 3}
    assert w[(0, 30)] == {"I": 1, "S": 3, "T": 3}
    assert w[(15, 45)] == {"S": 4}
    assert w[(30, 60)] == {"S": 2, "T": 1}
    assert w[(45, 75)] == {"T": 1}


@pytest.mark.parametrize("as_of,expected", [(15, None), (30, (-15, 15)), (31, (0, 30)),
                                            (46, (15, 45)), (600, (45, 75))])
def test_latest_window_by_as_of(spark, as_of, expected):
    counts = windows.status_window_counts(decode.vehicle_events(golden.messages(spark)))
    got = _windows(windows.latest_window_counts(counts, golden.at(as_of)))
    assert (list(got) or [None])[0] == expected
    latest = windows.latest_window(counts, golden.at(as_of)).collect()
    assert len(latest) == 1
    if expected is None:
        assert latest[0].window_start is None


def test_state_default_and_as_coded(spark):
    m = golden.messages(spark)
    live = state.live_vehicles(state.latest_vehicles(decode.decode_reports(m)))
    assert {(r["_id"], golden.CODE[r.current_status], r.offset) for r in live.collect()} == \
        {("A", "T", 7), ("C", "I", 0)}
    coded = decode.vehicle_events_compat(m)
    last = state.latest_vehicles(coded.drop("copy"))
    assert {(r["_id"], golden.CODE[r.current_status], r.offset) for r in last.collect()} == \
        {("A", "T", 7), ("B", "S", 2), ("C", "I", 0)}
    z = state.zombie_vehicles(decode.decode_reports(m)).collect()
    assert [(r["_id"], r.last_status) for r in z] == [("B", "STOPPED_AT")]


def test_board_keeps_stale_status(spark):
    counts = windows.status_window_counts(decode.vehicle_events(golden.messages(spark)))
    ticks = spark.createDataFrame([(i + 1, golden.at(t)) for i, t in enumerate([16, 31, 46, 61])],
                                  "tick_id long, tick_at timestamp")
    board = windows.latest_status_stats(windows.stats_at_ticks(counts, ticks))
    got = {golden.CODE[r["_id"]]: (golden.secs(r.window_start), r["count"]) for r in board.collect()}
    assert got == {"S": (30, 1), "T": (30, 1), "I": (0, 1)}


def test_change_feed_one_message_per_batch(spark):
    feed = state.vehicle_change_feed(golden.empty_snapshot(spark), decode.vehicle_events(golden.messages(spark)))
    got = [(r.op, r["_id"]) for r in feed.orderBy("timestamp", "partition", "offset", "pos").collect()]
    assert got == [("insert", "A"), ("insert", "B"), ("insert", "C"), ("replace", "A"), ("replace", "B"),
                   ("delete", "B"), ("replace", "A"), ("replace", "A")]


def test_framing_golden_lines(spark):
    lines = golden.lines(spark)
    env = {r.line_no: r for r in framing.feed_envelopes(framing.feed_carry_event(lines)).collect()}
    assert sorted(env) == [3, 7, 8]
    assert json.loads(env[3].value) == {"event": "reset", "data": [{"id": "A"}]}
    assert json.loads(env[8].value) == {"event": "update", "data": {"id": "é"}}
    rej = {r.line_no: r.reason for r in framing.feed_rejects(lines).collect()}
    assert rej == {1: "no_event", 5: "not_data", 9: "bad_json"}
    vol = {r.line_no: r.total_chars for r in framing.feed_running_volume(lines).collect()}
    assert vol == {1: 16, 2: 28, 3: 46, 5: 58, 6: 71, 7: 87, 8: 103, 9: 113}
    keys = {r.line_no: r.key for r in framing.message_records(framing.feed_envelopes(
        framing.feed_carry_event(lines))).collect()}
    assert bytes(keys[3]) == str(int(golden.at(3).timestamp())).encode()


def test_event_names_are_trimmed_and_kept_in_case(spark):
    # made-up capture lines for the test
    rows = [(1, "event:update"), (2, 'data: {"id":"A"}'), (3, "event: Update "), (4, 'data: {"id":"B"}')]
    env = framing.feed_envelopes(framing.feed_carry_event(golden.lines(spark, rows)))
    assert sorted((r.line_no, r.event) for r in env.collect()) == [(2, "update"), (4, "Update")]


def test_decoder_edge_cases(spark):
    # made-up dirty records for the test: quoted numbers, a lone object for a
    # snapshot, a non-object element, invalid UTF-8, a null value, a wrong-case name
    res = golden.resource
    quoted = res("Q", "S")
    quoted["attributes"]["speed"] = "3.5"
    quoted["attributes"]["latitude"] = "fast"
    feed = [
        (0, 0, golden.envelope("update", quoted)),
        (1, 1, golden.envelope("reset", {"id": "L", "type": "vehicle"})),
        (2, 2, b'{"event": "reset", "data": [{"id": "x"}, 7, {"id": "y"}]}'),
        (3, 3, b'{"event": "reset", "data": [null]}'),
        (4, 4, b"\xff\xfe{}"),
        (5, 5, None),
        (6, 6, b'{"event": "Update", "data": {}}'),
    ]
    ev = decode.vehicle_events(golden.messages(spark, feed))
    got = {(r.offset, r.pos): r for r in ev.collect()}
    assert set(got) == {(0, 0), (2, 0), (2, 2)}
    q = got[(0, 0)]
    assert q.speed is None and q.latitude is None and q.longitude == -71.06 and q.bearing == 90.0
    assert golden.secs(q.updated_at) == 28 * 3600 + 30 * 60
    assert got[(2, 2)]["_id"] == "y"
    text = decode.message_text(golden.messages(spark, feed)).where("offset = 4").first().value
    assert text == "��{}"
    compat = decode.vehicle_events_compat(golden.messages(spark, feed)).where("offset = 0").collect()
    assert sorted(r.copy for r in compat) == [0, 1]
    assert str(compat[0].updated_at) == "2024-01-01"


def test_wrong_json_types_give_null(spark):
    # made-up records for the test: members of the wrong JSON type
    res = golden.resource("A", "S")
    res["id"] = 123
    res["attributes"] |= {"current_status": 7, "speed": "NaN", "bearing": "Infinity", "updated_at": "10:15"}
    res["relationships"]["route"]["data"]["id"] = 39
    feed = [(0, 0, golden.envelope("update", res)), (1, 1, golden.envelope("remove", {"id": 5, "type": "vehicle"})),
            (2, 2, golden.envelope("reset", [res]))]
    for r in decode.vehicle_events(golden.messages(spark, feed)).where("event != 'remove'").collect():
        assert (r["_id"], r.current_status, r.speed, r.bearing, r.updated_at, r.route) == (None,) * 6
        assert (r.type, r.label, r.latitude, r.trip) == ("vehicle", "101", 42.35, "t1")
    env = decode.parse_envelope(golden.messages(spark, feed))
    assert decode.removal_tombstones(env).first()["_id"] is None
    assert decode.parse_update(env).first()["_id"] is None
    assert decode.explode_reset(env).first()["type"] == "vehicle"


#: made-up texts for the test, and whether each is one JSON value
JSON_TEXTS = {'{"a":1}': True, '{"a":1,"a":2}': True, '"x"': True, "7": True, "null": True, "[1, 2]": True,
              '{"a":1} x': False, '{"a":1},{}': False, "{}]": False, "{'a':1}": False, "NaN": False,
              '{"a":NaN}': False, '"x", "links": {}': False, "": False, "[1,]": False}


def test_only_whole_json_values_are_json(spark):
    texts = spark.createDataFrame([(t,) for t in [*JSON_TEXTS, None]], "text string")
    got = {r.text: r.ok for r in texts.select("text", is_json(F.col("text")).alias("ok")).collect()}
    assert got == JSON_TEXTS | {None: False}


def test_records_that_are_not_one_object_are_quarantined(spark):
    # made-up broken records for the test
    update = golden.envelope("update", golden.resource("A", "S"))
    feed = [(0, 0, update + b" x"), (1, 1, update.replace(b'"', b"'")), (2, 2, b"NaN"), (3, 3, b"[]"),
            (4, 4, b'{"event": 5, "data": {}}'), (5, 5, golden.envelope("reset", {"id": "L"}))]
    m = golden.messages(spark, feed)
    assert decode.vehicle_events(m).count() == 0
    q = {r.offset: r.reason for r in health.malformed_message_quarantine(m).collect()}
    assert q == dict.fromkeys(range(4), "bad_json") | {4: "no_event", 5: "empty_reset"}


def test_quarantine_reasons(spark):
    # made-up broken records for the test, one per reason
    feed = [
        (0, 0, None),
        (1, 1, b"\xff\xfe"),
        (2, 2, b"{bad"),
        (3, 3, b'{"data": {}}'),
        (4, 4, golden.envelope("add", golden.resource("D", "S"))),
        (5, 5, golden.envelope("reset", [])),
        (6, 6, golden.envelope("update", golden.resource("A", "S"))),
    ]
    m = golden.messages(spark, feed)
    q = {r.offset: (r.reason, r.event) for r in health.malformed_message_quarantine(m).collect()}
    assert q == {0: ("null_value", None), 1: ("bad_utf8", None), 2: ("bad_json", None),
                 3: ("no_event", None), 4: ("unknown_event", "add"), 5: ("empty_reset", None)}
    reported = {r.offset for r in decode.vehicle_events(m).collect()}
    assert reported.isdisjoint(q) and reported | set(q) == set(range(7))


def test_copies_count_once(spark):
    feed = golden.GOLDEN_FEED + golden.GOLDEN_FEED[:3]
    ev = decode.vehicle_events(golden.messages(spark, feed))
    assert ev.count() == 8
    assert rows_of(ev.collect()) == rows_of(decode.vehicle_events(golden.messages(spark)).collect())
    assert decode.decode_reports(golden.messages(spark, feed)).where(F.col("offset") == 0).count() == 6


def test_json_text_inside_a_string_is_no_object(spark):
    inner = json.dumps(golden.resource("A", "S"))
    feed = [(0, 0, golden.envelope("update", inner)), (1, 1, golden.envelope("reset", [inner, golden.resource("B", "S"), 7])),
            (2, 2, golden.envelope("reset", f"[{inner}]")), (3, 3, golden.envelope("update", {"id": 'x "data": "y"'}))]
    messages = golden.messages(spark, feed)
    assert sorted((r.offset, r.pos, r["_id"]) for r in decode.vehicle_events(messages).collect()) == [
        (0, 0, None), (1, 1, "B"), (3, 0, 'x "data": "y"')]
    envelopes = decode.parse_envelope(messages)
    data = {r.offset: r.data for r in envelopes.collect()}
    assert json.loads(data[0]) == inner and json.loads(data[2]) == f"[{inner}]"
    assert [(r.offset, r.pos) for r in decode.explode_reset(envelopes).collect()] == [(1, 1)]


def test_routed_events_and_copies(spark):
    twice = golden.messages(spark).unionByName(golden.messages(spark, golden.GOLDEN_FEED[1:3]))
    envelopes = decode.parse_envelope(twice)
    got = sorted((r.offset, r.event) for r in decode.route_events(envelopes, ["update", "remove"]).collect())
    assert got == [(1, "update"), (2, "update"), (4, "remove"), (5, "update")]
    assert decode.route_events(envelopes, []).count() == 0
    assert decode.message_text(twice).count() == len(golden.GOLDEN_FEED)
