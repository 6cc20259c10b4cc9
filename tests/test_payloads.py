"""Payload classification on made-up responses covering each rule and its edges."""

import datetime as dt

from vigil.operators.payloads import INTEGER, classify_json, classify_orders

GOOD = ('{"order_id": 7, "item_id": 8, "quantity": 2, "unit_price": 3.5, "currency": "eur", '
        '"placed_at": "2026-11-04T18:36:34Z", "note": "caf\\u00e9 \\u2713"}')


def classes(spark, rows):
    # Made-up API responses: (response_id, status_code, body).
    df = spark.createDataFrame(rows, "response_id long, status_code int, body string")
    return {r["response_id"]: r for r in classify_orders(df).collect()}


def test_order_payload_rules(spark):
    rows = [
        (1, 200, GOOD),
        (2, 500, GOOD),
        (3, 200, None),
        (4, 200, ""),
        (5, 200, '{"order_id": 7, "item'),
        (6, 200, "[" + GOOD + "]"),
        (7, 200, "{}"),
        (8, 200, GOOD.replace('"unit_price": 3.5', '"unit_price": null')),
        (9, 200, GOOD.replace('"order_id": 7', '"order_id": "7"')),
        (10, 200, GOOD.replace('"quantity": 2', '"quantity": 2.0')),
        (11, 200, GOOD.replace('"unit_price": 3.5', '"unit_price": 3')),
        (12, 200, GOOD.replace("2026-11-04T18:36:34Z", "2026-11-04 18:36:34")),
        (13, 200, GOOD.replace("2026-11-04T18:36:34Z", "2026-13-04T18:36:34Z")),
        (14, 200, GOOD.replace("2026-11-04T18:36:34Z", "2026-11-04T18:36:34.250+00:00")),
        (15, 200, GOOD.replace('"currency": "eur"', '"currency": 978')),
        (16, 404, "<html><body>Not found</body></html>"),
        (17, 200, "<html><body>Bad gateway</body></html>"),
        (18, 200, GOOD + " trailing"),
        (19, 200, GOOD + GOOD),
        (20, 200, GOOD + "]"),
        (21, 200, GOOD + "}"),
        (22, 200, GOOD + "," + GOOD),
        (23, 200, " " + GOOD + "\n"),
        (24, 200, GOOD.replace("2026-11-04T18:36:34Z", "2026-11-04T18:36Z")),
        (25, 200, GOOD.replace("2026-11-04T18:36:34Z", "2026-11-04T18:36:34.123456789Z")),
    ]
    got = classes(spark, rows)
    want = {1: "ok", 2: "http_error", 3: "malformed", 4: "malformed", 5: "malformed", 6: "malformed",
            7: "missing_field", 8: "missing_field", 9: "wrong_type", 10: "wrong_type", 11: "ok",
            12: "wrong_type", 13: "wrong_type", 14: "ok", 15: "wrong_type", 16: "http_error",
            17: "malformed", 18: "malformed", 19: "malformed", 20: "malformed", 21: "malformed", 22: "malformed",
            23: "ok", 24: "ok", 25: "ok"}
    assert {k: r["class"] for k, r in got.items()} == want
    ok = got[1]
    assert (ok["order_id"], ok["item_id"], ok["quantity"], ok["unit_price"], ok["currency"]) == (7, 8, 2, 3.5, "eur")
    assert ok["placed_at"] == dt.datetime(2026, 11, 4, 18, 36, 34)
    assert got[14]["placed_at"] == dt.datetime(2026, 11, 4, 18, 36, 34, 250000)
    assert got[24]["placed_at"] == dt.datetime(2026, 11, 4, 18, 36)
    assert got[25]["placed_at"] == dt.datetime(2026, 11, 4, 18, 36, 34, 123456)
    assert got[11]["unit_price"] == 3.0
    for k in (2, 7, 9):
        assert got[k]["order_id"] is None


def test_single_integer_field(spark):
    df = spark.createDataFrame(
        [(1, '{"k": 69}'), (2, '{"k": null}'), (3, '{"j": 1}'), (4, '{"k": "69"}'), (5, "{"), (6, None),
         (7, '{"k": 1e3}'), (8, '{"k": -4, "other": [1]}')],
        "event_id long, props string")
    got = {r["event_id"]: (r["class"], r["k"]) for r in classify_json(df, "props", {"k": INTEGER}).collect()}
    assert got == {1: ("ok", 69), 2: ("missing_field", None), 3: ("missing_field", None),
                   4: ("wrong_type", None), 5: ("malformed", None), 6: ("malformed", None),
                   7: ("wrong_type", None), 8: ("ok", -4)}
