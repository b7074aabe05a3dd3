"""Person write requests on hand-made bodies (all made up for the tests)."""

from reelkeep.plans import requests as R

SCHEMA = "request_id long, route string, upsert string, body string"


def _reqs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_record_rules(spark):
    reqs = _reqs(spark, [
        (1, "/name_basics", None, '{"nconst": "n", "primaryName": "A"}'),
        (2, "/name_basics", None, '{"nconst": "nm1", "primaryName": " "}'),
        (3, "/name_basics", None, '{"nconst": "nm1", "primaryName": "A", "birthYear": 10000}'),
        (4, "/name_basics", None, '{"nconst": "nm1", "primaryName": "\\\\N"}'),
        (5, "/name_basics", None, '{"nconst": "nm1", "primaryName": "A", "birthYear": "1990", "deathYear": 1900}'),
        (6, "/name_basics", None, '{"nconst": 17, "primaryName": "A", "birthYear": "19x0"}'),
    ])
    got = {r["request_id"]: (r["valid"], r["reasons"]) for r in R.validate_records(reqs).collect()}
    assert got == {1: (False, ["nconst"]), 2: (False, ["primaryName"]), 3: (False, ["birthYear"]),
                   4: (True, []), 5: (True, []), 6: (False, ["nconst", "birthYear"])}


def test_batches_are_all_or_nothing(spark):
    reqs = _reqs(spark, [
        (1, "/name_basics/batch", None,
         '{"items": [{"nconst": "nm1", "primaryName": "A"}, {"nconst": "x", "primaryName": "B"},'
         ' {"nconst": "nm3", "primaryName": "C"}]}'),
        (2, "/name_basics/batch", None, '{"items": [], "upsert": false}'),
        (3, "/name_basics/batch", None, '{"item": []}'),
        (4, "/name_basics", "maybe", '{"nconst": "nm4", "primaryName": "D"}'),
        (5, "/name_basics", "OFF", '{"nconst": " nm5 ", "primaryName": "E"}'),
        (6, "/name_basics", None, '{"nconst": "nm6", "primaryName": "F"'),
    ])
    applied = {(r["request_id"], r["item_no"]): r["applied"] for r in R.validate_batches(reqs).collect()}
    assert applied == {(1, 1): False, (1, 2): False, (1, 3): False, (5, 1): True}
    receipts = {r["request_id"]: tuple(r)[1:] for r in R.write_receipts(reqs).collect()}
    assert receipts == {1: ("rejected", None, None, None), 2: ("ok", False, 0, None),
                        3: ("rejected", None, None, None), 4: ("rejected", None, None, None),
                        5: ("ok", False, 1, "nm5"), 6: ("rejected", None, None, None)}
    scan = {(r["request_id"], r["item_no"]): r["shape_ok"] for r in R.scan_requests(reqs).collect()}
    assert scan[(2, None)] is True and scan[(3, None)] is False and scan[(4, None)] is False


def test_apply_takes_last_upsert_without_merging(spark):
    people = spark.createDataFrame([("n1", "A", 1950, None)], "nconst string, primaryname string, "
                                                              "birthyear smallint, deathyear smallint")
    reqs = _reqs(spark, [
        (1, "/name_basics/batch", None,
         '{"items": [{"nconst": "n1", "primaryName": "B", "birthYear": 1960},'
         ' {"nconst": "n1", "primaryName": "C"}], "upsert": true}'),
        (2, "/name_basics", "false", '{"nconst": "n1", "primaryName": "D"}'),
        (3, "/name_basics", "0", '{"nconst": "n2", "primaryName": "E"}'),
        (4, "/name_basics", "0", '{"nconst": "n2", "primaryName": "F"}'),
    ])
    out = sorted(tuple(r) for r in R.apply_accepted(people, reqs).collect())
    assert out == [("n1", "C", None, None), ("n2", "E", None, None)]


def test_batch_modes_in_every_spelling(spark):
    spelled = {"true": True, "false": False, "1": True, "0": False, '"yes"': True, '"OFF"': False, '"1"': True, '"f"': False,
               "null": None, "2": None, "1.0": None, '"maybe"': None, "[]": None, '" true"': None}
    reqs = _reqs(spark, [(i, "/name_basics/batch", "false", '{"items": [{"nconst": "nm1", "primaryName": "A"}], "upsert": %s}' % mode)
                         for i, mode in enumerate(spelled)])
    got = {r["request_id"]: (r["upsert"], r["shape_ok"]) for r in R.scan_requests(reqs).collect()}
    assert got == {i: (mode, mode is not None) for i, mode in enumerate(spelled.values())}


def test_numbers_keep_their_text(spark):
    written = ["1990", "1990.0", "1.99e3", "-0", "12345678901234567890123456789012345678901234567890", '"1.50"', "true", "null"]
    reqs = _reqs(spark, [(i, "/name_basics", None, '{"note": "7, \\"8\\": 9", "nconst": "nm1", "primaryName": "A", "birthYear": %s}' % year)
                         for i, year in enumerate(written)])
    got = {r["request_id"]: r["birthyear"] for r in R.scan_requests(reqs).collect()}
    assert got == {i: None if year == "null" else year.strip('"') for i, year in enumerate(written)}
    valid = {r["request_id"]: r["valid"] for r in R.validate_records(reqs).collect()}
    assert valid == {0: True, 1: False, 2: False, 3: True, 4: False, 5: False, 6: False, 7: True}


def test_a_long_body_is_read(spark):
    items = ", ".join('{"nconst": "nm%d", "primaryName": "A, \\"b\\" %d", "birthYear": %d}' % (i, i, i % 2000) for i in range(6000))
    reqs = _reqs(spark, [(1, "/name_basics/batch", None, '{"items": [%s], "upsert": 0}' % items)])
    assert R.validate_batches(reqs).where("applied").count() == 6000
