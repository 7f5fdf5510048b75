"""User and store reports on a few rows made up for the test."""

import datetime as dt

from tablewright.plans import retail, users
from tablewright.sources.schemas import SCHEMAS


def _write(spark, folder, **rows):
    for name, values in rows.items():
        schema = SCHEMAS[name]
        data = [tuple(v.get(f) for f in schema.names) for v in values]
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_user_reports(spark, tmp_path):
    day = dt.datetime(2020, 1, 1)
    folder = _write(
        spark, tmp_path,
        users=[{"id": 1, "username": "a", "email": "a@b@Mail.test", "ip": "192.10.5.123",
                "photo_ids": [7, 7, 8, 99]},
               {"id": 2, "username": "b", "email": "plain", "ip": "192x10.5.123", "photo_ids": [7]},
               {"id": 3, "username": "c", "email": "c@", "ip": "10.10.5.123", "photo_ids": []}],
        photos=[{"id": 7, "views": 5, "date": day}, {"id": 8, "views": 2, "date": day}],
        photo_likes=[{"id": 1, "photo_id": 7, "user_id": 1}, {"id": 2, "photo_id": 7, "user_id": 1},
                     {"id": 3, "photo_id": None, "user_id": 1}],
        photo_comments=[{"id": i, "photo_id": p, "date": day} for i, p in enumerate([7, 8, 8, 99])])
    assert _rows(users.user_email_providers(spark, folder)) == [
        (1, "a", "Mail.test"), (2, "b", "plain"), (3, "c", "")]
    assert _rows(users.users_by_ip_shape(spark, folder)) == [(1, "a", "192.10.5.123")]
    assert _rows(users.user_photo_engagement(spark, folder)) == [
        (1, "a", 2, 7, 2, 3), (2, "b", 1, 5, 2, 1), (3, "c", 0, 0, 0, 0)]


def test_store_parking_directory(spark, tmp_path):
    folder = _write(spark, tmp_path, towns=[{"town_id": 1, "name": "Alby"}], stores=[
        {"id": 1, "name": "s", "address": "0 A", "has_parking": True, "town_id": 1},
        {"id": 2, "name": "s", "address": "0 A", "has_parking": None, "town_id": None},
        {"id": 3, "name": "t", "address": "1 B", "has_parking": False, "town_id": 9}])
    found = {r["store_id"]: (r["town"], r["parking"]) for r in
             retail.store_parking_directory(spark, folder).collect()}
    assert found == {1: ("Alby", "Parking"), 2: (None, "No parking"), 3: (None, "No parking")}
