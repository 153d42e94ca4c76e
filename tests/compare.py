"""Order-insensitive comparison of Spark rows with DuckDB rows."""

import datetime as dt
import json
from collections import Counter

from pyspark.sql import Row

JSON_COLUMNS = {"doc", "_source"}


def _pairs(obj):
    if isinstance(obj, list) and obj and all(isinstance(p, tuple) and len(p) == 2 for p in obj):
        return tuple((k, _pairs(v)) for k, v in obj)
    if isinstance(obj, list):
        return tuple(_pairs(v) for v in obj)
    if isinstance(obj, float):
        return round(obj, 9)
    return obj


def parse_json(text):
    return None if text is None else _pairs(json.loads(text, object_pairs_hook=list))


def norm(value):
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows_of_spark(df):
    names = df.columns
    out = []
    for row in df.collect():
        out.append(tuple(parse_json(row[i]) if names[i] in JSON_COLUMNS else norm(row[i]) for i in range(len(names))))
    return names, out


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for row in rel.fetchall():
        out.append(tuple(parse_json(row[i]) if names[i] in JSON_COLUMNS else norm(row[i]) for i in range(len(names))))
    return names, out


def assert_same_rows(spark_rows, duck_rows, label=""):
    a, b = Counter(map(repr, spark_rows)), Counter(map(repr, duck_rows))
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_duck = list((b - a).elements())[:5]
        raise AssertionError(f"{label}: {sum(a.values())} vs {sum(b.values())} rows\n"
                             f"only in job: {only_spark}\nonly in reference: {only_duck}")
