"""Brute-force Python versions of the landing checks, used to test the Spark jobs."""

from __future__ import annotations

import csv
import io
import json

import duckdb

from daylake.schemas import APP_EVENT_HEADER


def current_landings(tables_dir: str, datasets=None):
    con = duckdb.connect()
    rows = con.execute(f"""SELECT file_id, dataset, object_key, export_date, body FROM (
        SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, file_id DESC) AS rk
        FROM read_parquet('{tables_dir}/export_files.parquet')) WHERE rk = 1""").fetchall()
    return [r for r in rows if datasets is None or r[1] in datasets]


def csv_records(body: bytes):
    text = body.decode("utf-8", "replace")
    return [r for r in list(csv.reader(io.StringIO(text, newline="")))[1:] if r]


def first_value(body: bytes):
    """(problem, value) of a JSON body as a daily load sees it."""
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    s = text.lstrip()
    try:
        v, end = json.JSONDecoder().raw_decode(s)
    except ValueError:
        return "not_json", None
    if s[end:].strip():
        return "trailing_data", v
    if not isinstance(v, list):
        return "not_array", v
    if not v:
        return "empty_array", v
    return None, v


def header_ok(body: bytes):
    first = body.decode("utf-8", "replace").split("\n", 1)[0]
    if first.endswith("\r"):
        first = first[:-1]
    return first, first == APP_EVENT_HEADER
