"""Helpers for building test DataFrames and comparing results. All test tickets are synthetic."""

import csv
import math
import os
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from decimal import Decimal
from io import StringIO

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kerbwatch import schemas
from kerbwatch.queries.inputs import SOURCE_TABLES, STATE_TABLES

MAY_6 = date(2026, 5, 6)
SPEEDING = "PHTO SCHOOL ZN SPEED VIOLATION"
RED_LIGHT = "FAILURE TO STOP AT RED LIGHT"
BUS_LANE = "BUS LANE VIOLATION"

# Sample pull with known results: five summonses, one duplicated and one with an invalid date.
SAMPLE_PULL = """\
1000000001,2026-05-05T00:00:00.000,PHTO SCHOOL ZN SPEED VIOLATION,50,10,0,0,60,NY,DEP
1000000002,2026-05-05T00:00:00.000,NO PARKING-STREET CLEANING,65,0,5,20,50,K,NYPD
1000000003,2026-05-04T00:00:00.000,FAILURE TO STOP AT RED LIGHT,50,15,0,0,65,Q,DOT
1000000004,2026-05-04T00:00:00.000,BUS LANE VIOLATION,115,25,10,0,150,BX,DOT
1000000004,2026-05-04T00:00:00.000,BUS LANE VIOLATION,115,25,10,0,150,BX,DOT
1000000005,invalid-date,DOUBLE PARKING,95,0,0,0,95,R,NYPD
"""


def day(number):
    """Return the date for day ``number``, where day 1 is 2026-05-01."""
    return date(2026, 4, 30) + timedelta(days=number)


def make_arrow_table(schema, records):
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in records
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, records):
    """Create a DataFrame from tuples or dicts; columns missing from a dict are null."""
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def write_parquet(path, schema, records):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(make_arrow_table(schema, records), path)


def raw(key, due="0", issued="2026-05-01", violation="METER", **fields):
    """Build a raw record with string fields."""
    base_fields = {"summons_number": key, "amount_due": due, "issue_date": issued}
    return base_fields | {"violation": violation} | fields


def with_ingest_metadata(records):
    """Add an ingest sequence number and a default report date to raw records where missing."""
    return [
        {"ingest_seq": seq, "report_date": MAY_6} | r
        for seq, r in enumerate(records, start=1)
    ]


def pulls(spark, records):
    return make_df(spark, schemas.DATED_PULLS, with_ingest_metadata(records))


def with_report_day(number, *records):
    """Return ``records`` with ``report_date`` set to ``day(number)``."""
    return [record | {"report_date": day(number)} for record in records]


def make_ticket(key, due=0, issued=datetime(2026, 5, 1), violation="METER", **fields):
    """Build a typed snapshot row."""
    if type(issued) is date:
        issued = datetime(issued.year, issued.month, issued.day)
    row = dict.fromkeys(schemas.AMOUNT_FIELDS, 0) | {
        "amount_due": due,
        "report_date": MAY_6,
    }
    row |= {
        "county": "N",
        "issuing_agency": "WARDENS",
        "is_camera_violation": False,
    } | fields
    row |= {field: Decimal(str(row[field])) for field in schemas.AMOUNT_FIELDS}
    return row | {"summons_number": key, "issue_date": issued, "violation": violation}


def make_snapshot(spark, tickets):
    return make_df(spark, schemas.SNAPSHOT, tickets)


def make_sample_records():
    """Parse the sample pull into raw records."""
    return list(csv.DictReader(SAMPLE_PULL.splitlines(), schemas.REQUIRED_FIELDS))


def rows(df, *columns):
    """Collect the rows of ``df`` as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def values(df, column):
    return [row[0] for row in rows(df, column)]


def apply_to_texts(spark, column_fn, texts):
    """Apply ``column_fn`` to a string column of ``texts`` and return the results in input order."""
    input_df = make_df(
        spark, schemas.build_schema(n=schemas.LONG, text=schemas.TEXT), enumerate(texts)
    )
    result_df = input_df.repartition(2).select("n", column_fn(input_df.text))
    return [result for _, result in sorted(result_df.collect())]


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, side), key=_sort_key) for side in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def run_sql(sql, data_dir):
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES | STATE_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def get_query_plan(df, mode="simple"):
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def files_under(directory):
    """Map each file path under ``directory``, recursively, to its modification time."""
    paths = [
        os.path.join(parent, name)
        for parent, _, names in os.walk(directory)
        for name in names
    ]
    return {path: os.stat(path).st_mtime_ns for path in paths}


@contextmanager
def settings(spark, overrides):
    """Override Spark session config for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _sort_key(row):
    return [(v is None, round(v, 5) if isinstance(v, float) else v) for v in row]


def _is_close(actual, wanted):
    if isinstance(actual, float) and wanted is not None:
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted
