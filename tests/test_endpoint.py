"""Tests for endpoint pagination using a fake transport. The URL and token are placeholders."""

import json
from urllib.parse import parse_qsl, urlsplit

import pytest

from kerbwatch.schemas import KEY
from kerbwatch.settings import PullFilter
from kerbwatch.sources.endpoint import (
    Endpoint,
    http_get,
    build_query_parameters,
    read_endpoint,
)
from kerbwatch.sources.errors import SourceReadError
from tests.support import MAY_6, day, rows

URL = "https://tickets.invalid/resource.json"


def make_endpoint(record_count, broken_offset=None):
    def fake_transport(url, headers, timeout):
        query = dict(parse_qsl(urlsplit(url).query))
        offset = int(query["$offset"])
        limit = int(query["$limit"])
        if headers != {"X-App-Token": "made-up"} or offset == broken_offset:
            return None, None
        return 200, json.dumps(
            [{"summons_number": n} for n in range(record_count)[offset:][:limit]]
        )

    return Endpoint(
        URL, "made-up", 5, retry_wait=0, parallel_requests=2, transport=fake_transport
    )


@pytest.mark.parametrize(
    ("size", "limit", "expected"),
    [(0, None, 0), (30, None, 30), (99, 12, 12), (99, 10, 10)],
)
def test_every_record_is_read_once_and_in_order(spark, size, limit, expected):
    records_df = read_endpoint(
        spark, make_endpoint(size), MAY_6, PullFilter(limit=limit)
    )
    keys = [key for *_, key in rows(records_df, "ingest_seq", "position", KEY)]
    assert keys == [str(n) for n in range(expected)]


def test_pull_fails_when_page_exhausts_retries(spark):
    with pytest.raises(SourceReadError, match='"page_offset":15'):
        read_endpoint(spark, make_endpoint(99, broken_offset=15), MAY_6)


@pytest.mark.parametrize(
    ("statuses", "final"),
    [([None, 429, 200], 200), ([404, 200], 404), ([500] * 3 + [200], 500)],
)
def test_only_transient_failures_are_retried(statuses, final):
    status_iter = iter(statuses)
    endpoint = Endpoint(
        URL, retry_wait=0, transport=lambda *_: (next(status_iter), "[]")
    )
    assert endpoint.get({})[0] == final


def test_default_transport_returns_failures_instead_of_raising(tmp_path):
    (tmp_path / "page.json").write_text("[]")
    assert http_get((tmp_path / "page.json").as_uri(), {}, 1)[1] == "[]"
    assert http_get((tmp_path / "absent.json").as_uri(), {}, 1) == (None, None)


def test_filters_are_pushed_down_to_server():
    assert build_query_parameters(PullFilter()) == {
        "$order": "issue_date DESC, summons_number"
    }
    parameters = build_query_parameters(
        PullFilter(True, True, day(1), day(3)), ["RED", "KING'S WAY"]
    )
    assert parameters["$where"] == (
        "amount_due > 0 AND violation in('KING''S WAY','RED')"
        " AND issue_date >= '2026-05-01T00:00:00' AND issue_date < '2026-05-04T00:00:00'"
    )


def test_repr_omits_token():
    assert "made-up" not in repr(make_endpoint(0))
