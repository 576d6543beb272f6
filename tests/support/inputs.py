"""Builders for single input rows. All names, phone numbers and payments in the tests are synthetic."""

import json
from datetime import datetime, timedelta

START = datetime(2024, 2, 1)


def record(seq: int, feed: str, fields: dict | str | None, **overrides) -> dict:
    payload = json.dumps(fields) if isinstance(fields, dict) else fields
    return {
        "seq": seq,
        "record": payload,
        **_make_fetch_metadata(seq, feed),
        **overrides,
    }


def make_landed_file(
    file_id: int, feed: str, content: bytes | None, **overrides
) -> dict:
    file = {
        "file_id": file_id,
        "run_id": file_id,
        "status_code": 200,
        "content_type": None,
        "content": content,
    }
    return file | _make_fetch_metadata(file_id, feed) | overrides


def make_request(
    request_id: int,
    operation: str,
    user_id: int | None = None,
    body: dict | str | None = None,
) -> dict:
    return {
        "request_id": request_id,
        "received_at": START + timedelta(minutes=request_id),
        "operation": operation,
        "user_id": user_id,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def make_ledger_entry(
    user_id: int, feed: str, create_time, amount, status: str | None = "2", **overrides
) -> dict:
    return {
        "user_id": user_id,
        "feed": feed,
        "create_time": create_time,
        "amount": amount,
        "status": status,
    } | overrides


def _make_fetch_metadata(order: int, feed: str) -> dict:
    return {
        "feed": feed,
        "package_id": 10,
        "query_day": START.date(),
        "fetched_at": START + timedelta(minutes=order),
    }
