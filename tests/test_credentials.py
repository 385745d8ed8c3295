"""Credential changes: the set-based Spark job against the sequential rule
replayed in plain Python, and no token in any output."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from shopspark.plans import publishing
from tests.conftest import data_dir


def sequential_outcomes(customers, requests):
    passwords = {}
    for c in customers:
        if c["username"] is not None:
            passwords.setdefault(c["username"], set()).add(c["password"])
    current = {u: next(iter(p)) for u, p in passwords.items() if len(p) == 1}
    out = {}
    for r in sorted(requests, key=lambda r: (r["requested_at"], r["request_id"])):
        user, old, new = r["username"], r["old_token"], r["new_token"]
        if user is None or old is None or new is None:
            out[r["request_id"]] = "skipped"
        elif user not in current or old != current[user]:
            out[r["request_id"]] = "rejected"
        else:
            out[r["request_id"]] = "changed"
            current[user] = new
    return out, current


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outcomes_match_sequential_rule(spark, scale, tmp_path):
    folder = data_dir(scale)
    customers = pq.read_table(os.path.join(folder, "customers.parquet")).to_pylist()
    requests = pq.read_table(os.path.join(folder, "credential_requests.parquet")).to_pylist()
    want, tokens = sequential_outcomes(customers, requests)
    out = str(tmp_path / "credentials")
    result = publishing.change_credentials(spark, folder, out)
    assert result.columns == ["request_id", "username", "outcome"]
    got = {r["request_id"]: r["outcome"] for r in result.collect()}
    assert got == want
    # the published customers carry each changed username's final token
    from shopspark.sources import store

    published = store.read_published(spark, out, "customers")
    final = {r["username"]: r["password"] for r in published.select("username", "password").collect()}
    changed_users = {r["username"] for r in requests if want[r["request_id"]] == "changed"}
    for user in changed_users:
        assert final[user] == tokens[user]
    # no token appears anywhere in the outcome table
    secrets = {r["old_token"] for r in requests} | {r["new_token"] for r in requests}
    secrets.discard(None)
    for r in result.collect():
        assert not set(map(str, r)) & secrets
