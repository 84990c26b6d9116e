"""Choosing an audience from files, and models over chosen feature columns."""

from __future__ import annotations

import csv
import random

import pytest

from sendwise.operators import models
from sendwise.plans import tables
from sendwise.sources import campaign as cs
from sendwise.sources.files import write_csv


def write_rows(path, columns, rows):
    with open(path, "w", newline="") as file:
        csv.writer(file).writerows([columns, *rows])
    return path


@pytest.fixture(scope="module")
def files(spark, mid_dir, tmp_path_factory):
    """A file of contacted customers, and all others with columns and lines in another order."""
    folder = str(tmp_path_factory.mktemp("files"))
    customers = tables.campaign(spark, mid_dir)
    write_csv(customers.where("sent = 1"), f"{folder}/history")
    columns = [*reversed(cs.FEATURES), cs.KEY]
    rows = [tuple(r) for r in customers.where("sent = 0").select(columns).collect()]
    random.Random(1).shuffle(rows)
    write_rows(f"{folder}/a.csv", columns, rows)
    order = [columns.index(c) for c in sorted(columns)]
    write_rows(f"{folder}/b.csv", [*sorted(columns), "note"], [[*(r[i] for i in order), "x"] for r in reversed(rows)])
    return folder


def test_csv_columns_are_found_by_header(spark, scratch_dir):
    columns = ["income", "age", "customer_id", "tenure", "last_purchase_days", "avg_order_value", "campaign_type", "campaign_channel", "opened", "sent"]
    path = write_rows(f"{scratch_dir}/swapped.csv", columns, [[50000, 30, 7, "n/a", "", 20, "loyalty", "\\N", 0, 1]])
    got = cs.read_campaign(spark, path, "csv")
    assert tuple(got.columns) == cs.CAMPAIGN_COLUMNS
    assert tuple(got.first()) == (7, 30, 50000, None, None, 20, None, "loyalty", 1, 0)
