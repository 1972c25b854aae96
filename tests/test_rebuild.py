"""Reloading and repairing from the saved archive, and the station report, against their reference SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from hujan import jobs
from hujan.sources import tables
from hujan.sqlfiles import load_sql
from tests.compare import diff, duck, duck_rows, spark_rows

NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def same(found, folder, name):
    only_spark, only_sql = diff(spark_rows(found), duck_rows(duck(folder), load_sql("hujan.plans", name)))
    assert not only_spark and not only_sql, (only_spark, only_sql)


def test_every_listed_station_gets_an_answer(spark, folder):
    answers = jobs.archive_source(spark, folder)
    assert answers.count() == tables.city_list(spark, folder).count()
    saved = tables.archive_responses(spark, folder).select("body")
    assert answers.where("status_code = 200 and body is not null").select("body").distinct().join(saved, "body", "left_anti").count() == 0
    assert answers.where("status_code = 200").count() > 0
