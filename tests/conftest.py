"""Shared fixtures: a session-scoped SparkSession, capture datasets and a fresh topic per test."""

from __future__ import annotations

import pytest
from tests.support.captures import write_empty_capture, write_edge_case_capture
from tests.support.messages import FakeTopic
from tests.support.sessions import get_sample_capture_path, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def inbox(tmp_path):
    return FakeTopic(tmp_path / "topic")


@pytest.fixture(scope="session")
def sample():
    return get_sample_capture_path("sf0.001")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_edge_case_capture(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_empty_capture(tmp_path_factory.mktemp("empty"))
