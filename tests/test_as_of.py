"""Hits as of a past date equal a one-pass evaluation over the feeds cut to that date's files."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from cardsentry.plans import queries

FEEDS = ("txn_feed", "terminal_snapshots", "blacklist_feed")


def test_as_of_before_any_delivery_is_empty(spark, small_folder):
    assert queries.rule_hits_as_of(spark, small_folder, dt.date(2000, 1, 1)).count() == 0
