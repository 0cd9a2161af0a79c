"""Topic, landed-file and source-file queries equal their reference SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from orderlake.jobs import ingest as J
from orderlake.jobs import reference_sql as S
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    (J.decode_order_messages, S.DECODE_ORDER_MESSAGES_SQL, False),
    (J.redelivered_messages, S.REDELIVERED_MESSAGES_SQL, False),
    (J.message_arrival_lag, S.MESSAGE_ARRIVAL_LAG_SQL, False),
    (J.landing_layout, S.LANDING_LAYOUT_SQL, False),
    (J.replayed_landed_files, S.REPLAYED_LANDED_FILES_SQL, False),
    (J.landing_backlog, S.LANDING_BACKLOG_SQL, False),
    (J.offset_slice, S.OFFSET_SLICE_SQL, False),
    (J.drain_source_in_slices, S.DRAIN_SOURCE_IN_SLICES_SQL, False),
    (J.source_field_errors, S.SOURCE_FIELD_ERRORS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, folder, query, sql, ordered):
    data_dir = os.path.join(data_root(), folder)
    actual = query(spark, data_dir).collect()
    expected = duck(data_dir).execute(sql).fetchall()
    assert_same_rows([tuple(r) for r in actual], expected, ordered=ordered)
