"""Reports over published gold equal reports computed straight from raw."""

from __future__ import annotations

from orderlake.jobs import reports as J
from orderlake.operators import reports
from orderlake.operators.layers import layers_from_silver
from orderlake.plans.layers import build_layers, open_layers
from tests.conftest import assert_same_rows


def test_reports_over_published_gold(spark, small_dir, tmp_path):
    raw = J.raw_orders(spark, small_dir)
    build_layers(spark, raw, str(tmp_path / "layers"), J.AS_OF, "v1")
    built = open_layers(spark, str(tmp_path / "layers"))
    fct, customers = built.gold["fct_order"], built.gold["dim_customer"]
    assert_same_rows(
        [tuple(r) for r in reports.revenue_by_country(fct, customers).collect()],
        [tuple(r) for r in J.revenue_by_country(spark, small_dir).collect()],
        ordered=True,
    )
    star_rows = layers_from_silver(built.silver).star
    assert_same_rows(
        [tuple(r) for r in reports.top_customers_per_country(star_rows).collect()],
        [tuple(r) for r in J.top_customers_per_country(spark, small_dir).collect()],
    )
