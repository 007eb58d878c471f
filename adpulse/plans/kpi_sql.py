"""DuckDB SQL that restates the ad-report metrics, used to test the Spark jobs.

The statements read views named after the tables (``ad_log``, ...). Rates
are computed with integer arithmetic (round half up of a/b to 4 places) so
the statement does not depend on a database's floating-point rounding.
"""

from __future__ import annotations

_METRICS_INNER = """
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS origin_count,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS eff_count,
  count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS ad_count,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1) AS bid_count,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0) AS bidwin_count,
  count(*) FILTER (WHERE iseffective = 1 AND requestmode = 2) AS show_count,
  count(*) FILTER (WHERE iseffective = 1 AND requestmode = 3) AS click_count,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN coalesce(winprice, 0) ELSE 0 END) / 1000 AS adcost_count,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN coalesce(adpayment, 0) ELSE 0 END) / 1000 AS consume_count
"""

_RATES = """
  origin_count, eff_count, ad_count, bid_count, bidwin_count, show_count, click_count,
  CAST(adcost_count AS DOUBLE) AS adcost_count, CAST(consume_count AS DOUBLE) AS consume_count,
  floor((20000 * bidwin_count + bid_count) / (2 * nullif(bid_count, 0))) / 10000 * 100 AS binwin_rate,
  floor((20000 * click_count + show_count) / (2 * nullif(show_count, 0))) / 10000 * 100 AS click_rate
"""


def kpi_sql(key_exprs: str, key_names: str, source: str = "ad_log") -> str:
    """A metric report grouped by ``key_exprs`` (aliased) over ``source``."""
    return (
        f"SELECT {key_names}, {_RATES} FROM ("
        f" SELECT {key_exprs}, {_METRICS_INNER} FROM {source} GROUP BY ALL) AS m"
    )
