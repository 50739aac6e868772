"""The distinct-ID estimate stays within 5% of the exact count in every state."""

import pytest
from pyspark.sql import functions as F

from rosterlink.jobs.registry import approx_distinct_ids
from rosterlink.sources.tables import Tables
from rosterlink.functions.text import trim_space


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimate_within_five_percent(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    approx = {r["nm_ue"]: (r["n_rows"], r["approx_ids"])
              for r in approx_distinct_ids(spark, root).collect()}
    exact = {r[0]: (r[1], r[2]) for r in Tables(spark, root).registry
             .groupBy(trim_space("NM_UE")).agg(F.count(F.lit(1)), F.count_distinct("NR_CPF_CANDIDATO"))
             .collect()}
    assert approx.keys() == exact.keys()
    for state, (rows, ids) in exact.items():
        assert approx[state][0] == rows
        assert abs(approx[state][1] - ids) <= 0.05 * ids
