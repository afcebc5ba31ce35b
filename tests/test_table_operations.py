"""Each single table operation against its SQL statement, on generated and odd data."""

import pytest

from crashlens import jobs
from crashlens.plans import analyses as A
from crashlens.plans import table_operations as T

from conftest import assert_matches_sql

ORDERED = {"sort_desc", "top_k", "top_one", "rank_slice", "result_sink"}
NAMES = [
    "project", "derive_column", "rename_column", "drop_columns", "filter_equal", "filter_not_equal",
    "filter_above", "filter_text_above", "filter_in", "filter_not_in", "filter_compound", "drop_nulls",
    "filter_non_integer", "inner_join", "three_way_join", "top_n_semi_join", "row_count", "group_count",
    "pair_count", "group_sum", "distinct_keys", "distinct_count", "rank_in_group", "top_per_group",
    "sort_desc", "top_k", "top_one", "rank_slice", "except_distinct", "text_contains", "add_columns",
    "lenient_int_cast", "dataset_load",
]


@pytest.mark.parametrize("name", NAMES + ["result_sink"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_operation_matches_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    sql = A.TOP_VEHICLE_STATES_SQL if name == "result_sink" else getattr(T, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(jobs, name)(spark, root), sql, root, ordered=name in ORDERED)
