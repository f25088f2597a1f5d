"""Generated column names."""

from bureaucraft.functions import sanitize_name
from bureaucraft.operators.frames import pivot_wide


def test_values_that_clean_to_one_name_keep_their_columns(spark):
    rows = [(1, "Type_A B", 2), (1, "Type_AB", 3), (2, "Type_ab", 4), (2, "Type_C/D", 5)]
    wide = pivot_wide(spark.createDataFrame(rows, "id long, name string, n long"), ["id"], "name", "n", fill=0, clean=sanitize_name)
    assert len(set(map(str.lower, wide.columns))) == 5 and "Type_C_D" in wide.columns
    assert sorted(sorted(r[1:]) for r in wide.collect()) == [[0, 0, 2, 3], [0, 0, 4, 5]]
