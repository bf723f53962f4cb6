"""Every query that has reference SQL agrees with it, on the small tables and
on the dirty ones (NULLs, repeated rows and repeated keys)."""

import pytest

from comparison import differences, duckdb_rows
from vintagelake.plans import jobs
from vintagelake.reference_sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_dir, folder_name, name):
    folder = f"{data_dir}/{folder_name}"
    df = getattr(jobs, name)(spark, folder)
    cols, sql_rows = duckdb_rows(folder, SQL[name])
    assert differences(df.columns, df.collect(), cols, sql_rows) == []
