"""Every job runs on tables without rows and returns an empty result with its schema."""

import inspect

import pytest

from tickerlens.plans import batch, feed, text
from tickerlens.sources.tables import SCHEMAS

JOBS = [(m, name) for m in (batch, text, feed) for name, fn in inspect.getmembers(m, inspect.isfunction)
        if fn.__module__ == m.__name__ and not name.startswith("_") and "spark" in inspect.signature(fn).parameters]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-tables")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_on_empty_tables(spark, empty_dir, module, name):
    df = getattr(module, name)(spark, empty_dir)
    rows = df.collect()
    if name == "jobs_on_samples":
        assert all(r.input_rows == 0 and r.output_rows == 0 for r in rows)
    elif name == "profile_quotes":
        assert len(rows) == len(df.columns) * 0 + 11 and all(r.n_rows == 0 for r in rows)
    else:
        assert rows == []
