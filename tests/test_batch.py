"""The batch job publishes five tables that equal the standalone jobs, and a rerun replaces them whole."""

from custlens import jobs
from custlens.operators.schemas import RESULT_SCHEMAS
from custlens.plans.batch import RESULT_TABLES, read_parquet_exports, run_batch
from custlens.sources.published import read_published
from tests.comparison import _canon


def _rows(df):
    return sorted(tuple(_canon(v) for v in r) for r in df.collect())


def test_batch_outputs_equal_the_standalone_jobs(spark, sf_small, tmp_path):
    root = str(tmp_path)
    run_batch(spark, read_parquet_exports(spark, sf_small), root)
    run_batch(spark, read_parquet_exports(spark, sf_small), root)
    for name in RESULT_TABLES:
        published = read_published(spark, root, name, RESULT_SCHEMAS[name])
        expected = getattr(jobs, name)(spark, sf_small)
        got, want = _rows(published), _rows(expected)
        assert len(got) == len(want), name
        for a, b in zip(got, want):
            for x, y in zip(a, b):
                if x[0] == "n" and y[0] == "n":
                    assert abs(x[1] - y[1]) <= 1e-9 * max(1.0, abs(y[1])), name
                else:
                    assert x == y, name
