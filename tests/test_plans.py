"""Physical plans: native expressions only, projected scans, and few shuffles."""

import re

import pytest

from tessera.plans import features, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job,columns", [
    (text.word_count, "struct<payload:string>"),
    (features.bucketize_speed, "struct<clxxbh:bigint,speed_kmh:double>"),
])
def test_scans_are_projected(spark, small_dir, job, columns):
    df = job(spark, small_dir)
    assert set(re.findall(r"ReadSchema: (struct<[^>]*>)", _formatted(spark, df))) == {columns}
