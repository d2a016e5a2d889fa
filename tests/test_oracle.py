"""Each query with a SQL statement of its result matches DuckDB over the same tables."""

import pytest

from freightlens import sql as oracle_sql
from freightlens.plans import demand, fulfilment, publish, telemetry, warehouse
from oracle import compare, duck_connection

JOBS = {}
for module in (fulfilment, demand, telemetry, warehouse):
    for name in dir(module):
        JOBS.setdefault(name, getattr(module, name))

NAMES = sorted(oracle_sql.load_all())


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


@pytest.fixture(scope="module")
def odd_duck(data_dir):
    return duck_connection(str(data_dir / "odd"))


def test_order_facts_without_load_time(spark, sf001, duck, data_dir):
    from pathlib import Path

    import freightlens.operators as ops

    sql = (Path(ops.__file__).parent / "fact_order_keys.sql").read_text()
    for base, con in ((sf001, duck), (str(data_dir / "odd"), duck_connection(str(data_dir / "odd")))):
        df = warehouse.fact_order_build(spark, base).drop("loaded_at")
        assert compare(df, con, sql) is None


def test_product_versions_without_keys(spark, sf001, duck, data_dir):
    from pathlib import Path

    import freightlens.operators as ops

    sql = (Path(ops.__file__).parent / "product_versions.sql").read_text()
    for base, con in ((sf001, duck), (str(data_dir / "odd"), duck_connection(str(data_dir / "odd")))):
        versions = publish.product_dimension_refresh(spark, base)
        assert versions.select("product_sk").distinct().count() == versions.count()
        assert compare(versions.drop("product_sk"), con, sql) is None
