"""Queries against their reference SQL, run by DuckDB over the same tables."""

import math
import os
from pathlib import Path

import duckdb
import pandas as pd
import pytest

from gridsight import jobs

SQL_DIR = Path(jobs.__file__).parent / "plans" / "sql"
TABLES = ["energy_balance", "stored_energy", "natural_inflow", "holiday_calendar", "plant_availability",
          "station_weather", "thermal_dispatch", "capacity_factor", "solar_curtailment"]


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 4)
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    if type(v).__name__ == "Decimal":
        return round(float(v), 6)
    return v


def _close(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6):
                return False
        elif x != y:
            return False
    return True


def _rows(df):
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    want = con.execute((SQL_DIR / f"{name}.sql").read_text()).df()
    got = getattr(jobs, f"run_{name}")(spark, root).toPandas()
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    for a, b in zip(_rows(got), _rows(want)):
        assert _close(a, b), (a, b)
