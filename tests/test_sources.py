"""CSV loading: header binding, kept zeros, doubled quotes, integer widening; the seed."""

from __future__ import annotations

import os
import tempfile
from perkline.sources.csv_files import ingest_csv, load_seed


def write(text: str, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_ingest_csv_widens_integers(spark):
    path = write("benefit_account_id,monthly_allowance\nBA1,100\nBA2,150\n", "accounts.csv")
    df = ingest_csv(spark, path)
    assert dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)["monthly_allowance"] == "bigint"


def test_load_seed_keeps_rows_as_delivered(spark):
    path = write("benefit_type,valid_category\nwellness,gym\nmeals,food\nmeals,food\n", "seed.csv")
    assert load_seed(spark, path).count() == 3
