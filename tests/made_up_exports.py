"""Small exports and lookups for tests; all of their content is made up."""

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

T0 = dt.datetime(2026, 1, 5, 8, 0, tzinfo=dt.timezone.utc)


def write_source(records):
    folder = tempfile.mkdtemp(prefix="lakeledger-src-")
    rows = {"file_name": [], "record_pos": [], "arrived_at": [], "data": []}
    for file_idx, (name, texts) in enumerate(records):
        for pos, text in enumerate(texts):
            rows["file_name"].append(name)
            rows["record_pos"].append(pos)
            rows["arrived_at"].append(T0 + dt.timedelta(hours=file_idx))
            rows["data"].append(text if isinstance(text, str) else json.dumps(text))
    pq.write_table(pa.table({
        "file_name": pa.array(rows["file_name"], pa.string()),
        "record_pos": pa.array(rows["record_pos"], pa.int64()),
        "arrived_at": pa.array(rows["arrived_at"], pa.timestamp("us", tz="UTC")),
        "data": pa.array(rows["data"], pa.string())}), os.path.join(folder, "landed_records.parquet"))
    lm = [("country", 1, "AA", "Alphaland"), ("loan_status", 1, "late", "Delinquent"),
          ("loan_status", 2, "LATE", "Default"), ("transaction_type", 1, "comision", "fee"),
          ("transaction_status", 1, "completada", "Completed"), ("customer_segment", 1, "retail", "retail")]
    pq.write_table(pa.table({"lookup_name": [r[0] for r in lm], "seq": pa.array([r[1] for r in lm], pa.int32()),
                             "raw_value": [r[2] for r in lm], "normalized_value": [r[3] for r in lm]}),
                   os.path.join(folder, "label_map.parquet"))
    pq.write_table(pa.table({"country": ["Alphaland"], "currency_code": ["AAD"]}),
                   os.path.join(folder, "country_currency.parquet"))
    pq.write_table(pa.table({"currency_code": ["USD", "AAD", "EUR"],
                             "usd_per_unit": pa.array([Decimal("1"), Decimal("0.5"), Decimal("1.1")],
                                                      pa.decimal128(9, 6))}),
                   os.path.join(folder, "usd_rates.parquet"))
    return folder


def customer(cid, **extra):
    rec = {"customer_id": cid, "first_name": "ana", "last_name": "lee", "country": "AA",
           "customer_segment": "retail", "date_of_birth": "1990-01-01", "registration_date": "2020-05-05"}
    rec.update(extra)
    return rec
