"""Plain-Python versions of the staging rules, used to check the Spark jobs on small inputs."""

from __future__ import annotations

import json

from lakeledger.schemas import (
    CHILD_ARRAYS, CREDIT_FIELDS, CUSTOMER_FIELDS, ENGAGEMENT_FIELDS, STAGING_COLUMNS, STAGING_KEYS,
)


def _reject(token):
    raise ValueError(token)


def load_object(text):
    """The parsed JSON object, keeping number source text; {} for anything else."""
    try:
        value = json.loads(text, parse_float=str, parse_int=str, parse_constant=_reject)
    except (ValueError, TypeError):
        return {}
    return value if isinstance(value, dict) else {}


def as_text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def object_text(value, fields):
    if value is None:
        return None
    if not isinstance(value, dict):
        return None
    kept = {f: as_text(value[f]) for f in fields if value.get(f) is not None}
    return json.dumps(kept, separators=(",", ":"), ensure_ascii=False)


def bronze_rows(landed_rows):
    """landed rows (dicts) -> list of (id, data) in arrival order."""
    ordered = sorted(landed_rows, key=lambda r: (r["arrived_at"], r["file_name"].encode(), r["record_pos"]))
    return [(i + 1, r["data"]) for i, r in enumerate(ordered)]


def staging_tables(landed_rows):
    bronze = bronze_rows(landed_rows)
    customers, children = {}, {t: {} for t in CHILD_ARRAYS}
    for bid, data in bronze:
        rec = load_object(data)
        cid = as_text(rec.get("customer_id"))
        row = {c: as_text(rec.get(c)) for c in CUSTOMER_FIELDS}
        row["credit_info"] = object_text(rec.get("credit_info"), CREDIT_FIELDS)
        row["digital_engagement"] = object_text(rec.get("digital_engagement"), ENGAGEMENT_FIELDS)
        customers[cid] = row  # later ids overwrite earlier ones
        for table, array in CHILD_ARRAYS.items():
            elements = rec.get(array)
            if not isinstance(elements, list):
                continue
            key = STAGING_KEYS[table]
            for el in elements:
                if not isinstance(el, dict) or el.get(key) is None:
                    continue
                child = {"customer_id": cid}
                child.update({c: as_text(el.get(c)) for c in STAGING_COLUMNS[table][1:]})
                children[table][child[key]] = child
    out = {"stg_customers": list(customers.values())}
    out.update({t: list(v.values()) for t, v in children.items()})
    return out


def parse_kind(text):
    """(kind, value): kind is 'object', 'array', 'scalar', 'null' or None for text that is not JSON."""
    try:
        value = json.loads(text, parse_float=str, parse_int=str, parse_constant=_reject)
    except (ValueError, TypeError):
        return None, None
    if isinstance(value, dict):
        return "object", value
    if isinstance(value, list):
        return "array", value
    if value is None:
        return "null", value
    return "scalar", value


def key_candidates(landed_rows):
    """(entity, key, bronze id) for every customer id of an object record and every keyed child."""
    out = []
    for bid, data in bronze_rows(landed_rows):
        kind, rec = parse_kind(data)
        if kind != "object":
            continue
        out.append(("customer", as_text(rec.get("customer_id")), bid))
        for table, array in CHILD_ARRAYS.items():
            entity = table[len("stg_"):-1]
            elements = rec.get(array)
            if not isinstance(elements, list):
                continue
            for el in elements:
                if isinstance(el, dict) and el.get(STAGING_KEYS[table]) is not None:
                    out.append((entity, as_text(el.get(STAGING_KEYS[table])), bid))
    return out


def json_paths(landed_rows):
    counts = {}

    def walk(obj, prefix, seen):
        for k, v in obj.items():
            path = prefix + k
            seen.add(path)
            if isinstance(v, dict):
                walk(v, path + ".", seen)

    for _, data in bronze_rows(landed_rows):
        kind, rec = parse_kind(data)
        if kind == "object":
            seen = set()
            walk(rec, "", seen)
            for p in seen:
                counts[p] = counts.get(p, 0) + 1
    return counts
