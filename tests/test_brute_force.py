"""Jobs against plain-Python versions of what they return, on two folders.

Each brute-force function reads the Parquet tables with PyArrow, parses with
the standard library and computes the result row by row.
"""

import hashlib
import json
import math
import os
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from loadstone.plans import  raw_files, retrieval, trip_reports
from tests.compare import norm, rows, same_rows

FOLDERS = ["sf001", "odd"]
NUMERIC_TEXT = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def loads(body):
    if body is None:
        return None, False
    try:
        return json.loads(body), True
    except ValueError:
        return None, False


def products(folder):
    for r in table(folder, "catalogue_pages"):
        o, ok = loads(r["body"])
        if ok and isinstance(o, dict) and isinstance(o.get("products"), list):
            for i, p in enumerate(o["products"]):
                yield r["page_id"], i, p


def price_of(p):
    v = p.get("price") if isinstance(p, dict) else None
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUMERIC_TEXT.match(v.strip()):
        return float(v.strip())
    return None


def text_of(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        s = repr(v)
        return s[:-2] if s.endswith(".0") else s
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def check(spark, request, folder, job, expected):
    d = request.getfixturevalue(folder)
    assert same_rows(rows(job(spark, d)), [tuple(norm(x) for x in r) for r in expected(d)])


def exp_explode(d):
    for page, i, p in products(d):
        obj = isinstance(p, dict)
        pid = p.get("id") if obj and isinstance(p.get("id"), int) else None
        yield (page, i, pid, obj and "brand" in p, text_of(p.get("brand")) if obj else None,
               obj and "price" in p, price_of(p))


def exp_project(d):
    for page, i, p in products(d):
        yield (page, i, *[("N/A" if f not in p else text_of(p[f])) for f in ("brand", "price")])


def exp_parse_errors(d):
    for r in table(d, "catalogue_pages"):
        o, ok = loads(r["body"])
        if r["body"] is None:
            yield r["page_id"], "null_body"
        elif not ok:
            yield r["page_id"], "bad_json"
        elif not (isinstance(o, dict) and isinstance(o.get("products"), list)):
            yield r["page_id"], "no_products"


def exp_variants(d):
    counts = Counter(p["brand"] for _, _, p in products(d) if isinstance(p.get("brand"), str))
    by_norm = defaultdict(list)
    for b in counts:
        by_norm[unicodedata.normalize("NFC", b).strip().lower()].append(b)
    for n, bs in by_norm.items():
        if len(bs) > 1:
            for b in bs:
                yield b, n, counts[b]


def exp_pull_counts(d):
    seen = {}
    for r in table(d, "api_responses"):
        if r["endpoint"] != "image_stats":
            continue
        o, ok = loads(r["body"])
        parsed = ok and isinstance(o, dict)
        if not parsed:
            pc = None
        elif "pull_count" not in o:
            pc = "Not available"
        else:
            pc = text_of(o["pull_count"])
        image = re.sub(r"/$", "", r["url"].split("/v2/repositories/", 1)[1])
        seen[r["response_id"]] = (r["response_id"], image, r["status"], parsed, pc)
    return seen.values()


def exp_status(d):
    seen = {}
    for r in table(d, "api_responses"):
        _, ok = loads(r["body"])
        seen[r["response_id"]] = (r["endpoint"], r["status"], bool(r["body"]), ok)
    groups = defaultdict(lambda: [0, 0, 0])
    for e, s, b, ok in seen.values():
        g = groups[(e, s)]
        g[0] += 1
        g[1] += b
        g[2] += ok
    return [(e, s, *g) for (e, s), g in groups.items()]


def exp_latest(d):
    best = {}
    for r in table(d, "api_responses"):
        if r["endpoint"] != "image_stats":
            continue
        o, ok = loads(r["body"])
        if not (ok and isinstance(o, dict)) or type(o.get("pull_count")) is not int:
            continue
        image = re.sub(r"/$", "", r["url"].split("/v2/repositories/", 1)[1])
        k = (r["requested_at"], r["response_id"])
        if image not in best or k > best[image][0]:
            best[image] = (k, o["pull_count"])
    return [(i, pc, k[0], k[1]) for i, (k, pc) in best.items()]


def exp_dedup(d):
    groups = {}
    for r in table(d, "questions"):
        if r["prompt"] is None:
            continue
        n = " ".join(r["prompt"].lower().split())
        if not n:
            continue
        first, cnt = groups.get(n, (r["question_id"], 0))
        groups[n] = (min(first, r["question_id"]), cnt + 1)
    return [(n, f, c) for n, (f, c) in groups.items()]


def exp_corpus_dups(d):
    first = {}
    arts = sorted((r["article_id"], r["text"]) for r in table(d, "kb_articles"))
    for i, t in arts:
        if t is None or not t.strip():
            continue
        if t in first:
            yield i, first[t]
        else:
            first[t] = i


def embed(text):
    toks = re.findall(r"[^\W_]+", text.lower())
    if not toks:
        return None
    v = [0] * 256
    for tok in toks:
        v[int(hashlib.md5(tok.encode()).hexdigest()[:8], 16) % 256] += 1
    n = math.sqrt(sum(x * x for x in v))
    return np.array([x / n for x in v], dtype=np.float32)


def exp_top_k(d):
    store = {r["article_id"]: embed(r["text"]) for r in table(d, "kb_articles") if r["text"]}
    store = {k: v.astype(np.float64) for k, v in store.items() if v is not None}
    for q in table(d, "questions"):
        e = embed(q["prompt"]) if q["prompt"] else None
        if e is None:
            continue
        e = e.astype(np.float64)
        scored = sorted((-round(float(e @ v / (np.linalg.norm(e) * np.linalg.norm(v))), 6), a) for a, v in store.items())
        for rank, (s, a) in enumerate(scored[:3], start=1):
            yield q["question_id"], rank, a, -s


def exp_inventory(d):
    files = defaultdict(list)
    for r in table(d, "trip_lines"):
        files[r["filename"]].append((r["line_no"], r["line"].rstrip("\r")))
    groups = defaultdict(lambda: [0, 0, 0])
    for f, lines in files.items():
        m = re.match(r"^(yellow|green)_tripdata_([0-9]{4})-([0-9]{2})(_[0-9]+)?\.csv$", f)
        if not m:
            continue
        lines.sort()
        header = lines[0][1]
        g = groups[(m.group(1), int(m.group(2)), int(m.group(3)))]
        g[0] += 1
        g[1] += sum(1 for n, t in lines if n > 1 and t != "" and t != header)
        g[2] += len(lines) == 1
    return [(*k, *v) for k, v in groups.items()]


def exp_route(d):
    from loadstone.sources import trips as T
    files = defaultdict(list)
    for r in table(d, "trip_lines"):
        files[r["filename"]].append((r["line_no"], r["line"].rstrip("\r")))
    for f, lines in files.items():
        lines.sort()
        service = f.split("_tripdata")[0]
        layout = ",".join(T.SERVICES[service].layout) if service in T.SERVICES else None
        yield f, service, lines[0][1] == layout, sum(1 for n, _ in lines if n > 1)


def exp_column_profile(d):
    data = pq.read_table(os.path.join(d, "yellow_trips.parquet"))
    types = {"string": "string", "int64": "bigint", "double": "double", "timestamp[us]": "timestamp_ntz"}
    for i, f in enumerate(data.schema):
        col = data.column(f.name)
        yield i + 1, f.name, types[str(f.type)], len(col) - col.null_count, col.null_count


@pytest.mark.parametrize("folder", FOLDERS)
def test_retrieve_top_k(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = rows(retrieval.retrieve_top_k(spark, d))
    exp = [tuple(norm(x) for x in r) for r in exp_top_k(d)]
    assert len(got) == len(exp)
    for g, e in zip(sorted(got), sorted(exp)):
        assert g[:3] == e[:3] and abs(g[3] - e[3]) <= 1.5e-6


def split_fields(text):
    """Fields of a CSV line as (value, quoted); None when quotes are unbalanced
    or a quote appears inside an unquoted field."""
    out, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            out.append(("".join(buf), True))
            i = j + 1
            if i < n and text[i] != ",":
                return None
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            field = text[i:j]
            if '"' in field:
                return None
            out.append((field, False))
            i = j
        if i >= n:
            return out
        i += 1
        if i == n:
            out.append(("", False))
            return out


TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$")


def valid_time(v, fraction=True):
    import datetime as dt
    if not TIME.match(v) or (not fraction and "." in v):
        return False
    try:
        dt.datetime.strptime(v[:19], "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def files_of(d):
    files = defaultdict(list)
    for r in table(d, "trip_lines"):
        files[r["filename"]].append((r["line_no"], r["line"][:-1] if r["line"].endswith("\r") else r["line"]))
    for f in files:
        files[f].sort()
    return files


def fits(kind, v, quoted, int_bits=32):
    if not quoted and v == "":
        return True
    if kind == "text":
        return True
    if kind == "time":
        return valid_time(v)
    if kind == "integer":
        return bool(re.match(r"^[+-]?[0-9]+$", v)) and -2 ** (int_bits - 1) <= int(v) < 2 ** (int_bits - 1)
    return bool(NUMERIC_TEXT.match(v))


def kind_of(c):
    from loadstone.sources import trips as T
    if c in T.ID_COLUMNS or c in T.TEXT_COLUMNS:
        return "text"
    if c.endswith("_datetime"):
        return "time"
    if c in T.SMALL_INT_COLUMNS:
        return "integer"
    return "number"


def exp_strict(d):
    from loadstone.sources import trips as T
    for f, lines in files_of(d).items():
        service = T.SERVICES.get(f.split("_tripdata")[0])
        header = split_fields(lines[0][1]) if lines[0][0] == 1 else None
        first_bad = None
        data = [(n, t) for n, t in lines if n > 1]
        for n, t in data:
            fs = split_fields(t)
            bad = (fs is None or header is None or service is None or len(fs) != len(header)
                   or not all(fits(kind_of(c), v, q) for c, (v, q) in zip(service.layout, fs)))
            if bad:
                first_bad = n
                break
        yield f, first_bad is None, first_bad, len(data)


def exp_typed(d):
    from loadstone.sources import trips as T
    for f, lines in files_of(d).items():
        if not f.startswith("yellow_"):
            continue
        header = lines[0][1]
        names = [v for v, _ in split_fields(header)]
        for n, t in lines:
            if n == 1 or t == "" or t == header:
                continue
            fs = split_fields(t)
            if fs is None or len(fs) > len(names):
                continue
            by_name = dict(zip(names, [v for v, _ in fs]))
            out, ok = [], True
            for c in T.YELLOW_LAYOUT:
                v = by_name.get(c)
                v = None if v in ("", "NA") else v
                if v is None:
                    out.append(None)
                elif c in T.ID_COLUMNS or c in T.SMALL_INT_COLUMNS:
                    m = re.match(r"^([+-]?[0-9]+)(\.0*)?$", v)
                    ok = ok and bool(m) and -2 ** 63 <= int(m.group(1)) < 2 ** 63
                    out.append(int(m.group(1)) if m else None)
                elif c.endswith("_datetime"):
                    import datetime as dt
                    ok = ok and valid_time(v, fraction=False)
                    out.append(dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S") if valid_time(v, False) else None)
                elif c in T.TEXT_COLUMNS:
                    out.append(v)
                else:
                    ok = ok and bool(NUMERIC_TEXT.match(v))
                    out.append(float(v) if NUMERIC_TEXT.match(v) else None)
            if ok:
                yield (f, n, *out)


def exp_inferred(d):
    for f, lines in files_of(d).items():
        header = lines[0][1]
        names = [v for v, _ in split_fields(header)]
        cols = defaultdict(list)
        for n, t in lines:
            if n == 1 or t == "" or t == header:
                continue
            fs = split_fields(t)
            if fs is None:
                continue
            for i, (v, _) in enumerate(fs):
                if v != "":
                    cols[i].append(v)
        for i, name in enumerate(names):
            vs = cols.get(i, [])
            if vs and all(re.match(r"^[+-]?[0-9]+$", v) and -2 ** 63 <= int(v) < 2 ** 63 for v in vs):
                k = "bigint"
            elif vs and all(NUMERIC_TEXT.match(v) for v in vs):
                k = "double"
            elif vs and all(valid_time(v, fraction=False) for v in vs):
                k = "timestamp"
            else:
                k = "string"
            yield f, i + 1, name, k


RAW_CASES = [
    ("csv_scan_strict", raw_files.csv_scan_strict, exp_strict),
    ("csv_scan_typed", raw_files.csv_scan_typed, exp_typed),
    ("csv_scan_inferred", raw_files.csv_scan_inferred, exp_inferred),
]


@pytest.mark.parametrize("name,job,expected", RAW_CASES, ids=[c[0] for c in RAW_CASES])
@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_files_match_brute_force(spark, request, folder, name, job, expected):
    check(spark, request, folder, job, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_retrieve_top_k_approx_recall(spark, request, folder):
    d = request.getfixturevalue(folder)
    exact = list(exp_top_k(d))
    third = {}
    for q, _, _, s in exact:
        third[q] = min(third.get(q, 9.0), s)
    got = retrieval.retrieve_top_k_approx(spark, d).collect()
    by_q = defaultdict(list)
    for r in got:
        by_q[r.question_id].append(r)
    store_size = sum(1 for r in table(d, "kb_articles") if r["text"] and embed(r["text"]) is not None)
    assert set(by_q) == set(third)
    matched = 0
    for q, lst in by_q.items():
        assert len(lst) == min(3, store_size)
        assert len({r.article_id for r in lst}) == len(lst)
        matched += sum(1 for r in lst if r.score >= third[q] - 1e-9)
    assert matched >= 0.9 * len(exact)


def key_text(r, pickup="tpep_pickup_datetime", dropoff="tpep_dropoff_datetime"):
    def num(x):
        if x is None:
            return ""
        if x == 0:
            return "0"
        s = repr(x)
        return s[:-2] if s.endswith(".0") else s

    def ts(x):
        if x is None:
            return ""
        s = x.strftime("%Y-%m-%d %H:%M:%S")
        return s + ("." + f"{x.microsecond:06d}".rstrip("0") if x.microsecond else "")

    def i(x):
        return "" if x is None else str(x)

    return (i(r["VendorID"]) + ts(r[pickup]) + ts(r[dropoff]) + i(r["PULocationID"]) + i(r["DOLocationID"])
            + num(r["fare_amount"]) + num(r["trip_distance"]))


def yellow_keyed(d):
    from loadstone.sources import trips as T
    out = []
    for r in table(d, "yellow_trips"):
        k = hashlib.md5(key_text(r).encode()).hexdigest()
        t = tuple(0.0 if isinstance(r[c], float) and r[c] == 0 else r[c] for c in T.YELLOW_LAYOUT)
        out.append((r["filename"], r["line_no"], k, t))
    return out


def exp_collisions(d):
    from loadstone.sources import trips as T
    idx = [T.YELLOW_LAYOUT.index(c) for c in ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                                              "PULocationID", "DOLocationID", "fare_amount", "trip_distance")]
    by_key = defaultdict(list)
    for _, _, k, t in yellow_keyed(d):
        by_key[k].append(t)
    for k, ts in by_key.items():
        variants = set(ts)
        if len(variants) > 1:
            yield k, len(ts), len(variants), len({tuple(t[i] for i in idx) for t in variants}) > 1


def exp_lost(d):
    rows_ = yellow_keyed(d)
    kept = {}
    for f, _, k, _ in rows_:
        kept[k] = min(kept.get(k, f), f)
    held = {(k, t) for f, _, k, t in rows_ if f == kept[k]}
    for f, n, k, t in rows_:
        if f != kept[k] and (k, t) not in held:
            yield f, n, k, kept[k]


@pytest.mark.parametrize("folder", FOLDERS)
def test_key_reports(spark, request, folder):
    check(spark, request, folder, trip_reports.key_collision_report, exp_collisions)
    check(spark, request, folder, trip_reports.lost_update_report, exp_lost)


@pytest.mark.parametrize("folder", FOLDERS)
def test_column_distinct_estimates_within_five_percent(spark, request, folder):
    d = request.getfixturevalue(folder)
    data = pq.read_table(os.path.join(d, "yellow_trips.parquet")).to_pydict()
    got = {r.column_name: (r.non_null, r.distinct_estimate) for r in trip_reports.column_profile_approx(spark, d).collect()}
    for c, values in data.items():
        vals = [0.0 if isinstance(v, float) and v == 0 else v for v in values if v is not None]
        exact = len(set(vals))
        assert got[c][0] == len(vals)
        assert abs(got[c][1] - exact) <= 0.05 * exact, c


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_keys_per_day_within_five_percent(spark, request, folder):
    d = request.getfixturevalue(folder)
    days = defaultdict(list)
    for r in table(d, "yellow_trips"):
        day = r["tpep_pickup_datetime"].date() if r["tpep_pickup_datetime"] else None
        days[day].append(hashlib.md5(key_text(r).encode()).hexdigest())
    got = {r.pickup_date: (r.rows, r.distinct_keys_estimate) for r in trip_reports.distinct_keys_per_day_approx(spark, d).collect()}
    assert set(got) == set(days)
    for day, keys in days.items():
        exact = len(set(keys))
        assert got[day][0] == len(keys)
        assert abs(got[day][1] - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_fare_quantiles_within_one_percent_of_rank(spark, request, folder):
    d = request.getfixturevalue(folder)
    months = defaultdict(list)
    for r in table(d, "yellow_trips"):
        if r["fare_amount"] is not None:
            months[re.search(r"_tripdata_([0-9]{4}-[0-9]{2})", r["filename"]).group(1)].append(r["fare_amount"])
    got = {r.month: r for r in trip_reports.fare_quantiles_by_month_approx(spark, d).collect()}
    for m, fares in months.items():
        fares.sort()
        n = len(fares)
        assert got[m].fares == n
        for q, v in ((0.5, got[m].p50), (0.95, got[m].p95)):
            target = math.ceil(q * n)
            lo = fares.index(v) + 1
            hi = n - fares[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_landing(spark, request, folder):
    d = request.getfixturevalue(folder)
    expected = []
    for f, lines in files_of(d).items():
        header = lines[0][1]
        expected += [(f, t) for n, t in lines if n > 1 and t != header]
    assert same_rows(rows(raw_files.raw_landing(spark, d)), expected)


def exp_category(d):
    from decimal import ROUND_HALF_UP, Decimal
    groups = {}
    for _, _, p in products(d):
        cat = "N/A" if "category" not in p else text_of(p["category"])
        g = groups.setdefault(cat, [Decimal(0), 0])
        v = price_of(p)
        if v is not None:
            g[0] += Decimal(repr(v))
            g[1] += 1
    out = [(c, float((s / n).quantize(Decimal("0.01"), ROUND_HALF_UP)) if n else None) for c, (s, n) in groups.items()]
    return sorted(out, key=lambda r: (r[1] is None, -(r[1] or 0), r[0] is None, r[0] or ""))


def exp_external(d):
    import datetime as dt
    from decimal import Decimal, InvalidOperation

    from loadstone.sources import trips as T
    for f, lines in files_of(d).items():
        if not f.startswith("yellow_"):
            continue
        header = split_fields(lines[0][1])
        out, failed = [], False
        for n, t in lines:
            if n == 1:
                continue
            fs = split_fields(t)
            if fs is None or len(fs) < len(header):
                failed = True
                break
            row = []
            for c, (v, q) in zip(T.YELLOW_LAYOUT, fs):
                if not q and v == "":
                    row.append(None)
                    continue
                kind = T.warehouse_type(c)
                if kind == "string":
                    row.append(v)
                elif kind == "timestamp":
                    if not valid_time(v):
                        failed = True
                        break
                    row.append(dt.datetime.strptime(v[:19], "%Y-%m-%d %H:%M:%S"))
                elif kind == "bigint":
                    if not re.match(r"^[+-]?[0-9]+$", v):
                        failed = True
                        break
                    row.append(int(v))
                else:
                    try:
                        row.append(Decimal(v).quantize(Decimal("0.000000001")) if NUMERIC_TEXT.match(v) else None)
                    except InvalidOperation:
                        row.append(None)
                    if row[-1] is None:
                        failed = True
                        break
            if failed:
                break
            out.append((f, n, *row))
        if not failed:
            yield from out


@pytest.mark.parametrize("folder", FOLDERS)
def test_external_table(spark, request, folder):
    check(spark, request, folder, raw_files.csv_external_table, exp_external)


def exp_quality(d):
    from loadstone.sources import trips as T
    for f, lines in files_of(d).items():
        service = T.SERVICES.get(f.split("_tripdata")[0])
        header = lines[0][1]
        hfields = split_fields(header)
        counts = Counter()
        data = [(n, t) for n, t in lines if n > 1]
        for n, t in data:
            fs = split_fields(t)
            if service is None:
                reason = "unknown_service"
            elif fs is None:
                reason = "malformed"
            elif len(fs) != len(hfields):
                reason = "field_count"
            else:
                reason = next((f"bad_{kind_of(c)}" for c, (v, q) in zip(service.layout, fs)
                               if not fits(kind_of(c), v, q)), None)
            counts[reason] += 1
        yield (f, len(data), sum(1 for _, t in data if t == ""), sum(1 for _, t in data if t == header),
               counts["field_count"], counts["malformed"], counts["bad_time"], counts["bad_integer"],
               counts["bad_number"], counts["unknown_service"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_file_quality(spark, request, folder):
    check(spark, request, folder, raw_files.raw_file_quality, exp_quality)


def exp_bulk_month(d):
    typed = sorted((r for r in exp_typed(d) if re.match(r"^yellow_tripdata_2021-01(_[0-9]+)?\.csv$", r[0])),
                   key=lambda r: (r[0], r[1]))
    return [(i, *r[2:]) for i, r in enumerate(typed)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_bulk_load_month_and_chunks(spark, request, folder):
    check(spark, request, folder, raw_files.bulk_load_month, exp_bulk_month)
    d = request.getfixturevalue(folder)
    n = len(exp_bulk_month(d))
    chunks = [(c + 1, min(100000, n - c * 100000)) for c in range(math.ceil(n / 100000))]
    assert [tuple(r) for r in raw_files.chunk_sizes(spark, d).collect()] == chunks


@pytest.mark.parametrize("folder", FOLDERS)
def test_identity_jobs(spark, request, folder):
    d = request.getfixturevalue(folder)
    trips = [tuple(r.values()) for r in table(d, "yellow_trips")]
    month = [t + (re.search(r"_tripdata_([0-9]{4}-[0-9]{2})", t[0]).group(1),) for t in trips]
    assert same_rows(rows(trip_reports.parquet_sink(spark, d)), [tuple(norm(x) for x in r) for r in month])
    zones = [tuple(r.values()) for r in table(d, "zones")]
    assert same_rows(rows(raw_files.bulk_load_zones(spark, d)), [tuple(norm(x) for x in r) for r in zones])


@pytest.mark.parametrize("folder", FOLDERS)
def test_embeddings_and_store(spark, request, folder):
    d = request.getfixturevalue(folder)
    expected = {}
    for src, name, id_col, text_col in (("article", "kb_articles", "article_id", "text"),
                                        ("question", "questions", "question_id", "prompt")):
        for r in table(d, name):
            e = embed(r[text_col]) if r[text_col] else None
            if e is not None:
                expected[(src, r[id_col])] = e
    got = {(r.source, r.id): np.array(r.embedding) for r in retrieval.embed_text(spark, d).collect()}
    assert set(got) == set(expected)
    assert all(np.allclose(got[k], expected[k], atol=1e-6) for k in got)
    store = {r.article_id: (r.segment_id, r.text) for r in retrieval.document_index_build(spark, d).collect()}
    texts = {r["article_id"]: r["text"] for r in table(d, "kb_articles")}
    assert store == {a: (0, texts[a]) for (s, a) in expected if s == "article"}
