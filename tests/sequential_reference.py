"""A plain-Python, one-file-at-a-time model of the load, for checking the Spark jobs.

It reads the landing tables with pandas and replays the files in order with
dictionaries: the slow, obvious version of what the Spark plan computes in
one pass.  Only meant for the small test folders.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re

import pandas as pd

REQUIRED = ["name", "asof", "volume", "close_usd", "sector_level1", "sector_level2"]
ALLOWED = REQUIRED + ["#", "mktcap_usd"]
MEASURES = ["volume", "close_usd", "mktcap_usd"]

DATE_TEXT = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?$")
WHOLE = re.compile(r"^[+-]?\d+(?:\.0*)?$")
DECIMAL = re.compile(r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$")


def strip(s):
    return None if s is None else s.strip()


def split_csv(line: str) -> list:
    """Fields of one CSV line; a quoted field may hold commas and doubled quotes.

    An empty unquoted field is None, a quoted empty field is ''.
    """
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            j = line.find(",", i)
            out.append("".join(buf))
            if j < 0:
                return out
            i = j + 1
        else:
            j = line.find(",", i)
            field = line[i:] if j < 0 else line[i:j]
            out.append(field if field != "" else None)
            if j < 0:
                return out
            i = j + 1


def parse_date(s):
    m = DATE_TEXT.match(s or "")
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def read_files(root: str):
    """[(file_id, path, landed_at, status, reader, header, rows, sha256)] in apply order."""
    ff = pd.read_parquet(f"{root}/feed_files.parquet")
    lines = pd.read_parquet(f"{root}/feed_lines.parquet")
    cells = pd.read_parquet(f"{root}/sheet_cells.parquet")
    files = ff.sort_values("listed_at").groupby("file_id", as_index=False).first()
    files["landed_at"] = ff.groupby("file_id")["landed_at"].min().reindex(files["file_id"]).values
    files = files.sort_values(["landed_at", "file_id"])
    by_lines = {k: g.sort_values("line_no") for k, g in lines.groupby("file_id")}
    by_cells = {k: g for k, g in cells.groupby("file_id")}
    out = []
    for f in files.itertuples():
        suffix = f.path.rsplit(".", 1)[-1].lower() if "." in f.path else None
        reader = {"csv": "csv", "xlsx": "xlsx"}.get(suffix)
        header, rows, sha = None, [], None
        if reader is None:
            status = "unsupported"
        elif reader == "csv":
            g = by_lines.get(f.file_id)
            status = "readable" if g is not None else "missing"
            if g is not None:
                content = "".join(t + "\n" for t in g["text"])
                sha = hashlib.sha256(content.encode("utf-8")).hexdigest()
                texts = [t[:-1] if t.endswith("\r") else t for t in g["text"]]
                texts[0] = texts[0].lstrip("﻿") if texts[0].startswith("﻿") else texts[0]
                header = split_csv(texts[0])
                for no, t in zip(g["line_no"].iloc[1:], texts[1:]):
                    if t != "":
                        rows.append((int(no), split_csv(t)))
        else:
            g = by_cells.get(f.file_id)
            first = None if g is None else g[g["sheet_index"] == 0]
            status = "readable" if first is not None and len(first) else "missing"
            if status == "readable":
                ordered = g.sort_values(["sheet_index", "row_no", "col_no"])
                content = "".join(f"{a}\t{b}\t{c}\t{d}\t{e}\n" for a, b, c, d, e in
                                  ordered[["sheet_index", "row_no", "col_no", "kind", "text"]].itertuples(index=False))
                sha = hashlib.sha256(content.encode("utf-8")).hexdigest()
                h = first[first["row_no"] == 1]
                width = int(h["col_no"].max()) if len(h) else 0
                hm = dict(zip(h["col_no"], h["text"]))
                header = [hm.get(i) for i in range(1, width + 1)]
                for r, rg in first[first["row_no"] > 1].groupby("row_no"):
                    cm = dict(zip(rg["col_no"], rg["text"]))
                    width_r = max(cm)
                    rows.append((int(r), [cm.get(i) for i in range(1, max(width_r, width) + 1)]))
        out.append((int(f.file_id), f.path, status, reader, header, rows, sha))
    return out


def check_and_clean(header, rows, extra=()):
    """(reason, detail, clean rows {(name, asof): (seq, values)}, measures) for one readable file.

    ``extra`` names measures that the contract allows besides the usual ones.
    """
    names = [strip(n or "") for n in header]
    missing = sorted(set(REQUIRED) - set(names))
    unknown = sorted(set(names) - set(ALLOWED) - set(extra))
    if missing:
        return "required", ",".join(missing), None, None
    if unknown:
        return "unrecognized", ",".join(unknown), None, None
    pos = {c: names.index(c) for c in [*REQUIRED, "mktcap_usd", *extra] if c in names}
    bad = []
    typed = []
    for no, fields in rows:
        def get(c):
            i = pos.get(c)
            return fields[i] if i is not None and i < len(fields) else None
        rec = {}
        for c in pos:
            raw = get(c)
            v = strip(raw)
            ok = True
            if c in ("name", "sector_level1", "sector_level2"):
                ok = raw is not None
            elif c == "asof":
                ok = raw is not None and parse_date(v) is not None
            elif c == "volume":
                ok = raw is None or v == "" or bool(WHOLE.match(v))
            else:
                ok = raw is None or v == "" or bool(DECIMAL.match(v))
            if not ok:
                bad.append((no, c))
            rec[c] = v
        typed.append((no, rec))
    if bad:
        return "bad_value", min(bad)[1], None, None
    clean = {}
    for no, rec in typed:
        vol = rec.get("volume")
        vol = None if vol in (None, "") else int(re.sub(r"\.0*$", "", vol))
        close = rec.get("close_usd")
        close = None if close in (None, "") else float(close)
        mk = rec.get("mktcap_usd")
        mk = None if mk in (None, "") else float(mk)
        key = (rec["name"], parse_date(rec["asof"]))
        if key not in clean or clean[key][0] < no:
            more = [float(rec[c]) if rec.get(c) else None for c in extra]
            clean[key] = (no, vol, close, mk, rec["sector_level1"], rec["sector_level2"], *more)
    measures = [m for m in MEASURES if m in pos]
    return None, None, clean, measures


def replay(root: str, files=None, extra=()):
    """Load every file in order; returns (prices, companies, sectors, ledger, rejected).

    ``files`` replaces the files read from ``root``.  ``extra`` names measures that a second
    load of all files allows besides the usual ones.
    """
    prices, companies, sectors, ledger, rejected = {}, {}, {}, [], {}
    applied = set()
    run_id = 0
    files = read_files(root) if files is None else files
    for number, (file_id, path, status, reader, header, rows, sha) in enumerate([*files, *(files if extra else [])]):
        allowed = extra if number >= len(files) else ()
        if status != "readable":
            rejected[file_id] = (status, None)
            continue
        reason, detail, clean, measures = check_and_clean(header, rows, allowed)
        if reason:
            rejected[file_id] = (reason, detail)
            continue
        if sha in applied:
            continue
        applied.add(sha)
        run_id += 1
        last_sector = {}
        for (name, asof), (seq, vol, close, mk, s1, s2, *more) in clean.items():
            sectors.setdefault((s1, s2), run_id)
            if name not in last_sector or last_sector[name][0] < seq:
                last_sector[name] = (seq, (s1, s2))
            old = prices.get((name, asof), {})
            new = dict(old)
            new["volume"], new["close_usd"] = vol, close
            if "mktcap_usd" in measures:
                new["mktcap_usd"] = mk
            new |= {c: v for c, v in zip(allowed, more) if c in map(strip, header)}
            prices[(name, asof)] = new
        for name, (_, pair) in last_sector.items():
            first = companies.get(name, (None, run_id))[1]
            companies[name] = (pair, first)
        cols = ",".join(n for n in (strip(h or "") for h in header) if n != "#")
        ledger.append((run_id, file_id, path, sha, cols, len(clean)))
    return prices, companies, sectors, ledger, rejected
