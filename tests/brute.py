"""A plain-Python, single-process reading of the candidate load, written
independently of the Spark jobs, used as the expected result in tests."""

from __future__ import annotations

import csv
import datetime
import fnmatch
import re
from collections import defaultdict

import pyarrow.parquet as pq

AS_OF = 2017
MONTHS = {m: i for i, m in enumerate(["JAN", "FEV", "MAR", "ABR", "MAI", "JUN", "JUL", "AGO", "SET", "OUT", "NOV", "DEZ"], 1)}
FILE_RE = re.compile(r"(\d\d\d\d)_(..).txt\Z", re.DOTALL)


def fields(raw: bytes) -> list[str]:
    text = raw.decode("latin-1")
    if text.endswith("\r"):
        text = text[:-1]
    return next(csv.reader([text], delimiter=";", quotechar='"', skipinitialspace=True, escapechar="\\"), [])


def at(f: list[str], pos: int):
    return f[pos - 1] if 1 <= pos <= len(f) else None


def cpf(raw):
    if raw is None:
        return None
    d = "".join(ch for ch in raw if "0" <= ch <= "9")
    if len(d) != 11:
        return None
    n = [int(c) for c in d]
    for k in (9, 10):
        r = sum(n[i] * (k + 1 - i) for i in range(k)) % 11
        if n[k] != (0 if r < 2 else 11 - r):
            return None
    return d


def parts(raw, last_day=30):
    """Reads a date from left to right, character by character."""
    if raw is None:
        return None
    left = list(raw.strip(" \t\n\v\f\r"))

    def run(kind, most):
        taken = ""
        while left and len(taken) < most and left[0].isascii() and kind(left[0]):
            taken += left.pop(0)
        return taken

    day = run(str.isdigit, 2)
    run("-/".__contains__, 1)
    month = run(str.isalpha, len(left)) or run(str.isdigit, 2)
    run("-/".__contains__, 1)
    year = run(str.isdigit, 4)
    if left or len(day) != 2 or len(month) < 1 or (month[0].isdigit() and len(month) != 2) or len(year) not in (2, 4):
        return None
    day, year = int(day), int(year) + (1900 if len(year) == 2 else 0)
    month = int(month) if month.isdigit() else MONTHS.get(month[:3].upper(), 0)
    return [day, month, year] if 1 <= day <= last_day and 1 <= month <= 12 and year < AS_OF else []


def date(raw, last_day=30):
    p = parts(raw, last_day)
    if not p or p[2] < 100:
        return None
    try:
        return datetime.date(p[2], p[1], p[0])
    except ValueError:
        return None


def trim(name):
    return "" if name is None else name.strip(" ")


class Load:
    def __init__(self, folder: str):
        paths = pq.read_table(f"{folder}/cand_files.parquet").column("path").to_pylist()
        manifest = sorted(p for p in paths if fnmatch.fnmatchcase(p.rsplit("/", 1)[-1], "consulta_cand*.*"))
        self.sources = {}
        for i, p in enumerate(manifest, 1):
            m = FILE_RE.search(p)
            if m:
                self.sources[p.rsplit("/", 1)[-1]] = {"id": i, "year": m.group(1), "state": m.group(2)}
        self.by_id = {s["id"]: dict(s, data_item=k) for k, s in self.sources.items()}
        lines = pq.read_table(f"{folder}/cand_lines.parquet").to_pylist()
        self.staged = []
        for row in lines:
            src = self.sources.get(row["data_item"])
            if src is None:
                continue
            f = fields(row["raw"])
            self.staged.append(
                {
                    "line_id": row["line_id"],
                    "source_id": src["id"],
                    "name": at(f, 11),
                    "cpf_raw": at(f, 14),
                    "birth_raw": at(f, 27),
                    "election_year": at(f, 3),
                    "state": at(f, 6),
                    "ballot_name": at(f, 15),
                    "voter_id": at(f, 28),
                    "sex": at(f, 31),
                }
            )
        for s in self.staged:
            s["clean_name"] = trim(s["name"])
            s["cpf"] = cpf(s["cpf_raw"])
            s["birthdate"] = date(s["birth_raw"])
        self.valid = [s for s in self.staged if s["cpf"] and s["birthdate"]]
        groups = defaultdict(list)
        for s in self.valid:
            groups[(s["clean_name"], s["birthdate"])].append(s)
        self.persons = {
            k: {
                "source_id": max(r["source_id"] for r in g),
                "source_ids": sorted({r["source_id"] for r in g}),
                "vatid_cpfs": sorted({r["cpf"] for r in g}),
            }
            for k, g in groups.items()
        }
        self.groups = groups

    def person_rows(self):
        return sorted(
            ((k[0], k[1], p["source_id"], tuple(p["source_ids"]), tuple(p["vatid_cpfs"])) for k, p in self.persons.items()),
            key=repr,
        )

    def clusters(self):
        parent = {k: k for k in self.persons}

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        owner = {}
        for k, p in self.persons.items():
            for c in p["vatid_cpfs"]:
                if c in owner:
                    a, b = find(k), find(owner[c])
                    if a != b:
                        parent[max(a, b)] = min(a, b)
                else:
                    owner[c] = k
        members = defaultdict(list)
        for k in self.persons:
            members[find(k)].append(k)
        out = []
        for group in members.values():
            smallest = min(group)
            out += [(k[0], k[1], smallest[0], smallest[1], len(group)) for k in group]
        return sorted(out, key=repr)
