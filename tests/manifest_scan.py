"""A plain-Python reading of the manifest feed, character by character, used
by the tests as an independent brute-force answer for the Spark parser."""

from __future__ import annotations

import re

MISSING = {"", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "n/a", "<NA>", "#N/A"}
INTS = {"PassengerId": "passenger_id", "Survived": "survived", "Pclass": "pclass", "SibSp": "sibsp",
        "Parch": "parch"}
DECS = {"Age": "age", "Fare": "fare"}
TEXTS = {"Name": "name", "Sex": "sex", "Ticket": "ticket", "Cabin": "cabin", "Embarked": "embarked"}
INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
LIMITS = {"passenger_id": 2**63, "survived": 2**31, "pclass": 2**31, "sibsp": 2**31, "parch": 2**31}


def split_fields(line: str):
    """(values, unterminated): scan fields; a field starting with a quote runs
    to its closing quote, with doubled quotes inside."""
    out, i, n, bad = [], 0, len(line), False
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            if closed and (j == n or line[j] == ","):
                out.append("".join(buf))
                i = j
            elif not closed:
                out.append(line[i:])
                bad = True
                i = n
            else:
                k = line.find(",", i)
                k = n if k < 0 else k
                out.append(line[i:k])
                i = k
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            out.append(line[i:k])
            i = k
        if i >= n:
            break
        i += 1
        if i == n:
            out.append("")
            break
    return out, bad


def parse(rows):
    """rows: (file_name, line_no, line, landed_at). Returns (good, bad) dicts
    keyed by (file_name, line_no)."""
    once = {}
    for f, no, line, landed in rows:
        key = (f, no)
        if key not in once or landed < once[key][1]:
            once[key] = (line, landed)
    headers = {}
    for (f, no), (line, _) in once.items():
        if no == 1:
            headers[f] = split_fields(line[:-1] if line.endswith("\r") else line)[0]
    good, bad = {}, {}
    for (f, no), (line, landed) in once.items():
        text = line[:-1] if line.endswith("\r") else line
        if no == 1 or text == "":
            continue
        vals, _ = split_fields(text)
        # a quote opened and never closed: quotes toggle, so an odd count
        unterminated = text.count('"') % 2 == 1
        head = headers.get(f)
        if unterminated:
            bad[(f, no)] = ("unterminated_quote", line, landed)
            continue
        if head is None or len(vals) != len(head):
            bad[(f, no)] = ("field_count", line, landed)
            continue
        rec = dict(zip(head, vals))
        row, broken = {}, False
        for h, c in INTS.items():
            v = rec.get(h)
            t = None if v is None else v.strip()
            if t is None or t in MISSING:
                row[c] = None
            elif INT_RE.fullmatch(t) and -LIMITS[c] <= int(t) < LIMITS[c]:
                row[c] = int(t)
            else:
                broken = True
        for h, c in DECS.items():
            v = rec.get(h)
            t = None if v is None else v.strip()
            if t is None or t in MISSING:
                row[c] = None
            elif DEC_RE.fullmatch(t):
                row[c] = float(t)
            else:
                broken = True
        for h, c in TEXTS.items():
            v = rec.get(h)
            row[c] = None if v is None or v in MISSING else v
        if broken:
            bad[(f, no)] = ("bad_number", line, landed)
        else:
            good[(f, no)] = row
    return good, bad
