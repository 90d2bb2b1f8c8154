"""Row-at-a-time Python model of the feed's rules, used only to check the Spark jobs.

Every function works on plain Python values, one record at a time, written
straight from the rules in the operator docstrings.
"""

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$")
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
HEX = r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})"
UUID = re.compile(rf"^(?:{HEX}|\{{{HEX}\}}|[uU][rR][nN]:[uU][uU][iI][dD]:{HEX})$")

POSITIVE = {"rallies", "wins", "lifts", "strong"}
NEGATIVE = {"slumps", "loses", "cuts", "weak"}


def white(c: str) -> bool:
    return c.isspace() or "\x1c" <= c <= "\x1f"


def is_blank(s: str) -> bool:
    return all(white(c) for c in s)


def epoch_time(n: Decimal):
    micros = n * 1_000_000 if abs(n) < Decimal("2e10") else n * 1_000
    try:
        return EPOCH + dt.timedelta(microseconds=int(micros))
    except OverflowError:
        return None


def parse_time(text: str):
    """ISO-8601 date-time (no zone = UTC) or decimal epoch value; else None."""
    if DECIMAL.fullmatch(text):
        try:
            return epoch_time(Decimal(text))
        except InvalidOperation:
            return None
    if ISO.fullmatch(text):
        frac = re.search(r"\.([0-9]+)", text)
        t = text
        if frac and len(frac.group(1)) > 6:
            t = text.replace(frac.group(0), "." + frac.group(1)[:6])
        try:
            v = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
        except ValueError:
            return None
        return v if v.tzinfo else v.replace(tzinfo=UTC)
    return None


def load_object(text):
    """(dict or None, repeated-member flag of the outermost object)."""
    if text is None:
        return None, False
    repeats = []

    def pairs(items):
        repeats.append(len(items) != len({k for k, _ in items}))
        return dict(items)

    try:
        o = json.loads(text, object_pairs_hook=pairs)
    except (ValueError, RecursionError):
        return None, False
    if not isinstance(o, dict):
        return None, False
    return o, repeats[-1]


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def decode(text):
    """Lenient decode: (id, headline, source, timestamp)."""
    o, _ = load_object(text)
    if o is None:
        return (None, None, None, None)
    ts = o.get("timestamp")
    if isinstance(ts, bool) or ts is None or isinstance(ts, (dict, list)):
        t = None
    elif isinstance(ts, (int, float)):
        t = epoch_time(Decimal(str(ts)))
    else:
        t = parse_time(ts)
    return (as_text(o.get("id")), as_text(o.get("headline")), as_text(o.get("source")), t)


def jtype(o, m):
    if m not in o:
        return None
    v = o[m]
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "BOOLEAN"
    if isinstance(v, str):
        return "STRING"
    if isinstance(v, (int, float)):
        return "NUMBER"
    return "OTHER"


def errors(body):
    """List of (field, code) for a request body; empty when valid."""
    o, dup = load_object(body)
    if o is None or dup:
        return [("body", "malformed")]
    out = []
    t = {m: jtype(o, m) for m in ("id", "headline", "source", "timestamp")}
    for m in ("id", "headline", "source", "timestamp"):
        if t[m] in (None, "NULL"):
            out.append((m, "missing"))
            continue
        if m in ("id", "headline", "source") and t[m] != "STRING":
            out.append((m, "wrong_type"))
            continue
        if m == "timestamp" and t[m] not in ("STRING", "NUMBER"):
            out.append((m, "wrong_type"))
            continue
        v = o[m]
        if m == "id" and not UUID.fullmatch(v):
            out.append((m, "bad_uuid"))
        if m == "headline" and is_blank(v):
            out.append((m, "blank"))
        if m == "timestamp" and (parse_time(v) if t[m] == "STRING" else epoch_time(Decimal(str(v)))) is None:
            out.append((m, "bad_time"))
    return out


def canonical(raw):
    if raw is None or not UUID.fullmatch(raw):
        return None
    h = raw
    if h.lower().startswith("urn:uuid:"):
        h = h[9:]
    h = h.strip("{}").replace("-", "").lower()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def event_of(body):
    o, _ = load_object(body)
    ts = o["timestamp"]
    t = epoch_time(Decimal(str(ts))) if not isinstance(ts, str) else parse_time(ts)
    return (canonical(o["id"]), o["headline"], o["source"], t)


def verdicts(requests, seen):
    """requests: list of (seq, body) ; seen: iterable of ids. -> {seq: (id, verdict)}"""
    claimed = {canonical(s) for s in seen} - {None}
    out = {}
    for seq, body in sorted(requests):
        if errors(body):
            out[seq] = (None, "rejected")
            continue
        cid = event_of(body)[0]
        if cid in claimed:
            out[seq] = (cid, "duplicate")
        else:
            claimed.add(cid)
            out[seq] = (cid, "accepted")
    return out


def lower(s):
    return s.lower()


def tokens(h):
    return h.lower().split(" ")


def wordlist(h):
    if h is None:
        return 0, "neutral"
    s = sum((t in POSITIVE) - (t in NEGATIVE) for t in tokens(h))
    return s, ("positive" if s > 0 else "negative" if s < 0 else "neutral")


def silver_valid(h, src, ts):
    return h is not None and h != "" and ts is not None and src is not None
