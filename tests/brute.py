"""Row-at-a-time reference implementations of the parsing rules, used only to
check the Spark expressions on small inputs."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from cardflow.schema import NA_TOKENS

NA = set(NA_TOKENS)
DEC = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
ISO = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?")
US = re.compile(r"([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})")
WS = " \t\n\x0b\f\r"


def missing(s):
    return s is None or s in NA


def parse_id(s):
    if missing(s):
        return None, "missing"
    t = s.strip(WS)
    if not DEC.fullmatch(t):
        return None, "invalid"
    v = int(Decimal(t))
    if not -(2**31) <= v <= 2**31 - 1:
        return None, "invalid"
    return v, "ok"


def parse_amount(s):
    if missing(s):
        return None, "missing"
    t = s.replace("$", "")
    if re.fullmatch(r"[+-]?nan", t, re.I):
        return None, "missing"
    if not DEC.fullmatch(t):
        return None, "invalid"
    d = Decimal(t)
    if abs(d) >= Decimal("1e9"):
        return None, "overflow"
    d = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if abs(d) > Decimal("99999999.99"):
        return None, "overflow"
    return d, "ok"


def parse_date(s):
    if missing(s):
        return None
    m = ISO.fullmatch(s)
    if m:
        try:
            return datetime.strptime(m.group(1) + " " + m.group(2), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    m = US.fullmatch(s)
    if m:
        mo, d, y, h, mi = (int(x) for x in m.groups())
        try:
            return datetime(y, mo, d, h, mi)
        except ValueError:
            return None
    return None


def parse_chip(s):
    if s is None:
        return True
    if s.lower() == "false":
        return False
    t = s.strip(WS)
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t) != 0
    return True


LIMITS = {"client_id": 50, "card_id": 50, "merchant_id": 50, "merchant_city": 100, "merchant_state": 2, "zip": 10}


def fit_text(s, limit):
    if missing(s):
        return None, False
    if len(s) <= limit:
        return s, False
    if len(s.rstrip(" ")) <= limit:
        return s[:limit], False
    return None, True
