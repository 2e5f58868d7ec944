"""Cleaning expressions against plain-Python versions of the same rules, on
generated text (made up for the test: dates, prices and ids with odd spacing,
separators and junk)."""

import datetime as dt
import random
import re

from tessera.functions import cleaning as c

WS = " \t\n\r\f\v"
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
MAX_LONG = 2 ** 63 - 1


def py_long(s):
    if s is None:
        return None
    t = s.strip(WS)
    return int(t) if re.fullmatch(r"[0-9]+", t) and int(t) <= MAX_LONG else None


def py_price(s):
    if s is None:
        return None
    t = re.sub(r"[^0-9 ]", "", s).strip(" ")
    return int(t) if re.fullmatch(r"[0-9]+", t) and int(t) <= MAX_LONG else None


def py_date(s):
    if s is None:
        return None
    t = s.strip(WS)
    m = (re.fullmatch(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", t)
         or re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", t))
    if m:
        y, mo, d = (int(x) for x in m.groups())
    else:
        m = re.fullmatch(r"([0-9]{4})-([A-Za-z]{3})-([0-9]{1,2})", t)
        if not m or m.group(2).lower() not in MONTHS:
            return None
        y, mo, d = int(m.group(1)), MONTHS.index(m.group(2).lower()) + 1, int(m.group(3))
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def _pad(rng, s):
    return rng.choice(["", " ", "\t", "  "]) + s + rng.choice(["", " ", "\n", " \t"])


def _dates(rng, n):
    out = []
    for _ in range(n):
        y, m, d = rng.randrange(1950, 2050), rng.randrange(0, 14), rng.randrange(0, 33)
        mm = rng.choice([str(m), f"{m:02d}"])
        dd = rng.choice([str(d), f"{d:02d}"])
        mon = rng.choice(MONTHS + ["sept", "foo", "Mai"])
        mon = rng.choice([mon, mon.upper(), mon.capitalize()])
        form = rng.choice([f"{y}/{mm}/{dd}", f"{y}-{mm}-{dd}", f"{y}-{mon}-{dd}", f"{y}/{mm}-{dd}",
                           f"{dd}.{mm}.{y}", f"{y}-{mm}-{dd} 10:00", str(y), "", f"{y}{mm}{dd}"])
        out.append(_pad(rng, form))
    return out


def _prices(rng, n):
    out = []
    for _ in range(n):
        v = str(rng.randrange(0, 5000))
        form = rng.choice([v, f"${v}", f"{v}$", f"{v} USD", f"-{v}", f"{v}.50", f"1,{v}", "USD", "",
                           f"{v} {v}", "9" * rng.randrange(18, 24), f" {v} ", "free"])
        out.append(form)
    return out


def _ids(rng, n):
    out = []
    for _ in range(n):
        v = str(rng.randrange(0, 10 ** rng.randrange(1, 21)))
        form = rng.choice([v, f"00{v}", f" {v} ", f"{v}a", f"-{v}", f"+{v}", "", f"{v} {v}", "9" * 19])
        out.append(_pad(rng, form) if rng.random() < 0.3 else form)
    return out


def test_generated_text_cleans_like_the_python_rules(spark):
    rng = random.Random(17)
    dates, prices, ids = _dates(rng, 400), _prices(rng, 400), _ids(rng, 400)
    rows = list(zip(dates, prices, ids)) + [(None, None, None)]
    df = spark.createDataFrame(rows, "d string, p string, i string")
    got = df.select("d", "p", "i", c.clean_date("d").alias("cd"), c.clean_price("p").alias("cp"),
                    c.clean_long("i").alias("ci")).collect()
    for r in got:
        assert r.cd == py_date(r.d), r.d
        assert r.cp == py_price(r.p), r.p
        assert r.ci == py_long(r.i), r.i
