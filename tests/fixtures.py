"""Small hand-made bar files. All values are invented for the tests."""

from __future__ import annotations

import os

HEADER = "Date,Open,High,Low,Close,AdjClose,Volume"

# Clean: a year boundary, close differing from adjclose, float32 rounding, a header-only file.
CLEAN = {
    "AAA.csv": [
        HEADER,
        "2021-12-30,10.0,12.0,9.0,11.0,10.0,100",
        "2021-12-31,11.0,22.0,10.0,21.0,20.0,300",
        "2022-01-03,21.0,32.0,20.0,31.0,30.5,200",
    ],
    "BBB.csv": [HEADER, "2021-12-31,10.0,11.0,9.5,10.5,10.1,50"],
    "EMPTY.csv": [HEADER],
}
CLEAN_SUMMARY = {
    (2021, 15.0, "AAA"),
    (2022, 30.5, "AAA"),
    (2021, 10.100000381469727, "BBB"),
}

# Dirty: a repeated line, an unparsable price, an overflowing volume, a bad date, a short row,
# an extra field, CR LF endings, an empty line and a lower-case header.
DIRTY = {
    "DIRTY.csv": [
        "date,open,high,low,close,adjclose,volume",
        "2021-01-04,1,1,1,1,4.0,10",
        "2021-01-04,1,1,1,1,4.0,10",
        "2021-01-05,1,1,1,1,null,10",
        "2021-01-06,1,1,1,1,10.0,3000000000",
        "not-a-date,1,1,1,1,7.0,10",
        "",
        "2022-01-03,1,1",
        "2023-01-02,1,1,1,1,2.5,10,extra\r",
    ],
}
DIRTY_SUMMARY = {
    (None, 7.0, "DIRTY"),
    (2021, 6.0, "DIRTY"),
    (2022, None, "DIRTY"),
    (2023, 2.5, "DIRTY"),
}

# Awkward symbols: a dot in the name, leading zeros, a caret and a character that is escaped in paths.
AWKWARD = {
    "B.B.csv": [HEADER, "2020-06-01,1,1,1,1,1.0,1"],
    "0700.csv": [HEADER, "2020-06-01,1,1,1,1,2.0,1"],
    "^X=Y.csv": [HEADER, "2020-06-01,1,1,1,1,3.0,1"],
    "A+B C.csv": [HEADER, "2020-06-01,1,1,1,1,4.0,1"],
}


def write(folder, files: dict[str, list[str]], subdir: str = "inbox/2024-01-02") -> str:
    target = os.path.join(str(folder), subdir)
    os.makedirs(target, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(target, name), "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(lines) + ("\n" if lines and lines[-1] else ""))
    return str(folder)
