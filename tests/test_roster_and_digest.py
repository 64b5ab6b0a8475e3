"""Roster file decoding and path precedence; table digests against hashlib."""

import datetime as dt
import hashlib

from pennant.plans import pages as PP

HEADER = "날짜,항목,팀,선수,비고"


def body(lines, enc):
    text = "\r\n".join([HEADER] + lines) + "\r\n"
    return bytearray(text.encode(enc))


def test_digest_matches_hashlib(spark):
    rows = [(1, "a", dt.datetime(2030, 1, 2, 3, 4, 5, 6), bytearray(b"\x01\xff")),
            (2, None, None, None), (2, None, None, None)]
    df = spark.createDataFrame(rows, "id bigint, s string, t timestamp, b binary")
    got = PP.table_digest(df, "t").first()
    total = 0
    for i, s, t, b in rows:
        parts = [str(i), s if s is not None else "\\N",
                 t.strftime("%Y-%m-%d %H:%M:%S.%f") if t else "\\N", bytes(b).hex() if b else "\\N"]
        total += int(hashlib.sha256("\u0001".join(parts).encode()).hexdigest()[:15], 16)
    assert got.rows == 3 and int(got.digest) == total
