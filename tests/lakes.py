"""Small hand-written lakes for tests. All postings here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

BATCH1 = [
    '{"id":"J1","company":"Acme","sector":"Tech","city":"Lima","title":"Engineer","benefits":["gym","car"],"adverts":{"status":"Active","publicationDateTime":"1262304000","activeDays":10},"applicants":[{"firstName":"ANA","lastName":"ruiz","age":30,"skills":["sql","python"],"applicationDate":"1262390400"},{"firstName":"bo","lastName":"li","age":41,"skills":[]}]}',
    '{"id":"J2","company":"Acme","sector":"Tech","city":"Lima","title":"Engineer","benefits":["car","gym"],"adverts":{"status":"Inactive","publicationDateTime":"1582934400","activeDays":5},"applicants":[{"firstName":"ana","lastName":"RUIZ","age":30,"skills":["python","sql"],"applicationDate":"1583020799"}]}',
    '{"id":"J3","benefits":[],"adverts":{"status":"Deleted","publicationDateTime":1262217600,"activeDays":1},"applicants":[]}',
    '{"id":"J4","company":"Acme","sector":"Tech","city":"Lima","title":"Engineer","benefits":["gym",null],"adverts":{"status":"Active","publicationDateTime":"1262304000","activeDays":2}}',
    '{"id":"J5","company":"Acme","sector":"Tech","city":"Lima","title":"Engineer","adverts":{"publicationDateTime":"1609545600","activeDays":3},"applicants":[{"firstName":"mary-ann","lastName":"o\'NEIL","skills":["excel"],"applicationDate":"1609545600"}]}',
    '{"id":"J6",',
]
BATCH2 = [
    '{"id":"J2","company":"Acme","sector":"Tech","city":"Lima","title":"Engineer","benefits":["car","gym"],"adverts":{"status":"Inactive","publicationDateTime":"1582934400","activeDays":5},"applicants":[{"firstName":"ana","lastName":"RUIZ","age":30,"skills":["python","sql"],"applicationDate":"1583020799"}]}',
    '{"id":"J7","company":"Bolt","sector":"Retail","city":"Quito","title":"Engineer","benefits":["car","gym"],"adverts":{"status":"Active","publicationDateTime":"1609459200","activeDays":7},"applicants":[{"firstName":"Ana","lastName":"Ruiz","age":30,"skills":["python","sql"],"applicationDate":"1609459200"}]}',
]
BATCH1_TIME = dt.datetime(2021, 2, 1, tzinfo=dt.timezone.utc)
BATCH2_TIME = dt.datetime(2021, 2, 2, tzinfo=dt.timezone.utc)


def write_file(root: str, rel: str, lines: list[str], when: dt.datetime) -> str:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    t = when.timestamp()
    os.utime(path, (t, t))
    return path
