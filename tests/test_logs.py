import datetime

from sparklens.operators.logs import host_and_status, parse_access_log


# All log lines in this module are made up for the tests (documentation
# address ranges, invented paths), including the deliberately broken ones.


def frame(spark, *values):
    return spark.createDataFrame([("f1", v) for v in values], "file_name string, value string")


def test_host_and_status_patterns(spark):
    df = frame(spark, '192.0.2.1 - - "GET /" 404 12', 'web.example - - "GET /" 200 5', "junk")
    got = [tuple(r) for r in host_and_status(df).collect()]
    assert got == [("192.0.2.1", "404"), ("", "200"), ("", "")]


def test_parse_combined_format(spark):
    lines = [
        '203.0.113.9 - alice [03/Feb/2025:00:28:03 +0100] "GET /cart HTTP/1.1" 200 10283 "-" "Bot/1.0"',
        '2001:db8::1 - - [31/Dec/2024:23:59:59 +0000] "POST /x HTTP/2.0" 503 -',
        'truncated line',
        '10.0.0.1 - - [31/Feb/2025:00:00:00 +0000] "GET / HTTP/1.1" 200 1',
    ]
    rows = parse_access_log(frame(spark, *lines)).collect()
    a, b, c, d = rows
    assert (a.host, a.method, a.path, a.status, a.size, a.parsed) == ("203.0.113.9", "GET", "/cart", "200", 10283, True)
    assert a.event_time == datetime.datetime(2025, 2, 2, 23, 28, 3)
    assert (b.host, b.status, b.size, b.parsed) == ("2001:db8::1", "503", None, True)
    assert (c.host, c.event_time, c.parsed) == (None, None, False)
    assert d.parsed is False and d.status is None
