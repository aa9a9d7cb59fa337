"""The command line runs the scheduled loads (small made-up tables)."""

import json

from loghaul.__main__ import main
from tests.conftest import server_row, write_tables


def test_hourly_pending_and_audit_commands(spark, workdir, capsys):
    server = [server_row(feed=f, request_time="2014-11-20 13:05:00", year=2014, month=11, day=20 if f != "iis6" else 19,
                         hour=13) for f in ("apache_2g", "apache_4g", "iis6", "iis7")]
    tables = workdir + "/tables"
    write_tables(spark, tables, server=server)
    lake = workdir + "/lake"
    assert main(["hourly", "--tables", tables, "--lake", lake, "--time", "2014-11-20 13:00 -0700",
                 "--allow-missing"]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["result"] == {"2014112013": 4}
    main(["pending", "--lake", lake, "--start", "2014-11-20 12:00 -0700", "--end", "2014-11-20 15:00 -0700"])
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["result"] == ["2014112012", "2014112014"]
    main(["audit", "--tables", tables, "--start", "2014-11-20 13:00 -0700", "--end", "2014-11-20 14:00 -0700"])
    problems = json.loads(capsys.readouterr().out.strip().splitlines()[-1])["result"]
    assert {p["feed"] for p in problems} == {"access_json", "cache_json"}  # no JSON input: reported missing
    main(["erase", "--lake", lake, "--account", "c1"])
    erased = json.loads(capsys.readouterr().out.strip().splitlines()[-1])["result"]
    assert erased == [{"job_id": "2014112013", "rows_erased": 4, "rows_kept": 0}]
