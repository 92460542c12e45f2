"""Host command output parsers on small outputs written for the test."""

from __future__ import annotations

import datetime as dt

from fleetscope.operators import hosts as hs
from fleetscope.tables import SCHEMAS

AT = dt.datetime(2024, 3, 4, 6, tzinfo=dt.timezone.utc)

# Made-up command outputs in the usual Linux layouts.
DF = """Filesystem      Size  Used Avail Use% Mounted on
/dev/vda1         50G   21G   29G  42% /
tmpfs            8.0G  7.3G  728M  91% /dev/shm
/dev/vdb1        1.5T  1.4T  100G  94% /data
broken line
"""
NETSTAT = """Active Internet connections (servers and established)
Proto Recv-Q Send-Q Local Address           Foreign Address         State
tcp        0      0 0.0.0.0:3306            0.0.0.0:*               LISTEN
tcp        0      0 10.0.0.5:3306           10.0.0.9:51000          ESTABLISHED
tcp        0      0 10.0.0.5:3306           10.0.0.9:51000          ESTABLISHED
tcp6       0      0 ::ffff:10.0.0.5:3306    fd00:20::f37:52573      ESTABLISHED
"""
PS = """USER       PID %CPU %MEM    VSZ   RSS TTY      STAT START   TIME COMMAND
root        50  0.2  0.1 2045025 335241 ?        Ss   Feb27 865:45 /usr/sbin/sshd -D
ops       2844  3.5  0.2 9492595 534747 ?        Ss   Feb27 298:00 python3 /opt/agent/collect.py --interval 60
short line
"""
SAR = """Linux 5.4.0 (host-a) \t03/04/2024 \t_x86_64_\t(8 CPU)

12:00:01 AM     CPU     %user     %nice   %system   %iowait    %steal     %idle
12:10:01 AM     all     51.40      0.00      7.07      7.43      0.00     34.09
01:10:01 PM     all     10.00      0.00      5.00      0.00      0.00     85.00
Average:        all     30.70      0.00      6.03      3.71      0.00     59.54
"""


def outputs(spark):
    rows = [("h1", AT, "df -h", DF), ("h1", AT, "netstat -nat", NETSTAT), ("h1", AT, "ps -aux", PS),
            ("h1", AT, "sar -u", SAR), ("h1", AT, "free", None)]
    return spark.createDataFrame(rows, SCHEMAS["host_outputs"])


def test_filesystems_sizes_in_bytes(spark):
    got = sorted((r.mount, r.size_bytes, r.use_pct) for r in hs.host_filesystems(outputs(spark)).collect())
    assert got == [("/", 50 * 1024 ** 3, 42), ("/data", round(1.5 * 1024 ** 4), 94),
                   ("/dev/shm", 8 * 1024 ** 3, 91)]
    alerts = sorted(r.mount for r in hs.disk_fill_alerts(hs.host_filesystems(outputs(spark))).collect())
    assert alerts == ["/data"]


def test_sockets_keep_ipv6_and_repeated_lines(spark):
    got = sorted((r.line_no, r.peer_address, r.peer_port, r.state) for r in hs.host_sockets(outputs(spark)).collect())
    assert got == [(3, "0.0.0.0", None, "LISTEN"), (4, "10.0.0.9", 51000, "ESTABLISHED"),
                   (5, "10.0.0.9", 51000, "ESTABLISHED"), (6, "fd00:20::f37", 52573, "ESTABLISHED")]
    peers = sorted((r.peer_address, r.connections, r.rank)
                   for r in hs.connection_peers(hs.host_sockets(outputs(spark))).collect())
    assert peers == [("10.0.0.9", 2, 1), ("fd00:20::f37", 1, 2)]


def test_processes_keep_command_blanks(spark):
    got = sorted((r.pid, r.user, r.cpu_pct, r.command) for r in hs.host_processes(outputs(spark)).collect())
    assert got == [(50, "root", 0.2, "/usr/sbin/sshd -D"),
                   (2844, "ops", 3.5, "python3 /opt/agent/collect.py --interval 60")]


def test_sar_clock_and_average_line(spark):
    rows = hs.host_history(outputs(spark)).where("metric = '%idle'").orderBy("sample_time").collect()
    assert [(r.sample_time.replace(tzinfo=None), r.device, r.value) for r in rows] == [
        (dt.datetime(2024, 3, 4, 0, 10, 1), "all", 34.09), (dt.datetime(2024, 3, 4, 13, 10, 1), "all", 85.0)]
